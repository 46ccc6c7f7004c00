"""Structured Streaming jobs that keep analyses current as fact rows arrive."""

from pitwall.streaming.jobs import (
    constructor_wins_stream,
    country_stats_stream,
    live_leaderboard_stream,
    report_refresh_stream,
)
from pitwall.streaming.sources import read_stream

__all__ = [
    "constructor_wins_stream",
    "country_stats_stream",
    "live_leaderboard_stream",
    "read_stream",
    "report_refresh_stream",
]
