"""Column functions: lenient typing of raw text and small lookups."""

from pitwall.functions.columns import (
    birth_year,
    full_name,
    is_missing,
    is_unreadable,
    iso3_of,
    present_text,
    round_half_even,
    to_int,
    to_number,
)

__all__ = [
    "birth_year",
    "full_name",
    "is_missing",
    "is_unreadable",
    "iso3_of",
    "present_text",
    "round_half_even",
    "to_int",
    "to_number",
]
