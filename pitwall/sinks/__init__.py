"""Writers: a season-partitioned table, a keyed merge table and a JSON file."""

from pitwall.sinks.files import FileSystem, read_json_document, write_json_document
from pitwall.sinks.batches import (
    append_batch,
    committed_batches,
    merge_batch,
    read_appended,
    read_batch,
    read_merged,
)
from pitwall.sinks.seasons import read_by_season, write_by_season

__all__ = [
    "FileSystem",
    "append_batch",
    "read_appended",
    "read_batch",
    "committed_batches",
    "merge_batch",
    "read_by_season",
    "read_json_document",
    "read_merged",
    "write_by_season",
    "write_json_document",
]
