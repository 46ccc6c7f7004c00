"""Conversations as streams of turns: whole, in order, and one at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def in_turn_order(turns: DataFrame, *ties: str) -> DataFrame:
    """All rows of a conversation in one partition, side by side and by ascending turn, nulls first.

    Rows of the same turn are ordered by the columns `ties`. The sort can spill,
    so a partition may be larger than memory.
    """
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", *ties)


def each_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bool, list[list]]]:
    """The columns of one conversation after another, from rows in turn order.

    The first value tells whether it is the last conversation of a batch, when
    results gathered so far can be handed on.
    """
    held: list[list] | None = None
    for batch in batches:
        columns = [column.to_pylist() for column in batch.columns]
        ids, start = columns[0], 0
        for end in range(1, len(ids) + 1):
            if end < len(ids) and ids[end] == ids[start]:
                continue
            part = [column[start:end] for column in columns]
            if held is not None and held[0][0] == part[0][0]:
                for column, more in zip(held, part):
                    column.extend(more)
            else:
                if held is not None:
                    yield start == 0, held
                held = part
            start = end
    if held is not None:
        yield True, held
