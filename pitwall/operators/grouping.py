"""Best row per group, computed as one aggregation.

`best_row_per_group` answers "the row of each group that sorts first" (the
latest standing of a season, the most points, ...) with a max/min over a
struct of sort keys and payload. Unlike `row_number() == 1` over a window, the
aggregate combines rows inside each task before the shuffle, so a hot group
sends one partial row per task instead of all its rows. Spark sorts the rows
inside each task for it, but never gathers a group to sort it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

Order = Sequence[tuple[str, str]]

#: Rows dealt to one task: enough to keep it busy, few enough to hold in memory.
TASK_ROWS = 500_000


def deal_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of `df` dealt by `keys` to tasks of about `TASK_ROWS` rows.

    Grouping by these keys, or by these and more, then takes the same memory in
    a task however large the table and its files are. Without it, a task that
    reads a file groups all rows of the file, and the tasks after it are sized
    by compressed bytes, which hold many more rows of ids than of text. The
    rows are counted first. All rows of one key go to one task.
    """
    return df.repartition(df.count() // TASK_ROWS + 1, *keys)


def best_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per `keys`: the row that sorts first under `order`.

    `order` lists (column, "asc" | "desc"); nulls always sort last. Rows equal
    on every order column are told apart by the payload itself, so the choice
    is deterministic. Numeric order columns may take either direction; all
    string order columns must share one. Returns `keys` then `columns`
    (default: every other column of `df`).
    """
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    string_dirs = {
        d for c, d in order if isinstance(df.schema[c].dataType, StringType)
    }
    if len(string_dirs) > 1:
        raise ValueError("string sort columns must all share one direction")
    use_min = string_dirs == {"asc"}
    fields = []
    for i, (name, direction) in enumerate(order):
        if direction not in ("asc", "desc"):
            raise ValueError(f"bad direction {direction!r}")
        value = F.col(name)
        flip = (direction == "asc") != use_min
        if flip:
            value = -value
        # Under max a present value outranks null; under min, is-null = false
        # comes first. Either way nulls sort last.
        flag = F.col(name).isNull() if use_min else F.col(name).isNotNull()
        fields += [flag.alias(f"_n{i}"), value.alias(f"_o{i}")]
    payload = F.struct(*[F.col(c).alias(c) for c in columns]).alias("_row")
    packed = F.struct(*fields, payload)
    best = F.min(packed) if use_min else F.max(packed)
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col(f"_best._row.{c}").alias(c) for c in columns]
    )
