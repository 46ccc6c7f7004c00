"""Odd documents that every text operator has to take."""

from __future__ import annotations

import pytest

# Made up for the tests: plain prose, repeats, and texts that are hard to handle.
PROSE = " ".join(f"the {a} of a {b}" for a in ("river", "mountain", "harbour", "garden") for b in ("town", "valley", "ship"))
TEXTS = [
    PROSE, PROSE, PROSE + " again", "", None, " \n\t ", "one", "the " * 30_000, "no-spaces" * 5_000, "ÄÖ ß 中文 🎉́",
    "Released under the MIT License.\n" + PROSE.upper(), "\x00 ^ | <|endoftext|> $1",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with a repeated row, a row without an id, and columns named like results."""
    rows = [(n, text, "x", 1.0, n) for n, text in enumerate(TEXTS)]
    rows += [rows[0], (None, PROSE, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, class_id string, score double, length int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def spark(request):
    """The session of the other tests, or one like it."""
    import tempfile

    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="corpus-checkpoints-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    return session
