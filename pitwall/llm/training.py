"""What the text classifiers share: labelled samples, an optimiser and scoring as a column."""

from __future__ import annotations

import ctypes
import gc
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class TextScorer(Protocol):
    """A fitted model that gives each text a score from 0 to 1."""

    def score(self, texts: pa.Array) -> np.ndarray: ...


@dataclass
class LabelledTexts:
    """Some labelled texts, and the share of positives among all rows that may be learned from."""

    texts: pa.Array
    positive: np.ndarray
    share: float

    def learnable(self) -> bool:
        """Whether there is something to tell apart."""
        return bool(self.positive.any()) and not self.positive.all()


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of all ids that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> LabelledTexts:
    """At most `per_class` documents of each class, chosen by a hash of their id.

    Only ids outside `held_out` with a label of 0 or 1 are taken. The sample is
    bounded however many labels there are, so it is broadcast to the documents
    and their texts are brought to the driver, where models are fitted.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("_label")).where(
        F.col("_label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id")
    )
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [known.where(F.col("_label") == value).orderBy(*order).limit(per_class) for value in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    table = sample.select("doc_id", "text", "_label").toArrow().sort_by([("doc_id", "ascending")])
    share = known.agg(F.avg("_label")).first()[0]
    texts = table["text"].cast(pa.large_string()).combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    return LabelledTexts(texts, np.asarray(table["_label"], dtype=np.int64) == 1, float(share or 0.0))


def _release_memory() -> None:
    """Return the memory of a finished fit to the system. The C library would keep it while Spark's driver runs."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU systems have it
    if trim:
        trim(0)


def score_column(spark: SparkSession, model: TextScorer, text: Column | str = "text") -> Column:
    """The model's score of every text; null texts count as empty."""
    _release_memory()
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts), pa.float64())

    # Filters and columns that use the score share one evaluation.
    return score.asNondeterministic()(text)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * x))


class Adam:
    """Adam updates of named arrays in place."""

    def __init__(self, values: dict[str, np.ndarray], rate: float):
        self.values, self.rate, self.step = values, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in values.items()}
        self.second = {k: np.zeros_like(v) for k, v in values.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for name, gradient in gradients.items():
            first, second = self.first[name], self.second[name]
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient**2 - second)
            size = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
            self.values[name] -= size * first / (np.sqrt(second) + 1e-8)
