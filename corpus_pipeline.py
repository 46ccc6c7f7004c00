"""Turn a folder of raw documents into packed training sequences.

The stages run in order on what the stage before kept. `run` writes each
stage's rows and reads them back before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.near_duplicates import near_duplicates
from pitwall.llm.quality import fit_quality
from pitwall.llm.queries import QUALITY_THRESHOLD, TOXICITY_THRESHOLD, packed
from pitwall.llm.staging import stored
from pitwall.llm.toxicity import fit_toxicity
from pitwall.llm.training import score_column


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = fit_quality(docs, _labels(spark, folder))
    return docs.where(score_column(spark, model, docs["text"]) >= QUALITY_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = fit_toxicity(docs, _labels(spark, folder))
    return docs.where(score_column(spark, model, docs["text"]) < TOXICITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows without an id cannot be told apart and stay. Rows that share an id are one
    document, so they stay or go together.
    """
    groups = near_duplicates(docs)
    extra = stored(groups.where("doc_id <> class_id").select("doc_id").distinct(), "extra_copies")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents with their places in training sequences."""
    return packed(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
