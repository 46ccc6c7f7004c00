"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

The tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.bpe import BytePairCodec
from pitwall.llm.domain_scores import domain_scores
from pitwall.llm.licences import find_licences, known_licences
from pitwall.llm.main_text import with_main_text
from pitwall.llm.near_duplicates import near_duplicates
from pitwall.llm.packing import pack, token_pieces
from pitwall.llm.quality import fit_quality
from pitwall.llm.repeated_passages import without_repeated_passages
from pitwall.llm.top_products import top_products_of_every
from pitwall.llm.toxicity import fit_toxicity
from pitwall.llm.training import TextScorer, held_out, score_column

SEQUENCE_TOKENS = 2048
#: Documents that score at least this are of good quality.
QUALITY_THRESHOLD = 0.3
#: Documents that score at least this are toxic.
TOXICITY_THRESHOLD = 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed(docs: DataFrame) -> DataFrame:
    """Training sequences of at most 2048 tokens; see `packed_documents`."""
    pieces = token_pieces(docs, _tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into few training sequences: one row per piece with its place.

    A document is its token ids and an end id. Only documents longer than a
    sequence are cut. Columns: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset.
    """
    return packed(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: number of tokens and digests of the ids and of the decoded text."""
    codec = BytePairCodec(spark, _tokenizer("byte_bpe_50k.json"))
    coded = _table(spark, folder, "documents").select("doc_id", codec.encode_and_decode("text").alias("coded"))
    return coded.select(
        "doc_id",
        F.expr("octet_length(coded.ids) div 4").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def _scored(docs: DataFrame, model: TextScorer, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score_column(docs.sparkSession, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality: doc_id, held_out, score, predicted (1 for good quality)."""
    docs = _table(spark, folder, "documents")
    return _scored(docs, fit_quality(docs, _table(spark, folder, "labels")), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity: doc_id, held_out, score, predicted (1 for toxic)."""
    docs = _table(spark, folder, "documents")
    return _scored(docs, fit_toxicity(docs, _table(spark, folder, "labels")), TOXICITY_THRESHOLD)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents: doc_id, class_id, links."""
    return near_duplicates(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 35 words or more that stand elsewhere too: doc_id, n_words, n_removed, kept_sha256."""
    kept = without_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page: page_id, url, text, n_chars."""
    pages = with_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector: query_id, rank, vec_id, score."""
    return top_products_of_every(_table(spark, folder, "embeddings"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document is or names: doc_id, licence, notices."""
    return find_licences(_table(spark, folder, "documents"), known_licences(spark))


def target_domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like those labelled as good: doc_id, n_tokens, both losses and their difference."""
    good = _table(spark, folder, "labels").where("quality = 1")
    # The tokenizer has 49,408 ids; its last one ends a text.
    docs = _table(spark, folder, "documents")
    return domain_scores(docs, good, _tokenizer("word_bpe_49k.json"), 49_408, 49_407, long_list=True)
