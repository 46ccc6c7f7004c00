"""Byte-pair encoding against the tokenizers library, and sequence packing under all limits."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.llm.bpe import BytePairCodec, BytePairEncoder
from pitwall.llm.packing import pack, plan_packing, token_pieces
from tests.llm.conftest import TEXTS

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE, WORD = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "word_bpe_49k.json")


def test_encoder_equals_the_library():
    with open(BYTE, encoding="utf-8") as file:
        encoder = BytePairEncoder(file.read())
    library = Tokenizer.from_file(BYTE)
    rng = random.Random(3)
    parts = [*"aabbct he'sL  \n\n\t12.!?$", "é", "中", "\x1c", "\x85", "　", "<|endoftext|>", "🎉", " the", "aaaaaaa"]
    for text in [*(t or "" for t in TEXTS), *("".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000))]:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = encoder.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert encoder.decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_codec_columns(spark, odd_docs, no_docs):
    codec = BytePairCodec(spark, BYTE)
    rows = odd_docs.select("text", codec.decode(codec.encode("text")).alias("back")).collect()
    assert len(rows) == len(TEXTS) + 2 and all(r.back == (r.text or "") for r in rows)
    assert no_docs.select(codec.encode("text")).count() == 0


def test_documents_are_packed_whole(odd_docs, no_docs):
    library = Tokenizer.from_file(WORD)
    pieces = token_pieces(odd_docs, WORD, 512)
    placed = pack(pieces, 512).collect()
    own = sorted((r for r in placed if r.doc_id == 7), key=lambda r: r.piece)
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
    assert ids == [*library.encode(TEXTS[7], add_special_tokens=False).ids, 0]
    assert [r.start for r in own] == list(range(0, len(ids), 512))
    ends: dict[int, int] = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert len(ends) == -(-sum(r.length for r in placed) // 512)
    assert pack(token_pieces(no_docs, WORD), 512).count() == 0


@pytest.mark.parametrize("rule", ["residual", "dot"])
def test_plan_keeps_every_limit(rule):
    rng = np.random.default_rng(1)
    counts = {int(n): int(c) for n, c in zip(rng.integers(1, 60, 40), rng.integers(1, 300, 40), strict=True)}
    sequences: dict[int, list[int]] = {}
    for length, first, pieces, copies, sequence, _ in plan_packing(counts, 64, 5, 3600, rule).tolist():
        for n in range(pieces):
            sequences.setdefault(sequence + n // copies, []).append(length)
    assert sum(map(len, sequences.values())) == sum(counts.values())
    assert all(sum(s) <= 64 and len(s) <= 5 and sum(n * n for n in s) <= 3600 for s in sequences.values())


def test_a_frequent_length_is_ranked_in_parts(spark, monkeypatch):
    monkeypatch.setattr("pitwall.llm.packing._RANKED_TOGETHER", 100)
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(3).cast("long").alias("length"))
    placed = pack(rows, 10).groupBy("sequence_id").agg(F.sort_array(F.collect_list("offset")).alias("at")).collect()
    assert len(placed) == 334 and all(r["at"] == [0, 3, 6][: len(r["at"])] for r in placed)


def test_ids_equal_the_library_on_documents(spark):
    """Both encodings of a thousand documents and of odd characters."""
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text")
    odd = ["É'LL don't 'Tis", "ÀÉÎ×÷ßþÿ ª º µ", "İI ΑΣ ǅ", "é x²", "a_b--c 3.14 $5", "it<|endoftext|>is", "l'été,où?", "­x"]
    docs = docs.union(spark.createDataFrame([(-n, t) for n, t in enumerate(odd, 1)], "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(texts) >= 1000
    word, byte = Tokenizer.from_file(WORD), Tokenizer.from_file(BYTE)
    for tokenizer in (word, byte):
        tokenizer.no_truncation()
        tokenizer.no_padding()
    pieces = token_pieces(docs, WORD, 1 << 30).collect()
    assert all(
        np.frombuffer(r.ids, "<u4").tolist() == [*word.encode(texts[r.doc_id], add_special_tokens=False).ids, 0] for r in pieces
    )
    coded = docs.select("doc_id", BytePairCodec(spark, BYTE).encode_and_decode("text").alias("c")).select("doc_id", "c.*")
    for r in coded.collect():
        ids = byte.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.text == byte.decode(ids, skip_special_tokens=False)
