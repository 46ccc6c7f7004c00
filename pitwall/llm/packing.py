"""Packing tokenized documents into training sequences of fixed capacity.

Documents are packed by vector best fit in order of decreasing length. A
sequence has three capacities: tokens, documents and attention cost (the sum of
squared lengths). Among the sequences that have room under all three, the next
piece goes where its demand and the residual capacities fit best.

Pieces of equal length are interchangeable, so the choice only needs the number
of pieces of each length, at most `max_tokens` numbers. The plan says how many
pieces of each length go to which sequences; every piece then finds its own
place from its rank among the pieces of its length. The result is the packing
that one pass over all pieces would give, while the pieces stay distributed.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pitwall.llm.staging import stored

_CACHED_CHUNKS = 300_000
_CACHED_LENGTH = 48
_RANKED_TOGETHER = 500_000

PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ]
)


#: Parts whose normal form is their lower case: printable ASCII and the letters of Latin-1.
_SIMPLE = re.compile("[!-~À-ÖØ-öø-ÿ]+")


def _own_pattern(definition: str) -> regex.Pattern | None:
    """The pattern with which a tokenizer cuts lower-cased text into words, if that is all it does to simple parts."""
    settings = json.loads(definition)
    split, *rest = (settings["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    byte_level = [(r["type"], r.get("add_prefix_space"), r.get("use_regex")) for r in rest] == [("ByteLevel", False, False)]
    normal = {n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])}
    cuts = (split.get("type"), split.get("behavior"), split.get("invert")) == ("Split", "Removed", True)
    if cuts and byte_level and "Lowercase" in normal and normal <= {"NFC", "Replace", "Lowercase"}:
        return regex.compile(split["pattern"]["Regex"])
    return None


class _PieceIds(dict):
    """Packed ids of single words, as the tokenizer's model gives them."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model, self.bytes = tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, piece: str) -> bytes:
        text = piece if piece.isascii() else self.bytes.pre_tokenize_str(piece)[0][0]
        ids = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(text)])
        if len(piece) <= _CACHED_LENGTH and len(self) < _CACHED_CHUNKS:
            self[piece] = ids
        return ids


class _WordIds(dict):
    """Packed ids of space-free parts of text, encoded by the tokenizer when first asked for.

    The library spends most of its time around the model, so simple parts are cut
    here and only their words are given to the model.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pattern, self.pieces = _own_pattern(definition), _PieceIds(self.tokenizer)

    def __missing__(self, part: str) -> bytes:
        if self.pattern and "<|" not in part and _SIMPLE.fullmatch(part):
            ids = b"".join(map(self.pieces.__getitem__, self.pattern.findall(part.lower())))
        else:
            ids = np.asarray(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()
        # Frequent parts come early, so a full store keeps what it has.
        if len(part) <= _CACHED_LENGTH and len(self) < _CACHED_CHUNKS:
            self[part] = ids
        return ids


@lru_cache(maxsize=2)
def _word_ids(definition: str) -> _WordIds:
    return _WordIds(definition)


def piece_cutter(spark: SparkSession, tokenizer_path: str, max_tokens: int, end_id: int):
    """The function that `token_pieces` applies to Arrow batches of doc_id and text; it keeps their order."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end, width = int(end_id).to_bytes(4, "little"), 4 * max_tokens

    def cut(batches):
        known = _word_ids(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                columns: list[list] = [[], [], [], [], []]
                for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
                    parts = (text or "").replace("\n", " ").split(" ")
                    ids = b"".join(map(known.__getitem__, parts)) + end
                    for piece, start in enumerate(range(0, len(ids), width)):
                        part = ids[start : start + width]
                        for column, value in zip(
                            columns, (doc_id, piece, start // 4, len(part) // 4, part), strict=True
                        ):
                            column.append(value)
                yield pa.record_batch(
                    [
                        pa.array(values, kind)
                        for values, kind in zip(
                            columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True
                        )
                    ],
                    names=PIECES.names,
                )

    return cut


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Each document's ids followed by `end_id`, cut into pieces of at most `max_tokens`.

    The tokenizer must drop white space and never join what it separates. Null
    texts count as empty: their only id is `end_id`. Returns doc_id, piece,
    start (ids before the piece), length and ids (packed little-endian unsigned
    32-bit integers). Other columns of `docs` are left out.
    """
    cut = piece_cutter(docs.sparkSession, tokenizer_path, max_tokens, end_id)
    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def plan_packing(
    counts: Mapping[int, int],
    max_tokens: int = 2048,
    max_documents: int | None = None,
    max_attention: int | None = None,
    rule: str = "residual",
) -> np.ndarray:
    """Where pieces of each length go, from the number of pieces of each length.

    `rule` is "residual" (smallest weighted norm of what stays free) or "dot"
    (largest weighted dot product of demand and free capacity). Unset limits do
    not bind. Returns runs with columns length, first_rank, pieces, copies,
    first_sequence, offset: `pieces` pieces from `first_rank` on fill sequences
    from `first_sequence` on with `copies` each, the first at `offset`.
    """
    capacity = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens**2], float)
    lengths = np.array(sorted((n for n in counts if counts[n]), reverse=True), dtype=np.int64)
    if len(lengths) and lengths[0] > min(max_tokens, math.isqrt(int(capacity[2]))):
        raise ValueError("a piece is longer than a sequence may be")
    number = np.array([counts[int(n)] for n in lengths], dtype=float)
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1) / capacity if len(lengths) else None
    # Dimensions matter by how much of them the pieces need on the whole.
    weights = (demands * number[:, None]).sum(0) / number.sum() if len(lengths) else None
    free = np.zeros((0, 3))  # one row for each group of equal sequences
    groups = np.zeros((0, 3), dtype=np.int64)  # their number, the first one's id, tokens used
    runs, next_sequence = [], 0
    for n, length in enumerate(lengths.tolist()):
        demand, left, rank = demands[n], int(counts[length]), 0
        while left:
            fits = np.flatnonzero((free >= demand - 1e-12).all(axis=1))
            if len(fits):
                room = free[fits]
                if rule == "dot":
                    best = fits[np.argmax((room * demand * weights).sum(1))]
                else:
                    best = fits[np.argmin((((room - demand) ** 2) * weights).sum(1))]
                state = free[best]
                have, first, used = groups[best].tolist()
                free, groups = np.delete(free, best, 0), np.delete(groups, best, 0)
            else:
                state, first, used = np.ones(3), next_sequence, 0
                have = -(-left // int((1 / demand + 1e-9).min()))
                next_sequence += have
            # Once chosen, a sequence only fits the same length better, so it takes all it can.
            copies = min(int((state / demand + 1e-9).min()), left)
            filled = min(have, left // copies)
            runs.append((length, rank, filled * copies, copies, first, used))
            rank, left = rank + filled * copies, left - filled * copies
            kept = [(state - copies * demand, (filled, first, used + copies * length))]
            if filled < have:
                kept.append((state, (have - filled, first + filled, used)))
            kept = [k for k in kept if k[0].min() > 1e-12]
            if kept:
                free = np.vstack([free, *(k[0] for k in kept)])
                groups = np.vstack([groups, *(np.array(k[1], dtype=np.int64) for k in kept)])
    return np.array(runs, dtype=np.int64).reshape(-1, 6)


def pack(
    pieces: DataFrame,
    max_tokens: int = 2048,
    max_documents: int | None = None,
    max_attention: int | None = None,
    rule: str = "residual",
) -> DataFrame:
    """Give every row a place in a sequence: `sequence_id` and the token `offset` within it.

    `pieces` has the columns doc_id, piece and length (1 to `max_tokens`). Places
    are gapless from 0 in every sequence. Repeated rows and null ids each get a
    place of their own. Existing columns named sequence_id or offset are replaced.
    An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    rows = stored(pieces.drop("sequence_id", "offset"), "packing")
    counts = {r.length: r.n for r in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_packing(counts, max_tokens, max_documents, max_attention, rule)
    ranked = _ranked_by_length(rows, sum(counts.values()))
    return _placed(spark, ranked, plan).select(*rows.columns, "place.*")


def _ranked_by_length(rows: DataFrame, total: int) -> DataFrame:
    """Number the rows of each length from 0, in parts so that a frequent length is not one task."""
    order = [F.col(c) for c in rows.columns if c != "length"]
    parts = 1 + total // _RANKED_TOGETHER
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("length", "_part").agg(F.count("*").alias("_size"))
    starts = sizes.select("length", "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order))
    ranked = rows.withColumn("_within", within)
    if parts == 1:
        return ranked.withColumn("_rank", F.col("_within").cast("long") - 1)
    return ranked.join(starts, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_within") - 1)


def _placed(spark: SparkSession, ranked: DataFrame, plan: np.ndarray) -> DataFrame:
    """Look up each (length, rank) in the plan, whose size depends on the capacities alone."""
    ordered = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = spark.sparkContext.broadcast(ordered)

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        runs = shared.value
        length, rank = np.asarray(lengths, dtype=np.int64), np.asarray(ranks, dtype=np.int64)
        at = np.empty(len(length), dtype=np.int64)
        for value in np.unique(length):
            lo, hi = np.searchsorted(runs[:, 0], [value, value + 1])
            mine = length == value
            at[mine] = lo + np.searchsorted(runs[lo:hi, 1], rank[mine], side="right") - 1
        _, first_rank, _, copies, first_sequence, offset = runs[at].T
        step, copy = np.divmod(rank - first_rank, copies)
        return pa.StructArray.from_arrays(
            [pa.array(first_sequence + step), pa.array(offset + copy * length)], names=["sequence_id", "offset"]
        )

    return ranked.withColumn("place", place("length", "_rank"))
