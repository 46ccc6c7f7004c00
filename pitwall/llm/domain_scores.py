"""Score documents by how much better a target domain's language model predicts them.

Two bigram models over one tokenizer's vocabulary are counted: one on the texts
of the target domain, one on all texts as background. The background counts are
scaled to the size of the target's, so both are smoothed alike. A document's
score is the difference of its mean losses per token: the lower, the more it
reads like the target. Its own text is taken out of the counts first, or a
document of the target would be predicted by itself.

Every pair of tokens has its own exact count, so the models grow with the corpus
and never lie in one place. Counts of single tokens, and of the pairs that two
frequent tokens form, are shared with all tasks; their number is fixed. For the
other pairs, texts are gathered into blocks. Each block sends its distinct pairs
to the parts of the model that count them, and gets the totals back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.features import mixed
from pitwall.llm.packing import piece_cutter
from pitwall.llm.staging import stored

#: Weight of the unigram model in the bigram model, in tokens.
SMOOTHING = 4.0
#: A block is full once it has so many tokens.
BLOCK_TOKENS = 1 << 20
#: Pairs of so many of the most frequent tokens are counted in one table.
FREQUENT = 1024
#: The model has one part for so many tokens of the corpus, so a part fits in a task at any size.
PART_TOKENS = 1 << 20


def _block(rows: list[tuple], width: str) -> pa.RecordBatch:
    doc_ids, ids, targets = zip(*rows, strict=True)
    return pa.record_batch(
        [
            pa.array([doc_ids], pa.list_(pa.int64())),
            pa.array([[len(i) // 4 for i in ids]], pa.list_(pa.int64())),
            pa.array([targets], pa.list_(pa.bool_())),
            pa.array([np.frombuffer(b"".join(ids), "<u4").astype(width).tobytes()], pa.binary()),
        ],
        names=["doc_ids", "sizes", "targets", "ids"],
    )


def _gatherer(cut, width: str):
    """Encode texts (doc_id, text, target) with `cut`, one piece each, and gather them into blocks, one row each."""

    def gather(batches):
        rows, size = [], 0
        for batch in batches:
            at = 0
            for pieces in cut([batch]):
                targets = batch.column(2).slice(at, pieces.num_rows)
                at += pieces.num_rows
                for row in zip(*(column.to_pylist() for column in (pieces["doc_id"], pieces["ids"], targets)), strict=True):
                    rows.append(row)
                    size += len(row[1]) // 4
                    if size >= BLOCK_TOKENS:
                        yield _block(rows, width)
                        rows, size = [], 0
        if rows:
            yield _block(rows, width)

    return gather


def _columns(batches):
    """The blocks of a task one by one, as plain values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


class _Tokens:
    """The tokens of a block with the token before each (the end of a text before its first) and their document."""

    def __init__(self, sizes: list[int], ids: bytes, width: str, vocabulary: int):
        self.sizes, self.vocabulary = np.asarray(sizes), vocabulary
        self.token = np.frombuffer(ids, width).astype(np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.last = self.first + self.sizes - 1
        self.before = np.roll(self.token, 1)
        self.before[self.first] = self.token[self.last]
        self.pair = self.before * vocabulary + self.token

    def own_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often a token's document has the pair, the token before it, and the token itself."""
        text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        key = text * self.vocabulary**2 + self.pair
        order = np.argsort(key)

        def group_sizes(sorted_keys: np.ndarray) -> np.ndarray:
            starts = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))
            sizes, out = np.diff(starts, append=len(order)), np.empty(len(order), np.int64)
            out[order] = np.repeat(sizes, sizes)
            return out

        pair, before = group_sizes(key[order]), group_sizes(key[order] // self.vocabulary)
        # Every token comes before another one, the last before the first.
        token = np.roll(before, -1)
        token[self.last] = before[self.first]
        return pair, before, token


def _token_counter(width: str, vocabulary: int):
    """Count the tokens of a task's blocks: token, target, background."""

    def count(batches):
        totals = np.zeros((2, vocabulary), np.int64)
        for sizes, targets, ids in _columns(batches):
            token = np.frombuffer(ids, width)
            totals[0] += np.bincount(token[np.repeat(targets, sizes)], minlength=vocabulary)
            totals[1] += np.bincount(token, minlength=vocabulary)
        used = np.flatnonzero(totals[1])
        yield pa.record_batch([pa.array(v) for v in (used, *totals[:, used])], names=["token", "target", "background"])

    return count


class _Ranks:
    """Places of frequent pairs in their table; other pairs have -1."""

    def __init__(self, totals: np.ndarray, frequent: int):
        self.rank, self.frequent = np.full(len(totals), -1), frequent
        common = np.argsort(-totals, kind="stable")[:frequent]
        self.rank[common] = np.arange(len(common))

    def of(self, tokens: _Tokens) -> np.ndarray:
        before, token = self.rank[tokens.before], self.rank[tokens.token]
        return np.where((before < 0) | (token < 0), -1, before * self.frequent + token)


def _pairs(tokens: _Tokens, rare: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rare pairs of a block by part of the model, the part of each, and the place of every occurrence among them."""
    pairs, place = np.unique(tokens.pair[rare], return_inverse=True)
    part = (mixed(pairs.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return pairs[order], part[order], rank[place]


def domain_scores(
    docs: DataFrame, target_ids: DataFrame, tokenizer_path: str, vocabulary: int, end_id: int, long_list: bool = False
) -> DataFrame:
    """Cross-entropy difference of every document.

    `target_ids` names the documents of the target domain in its column doc_id.
    Returns for every row of `docs`: doc_id, n_tokens (with one end token),
    target_loss, background_loss and difference. Null texts count as empty. With
    no target documents every token is equally likely in the target.

    A short list of targets is sent to the texts, if Spark finds it small enough.
    Set `long_list` for one that grows with the corpus: texts and list are then dealt
    by document at once, whatever the size.
    """
    spark = docs.sparkSession
    width = "<u2" if vocabulary <= 1 << 16 else "<u4"
    wanted = target_ids.select("doc_id").distinct()
    # A short list is stored first, so that its size is known before any text is moved.
    wanted = wanted.hint("merge") if long_list else stored(wanted, "target_ids")
    marked = docs.select("doc_id", "text").join(wanted.withColumn("_target", F.lit(True)), "doc_id", "left")
    marked = marked.select("doc_id", "text", F.coalesce("_target", F.lit(False)).alias("target"))
    gather = _gatherer(piece_cutter(spark, tokenizer_path, max_tokens=1 << 40, end_id=end_id), width)
    blocks = marked.mapInArrow(gather, "doc_ids array<long>, sizes array<long>, targets array<boolean>, ids binary")
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "token_blocks")

    counts = blocks.select("sizes", "targets", "ids").mapInArrow(
        _token_counter(width, vocabulary), "token long, target long, background long"
    )
    table = counts.groupBy("token").agg(F.sum("target").alias("target"), F.sum("background").alias("background")).toArrow()
    totals = np.zeros((2, vocabulary))
    for row, name in zip(totals, ("target", "background"), strict=True):
        row[np.asarray(table["token"], dtype=np.int64)] = np.asarray(table[name], dtype=np.float64)
    in_target, in_all = totals.sum(1)
    scales = 1.0, in_target / in_all if in_target else 1.0
    parts, ranks = int(in_all) // PART_TOKENS + 1, _Ranks(totals[1], FREQUENT)

    def frequent_pairs(batches):
        """The table of frequent pairs of a task, a row of it for each token before."""
        found = np.zeros((2, FREQUENT * FREQUENT), np.int64)
        for sizes, targets, ids in _columns(batches):
            place = ranks.of(_Tokens(sizes, ids, width, vocabulary))
            for row, chosen in zip(found, (np.repeat(targets, sizes), True), strict=True):
                row += np.bincount(place[(place >= 0) & chosen], minlength=len(row))
        tables = found.reshape(2, FREQUENT, FREQUENT)
        used = np.flatnonzero(tables[1].any(axis=1))
        rows = [pa.array([t.tobytes() for t in table[used]], pa.binary()) for table in tables]
        yield pa.record_batch([pa.array(used), *rows], names=["before", "target", "background"])

    def summed(rows: pa.Table) -> pa.Table:
        """The sum of a row over all tasks."""
        sums = [sum(np.frombuffer(blob, np.int64) for blob in rows[name].to_pylist()).tobytes() for name in ("target", "background")]
        return pa.table([rows["before"][:1], *(pa.array([blob], pa.binary()) for blob in sums)], names=rows.column_names)

    known, kind = np.zeros((2, FREQUENT, FREQUENT), np.int64), "before long, target binary, background binary"
    own = blocks.select("sizes", "targets", "ids").mapInArrow(frequent_pairs, kind)
    for before, *values in own.groupBy("before").applyInArrow(summed, kind).collect():
        known[:, before] = [np.frombuffer(v, np.int64) for v in values]
    shared = spark.sparkContext.broadcast((totals, ranks, known.reshape(2, -1)))

    def rare_pairs(batches):
        """Count the other pairs of each block, one row for each part of the model that it has pairs of."""
        for block, sizes, targets, ids in _columns(batches):
            tokens = _Tokens(sizes, ids, width, vocabulary)
            rare = np.flatnonzero(shared.value[1].of(tokens) < 0)
            pairs, part, place = _pairs(tokens, rare, parts)
            target = np.bincount(place[np.repeat(targets, sizes)[rare]], minlength=len(pairs)).astype("<u4")
            background = np.bincount(place, minlength=len(pairs)).astype("<u4")
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else part
            spans = list(zip(first, np.append(first[1:], len(part)), strict=False))
            packed = [pa.array([v[a:b].tobytes() for a, b in spans], pa.binary()) for v in (pairs, target, background)]
            yield pa.record_batch(
                [pa.array(part[first]), pa.array(np.full(len(first), block)), *packed],
                names=["part", "block", "pairs", "target", "background"],
            )

    def total(rows: pa.Table) -> pa.Table:
        """A part's counts over all blocks, for each block's own pairs."""
        columns = [rows[name].to_pylist() for name in ("pairs", "target", "background")]
        pairs, place = np.unique(np.frombuffer(b"".join(columns[0]), np.int64), return_inverse=True)
        ends = np.cumsum([0, *(len(p) // 8 for p in columns[0])])
        found = []
        for values in columns[1:]:
            number = np.bincount(place, np.frombuffer(b"".join(values), "<u4"), len(pairs)).astype(np.int64)[place]
            found.append(pa.array([number[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()))
        return pa.table([rows["part"], rows["block"], *found], names=["part", "block", "target", "background"])

    def score(block: pa.Table, rows: pa.Table) -> pa.Table:
        """The losses of a block's documents, each without its own counts."""
        doc_ids, sizes, targets, ids = (block[name][0].as_py() for name in ("doc_ids", "sizes", "targets", "ids"))
        singles, places, frequent = shared.value
        tokens = _Tokens(sizes, ids, width, vocabulary)
        at = places.of(tokens)
        rare = np.flatnonzero(at < 0)
        _, _, place = _pairs(tokens, rare, parts)
        rows, own = rows.sort_by("part"), tokens.own_counts()
        losses = []
        for n, name in enumerate(("target", "background")):
            # What a document adds to this model: nothing to the target's if it is not of the target.
            mine = np.repeat(np.ones(len(sizes)) if n else np.asarray(targets, float), sizes)
            pair = frequent[n][at]
            pair[rare] = np.frombuffer(b"".join(rows[name].to_pylist()), np.int64)[place]
            pair, before, token = (
                scales[n] * (count - mine * part)
                for count, part in zip((pair, singles[n][tokens.before], singles[n][tokens.token]), own, strict=True)
            )
            size = scales[n] * (singles[n].sum() - mine * np.repeat(sizes, sizes))
            alone = (token + 1) / (size + vocabulary)
            loss = -np.log((pair + SMOOTHING * alone) / (before + SMOOTHING))
            losses.append(np.add.reduceat(loss, tokens.first) / sizes)
        return pa.table(
            [pa.array(doc_ids, pa.int64()), *map(pa.array, (sizes, *losses, losses[0] - losses[1]))],
            names=["doc_id", "n_tokens", "target_loss", "background_loss", "difference"],
        )

    counted = blocks.select("block", "sizes", "targets", "ids").mapInArrow(
        rare_pairs, "part long, block long, pairs binary, target binary, background binary"
    )
    answers = counted.groupBy("part").applyInArrow(total, "part long, block long, target binary, background binary")
    asked = blocks.select("block", "doc_ids", "sizes", "targets", "ids").groupBy("block")
    return asked.cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, target_loss double, background_loss double, difference double"
    )
