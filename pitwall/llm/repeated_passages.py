"""Remove passages that also stand elsewhere in the corpus.

Documents are dealt to shards. For every shard the passages that it shares with
others are fetched from one of those others: that is its reference. A suffix
automaton of the reference then reads the shard's documents and tells, at every
word, how many words up to there stand elsewhere too. Runs above the limit go.

Which passages a shard needs is found by fingerprints of all windows. They meet in
buckets by their value, so a passage in very many documents adds one fingerprint
for each shard, not for each document, and asks each of them for one copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.suffix_automaton import SuffixAutomaton

#: Bytes of text in a shard, and fingerprints in a bucket, on average.
SHARD_BYTES, BUCKET = 8_000_000, 4_000_000
#: Words in one automaton. A larger reference is read in several.
AUTOMATON_WORDS = 100_000

_GAP = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_BASE)
    return x ^ (x >> np.uint64(29))


class Windows:
    """All windows of `length` words of some texts: fingerprints, text numbers and the number of the first word."""

    def __init__(self, texts: list[bytes], length: int):
        parts = [self._of(text, length) for text in texts]
        sizes = [len(p) for p in parts]
        self.prints = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        self.text = np.repeat(np.arange(len(texts)), sizes)
        self.word = np.arange(len(self.prints)) - np.repeat(np.cumsum(sizes) - sizes, sizes)

    @staticmethod
    def _of(text: bytes, length: int) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)
        gap = _GAP[data]
        starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]])) if len(data) else data
        if len(starts) < length:
            return np.zeros(0, np.uint64)
        sizes = np.diff(starts, append=len(data))
        place = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
        letters = np.where(gap, 0, data.astype(np.uint64) + np.uint64(1))[starts[0] :] * _powers(_BASE, int(sizes.max()))[place]
        words = _mixed(np.add.reduceat(letters, starts - starts[0]))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_STEP, len(words)))])
        back = _powers(pow(_STEP, -1, 2**64), len(words) - length + 1)
        return _mixed((sums[length:] - sums[:-length]) * back)


def _bytes(column: pa.ChunkedArray) -> list[bytes]:
    return [text or b"" for text in column.to_pylist()]


def _members(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ones."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values[np.searchsorted(sorted_values, values).clip(max=len(sorted_values) - 1)] == values


def _runs(text: np.ndarray, word: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, first and last start of each row of neighbouring windows."""
    cut = np.flatnonzero((np.diff(text) != 0) | (np.diff(word) != 1)) + 1
    if len(text):
        for first, last in zip([0, *cut.tolist()], [*(cut - 1).tolist(), len(text) - 1]):
            yield int(text[first]), int(word[first]), int(word[last])


def without_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove every word of every window of `length` words that also starts elsewhere.

    Elsewhere may be the same document. All copies go, the first one too, and windows
    are judged on the input. Words are runs of anything but ASCII white space. `docs`
    has the columns doc_id and text; others are ignored. Null texts have no words,
    repeated rows are copies of each other, and an empty table gives an empty one.

    Columns: doc_id, n_words, n_removed, text (the words kept, joined by one space).
    A task holds one shard, or its longest document.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, buckets = 1 + total // SHARD_BYTES, 1 + total // (6 * BUCKET)
    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int")
    placed = docs.select(shard.alias("shard"), "doc_id", text.alias("text")).repartition(int(shards), "shard")

    def prints(key: tuple, table: pa.Table) -> pa.Table:
        """The distinct fingerprints of a shard by bucket; those that it holds several times apart."""
        values, counts = np.unique(Windows(_bytes(table["text"]), length).prints, return_counts=True)
        bounds = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
        cuts = [0, *np.searchsorted(values, bounds).tolist(), len(values)]
        rows = [(b, values[i:j], counts[i:j] > 1) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
        columns = [b for b, *_ in rows], [key[0].as_py()] * len(rows), [v[~m].tobytes() for _, v, m in rows], [v[m].tobytes() for _, v, m in rows]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["bucket", "shard", "once", "more"])

    def requests(table: pa.Table) -> pa.Table:
        """Which shard asks which other for which repeated windows: the next one that has them, or itself."""
        blobs = [np.frombuffer(blob, np.uint64) for name in ("once", "more") for blob in table[name].to_pylist()]
        values, sizes = np.concatenate(blobs), [len(b) for b in blobs]
        shard = np.repeat(np.tile(table["shard"].to_numpy(), 2), sizes)
        several = np.repeat(np.arange(len(blobs)) >= len(blobs) // 2, sizes)
        order = np.lexsort((shard, values))
        values, shard, several = values[order], shard[order], several[order]
        new = np.concatenate([[True], values[1:] != values[:-1]])
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        last = np.concatenate([new[1:], [True]])
        owner = np.where(last, shard[first], np.roll(shard, -1))
        wanted = ~(new & last) | several
        values, shard, owner = values[wanted], shard[wanted], owner[wanted]
        order = np.lexsort((shard, owner))
        values, shard, owner = values[order], shard[order], owner[order]
        cuts = np.flatnonzero(np.diff(owner) | np.diff(shard)) + 1
        starts = [0, *cuts.tolist()] if len(values) else []
        asked = [part.tobytes() for part in np.split(values, cuts)] if len(values) else []
        return pa.table([pa.array(owner[starts], pa.int32()), pa.array(shard[starts], pa.int32()), pa.array(asked, pa.binary())], names=["owner", "asker", "prints"])

    def passages(table: pa.Table, asked: pa.Table) -> pa.Table:
        """The text that other shards ask this one for."""
        texts = _bytes(table["text"])
        windows = Windows(texts, length)
        values, first = np.unique(windows.prints, return_index=True)
        wanted: dict[int, list[bytes]] = {}
        for asker, blob in zip(asked["asker"].to_pylist(), asked["prints"].to_pylist()):
            wanted.setdefault(asker, []).append(blob)
        rows, split = [], {}
        for asker, blobs in wanted.items():
            at = np.sort(first[np.searchsorted(values, np.frombuffer(b"".join(blobs), np.uint64))])
            for text, start, end in _runs(windows.text[at], windows.word[at]):
                if text not in split:
                    split = {text: texts[text].split()}
                rows.append((asker, b" ".join(split[text][start : end + length])))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((), ()), (pa.int32(), pa.binary()))], names=["shard", "passage"])

    def removed(table: pa.Table, reference: pa.Table) -> pa.Table:
        """The documents of a shard without what the reference knows."""
        texts = [text.split() for text in _bytes(table["text"])]
        gone = [np.zeros(len(words), bool) for words in texts]
        windows, known = Windows(_bytes(table["text"]), length), _bytes(reference["passage"])
        while known:
            part, size = [], 0
            while known and size < AUTOMATON_WORDS:
                part.append(known.pop())
                size += part[-1].count(b" ") + 1
            automaton = SuffixAutomaton(passage.split() for passage in part)
            # Only stretches with a fingerprint of the reference can hold a long run.
            near = np.flatnonzero(_members(np.unique(Windows(part, length).prints), windows.prints))
            for text, start, end in _runs(windows.text[near], windows.word[near]):
                for a, b in automaton.known_spans(texts[text][start : end + length], length):
                    gone[text][start + a : start + b] = True
        kept = [b" ".join([w for w, g in zip(words, out.tolist()) if not g] if out.any() else words) for words, out in zip(texts, gone)]
        columns = table["doc_id"], [len(w) for w in texts], [int(g.sum()) for g in gone], [k.decode() for k in kept]
        return pa.table([columns[0], *map(pa.array, columns[1:3]), pa.array(columns[3], pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    by_shard = placed.groupBy("shard")
    found = by_shard.applyInArrow(prints, "bucket int, shard int, once binary, more binary")
    asked = found.groupBy("bucket").applyInArrow(requests, "owner int, asker int, prints binary")
    reference = by_shard.cogroup(asked.groupBy("owner")).applyInArrow(passages, "shard int, passage binary")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return by_shard.cogroup(reference.groupBy("shard")).applyInArrow(removed, f"doc_id {doc_id}, n_words long, n_removed long, text string")
