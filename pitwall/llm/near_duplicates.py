"""Near-duplicate documents by a chosen-path similarity join on word shingles.

A document is the set of its runs of five words. The join looks for sets whose
Jaccard similarity reaches the threshold without comparing all pairs:

* Every set is sampled by min-hashing: place i of its signature is the member
  that comes first in the i-th random order, so two sets agree at a place with
  a probability equal to their similarity.
* A path through the places is chosen at random, and sets follow it into a
  bucket as long as they agree. Where the path goes next depends on the bucket,
  so sets that are together look at the same place.
* Small buckets are compared by brute force, and large ones are split further
  as long as that saves comparisons. A large bucket is split at several places,
  so that similar sets rarely lose each other there, however often it happens.
  The search runs again and again with other random choices until the target
  recall is reached.
* Where a split saves nothing, most sets of the bucket are alike. All its pairs
  are compared then, dealt over many tasks in blocks.

Documents with equal sets are joined first and take part as one. Signatures only
tell which sets of a bucket may have a partner there. These are compared on the
exact sets, and every pair counts in just one of the buckets that it shares.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import components
from pitwall.llm.features import Run, mixed, runs, words
from pitwall.llm.staging import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
#: Places of a signature.
PLACES = 128
#: Buckets up to this size are compared by brute force.
SMALL_BUCKET = 1000
#: Steps taken before buckets are looked at; sets with little in common rarely stay together for so long.
FIRST_STEPS = 2
#: A split has to leave at most this share of a bucket's pairs to compare.
WORTH_SPLITTING = 0.8

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_DRAWN = np.random.default_rng(2718)
#: Steps between the places at which one bucket is split; odd, so they all differ.
_STRIDE = 37
_MULTIPLIERS = _DRAWN.integers(1 << 31, size=PLACES, dtype=np.uint32) * 2 + 1
_SALTS = mixed(np.arange(1, PLACES + 1, dtype=np.uint64) * _FACTOR)
_SHIFTS = _DRAWN.integers(1 << 32, size=PLACES, dtype=np.uint64).astype(np.uint32)


def shingles(run: Run, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, as (hashes, text), ordered by text and hash.

    A text of fewer words has one shingle of all its words, a text without
    words one shingle of all its bytes, and an empty text none.
    """
    found = words(run)
    bounds = np.searchsorted(found.text, np.arange(len(run) + 1))
    numbers = np.diff(bounds)
    hashes = np.zeros(max(len(found.hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        hashes = hashes * _FACTOR + found.hashes[k : k + len(hashes)]
    whole = found.text[: len(hashes)] == found.text[size - 1 :] if len(hashes) else np.zeros(0, bool)
    text, hashes = found.text[: len(hashes)][whole], mixed(hashes[whole])
    extra_text, extra = [], []
    for short in np.flatnonzero((numbers < size) & (np.diff(run.bounds) > 0)):
        own = found.hashes[bounds[short] : bounds[short + 1]]
        if not len(own):
            own = run.data[run.bounds[short] : run.bounds[short + 1]].astype(np.uint64) + np.uint64(1)
        extra_text.append(short)
        extra.append(np.bitwise_xor.reduce(mixed(own + _FACTOR * np.arange(1, len(own) + 1, dtype=np.uint64))))
    text = np.concatenate([text, np.array(extra_text, np.int64)])
    hashes = np.concatenate([hashes, np.array(extra, np.uint64)])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], text[new]


def _signed(batches):
    """doc_id, a digest of the whole set, the signature, and its lowest bytes as a sketch; null for empty texts."""
    for batch in batches:
        at = 0
        for run in runs(batch.column(1)):
            hashes, text = shingles(run)
            present, first = np.unique(text, return_index=True)
            digests, signatures, sketches = ([None] * len(run) for _ in range(3))
            if len(first):
                small = (hashes >> np.uint64(32)).astype(np.uint32)
                signed = np.empty((len(first), PLACES), np.uint32)
                for place in range(PLACES):
                    signed[:, place] = np.minimum.reduceat(small * _MULTIPLIERS[place] + _SHIFTS[place], first)
                size = np.diff(np.append(first, len(text))).astype(np.uint64)
                parts = [np.add.reduceat(hashes, first), np.add.reduceat(mixed(hashes ^ _FACTOR), first), size]
                digest = np.stack(parts, axis=1).tobytes()
                low = signed.astype(np.uint8)
                for n, place in enumerate(present.tolist()):
                    digests[place] = digest[24 * n : 24 * n + 24]
                    signatures[place] = signed[n].tobytes()
                    sketches[place] = low[n].tobytes()
            ids = batch.column(0).slice(at, len(run))
            at += len(run)
            yield pa.record_batch(
                [ids, *(pa.array(values, pa.binary()) for values in (digests, signatures, sketches))],
                names=["doc_id", "digest", "signature", "sketch"],
            )


def _signature_table(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, PLACES)


def _advance(bucket: np.ndarray, signature: np.ndarray, branches: int = 1) -> np.ndarray:
    """Move sets one step on: the new buckets, all of the first branch before those of the second."""
    rows, moved = np.arange(len(bucket)), []
    for branch in range(branches):
        place = ((bucket + np.uint64(branch * _STRIDE)) % np.uint64(PLACES)).astype(np.int64)
        moved.append(mixed(mixed(bucket ^ _SALTS[place]) + signature[rows, place].astype(np.uint64) * _FACTOR))
    return np.concatenate(moved)


def _entries(bucket: np.ndarray, member: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(bucket.view(np.int64)), pa.array(member)], names=["bucket", "member"])


def _first_steps(searches: int):
    """Take sets (member, signature) the first steps of every search: (bucket, member)."""

    def start(batches):
        for batch in batches:
            member, signature = np.asarray(batch.column(0)), _signature_table(batch.column(1))
            for search in range(searches):
                bucket = np.full(len(member), search, np.uint64)
                for _ in range(FIRST_STEPS):
                    bucket = _advance(bucket, signature)
                yield _entries(bucket, member)

    return start


def _next_step(branches: int):
    """Move sets from their bucket one step on: (bucket, member, signature) to (parent, bucket, member)."""

    def move(batches):
        for batch in batches:
            parent = np.asarray(batch.column(0)).astype(np.int64)
            member, signature = np.asarray(batch.column(1)), _signature_table(batch.column(2))
            entries = _entries(_advance(parent.view(np.uint64), signature, branches), np.tile(member, branches))
            yield pa.record_batch([pa.array(np.tile(parent, branches)), *entries.columns], names=["parent", "bucket", "member"])

    return move


def branches_of(threshold: float) -> int:
    """At how many places a large bucket is split.

    A pair at the threshold agrees at 1.25 or more of them on average, so it
    has a fair chance to stay together through any number of splits.
    """
    return math.ceil(1.25 / threshold)


def runs_needed(threshold: float, recall: float) -> int:
    """How often to search so that a pair at the threshold is found with probability `recall`.

    This holds however often the buckets of the pair are split.
    """
    found = 1.0
    for _ in range(1000):  # the chance to stay together falls to a limit above zero
        found = 1 - (1 - threshold * found) ** branches_of(threshold)
    found *= threshold**FIRST_STEPS
    return math.ceil(math.log(1 - recall) / math.log(1 - found)) if found < 1 else 1


def spanning_links(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """Indexes of links that join the same nodes as all links do, without circles."""
    group, live, kept = np.arange(nodes), np.arange(len(a)), []
    while len(live):
        of_a, of_b = group[a[live]], group[b[live]]
        apart = of_a != of_b
        live, of_a, of_b = live[apart], of_a[apart], of_b[apart]
        if not len(live):
            break
        best = np.full(nodes, len(a))
        np.minimum.at(best, of_a, live)
        np.minimum.at(best, of_b, live)
        ends = np.flatnonzero(best < len(a))
        link = best[ends]
        kept.append(np.unique(link))
        to = np.arange(nodes)
        to[ends] = np.where(group[a[link]] == ends, group[b[link]], group[a[link]])
        mutual = (to[to] == np.arange(nodes)) & (np.arange(nodes) < to)
        to[mutual] = np.flatnonzero(mutual)
        while (to[to] != to).any():
            to = to[to]
        group = to[group]
    return np.concatenate(kept) if kept else np.zeros(0, np.int64)


class _Places:
    """Where the sets of some meetings are: tells which pairs count there."""

    def __init__(self, rows: pa.Table):
        self.bucket, self.block, self.other = (np.asarray(rows[name]) for name in ("bucket", "block", "other"))
        lists = rows["buckets"].to_pylist()
        self.all = np.full((len(lists), max(map(len, lists), default=0)), np.iinfo(np.int64).max)
        for own, values in zip(self.all, lists, strict=True):
            own[: len(values)] = values

    def counted(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether pairs of rows count here: in the first bucket that both share, where their blocks meet."""
        out = (self.bucket[a] == self.bucket[b]) & (self.block[a] == self.other[b])
        some = max(1, 4_000_000 // max(self.all.shape[1], 1) ** 2)
        for at in range(0, len(a), some):
            part = slice(at, at + some)
            left, right = self.all[a[part]], self.all[b[part]]
            left = np.where(left < self.bucket[a[part], None], left, np.iinfo(np.int64).min)
            out[part] &= ~(left[:, :, None] == right[:, None, :]).any((1, 2))
        return out


def _each_meeting(work):
    """Apply `work` to whole meetings, some at a time; rows of a meeting come one after the other."""

    def go_through(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            if not table.num_rows:
                continue
            meeting = np.asarray(table["meeting"])
            done = int(np.searchsorted(meeting, meeting[-1]))  # the last meeting may go on in the next batch
            whole = table.slice(0, done)
            held = table.slice(done).combine_chunks().to_batches()[0]
            at = 0
            while at < done:  # this bounds the pairs held at once
                end = int(np.searchsorted(meeting, meeting[min(at + SMALL_BUCKET, done - 1)], side="right"))
                yield work(whole.slice(at, end - at))
                at = end
        if held is not None:
            yield work(pa.Table.from_batches([held]))

    return go_through


def _bounds(meeting: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(np.append(True, meeting[1:] != meeting[:-1])), len(meeting))


def _with_partner(least: float):
    """The rows (meeting, member) whose sketch is like that of another set with which they count there."""

    def pick(rows: pa.Table) -> pa.RecordBatch:
        meeting, places = np.asarray(rows["meeting"]), _Places(rows)
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, PLACES)
        bounds, row = _bounds(meeting), np.arange(len(meeting))
        last, found = np.repeat(bounds[1:], np.diff(bounds)), np.zeros(len(meeting), bool)
        for step in range(1, int((last - row).max(initial=1))):
            a = np.flatnonzero(row + step < last)
            a = a[np.count_nonzero(sketch[a] == sketch[a + step], axis=1) >= least * PLACES]
            a = a[places.counted(a, a + step)]
            found[a] = found[a + step] = True
        return pa.record_batch([pa.array(meeting[found]), pa.array(np.asarray(rows["member"])[found])], names=["meeting", "member"])

    return _each_meeting(pick)


def similarities(sets: list[bytes]) -> np.ndarray:
    """Jaccard similarity of every two sets of 64-bit integers."""
    sets = [np.frombuffer(own, np.uint64) for own in sets]
    size = np.array([len(own) for own in sets])
    owner, members = np.repeat(np.arange(len(sets)), size), np.concatenate(sets)
    shared, parts = np.zeros((len(sets), len(sets))), len(members) // 2_000_000 + 1
    for part in range(parts):  # this bounds the memory for many long texts
        own = members % np.uint64(parts) == part
        _, column, number = np.unique(members[own], return_inverse=True, return_counts=True)
        common = number[column] > 1
        row, column = owner[own][common], (np.cumsum(number > 1) - 1)[column[common]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            low, high = np.searchsorted(column, (start, start + 4096))
            held = np.zeros((len(sets), int(column[high - 1]) + 1 - start), np.float32)
            held[row[low:high], column[low:high] - start] = 1
            shared += held @ held.T
    return shared / np.maximum(size[:, None] + size - shared, 1)


def _links(threshold: float):
    """Links between the sets of every meeting that reach the threshold: (a, b, near).

    Only as many links as hold the sets together are given. The rows that link a
    set to itself have in `near` the number of documents that it is linked to.
    """

    def link(rows: pa.Table) -> pa.RecordBatch:
        places, member, shingles = _Places(rows), np.asarray(rows["member"]), rows["shingles"].to_pylist()
        bounds, found = _bounds(np.asarray(rows["meeting"])), []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            a, b = np.nonzero(np.triu(similarities(shingles[start:end]) >= threshold, 1))
            found.append((a + start, b + start))
        a, b = (np.concatenate(ends) for ends in zip(*found, strict=True))
        counted = places.counted(a, b)
        a, b = a[counted], b[counted]
        copies, near = np.asarray(rows["copies"]), np.zeros(len(member), np.int64)
        np.add.at(near, a, copies[b])
        np.add.at(near, b, copies[a])
        kept, own = spanning_links(a, b, len(member)), np.flatnonzero(near)
        ends = (np.concatenate([member[side[kept]], member[own]]) for side in (a, b))
        return pa.record_batch([*map(pa.array, ends), pa.array(np.append(np.zeros(len(kept), np.int64), near[own]))], names=["a", "b", "near"])

    return _each_meeting(link)


def _shared_buckets(members: DataFrame, threshold: float, recall: float) -> DataFrame:
    """The buckets in which sets (member, signature) are to be compared: bucket, member, n (sets in the bucket)."""
    entries, settled = members.mapInArrow(_first_steps(runs_needed(threshold, recall)), "bucket long, member long"), []
    while True:
        sizes = stored(entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
        settled.append(entries.join(sizes.where(F.col("n") <= SMALL_BUCKET), "bucket").select("bucket", "member", "n"))
        large = sizes.where(F.col("n") > SMALL_BUCKET)
        if large.isEmpty():
            break
        held = stored(entries.join(large, "bucket").select("bucket", "member", "n"), "large_buckets")
        moved = held.join(members, "member").select("bucket", "member", "signature")
        moved = moved.mapInArrow(_next_step(branches_of(threshold)), "parent long, bucket long, member long")
        moved = stored(moved, "split_buckets")
        after = moved.groupBy("parent", "bucket").agg(F.count("*").cast("double").alias("part"))
        after = after.groupBy("parent").agg(F.sum(F.col("part") * F.col("part")).alias("after"))
        split = after.join(large.withColumnRenamed("bucket", "parent"), "parent")
        split = stored(split.where(F.col("after") <= WORTH_SPLITTING * F.col("n") * F.col("n")).select("parent"), "worth_splitting")
        settled.append(held.join(split.toDF("bucket"), "bucket", "left_anti"))
        entries = moved.join(split, "parent", "left_semi").select("bucket", "member")
    together = settled[0]
    for more in settled[1:]:
        together = together.unionByName(more)
    return together


def _meetings(shared: DataFrame) -> DataFrame:
    """Deal large buckets into blocks and let every two blocks meet: adds meeting, block and other (the block met)."""
    blocks = F.when(F.col("n") > SMALL_BUCKET, F.ceil(F.col("n") / (SMALL_BUCKET // 2))).otherwise(F.lit(1))
    dealt = shared.withColumn("block", F.pmod(F.xxhash64("bucket", "member"), blocks))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return dealt.withColumn("meeting", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))).drop("n")


def _shingle_sets(batches):
    """The shingles of texts (doc_id, text): (rep, shingles)."""
    for batch in batches:
        at = 0
        for run in runs(batch.column(1)):
            hashes, text = shingles(run)
            ends = np.searchsorted(text, np.arange(len(run) + 1))
            values = [hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            ids = batch.column(0).slice(at, len(run))
            at += len(run)
            yield pa.record_batch([ids, pa.array(values, pa.binary())], names=["member", "shingles"])


def _similar_sets(docs: DataFrame, sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links between sets that reach the threshold, as `_links` gives them."""
    sets = sets.withColumnRenamed("rep", "member")
    shared = stored(_shared_buckets(sets.select("member", "signature"), threshold, recall), "shared_buckets")
    buckets = shared.groupBy("member").agg(F.collect_list("bucket").alias("buckets"))
    known = stored(buckets.join(sets.select("member", "copies", "sketch"), "member"), "compared_sets")
    meetings = _meetings(shared)

    def together(rows: DataFrame) -> DataFrame:
        return rows.repartition("meeting").sortWithinPartitions("meeting", "member")

    # Agreement of 128 places strays from the similarity by 0.035 at 0.8; the exact sets decide.
    least = threshold - 4 * math.sqrt(threshold * (1 - threshold) / PLACES)
    likely = together(meetings.join(known, "member")).mapInArrow(_with_partner(least), "meeting long, member long")
    likely = stored(likely, "candidates")
    contents = docs.join(likely.select(F.col("member").alias("doc_id")).distinct(), "doc_id", "left_semi")
    contents = contents.mapInArrow(_shingle_sets, "member long, shingles binary").groupBy("member").agg(F.first("shingles").alias("shingles"))
    likely = meetings.join(likely, ["meeting", "member"]).join(known.drop("sketch"), "member").join(contents, "member")
    return together(likely).mapInArrow(_links(threshold), "a long, b long, near long")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Group documents whose shingle sets reach the threshold, directly or through others.

    Returns for every row of `docs`: doc_id, class_id (the smallest doc_id of its
    group) and links (the number of other documents that reach the threshold with
    it, those with the same set included). Empty and null texts are in no
    group; their class is their own id. Rows without an id have the class of
    their group. Other columns of `docs` are left out.
    """
    docs = docs.select("doc_id", "text")
    signed = docs.mapInArrow(_signed, "doc_id long, digest binary, signature binary, sketch binary")
    signed = stored(signed, "signatures")
    sets = signed.where("digest is not null").groupBy("digest")
    signature = [F.first(name).alias(name) for name in ("signature", "sketch")]
    sets = sets.agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), *signature)
    sets = stored(sets.where("rep is not null"), "sets")
    links = stored(_similar_sets(docs, sets, threshold, recall), "checked_links")
    degrees = links.where("a = b").groupBy(F.col("a").alias("rep")).agg(F.sum("near").alias("near"))
    classes = components(links).toDF("rep", "class_id")
    found = sets.select("digest", "rep", "copies").join(classes, "rep", "left").join(degrees, "rep", "left")
    found = found.select(
        "digest",
        F.coalesce("class_id", "rep").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links"),
    )
    return signed.select("doc_id", "digest").join(found, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )
