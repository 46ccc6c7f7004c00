"""The prefix trie of all conversations: what many of them start with, and what that saves.

A node is a distinct sequence of first turns. It is known by a digest that chains
its turns. The nodes that most conversations pass through are few: they are the
crown, counted by Spark. Below the crown hang subtrees of limited size. Each is
built in one task, in flat arrays: a minimal perfect hash gives every digest a
slot, counts are scattered into the slots, and sums move from each depth to the
slots of the parents. The totals of the subtrees then complete the crown.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.conversations import each_conversation, in_turn_order
from pitwall.llm.perfect_hash import SlotTable, distinct_keys
from pitwall.llm.staging import stored

#: A subtree outside the crown has at most this many conversations, or this share
#: of all. So the crown has at most 1 / SHARE nodes for each turn of a usual conversation.
FEW, SHARE = 200, 1e-4
#: Small subtrees are built together, up to about this many nodes.
TOGETHER = 200_000

_ROOT = bytes(16)
_PATHS = "conv_id long, path array<binary>, bytes array<long>"
_PATHS_ARROW = pa.schema([("conv_id", pa.int64()), ("path", pa.list_(pa.binary())), ("bytes", pa.list_(pa.int64()))])
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_bytes long, ends_sha256 string"
)
_NODES_ARROW = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in NODES.split(", ")])
#: Nodes below the crown; the tops of subtrees name the node above them.
GROWN = f"{NODES}, above binary"
_GROWN_ARROW = _NODES_ARROW.append(pa.field("above", pa.binary()))


def _paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation: the digests of its nodes from the root on, and the size of each one's last text."""
    ids, paths, sizes = [], [], []
    for last_of_batch, (conv_ids, _, turns, lengths) in each_conversation(batches):
        path = [_ROOT]
        for turn in turns:
            if turn is not None:
                path.append(blake2b(path[-1] + turn, digest_size=16).digest())
        ids.append(conv_ids[0])
        paths.append(path)
        sizes.append([0, *(n for n, turn in zip(lengths, turns) if turn is not None)])
        if last_of_batch:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip((ids, paths, sizes), _PATHS_ARROW)], schema=_PATHS_ARROW
            )
            ids, paths, sizes = [], [], []


def ids_digest(ids: Iterable[int]) -> str:
    """SHA-256 of ids in decimal, joined by commas."""
    return sha256(",".join(map(str, ids)).encode()).hexdigest()


def _keys(digests: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def _totals(
    depth: np.ndarray, parent: np.ndarray, children: np.ndarray, leaves: np.ndarray, saved: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Children, leaves and saved bytes of every slot's whole subtree.

    `parent` is a slot, or -1. `children` and `leaves` count what hangs below the
    slots already, and `saved` is what each slot saves itself and there.
    """
    inner = np.flatnonzero(parent >= 0)
    children = children + np.bincount(parent[inner], minlength=len(parent))
    leaves, saved = leaves + (children == 0), saved.copy()
    inner = inner[np.argsort(-depth[inner], kind="stable")]
    for level in np.split(inner, np.flatnonzero(np.diff(depth[inner])) + 1):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    return children, leaves, saved


def _subtrees(table: pa.Table, crown: dict[bytes, int]) -> pa.RecordBatch:
    """All nodes of some whole subtrees, from the parts of their conversations' paths below the crown."""
    ids, start = table["conv_id"].to_numpy(), table["start"].to_numpy()
    paths = table["path"].to_pylist()
    lengths = np.array([len(path) for path in paths])
    keys = _keys(digest for path in paths for digest in path)
    slots = SlotTable(distinct_keys(keys))
    slot, size = slots.slots(keys), len(slots.keys)
    row, first = np.repeat(np.arange(len(ids)), lengths), np.cumsum(lengths) - lengths

    def scatter(values: np.ndarray) -> np.ndarray:
        out = np.zeros(size, np.int64)
        out[slot] = values
        return out

    before = np.concatenate([[-1], slot[:-1]])
    before[first] = -1
    depth, parent = scatter(start[row] + np.arange(len(keys)) - first[row]), scatter(before)
    members = np.bincount(slot, minlength=size)
    smallest = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(smallest, slot, ids[row])
    none = np.zeros(size, np.int64)
    saved = (members - 1) * scatter(np.concatenate(table["bytes"].to_pylist()).astype(np.int64))
    children, leaves, saved = _totals(depth, parent, none, none, saved)

    ended = slot[first + lengths - 1]
    order = np.lexsort((ids, ended))
    ends = np.full(size, ids_digest(()), object)
    for group in np.split(order, np.flatnonzero(np.diff(ended[order])) + 1):
        ends[ended[group[0]]] = ids_digest(ids[group].tolist())

    parent_ids, above = smallest[parent].tolist(), [None] * size
    for top, digest in zip(slot[first].tolist(), table["above"].to_pylist()):
        above[top], parent_ids[top] = digest, crown.get(digest)
    columns = smallest, depth, parent_ids, members, children, leaves, saved, ends, above
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _GROWN_ARROW)], schema=_GROWN_ARROW)


def _end_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of the ids that end at each node, from rows by node and id; ids are not gathered."""
    node, state = None, None
    done: list[tuple[bytes, str]] = []
    for batch in batches:
        nodes, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        starts = [0, *(i for i in range(1, len(ids)) if nodes[i] != nodes[i - 1])]
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            text = ",".join(map(str, ids[start:end])).encode()
            if nodes[start] == node:
                state.update(b"," + text)
                continue
            if node is not None:
                done.append((node, state.hexdigest()))
            node, state = nodes[start], sha256(text)
    if node is not None:
        done.append((node, state.hexdigest()))
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)] or [pa.array([], t) for t in (pa.binary(), pa.string())], names=["node", "ends"])


def _crown(paths: DataFrame, most: int) -> pa.Table:
    """The nodes that more than `most` conversations pass through."""
    node = F.transform(
        "path", lambda digest, i: F.struct(digest.alias("node"), i.alias("depth"), F.get("path", i - 1).alias("above"), F.get("bytes", i).alias("bytes"))
    )
    nodes = paths.select("conv_id", F.explode(node).alias("n")).groupBy("n.node", "n.depth", "n.above", "n.bytes")
    return nodes.agg(F.count("*").alias("members"), F.min("conv_id").alias("conv_id")).where(F.col("members") > most).toArrow()


def _crown_nodes(crown: pa.Table, grown: DataFrame, ended: DataFrame) -> pa.Table:
    """The crown's nodes, completed by the subtrees below them."""
    digests = crown["node"].to_pylist()
    keys = _keys(digests)
    slots = SlotTable(keys)
    slot, size = slots.slots(keys), len(keys)

    def scatter(values, at: np.ndarray = slot) -> np.ndarray:
        out = np.zeros(size, np.int64)
        out[at] = values
        return out

    above = crown["above"].to_pylist()
    parent = scatter(slots.slots(_keys(a or _ROOT for a in above)))
    parent[slot[[a is None for a in above]]] = -1
    sums = grown.where("above is not null").groupBy("above").agg(F.count("*").alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_bytes").alias("saved"))
    sums = sums.toArrow()
    at = slots.slots(_keys(sums["above"].to_pylist()))
    depth, members, smallest = (scatter(crown[c].to_numpy()) for c in ("depth", "members", "conv_id"))
    saved = (members - 1) * scatter(crown["bytes"].to_numpy()) + scatter(sums["saved"].to_numpy(), at)
    totals = _totals(depth, parent, scatter(sums["n"].to_numpy(), at), scatter(sums["leaves"].to_numpy(), at), saved)
    found = {r.node: r.ends for r in ended.collect()}
    ends = np.empty(size, object)
    ends[slot] = [found.get(digest, ids_digest(())) for digest in digests]
    parent_ids = [None if p < 0 else int(smallest[p]) for p in parent]
    columns = smallest, depth, parent_ids, members, *totals, ends
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODES_ARROW)], schema=_NODES_ARROW)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    `turns` has the columns conv_id, turn, role and text; others are ignored. Turns
    are taken by ascending number, nulls first; those of one number in a fixed
    order. A null role or text counts as empty. `conversations` may name further
    conv_ids, which have no turns. Rows without a conv_id are left out. No
    conversations give no nodes.

    Columns: conv_id (the smallest of the conversations that start so); depth;
    parent_conv_id (the same of the node above, null for the root); n_convs;
    n_children; n_leaves (childless nodes in the subtree, itself included);
    saved_bytes (what storing each text of the subtree once saves, in UTF-8 bytes);
    ends_sha256 (of the ids that end here, in ascending order, joined by commas).

    Subtrees outside the crown fit in a task, see FEW and SHARE. The ids that end
    at one node pass through one task, since SHA-256 cannot be split, but are never
    held there. A task holds the digests of one conversation at a time.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    rows = turns.select("conv_id", "turn", turn.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    if conversations is not None:
        no_turn = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "digest", "bytes")]
        rows = rows.unionByName(conversations.select("conv_id", *no_turn))
    rows = rows.where("conv_id is not null")
    paths = stored(in_turn_order(rows, "digest").mapInArrow(_paths, _PATHS), "conversation_paths")

    crown = _crown(paths, max(FEW, int(paths.count() * SHARE)))
    shared = spark.sparkContext.broadcast(dict(zip(crown["node"].to_pylist(), crown["conv_id"].to_pylist())))

    @F.arrow_udf("int")
    def in_crown(path: pa.Array) -> pa.Array:
        """How many nodes of a path, from the root on, are in the crown."""
        nodes = shared.value
        return pa.array([next((i for i, n in enumerate(p) if n not in nodes), len(p)) for p in path.to_pylist()], pa.int32())

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, nodes = [], 0
        for batch in batches:
            held.append(batch)
            nodes += len(batch.column("path").flatten())
            if nodes >= TOGETHER:
                table = pa.Table.from_batches(held)
                whole = pc.index(table["top"], table["top"][-1]).as_py()
                if whole:
                    yield _subtrees(table[:whole], shared.value)
                held, nodes = table[whole:].to_batches(), 0
        if held:
            yield _subtrees(pa.Table.from_batches(held), shared.value)

    start = F.col("start")
    split = paths.withColumn("start", in_crown.asNondeterministic()("path"))
    below = split.where(start < F.size("path")).select(
        F.get("path", start).alias("top"), F.get("path", start - 1).alias("above"), "conv_id", start.cast("long").alias("start"),
        *(F.slice(c, start + 1, F.size("path")).alias(c) for c in ("path", "bytes")),
    )
    grown = stored(below.repartition("top").sortWithinPartitions("top").mapInArrow(grow, GROWN), "conversation_subtrees")
    if not len(crown):
        return grown.drop("above")
    ended = split.where(start == F.size("path")).select(F.get("path", start - 1).alias("node"), "conv_id")
    ended = ended.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_end_digests, "node binary, ends string")
    top = spark.createDataFrame(_crown_nodes(crown, grown, ended), NODES)
    return grown.drop("above").unionByName(top)
