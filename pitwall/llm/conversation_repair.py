"""Repair the structure of conversations with the fewest and cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn, or is empty. Edits turn any other into one: keep a turn (K),
give it the user or assistant role (R), delete it (D), or insert an empty user
or assistant turn (I). An audit is the string of these letters, in order.

The edits form a lattice: a node is the number of turns read and the role last
written. Which roles may follow is fixed by that node, so an audit says exactly
what was done. Two searches by cost, one from the start and one from the end,
meet in the middle. All crossings of least cost are finished, and of their
audits the one that comes first in ASCII order is taken.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.conversations import each_conversation, in_turn_order

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
BLANK = " \t\n\x0b\x0c\r"

# What was written last: nothing, a system, a user or an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_ENDS = (_NOTHING, _ASSISTANT)
# The user or assistant turn that may come next.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}

Edges = tuple[tuple[tuple[int, str, int, int], ...], ...]


def _after_keeping(last: int, initial: str) -> int | None:
    if initial == "s":
        return _SYSTEM if last == _NOTHING else None
    following = _NEXT[last]
    return following if initial == _ROLE[following][0] else None


@cache
def _edges(initial: str | None, fault: str | None) -> tuple[Edges, Edges]:
    """Edits at a turn with this role initial and fault, or after the last turn (None).

    Two tables: the edits that leave each node and those that reach it. An edit
    is (cost, letter, turns read, role written last at its other end).
    """
    leaving: list[list] = [[] for _ in _NEXT]
    reaching: list[list] = [[] for _ in _NEXT]

    def add(cost: int, letter: str, read: int, last: int, then: int) -> None:
        leaving[last].append((cost, letter, read, then))
        reaching[then].append((cost, letter, read, last))

    for last, following in enumerate(_NEXT):
        add(INSERT, "I", 0, last, following)
        if initial is None:
            continue
        add(DELETE, "D", 1, last, last)
        if fault in ("blank", "duplicate"):
            continue
        extra = TRUNCATED if fault == "truncated" else 0
        kept = _after_keeping(last, initial)
        if kept is not None:
            add(KEEP + extra, "K", 1, last, kept)
        add(REROLE + extra, "R", 1, last, following)
    return tuple(map(tuple, leaving)), tuple(map(tuple, reaching))


def cheapest_audit(turns: Sequence[tuple[str, str | None]]) -> tuple[int, str]:
    """The least cost of repairing turns given as (role initial, fault), and its audit."""
    here = [_edges(initial, fault) for initial, fault in turns]
    here.append(_edges(None, None))
    size = len(turns)

    def forward(read: int, last: int) -> Iterator[tuple[int, str, tuple[int, int]]]:
        for cost, letter, more, then in here[read][0][last]:
            yield cost, letter, (read + more, then)

    def backward(read: int, last: int) -> Iterator[tuple[int, str, tuple[int, int]]]:
        for cost, letter, more, before in here[read][1][last]:
            if not more:
                yield cost, letter, (read, before)
        if read:
            for cost, letter, more, before in here[read - 1][1][last]:
                if more:
                    yield cost, letter, (read - 1, before)

    # Of equal costs the node further along its search comes first: keeping a turn
    # costs nothing, so only then is a node's audit final when it is taken.
    labels = ({(0, _NOTHING): (0, "")}, {(size, end): (0, "") for end in _ENDS})
    heaps = ([(0, 0, _NOTHING)], [(0, -size, end) for end in _ENDS])
    final: tuple[dict, dict] = ({}, {})
    least = 0 if size == 0 else None

    def take(side: int) -> None:
        """Settle the cheapest open node of one search and label its neighbours."""
        nonlocal least
        mine, other, steps = labels[side], labels[1 - side], (backward if side else forward)
        _, read, last = heappop(heaps[side])
        node = abs(read), last
        if node in final[side]:
            return
        cost, audit = final[side][node] = mine[node]
        for step, letter, then in steps(*node):
            label = cost + step, (letter + audit if side else audit + letter)
            if then not in mine or label < mine[then]:
                mine[then] = label
                heappush(heaps[side], (label[0], -then[0] if side else then[0], then[1]))
                if then in other and (least is None or label[0] + other[then][0] < least):
                    least = label[0] + other[then][0]

    for side in (0, 1, 1):  # the start and both ends
        take(side)
    while heaps[0] and heaps[1] and (least is None or heaps[0][0][0] + heaps[1][0][0] <= least):
        take(int(heaps[1][0][0] < heaps[0][0][0]))
    audits = []
    for node, (cost, before) in final[0].items():
        for step, letter, then in [(0, "", node), *forward(*node)]:
            if then in final[1] and cost + step + final[1][then][0] == least:
                audits.append(before + letter + final[1][then][1])
    return least, min(audits)


def faults_of(roles: Sequence[str], texts: Sequence[str]) -> list[str | None]:
    """The first fault of every turn: blank, duplicate (role and text seen before), truncated, or None."""
    seen, faults = set(), []
    for turn in zip(roles, texts):
        text = turn[1].rstrip(BLANK)
        if not text:
            faults.append("blank")
        elif turn in seen:
            faults.append("duplicate")
        else:
            faults.append(None if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def apply_audit(audit: str, roles: Sequence[str], texts: Sequence[str]) -> tuple[list[str], list[str]]:
    """Roles and texts of the repaired conversation."""
    last, turns, new_roles, new_texts = _NOTHING, iter(zip(roles, texts)), [], []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        last = _after_keeping(last, role[:1]) if letter == "K" else _NEXT[last]
        new_roles.append(role if letter == "K" else _ROLE[last])
        new_texts.append(text)
    return new_roles, new_texts


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_SCHEMA = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()), ("repaired", _TURNS)])
REPAIRED = f"conv_id long, {', '.join(f'{c} long' for c in _COUNTS)}, audit string, repaired array<struct<role: string, text: string>>"


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, roles, texts, ends = [], [], [], [0]
    for last_of_batch, (ids, turns, old_roles, old_texts) in each_conversation(batches):
        faults = faults_of(old_roles, old_texts)
        initials = [role[:1] for role in old_roles]
        cost, audit = cheapest_audit(list(zip(initials, faults)))
        new_roles, new_texts = apply_audit(audit, old_roles, old_texts)
        roles += new_roles
        texts += new_texts
        ends.append(len(roles))
        known, count = {t for t in turns if t is not None}, Counter(faults)
        gaps = max(known) - min(known) + 1 - len(known) if known else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        rows.append((ids[0], gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, audit))
        if last_of_batch:
            both = pa.StructArray.from_arrays([pa.array(roles, pa.string()), pa.array(texts, pa.string())], fields=list(_TURNS.value_type))
            columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), _SCHEMA)]
            repaired = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), both).cast(_TURNS)
            yield pa.RecordBatch.from_arrays([*columns, repaired], schema=_SCHEMA)
            rows, roles, texts, ends = [], [], [], [0]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest audit and the repaired turns.

    `turns` has the columns conv_id, turn, role and text; others are ignored. Turns
    are taken by ascending number, nulls first, then by role and text. A null role
    or text counts as one space. Repeated rows are duplicates, and rows without a
    conv_id are one conversation. An empty table gives an empty one.

    Columns: conv_id; gaps (missing turn numbers between the first and the last);
    blank, duplicate, truncated (turns by their first fault); illegal (neighbours
    whose roles do not follow each other); cost; audit; repaired (role and text of
    every turn). A task holds one conversation at a time.
    """
    filled = turns.select("conv_id", "turn", "role", "text").fillna(" ", ["role", "text"])
    return in_turn_order(filled, "role", "text").mapInArrow(_repair, REPAIRED)
