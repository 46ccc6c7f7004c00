"""Repair and prefixes of conversations against trying and comparing all. The chat turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from pitwall.llm import prefix_trie
from pitwall.llm.conversation_repair import apply_audit, cheapest_audit, faults_of, repair_conversations
from pitwall.llm.perfect_hash import SlotTable, distinct_keys
from pitwall.llm.prefix_trie import ids_digest

SOUND = re.compile("(s?(ua)+)?")


def _every_repair(roles, texts, longest):
    """(cost, audit) of every string of edits that gives a sound conversation, by trying them all."""
    faults = faults_of(roles, texts)
    for size in range(longest + 1):
        for audit in itertools.product("DIKR", repeat=size):
            if size - audit.count("I") != len(roles):
                continue
            for choice in itertools.product("ua", repeat=sum(e in "IR" for e in audit)):
                cost, turn, given, initials, allowed = 0, 0, iter(choice), "", True
                for edit in audit:
                    cost += {"D": 4, "I": 3, "K": 0, "R": 3}[edit]
                    if edit in "KR":
                        allowed &= faults[turn] not in ("blank", "duplicate")
                        cost += 3 * (faults[turn] == "truncated")
                    if edit != "D":
                        initials += (roles[turn][:1] or "-") if edit == "K" else next(given)
                    turn += edit != "I"
                if allowed and SOUND.fullmatch(initials):
                    yield cost, "".join(audit)


def test_audits_equal_the_best_of_all_edits():
    rng = random.Random(2)
    for _ in range(150):
        n = rng.randint(0, 4)
        roles = rng.choices(["system", "user", "assistant", "tool", ""], [1, 3, 3, 1, 0.3], k=n)
        texts = rng.choices(["Yes.", "No!", "Cut", " ", "", "Why? "], k=n)
        cost, audit = cheapest_audit([(r[:1], f) for r, f in zip(roles, faults_of(roles, texts))])
        assert (cost, audit) == min(_every_repair(roles, texts, n + 2))


def test_long_conversations_become_sound():
    rng = random.Random(3)
    roles = rng.choices(["system", "user", "assistant"], k=3000)
    texts = [f"{n}." for n in range(3000)]
    _, audit = cheapest_audit([(r[0], f) for r, f in zip(roles, faults_of(roles, texts))])
    new_roles, _ = apply_audit(audit, roles, texts)
    assert SOUND.fullmatch("".join(r[0] for r in new_roles))


def test_repair_of_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 3, "assistant", "Hi."), (1, 3, "assistant", "Hi."),
        (2, None, "system", "Be brief."), (2, 1, None, "What?"), (2, 2, "assistant", None),
        (3, 5, "user", "\t"), (None, 0, "user", "Lost."), (4, 2**40, "user", "Is that"),
    ]
    schema = "conv_id long, turn long, role string, text string, cost string"
    df = spark.createDataFrame([(*r, "x") for r in rows], schema).repartition(3)
    got = {r.conv_id: (*r[1:8], [tuple(t) for t in r.repaired]) for r in repair_conversations(df).collect()}
    assert got == {
        1: (2, 0, 1, 0, 1, 4, "KKD", [("user", "Hello."), ("assistant", "Hi.")]),
        2: (0, 1, 0, 0, 2, 10, "KIRD", [("system", "Be brief."), ("user", ""), ("assistant", "What?")]),
        3: (0, 1, 0, 0, 0, 4, "D", []),
        None: (0, 0, 0, 0, 0, 3, "KI", [("user", "Lost."), ("assistant", "")]),
        4: (0, 0, 0, 1, 0, 4, "D", []),
    }
    assert repair_conversations(df.limit(0)).collect() == []


def _trie(conversations):
    """Every node with its measures, found by comparing all beginnings."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for start, members in nodes.items():
        below = [n for n in nodes if n[: len(start)] == start]
        children = [n for n in below if len(n) == len(start) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in nodes if m)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ended = sorted(m for m in members if len(conversations[m]) == len(start))
        parent = min(nodes[start[:-1]]) if start else None
        rows.append((min(members), len(start), parent, len(members), len(children), len(leaves), saved, ids_digest(ended)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("few, together", [(0, 1), (3, 5), (10**6, 10**6)])
def test_trie_equals_comparing_all_beginnings(spark, monkeypatch, few, together):
    monkeypatch.setattr(prefix_trie, "FEW", few)
    monkeypatch.setattr(prefix_trie, "TOGETHER", together)
    rng = random.Random(4)
    talks = {n: [(rng.choice("us"), rng.choice(["Hé", "No", ""])) for _ in range(rng.choice([0, 1, 2, 3, 6]))] for n in range(120)}
    talks |= {n: [("user", "Same")] * 3 for n in range(200, 230)}
    rows = [(n, i or None, r, t or None, 1) for n, turns in talks.items() for i, (r, t) in enumerate(turns)]
    df = spark.createDataFrame([*rows, (None, 1, "user", "Lost", 1)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(n,) for n in talks], "conv_id long")
    got = prefix_trie.prefix_trie(df.repartition(4), ids)
    assert sorted(map(tuple, got.collect()), key=str) == _trie(talks)
    assert prefix_trie.prefix_trie(df.limit(0)).collect() == []


def test_slots_are_perfect_and_unknown_keys_have_none():
    keys = distinct_keys(np.random.default_rng(1).integers(0, 2**64, (5000, 2), np.uint64))
    table = SlotTable(keys[:4000])
    assert sorted(table.slots(keys[:4000])) == list(range(4000))
    assert (table.slots(keys[4000:]) == -1).all()
    assert len(SlotTable(keys[:0]).slots(keys[:0])) == 0
