"""Removal of repeated passages against comparing all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pitwall.llm import repeated_passages
from pitwall.llm.repeated_passages import without_repeated_passages
from pitwall.llm.suffix_automaton import SuffixAutomaton


def _kept(texts, length):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    seen = Counter(tuple(w[i : i + length]) for w in texts for i in range(len(w) - length + 1))
    out = []
    for words in texts:
        starts = [i for i in range(len(words) - length + 1) if seen[tuple(words[i : i + length])] > 1]
        gone = {i + k for i in starts for k in range(length)}
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def _check(spark, texts, length):
    rows = [(n, text, 1) for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words int").repartition(3)
    got = sorted(map(tuple, without_repeated_passages(df, length).collect()))
    assert got == [(n, *row) for n, row in enumerate(_kept(texts, length))]


@pytest.mark.parametrize("shard_bytes", [300, 10**6])
def test_passages_equal_comparing_all_windows(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(repeated_passages, "BUCKET", 100)
    monkeypatch.setattr(repeated_passages, "AUTOMATON_WORDS", 30)
    rng = random.Random(6)
    passage = [str(n) for n in range(12)]
    texts = []
    for _ in range(60):
        words = rng.choices(["é", "a\x1cb", "no\xa0break", "c"], k=rng.randint(0, 12))
        words[3:3] = passage[rng.randint(0, 4) : rng.randint(5, 12)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    _check(spark, [*texts, None, "", " ", "x " * 50], 5)


def test_odd_documents(spark, odd_docs, no_docs):
    rows = [r.text for r in odd_docs.select("text").collect()]
    got = sorted(tuple(r)[1:] for r in without_repeated_passages(odd_docs).collect())
    assert got == sorted(_kept(rows, 35))
    assert without_repeated_passages(no_docs).collect() == []


def test_automaton_knows_exactly_the_runs_of_its_passages():
    rng = random.Random(7)
    for _ in range(300):
        passages = [rng.choices([b"a", b"b", b"c"], k=rng.randint(0, 9)) for _ in range(3)]
        words, least = rng.choices([b"a", b"b", b"c"], k=20), rng.randint(1, 4)
        runs = {tuple(p[i : i + least]) for p in passages for i in range(len(p) - least + 1)}
        expected = {i + k for i in range(len(words) - least + 1) if tuple(words[i : i + least]) in runs for k in range(least)}
        spans = list(SuffixAutomaton(passages).known_spans(words, least))
        assert {i for a, b in spans for i in range(a, b)} == expected
