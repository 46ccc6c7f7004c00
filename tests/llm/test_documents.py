"""Duplicate groups, classifiers, fingerprints, licences and domain scores on small and odd rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pitwall.llm import domain_scores as domains
from pitwall.llm import near_duplicates as duplicates
from pitwall.llm.common_words import COMMON_WORDS
from pitwall.llm.components import components
from pitwall.llm.domain_scores import domain_scores
from pitwall.llm.licences import find_licences, known_licences
from pitwall.llm.near_duplicates import near_duplicates
from pitwall.llm.quality import fit_quality
from pitwall.llm.spot_signatures import similar_sets, with_next, with_signatures
from pitwall.llm.toxicity import fit_toxicity
from tests.llm.conftest import PROSE, TEXTS

WORD = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _random_texts(number: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(300)]
    return [" ".join([rng.choice(COMMON_WORDS["en"]), *rng.choices(vocabulary, k=rng.randint(30, 90))]) for _ in range(number)]


def test_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(5)
    texts = _random_texts(60, 5)
    for text in texts[:20]:  # near copies on both sides of the threshold
        for _ in range(3):
            words = text.split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.class_id for r in sorted(found)] == root


def test_large_groups_of_copies_and_shared_passages(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "SMALL_BUCKET", 8)  # so that these rows fill buckets that are split to the last step
    rng = random.Random(6)
    passage, *texts = _random_texts(101, 6)
    group, long = list(range(100)), _random_texts(1, 7)[0] + " " + " ".join(_random_texts(4, 9))
    texts = [f"{passage} {text}" for text in texts]
    for _ in range(100):  # each has one word of its own, so all are near copies of each other
        words = long.split()
        words[rng.randrange(len(words))] = f"changed{rng.random()}"
        texts.append(" ".join(words))
        group.append(100)
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.class_id for r in sorted(found)] == group


def test_groups_and_links_close_to_the_threshold(spark):
    rng, texts, group, links = random.Random(12), [], [], []
    for text in _random_texts(400, 12):
        family = [text]
        for _ in range(3):
            words = text.split()
            for _ in range(len(words) // 45 + 1):
                words[rng.randrange(len(words))] = f"changed{rng.randrange(3)}"
            family.append(" ".join(words))
        family.append(family[1])  # an exact copy counts as a document of its own
        sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in family]
        near = [[len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets]
        root = list(range(len(family)))
        for a in range(len(family)):
            for b in range(a):
                if near[a][b]:
                    low, high = sorted((root[a], root[b]))
                    root = [low if r == high else r for r in root]
        group += [len(texts) + r for r in root]
        links += [sum(row) - 1 for row in near]
        texts += family
    found = sorted(near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert [r.class_id for r in found] == group
    assert [r.links for r in found] == links


def test_near_copies_within_a_family_of_texts_that_share_a_passage(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "SMALL_BUCKET", 8)  # so that the family fills large buckets
    rng = random.Random(11)

    def draw(number: int) -> list[str]:
        return [f"w{rng.randrange(10**6)}" for _ in range(number)]

    passage, texts, group = draw(165), [], []
    for n in range(400):  # any two are about 0.7 alike, and every tenth has a near copy at about 0.85
        own = draw(35)
        texts.append(" ".join(passage + own))
        group.append(len(texts) - 1)
        if n % 10 == 0:
            texts.append(" ".join(passage + own[:-16] + draw(16)))
            group.append(len(texts) - 2)
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.class_id for r in sorted(found)] == group


def test_duplicate_groups_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    groups = {r.doc_id: r.class_id for r in rows}
    assert len(rows) == len(TEXTS) + 2
    assert groups[0] == groups[1] == groups[2] == groups[None] == 0
    assert groups[3] == 3 and groups[4] == 4
    assert near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(61)} | {n: 100 for n in range(100, 160)}


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_classifiers_tell_held_out_texts_apart(spark, odd_docs, no_docs, fit):
    # Made-up marks stand for whatever tells the classes apart.
    texts = _random_texts(500, 8)
    marked = [(n, t if n % 2 else " ".join(w + " !!badword" * (i % 9 == 0) for i, w in enumerate(t.split())), n % 2) for n, t in enumerate(texts)]
    docs = spark.createDataFrame(marked, "doc_id long, text string, label int")
    model = fit(docs.select("doc_id", "text"), docs.select("doc_id", (1 - docs.label).alias("marked")), "marked")
    fresh = _random_texts(100, 9)
    scores = model.score(pa.array(fresh + [t + " !!badword and !!badword" * 5 for t in fresh]))
    assert ((scores >= 0.5) == (np.arange(200) >= 100)).mean() > 0.95
    odd = model.score(pa.array(TEXTS))
    assert len(odd) == len(TEXTS) and ((odd >= 0) & (odd <= 1)).all() and odd[0] == odd[1] and odd[3] == odd[4]
    nothing = fit(no_docs, docs.select("doc_id", "label"), "label")
    assert len(nothing.score(pa.array(["a", None]))) == 2


def test_signatures_and_next_rows(odd_docs, no_docs):
    rows = with_signatures(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]), "text", "own")
    found = {r.doc_id: r for r in with_next(rows, "doc_id", ["text", "own"]).collect()}
    assert sorted(found) == list(range(len(TEXTS)))
    for n in found:
        assert found[n].next_text == TEXTS[(n + 1) % len(TEXTS)]
        assert found[n].own and found[n].own == sorted(set(found[n].own))
    assert found[0].own == found[1].own and found[3].own == found[4].own
    assert set(found[0].own) & set(found[2].own)
    assert with_next(with_signatures(no_docs, "text", "own"), "doc_id", ["own"]).count() == 0


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_similar_sets_equal_comparing_all_pairs(spark, least):
    rng = random.Random(8)
    sets = [sorted(rng.sample(range(60), rng.randint(1, 30))) for _ in range(40)]
    for own in sets[:30]:  # near copies and equal ones
        sets += [sorted({*own[rng.randint(0, 3) :], *rng.sample(range(60, 90), rng.randint(0, 3))} or {1}) for _ in range(3)]
    first: dict[tuple, int] = {}
    for n, own in enumerate(sets):
        first.setdefault(tuple(own), n)
    expected = {}
    for (a, n), (b, m) in itertools.combinations(first.items(), 2):
        if (alike := len({*a} & {*b}) / len({*a} | {*b})) >= least:
            expected[min(n, m), max(n, m)] = pytest.approx(alike)
    df = spark.createDataFrame([*enumerate(sets), (None, [1]), (999, None)], "id long, own array<int>")
    got = similar_sets(df, "id", "own", least).collect()
    assert len(got) == len(expected) > 30 and {(r.left, r.right): r.likeness for r in got} == expected


def test_licences_are_found_in_any_form(spark, odd_docs, no_docs):
    known = known_licences(spark)
    mit = next(r.text for r in known.collect() if r.licence == "MIT" and len(r.text) > 500)
    form = mit.replace("<year> <copyright holders>", "2031 Some One").upper().replace("\n\n", "\n *  \n")
    docs = spark.createDataFrame([(1, form), (2, form + " but not quite")], "doc_id long, text string")
    assert {r.doc_id: r.licence for r in find_licences(docs, known).collect()} == {1: "MIT", 2: None}
    rows = find_licences(odd_docs, known).collect()
    assert len(rows) == len(TEXTS) + 2
    assert {r.doc_id: r.notices for r in rows if r.notices} == {10: ["MIT"]}
    assert find_licences(no_docs, known).count() == 0


def test_common_licences_are_known_in_full(spark):
    known = known_licences(spark)
    full = {(r.licence, r.text) for r in known.collect() if len(r.text) > 500}
    names = {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause", "CC0-1.0", "MIT"}
    assert names <= {name for name, _ in full}
    rows = [(n, text.upper(), name) for n, (name, text) in enumerate(sorted(full))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string")
    assert {r.doc_id: r.licence for r in find_licences(docs, known).collect()} == {n: name for n, _, name in rows}


def _paragraphs(text: str, width: int) -> str:
    wrapped = (textwrap.fill(" ".join(p.split()), width, break_on_hyphens=False, break_long_words=False) for p in re.split(r"\n\s*\n", text))
    return "\n\n".join(wrapped)


def test_licences_are_found_whatever_their_line_ends(spark):
    known = known_licences(spark)
    full = sorted({(r.licence, r.text) for r in known.collect() if len(r.text) > 500})
    rows = [(licence, _paragraphs(text, width)) for licence, text in full for width in (60, 100, 10**9)]
    mit = next(text for licence, text in full if licence == "MIT")
    body = mit[mit.index("Permission") :]
    notices = ["Copyright (c) 2019-2021 Ann Example and\nothers\n", "© 2020 Example GmbH. All rights reserved. ", "Copyright 1999, A. B.\n(c) 2003 C. D.\n\n"]
    rows += [("MIT", notice + body) for notice in notices]
    rows += [("MIT", "MIT License\n\n" + notice + body) for notice in notices]
    docs = spark.createDataFrame([(n, text) for n, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.licence for r in find_licences(docs, known).collect()}
    assert [found[n] for n in range(len(rows))] == [licence for licence, _ in rows]


@pytest.mark.parametrize("frequent, block", [(1, 400), (20, 1000), (1024, 1 << 20)])
def test_domain_losses_equal_plain_counts_without_the_document_itself(spark, monkeypatch, frequent, block):
    monkeypatch.setattr(domains, "PART_TOKENS", 500)  # so that the model has several parts
    monkeypatch.setattr(domains, "FREQUENT", frequent)
    monkeypatch.setattr(domains, "BLOCK_TOKENS", block)
    texts, end, vocabulary = [*_random_texts(40, 3), "", PROSE], 49_407, 49_408
    tokenizer = Tokenizer.from_file(WORD)
    ids = [[end, *tokenizer.encode(t, add_special_tokens=False).ids, end] for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in domain_scores(docs, docs.where("doc_id < 9"), WORD, vocabulary, end).collect()}
    assert len(found) == len(texts)
    target_size = sum(len(i) - 1 for i in ids[:9])
    for name, counted in (("target_loss", ids[:9]), ("background_loss", ids)):
        scale = target_size / sum(len(i) - 1 for i in counted)
        for n, i in enumerate(ids):
            others = [other for m, other in enumerate(counted) if m != n]
            size = scale * sum(len(other) - 1 for other in others)
            single = Counter(token for other in others for token in other[1:])
            pairs = Counter(pair for other in others for pair in zip(other[:-1], other[1:], strict=True))
            loss = 0.0
            for a, b in zip(i[:-1], i[1:], strict=True):
                alone = (scale * single[b] + 1) / (size + vocabulary)
                loss -= math.log((scale * pairs[a, b] + 4 * alone) / (scale * single[a] + 4))
            assert found[n][name] == pytest.approx(loss / (len(i) - 1), rel=1e-5)


def test_domain_scores_prefer_the_target(spark, odd_docs, no_docs):
    texts = [PROSE] * 20 + _random_texts(60, 4)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = defaultdict(list)
    for r in domain_scores(docs, docs.where("doc_id < 20"), WORD, 49_408, 49_407).collect():
        assert abs(r.target_loss - r.background_loss - r.difference) < 1e-9
        scores[r.doc_id < 20].append(r.difference)
    assert max(scores[True]) < 0 < min(scores[False])
    odd = domain_scores(odd_docs, docs.limit(0), WORD, 49_408, 49_407).collect()
    assert len(odd) == len(TEXTS) + 2 and all(np.isfinite(r.difference) for r in odd)
    assert domain_scores(no_docs, docs, WORD, 49_408, 49_407).count() == 0
