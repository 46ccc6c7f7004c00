"""Toxicity by a convolutional text classifier.

Words are looked up in one hashed embedding table, by themselves and by their
first bytes, so inflected forms of a word share what is learned. Filters over
one, two and three words in a row are max-pooled over the whole text. Decision
thresholds are calibrated for each language on texts kept apart from training;
the language is told from the text's own common words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.common_words import COMMON_WORDS
from pitwall.llm.features import Run, prefix_hashes, runs, words
from pitwall.llm.training import Adam, labelled_texts, sigmoid

WIDTHS = (1, 2, 3)
_BUCKETS = 1 << 17
_SIZE = 8
_FILTERS = 8
_PREFIX_BYTES = 4
_LANGUAGES = tuple(COMMON_WORDS)


def _common_hashes() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of common words, sorted, with the number of their language; words of several languages count for none."""
    lists = [next(runs(pa.array([" ".join(COMMON_WORDS[name])]))) for name in _LANGUAGES]
    hashes = np.concatenate([words(run).hashes for run in lists])
    owner = np.concatenate([np.full(len(words(run).hashes), n) for n, run in enumerate(lists)])
    unique, first, number = np.unique(hashes, return_index=True, return_counts=True)
    return unique[number == 1], owner[first][number == 1]


@dataclass
class Tokens:
    """Embedding buckets of the words of some texts, where each text begins (and the last ends), and its language."""

    buckets: np.ndarray
    bounds: np.ndarray
    language: np.ndarray


def tokenize(run: Run) -> Tokens:
    """Buckets of every word and of its first bytes. Texts in no known language get the number after the last."""
    found = words(run)
    word = (found.hashes % np.uint64(_BUCKETS)).astype(np.int32)
    prefix = (prefix_hashes(run, found, _PREFIX_BYTES) % np.uint64(_BUCKETS)).astype(np.int32)
    hashes, owner = _COMMON
    at = np.minimum(np.searchsorted(hashes, found.hashes), len(hashes) - 1)
    hit = hashes[at] == found.hashes
    votes = np.bincount(found.text[hit] * len(_LANGUAGES) + owner[at[hit]], minlength=len(run) * len(_LANGUAGES))
    votes = votes.reshape(len(run), -1)
    language = np.where(votes.any(axis=1), votes.argmax(axis=1), len(_LANGUAGES))
    return Tokens(np.stack([word, prefix], axis=1), np.searchsorted(found.text, np.arange(len(run) + 1)), language)


_COMMON = _common_hashes()


@dataclass
class ToxicityModel:
    """Fitted weights; `None` when there was nothing to learn from, which scores every text 0."""

    weights: dict[str, np.ndarray] | None
    thresholds: np.ndarray | None = None

    def score(self, texts: pa.Array) -> np.ndarray:
        """Toxicity from 0 to 1, where 0.5 is the threshold of the text's language."""
        if self.weights is None:
            return np.zeros(len(texts))
        scores = []
        for run in runs(texts, lower=True):
            tokens = tokenize(run)
            logits, *_ = _forward(self.weights, tokens.buckets, tokens.bounds)
            scores.append(sigmoid(logits - self.thresholds[tokens.language]))
        return np.concatenate(scores).astype(np.float64) if scores else np.zeros(0)


def _forward(w: dict[str, np.ndarray], buckets: np.ndarray, bounds: np.ndarray):
    """Logits of the texts, their pooled filters, and the word at which each filter peaks."""
    number, longest = len(bounds) - 1, max(WIDTHS)
    pooled = np.zeros((number, _FILTERS * len(WIDTHS)), np.float32)
    peaks = np.full(pooled.shape, -1, np.int64)
    if len(buckets):
        embedded = w["embedding"][buckets[:, 0]] + w["embedding"][buckets[:, 1]]
        full = np.flatnonzero(np.diff(bounds) > 0)
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(buckets))
        embedded = np.vstack([embedded, np.zeros((longest, _SIZE), np.float32)])
        for n, width in enumerate(WIDTHS):
            own = slice(n * _FILTERS, (n + 1) * _FILTERS)
            values = embedded[: len(buckets)] @ w[f"filter{width}"][:_SIZE]
            for k in range(1, width):
                part = embedded[k : len(buckets) + k] @ w[f"filter{width}"][k * _SIZE : (k + 1) * _SIZE]
                part[left <= k] = 0  # beyond the end of the text
                values += part
            top = np.maximum.reduceat(values, bounds[:-1][full], axis=0)
            pooled[full, own] = np.maximum(top + w["filter_bias"][own], 0)
            peaks[full, own] = _first_peaks(values, top, bounds, full)
    return pooled @ w["score"] + w["bias"][0], pooled, peaks


def _first_peaks(values, top, bounds, full) -> np.ndarray:
    """Positions at which each text's filters first reach their maximum."""
    sizes = np.diff(bounds)[full]
    of = np.repeat(np.arange(len(full)), sizes)
    found = np.zeros(top.shape, np.int64)
    for column in range(top.shape[1]):
        at = np.flatnonzero(values[:, column] == top[of, column])
        _, first = np.unique(of[at], return_index=True)
        found[:, column] = at[first]
    return found


def _gradients(w, tokens: np.ndarray, bounds: np.ndarray, positive: np.ndarray) -> dict[str, np.ndarray]:
    logits, pooled, peaks = _forward(w, tokens, bounds)
    error = ((sigmoid(logits) - positive) / len(positive)).astype(np.float32)
    out = {k: np.zeros_like(v) for k, v in w.items() if k != "score"}
    out["score"], out["bias"][0] = pooled.T @ error, error.sum()
    into = error[:, None] * w["score"] * (pooled > 0)
    out["filter_bias"] = into.sum(0)
    for n, width in enumerate(WIDTHS):
        for column in range(_FILTERS):
            at, slope = peaks[:, n * _FILTERS + column], into[:, n * _FILTERS + column]
            live = np.flatnonzero((slope != 0) & (at >= 0))
            for k in range(width):
                rows = live[at[live] + k < bounds[1:][live]]
                pair, part = tokens[at[rows] + k], slice(k * _SIZE, (k + 1) * _SIZE)
                out[f"filter{width}"][part, column] += slope[rows] @ (
                    w["embedding"][pair[:, 0]] + w["embedding"][pair[:, 1]]
                )
                step = slope[rows, None] * w[f"filter{width}"][part, column]
                np.add.at(out["embedding"], pair[:, 0], step)
                np.add.at(out["embedding"], pair[:, 1], step)
    return out


def _association(tokens: np.ndarray, bounds: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Smoothed log odds of each bucket between texts of both classes."""
    of = np.repeat(np.arange(len(positive)), np.diff(bounds))
    counts = np.zeros((2, _BUCKETS))
    for column in range(tokens.shape[1]):
        seen = np.unique(of * _BUCKETS + tokens[:, column])
        for value in (0, 1):
            counts[value] += np.bincount(seen[positive[seen // _BUCKETS] == value] % _BUCKETS, minlength=_BUCKETS)
    total = np.array([(~positive).sum(), positive.sum()]) + 2.0
    return np.log((counts[1] + 2) / total[1]) - np.log((counts[0] + 2) / total[0])


def _thresholds(logits: np.ndarray, positive: np.ndarray, language: np.ndarray, share: float) -> np.ndarray:
    """The logit that makes fewest errors in each language, with classes as common as among all labelled rows."""
    weight = np.where(positive, share / max(positive.mean(), 1e-9), (1 - share) / max(1 - positive.mean(), 1e-9))

    def best(mine: np.ndarray) -> float:
        order = np.argsort(logits[mine])
        value, toxic, size = logits[mine][order], positive[mine][order], weight[mine][order]
        missed = np.concatenate([[0], np.cumsum(size * toxic)])
        wrong = missed + np.concatenate([np.cumsum((size * ~toxic)[::-1])[::-1], [0]])
        edges = np.concatenate([[value[0] - 2], (value[1:] + value[:-1]) / 2, [value[-1] + 2]])
        least = np.flatnonzero(wrong <= wrong.min() + 1e-9)
        return float(edges[least[len(least) // 2]])

    overall = best(np.ones(len(logits), bool))
    out = np.full(len(_LANGUAGES) + 1, overall)
    for number in range(len(_LANGUAGES)):
        mine = language == number
        if min((mine & positive).sum(), (mine & ~positive).sum()) >= 20:
            out[number] = best(mine)
    return out


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 3000, rounds: int = 6
) -> ToxicityModel:
    """Learn from at most `per_class` documents of each class that are not held out.

    A fifth of them calibrates the thresholds. Languages with few examples use
    the threshold of all languages together.
    """
    sample = labelled_texts(docs, labels, label, per_class)
    if not sample.learnable():
        return ToxicityModel(None)
    parts = [tokenize(run) for run in runs(sample.texts, lower=True)]
    tokens = np.concatenate([p.buckets for p in parts])
    sizes = np.concatenate([np.diff(p.bounds) for p in parts])
    language = np.concatenate([p.language for p in parts])
    bounds = np.concatenate([[0], np.cumsum(sizes)])

    def take(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = sizes[rows]
        ends = np.concatenate([[0], np.cumsum(own)])
        return tokens[np.repeat(bounds[rows] - ends[:-1], own) + np.arange(ends[-1])], ends

    rng = np.random.default_rng(11)
    order = rng.permutation(len(sizes))
    apart, fitted = order[: len(order) // 5], order[len(order) // 5 :]
    filters = _FILTERS * len(WIDTHS)
    w = {f"filter{n}": rng.standard_normal((n * _SIZE, _FILTERS)).astype(np.float32) * 0.2 for n in WIDTHS}
    w["embedding"] = rng.standard_normal((_BUCKETS, _SIZE)).astype(np.float32) * 0.02
    # Start from how each word is spread over the classes, which the filters read from the first place.
    w["embedding"][:, 0] = _association(*take(fitted), sample.positive[fitted]) / 2
    for n in WIDTHS:
        w[f"filter{n}"][0 :: _SIZE, : _FILTERS // 2] = 0.7
    w |= {"filter_bias": np.full(filters, -0.5, np.float32), "bias": np.full(1, -1, np.float32)}
    w["score"] = np.full(filters, 0.2, np.float32)
    optimiser = Adam(w, 0.01)
    for _ in range(rounds):
        for batch in np.array_split(rng.permutation(fitted), max(1, len(fitted) // 200)):
            optimiser.update(_gradients(w, *take(batch), sample.positive[batch]))
    if not len(apart):
        apart = fitted
    logits, *_ = _forward(w, *take(apart))
    return ToxicityModel(w, _thresholds(logits, sample.positive[apart], language[apart], sample.share))
