"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of about 64 words; only the document has a
label. Every passage is encoded from how its characters follow one another and
how often words repeat. A gated attention layer learns which passages tell the
label, and the attention-weighted mean of the passages is classified.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.features import Run, runs, words
from pitwall.llm.training import Adam, labelled_texts, sigmoid

PASSAGE_WORDS = 64
_KINDS = 16
_INPUTS = _KINDS * _KINDS + 3
_HIDDEN, _GATE = 24, 12


def _byte_kinds() -> np.ndarray:
    """Sort bytes into 16 kinds: letters by case, digits, blanks, and the commoner marks apart."""
    kinds = np.full(256, 15, np.int64)
    kinds[ord("a") : ord("z") + 1] = 0
    kinds[ord("A") : ord("Z") + 1] = 1
    kinds[ord("0") : ord("9") + 1] = 2
    kinds[128:] = 3
    for number, marks in enumerate((" ", "\n\r", ".", ",", "!?", "|", "*#", "$%&", ";:", "\"'", "()[]{}<>"), 4):
        for mark in marks:
            kinds[ord(mark)] = number
    return kinds


_KIND = _byte_kinds()


def encode_passages(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the text each belongs to. Every text has at least one passage."""
    found = words(run)
    first_word = np.searchsorted(found.text, np.arange(len(run)))
    position = np.arange(len(found.text)) - first_word[found.text]
    # A text's first passage begins with the text, not with its first word.
    opens = (position % PASSAGE_WORDS == 0) & (position > 0)
    text = np.concatenate([np.arange(len(run)), found.text[opens]])
    start = np.concatenate([run.bounds[:-1], found.start[opens]])
    order = np.lexsort((start, text))
    text, start = text[order], start[order]
    size = np.diff(np.append(start, len(run.data)))
    passage = np.repeat(np.arange(len(start)), size)
    kinds = _KIND[run.data]
    pairs = passage[1:] * (_KINDS * _KINDS) + kinds[:-1] * _KINDS + kinds[1:]
    counts = np.bincount(pairs[passage[1:] == passage[:-1]], minlength=len(start) * _KINDS * _KINDS)
    features = np.zeros((len(start), _INPUTS), np.float32)
    features[:, :-3] = np.sqrt(counts.reshape(len(start), -1) / np.maximum(size, 1)[:, None])
    if len(found.start):
        of_word = passage[found.start]
        again = np.zeros(len(found.start))
        again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (found.text[1:] == found.text[:-1])
        number = np.maximum(np.bincount(of_word, minlength=len(start)), 1)
        features[:, -3] = np.bincount(of_word, again, minlength=len(start)) / number
        features[:, -2] = np.minimum(size / number, 40) / 40
    features[:, -1] = size == 0
    return features, text


@dataclass
class QualityModel:
    """Fitted weights; `None` when there was nothing to learn from, which scores every text 0.5."""

    weights: dict[str, np.ndarray] | None
    shift: float = 0.0

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that a text is of good quality."""
        if self.weights is None:
            return np.full(len(texts), 0.5)
        scores = [sigmoid(_forward(self.weights, *encode_passages(run), len(run))[0] + self.shift) for run in runs(texts)]
        return np.concatenate(scores).astype(np.float64) if scores else np.zeros(0)


def _forward(w: dict[str, np.ndarray], x: np.ndarray, text: np.ndarray, number: int):
    """Logits of the texts, with what the gradients need. `text` ascends and names every text."""
    first = np.searchsorted(text, np.arange(number))
    hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
    content, gate = np.tanh(hidden @ w["content"]), sigmoid(hidden @ w["gate"])
    weight = (content * gate) @ w["attention"]
    weight = np.exp(weight - np.maximum.reduceat(weight, first)[text])
    weight /= np.add.reduceat(weight, first)[text]
    bag = np.add.reduceat(hidden * weight[:, None], first)
    return bag @ w["score"] + w["bias"][0], hidden, content, gate, weight, bag


def _gradients(w, x, text, positive, class_weight) -> dict[str, np.ndarray]:
    logits, hidden, content, gate, weight, bag = _forward(w, x, text, len(positive))
    error = (sigmoid(logits) - positive) * class_weight / len(positive)
    from_bag = error[text][:, None] * w["score"]
    into_weight = (hidden * from_bag).sum(1)
    first = np.searchsorted(text, np.arange(len(positive)))
    into_weight = weight * (into_weight - np.add.reduceat(weight * into_weight, first)[text])
    into_content = into_weight[:, None] * w["attention"] * gate * (1 - content**2)
    into_gate = into_weight[:, None] * w["attention"] * content * gate * (1 - gate)
    into_hidden = weight[:, None] * from_bag + into_content @ w["content"].T + into_gate @ w["gate"].T
    into_hidden *= 1 - hidden**2
    return {
        "encode": x.T @ into_hidden,
        "encode_bias": into_hidden.sum(0),
        "content": hidden.T @ into_content,
        "gate": hidden.T @ into_gate,
        "attention": (content * gate).T @ into_weight,
        "score": bag.T @ error,
        "bias": np.array([error.sum()], np.float32),
    }


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 3000, steps: int = 400
) -> QualityModel:
    """Learn from at most `per_class` documents of each class that are not held out."""
    sample = labelled_texts(docs, labels, label, per_class)
    if not sample.learnable():
        return QualityModel(None)
    made = [(encode_passages(run), len(run)) for run in runs(sample.texts)]
    before = np.cumsum([0, *(number for _, number in made)])
    x = np.concatenate([features for (features, _), _ in made])
    text = np.concatenate([of + shift for ((_, of), _), shift in zip(made, before, strict=False)])
    ends = np.searchsorted(text, np.arange(len(sample.positive) + 1))
    rng = np.random.default_rng(7)
    shapes = {"encode": (_INPUTS, _HIDDEN), "content": (_HIDDEN, _GATE), "gate": (_HIDDEN, _GATE)}
    w = {k: (rng.standard_normal(s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
    w |= {"attention": rng.standard_normal(_GATE).astype(np.float32) / 4, "encode_bias": np.zeros(_HIDDEN, np.float32)}
    w |= {"score": rng.standard_normal(_HIDDEN).astype(np.float32) / 4, "bias": np.zeros(1, np.float32)}
    share = sample.positive.mean()
    balance = np.where(sample.positive, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    optimiser = Adam(w, 0.01)
    for _ in range(steps):
        batch = np.sort(rng.choice(len(sample.positive), min(256, len(sample.positive)), replace=False))
        sizes = ends[batch + 1] - ends[batch]
        rows = np.repeat(ends[batch] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        of = np.repeat(np.arange(len(batch)), sizes)
        optimiser.update(_gradients(w, x[rows], of, sample.positive[batch], balance[batch]))
    # Classes were learned as if equally common; shift to their shares among all labelled rows.
    common = min(max(sample.share, 1e-3), 1 - 1e-3)
    return QualityModel(w, float(np.log(common / (1 - common))))
