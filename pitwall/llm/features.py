"""Word hashes and byte statistics of many texts at once, straight from Arrow buffers.

The functions work on the concatenated UTF-8 bytes of a batch of texts, so a
batch costs a few passes of array operations and no work per text or word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in runs of about so many bytes, which bounds the arrays made from them.
RUN_BYTES = 4_000_000

_HASH_FACTOR = np.uint64(0x100000001B3)


def _word_bytes() -> np.ndarray:
    """True for bytes that belong to words: ASCII letters and digits, and all bytes of longer characters."""
    table = np.zeros(256, bool)
    for first, last in (("0", "9"), ("A", "Z"), ("a", "z")):
        table[ord(first) : ord(last) + 1] = True
    table[128:] = True
    return table


_IN_WORD = _word_bytes()


@dataclass
class Run:
    """Some whole texts: their bytes one after the other, and where each begins (and the last ends)."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def runs(texts: pa.Array, lower: bool = False) -> Iterator[Run]:
    """Cut a string array into runs of whole texts; nulls count as empty texts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if lower:
        texts = pc.utf8_lower(texts)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + RUN_BYTES, side="right")) - 1)
        yield Run(data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at])
        at = end


@dataclass
class Words:
    """The words of a run in order: a 64-bit hash, the text each is in, and its first byte's position."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray


def words(run: Run) -> Words:
    """Hash every word (letters and digits between other characters)."""
    inside = _IN_WORD[run.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = run.bounds[:-1][np.diff(run.bounds) > 0]
    begins[cuts] = inside[cuts]  # a word never goes on into the next text
    start = np.flatnonzero(begins)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none)
    at = np.flatnonzero(inside)
    number = np.cumsum(begins[at]) - 1
    place = at - start[number]
    powers = np.cumprod(np.full(int(place.max()) + 1, _HASH_FACTOR), dtype=np.uint64)
    values = (run.data[at].astype(np.uint64) + np.uint64(1)) * powers[place]
    hashes = np.add.reduceat(values, np.flatnonzero(begins[at]))
    return Words(mixed(hashes), np.searchsorted(run.bounds, start, side="right") - 1, start)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def prefix_hashes(run: Run, found: Words, size: int) -> np.ndarray:
    """A hash of the first `size` bytes of every word (of the whole word, if it is shorter)."""
    hashes = np.zeros(len(found.start), np.uint64)
    going = np.ones(len(found.start), bool)
    for k in range(size):
        at = found.start + k
        inside = at < len(run.data)
        inside[inside] = _IN_WORD[run.data[at[inside]]]
        if k:
            going &= inside
            going[:-1] &= at[:-1] < found.start[1:]
        hashes[going] = hashes[going] * _HASH_FACTOR + run.data[at[going]].astype(np.uint64) + np.uint64(1)
    return mixed(hashes + np.uint64(size))
