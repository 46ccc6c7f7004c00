"""Exact byte-level BPE encoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one possible last token in its BPE
encoding. An automaton over the vocabulary reports the tokens that end at each
position; the one that may follow the last token of the prefix before it is
the answer for that position. Following these back-pointers from the end
gives the same ids as applying the merges one by one, in time linear in the
length of the piece.

A token may follow another only if applying the merges to the two tokens'
bytes side by side gives back the same two tokens. This is decided by growing
both tokens from the bytes at their common border, in merge order, and looking
for a merge that would have joined them first.
"""

from __future__ import annotations

import json
import re
import struct
from array import array
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

_NEVER = 1 << 40
_CACHED_CHUNKS = 300_000
_CACHED_LENGTH = 48
_CACHED_PAIRS = 200_000
_ADJACENT_SPACE = re.compile(r"\s\s")
# How byte-level tokenizers cut a text into pieces before merging.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Below this character every Unicode version agrees on what is a letter or a number.
_SETTLED = re.compile("[\0-\u052f]*")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in byte order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def token_bytes(spec: dict) -> list[bytes]:
    """The bytes of every token id of a tokenizer file."""
    byte_text = str.maketrans({c: chr(b) for c, b in byte_characters().items()})
    known = {i: token.translate(byte_text).encode("latin-1") for token, i in spec["model"]["vocab"].items()}
    known |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [known.get(i, b"") for i in range(max(known) + 1)]


def decode(tokens: list[bytes], ids: bytes) -> str:
    """The text of packed ids; bytes that are not UTF-8 become replacement characters."""
    return b"".join(map(tokens.__getitem__, _unpacked(ids))).decode("utf-8", "replace")


class _Chunks(dict):
    """Encoded chunks by their text; a missing one is encoded when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(chunk)
        # Frequent chunks come early, so a full store keeps what it has.
        if len(chunk) <= _CACHED_LENGTH and len(self) < _CACHED_CHUNKS:
            self[chunk] = ids
        return ids


class _Followers(dict):
    """Whether one token may follow another, by (left, right); decided when first asked for."""

    def __init__(self, decide):
        super().__init__()
        self.decide = decide

    def __missing__(self, pair: tuple[int, int]) -> bool:
        found = self.decide(*pair)
        if len(self) < _CACHED_PAIRS:
            self[pair] = found
        return found


class BytePairEncoder:
    """Encodes and decodes text with the vocabulary and merges of a byte-level BPE file.

    Ids are packed as little-endian unsigned 32-bit integers. Marked special
    tokens in a text become their own ids. `definition` is the JSON text of a
    tokenizer file of the `tokenizers` library with a byte-level BPE model.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, splitter = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or splitter["type"] != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("a byte-level BPE tokenizer without a normalizer is needed")
        self._byte_text = str.maketrans({c: chr(b) for c, b in byte_characters().items()})
        self._split = pre_tokenizers.ByteLevel(
            add_prefix_space=splitter["add_prefix_space"], use_regex=splitter["use_regex"]
        )
        self._prefix_space = splitter["add_prefix_space"]
        self._plain_split = splitter["use_regex"] and not self._prefix_space
        vocabulary = model["vocab"]
        self._bytes = token_bytes(spec)
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = (
            re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")")
            if self._special
            else None
        )
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, made = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self._merge_rank[pair] = rank
            if made in self._parts:
                raise ValueError(f"token {made} is made by more than one merge")
            self._parts[made] = (*pair, rank)
        self._right_edges: dict[int, tuple] = {}
        self._left_edges: dict[int, tuple] = {}
        self._whole: dict[int, bool] = {}
        self._follows = _Followers(self.may_follow)
        self._lengths = [len(b) for b in self._bytes]
        self._automaton = ahocorasick.Automaton()
        for token_id in vocabulary.values():
            if self._stays_whole(token_id):
                self._automaton.add_word(self._bytes[token_id].decode("latin-1"), token_id)
        self._automaton.make_automaton()
        self._first = _Chunks(self._encode_chunk)
        self._spaced = _Chunks(lambda chunk: self._encode_chunk(" " + chunk))

    def _edge(self, token: int, side: int, known: dict[int, tuple]) -> tuple:
        """The tokens at one edge of `token`, from its byte up, each with the rank of the merge that uses it up."""
        found = known.get(token)
        if found is None:
            chain, used_up, at = [], _NEVER, token
            while at in self._parts:
                chain.append((at, used_up))
                used_up = self._parts[at][2]
                at = self._parts[at][side]
            chain.append((at, used_up))
            found = known[token] = tuple(reversed(chain))
        return found

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens together leaves exactly these two tokens."""
        lefts = self._edge(left, 1, self._right_edges)
        rights = self._edge(right, 0, self._left_edges)
        i = j = 0
        while True:
            a, a_ends = lefts[i]
            b, b_ends = rights[j]
            rank = self._merge_rank.get((a, b))
            # At equal ranks the merge further left comes first.
            if rank is not None and rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == _NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _stays_whole(self, token: int) -> bool:
        """Whether the token's own bytes are encoded as this one token."""
        found = self._whole.get(token)
        if found is None:
            parts = self._parts.get(token)
            found = parts is None or (
                self._stays_whole(parts[0]) and self._stays_whole(parts[1]) and self._joined_last(parts)
            )
            self._whole[token] = found
        return found

    def _joined_last(self, parts: tuple[int, int, int]) -> bool:
        left, right, own = parts
        lefts = self._edge(left, 1, self._right_edges)
        rights = self._edge(right, 0, self._left_edges)
        i = j = 0
        while lefts[i][1] != _NEVER or rights[j][1] != _NEVER:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            rank = self._merge_rank.get((a, b))
            if rank is not None and rank < a_ends and rank <= b_ends:
                return False
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1
        return self._merge_rank.get((left, right)) == own

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece given as one character per byte."""
        follows, lengths = self._follows, self._lengths
        last = [-1] * len(piece)
        for end, token in self._automaton.iter(piece):
            if last[end] < 0:
                before = end - lengths[token]
                if before < 0 or follows[last[before], token]:
                    last[end] = token
        ids, at = [], len(piece) - 1
        while at >= 0:
            token = last[at]
            ids.append(token)
            at -= lengths[token]
        ids.reverse()
        return ids

    def _pieces(self, chunk: str) -> list[str]:
        if self._plain_split and _SETTLED.fullmatch(chunk):
            return [p.encode().decode("latin-1") for p in _PIECES.findall(chunk)]
        return [p.translate(self._byte_text) for p, _ in self._split.pre_tokenize_str(chunk)]

    def _encode_chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for piece in self._pieces(chunk):
            ids += self.encode_piece(piece)
        return _packed(ids)

    def _encode_plain(self, text: str) -> bytes:
        if not text:
            return b""
        if self._prefix_space or _ADJACENT_SPACE.search(text):
            return self._encode_chunk(text)
        # Single spaces and line ends always begin a piece, so words can be encoded apart.
        out = []
        for number, line in enumerate(text.split("\n")):
            if number:
                out.append(self._first["\n"])
            first, *rest = line.split(" ")
            if first:
                out.append(self._first[first])
            out += map(self._spaced.__getitem__, rest)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        if self._special_split is None or not any(s in text for s in self._special):
            return self._encode_plain(text)
        return b"".join(
            _packed([self._special[part]]) if number % 2 else self._encode_plain(part)
            for number, part in enumerate(self._special_split.split(text))
        )

    def decode(self, ids: bytes) -> str:
        """The text of packed ids."""
        return decode(self._bytes, ids)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpacked(ids: bytes) -> array:
    values = array("I")
    values.frombytes(ids)
    if values.itemsize != 4:
        raise RuntimeError("unsigned integers of four bytes are needed")
    return values


@lru_cache(maxsize=4)
def _encoder(definition: str) -> BytePairEncoder:
    return BytePairEncoder(definition)


@lru_cache(maxsize=4)
def _tokens(definition: str) -> list[bytes]:
    return token_bytes(json.loads(definition))


class BytePairCodec:
    """Column functions for one tokenizer file.

    The file (about two megabytes) is read once where the job is built and
    sent to the executors, so they need no copy of it.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self._definition = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column | str) -> Column:
        """Token ids as packed little-endian unsigned 32-bit integers; null and empty texts give no ids."""
        definition = self._definition

        @F.arrow_udf("binary")
        def encoded(texts: pa.Array) -> pa.Array:
            encoder = _encoder(definition.value)
            return pa.array([encoder.encode(t.as_py() or "") for t in texts], pa.binary())

        # Several columns use the ids; as a deterministic function it would run for each of them.
        return encoded.asNondeterministic()(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of packed ids; null gives an empty text."""
        definition = self._definition

        @F.arrow_udf("string")
        def decoded(values: pa.Array) -> pa.Array:
            tokens = _tokens(definition.value)
            return pa.array([decode(tokens, v.as_py() or b"") for v in values], pa.string())

        return decoded(ids)

    def encode_and_decode(self, text: Column | str) -> Column:
        """Both at once: a struct of the packed `ids` of a text and of the `text` that they stand for.

        One step in one worker needs half the memory of two columns that follow each other.
        """
        definition = self._definition

        @F.arrow_udf("struct<ids: binary, text: string>")
        def both(texts: pa.Array) -> pa.Array:
            encoder = _encoder(definition.value)
            ids = [encoder.encode(t.as_py() or "") for t in texts]
            back = pa.array(map(encoder.decode, ids), pa.string(), size=len(ids))
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), back], ["ids", "text"])

        return both.asNondeterministic()(text)
