"""Packing tokenized documents into sequences of a fixed length.

A document longer than a sequence first fills whole sequences. What remains is
placed as it arrives, by the sum-of-squares rule: an array counts the open
sequences at each fill level, and the piece goes where the sum of the squared
counts grows least. This keeps the levels varied, so later pieces find
a sequence that they fill exactly.

Each task packs the documents it reads; none are moved. When it ends, or when
more than ``most_open`` sequences are open, the open ones are emptied into each
other, with pieces cut where a sequence ends. Each such emptying leaves at most
one sequence with room.

Null and empty texts are documents of the end token alone. Repeated rows are
packed one by one. An empty table gives an empty result. Only the named columns
are read.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = "id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


@cache
def tokenizer(ranks: bytes, added: tuple[tuple[str, int], ...]) -> Tokenizer:
    return Tokenizer(ranks, dict(added))


def added_tokens(path: str) -> tuple[tuple[str, int], ...]:
    """Name and id of each token that a tokenizer's JSON file adds to its vocabulary."""
    with open(path, encoding="utf-8") as file:
        listed = json.load(file)["added_tokens"]
    for token in listed:
        if token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"added token {token['content']!r} has matching rules that are not supported")
    return tuple((token["content"], token["id"]) for token in listed)


class Tokenizer:
    """A byte-level BPE tokenizer from the contents of a rank file and the ids of added tokens.

    An added token's name gets its id wherever it stands in a text; the parts
    between are encoded as texts of their own.

    A single space between two words always starts a new piece, so words are
    encoded one by one and remembered. Texts with other runs of blanks are encoded whole.
    """

    def __init__(self, ranks: bytes, added: dict[str, int], most_words: int = 250_000):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.texts = tiktoken.Encoding("texts", pat_str=WORD_PATTERN, mergeable_ranks=table, special_tokens={})
        self.table = table
        self.words = Words(self.texts.encode_ordinary, most_words)
        self.added = added
        self.names = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})") if added else None

    def encode(self, text: str) -> np.ndarray:
        if self.names is None or not self.names.search(text):
            return self._encode_part(text)
        parts = self.names.split(text)  # every second one is an added token
        return np.concatenate([np.array([self.added[x]], np.uint32) if k % 2 else self._encode_part(x) for k, x in enumerate(parts)])

    def _encode_part(self, text: str) -> np.ndarray:
        first, *rest = text.split(" ")
        words = list(map(self.words.__getitem__, rest))
        if None not in words and first == first.rstrip():
            ids = _packed(self.texts.encode_ordinary(first)) + b"".join(words)
        elif LONG_RUN.search(text):  # exceeds the stack of the encoding's own pattern matcher
            pieces = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=self.table, special_tokens={})
            ids = b"".join(_packed(pieces.encode_ordinary(x)) for x in regex.findall(WORD_PATTERN, text))
        else:
            ids = _packed(self.texts.encode_ordinary(text))
        return np.frombuffer(ids, np.uint32)


LONG_RUN = re.compile(r"\s{5000}")


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class Words(dict):
    """Token ids of words that follow a single space; None where blanks at the word's edge forbid that."""

    def __init__(self, encode: Callable[[str], list[int]], most: int):
        self.encode, self.most = encode, most

    def __missing__(self, word: str) -> bytes | None:
        ids = _packed(self.encode(" " + word)) if word and word == word.strip() else None
        if len(self) < self.most:  # frequent words come early
            self[word] = ids
        return ids


class Packer:
    """Open sequences by fill level. Pieces are tuples (id, start, tokens, doc_tokens)."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.levels = np.zeros(size + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(size)]

    def add(self, id, tokens: np.ndarray) -> Iterator[list]:
        """Place one document; yields the sequences that this completes."""
        whole = len(tokens) // self.size * self.size
        for start in range(0, whole, self.size):
            yield [(id, start, tokens[start : start + self.size], len(tokens))]
        if whole < len(tokens):
            level = self._best_level(len(tokens) - whole)
            held = self._take(level) if level else []
            held.append((id, whole, tokens[whole:], len(tokens)))
            level += len(tokens) - whole
            if level == self.size:
                yield held
            else:
                self.open[level].append(held)
                self.levels[level] += 1
                if self.levels.sum() > self.most_open:
                    yield from self.emptied()

    def _take(self, level: int) -> list:
        self.levels[level] -= 1
        return self.open[level].pop()

    def _best_level(self, length: int) -> int:
        """The level (0: a new sequence) from which the sum of squares grows least; the fullest of equals."""
        before = self.levels[: self.size - length + 1]
        after = self.levels[length:]
        growth = np.where(before > 0, 2 - 2 * before + 2 * after, self.size * self.most_open)
        growth[0] = 1 + 2 * after[0]
        if before[-1] > 0:
            growth[-1] = 1 - 2 * before[-1]  # a full sequence leaves the levels
        elif length == self.size:
            growth[-1] = 0
        return len(growth) - 1 - int(np.argmin(growth[::-1]))

    def emptied(self) -> Iterator[list]:
        """All open sequences poured into each other; only the last may have room left."""
        held, room = [], self.size
        for level in range(self.size - 1, 0, -1):
            while self.open[level]:
                for id, start, tokens, total in self._take(level):
                    while len(tokens) >= room:
                        yield [*held, (id, start, tokens[:room], total)]
                        start, tokens, held, room = start + room, tokens[room:], [], self.size
                    if len(tokens):
                        held.append((id, start, tokens, total))
                        room -= len(tokens)
        if held:
            yield held


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    long = pa.int64()
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if k == 3 else long) for k, c in enumerate(zip(*rows, strict=True))],
        [field.split()[0] for field in PIECES.split(", ")],
    )


def pack(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    size: int = 2048,
    end: int = 1,
    ranks: str | None = None,
    most_open: int = 2000,
) -> DataFrame:
    """(id, start, length, tokens, doc_tokens, sequence_id, offset) for every piece of every document.

    ``tokens`` holds ids as little-endian unsigned 32-bit numbers. ``ranks`` is a
    rank file of a byte-level BPE, by default one of the folder ``TOKENIZER_DIR``.
    The JSON file of the same name beside it lists the added tokens.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as file:
        table = file.read()
    added = added_tokens(os.path.splitext(ranks)[0] + ".json")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = tokenizer(table, added).encode, Packer(size, most_open)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def note(pieces: list) -> None:
            nonlocal sequence
            offset = 0
            for key, start, tokens, total in pieces:
                rows.append((key, start, len(tokens), tokens.astype("<u4").tobytes(), total, sequence, offset))
                offset += len(tokens)
            sequence += 1

        for batch in batches:
            for key, value in zip(batch[0].to_pylist(), batch[1], strict=True):
                tokens = encode(value.as_py() or "")
                for pieces in packer.add(key, np.append(tokens, np.uint32(end))):
                    note(pieces)
                if len(rows) >= 2000:
                    yield _batch(rows)
                    rows.clear()
        for pieces in packer.emptied():
            note(pieces)
        if rows:
            yield _batch(rows)

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text)).mapInArrow(packed, PIECES).withColumnRenamed("id", id)
