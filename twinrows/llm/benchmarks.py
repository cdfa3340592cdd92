"""Finding documents that contain benchmark items.

The items form a small inverted index: for each term the items it occurs in and
its BM25 weight there, as a share of the item's own total, in blocks that know
their largest weight. Every document is read in overlapping passages, each long
enough to hold any item whole, and each passage is a query. Block-max WAND
finds all items that score at least ``least_score``, and skips items and blocks
that cannot. Most passages are settled before that: for the whole document at once,
the weights of rare terms are added up by passage and item, which shows whether
the item's frequent terms could still lift it to ``least_score``.

A hit counts only if the passage also contains both halves of the item, the
question and the answer: at least ``least_overlap`` of the five-word shingles of
each. Without a column for the answer, an item's second half stands for it.

The items go to all tasks. If they have more than ``most_words`` words, they are
split into several indexes, searched one after the other with the term
frequencies of all items.

Words are compared in lower case without ASCII punctuation. Null and empty
documents match nothing, and items without words are never found. Repeated
items and documents are all reported. Empty tables give an empty result. Only
the named columns are read; the rest pass through :func:`without_leaks`.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinrows.session import stored

K1, B = 1.2, 0.75
SHINGLE = 5
BLOCK = 64
LEAST_PASSAGE = 64
TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
HITS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
WORDS = T.StructType([T.StructField("question", T.ArrayType(T.BinaryType())), T.StructField("answer", T.ArrayType(T.BinaryType()))])


def words_of(text: str | None) -> list[bytes]:
    return text.lower().encode().translate(TO_SPACE).split() if text else []


@F.pandas_udf(WORDS)
def _halves(questions: pd.Series, answers: pd.Series) -> pd.DataFrame:
    rows = []
    for question, answer in zip(map(words_of, questions), map(words_of, answers), strict=True):
        middle = len(question) if answer else (len(question) + 1) // 2
        rows.append((question[:middle], answer or question[middle:]))
    return pd.DataFrame(rows, columns=["question", "answer"])


@dataclass
class Item:
    id: int
    question: list[bytes]
    answer: list[bytes]


def shingles(words: list) -> set[tuple]:
    width = min(SHINGLE, len(words))
    return set(zip(*(words[k:] for k in range(width)), strict=False)) if words else set()


class Index:
    """Postings of the items' terms, ordered by item and cut into blocks."""

    def __init__(self, items: list[Item], found_in: dict[bytes, int], n_items: int, mean_length: float):
        self.items = items
        terms = [Counter(x.question + x.answer) for x in items]
        self.terms = {t: k for k, t in enumerate(sorted(set().union(*terms)))}
        self.parts = [tuple(shingles([self.terms[w] for w in part]) for part in (x.question, x.answer)) for x in items]
        idf = {t: math.log(1 + (n_items - n + 0.5) / (n + 0.5)) for t, n in found_in.items()}
        postings = defaultdict(list)
        for k, (counts, item) in enumerate(zip(terms, items, strict=True)):
            norm = K1 * (1 - B + B * (len(item.question) + len(item.answer)) / mean_length)
            weights = {t: idf[t] * n * (K1 + 1) / (n + norm) for t, n in counts.items()}
            total = sum(weights.values())
            for t, weight in weights.items():
                postings[self.terms[t]].append((k, weight / total))
        self.postings = [postings[t] for t in range(len(self.terms))]
        self.blocks = [[max(w for _, w in p[k : k + BLOCK]) for k in range(0, len(p), BLOCK)] for p in self.postings]
        self.most = [max(b) for b in self.blocks]
        self.passage = max([LEAST_PASSAGE, *(len(x.question) + len(x.answer) for x in items)])
        # Rare terms side by side, and what each item still needs from these when it has all its frequent terms.
        rare = [p if len(p) <= max(4, len(items) // 50) else [] for p in self.postings] + [[]]
        self.length = np.array([len(p) for p in rare])
        self.first = np.cumsum(self.length) - self.length
        self.item = np.array([k for p in rare for k, _ in p], np.int64)
        self.weight = np.array([w for p in rare for _, w in p])
        self.frequent = 1 - np.bincount(self.item, self.weight, len(items))

    def promising(self, ids: np.ndarray, least: float) -> list[int]:
        """Numbers of the passages whose rare terms leave some item a chance to score ``least``."""
        at = np.flatnonzero(self.length[ids])
        length = self.length[ids[at]]
        posting = np.repeat(self.first[ids[at]] - np.cumsum(length) + length, length) + np.arange(length.sum())
        part = np.repeat(at // self.passage, length)
        # A passage is two parts long, so each part belongs to two passages.
        key = np.concatenate([part, part - 1]) * len(self.items) + np.tile(self.item[posting], 2)
        pairs, inverse = np.unique(key, return_inverse=True)
        upper = np.bincount(inverse, np.tile(self.weight[posting], 2), len(pairs)) + self.frequent[pairs % len(self.items)]
        found = np.unique(pairs[upper >= least - 1e-9] // len(self.items))
        if (self.frequent >= least).any():  # frequent terms alone may do
            found = np.arange(-(-len(ids) // self.passage))
        return found[found >= 0].tolist()

    def search(self, terms: list[int], least: float) -> dict[int, float]:
        """All items that score ``least`` or more for a passage's distinct terms, by block-max WAND."""
        end, hits = len(self.items), {}
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]
        while True:
            cursors = sorted(c for c in cursors if c[0] < end)
            total, pivot = 0.0, None
            for k, (_, _, t) in enumerate(cursors):
                total += self.most[t]
                if total >= least:
                    pivot = k
                    break
            if pivot is None:
                return hits
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            upper, until = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else end
            for cursor in cursors[: pivot + 1]:
                block = self._block(cursor, item)
                if block < len(self.blocks[cursor[2]]):
                    upper += self.blocks[cursor[2]][block]
                    last = min((block + 1) * BLOCK, len(self.postings[cursor[2]])) - 1
                    until = min(until, self.postings[cursor[2]][last][0] + 1)
            if upper < least:
                target = max(until, item + 1)
            else:
                for cursor in cursors[: pivot + 1]:
                    self._advance(cursor, item)
                score = sum(self.postings[t][at][1] for now, at, t in cursors[: pivot + 1] if now == item)
                if score >= least:
                    hits[item] = score
                target = item + 1
            for cursor in cursors[: pivot + 1]:
                self._advance(cursor, target)

    def _block(self, cursor: list[int], item: int) -> int:
        postings, block = self.postings[cursor[2]], cursor[1] // BLOCK
        while block < len(self.blocks[cursor[2]]) and postings[min((block + 1) * BLOCK, len(postings)) - 1][0] < item:
            block += 1
        return block

    def _advance(self, cursor: list[int], item: int) -> None:
        postings = self.postings[cursor[2]]
        at = max(cursor[1], self._block(cursor, item) * BLOCK)
        while at < len(postings) and postings[at][0] < item:
            at += 1
        cursor[:2] = postings[at][0] if at < len(postings) else len(self.items), at

    def leaks(self, words: list[bytes], least_score: float, least_overlap: float) -> dict[int, tuple[float, float, float]]:
        """By item: score, question overlap and answer overlap of the document's best passage."""
        ids = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        found: dict[int, tuple[float, float, float]] = {}
        for part in self.promising(ids, least_score):
            passage = ids[part * self.passage : (part + 2) * self.passage].tolist()
            for item, score in self.search(list(set(passage) - {-1}), least_score).items():
                here = shingles(passage) | {tuple(passage[k : k + n]) for n in self._short(item) for k in range(len(passage))}
                question, answer = (len(part & here) / len(part) if part else 1.0 for part in self.parts[item])
                if min(question, answer) >= least_overlap:
                    found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, question, answer))
        return found

    def _short(self, item: int) -> set[int]:
        return {len(s) for part in self.parts[item] for s in part} - {SHINGLE}


def indexes(items: DataFrame, id: str, question: str, answer: str | None, most_words: int) -> list[Index]:
    """One index for each part of the items that has about ``most_words`` words."""
    split = _halves(F.col(question).cast("string"), F.lit(None).cast("string") if answer is None else F.col(answer).cast("string"))
    items = stored(items.select(F.col(id).cast("long").alias("id"), split.alias("w")).select("id", "w.*"), "benchmark-items")
    items = items.withColumn("words", F.concat("question", "answer")).where(F.size("words") > 0)
    n_items, n_words = items.agg(F.count("*"), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
    parts = -(-n_words // most_words)
    items = items.withColumn("part", F.pmod(F.xxhash64("id", "words"), F.lit(max(1, parts))))
    found_in = items.select("part", F.explode(F.array_distinct("words")).alias("term"))
    everywhere = stored(found_in.groupBy("term").agg(F.count("*").alias("n")), "benchmark-terms")
    built = []
    for part in range(parts):
        terms = everywhere.join(found_in.where(F.col("part") == part).select("term").distinct(), "term").collect()
        own = items.where(F.col("part") == part).orderBy("id", "words").collect()
        listed = [Item(r["id"], [bytes(w) for w in r["question"]], [bytes(w) for w in r["answer"]]) for r in own]
        if listed:
            built.append(Index(listed, {bytes(r["term"]): r["n"] for r in terms}, n_items, n_words / n_items))
    return built


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    question: str = "text",
    answer: str | None = None,
    least_score: float = 0.6,
    least_overlap: float = 0.5,
    most_words: int = 2_000_000,
) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) for every item found in a document."""
    asked = docs.select(F.col(id).cast("long"), F.col(text))

    def hits_of(index: Index) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for key, value in zip(batch[0].to_pylist(), batch[1], strict=True):
                    if words := words_of(value.as_py()):
                        found = sent.value.leaks(words, least_score, least_overlap)
                        rows += [(key, sent.value.items[k].id, *values) for k, values in sorted(found.items())]
                if rows:
                    types = [pa.int64()] * 2 + [pa.float64()] * 3
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in HITS.split(", ")])

        return asked.mapInArrow(hits, HITS)

    found = [hits_of(index) for index in indexes(items, item_id, question, answer, most_words)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], HITS)


def without_leaks(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", question: str = "text") -> DataFrame:
    """``docs`` without those that contain an item. Rows without an id stay."""
    leaks = stored(benchmark_leaks(docs, items, id, text, item_id, question), "benchmark-leaks")
    return docs.join(leaks.select(F.col("doc_id").alias(id)).distinct(), id, "left_anti")
