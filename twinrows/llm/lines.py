"""Removing lines that many documents share, reversibly.

An exact table counts, for every line, the documents that contain it
(:func:`count_lines`). Adding documents adds their counts and deleting
documents subtracts them (:func:`updated_counts`), so the table always equals
one built from the remaining documents. Lines in at least ``common``
documents are also kept in cuckoo filters, one for each shard of lines. A
change of the table inserts the lines that became common and deletes those that
no longer are (:func:`updated_filters`); a filter that is full is rebuilt from
the table.

Documents look their lines up in the filters. Other lines that a filter wrongly
claims are found by asking it for every line of the exact table once; the
filters and these exceptions together give exact answers. While both are smaller
than ``most_bytes`` they are sent to all tasks. Beyond that the filters stay where
they are, and the hashes of the documents' lines are sent to them (:func:`claimed_lines`).

A line is compared without ASCII blanks at its ends and with A-Z in lower case,
by a 128-bit hash. Blank lines are never removed. A null text stays null; null
and empty texts have one blank line. Repeated rows count as documents of their
own. An empty table gives an empty result. Other columns pass through;
``n_lines`` and ``n_dropped`` replace columns of these names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinrows.session import stored

LANES = 4
MOST_MOVES = 500
DROPPED = "text string, n_lines long, n_dropped long"
FILTERS = "shard int, slots binary"


def line_hashes(lines: list[bytes]) -> np.ndarray:
    """Two 64-bit halves for each line; zeros for blank lines."""
    keys = (line.strip().lower() for line in lines)
    blank = bytes(16)
    return np.frombuffer(b"".join([xxhash.xxh3_128_digest(k) if k else blank for k in keys]), np.int64).reshape(-1, 2)


def count_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """(a, b, n): for each line that is not blank, the number of documents with it."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for value in batch[0].to_pylist():
                if value:
                    found.append(line_hashes(list({line.strip().lower() for line in value.split(b"\n")} - {b""})))
            both = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    lines = docs.select(F.col(text).cast("binary")).mapInArrow(hashes, "a long, b long")
    return lines.groupBy("a", "b").agg(F.count("*").alias("n"))


def updated_counts(counts: DataFrame, added: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """The counts after adding and deleting documents; both come as counts of their own."""
    if added is not None:
        counts = counts.unionByName(added)
    if deleted is not None:
        counts = counts.unionByName(deleted.withColumn("n", -F.col("n")))
    return counts.groupBy("a", "b").agg(F.sum("n").alias("n")).where("n > 0")


@dataclass
class Cuckoo:
    """A cuckoo filter over hash pairs (a, b): buckets of four 32-bit marks."""

    slots: np.ndarray

    @classmethod
    def holding(cls, pairs: np.ndarray) -> Cuckoo:
        buckets = 1 << max(1, (len(pairs) * 5 // 16).bit_length())
        while True:
            new = cls(np.zeros((buckets, LANES), np.uint32))
            if all(new.insert(a, b) for a, b in pairs.tolist()):
                return new
            buckets *= 2

    def _places(self, a: int, b: int) -> tuple[int, int, int]:
        mark = (a >> 32 & 0xFFFFFFFF) or 1
        first = b & len(self.slots) - 1
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 >> 7) & len(self.slots) - 1

    def insert(self, a: int, b: int) -> bool:
        mark, bucket, other = self._places(a, b)
        for place in (bucket, other):
            free = np.flatnonzero(self.slots[place] == 0)
            if len(free):
                self.slots[place, free[0]] = mark
                return True
        for move in range(MOST_MOVES):
            lane = (mark + move) % LANES
            mark, self.slots[bucket, lane] = int(self.slots[bucket, lane]), mark
            bucket = self._other(bucket, mark)
            free = np.flatnonzero(self.slots[bucket] == 0)
            if len(free):
                self.slots[bucket, free[0]] = mark
                return True
        return False

    def delete(self, a: int, b: int) -> None:
        mark, *places = self._places(a, b)
        for place in places:
            held = np.flatnonzero(self.slots[place] == mark)
            if len(held):
                self.slots[place, held[0]] = 0
                return


class Lookup:
    """All shards' filters side by side, with the lines that they claim wrongly."""

    def __init__(self, filters: dict[int, np.ndarray], shards: int):
        sizes = np.array([len(filters.get(s, ())) or 1 for s in range(shards)])
        self.first = np.cumsum(sizes) - sizes
        self.last = (sizes - 1).astype(np.uint64)
        empty = np.zeros((1, LANES), np.uint32)
        self.slots = np.concatenate([filters.get(s, empty) for s in range(shards)])
        self.wrong: set[tuple[int, int]] = set()

    def claims(self, pairs: np.ndarray) -> np.ndarray:
        a, b = pairs.view(np.uint64).T
        shard = (a & np.uint64(0xFFFFFFFF)) % np.uint64(len(self.first))
        mark = np.maximum(a >> np.uint64(32), np.uint64(1))
        first = b & self.last[shard]
        other = first ^ (mark * np.uint64(0x5BD1E995) >> np.uint64(7)) & self.last[shard]
        held = [(self.slots[self.first[shard] + x.astype(np.int64)] == mark[:, None]).any(1) for x in (first, other)]
        return (held[0] | held[1]) & pairs.any(1)

    def common(self, pairs: np.ndarray) -> np.ndarray:
        found = self.claims(pairs)
        if self.wrong:
            for k in np.flatnonzero(found):
                found[k] = tuple(pairs[k].tolist()) not in self.wrong
        return found


def shard_of(shards: int):
    return (F.col("a").bitwiseAND(0xFFFFFFFF) % shards).cast("int")


def updated_filters(filters: DataFrame | None, before: DataFrame | None, after: DataFrame, common: int, shards: int) -> DataFrame:
    """(shard, slots): the filters once the exact table changed from ``before`` to ``after``."""
    spark = after.sparkSession
    both = after.select("a", "b", F.lit(0).cast("long").alias("old"), F.col("n").alias("new"))
    if before is not None:
        both = both.unionByName(before.select("a", "b", F.col("n").alias("old"), F.lit(0).cast("long").alias("new")))
    both = both.where(F.greatest("old", "new") >= common) if before is None else both
    totals = both.groupBy("a", "b").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    lines = totals.where(F.greatest("old", "new") >= common).select(
        shard_of(shards).alias("shard"), "a", "b", (F.col("old") >= common).alias("was"), (F.col("new") >= common).alias("now")
    )

    def change(lines: pa.Table, held: pa.Table) -> pa.Table:
        pairs = np.column_stack([lines["a"].to_numpy(), lines["b"].to_numpy()]).reshape(-1, 2)
        was, now = (lines[c].to_numpy() for c in ("was", "now"))
        if len(held):
            shard, slots = held["shard"][0].as_py(), np.frombuffer(held["slots"][0].as_py(), np.uint32)
            new = Cuckoo(slots.reshape(-1, LANES).copy())
            for a, b in pairs[was & ~now].tolist():
                new.delete(a, b)
            if not all(new.insert(a, b) for a, b in pairs[now & ~was].tolist()):
                new = Cuckoo.holding(pairs[now])
        else:
            shard, new = lines["shard"][0].as_py(), Cuckoo.holding(pairs[now])
        return pa.table({"shard": pa.array([shard], pa.int32()), "slots": [new.slots.tobytes()]})

    filters = spark.createDataFrame([], FILTERS) if filters is None else filters
    return lines.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(change, FILTERS)


def lookup(counts: DataFrame, filters: DataFrame, common: int, shards: int, most_bytes: int) -> Lookup | None:
    """The filters and their exceptions, or None if they exceed ``most_bytes``."""
    size = filters.agg(F.coalesce(F.sum(F.length("slots")), F.lit(0))).first()[0]
    if size > most_bytes:
        return None
    held = {r["shard"]: np.frombuffer(r["slots"], np.uint32).reshape(-1, LANES) for r in filters.collect()}
    found = Lookup(held, shards)
    sent = counts.sparkSession.sparkContext.broadcast(found)

    def claimed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            yield batch.filter(pa.array(sent.value.claims(pairs)))

    wrong = stored(counts.where(F.col("n") < common).select("a", "b").mapInArrow(claimed, "a long, b long"), "line-exceptions")
    # An exception takes about 200 bytes as a Python tuple in a set.
    if size + 200 * wrong.count() > most_bytes:
        return None
    found.wrong = {(r["a"], r["b"]) for r in wrong.collect()}
    return found


def claimed_lines(lines: DataFrame, filters: DataFrame, shards: int, copies: int) -> DataFrame:
    """The rows of ``lines`` (key, a, b) that the filters claim; each is looked up by a task that holds its shard.

    Lines that many documents have would all go to one task, so every filter is copied
    to ``copies`` tasks and the lines of a shard are dealt over these. A task holds
    one filter at a time: it comes before its lines.
    """
    asked = lines.select("key", "a", "b", shard_of(shards).alias("shard"), F.pmod(F.xxhash64("key", "b"), F.lit(copies)).alias("copy"))
    held = filters.select("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias("copy"), "slots")
    placed = asked.unionByName(held, allowMissingColumns=True).repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("slots").isNull())

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, shard = None, None
        for batch in batches:
            shards_of = batch["shard"].to_numpy()
            starts = np.flatnonzero(batch["slots"].is_valid().to_numpy(zero_copy_only=False))
            for start, end in zip([0, *(starts + 1)], [*starts, len(batch)], strict=True):
                if start and start - 1 in starts:
                    shard = shards_of[start - 1]
                    found = Lookup({0: np.frombuffer(batch["slots"][start - 1].as_py(), np.uint32).reshape(-1, LANES)}, 1)
                own = batch.slice(start, end - start)
                if found is None or not len(own):
                    continue
                pairs = np.column_stack([own["a"].to_numpy(), own["b"].to_numpy()])
                claimed = found.claims(pairs) & (own["shard"].to_numpy() == shard)
                yield own.filter(pa.array(claimed)).select(["key", "a", "b"])

    return placed.select("key", "a", "b", "shard", "slots").mapInArrow(look_up, "key string, a long, b long")


def _without(text: str | None, dropped: np.ndarray, lines: list[bytes]) -> tuple[str | None, int, int]:
    gone = int(dropped.sum())
    if gone:
        text = b"\n".join([line for line, out in zip(lines, dropped.tolist(), strict=True) if not out]).decode()
    return text, len(lines), gone


def drop_common_lines(
    docs: DataFrame,
    text: str = "text",
    common: int = 10,
    shard_lines: int = 100_000,
    most_bytes: int = 64 << 20,
    task_lines: int = 5_000_000,
) -> DataFrame:
    """``docs`` without the lines that at least ``common`` of them contain, and how many lines each had and lost.

    Each filter holds about ``shard_lines`` lines, so no task builds a large one. Where the
    filters are not sent to all tasks, each looks up about ``task_lines`` lines.
    """
    counts = stored(count_lines(docs, text), "line-counts")
    shards = 1 + counts.where(F.col("n") >= common).count() // shard_lines
    filters = stored(updated_filters(None, None, counts, common, shards), "line-filters")
    found = lookup(counts, filters, common, shards, most_bytes)
    if found is None:
        looked_up = counts.agg(F.sum("n")).first()[0]
        return _drop_where_filters_are(docs, text, counts.where(F.col("n") < common), filters, shards, 1 + looked_up // (shards * task_lines))
    sent = docs.sparkSession.sparkContext.broadcast(found)

    @F.pandas_udf(DROPPED)
    def drop(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            lines = (value or "").encode().split(b"\n")
            rows.append(_without(value, sent.value.common(line_hashes(lines)), lines))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    # Marked so, Spark runs it once even if a later filter reads its result.
    return _placed(docs.withColumn("__lines", drop.asNondeterministic()(text)), text)


def _drop_where_filters_are(docs: DataFrame, text: str, rare: DataFrame, filters: DataFrame, shards: int, copies: int) -> DataFrame:
    """The same with lookups by shard. What a document loses depends on its text alone, so equal texts share one row."""

    def lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                pairs = np.unique(line_hashes(value.split(b"\n")), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(pairs)), *map(pa.array, pairs.T)], ["key", "a", "b"])

    @F.pandas_udf(DROPPED)
    def drop(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        rows = []
        for value, pairs in zip(texts, gone, strict=True):
            lines = (value or "").encode().split(b"\n")
            out = set() if pairs is None else {(p["a"], p["b"]) for p in pairs}
            rows.append(_without(value, np.array([tuple(p) in out for p in line_hashes(lines).tolist()]), lines))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    keyed = docs.withColumn("__key", F.sha2(text, 256))
    lines = keyed.where(F.length(text) > 0).select("__key", F.col(text).cast("binary")).mapInArrow(lines_of, "key string, a long, b long")
    wrong = claimed_lines(rare.select(F.lit("").alias("key"), "a", "b"), filters, shards, 1)
    claimed = claimed_lines(lines.distinct(), filters, shards, copies)
    # Written first, so that Spark can split the rows of a line that very many texts have.
    common = claimed.join(stored(wrong.select("a", "b"), "line-exceptions"), ["a", "b"], "left_anti")
    gone = common.groupBy("key").agg(F.collect_list(F.struct("a", "b")).alias("__gone"))
    gone = stored(gone.withColumnRenamed("key", "__key"), "common-lines")
    joined = keyed.join(gone, "__key", "left")
    return _placed(joined.withColumn("__lines", drop.asNondeterministic()(text, "__gone")).drop("__key", "__gone"), text)


def _placed(docs: DataFrame, text: str) -> DataFrame:
    parts = {text: F.col("__lines.text"), "n_lines": F.col("__lines.n_lines"), "n_dropped": F.col("__lines.n_dropped")}
    return docs.withColumns(parts).drop("__lines")
