"""Near-duplicate texts by SimHash, compared in bit-sliced blocks.

A fingerprint's bit is set if it is set in over half the hashes of the text's
word shingles. Texts are linked if their fingerprints differ in at most
``radius`` bits, and grouped through chains of links.

Finding the links never compares all pairs. The 64 bits are cut into
``radius + 2`` pieces. Two fingerprints within the radius agree on at least two
whole pieces, so each fingerprint is filed once under every pair of pieces and
compared only with those filed under the same bits. A file too large for one
task is split into parts, and every two parts meet in some task.

Within a task the fingerprints are stored vertically, one plane per bit
position and 64 fingerprints to a word. A fingerprint is compared with 64
others at once: each plane's differences are added to bitwise carry-save
counters, and a block is given up once all 64 exceed the radius. Of the links
found in a task only a spanning forest leaves it, at most one link for each
fingerprint.

Equal fingerprints are compared once. Null and empty texts have fingerprint
zero and are linked like any other. Repeated rows and rows without an id take
the group of their fingerprint; a group's id is the smallest id in it. An empty
table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrows.operators.graph import connected_components
from twinrows.session import stored

SEED = 42
ALL = np.uint64(2**64 - 1)
ONE = np.uint64(1)


def fingerprint(text: bytes | None, width: int = 3, chunk: int = 1 << 16) -> int:
    """SimHash of a UTF-8 text's word shingles, A-Z in lower case."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))
    n = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for k in range(0, n, chunk):
        counts += np.unpackbits(hashes[k : k + chunk].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column | str, width: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return of(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def hexadecimal(print_: Column | str) -> Column:
    return F.lower(F.lpad(F.hex(print_), 16, "0"))


def planes_of(prints: np.ndarray) -> np.ndarray:
    """The fingerprints stored vertically: 64 rows of bits, 64 fingerprints to a word."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-len(prints) // 64) * 64), np.uint8)
    padded[:, : len(prints)] = bits.T
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def within_radius(planes: np.ndarray, prints: np.ndarray, words: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare print k with the 64 fingerprints of word ``words[k]``, for all k at once.

    Returns the k that have a fingerprint within the radius, and a bit for each one.
    """
    at = np.arange(len(prints))
    size = radius.bit_length()
    # Counters start so high that they overflow when the count exceeds the radius.
    start = (1 << size) - 1 - radius
    counters = [np.full(len(at), ALL if start >> b & 1 else 0, np.uint64) for b in range(size)]
    over = np.zeros(len(at), np.uint64)
    for position in range(64):
        asked = np.uint64(0) - (prints >> np.uint64(position) & ONE)
        carry = planes[position][words] ^ asked
        for counter in counters:
            both = counter & carry
            counter ^= carry
            carry = both
        over |= carry
        if position % 4 == 3:
            alive = over != ALL
            if not alive.all():
                at, prints, words, over = at[alive], prints[alive], words[alive], over[alive]
                counters = [counter[alive] for counter in counters]
    return at, ~over


def forest(buckets: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a bucket within the radius. Rows come sorted by bucket."""
    n = len(prints)
    root = np.arange(n)
    if n < 2:
        return prints[:0], prints[:0]
    planes = planes_of(prints)
    last = np.searchsorted(buckets, buckets, side="right") - 1
    rows, ahead = np.flatnonzero(last > root), 0
    while len(rows):
        words = rows // 64 + ahead
        found, near = within_radius(planes, prints[rows], words, radius)
        row, word = rows[found], words[found]
        if not ahead:  # only fingerprints behind the row itself
            near &= ~ONE << (row % 64).astype(np.uint64)
        near &= ALL >> (63 - np.minimum(63, last[row] - 64 * word)).astype(np.uint64)
        row, word, near = row[near != 0], word[near != 0], near[near != 0]
        which, lane = np.nonzero(np.unpackbits(near.view(np.uint8), bitorder="little").reshape(-1, 64))
        _unite(root, row[which], 64 * word[which] + lane)
        ahead += 1
        rows = rows[last[rows] >= 64 * (rows // 64 + ahead)]
    linked = np.flatnonzero(root != np.arange(n))
    return prints[linked], prints[root[linked]]


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def _forests(radius: int, least_rows: int = 1 << 16):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.uint64)]

        def joined(upto: int) -> pa.RecordBatch:
            a, b = forest(held[0][:upto], held[1][:upto], radius)
            held[:] = [x[upto:] for x in held]
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])

        for batch in batches:
            new = batch["bucket"].to_numpy(), batch["print"].to_numpy().view(np.uint64)
            held[:] = [np.concatenate(x) for x in zip(held, new, strict=True)]
            if len(held[0]) >= least_rows:
                yield joined(int(np.searchsorted(held[0], held[0][-1])))
        yield joined(len(held[0]))

    return links


def piece_masks(radius: int) -> list[int]:
    """Bit masks of every two of the ``radius + 2`` pieces, as signed 64-bit values."""
    edges = [64 * k // (radius + 2) for k in range(radius + 3)]
    pieces = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(pieces, 2))]


def links(prints: DataFrame, radius: int = 3, part_rows: int = 1 << 16) -> DataFrame:
    """(src, dst): links that connect all distinct fingerprints (column ``print``) within the radius."""
    masks = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(m).alias("m")) for k, m in enumerate(piece_masks(radius))])
    filed = prints.select("print", F.explode(F.transform(masks, lambda x: F.xxhash64(x["k"], F.col("print").bitwiseAND(x["m"])))).alias("file"))
    sizes = stored(filed.groupBy("file").agg(F.count("*").alias("n")).where("n > 1"), "simhash-files")
    parts = F.ceil(F.col("n") / part_rows)
    part = F.pmod(F.xxhash64("print"), parts)
    meets = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda o: F.least(o, part) * parts + F.greatest(o, part))
    return (
        filed.join(sizes, "file")
        .select("print", "file", F.explode(meets).alias("tile"))
        .select("print", F.xxhash64("file", "tile").alias("bucket"))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_forests(radius), "src long, dst long")
    )


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 3, radius: int = 3) -> DataFrame:
    """(id, print, component_id) for every row: its fingerprint and the smallest id it is linked to."""
    prints = stored(docs.select(F.col(id).alias("id"), fingerprints(text, width).alias("print")), "simhash-prints")
    first = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "simhash-distinct")
    groups = connected_components(stored(links(first, radius), "simhash-links"))
    known = first.join(groups.withColumnRenamed("vertex", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    known = stored(known, "simhash-groups")
    smallest = stored(known.groupBy("component").agg(F.min("first").alias("component_id")), "simhash-ids")
    named = stored(known.join(smallest, "component").select("print", "component_id"), "simhash-named")
    return prints.join(named, "print").select(F.col("id").alias(id), "print", "component_id")


def one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` without the rows whose id is not the smallest of their group. Rows without an id stay."""
    found = near_duplicates(docs, id, text, width, radius)
    others = stored(found.where(F.col(id) != F.col("component_id")).select(id).distinct(), "simhash-copies")
    return docs.join(others, id, "left_anti")
