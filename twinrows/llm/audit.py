"""What text filters remove when they are applied in any order.

Filters overlap: a text that one filter removes may be one that the next would have
removed as well. To compare all orders without running any of them, each text is
judged by every filter once. Its verdicts form a mask with one bit for each filter
it fails, and the mask stands for a word with one bit for each subset of the
filters, set if the text survives that subset. Adding up the words bit by bit gives
the survivors of every subset, from which every figure of every order follows.

The words are added by carry-save: three words become a sum and a carry word, so
that one operation counts 32 subsets. Tasks return one row of sums for each part of
the corpus, however many texts it has.

Null texts count as empty, and empty texts are repeats of each other. Null parts
count as the part named ``''``. Texts without labels count for no label; of repeated
labels of a text, one that is set suffices. Texts without an id are never later
repeats and have no label. An empty table gives an empty result. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrows.session import stored

BLANKS = r"[\x20\x09-\x0D]+"
#: A word has a bit for each subset of the filters.
WORD_BITS = 32
MOST_FILTERS = 5
#: Parts that a task holds before it passes their counts on.
PARTS_HELD = 10_000


def text_failures(text: Column, least_words: int = 50, distinct_percent: int = 65, capital_percent: int = 5) -> dict[str, Column]:
    """Filters on single texts: too short, few different words, many capitals A-Z, symbols."""
    words = F.array_remove(F.split(text, BLANKS), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "short": F.size(words) < least_words,
        "repetitive": 100 * F.size(F.array_distinct(words)) < distinct_percent * F.size(words),
        "shouting": 100 * capitals > capital_percent * F.length(text),
        "symbols": text.rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """(id, part, failed) with the bits of the filters each text fails.

    The filters are those of :func:`text_failures` in their order, and last whether the
    same text occurs anywhere under a smaller id. Equal texts are found by their digests.
    """
    whole = F.coalesce(F.col("text"), F.lit(""))
    named = docs.select(F.col(id).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.col(text).alias("text"))
    found = text_failures(whole)
    judged = stored(
        named.select("id", "part", _mask(list(found.values())).alias("failed"), F.unhex(F.sha2(whole, 256)).alias("digest")), "judged-texts"
    )
    # Written first, so that Spark can split the rows of a text with very many copies.
    repeated = stored(judged.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-texts")
    later = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    mask = F.col("failed").bitwiseOR(F.when(later, 1 << len(found)).otherwise(0))
    return judged.join(repeated, "digest", "left").select("id", "part", mask.alias("failed"))


def _mask(failed: Sequence[Column]) -> Column:
    bits = [F.when(column, 1 << k).otherwise(0) for k, column in enumerate(failed)]
    return sum(bits[1:], bits[0])


def surviving_subsets(n_filters: int) -> np.ndarray:
    """For each mask of failed filters, a word whose bit s is set if no filter of subset s is among them."""
    subsets = np.arange(1 << n_filters)
    free = (subsets[:, None] & subsets[None, :]) == 0
    return (free.astype(np.uint64) << subsets.astype(np.uint64)).sum(axis=1).astype(np.uint32)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """In how many of the words each bit is set.

    Three words of equal weight become one of that weight and a carry of twice the
    weight, until at most two are left of each weight.
    """
    counts = np.zeros(WORD_BITS, np.int64)
    places = np.arange(WORD_BITS, dtype=np.uint32)
    weight = 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            a, b, c = words[: len(words) // 3 * 3].reshape(3, -1)
            carries.append(a & b | c & (a ^ b))
            words = np.concatenate([a ^ b ^ c, words[3 * len(a) :]])
        counts += weight * (words[:, None] >> places & 1).sum(axis=0, dtype=np.int64)
        words = np.concatenate(carries)
        weight *= 2
    return counts


def survivors(judged: DataFrame, n_filters: int, labels: Sequence[str] = ()) -> DataFrame:
    """Per part, the survivors of every subset of the filters, all and those with each label.

    ``judged`` has ``part``, ``failed`` and boolean columns named by ``labels``. The
    columns ``all`` and ``<label>`` of the result are arrays of counts, one for each
    subset: position s belongs to the filters whose bits are set in s.
    """
    if not 1 <= n_filters <= MOST_FILTERS:
        raise ValueError(f"a word holds the subsets of 1 to {MOST_FILTERS} filters, not of {n_filters}")
    table = surviving_subsets(n_filters)
    n_subsets = 1 << n_filters

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def counted() -> pa.RecordBatch:
            flat = np.concatenate(list(held.values())).ravel()
            sums = pa.FixedSizeListArray.from_arrays(pa.array(flat), flat.size // len(held)).cast(pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), sums], ["part", "sums"])

        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            words = table[batch.column(1).to_numpy(zero_copy_only=False)]
            chosen = [np.ones(len(words), bool)] + [c.to_numpy(zero_copy_only=False).astype(bool) for c in batch.columns[2:]]
            codes = parts.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            ends = np.flatnonzero(np.diff(codes[order], append=-1)) + 1
            for rows in np.split(order, ends[:-1]) if len(order) else []:
                sums = np.stack([bit_counts(words[rows][mask[rows]])[:n_subsets] for mask in chosen])
                name = parts.dictionary[int(codes[rows[0]])].as_py()
                held[name] = held[name] + sums if name in held else sums
            if len(held) >= PARTS_HELD:
                yield counted()
                held.clear()
        if held:
            yield counted()

    columns = ["part", F.col("failed").cast("int"), *[F.coalesce(F.col(x), F.lit(False)).alias(x) for x in labels]]
    entries = judged.select(*columns).mapInArrow(added, "part string, sums array<bigint>").select("part", F.posexplode("sums").alias("at", "n"))
    totals = entries.groupBy("part", "at").agg(F.sum("n").alias("n")).groupBy("part").agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("sums"))
    counts = totals.select("part", F.col("sums.n").alias("sums"))
    return counts.select("part", *[F.slice("sums", k * n_subsets + 1, n_subsets).alias(x) for k, x in enumerate(["all", *labels])])


def orders(counts: DataFrame, names: str, labels: Sequence[str] = ()) -> DataFrame:
    """What each filter does at each step of each order, from the survivors of all subsets.

    ``names`` has one letter for each filter. Returns part, filter_order, step, kept,
    removed, redundant (failing, but removed earlier), unique_fails (failing this filter
    only), ``<label>_lost`` (removed here, with the label) and shapley (removed by this
    filter, over all orders).
    """
    n = len(names)
    listed = list(permutations(range(n)))
    own = np.array([1 << k for order in listed for k in order])
    before = np.array([sum(1 << k for k in order[:step]) for order in listed for step in range(n)])
    everything = (1 << n) - 1
    called = ["".join(names[k] for k in order) for order in listed for _ in order]
    steps = np.tile(np.arange(1, n + 1), len(listed))
    columns = ["kept", "removed", "redundant", "unique_fails", *[f"{x}_lost" for x in labels], "shapley"]

    def ordered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, survived, *labelled in batch.itertuples(index=False):
                removed = survived[before] - survived[before | own]
                by_filter = {k: removed[own == k].sum() for k in set(own.tolist())}
                figures = [
                    survived[before | own],
                    removed,
                    survived[0] - survived[own] - removed,
                    survived[everything ^ own] - survived[everything],
                    *[x[before] - x[before | own] for x in labelled],
                    np.array([by_filter[k] for k in own.tolist()]),
                ]
                yield pd.DataFrame({"part": part, "filter_order": called, "step": steps} | dict(zip(columns, figures, strict=True)))

    return counts.mapInPandas(ordered, "part string, filter_order string, step int, " + ", ".join(f"`{c}` long" for c in columns))


def audit(docs: DataFrame, labels: DataFrame, flags: dict[str, str], names: str = "ABCDE", id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Every order of the filters over all texts, per part; ``flags`` names conditions on the columns of ``labels``."""
    known = labels.select(F.col(id).alias("id"), *[F.coalesce(F.expr(flag), F.lit(False)).alias(name) for name, flag in flags.items()])
    known = known.where(" or ".join(f"`{name}`" for name in flags)).groupBy("id").agg(*[F.bool_or(name).alias(name) for name in flags])
    judged = failures(docs, id, text, part).join(known, "id", "left")
    return orders(survivors(judged, len(names), list(flags)), names, list(flags))
