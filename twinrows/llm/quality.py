"""Quality rules with a verdict per host.

Each text is measured on its own (:func:`text_measures`) and fails when it is
too short or repeats itself too much. Two more rules, many symbols and many short
repeated lines, tell nothing certain about a single text and count for its host
only. The failures are then counted per host and rule. A host's failure rate is shrunk towards the rate of all hosts by a
beta prior, fitted to the spread of the hosts by its first two moments, so a
host with a handful of texts is not condemned by one bad page. All texts of a
host whose shrunken rate exceeds ``most_failing`` for any rule are rejected.

Null and empty texts have no words and fail. Texts without a host are judged by
their own rules only. Repeated rows count as often as they occur. An empty
table gives an empty result. Other columns pass through; ``__measures`` is the
only name the functions reserve.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinrows.session import stored

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
MOST_PER_TEN_WORDS = 1
FIELD = "__measures"


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words that lie in a window of ``width`` words which occurs twice or more.

    Windows are compared by a 64-bit hash built from their words' hashes.
    """
    n = len(words) - width + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    in_order = np.sort(windows)
    if not (in_order[1:] == in_order[:-1]).any():
        return 0
    _, group, copies = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(copies[group] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def measure(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The five measures of one UTF-8 text; words are separated by ASCII blanks."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, BLANKS).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def text_measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=MEASURES)


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    return docs.withColumn(FIELD, text_measures(F.col(text).cast("binary")))


def text_failures() -> dict[str, Column]:
    """The rules for single texts: a name and when a measured text fails it."""
    m = F.col(FIELD)
    return {
        "too_short": m["n_words"] < LEAST_WORDS,
        "repetitive": m["n_repeat_words"] * 100 > m["n_words"] * MOST_REPEATED_PERCENT,
    }


def failures() -> dict[str, Column]:
    """All rules that are counted per host. Long repeated lines are repeated words already."""
    m = F.col(FIELD)
    return text_failures() | {
        "symbols": m["n_symbols"] * 10 > m["n_words"] * MOST_PER_TEN_WORDS,
        "repeated_lines": m["n_dup_lines"] * 10 > m["n_words"] * MOST_PER_TEN_WORDS,
    }


def text_failed() -> Column:
    rules = list(text_failures().values())
    return rules[0] | rules[1]


def rejected_hosts(measured: DataFrame, host: str = "source", most_failing: float = 0.5) -> DataFrame:
    """(host): those whose shrunken failure rate exceeds ``most_failing`` for a rule."""
    rules = failures()
    per_host = stored(
        measured.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("n"), *[F.sum(failed.cast("long")).alias(name) for name, failed in rules.items()]),
        "host-failures",
    )
    totals = per_host.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"), *[F.sum(r).alias(r) for r in rules]).first()
    bad = F.lit(False)
    for rule in rules:
        if not totals["n"]:
            break
        mean = totals[rule] / totals["n"]
        spread = per_host.agg(F.sum(F.col("n") * F.pow(F.col(rule) / F.col("n") - mean, 2))).first()[0] / totals["n"]
        prior = prior_weight(mean, spread, totals["hosts"], totals["n"])
        bad = bad | ((F.col(rule) + mean * prior) / (F.col("n") + prior) > most_failing)
    return stored(per_host.where(bad).select("host"), "rejected-hosts")


def prior_weight(mean: float, spread: float, hosts: int, texts: int, most: float = 1e6) -> float:
    """The beta prior's weight in texts (alpha + beta), by the method of moments.

    ``spread`` is the variance of the hosts' rates, weighted by their texts. The
    less it exceeds what chance alone gives, the more the prior weighs.
    """
    by_chance = mean * (1 - mean) * hosts / texts
    beyond_chance = spread - by_chance
    return most if beyond_chance <= 0 else min(most, max(1.0, (mean * (1 - mean) - spread) / beyond_chance))


def with_verdict(measured: DataFrame, hosts: DataFrame, host: str = "source") -> DataFrame:
    """Add ``kept``: the text passes its own rules and its host is not rejected."""
    rejected = hosts.select(F.col("host").alias("__host"), F.lit(True).alias("__rejected"))
    joined = measured.join(rejected, F.col(host) == F.col("__host"), "left")
    verdict = ~text_failed() & F.col("__rejected").isNull()
    return joined.withColumn("kept", verdict).drop("__host", "__rejected")


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with the columns they came with.

    Texts are measured twice, once for the hosts and once for the verdict, which
    costs less than moving or storing them in between.
    """
    measured = with_measures(docs, text)
    rejected = rejected_hosts(measured, host).select(F.col("host").alias("__host"))
    return measured.where(~text_failed()).drop(FIELD).join(rejected, F.col(host) == F.col("__host"), "left_anti")
