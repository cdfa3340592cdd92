"""Joins on group columns, where a missing group equals a missing group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places of the map of wanted rows that goes to every task, 64 to a word. It takes some 30 MB at most, for any number of rows.
PLACES = 1 << 26


def sifted(rows: DataFrame, wanted: DataFrame, hashed: Column) -> DataFrame:
    """The rows whose hash falls on a place that a hash of ``wanted`` takes: all with a wanted key and few others."""
    place = F.pmod(hashed, F.lit(PLACES))
    word, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(hashed, F.lit(64)).cast("int"))
    taken = wanted.groupBy(word.alias("__twr_word")).agg(F.bit_or(bit).alias("__twr_bits"))
    here = (word == F.col("__twr_word")) & (F.col("__twr_bits").bitwiseAND(bit) != 0)
    return rows.join(F.broadcast(taken), here, "left_semi")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys``, NULL equal to NULL; each key appears once, as the left side has it."""
    twins = {key: f"__twr_right_{n}" for n, key in enumerate(keys)}
    other = right.withColumnsRenamed(twins)
    quoted = {key: "`" + key.replace("`", "``") + "`" for key in keys}
    same = reduce(lambda a, b: a & b, [left[quoted[key]].eqNullSafe(other[twin]) for key, twin in twins.items()])
    return left.join(other, same, how).drop(*twins.values())
