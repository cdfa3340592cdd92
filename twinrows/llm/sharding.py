"""Training shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's
fractional rank says how far along its source it stands, between 0 and 1.
Sorting all rows by it interleaves the sources in proportion, and cutting the
sorted rows into equal runs gives shards whose row counts differ by at most one
and which hold each source's share to within about a row.

Ranks are counted in two steps, so no source is sorted in one task: rows fall
into ranges of the value they are ranked by, the counts of all ranges give each
range its first rank, and rows are numbered within their range only.

Rows without a source form a source of their own. Null texts have size
``overhead`` and checksum 0. Repeated rows are placed one by one. An empty table
gives an empty result. Only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinrows.session import stored

RANGE_ROWS = 100_000
HASHES = float(2**63)


def _ranked(rows: DataFrame, within: list[str], by: list[str], share: Column, ranges: int, name: str) -> DataFrame:
    """Add ``name`` (from 0) by the order of ``by`` within each group, and ``n``, the group's rows.

    ``share`` grows with the order and lies between 0 and 1.
    """
    rows = rows.withColumn("range", F.least(F.floor(share * ranges), F.lit(ranges - 1)).cast("int"))
    counts = rows.groupBy(*within, "range").agg(F.count("*").alias("here"))
    before = Window.partitionBy(*within).orderBy("range")
    first = counts.select(
        *within,
        "range",
        (F.sum("here").over(before) - F.col("here")).alias("first"),
        F.sum("here").over(Window.partitionBy(*within)).alias("n"),
    )
    place = F.row_number().over(Window.partitionBy(*within, "range").orderBy(*by)) - 1
    return rows.withColumn(name, place).join(stored(first, "shard-ranges"), [*within, "range"]).withColumn(name, F.col(name) + F.col("first")).drop("first", "range")


def interleaved_shards(
    docs: DataFrame,
    shards: int,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 17,
    overhead: int = 8,
) -> DataFrame:
    """(id, size, text_crc32, source, shard, slot) for every row; slots count from 0 in each shard."""
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead
    crc = F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    # A marked copy keeps a missing source apart from an empty one.
    stratum = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    slim = docs.select(F.col(id).alias("id"), size.alias("size"), crc.alias("text_crc32"), stratum.alias("stratum"))
    mixed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "text_crc32"), 1)
    slim = stored(slim.withColumn("mixed", mixed), "shard-rows")
    total = slim.count()
    ranges = max(16, total // RANGE_ROWS)

    ranked = _ranked(slim, ["stratum"], ["mixed", "id", "text_crc32", "size"], F.col("mixed") / HASHES, ranges, "rank")
    spread = stored(ranked.withColumn("part", (F.col("rank") + 0.5) / F.col("n")).drop("n"), "shard-ranks")
    everything = spread.withColumn("all", F.lit(0))
    placed = _ranked(everything, ["all"], ["part", "stratum", "rank"], F.col("part"), ranges, "position")
    shard = F.expr(f"position * {shards} div n")
    return placed.withColumn("shard", shard.cast("int")).select(
        F.col("id").alias(id),
        "size",
        "text_crc32",
        F.expr("if(stratum = '', null, substr(stratum, 2))").alias(source),
        "shard",
        (F.col("position") - F.expr(f"(shard * n + {shards - 1}) div {shards}")).alias("slot"),
    )
