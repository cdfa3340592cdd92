"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``; its result is written as Parquet and
read again as the next stage's ``docs``. All stages but the last return the
columns of ``documents``. A text that changes gets its length in ``n_chars`` anew.

Quality rules drop null, empty and short texts. The later stages keep those that they are
given: they have no line, no near copy and no benchmark item. Repeated rows are near copies of each
other only if their ids differ. Rows without an id stay. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrows.llm import benchmarks, lines, packing, quality, simhash
from twinrows.session import stored


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python a thousand at a time; they are long, and workers keep the memory of their largest batch."""
    spark.conf.set(BATCH_ROWS, "1000")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, and those of sources that mostly are."""
    small_batches(spark)
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share; a document that has no other text goes."""
    small_batches(spark)
    found = lines.drop_common_lines(docs)
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"\S")
    kept = found.where(~F.coalesce(emptied, F.lit(False)))
    changed = F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", changed).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    small_batches(spark)
    return simhash.one_of_each(docs).select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    small_batches(spark)
    return benchmarks.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    small_batches(spark)
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = spark.conf.get(BATCH_ROWS)
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return docs
