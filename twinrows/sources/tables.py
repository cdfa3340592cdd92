"""Parquet tables laid out as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_RECORDS = "source_records"
TARGET_RECORDS = "target_records"
LAB_RESULTS_SOURCE = "lab_results_a"
LAB_RESULTS_TARGET = "lab_results_b"
PAIR_REVIEWS = "pair_reviews"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def encounter_pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The source and target encounter extracts, as stored."""
    return read_table(spark, folder, SOURCE_RECORDS), read_table(spark, folder, TARGET_RECORDS)


def lab_pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The source and target lab-result extracts, as stored."""
    return read_table(spark, folder, LAB_RESULTS_SOURCE), read_table(spark, folder, LAB_RESULTS_TARGET)
