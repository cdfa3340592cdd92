"""Jobs over the source and target lab-result extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrows.operators import schema
from twinrows.operators.pairing import column_change_counts
from twinrows.plans.report import Reconciliation
from twinrows.session import scratch_path
from twinrows.sources.tables import LAB_RESULTS_TARGET, SOURCE_RECORDS, TARGET_RECORDS, encounter_pair, lab_pair, read_table


def column_name_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Column names only one of the two lab extracts has; any row stops a reconciliation."""
    source, target = lab_pair(spark, folder)
    return schema.column_name_diff(source, target)


def lab_type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Shared lab columns whose types differ."""
    source, target = lab_pair(spark, folder)
    return schema.type_drift(source, target)


def lab_reconcile(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The six-section report of the two lab extracts, once their columns agree; each section's row count."""
    source, target = lab_pair(spark, folder)
    agreed = target.drop("feed_name").withColumnRenamed("units", "unit")
    return Reconciliation(source, agreed).write(out or scratch_path(spark, "lab-report"))


def reconcile_by_position(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the report with columns matched by position, and count per position the pairs that differ there."""
    source, target = lab_pair(spark, folder)
    job = Reconciliation(source, schema.by_position(source, target))
    job.write(out or scratch_path(spark, "positional-report"))
    names = [(n + 1, s, t) for n, (s, t) in enumerate(zip(source.columns, target.columns, strict=False))]
    places = spark.createDataFrame(names, "position int, source_column string, target_column string")
    counts = column_change_counts(job.pairs()).withColumnRenamed("column", "source_column")
    return places.join(counts, "source_column").select("position", "source_column", "target_column", "n_changed")


def strict_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load each target extract under its source's types if all its values convert; show what stopped the others."""
    out = out or scratch_path(spark, "strict-load")
    pairs = {TARGET_RECORDS: encounter_pair(spark, folder), LAB_RESULTS_TARGET: lab_pair(spark, folder)}
    loads = [
        schema.load_if_all_convert(source, target, f"{out}/{name}").select(F.lit(name).alias("target_table"), "*")
        for name, (source, target) in pairs.items()
    ]
    return loads[0].unionByName(loads[1])


def orphan_lab_results(spark: SparkSession, folder: str) -> DataFrame:
    """Lab results of both sides whose encounter is missing from their own side's extract."""
    found = []
    tables = {name: read_table(spark, folder, name).select("encounter_no").distinct() for name in (SOURCE_RECORDS, TARGET_RECORDS)}
    for side, lab, own, other in zip(("source", "target"), lab_pair(spark, folder), tables.values(), list(tables.values())[::-1], strict=True):
        missing = lab.join(own, "encounter_no", "left_anti")
        elsewhere = other.select("encounter_no", F.lit(True).alias("there"))
        found.append(
            missing.join(elsewhere, "encounter_no", "left").select(
                F.lit(side).alias("side"),
                "lab_order_id",
                "encounter_no",
                "test_code",
                "collected_ts",
                F.coalesce("there", F.lit(False)).alias("in_other_side"),
            )
        )
    return found[0].unionByName(found[1])
