"""Missing groups, blanks at the edges of values, tables matched by position, and jobs that are started again."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from helpers import as_bag
from twinrows.operators.schema import ColumnNameMismatch
from twinrows.plans import encounters, labs, reviews
from twinrows.plans.report import Reconciliation
from twinrows.sources.tables import read_table
from twinrows.streaming import jobs as streams

SCHEMA = "g string, a string, b string, c string, d string"


def test_rows_without_a_group_are_reported(spark, workdir):
    source = spark.createDataFrame([(None, "only", "here", "x", "y"), (None, "k", "l", "m", "1"), ("g", "p", "q", "r", "s")], SCHEMA)
    target = spark.createDataFrame([(None, "k", "l", "m", "2"), ("g", "p", "q", "r", "s")], SCHEMA)
    job = Reconciliation(source, target, within=["g"])
    sections = job.sections()
    assert as_bag(sections["only_in_source"].collect()) == as_bag([(None, "only", "here", "x", "y")])
    assert sections["mismatched"].count() == 1
    job.release()


def test_csv_report_keeps_blanks_at_the_edges(spark, workdir):
    source = spark.createDataFrame([("g", " lead", "trail ", "x", "y")], SCHEMA)
    job = Reconciliation(source, source.limit(0))
    job.write(workdir, fmt="csv")
    with_blanks = spark.read.text(f"{job.written_run}/only_in_source").collect()
    assert any(" lead,trail " in r.value for r in with_blanks)


def test_columns_correspond_by_position_without_a_name_check(spark):
    source = spark.createDataFrame([("g", "1", "2", "3", "4")], SCHEMA)
    target = source.toDF("v", "w", "x", "y", "z")
    with pytest.raises(ColumnNameMismatch):
        Reconciliation(source, target)
    job = Reconciliation(source, target, check_names=False)
    assert job.sections()["only_in_source"].count() == 0
    job.release()


def test_a_stream_job_continues_in_the_same_folder(spark, workdir, sf_small):
    target = read_table(spark, sf_small, "target_records").limit(40).repartition(4).persist()
    read_table(spark, sf_small, "source_records").limit(300).write.parquet(f"{workdir}/t/source_records.parquet")
    path = f"{workdir}/t/target_records.parquet"
    target.limit(15).write.parquet(path)
    first = streams.stream_target_unmatched(spark, f"{workdir}/t", f"{workdir}/out").count()
    target.subtract(target.limit(15)).write.mode("append").parquet(path)
    again = as_bag(streams.stream_target_unmatched(spark, f"{workdir}/t", f"{workdir}/out").collect())
    once = as_bag(streams.stream_target_unmatched(spark, f"{workdir}/t", f"{workdir}/new").collect())
    assert again == once and sum(once.values()) > first
    target.unpersist()


def test_a_streamed_report_equals_the_report_of_all_rows(spark, workdir, sf_small, monkeypatch):
    monkeypatch.setattr(streams, "read_stream", partial(streams.read_stream, files_per_batch=1))
    source = read_table(spark, sf_small, "source_records").orderBy("encounter_no").limit(60)
    source.write.parquet(f"{workdir}/t/source_records.parquet")
    target = source.withColumns({"birth_date": F.col("birth_date").cast("string"), "billed_amount": F.col("billed_amount").cast("string")})
    edited = target.withColumn("claim_status", F.when(F.hour("admit_ts") < 4, "edited").otherwise(F.col("claim_status")))
    edited.repartition(4).write.parquet(f"{workdir}/t/target_records.parquet")
    streamed = streams.stream_reconcile(spark, f"{workdir}/t", f"{workdir}/out").collect()
    assert as_bag(streamed) == as_bag(encounters.reconcile(spark, f"{workdir}/t").collect())
    assert len(streams.complete_batches(spark, f"{workdir}/out/arrived")) == 4
    assert {r.section: r.n_rows for r in streamed}["mismatched"] > 0


def test_late_target_rows(spark, sf_small):
    last = max(r[0] for r in read_table(spark, sf_small, "source_records").select("updated_at").collect())
    rows = read_table(spark, sf_small, "target_records").collect()
    assert as_bag(encounters.stale_target_rows(spark, sf_small).collect()) == as_bag(r for r in rows if r.updated_at > last)


def test_lab_results_without_an_encounter(spark, sf_small):
    known = [{r[0] for r in read_table(spark, sf_small, t).select("encounter_no").collect()} for t in ("source_records", "target_records")]
    want = Counter()
    for side, table, own, other in (("source", "lab_results_a", *known), ("target", "lab_results_b", *known[::-1])):
        for r in read_table(spark, sf_small, table).collect():
            if r.encounter_no not in own:
                want[side, r.lab_order_id, r.encounter_no, r.test_code, r.collected_ts, r.encounter_no in other] += 1
    assert want and Counter(map(tuple, labs.orphan_lab_results(spark, sf_small).collect())) == want


def test_reviewers_agree_as_often_as_the_threshold_says(spark, sf_small):
    rows = reviews.reviewer_agreement(spark, sf_small).collect()
    fitted = reviews.learned_threshold(spark, sf_small).first()
    assert len(rows) == len({r.reviewer for r in rows}) > 1
    assert abs(sum(r.n_agree for r in rows) / sum(r.n_reviews for r in rows) - fitted["accuracy"]) < 1e-9
