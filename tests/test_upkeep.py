"""A report kept current batch by batch equals one made from everything that has arrived."""

import random

from pyspark.sql import functions as F

from twinrows.operators import classify, exact
from twinrows.operators.classify import SimilarityClassification
from twinrows.plans.report import Reconciliation, current_run
from twinrows.streaming import jobs

SCHEMA = "a string, b string, c string, d string"


def _tables(rng):
    """Source rows in families of similar ones, and target batches of copies, edited and new rows."""
    source = [(f"f{k % 12}", f"g{k % 12}", f"v{k}", rng.choice(["x", "y", None])) for k in range(60)]
    batches = []
    for n in range(4):
        copies = rng.sample(source, 18)
        edited = [(a, b, f"new{n}{i}", d) for i, (a, b, _, d) in enumerate(rng.sample(source, 6))]
        batches.append(copies + edited + [(f"only{n}", "t", f"z{n}", None), (None, None, None, None)])
    return source, batches


def test_report_follows_the_stream(spark, workdir):
    source = spark.createDataFrame([(f"a{k}", f"b{k}", f"c{k}", "x") for k in range(8)], SCHEMA)
    batches = [
        [("a0", "b0", "c0", "x"), ("a1", "b1", "c1", "edited")],
        [("a2", "b2", "c2", "x"), ("a2", "b2", "c2", "x"), ("new", "row", None, None)],
        [("a3", "b3", "edited", "x"), ("a4", "b4", "c4", "x")],
    ]
    arrived = []
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{workdir}/in/part{n}")
        arrived += rows
        stream = jobs.read_stream(spark, f"{workdir}/in/*", source)
        kept = jobs.reconcile_stream(source, stream, source, f"{workdir}/out")
        whole = Reconciliation(source, spark.createDataFrame(arrived, SCHEMA)).write(f"{workdir}/whole{n}")
        assert sorted(kept.collect()) == sorted(whole.collect())
        runs = [current_run(spark, f"{workdir}/{path}") for path in ("out/report", f"whole{n}")]
        for section in ("mismatched", "only_in_source", "only_in_target", "duplicates_in_target"):
            first, second = (spark.read.parquet(f"{run}/{section}") for run in runs)
            assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
    assert kept.where(F.col("section") == "mismatched").first().n_rows == 2


def test_report_writes_unmatched_rows_once(spark, monkeypatch):
    """Every batch of a stream writes a report, so each table written for it counts many times."""
    source = spark.createDataFrame([("a", "b", "c", "1"), ("d", "e", "f", "2"), ("m", "m", "m", "m")], SCHEMA)
    target = spark.createDataFrame([("a", "b", "c", "3"), ("m", "m", "m", "m"), ("m", "m", "m", "m")], SCHEMA)
    comparison, written, write = exact.ExactComparison(source, target), [], classify.stored
    monkeypatch.setattr(classify, "stored", lambda df, name: written.append(name) or write(df, name))
    comparison.settle()
    kept = comparison.notable.select(exact.SIDE, "a", exact.N_SOURCE, exact.N_TARGET).collect()
    assert sorted(map(tuple, kept)) == [("source", "a", 1, 0), ("source", "d", 1, 0), ("target", "a", 0, 1), ("target", "m", 1, 2), ("target", "m", 1, 2)]
    found = SimilarityClassification(comparison, cache=False)
    assert [tuple(r) for r in found.only_in(exact.SOURCE).collect()] == [("d", "e", "f", "2")]
    assert "unmatched-rows" not in written
