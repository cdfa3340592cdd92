import os

import pytest

from twinrows.operators.pairing import ResidualSizeMismatch
from twinrows.operators.schema import ColumnNameMismatch
from twinrows.plans.report import Reconciliation, current_run

SCHEMA = "a string, b string, c string, `hash` string, `a.b` string"

SOURCE = [
    ("1", "p", "q", "h1", "x"),
    ("1", "p", "q", "h1", "x"),  # repeated and matched
    ("2", "r", "s", "h2", "y"),  # edited in the target
    ("3", "t", "u", "h3", "z"),  # only in source
]
TARGET = [
    ("1", "p", "q", "h1", "x"),
    ("2", "r", "s", "h2", "CHANGED"),
    ("9", "k", "l", "m", "n"),  # only in target
]


def _counts(manifest):
    return {r.section: (r.position, r.n_rows, r.note) for r in manifest.collect()}


def test_six_sections_are_written_and_counted(spark, workdir):
    src = spark.createDataFrame(SOURCE, SCHEMA)
    tgt = spark.createDataFrame(TARGET, SCHEMA)
    out = f"{workdir}/report"
    got = _counts(Reconciliation(src, tgt).write(out))
    assert got == {
        "mismatched": (1, 1, None),
        "only_in_source": (2, 1, None),
        "only_in_target": (3, 1, None),
        "matched_sample": (4, 2, None),
        "duplicates_in_source": (5, 2, None),
        "duplicates_in_target": (6, 0, "No records"),
    }
    run = current_run(spark, out)
    diff = spark.read.parquet(f"{run}/mismatched").first()
    assert diff["a.b"] == "actual: y\n mismatched: CHANGED" and diff["hash"] == "h2"
    assert sorted(os.listdir(run)) == sorted(
        ["mismatched", "only_in_source", "only_in_target", "matched_sample", "duplicates_in_source", "duplicates_in_target", "manifest"]
    )
    again = _counts(Reconciliation(src, tgt).write(out))
    assert again == got
    assert current_run(spark, out) != run and len(os.listdir(f"{out}/runs")) == 2


def test_identical_tables_give_an_empty_diff(spark, workdir):
    src = spark.createDataFrame(SOURCE, SCHEMA)
    got = _counts(Reconciliation(src, src).write(f"{workdir}/same"))
    assert got["mismatched"] == (1, 0, "No records")
    assert got["only_in_source"][1] == 0 and got["only_in_target"][1] == 0


def test_names_must_match(spark, workdir):
    src = spark.createDataFrame([("1",)], "a string")
    tgt = spark.createDataFrame([("1",)], "b string")
    with pytest.raises(ColumnNameMismatch):
        Reconciliation(src, tgt)


def test_bag_residual_fails_before_writing(spark, workdir):
    src = spark.createDataFrame([("a", "b", "c")] * 2, "x string, y string, z string")
    tgt = spark.createDataFrame([("a", "b", "x")], "x string, y string, z string")
    out = f"{workdir}/bag"
    with pytest.raises(ResidualSizeMismatch, match="2 \\(source\\) vs 1 \\(target\\)"):
        Reconciliation(src, tgt, residual="bag").write(out)
    assert not os.path.exists(out) and current_run(spark, out) is None
    got = _counts(Reconciliation(src, tgt).write(f"{workdir}/distinct"))
    assert got["mismatched"][1] == 1


def test_groups_are_reconciled_separately(spark, workdir):
    schema = "g string, a string, b string, c string"
    src = spark.createDataFrame([("g1", "a", "b", "c"), ("g2", "a", "b", "c")], schema)
    tgt = spark.createDataFrame([("g1", "a", "b", "x"), ("g2", "k", "l", "m")], schema)
    job = Reconciliation(src, tgt, within=["g"])
    out = f"{workdir}/groups"
    job.write(out)
    run = current_run(spark, out)
    assert sorted(x for x in os.listdir(f"{run}/groups") if x.startswith("of_g")) == ["of_g=%3Dg1", "of_g=%3Dg2"]
    assert [r.g for r in spark.read.parquet(f"{run}/groups/of_g=%3Dg2/section=only_in_source").collect()] == ["g2"]
    assert spark.read.parquet(f"{run}/groups/of_g=%3Dg1/section=mismatched").count() == 1


def test_missing_empty_and_padded_groups_stay_apart(spark, workdir):
    groups = [None, "", " ", "g", "G", "missing", "007"]
    src = spark.createDataFrame([(g, "a", "b") for g in groups], "g string, a string, b string")
    manifest = Reconciliation(src, src.limit(0), within=["g"]).write(workdir).collect()
    assert sorted((r.g is None, r.g or "") for r in manifest if r.n_rows == 1) == sorted((g is None, g or "") for g in groups)
    assert len(manifest) == 6 * len(groups)
    assert {r.section for r in manifest if r.n_rows} == {"only_in_source"}


def test_csv_report_counts_equal_parquet_report(spark, workdir):
    # Made-up rows whose changed cell holds a comma, a quote and a line break.
    src = spark.createDataFrame([("1", "a", ["x"]), ("2", 'say "hi",\nok', ["y", "z"])], "k string, v string, l array<string>")
    tgt = spark.createDataFrame([("1", "a", ["x"]), ("2", "say", ["y", "z"])], "k string, v string, l array<string>")
    parquet = _counts(Reconciliation(src, tgt).write(f"{workdir}/pq"))
    csv = _counts(Reconciliation(src, tgt).write(f"{workdir}/csv", fmt="csv"))
    assert csv == parquet
    run = current_run(spark, f"{workdir}/csv")
    diff = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{run}/mismatched").first()
    assert diff.v == 'actual: say "hi",\nok\n mismatched: say'
