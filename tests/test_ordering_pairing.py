import math
import random

import pytest
from pyspark.sql import functions as F

from twinrows.operators import pairing
from twinrows.operators.ordering import with_rank

SCHEMA = "side string, a string, b string, c string, d string"


def test_ranks_are_dense_and_independent_of_partitioning(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y"]), rng.randint(0, 50), rng.choice([None, "p", "q"])) for _ in range(400)]
    rows = list({r for r in rows})
    df = spark.createDataFrame(rows, "g string, n int, s string")
    expected = {}
    for g in ("x", "y"):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2] is not None, r[2] or ""))
        for i, r in enumerate(mine, 1):
            expected[r] = i
    for parts in (1, 3, 17):
        ranked = with_rank(df.repartition(parts), [F.col("n").asc(), F.col("s").asc_nulls_first()], "ord", group=["g"])
        got = {(r.g, r.n, r.s): r.ord for r in ranked.collect()}
        assert got == expected


def _ranked(spark, rows):
    return pairing.rank_residual(spark.createDataFrame(rows, SCHEMA), ["a", "b", "c", "d"])


def test_null_rows_sort_first(spark):
    rows = [
        ("source", None, "b", "c", "d"), ("source", "e", "f", "g", "h"),
        ("target", None, "b", "c", "x"), ("target", "e", "f", "g", "y"),
    ]
    pairs = pairing.positional_pairs(_ranked(spark, rows), ["a", "b", "c", "d"])
    diff = {r.ordinal: r for r in pairing.cell_diff(pairs).collect()}
    assert diff[1].a is None and diff[1].d == "actual: d\n mismatched: x"
    assert diff[2].d == "actual: h\n mismatched: y"


def test_positional_pairing_can_cross_rows(spark):
    rows = [
        ("source", "a", "p", "q", None), ("source", "b", "r", "s", None),
        ("target", "z", "p", "q", None), ("target", "b", "r", "t", None),
    ]
    pairs = pairing.positional_pairs(_ranked(spark, rows), ["a", "b", "c", "d"])
    got = {r.ordinal: (r.s.a, r.t.a) for r in pairs.collect()}
    assert got == {1: ("a", "b"), 2: ("b", "z")}
    scores = {r.ordinal: r.score for r in pairing.pair_scores(pairs).collect()}
    assert all(s < 0.5 for s in scores.values())


def test_unequal_residuals_fail_with_both_counts(spark):
    rows = [("source", "a", "b", "c", None), ("target", "a", "b", "x", None), ("target", "a", "b", "y", None)]
    with pytest.raises(pairing.ResidualSizeMismatch, match="1 \\(source\\) vs 2 \\(target\\)"):
        pairing.require_balanced(_ranked(spark, rows))
    sizes = pairing.residual_sizes(_ranked(spark, rows)).first()
    assert (sizes.n_source, sizes.n_target, sizes.balanced) == (1, 2, False)


def test_nan_equals_nan_and_changes_are_listed(spark):
    df = spark.createDataFrame(
        [("source", "a", float("nan"), "c", ["k"]), ("target", "a", float("nan"), "x", ["k", "m"])],
        "side string, a string, b double, c string, d array<string>",
    )
    ranked = pairing.rank_residual(df, ["a", "b", "c", "d"])
    pairs = pairing.positional_pairs(ranked, ["a", "b", "c", "d"])
    cells = {(r.column, r.source_value, r.target_value) for r in pairing.changed_cells(pairs).collect()}
    assert cells == {("c", "c", "x"), ("d", "['k']", "['k', 'm']")}
    counts = {r.column: r.n_changed for r in pairing.column_change_counts(pairs).collect()}
    assert counts == {"a": 0, "b": 0, "c": 1, "d": 1}
    patterns = [tuple(r) for r in pairing.change_patterns(pairs).collect()]
    assert patterns == [(["c", "d"], 1)]
    diff = pairing.cell_diff(pairs).first()
    assert math.isnan(float(diff.b))


def test_null_against_value_is_written_none(spark):
    rows = [("source", "a", "b", "c", "d"), ("target", "a", "b", "c", None)]
    pairs = pairing.positional_pairs(_ranked(spark, rows), ["a", "b", "c", "d"])
    assert pairing.cell_diff(pairs).first().d == "actual: d\n mismatched: None"
