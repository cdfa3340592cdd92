"""Laws that tie the sections together, on random small tables with odd values."""

import random

import pytest
from pyspark.sql import functions as F

from twinrows.operators import exact
from twinrows.operators.classify import SimilarityClassification

from helpers import as_bag

SCHEMA = "a string, b string, c string, d string"
# Values with the row-text joiners and blanks, plus NULL and empty text.
VALUES = ["x", "y", "x,y", "x_y", "", " x", None, "z", "w", "q_r_s"]


def _table(rng, n):
    return [tuple(rng.choice(VALUES) for _ in range(4)) for _ in range(n)]


def _mutate(rng, rows):
    out = []
    for r in rows:
        roll = rng.random()
        if roll < 0.15:
            continue
        if roll < 0.35:
            r = tuple(rng.choice(VALUES) if rng.random() < 0.3 else v for v in r)
        out.append(r)
        if rng.random() < 0.1:
            out.append(r)
    return out + _table(rng, 3)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sections_partition_the_rows(spark, seed):
    rng = random.Random(seed)
    s_rows = _table(rng, 40)
    t_rows = _mutate(rng, s_rows)
    src = spark.createDataFrame(s_rows, SCHEMA).repartition(3)
    tgt = spark.createDataFrame(t_rows, SCHEMA).repartition(5)
    cmp = exact.ExactComparison(src, tgt)
    sim = SimilarityClassification(cmp)
    source_bag = as_bag(src.collect())
    assert as_bag(cmp.matched_rows().collect()) + as_bag(cmp.source_unmatched().collect()) == source_bag
    for side, unmatched in ((exact.SOURCE, cmp.source_unmatched()), (exact.TARGET, cmp.target_unmatched())):
        bag = as_bag(r[1:] for r in sim.residual_bag().where(F.col("side") == side).collect())
        only = as_bag(sim.only_in(side).collect())
        assert bag + only == as_bag(unmatched.collect())
    exclusive = sim.exclusive_rows()
    assert as_bag(r[1:] for r in exclusive.where(F.col("side") == exact.SOURCE).collect()) == as_bag(
        sim.only_in(exact.SOURCE).collect()
    )


@pytest.mark.parametrize("seed", [4, 5])
def test_results_do_not_depend_on_partitioning(spark, seed):
    rng = random.Random(seed)
    s_rows = _table(rng, 50)
    t_rows = _mutate(rng, s_rows)

    def run(ps, pt):
        src = spark.createDataFrame(s_rows, SCHEMA).repartition(ps)
        tgt = spark.createDataFrame(t_rows, SCHEMA).repartition(pt)
        sim = SimilarityClassification(exact.ExactComparison(src, tgt))
        return as_bag(sim.similar_pairs().collect()), as_bag(sim.residual_distinct().collect())

    assert run(1, 1) == run(7, 3)


def test_a_table_against_itself_has_no_differences(spark):
    rng = random.Random(6)
    src = spark.createDataFrame(_table(rng, 60), SCHEMA)
    sim = SimilarityClassification(exact.ExactComparison(src, src))
    assert [rows.count() for rows in sim.classified.values()] == [0, 0]
    assert sim.similar_pairs().count() == 0
