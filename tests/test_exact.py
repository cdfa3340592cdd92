from pyspark.sql import functions as F

from twinrows.operators import exact
from twinrows.session import stored

from helpers import as_bag

SCHEMA = "a string, b string, c string"


def _cmp(spark, src_rows, tgt_rows, equality="text"):
    src = spark.createDataFrame(src_rows, SCHEMA)
    tgt = spark.createDataFrame(tgt_rows, SCHEMA)
    return src, tgt, exact.ExactComparison(src, tgt, equality)


def test_null_position_and_commas_collide_only_as_text(spark):
    rows_s = [("a", None, "b"), ("a,b", "c", None)]
    rows_t = [("a", "b", None), ("a", "b,c", None)]
    _, _, text = _cmp(spark, rows_s, rows_t, "text")
    assert text.source_unmatched().count() == 0
    _, _, typed = _cmp(spark, rows_s, rows_t, "typed")
    assert typed.source_unmatched().count() == 2
    assert typed.target_unmatched().count() == 2


def test_copies_do_not_multiply_matches(spark):
    src, _, cmp = _cmp(spark, [("a", None, None)] * 3, [("a", None, None)])
    assert cmp.matched_rows().count() == 3
    assert cmp.duplicates_in_source().count() == 3
    assert cmp.source_unmatched().count() == 0
    _, _, rev = _cmp(spark, [("a", None, None)], [("a", None, None)] * 3)
    assert rev.matched_rows().count() == 1
    assert rev.duplicates_in_target().count() == 3


def test_matched_and_unmatched_partition_the_source(spark):
    s = [("a", "1", None), ("a", "1", None), ("b", "2", "x"), ("c", None, None), (None, None, None)]
    t = [("a", "1", None), ("c", None, None), ("d", "4", "y"), (None, None, None), (None, None, None)]
    src, _, cmp = _cmp(spark, s, t)
    assert as_bag(cmp.matched_rows().collect()) + as_bag(cmp.source_unmatched().collect()) == as_bag(src.collect())
    assert as_bag(cmp.source_unmatched().collect()) == as_bag([("b", "2", "x")])
    assert as_bag(cmp.target_unmatched().collect()) == as_bag([("d", "4", "y")])


def test_a_table_against_itself_has_no_unmatched_rows(spark):
    s = [("a", "1", None), ("a", "1", None), (None, None, None)]
    _, _, cmp = _cmp(spark, s, s)
    assert cmp.source_unmatched().count() == 0 and cmp.target_unmatched().count() == 0


def test_distinct_rows_and_multiplicity(spark):
    s = [("a", None, None)] * 2 + [("b", None, None)]
    t = [("a", None, None)] * 3 + [("c", None, None)]
    src = spark.createDataFrame(s, SCHEMA)
    tgt = spark.createDataFrame(t, SCHEMA)
    got = {r.row_text: (r.n_source, r.n_target) for r in exact.distinct_rows(src, tgt).collect()}
    assert got == {"a": (2, 3), "b": (1, 0), "c": (0, 1)}
    multi = {tuple(r) for r in exact.multiplicity_diff(src, tgt).collect()}
    assert multi == {("a", 2, 3)}
    groups = {tuple(r) for r in exact.duplicate_groups(src, tgt).collect()}
    assert groups == {("source", "a", 2), ("target", "a", 3)}


def test_text_equality_collisions(spark):
    src = spark.createDataFrame([("a", None, "b"), ("x", "y", None)], SCHEMA)
    tgt = spark.createDataFrame([("a", "b", None), ("x", "y", None)], SCHEMA)
    got = {tuple(r) for r in exact.text_equality_collisions(src, tgt).collect()}
    assert got == {("a,b", 2)}


def test_matched_sample_is_a_sub_bag_of_matches(spark):
    rows = [(str(i), None, None) for i in range(1001)]
    _, _, cmp = _cmp(spark, rows, rows)
    sample = cmp.matched_sample(1000).collect()
    assert len(sample) == 1000
    assert not (as_bag(sample) - as_bag(rows))


def test_grouped_sample_keeps_at_most_n_per_group(spark):
    rows = [("g1", str(i), None) for i in range(30)] + [("g2", str(i), None) for i in range(5)]
    src = spark.createDataFrame(rows, SCHEMA)
    cmp = exact.ExactComparison(src, src, "text", within=["a"])
    got = cmp.matched_sample(10).groupBy("a").count().collect()
    assert {r.a: r["count"] for r in got} == {"g1": 10, "g2": 5}


def test_copies_of_one_row_are_spread_over_tasks(spark):
    rows = spark.range(100_020).selectExpr("if(id < 100000, 'same', concat('r', id)) as a", "if(id < 100000, 1, id) as b").repartition(8)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2000",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        for equality in ("text", "typed"):
            found = exact.ExactComparison(rows, rows, equality).duplicates_in_source()
            tasks = stored(found.withColumn("task", F.spark_partition_id())).groupBy("task").count().collect()
            assert sum(r["count"] for r in tasks) == 100_000
            assert len(tasks) > 2 and max(r["count"] for r in tasks) < 60_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_rows_that_are_not_wanted_are_not_shuffled(spark):
    source = spark.range(1000).selectExpr("id", "concat('long text ', id) as text").repartition(4)
    target = source.where("id % 100 > 0")
    for found, n in [
        (exact.ExactComparison(source, target).source_unmatched(), 10),
        (exact.duplicate_groups(source.union(source.where("id = 7")), target), 1),
    ]:
        assert found.count() == n
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "LeftOuter" not in plan and "BroadcastHashJoin" in plan


def test_rows_are_sifted_before_they_are_shuffled(spark):
    same = spark.range(2000).selectExpr("id", "concat('t', id) as text")
    left, right = (same.unionAll(spark.sql(f"select {k}L, null union all select {k}L, null")) for k in (-1, -2))
    compared = exact.ExactComparison(left, right)
    keyed = compared.identity.with_key(left)
    wanted = compared.counts.where("n_source = 0 or n_target = 0")
    assert 2 <= exact.maybe_among(keyed, wanted).count() < 20
    assert sorted((r.side, r.id) for r in compared.unmatched().collect()) == [("source", -1)] * 2 + [("target", -2)] * 2
