import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from twinrows.operators import similarity
from twinrows.operators.similarity import TokenIndex
from twinrows.session import stored

from helpers import brute_pairs, jaccard_parts


def _sets(spark, named: dict):
    rows = [(k, sorted(v)) for k, v in named.items()]
    df = spark.createDataFrame(rows, "identifier string, tokens array<string>")
    return df.withColumn("n", F.size("tokens"))


def _random_sets(rng, n, prefix, vocab, hot):
    out = {}
    for i in range(n):
        size = rng.randint(1, 8)
        toks = {f"t{rng.randint(0, vocab)}" for _ in range(size)}
        if rng.random() < 0.6:
            toks |= set(hot[: rng.randint(1, len(hot))])
        out[f"{prefix}{i}"] = toks
    return out


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(1, 3), Fraction(7, 10), Fraction(1, 10)])
def test_prefix_join_equals_brute_force(spark, threshold, monkeypatch):
    # Tile hot tokens even at this small size, to exercise the split path.
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 7)
    rng = random.Random(7)
    hot = ["h1", "h2", "h3"]
    left = _random_sets(rng, 60, "L", 40, hot)
    right = _random_sets(rng, 60, "R", 40, hot)
    got = similarity.similar_pairs(_sets(spark, left), _sets(spark, right), threshold).collect()
    pairs = {(r.left_identifier, r.right_identifier) for r in got}
    assert pairs == brute_pairs(left, right, threshold.numerator, threshold.denominator)
    for r in got:
        s, u = jaccard_parts(left[r.left_identifier], right[r.right_identifier])
        assert r.score == s / u


def test_self_join_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 5)
    rng = random.Random(11)
    sets = _random_sets(rng, 70, "S", 30, ["h1", "h2"])
    got = similarity.self_similar_pairs(_sets(spark, sets)).collect()
    expected = {(a, b) for a, b in brute_pairs(sets, sets) if a < b}
    assert {(r.identifier_a, r.identifier_b) for r in got} == expected


def test_threshold_boundary_is_inclusive(spark):
    left = {"abc": {"a", "b", "c"}, "ab": {"a", "b"}}
    right = {"abx": {"a", "b", "x"}, "ax": {"a", "x"}}
    got = {(r.left_identifier, r.right_identifier): r.score for r in similarity.similar_pairs(_sets(spark, left), _sets(spark, right)).collect()}
    assert got[("abc", "abx")] == 0.5
    assert ("ab", "ax") not in got


def test_best_scores_equal_brute_force(spark):
    rng = random.Random(5)
    left = _random_sets(rng, 40, "L", 60, ["h"])
    right = _random_sets(rng, 40, "R", 60, ["h"])
    index = TokenIndex.build(_sets(spark, left), _sets(spark, right))
    stages = [Fraction(1, 2), Fraction(1, 4), Fraction(1, 10), Fraction(0)]
    ids = {r.sid: (r.side_no, r.identifier) for r in index.sets.collect()}
    for side_no, mine, other in ((0, left, right), (1, right, left)):
        got = {ids[r.sid][1]: r.best_score for r in index.best_scores(side_no, stages).collect()}
        for name, toks in mine.items():
            best = max((len(toks & o) / len(toks | o) for o in other.values()), default=0.0)
            assert (got[name] or 0.0) == pytest.approx(best)


def test_low_scores_are_found_without_pairing_all_sets_of_a_frequent_token(spark):
    """Every set shares three tokens with all others and a fourth one with its best partner only."""
    sides = [_sets(spark, {f"{side}{k}": {"a", "b", "c", f"r{k}", *(f"{side}{k}.{i}" for i in range(4))} for k in range(200)}) for side in "LR"]
    index = TokenIndex.build(*sides)
    assert index._scored(0, Fraction(1, 4), index._shareable(0), index._shareable(1)).count() == 200
    found = index.best_scores(None, [Fraction(1, 2), Fraction(1, 4), Fraction(0)]).collect()
    assert len(found) == 400 and {r.best_score for r in found} == {4 / 12}


def test_best_scores_within_groups_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 7)
    rng = random.Random(11)
    left, right = _random_sets(rng, 40, "L", 30, ["h"]), _random_sets(rng, 25, "R", 30, ["h"])
    group = F.when(F.substring("identifier", -1, 1) < "5", "low").alias("part")
    index = TokenIndex.build(*[_sets(spark, sets).select(group, "*") for sets in (left, right)], ["part"])
    names = {r.sid: r.identifier for r in index.sets.collect()}
    got = {names[r.sid]: r.best_score for r in index.best_scores(None, [Fraction(1, 2), Fraction(1, 7), Fraction(0)]).collect()}
    for mine, other in ((left, right), (right, left)):
        for name, toks in mine.items():
            same = [o for n, o in other.items() if (n[-1] < "5") == (name[-1] < "5")]
            assert (got[name] or 0.0) == max((len(toks & o) / len(toks | o) for o in same), default=0.0)


def test_partner_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 7)
    rng = random.Random(9)
    left, right = _random_sets(rng, 60, "L", 25, ["h1", "h2"]), _random_sets(rng, 50, "R", 25, ["h1", "h2"])
    index = TokenIndex.build(_sets(spark, left), _sets(spark, right))
    names = {r.sid: r.identifier for r in index.sets.collect()}
    for t in (Fraction(1, 2), Fraction(3, 4)):
        pairs = brute_pairs(left, right, t.numerator, t.denominator)
        for side_no in (0, 1):
            assert {names[r.sid] for r in index.partnered(side_no, t).collect()} == {pair[side_no] for pair in pairs}


def test_search_among_rows_that_are_all_alike_builds_no_pairs(spark):
    sides = [_sets(spark, {f"{side}{k}": {"a", "b", "c", f"{side}{k}"} for k in range(1000)}) for side in "LR"]
    index = TokenIndex.build(*sides)
    for side_no in (0, 1):
        found = index.partnered(side_no, Fraction(1, 2))
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "Join LeftSemi" in plan and "Join Inner" not in plan
        assert found.count() == 1000


def test_rows_of_a_token_that_all_have_spread_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = spark.range(40_000).repartition(16).selectExpr("0 as side_no", "id as sid", "explode(array('F', concat('t', id))) as token")
        tasks = similarity.numbered(rows).withColumn("task", F.spark_partition_id())
        tasks = stored(tasks).where("token = 'F'").groupBy("task").agg(F.count("*").alias("n")).collect()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert sum(r.n for r in tasks) == 40_000 and max(r.n for r in tasks) < 20_000


def test_partner_search_moves_slim_rows_first(spark):
    """Sets that meet their partner at a rare token are settled before token lists are sent along."""
    sides = [_sets(spark, {f"{side}{k}": {f"r{k}", f"s{k}", f"t{k}", "h", f"{side}{k}"} for k in range(300)}) for side in "LR"]
    index = TokenIndex.build(*sides)
    for side_no in (0, 1):
        looks = index._looks(side_no, Fraction(1, 2), None, None)
        assert looks.count() <= 300 * similarity.FIRST_LOOKS
        assert index._verified(looks, Fraction(1, 2)).count() == 300
        assert index.partnered(side_no, Fraction(1, 2)).count() == 300


def test_a_pair_found_for_one_side_settles_the_other(spark, monkeypatch):
    sides = [_sets(spark, {f"{side}{k}": {f"r{k}", f"s{k}", f"t{k}", "h", f"{side}{k}"} for k in range(300)}) for side in "LR"]
    index = TokenIndex.build(*sides)
    assert index.partnered(0, Fraction(1, 2)).count() == 300
    asked, look = [], TokenIndex._looks
    monkeypatch.setattr(TokenIndex, "_looks", lambda self, side_no, t, mine, other: asked.append(mine) or look(self, side_no, t, mine, other))
    assert index.partnered(1, Fraction(1, 2)).count() == 300
    assert [rows.count() for rows in asked] == [0]


def test_identifiers_alone_are_indexed_by_their_pieces(spark):
    sides = [spark.createDataFrame([(text,) for text in texts], "identifier string") for texts in (["a_b_c", "x_"], ["a_b_d", "_y_a"])]
    index = TokenIndex.build(*sides)
    assert "tokens" not in index.sets.columns
    found = index.named(index.verified_pairs(Fraction(1, 4)), "left", "right").select("left", "right", "score").collect()
    assert sorted(map(tuple, found)) == [("a_b_c", "a_b_d", 2 / 4), ("x_", "_y_a", 1 / 4)]
