import random

from twinrows.operators import matching
from twinrows.operators.graph import connected_components
from twinrows.operators.matching import best_pairs, greedy_matching


def _edges(spark, rng, n_s=25, n_t=25, n_e=120):
    edges = {}
    for _ in range(n_e):
        s, t = rng.randint(1, n_s), rng.randint(1, n_t)
        edges[(s, t)] = rng.choice([0.5, 0.6, 0.75, 0.8, 1.0])
    rows = [(s, t, v) for (s, t), v in edges.items()]
    return rows, spark.createDataFrame(rows, "source_ordinal long, target_ordinal long, score double")


def test_greedy_matching_equals_sequential_greedy(spark):
    rng = random.Random(1)
    rows, df = _edges(spark, rng)
    free_s, free_t, expected = set(), set(), set()
    for s, t, v in sorted(rows, key=lambda r: (-r[2], r[0], r[1])):
        if s not in free_s and t not in free_t:
            expected.add((s, t))
            free_s.add(s)
            free_t.add(t)
    got = {(r.source_ordinal, r.target_ordinal) for r in greedy_matching(df).collect()}
    assert got == expected


def _sequential_greedy(rows):
    taken_s, taken_t, pairs = set(), set(), set()
    for s, t, _ in sorted(rows, key=lambda r: (-r[2], r[0], r[1])):
        if s not in taken_s and t not in taken_t:
            pairs.add((s, t))
            taken_s.add(s)
            taken_t.add(t)
    return pairs


def test_rows_that_all_tie_are_matched_in_few_rounds(spark, monkeypatch):
    rows = [(s, t, 0.8) for s in range(1, 121) for t in range(1, 101)]
    rows += [(s, t, 0.9) for s in (130, 132, 135) for t in (120, 121, 122, 123)] + [(135, 3, 0.6), (130, 130, 0.7), (7, 121, 0.5)]
    rounds = []
    write = matching.materialize
    monkeypatch.setattr(matching, "materialize", lambda df: rounds.append(1) or write(df))
    df = spark.createDataFrame(rows, "source_ordinal long, target_ordinal long, score double")
    got = {(r.source_ordinal, r.target_ordinal) for r in greedy_matching(df).collect()}
    assert got == _sequential_greedy(rows)
    assert len(rounds) < 10


def test_best_pairs_equal_brute_force(spark):
    rng = random.Random(2)
    rows, df = _edges(spark, rng)
    best_s = {}
    for s, t, v in rows:
        if s not in best_s or (-v, t) < (-best_s[s][1], best_s[s][0]):
            best_s[s] = (t, v)
    expected = {(s, t) for s, (t, _) in best_s.items()}
    chosen = {t for t, _ in best_s.values()}
    best_t = {}
    for s, t, v in rows:
        if t in chosen:
            continue
        if t not in best_t or (-v, s) < (-best_t[t][1], best_t[t][0]):
            best_t[t] = (s, v)
    expected |= {(s, t) for t, (s, _) in best_t.items()}
    got = {(r.source_ordinal, r.target_ordinal) for r in best_pairs(df).collect()}
    assert got == expected


def test_components_equal_union_find(spark):
    rng = random.Random(4)
    # A long chain plus random edges, so pointer jumping has work to do.
    edges = [(i, i + 1) for i in range(1, 60)] + [(rng.randint(100, 200), rng.randint(100, 200)) for _ in range(80)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    members = {}
    for v in {x for e in edges for x in e if e[0] != e[1]}:
        members.setdefault(find(v), []).append(v)
    expected = {v: min(vs) for vs in members.values() for v in vs}
    assert got == expected
