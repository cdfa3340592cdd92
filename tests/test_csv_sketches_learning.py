import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from twinrows.operators import similarity
from twinrows.operators.learning import fit_threshold
from twinrows.operators.similarity import similar_pairs
from twinrows.sources.csv import read_csv


def test_csv_keeps_null_empty_quotes_breaks_and_blanks(spark, workdir):
    # Made-up extract: a quoted comma, doubled quotes, a line break, edge blanks,
    # empty text next to NULL, and non-ASCII letters.
    lines = [
        "name,amount,ts",
        '"Halbrå, Nor",1.50,2024-01-01 10:00:00',
        '"say ""hi""\nthere",,2024-01-02 00:00:01',
        '" padded ","",',
        ',7,2024-01-03 12:00:00',
    ]
    path = f"{workdir}/x.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    df = read_csv(spark, path, spark.createDataFrame([], "name string, amount string, ts timestamp_ntz").schema)
    got = [tuple(r) for r in df.collect()]
    assert got == [
        ("Halbrå, Nor", "1.50", dt.datetime(2024, 1, 1, 10, 0, 0)),
        ('say "hi"\nthere', None, dt.datetime(2024, 1, 2, 0, 0, 1)),
        (" padded ", "", None),
        (None, "7", dt.datetime(2024, 1, 3, 12, 0, 0)),
    ]


def _sets(spark, named):
    df = spark.createDataFrame([(k, sorted(v)) for k, v in named.items()], "identifier string, tokens array<string>")
    return df.withColumn("n", F.size("tokens"))


def test_threshold_fit_equals_brute_force(spark):
    rng = random.Random(12)
    rows = []
    for i in range(200):
        union = rng.randint(4, 30)
        shared = rng.randint(0, union)
        label = None if rng.random() < 0.1 else (shared / union + rng.uniform(-0.2, 0.2) > 0.5)
        rows.append((i, label, shared, union))
    df = spark.createDataFrame(rows, "review_id long, label boolean, shared int, union int")
    got = fit_threshold(df, "label", "shared", "union", 20).first()
    used = [r for r in rows if r[1] is not None]
    best = None
    for k in range(1, 20):
        t = Fraction(k, 20)
        acc = Fraction(sum((Fraction(s, u) >= t) == lab for _, lab, s, u in used), len(used))
        if best is None or acc > best[1]:
            best = (t, acc)
    assert got.threshold == pytest.approx(float(best[0]))
    assert got.accuracy == pytest.approx(float(best[1]))
    assert got.n_reviews == len(used)
