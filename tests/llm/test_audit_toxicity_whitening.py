import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from twinrows.llm import audit, toxicity, whitening

FLAGS = {"good": "quality = 1", "toxic": "toxic = 1"}
LABELS = "doc_id long, quality int, toxic int"


def applied_one_by_one(docs, labels):
    """Every order of the five filters, run filter by filter."""
    first, flags = {}, {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, quality, toxic in (row for row in labels if row[0] is not None):
        good, bad = flags.get(doc_id, (False, False))
        flags[doc_id] = good or quality == 1, bad or toxic == 1
    judged = []
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and doc_id > first[text],
        }
        judged.append((source or "", {k for k, bad in failed.items() if bad}, flags.get(doc_id, (False, False))))
    rows, by_filter = [], Counter()
    for part in {p for p, _, _ in judged}:
        every = [(f, l) for p, f, l in judged if p == part]
        for order in permutations("ABCDE"):
            left = every
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if name in x[0]], [x for x in left if name not in x[0]]
                by_filter[part, name] += len(gone)
                failing = sum(name in f for f, _ in every)
                alone = sum(f == {name} for f, _ in every)
                lost = sum(l[0] for _, l in gone), sum(l[1] for _, l in gone)
                rows.append((part, "".join(order), step, len(left), len(gone), failing - len(gone), alone, *lost))
    return sorted((*r, by_filter[r[0], r[1][r[2] - 1]]) for r in rows)


def test_filter_audit_equals_running_every_order(spark, odd, empty):
    long = " ".join(f"w{k}" for k in range(60))
    texts = [long, long.upper(), long + " #", "short", "a b " * 40, "A B $ " * 40, None, "", long + " é\U0001f600", "\x0bSHORT\x1c"]
    docs = [(k, texts[k * 7 % 10 if k % 3 else 0], [None, "", "a", "b"][k % 4]) for k in range(150)]
    docs += [(5, texts[5], "a"), (None, long, "b"), (None, None, None)]
    labels = [(k, k % 2, [0, 1, None][k % 3]) for k in range(0, 150, 2)] + [(4, 1, 1), (4, 0, 0), (None, 1, 1), (999, 1, 1)]
    found = audit.audit(spark.createDataFrame(docs, "doc_id long, text string, source string"), spark.createDataFrame(labels, LABELS), FLAGS)
    assert sorted(map(tuple, found.collect())) == applied_one_by_one(docs, labels)

    rows = odd.select("doc_id", "text", "source").collect()
    nothing = spark.createDataFrame([], LABELS)
    assert sorted(map(tuple, audit.audit(odd, nothing, FLAGS).collect())) == applied_one_by_one(rows, [])
    assert audit.audit(empty, nothing, FLAGS).count() == 0


def test_bits_are_counted_like_one_by_one():
    random = np.random.default_rng(3)
    for n in (0, 1, 2, 3, 4, 31, 1000, 4097):
        words = random.integers(0, 1 << 32, n, dtype=np.uint32)
        assert audit.bit_counts(words).tolist() == [int((words >> np.uint32(k) & 1).sum()) for k in range(32)]


def test_spellings_are_folded():
    # Made-up disguises of a harmless word.
    for written in ["Villain", "v1lla1n", "vi11ain", "VILL4IN", "vill@in", "villаin", "ｖｉｌｌａｉｎ", "villain$$$", "\"villain!\""]:
        assert toxicity.folded(f"a {written}, b") == " a viiiain b ", written
    assert toxicity.folded("Version 2.0 of 455") == " version 2 0 of 455 "
    assert toxicity.folded("сор") == " сор "
    assert toxicity.folded(None) == toxicity.folded(" \n") == " "


def test_terms_inside_exceptions_do_not_count():
    lexicon = toxicity.Lexicon({"trash": 2.0, "heap": 1.0}, frozenset(["trash can", "trash can heap"]))
    for text, weight in [(" trash ", 2), (" trash trash ", 4), (" trash can ", 0), (" trash can heap ", 0), (" trash can x heap trash ", 3), (" trashy ", 0), (" ", 0)]:
        assert sum(w for *_, w in lexicon.matches(text)) == weight, text
    assert lexicon.density(" trash a b c ") == 1.0
    assert list(toxicity.phrases(lexicon, " a trash b heap ")) == ["a trash", "trash b", "b heap"]


def made_up_comments(n, seed):
    """Made-up comments: rude ones call names, polite ones hold the same word in a harmless phrase."""
    random = np.random.default_rng(seed)
    words = [f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]
    for k in range(n):
        text = list(random.choice(words, random.integers(5, 80)))
        rude = k % 5 == 0
        if rude:
            text.insert(int(random.integers(len(text))), str(random.choice(["villain", "v1llain", "rascal", "RASCAL"])))
        elif k % 5 == 1:
            text.insert(int(random.integers(len(text))), "rascal fair")
        yield " ".join(text), int(rude)


def test_toxic_texts_are_found(spark, odd, empty):
    rows = [(k, *row) for k, row in enumerate(made_up_comments(2000, 1))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    labels = docs.where("doc_id < 1000").select("doc_id", F.col("truth").alias("toxic"))
    model = toxicity.learn(docs, labels)
    assert {"viiiain", "rascai"} <= set(model.lexicon.weights) and "rascai fair" in model.lexicon.exceptions
    found = toxicity.score(docs, model).where("doc_id >= 1000").toPandas()
    assert ((found.score >= 0.5) == (found.truth == 1)).mean() > 0.98
    assert "viiiain" in toxicity.learn(docs, labels, most_texts=500).lexicon.weights
    many = labels.unionAll(labels).unionAll(labels)
    assert "viiiain" in toxicity.learn(docs, many, most_texts=2500).lexicon.weights

    scores = toxicity.score(odd, model)
    assert scores.columns == [*odd.columns, "score"] and scores.where("score between 0 and 0.5").count() == odd.count()
    assert toxicity.score(empty, model).count() == 0
    for labels in (spark.createDataFrame([], "doc_id long, toxic int"), labels.where("toxic = 0")):
        assert toxicity.score(odd, toxicity.learn(odd, labels)).where("score = 0").count() == odd.count()


@pytest.mark.parametrize("size", [1, 2, 7, 60])
def test_leading_components_equal_a_full_decomposition(size):
    random = np.random.default_rng(size)
    turn, _ = np.linalg.qr(random.standard_normal((size, size)))
    few = max(1, size // 3)
    for values in (random.random(size), np.repeat([3.0, 1.0], [few, size - few]), np.append(random.random(few), np.zeros(size - few)), 10.0 ** -np.arange(size)):
        matrix = (turn * values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.leading_components(matrix, 32)
        assert len(found) == min(32, (values > 1e-12 * values.max()).sum()) or values.min() < 1e-10
        assert np.allclose(found, np.sort(np.linalg.eigvalsh(matrix))[::-1][: len(found)], atol=1e-13)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13) and np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


def test_whitened_vectors(spark):
    random = np.random.default_rng(5)
    x = random.standard_normal((300, 6)) @ random.standard_normal((6, 6)) + 100
    x[:100] = x[0]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(7, x[7].tolist()), (None, x[8].tolist())]
    broken = [(1000, None), (1001, []), (1002, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1003, [float("nan")] * 6), (1004, [float("-inf")] * 6), (1005, [1.0])]
    frame = spark.createDataFrame(rows + broken, "vec_id long, embedding array<float>").selectExpr("*", "1 as x", "2 as id", "3 as component").repartition(5)
    found = whitening.whiten(frame, most=4).toPandas()

    whole = np.array([np.floor(64 * np.float32(v).astype(float)) for _, v in rows]).astype(np.int64) + 1_000_000
    n, sums = len(whole), whole.sum(axis=0)
    centred = whole - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    white = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(found) == 4 * n and set(found.n) == {n} and found.identity_error.max() < 1e-10
    for component, own in found.groupby("component"):
        expected = np.sort(np.abs(white[:, component - 1]))
        assert np.allclose(np.sort(np.abs(own.whitened)), expected, atol=1e-9)
        assert np.allclose(own.explained, values[-component] / values.sum())
        assert sorted(own.deviation) == sorted(((n * whole - sums) ** 2).sum(axis=1))

    for nothing in (frame.where("vec_id >= 1000"), frame.where("vec_id = 3"), frame.where("false")):
        assert whitening.whiten(nothing).count() == 0 and whitening.whiten(nothing).columns == list(found.columns)
