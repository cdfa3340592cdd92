import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(n))


def documents(spark, texts):
    rows = [(k, text, "en", f"host{k % 3}", len(text or "")) for k, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_bad_texts_go(spark):
    docs = documents(spark, {k: prose(k) for k in range(60)} | {100: None, 101: "", 102: "too short", 103: "a b c d e f g h " * 20})
    assert {r.doc_id for r in pipeline.quality_rules(spark, docs, "").collect()} == set(range(60))


def test_documents_of_common_lines_go(spark):
    menu = ["Home", "About us", "Contact"]
    texts = {k: "\n".join([*menu, prose(k)]) for k in range(20)}
    # Made-up pages without text of their own; some have blank lines between the menu's.
    texts |= {100: "\n".join(menu), 101: "Home\n\n \t\nContact", 102: "\r\n".join(menu), 103: "", 104: None, 105: prose(105)}
    kept = {r.doc_id: r for r in pipeline.line_dedup(spark, documents(spark, texts), "").collect()}
    assert set(kept) == {*range(20), 103, 104, 105}
    assert all(kept[k].text == prose(k) and kept[k].n_chars == len(prose(k)) for k in range(20))


def test_one_of_each_group_of_copies_stays(spark):
    long = prose(1, 3000)
    texts = {k: prose(k) for k in range(10, 30)} | {3: long, 2: long, 7: long + " end", 5: "x y", 6: "x y"}
    found = pipeline.near_dedup(spark, documents(spark, texts), "").collect()
    assert {r.doc_id for r in found} == {*range(10, 30), 2, 5}


@pytest.fixture
def folder(spark, workdir):
    items = [(k, prose(1000 + k, 30)) for k in range(5)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    menu = "Home\nAbout us\n"
    texts = {k: menu + prose(k) for k in range(30)} | {40: f"{prose(40)} {items[2][1]} {prose(41)}", 41: "short", 42: menu + prose(7)}
    documents(spark, texts).write.parquet(f"{workdir}/documents.parquet")
    return workdir


def test_documents_with_benchmark_items_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = pipeline.decontamination(spark, docs, folder)
    assert found.columns == docs.columns and {r.doc_id for r in found.collect()} == {*range(30), 41, 42}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the folder of the vocabulary")
def test_all_stages(spark, folder):
    before = spark.conf.get(pipeline.BATCH_ROWS)
    pieces = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(range(30))
    assert spark.conf.get(pipeline.BATCH_ROWS) == before
