import datetime as dt

import pytest

from twinrows.operators import schema


def _pair(spark):
    src = spark.createDataFrame([("e1", dt.date(1990, 3, 5), 1.5)], "enc string, born date, amount double")
    # Made-up target rows with spellings that do and do not convert.
    tgt = spark.createDataFrame(
        [
            ("1234.50", "1990-03-05", "e1"),
            (" 1234.50 ", "05/03/1990", "e2"),
            ("N/A", None, "e3"),
            ("1,234.50", "1990", "e4"),
            ("1.5E3", " 1990-03-05 ", "e5"),
        ],
        "amount string, born string, enc string",
    )
    return src, tgt


def test_name_diff_laws(spark):
    a = spark.createDataFrame([(1, 2, 3)], "x int, y int, Z int")
    b = spark.createDataFrame([(1, 2, 3)], "y int, z int, w int")
    got = {tuple(r) for r in schema.column_name_diff(a, b).collect()}
    assert got == {("x", "source"), ("Z", "source"), ("z", "target"), ("w", "target")}
    swapped = {tuple(r) for r in schema.column_name_diff(b, a).collect()}
    assert swapped == {(c, "target" if s == "source" else "source") for c, s in got}
    assert schema.column_name_diff(a, a).count() == 0


def test_type_drift_and_alignment(spark):
    src, tgt = _pair(spark)
    drift = {tuple(r) for r in schema.type_drift(src, tgt).collect()}
    assert drift == {("born", "date", "string"), ("amount", "double", "string")}
    aligned = schema.align_types(src, tgt)
    assert aligned.columns == src.columns
    assert [f.dataType for f in aligned.schema] == [f.dataType for f in src.schema]
    got = {r.enc: (r.born, r.amount) for r in aligned.collect()}
    assert got["e1"] == (dt.date(1990, 3, 5), 1234.5)
    assert got["e2"] == (None, 1234.5)
    assert got["e3"] == (None, None)
    assert got["e4"] == (None, None)
    assert got["e5"] == (dt.date(1990, 3, 5), 1500.0)


def test_cast_failures_are_exactly_the_new_nulls(spark):
    src, tgt = _pair(spark)
    fails = {tuple(r) for r in schema.cast_failures(src, tgt, "enc").collect()}
    assert fails == {("e2", "born", "05/03/1990"), ("e3", "amount", "N/A"), ("e4", "amount", "1,234.50"), ("e4", "born", "1990")}
    aligned = {r.enc: r for r in schema.align_types(src, tgt).collect()}
    raw = {r.enc: r for r in tgt.collect()}
    nulled = {
        (e, c) for e in raw for c in ("born", "amount") if raw[e][c] is not None and aligned[e][c] is None
    }
    assert nulled == {(e, c) for e, c, _ in fails}


def test_alignment_stops_on_name_mismatch(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(1,)], "y int")
    with pytest.raises(schema.ColumnNameMismatch, match="only in source \\['x'\\]"):
        schema.align_types(a, b)


def test_row_counts(spark):
    a = spark.createDataFrame([(1,), (1,), (None,)], "x int")
    b = spark.createDataFrame([(1,)], "y string")
    assert tuple(schema.row_counts(a, b).first()) == (3, 1, 2)
    assert tuple(schema.row_counts(b, a).first()) == (1, 3, -2)
