import datetime as dt
import hashlib

from pyspark.sql import functions as F

from twinrows.functions.text import cell_text, fingerprint, identifier, row_text, tokens


SCHEMA = "s string, n bigint, d double, day date, ts timestamp_ntz, codes array<string>, flag boolean"


def _row(spark, values):
    return spark.createDataFrame([values], SCHEMA)


def test_row_text_skips_nulls_and_flattens_lists(spark):
    df = _row(spark, ("a", 6, 12.0, dt.date(2024, 2, 3), dt.datetime(2024, 1, 1, 10, 0, 0), ["x", None, "y"], True))
    got = df.select(row_text(df).alias("t"), identifier(df).alias("i")).first()
    assert got.t == "a,6,12.0,2024-02-03,2024-01-01 10:00:00,x,y,true"
    assert got.i == "a_6_12.0_2024-02-03_2024-01-01 10:00:00_x_y_true"


def test_empty_list_and_nulls_contribute_nothing(spark):
    df = _row(spark, (None, None, 538.42, None, None, [], None))
    assert df.select(row_text(df)).first()[0] == "538.42"
    empty = _row(spark, (None, None, None, None, None, None, None))
    got = empty.select(identifier(empty).alias("i")).select("i", tokens(F.col("i")).alias("t")).first()
    assert got.i == "" and got.t == [""]


def test_timestamp_text_drops_fractions(spark):
    df = _row(spark, (None, None, None, None, dt.datetime(2024, 1, 1, 10, 0, 0, 500000), None, None))
    assert df.select(row_text(df)).first()[0] == "2024-01-01 10:00:00"


def test_tokens_split_at_every_underscore_and_keep_empty_pieces(spark):
    df = spark.createDataFrame([("a_b", "", "c_")], "x string, y string, z string")
    got = df.select(tokens(identifier(df)).alias("t")).first().t
    assert sorted(got) == sorted({"a", "b", "", "c"})


def test_fingerprint_is_md5_of_utf8_text(spark):
    # Made-up text with non-ASCII letters, a comma and a line break.
    text = "Halbrå, Nor\nsurren"
    got = spark.createDataFrame([(text,)], "t string").select(fingerprint(F.col("t"))).first()[0]
    assert got == hashlib.md5(text.encode("utf-8")).hexdigest()


def test_cell_text_prints_lists_like_python(spark):
    df = spark.createDataFrame([(["a", "b"], [], None)], "x array<string>, y array<string>, z array<string>")
    got = df.select(
        cell_text(F.col("x"), df.schema["x"].dataType),
        cell_text(F.col("y"), df.schema["y"].dataType),
        cell_text(F.col("z"), df.schema["z"].dataType),
    ).first()
    assert tuple(got) == ("['a', 'b']", "[]", None)
