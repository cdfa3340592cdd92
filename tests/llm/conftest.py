import pytest

LONG = "wort " * 60_000

#: Made-up rows with missing values, empty and very long texts, and repeated rows.
ODD = [
    (1, "one two three four five", "en", "a", 23),
    (1, "one two three four five", "en", "a", 23),
    (2, None, "en", "a", None),
    (3, "", None, None, 0),
    (None, "No id here.\nBut two lines.", "en", None, 26),
    (5, LONG, None, "b", len(LONG)),
    (6, " \n\t\n ", "de", "b", 5),
    (7, "Ünïcödé \U0001f600 text\nof two lines", "de", "", 30),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd(spark):
    """The odd rows with extra columns whose names the operators use themselves."""
    docs = spark.createDataFrame(ODD, SCHEMA)
    extra = ["id", "n", "key", "part", "print", "shard", "range", "bucket", "host", "n_words", "kept", "tokens", "a", "b"]
    return docs.selectExpr("*", *[f"'x' as `{name}`" for name in extra])


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
