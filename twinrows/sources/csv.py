"""Headed CSV extracts.

Extracts often arrive as CSV. Fields may hold commas, doubled double quotes,
line breaks and leading or trailing blanks inside double quotes, so records can
span lines (``multiLine``). An empty unquoted field is NULL and a quoted empty
field is empty text, and the two stay apart. Blanks are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The CSV parser reports an unquoted empty field as the null marker and a quoted
# empty field as empty text; a marker no real field holds keeps the two apart.
NULL_MARKER = "\u0000<null>\u0000"


def csv_reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, mode: str = "FAILFAST") -> DataFrame:
    """Read a headed CSV extract with ``schema``, or with inferred types when it is None.

    ``mode="FAILFAST"`` stops on a malformed record instead of dropping or
    nulling it, so no row is silently lost.
    """
    reader = csv_reader(spark).option("mode", mode)
    if schema is not None:
        # Checks the schema's names against the header, which Spark otherwise ignores.
        return reader.option("enforceSchema", False).schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
