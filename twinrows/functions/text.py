"""Column expressions that render rows as text.

A row has no key, so rows are compared through text built from their values:

* the *row text* joins every non-NULL value with ``,``; two rows are equal when
  their row texts are equal;
* the *identifier* joins the same values with ``_``; splitting it again at every
  ``_`` gives the row's *token set*, which similarity scoring compares;
* the *cell text* is how a single value is shown in a difference report.

All functions return Spark ``Column`` expressions, so the work stays inside the
JVM and whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_SEPARATOR = ","
TOKEN_SEPARATOR = "_"
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"


def value_pieces(col: Column, dtype: T.DataType) -> Column:
    """Text of one value as a string, or an array of strings for nested values.

    ``concat_ws`` skips NULLs and flattens arrays, so a list contributes each of its
    elements as a separate value and an empty list contributes nothing.
    Dates print as ISO dates, timestamps as ``yyyy-MM-dd HH:mm:ss`` and numbers in
    their shortest form (``6``, ``538.42``, ``12.0``).
    """
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, TIMESTAMP_PATTERN)
    if isinstance(dtype, T.BinaryType):
        return F.hex(col)
    if isinstance(dtype, T.ArrayType):
        inner = dtype.elementType
        if isinstance(inner, (T.ArrayType, T.StructType, T.MapType)):
            return F.flatten(F.transform(col, lambda x: _as_array(value_pieces(x, inner), inner)))
        return F.transform(col, lambda x: value_pieces(x, inner))
    if isinstance(dtype, T.StructType):
        parts = [_as_array(value_pieces(col[f.name], f.dataType), f.dataType) for f in dtype.fields]
        return F.when(col.isNotNull(), F.flatten(F.array(*parts)))
    if isinstance(dtype, T.MapType):
        entries = F.array_sort(F.map_entries(col))
        pair = T.StructType([T.StructField("key", dtype.keyType), T.StructField("value", dtype.valueType)])
        return F.flatten(F.transform(entries, lambda e: _as_array(value_pieces(e, pair), pair)))
    return col.cast("string")


def _as_array(piece: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.coalesce(piece, F.array().cast("array<string>"))
    return F.when(piece.isNull(), F.array().cast("array<string>")).otherwise(F.array(piece))


def _pieces(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    fields = {f.name: f.dataType for f in df.schema.fields}
    return [value_pieces(F.col(_quote(c)), fields[c]) for c in columns]


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def row_text(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Non-NULL values of ``columns`` joined by ``,``; never NULL."""
    return F.concat_ws(ROW_SEPARATOR, *_pieces(df, columns or df.columns))


def identifier(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Non-NULL values of ``columns`` joined by ``_``; an all-NULL row gives ``''``."""
    return F.concat_ws(TOKEN_SEPARATOR, *_pieces(df, columns or df.columns))


def tokens(identifier_col: Column) -> Column:
    """Distinct pieces of an identifier split at every ``_`` (empty pieces kept)."""
    return F.array_distinct(F.split(identifier_col, TOKEN_SEPARATOR, -1))


def fingerprint(text_col: Column) -> Column:
    """MD5 of the UTF-8 bytes of a row text, as 32 lower-case hex digits."""
    return F.md5(F.encode(text_col, "UTF-8"))


def cell_text(col: Column, dtype: T.DataType) -> Column:
    """A value as shown in a difference report; NULL stays NULL.

    Scalars print like row-text values; a list prints as ``['a', 'b']``.
    """
    if isinstance(dtype, T.ArrayType):
        inner = dtype.elementType
        quoted = isinstance(inner, T.StringType)

        def element(x: Column) -> Column:
            text = cell_text(x, inner)
            if quoted:
                text = F.concat(F.lit("'"), text, F.lit("'"))
            return F.coalesce(text, F.lit("None"))

        return F.when(col.isNotNull(), F.concat(F.lit("["), F.array_join(F.transform(col, element), ", "), F.lit("]")))
    if isinstance(dtype, T.StructType):
        return F.to_json(col)
    if isinstance(dtype, T.MapType):
        return F.to_json(col)
    return value_pieces(col, dtype)


def type_name(dtype: T.DataType) -> str:
    """Lower-case type name such as ``bigint``, ``timestamp_ntz`` or ``array<string>``."""
    return dtype.simpleString()
