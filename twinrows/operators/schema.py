"""Schema reconciliation: name check, type drift, type alignment, cast quarantine.

The source side sets the column order and types; the target side is converted
to it and the source is never changed. Name and type checks look only at the
two schemas and start no Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinrows.functions.casting import convert, raw_text
from twinrows.functions.text import type_name, value_pieces

_NAME_DIFF_SCHEMA = T.StructType([T.StructField("column", T.StringType()), T.StructField("side", T.StringType())])
_DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("target_type", T.StringType()),
    ]
)


class ColumnNameMismatch(ValueError):
    """The two tables do not have the same set of column names."""

    def __init__(self, only_source: list[str], only_target: list[str]):
        self.only_source = only_source
        self.only_target = only_target
        super().__init__(
            f"column names differ: only in source {only_source}, only in target {only_target}"
        )


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def name_differences(source: DataFrame, target: DataFrame) -> tuple[list[str], list[str]]:
    """Column names found on one side only, case-sensitive, in each side's order."""
    src, tgt = set(source.columns), set(target.columns)
    return [c for c in source.columns if c not in tgt], [c for c in target.columns if c not in src]


def column_name_diff(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row per column name present on exactly one side: (column, side)."""
    only_source, only_target = name_differences(source, target)
    rows = [(c, "source") for c in only_source] + [(c, "target") for c in only_target]
    return source.sparkSession.createDataFrame(rows, _NAME_DIFF_SCHEMA)


def require_same_names(source: DataFrame, target: DataFrame) -> None:
    """Stop a reconciliation when the name sets differ, listing the odd names."""
    only_source, only_target = name_differences(source, target)
    if only_source or only_target:
        raise ColumnNameMismatch(only_source, only_target)


def drifted_columns(source: DataFrame, target: DataFrame) -> list[tuple[str, T.DataType, T.DataType]]:
    """Same-named columns whose types differ, in source order."""
    target_types = {f.name: f.dataType for f in target.schema.fields}
    return [
        (f.name, f.dataType, target_types[f.name])
        for f in source.schema.fields
        if f.name in target_types and target_types[f.name] != f.dataType
    ]


def type_drift(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row per shared column name with different types: (column, source_type, target_type)."""
    rows = [(name, type_name(s), type_name(t)) for name, s, t in drifted_columns(source, target)]
    return source.sparkSession.createDataFrame(rows, _DRIFT_SCHEMA)


def align_types(source: DataFrame, target: DataFrame, check_names: bool = True) -> DataFrame:
    """The target with the source's column order and types, in a single projection.

    Unconvertible text becomes NULL (see :mod:`twinrows.functions.casting`); use
    :func:`cast_failures` to see those cells. Different column names are an error,
    unless ``check_names`` is off: the columns then correspond by position.
    """
    if not check_names and set(source.columns) != set(target.columns) and len(source.columns) == len(target.columns):
        target = target.toDF(*source.columns)
    require_same_names(source, target)
    target_types = {f.name: f.dataType for f in target.schema.fields}
    return target.select(
        *[convert(F.col(_q(f.name)), target_types[f.name], f.dataType).alias(f.name) for f in source.schema.fields]
    )


def by_position(source: DataFrame, target: DataFrame) -> DataFrame:
    """The target's leading columns under the source's names and types, whatever they are called there."""
    places = [f"__twr_{n}" for n in range(len(target.columns))]
    placed = target.toDF(*places)
    fields = zip(places, target.schema.fields, source.schema.fields, strict=False)
    return placed.select(*[convert(F.col(p), had.dataType, want.dataType).alias(want.name) for p, had, want in fields])


def load_if_all_convert(source: DataFrame, target: DataFrame, out: str) -> DataFrame:
    """Write ``target`` under the source's column types to ``out``, but only if every value converts.

    Judged are the columns that both tables have under one name with different types;
    other columns are written as they are. One row per judged column: (column,
    n_values, n_failed, loaded). If any value fails, nothing is written.
    """
    drifted = drifted_columns(source, target)
    converted = {name: convert(F.col(_q(name)), had, goal) for name, goal, had in drifted}
    sums = [F.count(_q(name)).alias(f"v{n}") for n, name in enumerate(converted)]
    sums += [F.count_if(F.col(_q(name)).isNotNull() & new.isNull()).alias(f"f{n}") for n, (name, new) in enumerate(converted.items())]
    found = target.agg(*sums).first() if sums else {}
    loaded = not any(found[f"f{n}"] for n in range(len(converted)))
    if loaded:
        target.select(*[converted.get(c, F.col(_q(c))).alias(c) for c in target.columns]).write.parquet(out)
    rows = [(name, found[f"v{n}"], found[f"f{n}"], loaded) for n, name in enumerate(converted)]
    return source.sparkSession.createDataFrame(rows, "column string, n_values long, n_failed long, loaded boolean")


def cast_failures(source: DataFrame, target: DataFrame, label: str) -> DataFrame:
    """Target cells whose non-NULL value does not take the source type.

    One row per failing cell: ``label`` (the value of the ``label`` column of
    that row, as stored), ``column`` and ``raw_value`` (the stored text). This is a
    narrow, shuffle-free pass: each row yields an array of its failures, which is
    then exploded.
    """
    cells = []
    for name, goal, stored in drifted_columns(source, target):
        raw = F.col(_q(name))
        failed = raw.isNotNull() & convert(raw, stored, goal).isNull()
        cells.append(F.when(failed, F.struct(F.lit(name).alias("column"), raw_text(raw, stored).alias("raw_value"))))
    if not cells:
        empty = target.select(F.col(_q(label)).cast("string").alias(label)).where(F.lit(False))
        return empty.select(label, F.lit(None).cast("string").alias("column"), F.lit(None).cast("string").alias("raw_value"))
    failures = F.filter(F.array(*cells), lambda c: c.isNotNull())
    return (
        target.select(F.col(_q(label)).alias(label), F.explode(failures).alias("cell"))
        .select(label, F.col("cell.column").alias("column"), F.col("cell.raw_value").alias("raw_value"))
    )


def row_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: n_source, n_target and their difference. One job over both tables."""
    tagged = source.select(F.lit(True).alias("is_source")).unionByName(target.select(F.lit(False).alias("is_source")))
    counts = tagged.agg(
        F.count_if(F.col("is_source")).alias("n_source"),
        F.count_if(~F.col("is_source")).alias("n_target"),
    )
    return counts.select("n_source", "n_target", (F.col("n_source") - F.col("n_target")).alias("difference"))


def column_profile(table: DataFrame, prefix: str) -> DataFrame:
    """Per column: NULLs, distinct values, and the smallest and largest value as text.

    Values compare in their own type. Distinct values are combined in every task
    before they are shuffled.
    """
    sums, entries = [], []
    for n, f in enumerate(table.schema.fields):
        c = F.col(_q(f.name))
        # A distinct count skips NULLs of one column, also if the column holds lists.
        sums += [F.count_if(c.isNull()).alias(f"n{n}"), F.count_distinct(c).alias(f"d{n}"), F.min(c).alias(f"a{n}"), F.max(c).alias(f"z{n}")]
        shown = [F.when(F.col(end).isNotNull(), F.concat_ws(",", value_pieces(F.col(end), f.dataType))) for end in (f"a{n}", f"z{n}")]
        values = F.col(f"n{n}"), F.col(f"d{n}"), *shown
        named = [v.alias(f"{prefix}{what}") for v, what in zip(values, ("nulls", "distinct", "min", "max"), strict=True)]
        entries.append(F.struct(F.lit(f.name).alias("column"), *named))
    return table.agg(*sums).select(F.inline(F.array(*entries)))
