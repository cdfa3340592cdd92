"""Ranking, positional pairing and cell-by-cell differences of edited rows.

The *residual* of a side is its distinct unmatched rows that have a similar row
on the other side: rows that were edited rather than added. Each side's residual
is ranked ascending by all columns (NULLs first, text by code point, lists
element by element), and the n-th source row is paired with the n-th target row.
Pairing by rank needs both residuals to have the same size; that is checked
with a one-row aggregate before any pair is formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinrows.functions.joins import null_safe_join
from twinrows.functions.text import cell_text, tokens, value_pieces
from twinrows.operators.exact import SIDE, SOURCE, TARGET
from twinrows.operators.ordering import with_rank
from twinrows.operators.similarity import score

ORDINAL = "ordinal"


class ResidualSizeMismatch(ValueError):
    """The two residuals differ in size, so they cannot be paired by rank."""

    def __init__(self, n_source: int, n_target: int, where: str = ""):
        self.n_source = n_source
        self.n_target = n_target
        prefix = f"{where}: " if where else ""
        super().__init__(
            f"{prefix}residual row counts differ: {n_source} (source) vs {n_target} (target)"
        )


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def rank_residual(residual: DataFrame, columns: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """(side, ordinal, columns...) with ranks 1..n per side (and per ``within`` group)."""
    order = [F.col(_q(c)).asc_nulls_first() for c in columns]
    groups = [f"__twr_g{i}" for i in range(len(within))]
    keyed = residual.select(*[F.col(_q(w)).alias(g) for w, g in zip(within, groups)], "*")
    ranked = with_rank(keyed, order, ORDINAL, group=[*groups, SIDE])
    return ranked.select(SIDE, ORDINAL, *[F.col(_q(c)) for c in columns])


def residual_sizes(ranked: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row (per ``within`` group): n_source, n_target and whether they are equal."""
    groups = [F.col(_q(w)) for w in within]
    aggs = [
        F.count_if(F.col(SIDE) == SOURCE).alias("n_source"),
        F.count_if(F.col(SIDE) == TARGET).alias("n_target"),
    ]
    sizes = ranked.groupBy(*groups).agg(*aggs) if within else ranked.agg(*aggs)
    return sizes.withColumn("balanced", F.col("n_source") == F.col("n_target"))


def require_balanced(ranked: DataFrame, where: str = "", within: Sequence[str] = ()) -> None:
    """Fail, stating both counts, when the residuals differ in size.

    With groups, the first unbalanced group is named; only that one row reaches
    the driver.
    """
    sizes = residual_sizes(ranked, within)
    if within:
        bad = sizes.where(~F.col("balanced")).first()
        if bad is not None:
            label = ", ".join(f"{w}={bad[w]}" for w in within)
            raise ResidualSizeMismatch(bad["n_source"], bad["n_target"], (where + " " + label).strip())
        return
    row = sizes.first()
    if not row["balanced"]:
        raise ResidualSizeMismatch(row["n_source"], row["n_target"], where)


def positional_pairs(ranked: DataFrame, columns: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """(within..., ordinal, s, t): the rank-n rows of both sides as structs ``s`` and ``t``."""
    row = F.struct(*[F.col(_q(c)) for c in columns])
    groups = [F.col(_q(w)) for w in within]
    src = ranked.where(F.col(SIDE) == SOURCE).select(*groups, ORDINAL, row.alias("s"))
    tgt = ranked.where(F.col(SIDE) == TARGET).select(*groups, ORDINAL, row.alias("t"))
    return null_safe_join(src, tgt, [*within, ORDINAL])


def _fields(pairs: DataFrame) -> list[T.StructField]:
    return list(pairs.schema["s"].dataType.fields)


def _changed(f: T.StructField) -> Column:
    return ~F.col("s")[f.name].eqNullSafe(F.col("t")[f.name])


def cell_diff(pairs: DataFrame) -> DataFrame:
    """Per pair: ordinal and every column as text, changed cells annotated.

    An equal cell keeps the source text (NULL stays NULL); a changed cell reads
    ``actual: <source>\\n mismatched: <target>`` with NULL written ``None``.
    """
    cells = []
    for f in _fields(pairs):
        src = cell_text(F.col("s")[f.name], f.dataType)
        tgt = cell_text(F.col("t")[f.name], f.dataType)
        note = F.concat(
            F.lit("actual: "), F.coalesce(src, F.lit("None")), F.lit("\n mismatched: "), F.coalesce(tgt, F.lit("None"))
        )
        cells.append(F.when(_changed(f), note).otherwise(src).alias(f.name))
    return pairs.select(ORDINAL, *cells)


def changed_cells(pairs: DataFrame) -> DataFrame:
    """One row per pair and changed column: (ordinal, column, source_value, target_value)."""
    entries = [
        F.when(
            _changed(f),
            F.struct(
                F.lit(f.name).alias("column"),
                cell_text(F.col("s")[f.name], f.dataType).alias("source_value"),
                cell_text(F.col("t")[f.name], f.dataType).alias("target_value"),
            ),
        )
        for f in _fields(pairs)
    ]
    exploded = pairs.select(ORDINAL, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("c"))
    return exploded.select(ORDINAL, "c.column", "c.source_value", "c.target_value")


def column_change_counts(pairs: DataFrame) -> DataFrame:
    """Per column, all of them: how many pairs differ in it. One aggregate, then unpivot."""
    fields = _fields(pairs)
    counts = pairs.agg(*[F.count_if(_changed(f)).alias(f"c{i}") for i, f in enumerate(fields)])
    entries = F.array(
        *[F.struct(F.lit(f.name).alias("column"), F.col(f"c{i}").alias("n_changed")) for i, f in enumerate(fields)]
    )
    return counts.select(F.inline(entries))


def change_patterns(pairs: DataFrame) -> DataFrame:
    """Per distinct set of changed columns (names ascending): number of pairs."""
    names = F.array(*[F.when(_changed(f), F.lit(f.name)) for f in _fields(pairs)])
    changed = F.array_sort(F.filter(names, lambda n: n.isNotNull()))
    return pairs.groupBy(changed.alias("changed_columns")).agg(F.count(F.lit(1)).alias("n_pairs"))


def pair_scores(pairs: DataFrame) -> DataFrame:
    """Per pair: ordinal, Jaccard score of the two rows, and both identifiers."""
    flat = pairs.select(
        ORDINAL,
        F.concat_ws("_", *[_field_piece(pairs, "s", f) for f in _fields(pairs)]).alias("source_identifier"),
        F.concat_ws("_", *[_field_piece(pairs, "t", f) for f in _fields(pairs)]).alias("target_identifier"),
    )
    ts, tt = tokens(F.col("source_identifier")), tokens(F.col("target_identifier"))
    shared = F.size(F.array_intersect(ts, tt))
    union = F.size(F.array_union(ts, tt))
    return flat.select(
        ORDINAL,
        score(shared, union).alias("score"),
        shared.alias("shared"),
        union.alias("union"),
        "source_identifier",
        "target_identifier",
    )


def _field_piece(pairs: DataFrame, side: str, f: T.StructField) -> Column:
    return value_pieces(F.col(side)[f.name], f.dataType)
