"""Pairing edited rows by similarity instead of by sorted position.

Both functions take an edge list (source_ordinal, target_ordinal, score) between
the ranked residual rows of the two sides.

* :func:`best_pairs` gives each source row its best target, then each target
  row chosen by none its best source. Per-row maxima are aggregates with
  ``max_by``, so a row with very many partners is combined map-side.
* :func:`greedy_matching` gives the matching that repeatedly takes the best
  remaining edge between two free rows. It runs in rounds: an edge that is the
  best edge of both of its rows (a locally dominant edge) is in the greedy
  matching, every round takes all of them at once, and edges touching a
  matched row are dropped. With a strict total order on edges this yields the
  same matching as the sequential greedy rule (Preis 1999; Manne and Bisseling
  2007), and each round is a pair of aggregates and joins. Rows that tie with
  each other would take a round for every pair, so where all of some source rows
  score best, and equally, with all of some target rows and nothing else, they are
  matched in order at once. Each round's edges are materialized to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinrows.session import materialize

S, T, SCORE = "source_ordinal", "target_ordinal", "score"


def _rank_key():
    # Higher score first, then lower source rank, then lower target rank.
    return F.struct(F.col(SCORE), (-F.col(S)).alias("ns"), (-F.col(T)).alias("nt"))


def best_pairs(edges: DataFrame) -> DataFrame:
    """(source_ordinal, target_ordinal, score): best partner of each source row,
    then best partner of each target row that no source row chose."""
    by_source = edges.groupBy(S).agg(
        F.max_by(F.struct(T, SCORE), F.struct(F.col(SCORE), (-F.col(T)).alias("nt"))).alias("b")
    ).select(S, F.col("b." + T).alias(T), F.col("b." + SCORE).alias(SCORE))
    chosen = by_source.select(T).distinct()
    rest = edges.join(chosen, T, "left_anti")
    by_target = rest.groupBy(T).agg(
        F.max_by(F.struct(S, SCORE), F.struct(F.col(SCORE), (-F.col(S)).alias("ns"))).alias("b")
    ).select(F.col("b." + S).alias(S), T, F.col("b." + SCORE).alias(SCORE))
    return by_source.unionByName(by_target)


def greedy_matching(edges: DataFrame, threshold_reached=None) -> DataFrame:
    """(source_ordinal, target_ordinal, score) of the greedy one-to-one matching."""
    if threshold_reached is not None:
        edges = edges.where(threshold_reached)
    remaining = materialize(edges.select(S, T, SCORE).withColumn("k", _rank_key()))
    taken = []
    while not remaining.isEmpty():
        best_s = remaining.groupBy(S).agg(F.max("k").alias("k"))
        best_t = remaining.groupBy(T).agg(F.max("k").alias("k"))
        dominant = remaining.join(best_s, [S, "k"], "left_semi").join(best_t, [T, "k"], "left_semi").select(S, T, SCORE)
        dominant = materialize(dominant.unionByName(_tied_blocks(remaining)).distinct())
        taken.append(dominant)
        remaining = materialize(
            remaining.join(dominant.select(S), S, "left_anti").join(dominant.select(T), T, "left_anti")
        )
    if not taken:
        return edges.select(S, T, SCORE).where(F.lit(False))
    result = taken[0]
    for more in taken[1:]:
        result = result.unionByName(more)
    return result


def _tied_blocks(edges: DataFrame) -> DataFrame:
    """Matches within blocks: sets of rows that all score best with exactly each other.

    A block's rows take no part in better edges, and the greedy rule gives its n-th
    source row its n-th target row. A block is found by its rows' partner sets, which
    are compared by size and hash.
    """
    tops = edges.groupBy(S).agg(F.max(SCORE).alias("top_s")), edges.groupBy(T).agg(F.max(SCORE).alias("top_t"))
    best = edges.join(tops[0], S).join(tops[1], T)

    def partners(row: str, other: str, top: str, name: str) -> DataFrame:
        of = best.where(F.col(SCORE) == F.col(top)).groupBy(row)
        return of.agg(F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64(other)).alias("h")).alias(name))

    mutual = best.where((F.col(SCORE) == F.col("top_s")) & (F.col(SCORE) == F.col("top_t")))
    mutual = mutual.join(partners(S, T, "top_s", "of_s"), S).join(partners(T, S, "top_t", "of_t"), T)
    full = mutual.groupBy("of_s", "of_t").agg(F.count("*").alias("n")).where(F.col("n") == F.col("of_s.n") * F.col("of_t.n"))
    place_s = F.row_number().over(Window.partitionBy(T).orderBy(S))
    place_t = F.row_number().over(Window.partitionBy(S).orderBy(T))
    inside = mutual.join(full, ["of_s", "of_t"], "left_semi")
    return inside.withColumns({"s": place_s, "t": place_t}).where("s = t").select(S, T, SCORE)
