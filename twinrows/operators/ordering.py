"""Dense global ranks without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task. This
module ranks the way ``zipWithIndex`` does, but with DataFrame operations:

1. sort globally (a range-partitioning shuffle plus a sort within each range);
2. materialize the sorted data, because range bounds are sampled and a
   recomputation could cut the ranges differently;
3. count rows per partition (and per group when ranks restart per group) — a
   table with one row per partition, so it is broadcast with a proven size bound;
4. add each partition's offset to the row's position inside its partition.

Rows that tie on every sort column are identical in those columns, so their
relative order does not change any result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinrows.functions.joins import null_safe_join
from twinrows.session import materialize

_PID = "__twr_pid"
_POS = "__twr_pos"


def with_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_name: str = "ordinal",
    group: Sequence[str] = (),
) -> DataFrame:
    """``df`` plus a 1-based dense rank by ``order``, restarting per ``group`` value.

    ``group`` columns become the leading sort keys. The per-partition size table
    has one row per partition and group present in it, which bounds it by
    partitions plus groups, since a range partition holds a contiguous run of groups.
    """
    group = list(group)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ordered = materialize(df.orderBy(*keys))
    positioned = ordered.withColumn(_PID, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)
    )
    part_keys = [_PID] + group
    sizes = positioned.groupBy(*part_keys).agg(F.count(F.lit(1)).alias("__twr_n"))
    running = Window.partitionBy(*group).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(*part_keys, F.coalesce(F.sum("__twr_n").over(running), F.lit(0)).alias("__twr_off"))
    # Within a partition, the rows of one group are contiguous: the first row of a
    # group inside a partition sits after the rows of earlier groups there.
    if group:
        first = positioned.groupBy(*part_keys).agg(F.min(_POS).alias("__twr_first"))
        offsets = null_safe_join(offsets, first, part_keys)
    else:
        offsets = offsets.withColumn("__twr_first", F.lit(0).cast("long"))
    # Without groups the offsets table has one row per partition, a proven bound,
    # so it is broadcast; with groups its size is left to adaptive planning.
    ranked = null_safe_join(positioned, offsets if group else F.broadcast(offsets), part_keys)
    return ranked.withColumn(
        rank_name, (F.col("__twr_off") + F.col(_POS) - F.col("__twr_first") + 1).cast("long")
    ).drop(_PID, _POS, "__twr_off", "__twr_first")
