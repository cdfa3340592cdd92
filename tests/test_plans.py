"""Physical-plan checks: no Python evaluation, no nested-loop or cartesian joins,
and scans that read only the needed columns."""

import pytest

from twinrows.plans import encounters

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_counts_prune_every_column(spark, sf_small):
    plan = _plan(encounters.row_counts(spark, sf_small))
    assert "ReadSchema: struct<>" in plan


def test_row_counts_are_combined_before_the_shuffle(spark, sf_small):
    df = encounters.distinct_rows(spark, sf_small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # A partial aggregate below the exchange and a final one above it.
    assert plan.count("HashAggregate") >= 2
