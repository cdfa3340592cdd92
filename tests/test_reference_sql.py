"""The Spark jobs against plain DuckDB SQL over the smallest tables."""

import math

import duckdb
import pytest

from twinrows.plans import encounters, reference_sql

from helpers import as_bag

TABLES = ["source_records", "target_records"]
JOBS = {
    "source_unmatched": encounters.source_unmatched,
    "target_unmatched": encounters.target_unmatched,
    "matched_rows": encounters.matched_rows,
    "distinct_rows": encounters.distinct_rows,
    "duplicate_groups": encounters.duplicate_groups,
    "duplicates_in_source": encounters.duplicates_in_source,
    "duplicates_in_target": encounters.duplicates_in_target,
    "multiplicity_diff": encounters.multiplicity_diff,
    "row_fingerprint": encounters.row_fingerprint,
    "row_counts": encounters.row_counts,
    "align_types": encounters.align_types,
    "cast_failures": encounters.cast_failures,
    "unmatched_by_month": encounters.unmatched_by_month,
    "match_rate_by_facility": encounters.match_rate_by_facility,
    "similar_pairs": encounters.similar_pairs,
    "only_in_source": encounters.only_in_source,
    "only_in_target": encounters.only_in_target,
    "exclusive_rows": encounters.exclusive_rows,
    "residual_bag": encounters.residual_bag,
    "residual_distinct": encounters.residual_distinct,
    "residual_count_check": encounters.residual_count_check,
    "best_match_scores": encounters.best_match_scores,
    "threshold_sweep": encounters.threshold_sweep,
    "self_similar_pairs": encounters.self_similar_pairs,
    "ordered_residual": encounters.ordered_residual,
    "jaccard_score": encounters.jaccard_score,
    "mispaired_pairs": encounters.mispaired_pairs,
    "column_change_counts": encounters.column_change_counts,
}


# Jobs that pair residual rows by rank and so fail when the residuals differ in size.
PAIRED = {"jaccard_score", "mispaired_pairs", "column_change_counts"}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(data_root):
    def run(folder, sql):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        return con.execute(sql).fetchall()

    return run


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, duck, name, scale):
    folder = f"{data_root}/sf0.001" if scale == "sf0.001" else _odd_folder(data_root)
    if folder is None:
        pytest.skip("no odd tables next to the scale folders")
    from twinrows.operators.pairing import ResidualSizeMismatch

    if name in PAIRED:
        balanced = duck(folder, reference_sql.RESIDUAL_COUNT_CHECK)[0][2]
        if not balanced:
            with pytest.raises(ResidualSizeMismatch):
                JOBS[name](spark, folder).collect()
            return
    got = as_bag(tuple(_norm(v) for v in r) for r in JOBS[name](spark, folder).collect())
    want = as_bag(tuple(_norm(v) for v in r) for r in duck(folder, {**reference_sql.QUERIES, **reference_sql.SMALL_TABLES_ONLY}[name]))
    assert got == want


def _odd_folder(root):
    import os

    for candidate in (f"{root}/odd", os.path.join(os.path.dirname(root.rstrip("/")), "odd")):
        if os.path.exists(f"{candidate}/source_records.parquet"):
            return candidate
    return None
