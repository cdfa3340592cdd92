"""Reference SQL for DuckDB over the same tables, used to test the Spark jobs.

Each query reads the tables as views named after them (``source_records``,
``target_records``, ...). The SQL restates the rules plainly and by brute force
(the similarity queries compare every pair), so it is independent of the Spark
plans it checks; it is meant for small test tables only.
"""

from __future__ import annotations

# Encounter columns in source order with their source types.
ENCOUNTER_COLUMNS = [
    ("encounter_no", "string"),
    ("patient_mrn", "string"),
    ("patient_name", "string"),
    ("birth_date", "date"),
    ("sex", "string"),
    ("facility_code", "string"),
    ("attending_id", "bigint"),
    ("admit_ts", "timestamp"),
    ("discharge_ts", "timestamp"),
    ("diagnosis_codes", "list"),
    ("billed_amount", "double"),
    ("paid_amount", "double"),
    ("claim_status", "string"),
    ("updated_at", "timestamp"),
    ("notes", "string"),
]
COLS = ", ".join(c for c, _ in ENCOUNTER_COLUMNS)
NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
DATE_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _value(col: str, kind: str, sep: str) -> str:
    if kind == "string":
        return col
    if kind == "date":
        return f"strftime({col}, '%Y-%m-%d')"
    if kind == "timestamp":
        return f"strftime({col}, '%Y-%m-%d %H:%M:%S')"
    if kind == "list":
        kept = f"list_filter({col}, lambda x: x IS NOT NULL)"
        return f"CASE WHEN len({kept}) > 0 THEN array_to_string({kept}, '{sep}') END"
    return f"CAST({col} AS VARCHAR)"


def _joined(sep: str) -> str:
    return "concat_ws('" + sep + "', " + ", ".join(_value(c, k, sep) for c, k in ENCOUNTER_COLUMNS) + ")"


ROW_TEXT = _joined(",")
IDENTIFIER = _joined("_")

ALIGNED_TARGET = (
    "SELECT encounter_no, patient_mrn, patient_name, "
    f"CASE WHEN regexp_full_match(trim(birth_date), '{DATE_RE}') THEN TRY_CAST(trim(birth_date) AS DATE) END AS birth_date, "
    "sex, facility_code, attending_id, admit_ts, discharge_ts, diagnosis_codes, "
    f"CASE WHEN regexp_full_match(trim(billed_amount), '{NUMBER_RE}') THEN TRY_CAST(trim(billed_amount) AS DOUBLE) END AS billed_amount, "
    "paid_amount, claim_status, updated_at, notes FROM target_records"
)

BASE = (
    f"WITH s AS (SELECT {COLS}, {ROW_TEXT} AS txt, {IDENTIFIER} AS ident FROM source_records), "
    f"ta AS ({ALIGNED_TARGET}), "
    f"t AS (SELECT {COLS}, {ROW_TEXT} AS txt, {IDENTIFIER} AS ident FROM ta), "
    "s_un AS (SELECT * FROM s WHERE txt NOT IN (SELECT txt FROM t)), "
    "t_un AS (SELECT * FROM t WHERE txt NOT IN (SELECT txt FROM s)), "
    "s_sets AS (SELECT DISTINCT ident, list_distinct(string_split(ident, '_')) AS tok FROM s_un), "
    "t_sets AS (SELECT DISTINCT ident, list_distinct(string_split(ident, '_')) AS tok FROM t_un), "
    "all_pairs AS (SELECT a.ident AS source_identifier, b.ident AS target_identifier, "
    "len(list_intersect(a.tok, b.tok)) AS shared, "
    "len(a.tok) + len(b.tok) - len(list_intersect(a.tok, b.tok)) AS uni "
    "FROM s_sets a CROSS JOIN t_sets b), "
    "pairs AS (SELECT * FROM all_pairs WHERE 2 * shared >= uni), "
    "s_sim AS (SELECT DISTINCT source_identifier AS ident FROM pairs), "
    "t_sim AS (SELECT DISTINCT target_identifier AS ident FROM pairs) "
)

SOURCE_UNMATCHED = BASE + f"SELECT {COLS} FROM s_un"
TARGET_UNMATCHED = BASE + f"SELECT {COLS} FROM t_un"
MATCHED_ROWS = BASE + f"SELECT {COLS} FROM s WHERE txt IN (SELECT txt FROM t)"
DISTINCT_ROWS = BASE + (
    "SELECT txt AS row_text, CAST(sum(CASE WHEN side = 's' THEN 1 ELSE 0 END) AS BIGINT) AS n_source, "
    "CAST(sum(CASE WHEN side = 't' THEN 1 ELSE 0 END) AS BIGINT) AS n_target "
    "FROM (SELECT txt, 's' AS side FROM s UNION ALL SELECT txt, 't' AS side FROM t) GROUP BY txt"
)
DUPLICATE_GROUPS = BASE + (
    "SELECT side, txt AS row_text, CAST(count(*) AS BIGINT) AS n FROM "
    "(SELECT txt, 'source' AS side FROM s UNION ALL SELECT txt, 'target' AS side FROM t) "
    "GROUP BY side, txt HAVING count(*) >= 2"
)
DUPLICATES_IN_SOURCE = BASE + (
    f"SELECT {COLS} FROM s WHERE txt IN (SELECT txt FROM s GROUP BY txt HAVING count(*) > 1)"
)
DUPLICATES_IN_TARGET = BASE + (
    f"SELECT {COLS} FROM t WHERE txt IN (SELECT txt FROM t GROUP BY txt HAVING count(*) > 1)"
)
MULTIPLICITY_DIFF = (
    "SELECT * FROM (" + DISTINCT_ROWS + ") WHERE n_source > 0 AND n_target > 0 AND n_source <> n_target"
)
ROW_FINGERPRINT = BASE + f"SELECT {COLS}, md5(txt) AS fingerprint FROM s"
ROW_COUNTS = (
    "SELECT CAST((SELECT count(*) FROM source_records) AS BIGINT) AS n_source, "
    "CAST((SELECT count(*) FROM target_records) AS BIGINT) AS n_target, "
    "CAST((SELECT count(*) FROM source_records) - (SELECT count(*) FROM target_records) AS BIGINT) AS difference"
)
ALIGN_TYPES = ALIGNED_TARGET
CAST_FAILURES = (
    "SELECT encounter_no, 'birth_date' AS \"column\", birth_date AS raw_value FROM target_records "
    f"WHERE birth_date IS NOT NULL AND NOT (regexp_full_match(trim(birth_date), '{DATE_RE}') "
    "AND TRY_CAST(trim(birth_date) AS DATE) IS NOT NULL) "
    "UNION ALL SELECT encounter_no, 'billed_amount', billed_amount FROM target_records "
    f"WHERE billed_amount IS NOT NULL AND NOT (regexp_full_match(trim(billed_amount), '{NUMBER_RE}') "
    "AND TRY_CAST(trim(billed_amount) AS DOUBLE) IS NOT NULL)"
)
UNMATCHED_BY_MONTH = BASE + (
    "SELECT side, CAST(date_trunc('month', admit_ts) AS DATE) AS admit_month, CAST(count(*) AS BIGINT) AS n_unmatched "
    "FROM (SELECT 'source' AS side, admit_ts FROM s_un UNION ALL SELECT 'target', admit_ts FROM t_un) "
    "GROUP BY ALL"
)
MATCH_RATE_BY_FACILITY = BASE + (
    "SELECT facility_code, CAST(count(*) AS BIGINT) AS n_source, "
    "CAST(count(*) FILTER (WHERE txt IN (SELECT txt FROM t)) AS BIGINT) AS n_matched, "
    "count(*) FILTER (WHERE txt IN (SELECT txt FROM t)) / count(*) AS match_rate FROM s GROUP BY facility_code"
)
SIMILAR_PAIRS = BASE + (
    "SELECT source_identifier, target_identifier, shared / uni AS score FROM pairs"
)
ONLY_IN_SOURCE = BASE + f"SELECT {COLS} FROM s_un WHERE ident NOT IN (SELECT ident FROM s_sim)"
ONLY_IN_TARGET = BASE + f"SELECT {COLS} FROM t_un WHERE ident NOT IN (SELECT ident FROM t_sim)"
EXCLUSIVE_ROWS = BASE + (
    f"SELECT 'source' AS side, {COLS} FROM s_un WHERE ident NOT IN (SELECT ident FROM s_sim) "
    f"UNION ALL SELECT 'target' AS side, {COLS} FROM t_un WHERE ident NOT IN (SELECT ident FROM t_sim)"
)
RESIDUAL_BAG = BASE + (
    f"SELECT 'source' AS side, {COLS} FROM s_un WHERE ident IN (SELECT ident FROM s_sim) "
    f"UNION ALL SELECT 'target' AS side, {COLS} FROM t_un WHERE ident IN (SELECT ident FROM t_sim)"
)
RESIDUAL_DISTINCT = "SELECT DISTINCT * FROM (" + RESIDUAL_BAG + ")"
RESIDUAL_COUNT_CHECK = (
    "SELECT CAST(count(*) FILTER (WHERE side = 'source') AS BIGINT) AS n_source, "
    "CAST(count(*) FILTER (WHERE side = 'target') AS BIGINT) AS n_target, "
    "count(*) FILTER (WHERE side = 'source') = count(*) FILTER (WHERE side = 'target') AS balanced "
    "FROM (" + RESIDUAL_DISTINCT + ")"
)
BEST_MATCH_SCORES = BASE + (
    "SELECT 'source' AS side, a.ident AS identifier, coalesce(max(p.shared / p.uni), 0.0) AS best_score "
    "FROM s_sets a LEFT JOIN all_pairs p ON p.source_identifier = a.ident GROUP BY a.ident "
    "UNION ALL SELECT 'target', b.ident, coalesce(max(p.shared / p.uni), 0.0) "
    "FROM t_sets b LEFT JOIN all_pairs p ON p.target_identifier = b.ident GROUP BY b.ident"
)
THRESHOLD_SWEEP = BASE + (
    ", best AS (SELECT 'source' AS side, a.ident, max(p.shared / p.uni) AS b FROM s_sets a LEFT JOIN all_pairs p "
    "ON p.source_identifier = a.ident GROUP BY a.ident UNION ALL SELECT 'target', b.ident, max(p.shared / p.uni) "
    "FROM t_sets b LEFT JOIN all_pairs p ON p.target_identifier = b.ident GROUP BY b.ident), "
    "rows_b AS (SELECT 'source' AS side, x.ident, best.b FROM s_un x JOIN best ON best.side = 'source' AND best.ident = x.ident "
    "UNION ALL SELECT 'target', x.ident, best.b FROM t_un x JOIN best ON best.side = 'target' AND best.ident = x.ident) "
    "SELECT k / 10.0 AS threshold, "
    "CAST(count(*) FILTER (WHERE side = 'source' AND (b IS NULL OR b * 10 < k - 1e-9)) AS BIGINT) AS only_in_source, "
    "CAST(count(*) FILTER (WHERE side = 'target' AND (b IS NULL OR b * 10 < k - 1e-9)) AS BIGINT) AS only_in_target "
    "FROM rows_b CROSS JOIN range(1, 11) r(k) GROUP BY k"
)

SELF_SIMILAR_PAIRS = (
    f"WITH k AS (SELECT DISTINCT {IDENTIFIER} AS ident FROM source_records), "
    "sets AS (SELECT row_number() OVER (ORDER BY ident) AS id, ident, list_distinct(string_split(ident, '_')) AS tok FROM k), "
    "one AS (SELECT id, unnest(tok) AS token FROM sets), "
    "p AS (SELECT a.id AS x, b.id AS y, count(*) AS shared FROM one a JOIN one b ON a.token = b.token AND a.id < b.id GROUP BY ALL) "
    "SELECT a.ident AS identifier_a, b.ident AS identifier_b, shared / (len(a.tok) + len(b.tok) - shared) AS score "
    "FROM p JOIN sets a ON a.id = x JOIN sets b ON b.id = y WHERE 2 * shared >= len(a.tok) + len(b.tok) - shared"
)

_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c, _ in ENCOUNTER_COLUMNS)
_RANKED = (
    "ranked AS (SELECT side, row_number() OVER (PARTITION BY side ORDER BY " + _ORDER + ") AS ordinal, "
    f"{COLS}, {IDENTIFIER} AS ident FROM (" + RESIDUAL_DISTINCT + ")), "
)
ORDERED_RESIDUAL = (
    "WITH " + _RANKED + "done AS (SELECT 1) "
    f"SELECT side, CAST(ordinal AS BIGINT) AS ordinal, {COLS} FROM ranked"
)
_PAIRS = (
    "WITH " + _RANKED + "pp AS (SELECT a.ordinal, "
    "list_distinct(string_split(a.ident, '_')) AS ta, list_distinct(string_split(b.ident, '_')) AS tb, "
    "a.ident AS source_identifier, b.ident AS target_identifier "
    "FROM ranked a JOIN ranked b ON a.ordinal = b.ordinal AND a.side = 'source' AND b.side = 'target'), "
    "scored AS (SELECT ordinal, source_identifier, target_identifier, len(list_intersect(ta, tb)) AS shared, "
    "len(ta) + len(tb) - len(list_intersect(ta, tb)) AS uni FROM pp) "
)
JACCARD_SCORE = _PAIRS + "SELECT CAST(ordinal AS BIGINT) AS ordinal, shared / uni AS score FROM scored"
MISPAIRED_PAIRS = _PAIRS + (
    "SELECT CAST(ordinal AS BIGINT) AS ordinal, shared / uni AS score, source_identifier, target_identifier "
    "FROM scored WHERE 2 * shared < uni"
)
COLUMN_CHANGE_COUNTS = (
    "WITH " + _RANKED + "pp AS (SELECT "
    + ", ".join(f"a.{c} AS s_{c}, b.{c} AS t_{c}" for c, _ in ENCOUNTER_COLUMNS)
    + " FROM ranked a JOIN ranked b ON a.ordinal = b.ordinal AND a.side = 'source' AND b.side = 'target') "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST(count(*) FILTER (WHERE s_{c} IS DISTINCT FROM t_{c}) AS BIGINT) AS n_changed FROM pp"
        for c, _ in ENCOUNTER_COLUMNS
    )
)

QUERIES: dict[str, str] = {
    "source_unmatched": SOURCE_UNMATCHED,
    "target_unmatched": TARGET_UNMATCHED,
    "matched_rows": MATCHED_ROWS,
    "distinct_rows": DISTINCT_ROWS,
    "duplicate_groups": DUPLICATE_GROUPS,
    "duplicates_in_source": DUPLICATES_IN_SOURCE,
    "duplicates_in_target": DUPLICATES_IN_TARGET,
    "multiplicity_diff": MULTIPLICITY_DIFF,
    "row_fingerprint": ROW_FINGERPRINT,
    "row_counts": ROW_COUNTS,
    "align_types": ALIGN_TYPES,
    "cast_failures": CAST_FAILURES,
    "unmatched_by_month": UNMATCHED_BY_MONTH,
    "match_rate_by_facility": MATCH_RATE_BY_FACILITY,
    "similar_pairs": SIMILAR_PAIRS,
    "only_in_source": ONLY_IN_SOURCE,
    "only_in_target": ONLY_IN_TARGET,
    "exclusive_rows": EXCLUSIVE_ROWS,
    "residual_bag": RESIDUAL_BAG,
    "residual_distinct": RESIDUAL_DISTINCT,
    "residual_count_check": RESIDUAL_COUNT_CHECK,
    "best_match_scores": BEST_MATCH_SCORES,
    "threshold_sweep": THRESHOLD_SWEEP,
    "ordered_residual": ORDERED_RESIDUAL,
    "jaccard_score": JACCARD_SCORE,
    "mispaired_pairs": MISPAIRED_PAIRS,
    "column_change_counts": COLUMN_CHANGE_COUNTS,
}

# The pairs of rows that share a token grow with the square of the table, so
# this one is meant for the smallest tables only.
SMALL_TABLES_ONLY: dict[str, str] = {"self_similar_pairs": SELF_SIMILAR_PAIRS}
