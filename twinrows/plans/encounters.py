"""Reconciliation jobs over the source and target encounter extracts.

Each function takes a Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected. The target extract is always first
given the source's column order and types (text that cannot be converted becomes
NULL), then compared without a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrows.operators import exact, schema
from twinrows.session import scratch_path
from twinrows.sources.tables import encounter_pair

LABEL = "encounter_no"


def aligned_pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The source extract as stored and the target converted to its types."""
    source, target = encounter_pair(spark, folder)
    return source, schema.align_types(source, target)


def comparison(spark: SparkSession, folder: str, equality: str = "text") -> exact.ExactComparison:
    source, target = aligned_pair(spark, folder)
    return exact.ExactComparison(source, target, equality)


# Schema checks -----------------------------------------------------------------


def type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns both extracts have under one name but with different types."""
    source, target = encounter_pair(spark, folder)
    return schema.type_drift(source, target)


def align_types(spark: SparkSession, folder: str) -> DataFrame:
    """The target extract in the source's column order and types."""
    return aligned_pair(spark, folder)[1]


def cast_failures(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Target cells that cannot take the source column's type, written as a quarantine table under ``out``."""
    source, target = encounter_pair(spark, folder)
    out = out or scratch_path(spark, "quarantine")
    schema.cast_failures(source, target, LABEL).write.parquet(out)
    return spark.read.parquet(out)


def stale_target_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows, as stored, that were updated later than every source row: the late-arriving loads."""
    source, target = encounter_pair(spark, folder)
    last = source.agg(F.max("updated_at")).first()[0]
    return target if last is None else target.where(F.col("updated_at") > F.lit(str(last)).cast("timestamp_ntz"))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total rows of both extracts and their difference."""
    source, target = encounter_pair(spark, folder)
    return schema.row_counts(source, target)


def column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of both extracts: NULLs, distinct values and range, to spot a faulty load early."""
    source, target = aligned_pair(spark, folder)
    return schema.column_profile(source, "source_").join(schema.column_profile(target, "target_"), "column").select(
        "column", *[f"{side}_{what}" for what in ("nulls", "distinct", "min", "max") for side in ("source", "target")]
    )


# Exact matching ------------------------------------------------------------------


def source_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows, every copy, with no identical target row."""
    return comparison(spark, folder).source_unmatched()


def target_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows, every copy, with no identical source row."""
    return comparison(spark, folder).target_unmatched()


def matched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows, every copy, that also appear in the target."""
    return comparison(spark, folder).matched_rows()


def matched_sample(spark: SparkSession, folder: str) -> DataFrame:
    """At most 1000 matched source rows, the report's sample section."""
    return comparison(spark, folder).matched_sample(1000)


def duplicates_in_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of each source row repeated within the source."""
    return comparison(spark, folder).duplicates_in_source()


def duplicates_in_target(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of each target row repeated within the target."""
    return comparison(spark, folder).duplicates_in_target()


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Copies per side of every distinct row text."""
    return exact.distinct_rows(*aligned_pair(spark, folder))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Row texts repeated within a side, with their number of copies."""
    return exact.duplicate_groups(*aligned_pair(spark, folder))


def multiplicity_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Row texts on both sides with a different number of copies."""
    return exact.multiplicity_diff(*aligned_pair(spark, folder))


def row_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows with the MD5 digest of their row text."""
    from twinrows.functions.text import fingerprint, row_text

    source, _ = encounter_pair(spark, folder)
    return source.withColumn("fingerprint", fingerprint(row_text(source)))


def text_equality_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Row texts shared by rows that differ column by column."""
    return exact.text_equality_collisions(*aligned_pair(spark, folder))


def unmatched_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched rows per side and admission month."""
    unmatched = comparison(spark, folder).unmatched()
    return (
        unmatched.groupBy(exact.SIDE, F.trunc("admit_ts", "month").alias("admit_month"))
        .agg(F.count(F.lit(1)).alias("n_unmatched"))
    )


def match_rate_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    """Per source facility: rows, rows with an identical target row, and their share."""
    return (
        comparison(spark, folder)
        .counted_rows(exact.SOURCE)
        .groupBy("facility_code")
        .agg(
            F.count(F.lit(1)).alias("n_source"),
            F.count_if(F.col(exact.N_TARGET) > 0).alias("n_matched"),
        )
        .withColumn("match_rate", F.col("n_matched") / F.col("n_source"))
    )


# Similarity ------------------------------------------------------------------------


def classification(spark: SparkSession, folder: str, equality: str = "text"):
    from twinrows.operators.classify import SimilarityClassification

    # A single query reads each intermediate once or twice; it does not cache them,
    # so a session running many queries keeps no memory pinned.
    return SimilarityClassification(comparison(spark, folder, equality), cache=False)


def row_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows with their identifier and sorted token set."""
    from twinrows.functions.text import identifier, tokens

    source, _ = encounter_pair(spark, folder)
    with_ident = source.withColumn("identifier", identifier(source, source.columns))
    return with_ident.withColumn("tokens", F.array_sort(tokens(F.col("identifier"))))


def similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched source/target identifiers scoring at least 0.5."""
    return classification(spark, folder).similar_pairs()


def only_in_source(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows with neither an identical nor a similar target row."""
    return classification(spark, folder).only_in(exact.SOURCE)


def only_in_target(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows with neither an identical nor a similar source row."""
    return classification(spark, folder).only_in(exact.TARGET)


def exclusive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows on one side only, tagged by side."""
    return classification(spark, folder).exclusive_rows()


def residual_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Edited rows of each side, once each."""
    return classification(spark, folder).residual_distinct()


def residual_bag(spark: SparkSession, folder: str) -> DataFrame:
    """Edited rows of each side, every copy."""
    return classification(spark, folder).residual_bag()


def best_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Best similarity of each unmatched identifier against the other side."""
    best = classification(spark, folder).best_scores()
    return best.select(exact.SIDE, "identifier", F.coalesce(F.col("best_score"), F.lit(0.0)).alias("best_score"))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Only-in counts per side for thresholds 0.1, 0.2, ..., 1.0."""
    return classification(spark, folder).threshold_sweep(10)


def self_similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source identifiers whose token sets overlap by half or more."""
    from twinrows.operators.similarity import self_similar_pairs as pairs_of, token_sets

    source, _ = encounter_pair(spark, folder)
    return pairs_of(token_sets(source)).select("identifier_a", "identifier_b", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of source identifiers linked through chains of similar rows."""
    from fractions import Fraction

    from twinrows.operators.graph import connected_components
    from twinrows.operators.similarity import IDENT, SET_ID, TokenIndex, token_sets

    source, _ = encounter_pair(spark, folder)
    index = TokenIndex.build(token_sets(source))
    links = index.verified_pairs(Fraction(1, 2))
    members = connected_components(links, "sid_l", "sid_r").join(
        index.sets.select(F.col(SET_ID).alias("vertex"), IDENT), "vertex"
    )
    groups = members.groupBy("component").agg(
        F.min(IDENT).alias("group_id"), F.count(F.lit(1)).alias("group_size")
    )
    return members.join(groups, "component").select(IDENT, "group_id", "group_size")


# Pairing and differences ------------------------------------------------------------


def ranked_residual(spark: SparkSession, folder: str, equality: str = "text", residual: str = "distinct"):
    from twinrows.operators.pairing import rank_residual

    found = classification(spark, folder, equality)
    rows = found.residual_distinct() if residual == "distinct" else found.residual_bag()
    return found, rank_residual(rows, found.columns)


def ordered_residual(spark: SparkSession, folder: str) -> DataFrame:
    """Edited rows of each side ranked 1..n by all columns."""
    return ranked_residual(spark, folder)[1]


def residual_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Residual sizes of both sides and whether they agree."""
    from twinrows.operators.pairing import residual_sizes

    return residual_sizes(ranked_residual(spark, folder)[1])


def positional_pairs(spark: SparkSession, folder: str) -> DataFrame:
    from twinrows.operators.pairing import positional_pairs as pair_up, require_balanced

    found, ranked = ranked_residual(spark, folder)
    require_balanced(ranked)
    return pair_up(ranked, found.columns)


def jaccard_score(spark: SparkSession, folder: str) -> DataFrame:
    """Token-set score of each positional pair."""
    from twinrows.operators.pairing import pair_scores

    return pair_scores(positional_pairs(spark, folder)).select("ordinal", "score")


def cell_diff(spark: SparkSession, folder: str) -> DataFrame:
    """The mismatched section: each pair cell by cell, changes annotated."""
    from twinrows.operators.pairing import cell_diff as diff

    return diff(positional_pairs(spark, folder))


def changed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every changed cell of the pairs, one per row."""
    from twinrows.operators.pairing import changed_cells as cells

    return cells(positional_pairs(spark, folder))


def column_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per column, the number of pairs that differ in it."""
    from twinrows.operators.pairing import column_change_counts as counts

    return counts(positional_pairs(spark, folder))


def change_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Per combination of changed columns, the number of pairs."""
    from twinrows.operators.pairing import change_patterns as patterns

    return patterns(positional_pairs(spark, folder))


def mispaired_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Positional pairs whose rows score below 0.5."""
    from twinrows.operators.pairing import pair_scores

    scored = pair_scores(positional_pairs(spark, folder))
    return scored.where(F.col("shared") * 2 < F.col("union")).select(
        "ordinal", "score", "source_identifier", "target_identifier"
    )


def residual_edges(spark: SparkSession, folder: str) -> DataFrame:
    """(source_ordinal, target_ordinal, score) for similar pairs of residual rows."""
    return edges_between(*ranked_residual(spark, folder))


def edges_between(found, ranked: DataFrame) -> DataFrame:
    """The similar pairs that ``found`` holds, between rows of the ranked residual."""
    from twinrows.functions.text import identifier
    from twinrows.operators.similarity import IDENT, SET_ID, SIDE_NO

    edges = found.pairs.select("sid_l", "sid_r", "score")
    for side_no, (side, sid) in enumerate(((exact.SOURCE, "sid_l"), (exact.TARGET, "sid_r"))):
        rows = ranked.where(F.col(exact.SIDE) == side).select(F.col("ordinal").alias(f"{side}_ordinal"), *exact.text_digest(identifier(ranked, found.columns)))
        sets = found.index.sets.where(F.col(SIDE_NO) == side_no).select(F.col(SET_ID).alias(sid), *exact.text_digest(F.col(IDENT)))
        edges = edges.join(rows.join(sets, rows.columns[1:]).select(sid, f"{side}_ordinal"), sid)
    return edges.select("source_ordinal", "target_ordinal", "score")


def best_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each edited row with its best-scoring counterpart."""
    from twinrows.operators.matching import best_pairs as best

    return best(residual_edges(spark, folder))


def one_to_one_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy one-to-one matching of edited rows by similarity."""
    from twinrows.operators.matching import greedy_matching

    return greedy_matching(residual_edges(spark, folder))


def without_rows(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The distinct ``rows`` that are not among ``gone``, in one shuffle. Rows are grouped by text too, which tells -0.0 from 0.0."""
    from twinrows.functions.text import row_text

    tagged = rows.withColumn("__twr_gone", F.lit(False)).unionByName(gone.select(*rows.columns, F.lit(True).alias("__twr_gone")))
    keys = [*rows.columns, F.xxhash64(row_text(rows)).alias("__twr_text")]
    return tagged.groupBy(*keys).agg(F.max("__twr_gone").alias("__twr_gone")).where(~F.col("__twr_gone")).select(*rows.columns)


def consolidated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of either extract once, edited ones in their latest version.

    ``origin`` is ``both`` for rows that both extracts have, else the side whose row
    was taken. Values of two rows are never mixed.
    """
    from twinrows.operators.matching import greedy_matching

    found, ranked = ranked_residual(spark, folder)
    row = F.struct(*found.columns)
    matches = greedy_matching(edges_between(found, ranked)).drop("score")
    for side in (exact.SOURCE, exact.TARGET):
        rows = ranked.where(F.col(exact.SIDE) == side).select(F.col("ordinal").alias(f"{side}_ordinal"), row.alias(side))
        matches = matches.join(rows, f"{side}_ordinal", "full")
    newer = F.col("source").isNull() | F.coalesce(F.col("target.updated_at") > F.col("source.updated_at"), F.lit(False))
    edited = matches.select(
        F.when(newer, exact.TARGET).otherwise(exact.SOURCE).alias("origin"), F.when(newer, F.col("target")).otherwise(F.col("source")).alias("row")
    ).select("origin", "row.*")
    both = without_rows(encounter_pair(spark, folder)[0], found.unmatched.where(F.col(exact.SIDE) == exact.SOURCE)).select(F.lit("both").alias("origin"), "*")
    alone = found.exclusive_rows().distinct().withColumnRenamed(exact.SIDE, "origin")
    return both.unionByName(edited).unionByName(alone)


# Whole reconciliation -----------------------------------------------------------------


def run_reconciliation(spark: SparkSession, folder: str, out: str | None = None, **options) -> DataFrame:
    """Reconcile the two extracts, write the six sections under ``out`` and return the manifest.

    Without ``out`` the report goes to a new folder under the session's checkpoint
    folder, which on a cluster is shared storage.
    """
    from twinrows.plans.report import Reconciliation
    source, target = encounter_pair(spark, folder)
    job = Reconciliation(source, target, **options)
    return job.write(out or scratch_path(spark, "reconcile-report"))


def reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """The six-section report with text row equality; returns each section's row count."""
    return run_reconciliation(spark, folder)


def reconcile_typed_equality(spark: SparkSession, folder: str) -> DataFrame:
    """The report with typed row equality: every column equal, NULL equal to NULL."""
    return run_reconciliation(spark, folder, equality="typed")


def reconcile_bag_residual(spark: SparkSession, folder: str) -> DataFrame:
    """The report pairing every copy of the edited rows; fails when the copies differ in number."""
    return run_reconciliation(spark, folder, residual="bag", check_names=False)


def reconcile_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    """The report formed separately within each facility; per facility and section, the row count."""
    return run_reconciliation(spark, folder, within=["facility_code"]).select("facility_code", "section", "n_rows")


def report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The report written as headed CSV, one folder per section, counted back from the files.

    Changed cells hold line breaks, so the sections are read back as multi-line CSV.
    """
    from twinrows.plans.report import Reconciliation
    source, target = encounter_pair(spark, folder)
    return Reconciliation(source, target).write(scratch_path(spark, "reconcile-csv-report"), fmt="csv")


def report_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of a written parquet report: section, position, n_rows, note."""
    from twinrows.plans.report import written_manifest
    from twinrows.plans.report import current_run

    out = scratch_path(spark, "reconcile-report")
    run_reconciliation(spark, folder, out)
    return written_manifest(spark, current_run(spark, out))
