"""Jobs over reviewers' verdicts on source/target row pairs.

Reviews name their rows by encounter number. Every row of a number on each side
takes part in scoring; the number of rows per encounter number is small, so the
review joins stay narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrows.functions.text import identifier, tokens
from twinrows.operators import learning
from twinrows.operators.similarity import score
from twinrows.plans.encounters import aligned_pair
from twinrows.session import stored
from twinrows.sources.tables import PAIR_REVIEWS, read_table

KEY = "encounter_no"


def _reviewed(rows: DataFrame, reviews: DataFrame, alias: str) -> DataFrame:
    """Only the rows whose encounter number some review names, before any text is built."""
    wanted = reviews.select(F.col(alias).alias(KEY)).distinct()
    return rows.join(wanted, KEY, "left_semi")


def _token_sets_by_key(rows: DataFrame, alias: str) -> DataFrame:
    ident = rows.select(F.col(KEY).alias(alias), identifier(rows, rows.columns).alias("ident")).distinct()
    return ident.select(alias, tokens(F.col("ident")).alias(alias + "_tokens"))


def scored_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Per review: verdict and the best pair's shared and union token counts and score."""
    source, target = aligned_pair(spark, folder)
    reviews = read_table(spark, folder, PAIR_REVIEWS)
    s_sets = _token_sets_by_key(_reviewed(source, reviews, "src_encounter_no"), "src_encounter_no")
    t_sets = _token_sets_by_key(_reviewed(target, reviews, "tgt_encounter_no"), "tgt_encounter_no")
    joined = (
        reviews.select("review_id", "is_same_record", "src_encounter_no", "tgt_encounter_no")
        .join(s_sets, "src_encounter_no", "left")
        .join(t_sets, "tgt_encounter_no", "left")
    )
    shared = F.size(F.array_intersect("src_encounter_no_tokens", "tgt_encounter_no_tokens"))
    union = F.size(F.array_union("src_encounter_no_tokens", "tgt_encounter_no_tokens"))
    both = F.col("src_encounter_no_tokens").isNotNull() & F.col("tgt_encounter_no_tokens").isNotNull()
    pairs = joined.select(
        "review_id",
        "is_same_record",
        F.when(both, shared).alias("shared"),
        F.when(both, union).alias("union"),
    ).withColumn("score", F.when(F.col("shared").isNotNull(), score(F.col("shared"), F.col("union"))))
    return pairs.groupBy("review_id", "is_same_record").agg(
        F.max_by(F.struct("shared", "union"), "score").alias("best"),
        F.max("score").alias("score"),
    ).select("review_id", "is_same_record", "best.shared", "best.union", "score")


def review_pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per review: the verdict and the best similarity between the named rows."""
    return scored_reviews(spark, folder).select("review_id", "is_same_record", "score")


def learned_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The threshold among 0.05 .. 0.95 that agrees best with reviewers' verdicts."""
    return learning.fit_threshold(scored_reviews(spark, folder), "is_same_record", "shared", "union", steps=20)


def reviewer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer, how often the verdict agrees with the similarity rule at the learned threshold."""
    scores = stored(scored_reviews(spark, folder), "review-scores").where("is_same_record is not null and score is not null")
    fitted = learning.fit_threshold(scores, "is_same_record", "shared", "union", steps=20).first()
    # The threshold is a whole number of twentieths, so scores compare with it as fractions.
    twentieths = round(20 * fitted["threshold"]) if fitted else 0
    agrees = (F.col("shared") * 20 >= F.col("union") * twentieths) == F.col("is_same_record")
    names = read_table(spark, folder, PAIR_REVIEWS).select("review_id", "reviewer")
    found = scores.join(names, "review_id").groupBy("reviewer").agg(F.count("*").alias("n_reviews"), F.count_if(agrees).alias("n_agree"))
    return found.withColumn("agreement", F.col("n_agree") / F.col("n_reviews"))


def review_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per review with both rows present: verdict, one source row ``s`` and one target row ``t``."""
    source, target = aligned_pair(spark, folder)
    reviews = read_table(spark, folder, PAIR_REVIEWS)
    cols = source.columns

    def one_row(df: DataFrame, alias: str, name: str) -> DataFrame:
        row = F.struct(*[F.col("`" + c + "`") for c in cols])
        return df.groupBy(F.col(KEY).alias(alias)).agg(F.min(row).alias(name))

    pairs = (
        reviews.select("review_id", "is_same_record", "src_encounter_no", "tgt_encounter_no")
        .join(one_row(_reviewed(source, reviews, "src_encounter_no"), "src_encounter_no", "s"), "src_encounter_no")
        .join(one_row(_reviewed(target, reviews, "tgt_encounter_no"), "tgt_encounter_no", "t"), "tgt_encounter_no")
    )
    s_ident = F.concat_ws("_", *[_piece("s", f) for f in source.schema.fields])
    t_ident = F.concat_ws("_", *[_piece("t", f) for f in source.schema.fields])
    ts, tt = tokens(s_ident), tokens(t_ident)
    sc = score(F.size(F.array_intersect(ts, tt)), F.size(F.array_union(ts, tt)))
    pairs = pairs.withColumn("pair_score", sc)
    return pairs.withColumn("features", learning.pair_features(pairs, source.schema.fields, "pair_score"))


def _piece(side: str, f):
    from twinrows.functions.text import value_pieces

    return value_pieces(F.col(side)[f.name], f.dataType)


def learned_pair_matcher(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each held-out reviewed pair describes the same encounter.

    Reviews whose id is divisible by 5 are held out and never trained on.
    """
    pairs = stored(review_pairs(spark, folder).where(F.col("is_same_record").isNotNull()), "review-pairs")
    held_out = F.col("review_id") % 5 == 0
    model = learning.train_matcher(pairs.where(~held_out), "features", "is_same_record")
    return learning.predict(model, pairs.where(held_out), "features").select("review_id", "p_same")
