"""Learning from reviewers' verdicts on source/target row pairs.

* :func:`fit_threshold` picks the similarity threshold that agrees best with the
  verdicts. All candidate thresholds are scored in one aggregate pass.
* :func:`pair_features` turns a pair of rows into a numeric feature vector with
  built-in column functions (token-set score, per-column equality, name edit
  distance, amount and date gaps, distance between encounter numbers), and
  :func:`train_matcher` fits a Spark ML logistic regression on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fit_threshold(scored: DataFrame, label: str, shared: str, union: str, steps: int = 20) -> DataFrame:
    """(threshold, accuracy, n_reviews) for the best of thresholds 1/steps .. (steps-1)/steps.

    ``score >= t`` is compared exactly as ``steps * shared >= k * union``; ties go to
    the smallest threshold.
    """
    used = scored.where(F.col(label).isNotNull() & F.col(shared).isNotNull())
    levels = [Fraction(k, steps) for k in range(1, steps)]
    aggs = [F.count(F.lit(1)).alias("n")]
    for k, t in enumerate(levels):
        predicted = F.col(shared) * t.denominator >= F.col(union) * t.numerator
        aggs.append(F.count_if(predicted == F.col(label)).alias(f"a{k}"))
    counts = used.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(float(t)).alias("threshold"), F.col(f"a{k}").alias("agree"), F.col("n").alias("n"))
            for k, t in enumerate(levels)
        ]
    )
    table = counts.select(F.inline(entries)).where(F.col("n") > 0)
    best = table.orderBy(F.col("agree").desc(), F.col("threshold").asc()).limit(1)
    return best.select(
        "threshold",
        (F.col("agree") / F.col("n")).alias("accuracy"),
        F.col("n").cast("long").alias("n_reviews"),
    )


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b).cast("double")


def pair_features(pairs: DataFrame, fields: Sequence[T.StructField], score_col: str) -> Column:
    """Numeric features of a pair held as structs ``s`` and ``t`` with ``fields``."""
    feats = [F.coalesce(F.col(score_col), F.lit(0.0))]
    names = {f.name: f.dataType for f in fields}
    for f in fields:
        feats.append(_same(F.col("s")[f.name], F.col("t")[f.name]))
        feats.append((F.col("s")[f.name].isNull() != F.col("t")[f.name].isNull()).cast("double"))
    for name, dtype in names.items():
        s, t = F.col("s")[name], F.col("t")[name]
        if isinstance(dtype, T.StringType):
            dist = F.levenshtein(F.lower(F.trim(s)), F.lower(F.trim(t)))
            longest = F.greatest(F.length(s), F.length(t), F.lit(1))
            feats.append(F.coalesce(dist / longest, F.lit(1.0)))
            feats.append(_same(F.lower(F.trim(s)), F.lower(F.trim(t))))
            digits_s = F.regexp_extract(s, r"([0-9]+)$", 1).try_cast("long")
            digits_t = F.regexp_extract(t, r"([0-9]+)$", 1).try_cast("long")
            feats.append(F.coalesce(F.log1p(F.abs(digits_s - digits_t).cast("double")), F.lit(10.0)))
        elif isinstance(dtype, (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.DecimalType)):
            feats.append(F.coalesce(F.log1p(F.abs(s - t).cast("double")), F.lit(10.0)))
        elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            gap = F.abs(F.unix_micros(s.cast("timestamp")) - F.unix_micros(t.cast("timestamp"))) / 3.6e9
            feats.append(F.coalesce(F.log1p(gap.cast("double")), F.lit(10.0)))
        elif isinstance(dtype, T.DateType):
            feats.append(F.coalesce(F.log1p(F.abs(F.datediff(s, t)).cast("double")), F.lit(10.0)))
        elif isinstance(dtype, T.ArrayType):
            inter = F.size(F.array_intersect(s, t))
            uni = F.greatest(F.size(F.array_union(s, t)), F.lit(1))
            feats.append(F.coalesce(inter / uni, F.lit(0.0)))
    return F.array(*[f.cast("double") for f in feats])


def train_matcher(train: DataFrame, features: str, label: str):
    """A fitted logistic-regression model on an ``array<double>`` feature column."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    data = train.select(array_to_vector(F.col(features)).alias("features"), F.col(label).cast("double").alias("label"))
    model = LogisticRegression(maxIter=200, regParam=0.01, elasticNetParam=0.0, standardization=True).fit(data)
    return model


def predict(model, rows: DataFrame, features: str) -> DataFrame:
    """``rows`` plus ``p_same``, the model's probability that a pair is the same record."""
    from pyspark.ml.functions import array_to_vector, vector_to_array

    scored = model.transform(rows.withColumn("features", array_to_vector(F.col(features))))
    return scored.withColumn("p_same", vector_to_array(F.col("probability"))[1])
