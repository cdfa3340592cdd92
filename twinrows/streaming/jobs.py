"""Reconciliation while one or both extracts arrive as streams of appended rows.

Every job reads its stream with Structured Streaming, keeps its progress in a
checkpoint folder and writes through a sink that makes each micro-batch's effect
happen exactly once, so a job stopped at any point resumes from its checkpoint
without losing or repeating a row:

* stateless jobs (rows missing from a fixed table, rows matching it, cast
  failures) use a stream-static join or a projection and the file sink;
* counting jobs keep running counts in the streaming state store (update mode)
  and write each micro-batch's changed counts into a folder named after the
  batch id, replacing that folder if the batch is replayed; the current count of
  a row text is the one from its latest batch;
* jobs whose answer can change for rows seen earlier (rows with no similar
  partner, the whole report) append the arriving rows exactly once and derive
  the answer from everything arrived so far.

The registered functions run each stream until all available input is
processed (``availableNow``) and return the final result as a batch DataFrame.

Every job keeps its results and its progress under ``out``. Given the same ``out``
again, it continues where it stopped; by default it starts afresh.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinrows.functions.text import row_text
from twinrows.operators import exact, schema
from twinrows.session import scratch_path, stored
from twinrows.sources.tables import SOURCE_RECORDS, TARGET_RECORDS, read_table, table_path

ROW_TEXT = "row_text"
BATCH = "batch_id"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    Running counts keep one entry per distinct row text; RocksDB holds them on
    local disk with checkpointed changes instead of in executor memory.
    """
    if spark.conf.get(STATE_PROVIDER, None) is None:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)


def stream_glob(folder: str, name: str) -> str:
    """A glob over a table's path, so a single file or a folder of arriving files streams."""
    return table_path(folder, name) + "*"


def read_stream(spark: SparkSession, path: str, like: DataFrame, files_per_batch: int = 64) -> DataFrame:
    """Parquet files under ``path`` as a stream with the schema of ``like``."""
    return spark.readStream.schema(like.schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def drain(writer, checkpoint: str) -> None:
    """Run a stream until everything available has been processed once."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_files(df: DataFrame, out: str):
    return df.writeStream.format("parquet").outputMode("append").option("path", out)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_attempt(spark: SparkSession, batch: str) -> str | None:
    """The first fully committed attempt folder of a micro-batch's folder."""
    fs, root = _fs(spark, batch)
    if not fs.exists(root):
        return None
    attempts = sorted(a.getPath().toString() for a in fs.listStatus(root) if a.isDirectory())
    return next((a for a in attempts if fs.exists(_fs(spark, f"{a}/_SUCCESS")[1])), None)


def complete_batches(spark: SparkSession, out: str) -> list[str]:
    """A fully committed attempt folder of every micro-batch under ``out``."""
    fs, root = _fs(spark, out)
    if not fs.exists(root):
        return []
    batches = [b.getPath() for b in fs.listStatus(root) if b.isDirectory() and b.getPath().getName().startswith(f"{BATCH}=")]
    return [a for a in (committed_attempt(spark, b.toString()) for b in batches) if a]


def _batch_writer(spark: SparkSession, out: str):
    """foreachBatch writer that stores each micro-batch once.

    A batch replayed after a stop is skipped when an earlier attempt committed
    it; otherwise it is written to a new attempt folder. Nothing is overwritten
    or removed, and readers take one committed attempt per batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if committed_attempt(spark, f"{out}/{BATCH}={batch_id}"):
            return
        batch.write.parquet(f"{out}/{BATCH}={batch_id}/attempt={uuid.uuid4().hex}")

    return write


def read_batches(spark: SparkSession, out: str, like: DataFrame) -> DataFrame:
    """All committed micro-batches under ``out``, with their ``batch_id``."""
    fields = T.StructType([*like.schema.fields, T.StructField(BATCH, T.IntegerType())])
    done = complete_batches(spark, out)
    if not done:
        return spark.createDataFrame([], fields)
    # One scan over all folders, so the plan stays the same however many batches there are.
    return spark.read.schema(fields).option("basePath", out).parquet(*done).select(*fields.names)


def latest_counts(spark: SparkSession, out: str, key: str, like: DataFrame) -> DataFrame:
    """The latest written version of every key's counts."""
    updates = read_batches(spark, out, like)
    latest = updates.groupBy(key).agg(F.max(BATCH).alias(BATCH))
    return updates.join(latest, [key, BATCH]).drop(BATCH)


# Stateless jobs --------------------------------------------------------------------


def unmatched_against(stream: DataFrame, fixed: DataFrame, how: str) -> DataFrame:
    """Stream rows with (``left_semi``) or without (``left_anti``) an equal row in ``fixed``."""
    digest = exact.text_digest(row_text(fixed))
    # Written once, so each micro-batch reads 40 bytes per distinct row instead of the table.
    known = stored(fixed.select(*digest).distinct(), "known-rows")
    keyed = stream.select("*", *exact.text_digest(row_text(stream)))
    return keyed.join(known, known.columns, how).drop(*known.columns)


def stream_target_unmatched(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Target rows, as they stream in, that have no identical source row."""
    source = read_table(spark, folder, SOURCE_RECORDS)
    raw = read_stream(spark, stream_glob(folder, TARGET_RECORDS), read_table(spark, folder, TARGET_RECORDS))
    aligned = schema.align_types(source, raw)
    out = out or scratch_path(spark, "stream-target-unmatched")
    drain(_append_files(unmatched_against(aligned, source, "left_anti"), f"{out}/data"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/data")


def stream_matched_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Source rows, as they stream in, that have an identical row in the fixed target."""
    source = read_table(spark, folder, SOURCE_RECORDS)
    target = schema.align_types(source, read_table(spark, folder, TARGET_RECORDS))
    stream = read_stream(spark, stream_glob(folder, SOURCE_RECORDS), source)
    out = out or scratch_path(spark, "stream-matched-rows")
    drain(_append_files(unmatched_against(stream, target, "left_semi"), f"{out}/data"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/data")


def stream_cast_failures(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Target cells that cannot take the source type, quarantined as they stream in."""
    source = read_table(spark, folder, SOURCE_RECORDS)
    raw = read_stream(spark, stream_glob(folder, TARGET_RECORDS), read_table(spark, folder, TARGET_RECORDS))
    failures = schema.cast_failures(source, raw, "encounter_no")
    out = out or scratch_path(spark, "stream-cast-failures")
    drain(_append_files(failures, f"{out}/quarantine"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/quarantine")


def arrived_texts(stream: DataFrame) -> DataFrame:
    return stream.select(row_text(stream).alias(ROW_TEXT))


def stream_source_missing(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Source rows whose text has not yet arrived in the streaming target."""
    source = read_table(spark, folder, SOURCE_RECORDS)
    raw = read_stream(spark, stream_glob(folder, TARGET_RECORDS), read_table(spark, folder, TARGET_RECORDS))
    aligned = schema.align_types(source, raw)
    out = out or scratch_path(spark, "stream-source-missing")
    digest = exact.text_digest(row_text(aligned))
    drain(_append_files(aligned.select(*digest), f"{out}/arrived"), f"{out}/checkpoint")
    arrived = stored(spark.read.parquet(f"{out}/arrived").distinct(), "arrived-rows")
    keyed = source.select("*", *exact.text_digest(row_text(source)))
    return keyed.join(arrived, arrived.columns, "left_anti").drop(*arrived.columns)


# Counting jobs ---------------------------------------------------------------------


def stream_duplicate_groups(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running copy counts of source row texts that arrived more than once."""
    source = read_table(spark, folder, SOURCE_RECORDS)
    stream = read_stream(spark, stream_glob(folder, SOURCE_RECORDS), source)
    counts = arrived_texts(stream).groupBy(ROW_TEXT).agg(F.count(F.lit(1)).alias("n"))
    out = out or scratch_path(spark, "stream-duplicate-groups")
    use_disk_state(spark)
    writer = counts.writeStream.outputMode("update").foreachBatch(_batch_writer(spark, f"{out}/updates"))
    drain(writer, f"{out}/checkpoint")
    like = spark.createDataFrame([], "row_text string, n bigint")
    return latest_counts(spark, f"{out}/updates", ROW_TEXT, like).where(F.col("n") >= 2).select(ROW_TEXT, "n")


def stream_distinct_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running copy counts per side of every row text, both extracts streaming."""
    source = read_table(spark, folder, SOURCE_RECORDS)
    target_raw = read_table(spark, folder, TARGET_RECORDS)
    s_stream = read_stream(spark, stream_glob(folder, SOURCE_RECORDS), source)
    t_stream = schema.align_types(source, read_stream(spark, stream_glob(folder, TARGET_RECORDS), target_raw))
    tagged = arrived_texts(s_stream).withColumn(exact.SIDE, F.lit(exact.SOURCE)).unionByName(
        arrived_texts(t_stream).withColumn(exact.SIDE, F.lit(exact.TARGET))
    )
    counts = tagged.groupBy(ROW_TEXT).agg(
        F.count_if(F.col(exact.SIDE) == exact.SOURCE).alias("n_source"),
        F.count_if(F.col(exact.SIDE) == exact.TARGET).alias("n_target"),
    )
    out = out or scratch_path(spark, "stream-distinct-rows")
    use_disk_state(spark)
    writer = counts.writeStream.outputMode("update").foreachBatch(_batch_writer(spark, f"{out}/updates"))
    drain(writer, f"{out}/checkpoint")
    like = spark.createDataFrame([], "row_text string, n_source bigint, n_target bigint")
    return latest_counts(spark, f"{out}/updates", ROW_TEXT, like).select(ROW_TEXT, "n_source", "n_target")


# Jobs over everything arrived ------------------------------------------------------


def _arrived_target(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Append the streaming target, converted to source types, exactly once; return it."""
    source = read_table(spark, folder, SOURCE_RECORDS)
    raw = read_stream(spark, stream_glob(folder, TARGET_RECORDS), read_table(spark, folder, TARGET_RECORDS))
    drain(_append_files(schema.align_types(source, raw), f"{out}/arrived"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/arrived")


def stream_only_in_target(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Arrived target rows with neither an identical nor a similar source row."""
    from twinrows.operators.classify import SimilarityClassification

    source = read_table(spark, folder, SOURCE_RECORDS)
    arrived = _arrived_target(spark, folder, out or scratch_path(spark, "stream-only-in-target"))
    comparison = exact.ExactComparison(source, arrived)
    comparison.settle()
    return SimilarityClassification(comparison, cache=False).only_in(exact.TARGET)


def stream_reconcile(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The six report sections, rewritten after every batch of target rows.

    Each batch is first stored under its batch id, and a replayed batch is not
    stored again. Then its rows are counted with all others, and only rows whose
    verdict can have changed are searched for a similar row
    (:class:`twinrows.streaming.upkeep.KeptPartners`).

    While the edited rows of the two sides are unequal in number the previous
    report stays in place; the job fails, stating both counts, if they are still
    unequal once everything has arrived.
    """
    source = read_table(spark, folder, SOURCE_RECORDS)
    raw_like = read_table(spark, folder, TARGET_RECORDS)
    raw = read_stream(spark, stream_glob(folder, TARGET_RECORDS), raw_like)
    return reconcile_stream(source, raw, raw_like, out or scratch_path(spark, "stream-reconcile"))


def reconcile_stream(source: DataFrame, stream: DataFrame, like: DataFrame, out: str) -> DataFrame:
    """Keep the report under ``out/report`` current while ``stream``, with the columns of ``like``, arrives."""
    from twinrows.operators.pairing import ResidualSizeMismatch
    from twinrows.plans.report import Reconciliation, current_run
    from twinrows.streaming.upkeep import KeptPartners

    spark = source.sparkSession
    store = _batch_writer(spark, f"{out}/arrived")
    partners = KeptPartners(spark, f"{out}/partners")
    reported = False

    def report(batch_id: int | None) -> None:
        arrived = read_batches(spark, f"{out}/arrived", like).drop(BATCH)
        known = None if batch_id is None else partial(partners.update, batch_id=batch_id)
        Reconciliation(source, arrived, similar=known).write(f"{out}/report")

    def take(batch: DataFrame, batch_id: int) -> None:
        nonlocal reported
        store(batch, batch_id)
        try:
            report(batch_id)
            reported = True
        except ResidualSizeMismatch:
            reported = False  # more rows may still even the sides out

    drain(stream.writeStream.foreachBatch(take), f"{out}/checkpoint")
    if not reported:
        report(read_batches(spark, f"{out}/arrived", like).agg(F.max(BATCH)).first()[0])
    return spark.read.parquet(f"{current_run(spark, f'{out}/report')}/manifest")
