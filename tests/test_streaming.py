import os

from pyspark.sql import functions as F

from twinrows.operators import exact
from twinrows.streaming import jobs

from helpers import as_bag

SCHEMA = "a string, b bigint"


def _write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")


def test_stream_static_anti_join_resumes_without_repeats(spark, workdir):
    fixed = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    incoming = f"{workdir}/incoming"
    _write_batches(spark, incoming, [[("a", 1), ("c", 3)], [("c", 3), ("d", 4)]])
    like = spark.createDataFrame([], SCHEMA)
    out = f"{workdir}/out"

    def run():
        stream = jobs.read_stream(spark, f"{incoming}/*", like)
        jobs.drain(jobs._append_files(jobs.unmatched_against(stream, fixed, "left_anti"), f"{out}/data"), f"{out}/ck")

    run()
    run()  # nothing new: the checkpoint must prevent any repeat
    assert as_bag(spark.read.parquet(f"{out}/data").collect()) == as_bag([("c", 3), ("c", 3), ("d", 4)])
    _write_batches(spark, f"{workdir}/more", [[("b", 2), ("e", 5)]])
    os.rename(f"{workdir}/more/part0", f"{incoming}/part9")
    run()
    assert as_bag(spark.read.parquet(f"{out}/data").collect()) == as_bag([("c", 3), ("c", 3), ("d", 4), ("e", 5)])


def test_running_counts_equal_batch_counts(spark, workdir):
    incoming = f"{workdir}/incoming"
    batches = [[("a", 1), ("a", 1)], [("b", 2)], [("a", 1), ("b", 2), ("c", None)]]
    _write_batches(spark, incoming, batches)
    like = spark.createDataFrame([], SCHEMA)
    stream = jobs.read_stream(spark, f"{incoming}/*", like)
    counts = jobs.arrived_texts(stream).groupBy(jobs.ROW_TEXT).agg(F.count(F.lit(1)).alias("n"))
    out = f"{workdir}/counts"
    jobs.drain(counts.writeStream.outputMode("update").foreachBatch(jobs._batch_writer(spark, f"{out}/u")), f"{out}/ck")
    like = spark.createDataFrame([], "row_text string, n bigint")
    got = {r.row_text: r.n for r in jobs.latest_counts(spark, f"{out}/u", jobs.ROW_TEXT, like).collect()}
    all_rows = spark.createDataFrame([r for b in batches for r in b], SCHEMA)
    expected = {r.row_text: r.n_source for r in exact.distinct_rows(all_rows, all_rows).collect()}
    assert got == expected


def test_replayed_batch_is_stored_once(spark, workdir):
    out = f"{workdir}/batches"
    write = jobs._batch_writer(spark, out)
    rows = spark.createDataFrame([("a", 1)], SCHEMA)
    write(rows, 0)
    write(rows, 0)  # a replay after a stop
    write(spark.createDataFrame([("b", 2)], SCHEMA), 1)
    got = jobs.read_batches(spark, out, rows)
    assert as_bag(got.collect()) == as_bag([("a", 1, 0), ("b", 2, 1)])
