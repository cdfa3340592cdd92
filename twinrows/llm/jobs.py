"""Ready-made jobs over the document, page and conversation tables of a folder.

Each reads ``<table>.parquet``, applies one operator of this package to the
whole table and returns one row per document, page, piece or conversation, with
digests in place of long texts so that results can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrows.llm import audit, benchmarks, chat, languages, lines, packing, quality, sharding, simhash, toxicity, urls, warc, whitening
from twinrows.session import scratch_path, stored

SHARDS = 24
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def in_fold(id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold, by the checksum of its id."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % folds == fold


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and list the records that are read back from them."""
    out = scratch_path(spark, "warc")
    warc.write_archives(read(spark, folder, "pages"), out, key="page_id", url="url", payload="html")
    records = warc.read_archives(spark, out, payloads=False)
    return records.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and decide, by its own rules and its source's record, whether it is kept."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    measured = stored(quality.with_measures(docs).drop("text"), "quality-measures")
    judged = quality.with_verdict(measured, quality.rejected_hosts(measured))
    return judged.select("doc_id", f"{quality.FIELD}.*", quality.text_failed().alias("base_failed"), "kept", "source")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", simhash.hexadecimal("print").alias("fingerprint"), "component_id")


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines it has, how many it loses as common ones, and a digest of the rest."""
    found = lines.drop_common_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows and read turns and targets back from these."""
    windows = chat.chat_windows(conversations).select(
        "conv_id",
        "window",
        F.length("text").alias("chars"),
        chat.target_text(F.col("text"), F.col("loss")).alias("target"),
        "n_context",
        chat.read_turns(F.col("text")).alias("turns"),
    )
    fresh = F.slice("turns", F.col("n_context") + 1, F.size("turns"))
    whole = windows.select("conv_id", "chars", F.struct("window", fresh.alias("turns"), "target").alias("w"))
    talks = whole.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars"))
    turns = F.flatten(F.transform("w", lambda w: w["turns"]))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    target = F.array_join(F.transform("w", lambda w: w["target"]), "")
    return talks.select("conv_id", "formatted_chars", turns.alias("turns"), target.alias("target")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("target").cast("long").alias("loss_chars"),
        F.sha2("target", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 24 shards that all hold the same mixture of sources."""
    placed = sharding.interleaved_shards(read(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents and list which piece lies where in sequences of 2048 tokens."""
    pieces = packing.pack(read(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learned from three quarters of the labelled documents."""
    docs = read(spark, folder, "documents")
    held_out = in_fold("doc_id", LANGUAGE_FOLDS, LANGUAGE_HELD_OUT)
    found = languages.identify(docs, learn=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def judged_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Every page's url with the rule that decides on it and the verdict."""
    return urls.judge_urls(pages, rules)


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item and how much of it was found."""
    return benchmarks.benchmark_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per source in each order, and how many good and toxic documents that loses."""
    flags = {"good": "quality = 1", "toxic": "toxic = 1"}
    return audit.audit(read(spark, folder, "documents"), read(spark, folder, "labels"), flags)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned from four fifths of the labelled documents."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = in_fold("doc_id", TOXICITY_FOLDS, TOXICITY_HELD_OUT)
    found = toxicity.score(docs.select("doc_id", "text"), toxicity.learn(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as its 32 leading components of unit variance, one row for each."""
    return whitening.whiten(read(spark, folder, "embeddings"))
