"""WARC archives written by many tasks and read back.

Records are sorted by key and cut into shards at key bounds taken from a
hash-ordered sample of the keys, so equal input gives equal files on any
cluster. Within a shard a new file starts once the compressed size of the
current one reaches ``roll_bytes``. Every record is a gzip member with freshly
written headers and digests.

A payload of at least ``min_revisit`` bytes that several records share is kept
once, under the smallest key; the others become ``revisit`` records that name
it. These decisions travel through the same shuffle as the records, as small
rows sorted in front of them, so payloads are shuffled once.

Tasks write under temporary names. Only the files of successful task attempts
reach the list that Spark commits; they are then renamed, and the manifest is
written last. Readers follow the manifest, so files of lost or repeated
attempts are never seen.

Null payloads and empty ones are empty records. A record without a key is
always a ``response`` and sorts first. Repeated rows stay repeated records; of
rows with the same smallest key and payload each is a ``response``. An empty
table gives an archive with an empty manifest. Other columns are ignored.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrows.session import stored

FILES = "shard int, part int, temporary string, name string, records long, bytes long"
RECORDS = (
    "key long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)
RECORD_URN = "urn:record:"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_KEY = -(2**63)


class DamagedArchive(ValueError):
    """A record's payload does not match the digest in its headers."""


def write_archives(
    records: DataFrame,
    folder: str,
    key: str,
    url: str,
    payload: str,
    shard_bytes: int = 1 << 30,
    least_shards: int = 24,
    roll_bytes: int = 1 << 30,
    min_revisit: int = 100,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write ``records`` as WARC files into the new ``folder`` and return its manifest."""
    spark = records.sparkSession
    rows = records.select(
        F.col(key).cast("long").alias("key"),
        F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
    )
    slim = stored(
        rows.select("key", F.octet_length("payload").alias("bytes"), F.sha2("payload", 256).alias("digest")), "warc-keys"
    )
    total = slim.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    shards = max(least_shards, -(-total // shard_bytes))
    bounds = _bounds(slim, shards)

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(np.int64), side="right").astype(np.int32))

    originals = stored(
        slim.where(F.col("bytes") >= min_revisit)
        .groupBy("digest")
        .agg(F.min("key").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n"),
        "warc-originals",
    )
    notes = slim.join(originals, "digest").where("key > original").select("key", "digest", "original").distinct()
    both = rows.withColumns({"digest": F.sha2("payload", 256), "original": F.lit(None).cast("long")}).unionByName(
        notes, allowMissingColumns=True
    )
    ordered = (
        both.withColumn("shard", shard_of(F.coalesce("key", F.lit(NO_KEY))))
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("shard", "key", F.col("payload").isNotNull(), "digest", "url")
    )
    run = uuid.uuid4().hex

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write(batches, folder, run, roll_bytes, date)

    written = stored(ordered.mapInArrow(write, FILES), "warc-files")

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for old, new in zip(batch["temporary"].to_pylist(), batch["name"].to_pylist(), strict=True):
                # A repeated attempt finds the file already under its final name.
                if store.get_file_info(f"{root}/{old}").type != fs.FileType.NotFound:
                    store.move(f"{root}/{old}", f"{root}/{new}")
            yield batch

    written.mapInArrow(publish, FILES).drop("temporary").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _bounds(slim: DataFrame, shards: int, sample_per_shard: int = 40) -> np.ndarray:
    """Keys that cut the records into ``shards`` ranges of similar length."""
    keys = slim.where("key is not null").select("key")
    picked = keys.orderBy(F.xxhash64("key"), "key").limit(shards * sample_per_shard).toPandas()["key"].to_numpy(np.int64)
    picked = np.sort(picked)
    return picked[np.arange(1, shards) * len(picked) // shards] if len(picked) else picked


def _member(headers: list[tuple[str, str]], block: bytes) -> bytes:
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _urn(key: int | None) -> str:
    return f"<{RECORD_URN}{'' if key is None else key}>"


def _record(key, url, payload: bytes, digest: str, original, date: str) -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [("WARC-Type", "response" if original is None else "revisit"), ("WARC-Record-ID", _urn(key)), ("WARC-Date", date)]
    if url is not None:
        # Only printable ASCII may stand in a header line.
        headers.append(("WARC-Target-URI", quote(url, safe="%/:?#[]@!$&'()*+,;=~\"<>\\^`{|}")))
    if original is None:
        block += payload
    else:
        headers += [("WARC-Profile", IDENTICAL_PAYLOAD), ("WARC-Refers-To", _urn(original))]
    headers += [
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    return _member(headers, block)


def _write(batches, folder: str, run: str, roll_bytes: int, date: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    attempt = uuid.uuid4().hex
    files, out, notes, at = [], None, {}, None
    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("shard", "key", "url", "payload", "digest", "original"))
        for shard, key, url, payload, digest, original in zip(*columns, strict=True):
            if key != at:
                notes, at = {}, key
            if payload is None:
                notes[digest] = original
                continue
            if out is not None and (files[-1]["shard"] != shard or files[-1]["bytes"] >= roll_bytes):
                out.close()
                out = None
            if out is None:
                part = files[-1]["part"] + 1 if files and files[-1]["shard"] == shard else 0
                name = f"{shard:06d}-{part:05d}.warc.gz"
                files.append({"shard": shard, "part": part, "temporary": f"{name}.{run}.{attempt}", "name": name})
                files[-1] |= {"records": 0, "bytes": 0}
                out = store.open_output_stream(f"{root}/{files[-1]['temporary']}", compression=None)
            member = _record(key, url, payload, digest, notes.get(digest), date)
            out.write(member)
            files[-1]["records"] += 1
            files[-1]["bytes"] += len(member)
    if out is not None:
        out.close()
    if files:
        types = (pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_pylist(files, pa.schema(list(zip(files[0], types, strict=True))))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archive under ``folder``, its payload checked against its digest.

    ``payload_bytes`` and ``payload_digest`` describe the full payload; the
    ``payload`` column itself is null for revisits, and for all records unless
    ``payloads`` is set.
    """
    files = spark.read.parquet(f"{folder}/manifest")
    n = max(1, files.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["name"].to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw:
                    yield from _batches(_parse(io.BufferedReader(gzip.GzipFile(fileobj=raw)), payloads))

    return files.select("name").repartition(n, "name").mapInArrow(read, RECORDS)


def _key(urn: str | None) -> int | None:
    text = (urn or "").strip("<>").removeprefix(RECORD_URN)
    return int(text) if text else None


def _headers(stream) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def _parse(stream, payloads: bool) -> Iterator[dict]:
    while stream.readline():
        head = _headers(stream)
        block = io.BytesIO(stream.read(int(head["Content-Length"])))
        stream.read(4)
        block.readline()
        length = int(_headers(block)["Content-Length"])
        payload, digest = block.read(), head["WARC-Payload-Digest"].removeprefix("sha256:")
        revisit = head["WARC-Type"] == "revisit"
        if not revisit and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
            raise DamagedArchive(f"record {head['WARC-Record-ID']} does not match its digest")
        yield {
            "key": _key(head["WARC-Record-ID"]),
            "url": head.get("WARC-Target-URI"),
            "record_type": head["WARC-Type"],
            "refers_to": _key(head.get("WARC-Refers-To")),
            "payload_bytes": length,
            "payload_digest": digest,
            "payload": payload if payloads and not revisit else None,
        }


def _batches(records: Iterator[dict], most_bytes: int = 8 << 20, most_rows: int = 5000) -> Iterator[pa.RecordBatch]:
    long, text = pa.int64(), pa.string()
    kinds = {"key": long, "url": text, "record_type": text, "refers_to": long, "payload_bytes": long, "payload_digest": text}
    schema = pa.schema([*kinds.items(), ("payload", pa.binary())])
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record["payload"] or b"")
        if size >= most_bytes or len(held) >= most_rows:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)
