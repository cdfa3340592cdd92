import hashlib
import io
import os
import random
from collections import Counter, defaultdict

import pytest

from twinrows.llm import jobs, sharding, urls, warc


def test_archives_give_back_every_page(spark, workdir):
    shared = "ä<p>" * 60
    pages = [(9, "http://a/ü b", shared), (4, None, shared), (5, "http://c", "x" * 99), (6, "http://d", "x" * 99)]
    pages += [(None, "http://e", shared), (7, "http://f", None), (8, "http://g", ""), (4, None, shared)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' as key", "1 as shard")
    folder = f"file://{workdir}/archive"
    manifest = warc.write_archives(frame, folder, "page_id", "url", "html", least_shards=3, roll_bytes=200)
    assert manifest.count() > 3
    assert not [name for name in os.listdir(f"{workdir}/archive") if ".warc.gz." in name]
    rows = warc.read_archives(spark, folder).collect()
    got = Counter((r.key, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows)
    want = Counter()
    for key, _, html in pages:
        body = (html or "").encode()
        refers = 4 if key is not None and key > 4 and html == shared else None
        want[key, len(body), hashlib.sha256(body).hexdigest(), "revisit" if refers else "response", refers] += 1
    assert got == want
    again = warc.write_archives(frame.repartition(5), f"file://{workdir}/again", "page_id", "url", "html", least_shards=3, roll_bytes=200)
    for name in [r.name for r in again.collect()]:
        with open(f"{workdir}/archive/{name}", "rb") as a, open(f"{workdir}/again/{name}", "rb") as b:
            assert a.read() == b.read()


def test_a_damaged_archive_is_noticed():
    head = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:1>\r\nWARC-Payload-Digest: sha256:00\r\n"
    block = "HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nab"
    record = f"{head}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()
    with pytest.raises(warc.DamagedArchive):
        list(warc._parse(io.BytesIO(record), True))


def test_an_empty_archive(spark, workdir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, f"file://{workdir}/none", "page_id", "url", "html")
    assert warc.read_archives(spark, f"file://{workdir}/none").count() == 0


def judged(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (r[0].count("."), len(r[1])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_url_rules_equal_a_plain_search(spark):
    random.seed(3)
    labels = ["net", "example", "a", "ab", "a-b", "com", "en"]
    host = lambda most: ".".join(random.choice(labels) for _ in range(random.randint(1, most)))
    path = lambda: random.choice(["/", "/en/", "/en/x", "/e", "/de/"])
    rules = {(host(3), path()): random.choice(["allow", "block"]) for _ in range(40)}
    rules = [(*k, v) for k, v in rules.items()]
    found = [None, "no host", "http://", "http://NET", "x://a.net?/en/", "http://a.net/en/#x"]
    found += [f"http://{host(5)}{random.choice(['', path()])}" for _ in range(600)]
    pages = spark.createDataFrame([(k // 2, u) for k, u in enumerate(found)], "page_id long, url string").selectExpr("*", "1 as host")
    frame = spark.createDataFrame(rules + [(None, "/", "block"), ("a", None, "block")], "host string, path string, action string")
    rows = urls.judge_urls(pages, frame).collect()
    assert Counter(map(tuple, rows)) == Counter((k // 2, *judged(u, rules)) for k, u in enumerate(found))
    assert {r.verdict for r in urls.judge_urls(pages, frame.limit(0)).collect()} == {"allow"}


def test_shards_hold_the_mixture(spark, odd, empty):
    rows = [(k, f"text {k}", "hot" if k % 3 else f"s{k % 5}") for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed = sharding.interleaved_shards(docs, 7).collect()
    assert sorted(r.doc_id for r in placed) == list(range(1000))
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert {len(s) for s in slots.values()} == {142, 143} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source, n in Counter(r[2] for r in rows).items():
        shares = Counter(r.shard for r in placed if r.source == source)
        assert all(abs(shares[k] - n / 7) < 2 for k in range(7))
    few = sharding.interleaved_shards(odd, 3).collect()
    assert len(few) == odd.count() and sorted(Counter(r.shard for r in few).values()) == [2, 3, 3]
    assert {r.source for r in few} == {None, "", "a", "b"}
    assert sharding.interleaved_shards(empty, 3).count() == 0


def test_jobs_over_a_folder(spark, sf_small):
    pages = jobs.read(spark, sf_small, "pages").count()
    assert jobs.archived_pages(spark, sf_small).count() == pages
    assert jobs.mixed_shards(spark, sf_small).count() == jobs.read(spark, sf_small, "documents").count()
