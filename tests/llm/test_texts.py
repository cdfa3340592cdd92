import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from twinrows.llm import benchmarks, languages, lines, packing, quality, simhash
from twinrows.operators.graph import connected_components

BLANK = r"[\x20\x09-\x0D]"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def measured(text):
    w = words(text)
    windows = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
    repeated = {k + j for k in range(len(w) - 7) if windows[tuple(w[k : k + 8])] > 1 for j in range(8)}
    seen, copies = set(), 0
    for line in (text or "").split("\n"):
        copies += bool(words(line)) and line in seen
        seen.add(line)
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), copies, len(repeated)


def test_quality_measures(odd):
    random.seed(1)
    for _ in range(300):
        text = "".join(random.choice(["ab", "é", " ", " ", "\n", "a b\u00a0", "#", "x y z x y z x y z x y z "]) for _ in range(60))
        assert quality.measure(text.encode()) == measured(text)
    rows = quality.with_measures(odd).select("text", f"{quality.FIELD}.*").distinct().collect()
    assert all(tuple(r)[1:] == measured(r.text) for r in rows)


def test_hosts_that_mostly_fail_are_rejected(spark, odd, empty):
    good = " ".join(f"word{k}" for k in range(30))
    docs = [(k, "bad" if k < 200 else "good", "short" if k < 190 or k % 20 == 0 else good) for k in range(2000)]
    docs += [(3000, "tiny", "short"), (3001, None, good), (3002, "tiny", good)]
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string")
    kept = {r.doc_id for r in quality.keep_good(frame).collect()}
    assert kept == {k for k, host, text in docs if host != "bad" and text == good}
    judged = quality.with_measures(frame)
    assert {r.doc_id for r in quality.with_verdict(judged, quality.rejected_hosts(judged)).where("kept").collect()} == kept
    assert quality.keep_good(odd).columns == odd.columns and quality.keep_good(empty).count() == 0


def test_hosts_full_of_symbols_or_menus_are_rejected(spark):
    good = " ".join(f"word{k}" for k in range(30))
    # Made-up junk that passes the rules for single texts.
    junk = {"symbols": good.replace("word1", "#$ word1"), "menus": "\n".join(f"Home\nitem{k}" for k in range(15))}
    docs = [(k, host, junk.get(host, good)) for k, host in enumerate(["symbols", "menus", *["good"] * 8] * 100)]
    docs += [(2000 + k, "good", text) for k, text in enumerate(junk.values())]
    judged = quality.with_measures(spark.createDataFrame(docs, "doc_id long, source string, text string"))
    assert judged.where(quality.text_failed()).count() == 0
    assert {r.host for r in quality.rejected_hosts(judged).collect()} == {"symbols", "menus"}


def simple_fingerprint(text):
    w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in words(text)]
    hashes = [xxhash.xxh64_intdigest(" ".join(w[k : k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, odd, empty):
    random.seed(5)
    base = [[random.choice("abcdefghij") + str(random.randint(0, 99)) for _ in range(80)] for _ in range(12)]
    texts = [None, "", "One two", "one TWO "]
    for w in base:
        for _ in range(8):
            copy = list(w)
            copy[random.randrange(80)] = "new"
            texts.append(" ".join(copy))
    prints = [simple_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert len(set(group)) < len(texts) - 5
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = simhash.near_duplicates(frame).select("doc_id", simhash.hexadecimal("print"), "component_id").collect()
    assert sorted(map(tuple, rows)) == [(k, f"{p:016x}", g) for k, (p, g) in enumerate(zip(prints, group, strict=True))]
    assert {r.doc_id for r in simhash.one_of_each(frame).collect()} == set(group)
    assert simhash.near_duplicates(odd).count() == odd.count() and simhash.near_duplicates(empty).count() == 0


def test_large_files_are_compared_in_parts(spark):
    random.seed(2)
    prints = {sum(1 << b for b in random.sample(range(12), 2)) for _ in range(300)}
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    whole = connected_components(simhash.links(frame)).collect()
    parts = connected_components(simhash.links(frame, part_rows=10)).collect()
    assert sorted(whole) == sorted(parts) and len({r.component for r in whole}) == 1


def without_common(texts, common):
    keys = [[re.sub(f"^{BLANK}+|{BLANK}+$", "", x).translate({c: c + 32 for c in range(65, 91)}) for x in (t or "").split("\n")] for t in texts]
    n = Counter(k for doc in keys for k in set(doc) if k)
    kept = [[x for x, k in zip((t or "").split("\n"), doc, strict=True) if n[k] < common] for t, doc in zip(texts, keys, strict=True)]
    return [(len(doc), len(doc) - len(k), "\n".join(k)) for doc, k in zip(keys, kept, strict=True)]


def test_common_lines_go_everywhere(spark, odd, empty):
    random.seed(4)
    pool = ["Menu", " menu\t", "", " ", "Über uns", "über uns", "Home\r", "\u00a0x", *map(str, range(40))]
    texts = [None, "", *("\n".join(random.choice(pool) for _ in range(random.randint(1, 9))) for _ in range(120))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = without_common(texts, 10)
    # Without room for the filters the lines are looked up where these are.
    for sizes in ({}, {"most_bytes": 0}, {"most_bytes": 0, "shard_lines": 3, "task_lines": 20}):
        rows = lines.drop_common_lines(frame, **sizes).orderBy("doc_id").collect()
        assert [(r.n_lines, r.n_dropped, r.text or "") for r in rows] == want
    assert lines.drop_common_lines(odd).count() == odd.count() and lines.drop_common_lines(empty).count() == 0


def test_lines_are_looked_up_by_shard(spark):
    texts = [(k, "\n".join(f"line{k * j % 500}" for j in range(1, 12))) for k in range(1000)]
    counts = lines.count_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    filters = lines.updated_filters(None, None, counts, 20, 7)
    whole = lines.lookup(counts, filters, 20, 7, 1 << 26)
    rows = counts.collect()
    pairs = np.array([(r.a, r.b) for r in rows], np.int64)
    claimed = {(r.a, r.b) for r, hit in zip(rows, whole.claims(pairs), strict=True) if hit}
    asked = counts.select(F.explode(F.array(F.lit("x"), F.lit("y"))).alias("key"), "a", "b")
    for copies in (1, 3):
        found = lines.claimed_lines(asked, filters, 7, copies).collect()
        assert sorted(map(tuple, found)) == sorted((key, *pair) for key in "xy" for pair in claimed)
    assert len(claimed) >= sum(r.n >= 20 for r in rows) > 0


def test_line_counts_and_filters_can_be_undone(spark):
    one = spark.createDataFrame([(k, f"a\nb{k % 3}") for k in range(30)], "doc_id long, text string")
    two = spark.createDataFrame([(k, f"c{k % 50}\nb1") for k in range(900)], "doc_id long, text string")
    first, more = lines.count_lines(one), lines.count_lines(two)
    both = lines.updated_counts(first, added=more)
    back = lines.updated_counts(both, deleted=more)
    assert sorted(back.collect()) == sorted(first.collect())
    before = lines.updated_filters(None, None, first, 10, 4)
    grown = lines.updated_filters(before, first, both, 10, 4)
    shrunk = lines.updated_filters(grown, both, back, 10, 4)
    for counts, filters in ((first, before), (both, grown), (back, shrunk)):
        found = lines.lookup(counts, filters, 10, 4, 1 << 26)
        rows = counts.collect()
        pairs = np.array([(r.a, r.b) for r in rows], np.int64)
        assert found.common(pairs).tolist() == [r.n >= 10 for r in rows]


def test_packing_keeps_every_token_once(spark, odd, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    random.seed(6)
    texts = [None, "", " lead", "two  blanks \n\n x ", "it's\tend ", "é" * 50, "x" + " " * 6000 + "y"]
    texts += ["<|endoftext|>", "one  <|endoftext|> two<|endoftext|><|endoftext|>\n\nthree <|endoftext", "a <|endoftext|>" + " " * 6000 + "b"]
    texts += [" ".join(random.choice(["the", "blue", "ox.", "'s"]) for _ in range(random.randint(1, 300))) for _ in range(150)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack(frame, size=128, most_open=5).collect()
    docs, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length
        docs[r.doc_id][r.start] = ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x for _, part in sorted(docs[k].items()) for x in part] == want
    fills = []
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        fills.append(sum(n for _, n in parts))
    assert max(fills) == 128 and sum(fills) > 0.8 * 128 * len(fills)
    assert packing.pack(odd).select("doc_id").distinct().count() == 7 and packing.pack(empty).count() == 0


def test_languages_of_held_out_texts(spark, odd, empty):
    random.seed(7)
    parts = {"xx": ["ka", "lo", "mi", "ra"], "yy": ["sch", "ein", "ung", "er"], "zz": ["kä", "lo", "ung", "é"]}
    rows = []
    for k in range(240):
        lang = random.choice(list(parts))
        text = " ".join("".join(random.choices(parts[lang], k=3)) for _ in range(12))
        rows.append((k, text.upper() if k % 7 == 0 else text, lang if k % 5 else None, lang))
    rows += [(900, None, "xx", None), (901, "12 !?", "yy", None), (902, "ka", None, "xx")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string")
    found = {r.doc_id: r for r in languages.identify(frame, learn=F.col("doc_id") % 4 != 2).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    assert all(found[k].lang_pred == (truth or "und") for k, _, _, truth in rows)
    assert languages.identify(odd).count() == odd.count() and languages.identify(empty).count() == 0
    unlabelled = frame.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in languages.identify(unlabelled).collect()} == {"und"}


def test_models_sent_in_parts_score_as_whole_ones(spark):
    random.seed(10)
    # Made-up texts: one language has nearly all of them.
    rows = [(k, "".join(random.choices("abcdefg ", k=60)), "common") for k in range(200)]
    rows += [(200 + k, "".join(random.choices("abcdxyz ", k=60)), "rare") for k in range(5)]
    rows += [(None, "abc", "rare"), (None, "abc", "rare"), (300, None, None), (301, "Ünseen \U00020000 ß", None)]
    frame = spark.createDataFrame(rows, "id long, text string, label string")
    tables = languages.fit(frame, "text", "label")
    assert len(tables.parts(10**6)) == 1 and len(tables.parts(2000)) > 2
    whole, parts = (
        sorted(((r.id or 0, r.label or "", r.entropies or []) for r in languages.scored(frame, tables, most).collect()))
        for most in (10**6, 2000)
    )
    assert len(whole) == len(parts) == len(rows)
    for a, b in zip(whole, parts, strict=True):
        assert a[:2] == b[:2] and len(a[2]) == len(b[2]) and np.allclose(a[2], b[2])
    found = languages.identify(frame, lang="label", id="id", most_sequences=2000)
    assert {r.lang_pred for r in found.where("id between 200 and 204").collect()} == {"rare"}
    drawn = languages.identify(frame, lang="label", id="id", most_texts=100)
    assert drawn.count() == len(rows) and drawn.where("lang_pred is null").count() == 0


def test_languages_are_learned_from_thousands_of_drawn_texts(spark):
    # Made-up texts, more of them than are drawn.
    frame = spark.range(4000).selectExpr("id", "if(id % 2 = 0, 'kalo mira', 'schein unger') as text", "if(id % 2 = 0, 'xx', 'yy') as label")
    found = languages.identify(frame, lang="label", id="id", most_texts=3000)
    assert found.where("lang_pred = if(id % 2 = 0, 'xx', 'yy')").count() == 4000


def test_character_model_sums_to_one(spark):
    frame = spark.createDataFrame([("abac abad", "l"), ("bad cab", "l")], "text string, lang string")
    model = languages.train(frame)
    for context in ("aba", " ab", "zzz", "  a"):
        first = sum(ord(c) << 16 * (3 - k) for k, c in enumerate(context))
        every = (first + np.arange(1 << 16)).astype(np.int64)
        assert abs(np.exp(model.log_probabilities(every, "l")).sum() - 1) < 1e-6


def test_items_are_found_by_search_as_by_full_scores():
    random.seed(8)
    vocabulary = [f"w{k}".encode() for k in range(300)]
    items = [benchmarks.Item(k, random.choices(vocabulary, k=12), random.choices(vocabulary[:20], k=6)) for k in range(400)]
    found = Counter(w for x in items for w in set(x.question + x.answer))
    index = benchmarks.Index(items, found, len(items), 18)
    for _ in range(40):
        passage = sorted({index.terms[w] for w in random.choices(vocabulary, k=60) if w in index.terms})
        scores = Counter()
        for t in passage:
            for k, weight in index.postings[t]:
                scores[k] += weight
        got = index.search(passage, 0.35)
        assert got.keys() == {k for k, s in scores.items() if s >= 0.35}
        assert all(abs(got[k] - scores[k]) < 1e-9 for k in got)


def test_documents_with_items(spark, odd, empty):
    random.seed(9)
    text = lambda n: " ".join(f"word{random.randint(0, 5000)}" for _ in range(n))
    items = [(k, text(30)) for k in range(60)] + [(60, None), (61, "")]
    docs = [(k, text(400)) for k in range(40)]
    docs += [(100 + k, f"{text(k * 9)} {items[k][1].upper()}, {text(50)}") for k in range(30)]
    docs += [(200, " ".join(items[1][1].split()[:15]) + " " + text(100)), (201, None), (202, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for most_words in (10**6, 500):
        rows = benchmarks.benchmark_leaks(frame, bench, most_words=most_words).collect()
        assert sorted((r.doc_id, r.item_id) for r in rows) == [(100 + k, k) for k in range(30)]
    kept = {r.doc_id for r in benchmarks.without_leaks(frame, bench).collect()}
    assert kept == {k for k, _ in docs if not 100 <= k < 130}
    assert benchmarks.without_leaks(odd, bench).count() == odd.count()
    assert benchmarks.benchmark_leaks(empty, bench).count() == 0 and benchmarks.benchmark_leaks(frame, bench.limit(0)).count() == 0
