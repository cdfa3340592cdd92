"""Language identification with one character model per language.

Training counts every sequence of four characters in all labelled texts. From
these counts Spark derives interpolated Kneser-Ney models: the shorter sequences
are weighted by the number of different characters seen before them. The
models are kept as arrays of packed character sequences in sorted order and
looked up by binary search. Models too large to be sent to the tasks at once are
sent in parts, one after the other, and each text's sums over the parts are added.

A text gets the language whose model gives it the lowest cross-entropy for each
character. :func:`identify` then calibrates on the labelled texts: a scale
turns cross-entropies into probabilities with the least log loss, and texts
with a cross-entropy above that of nearly all texts of their language, or
a low probability, are marked ``rejected``.

Letters are lower-cased and everything else counts as one blank. Null texts and
texts without a letter are ``und`` with score 0. Texts without a label are not
learned from. Repeated rows are learned and judged one by one. Without a
labelled text all languages are ``und``; an empty table gives an empty result.
Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrows.session import stored

ORDER = 4
BITS = 16
DISCOUNT = 0.75
BLANK = 32
CHUNK = 1 << 21
SCALES = [2.0**k for k in range(-2, 9)]


@cache
def folds() -> np.ndarray:
    """For each code point its letter in lower case, or a blank, in 16 bits."""
    table = np.full(0x110000, BLANK, np.uint16)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0]) & 0xFFFF
    return table


def sequences(text: str | None) -> np.ndarray:
    """Every four characters of a text, packed into 64 bits; none for a text without a letter."""
    if not text:
        return np.zeros(0, np.int64)
    codes = folds()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    blank = codes == BLANK
    if blank.all():
        return np.zeros(0, np.int64)
    codes = codes[~(blank & np.concatenate([[True], blank[:-1]]))].astype(np.uint64)
    codes = np.concatenate([np.full(ORDER - 1, BLANK, np.uint64), codes])
    packed = codes[: len(codes) - ORDER + 1]
    for k in range(1, ORDER):
        packed = packed << np.uint64(BITS) | codes[k : len(codes) - ORDER + 1 + k]
    return packed.view(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[np.ndarray]] = {}
    size = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            counts = pd.Series(np.concatenate(parts)).value_counts(sort=False)
            columns = [pa.array([lang] * len(counts), pa.string()), pa.array(counts.index), pa.array(counts.to_numpy())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "seq", "n"])
        held.clear()

    for batch in batches:
        for lang, text in zip(batch[0].to_pylist(), batch[1], strict=True):
            found = sequences(text.as_py())
            held.setdefault(lang, []).append(found)
            size += len(found)
            if size >= CHUNK:
                yield from counted()
                size = 0
    yield from counted()


@dataclass
class Model:
    """Per language and length, sorted sequences with log probabilities, and contexts with log back-off weights.

    It may be a part: all that is needed for the sequences whose place is in
    ``range(first, end)``. A sequence's place in a language comes from the character
    before its last, which all longer forms and contexts that it is looked up by share.
    """

    langs: list[str]
    first: int
    end: int
    seen: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    backoff: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def log_probabilities(self, packed: np.ndarray, lang: str) -> np.ndarray:
        """Of each sequence's last character, given those before it."""
        out = np.zeros(len(packed))
        open_ = np.arange(len(packed))
        keys = packed.view(np.uint64)
        for order in range(ORDER, 0, -1):
            values, found = _find(self.seen[lang, order], keys)
            out[open_[found]] += values[found]
            open_, keys = open_[~found], keys[~found]
            weights, known = _find(self.backoff[lang, order], keys >> np.uint64(BITS))
            out[open_] += np.where(known, weights, 0)
            keys = keys & np.uint64((1 << BITS * (order - 1)) - 1)
        out[open_] -= np.log(1 << BITS)
        return out

    def cross_entropies(self, texts: list[np.ndarray]) -> np.ndarray:
        """A row for each text, which must not be empty, and a column for each language; of a part, its share in them."""
        packed = np.concatenate(texts)
        lengths = np.array([len(t) for t in texts])
        text_of = np.repeat(np.arange(len(texts)), lengths)
        places = _before_last(packed) * len(self.langs)
        inside = (places + len(self.langs) > self.first) & (places < self.end)
        if not inside.all():
            packed, text_of = packed[inside], text_of[inside]
        codes, distinct = pd.factorize(packed)
        places = _before_last(distinct) * len(self.langs)
        sums = []
        for k, lang in enumerate(self.langs):
            own = (places + k >= self.first) & (places + k < self.end)
            values = np.zeros(len(distinct))
            values[own] = self.log_probabilities(distinct[own], lang)
            sums.append(np.bincount(text_of, values[codes], len(texts)))
        return -np.column_stack(sums) / lengths[:, None]


def _before_last(packed: np.ndarray) -> np.ndarray:
    return packed >> BITS & ((1 << BITS) - 1)


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return table[1][at], table[0][at] == keys


@dataclass
class Tables:
    """The models of all languages as stored tables (lang, seq, v, place) for each length; those of length 1 belong to all parts."""

    langs: list[str]
    seen: dict[int, DataFrame] = field(default_factory=dict)
    backoff: dict[int, DataFrame] = field(default_factory=dict)

    def add(self, order: int, seen: DataFrame, contexts: DataFrame) -> None:
        lang = F.array_position(F.array(*[F.lit(x) for x in self.langs]), F.col("lang")) - 1

        def placed(rows: DataFrame, context: Column) -> DataFrame:
            return rows.withColumn("place", context.bitwiseAND((1 << BITS) - 1) * len(self.langs) + lang)

        self.seen[order] = placed(seen.select("lang", "seq", F.log("p").alias("v")), F.shiftrightunsigned("seq", BITS))
        self.backoff[order] = placed(contexts.select("lang", F.col("before").alias("seq"), F.log("rest").alias("v")), F.col("seq"))

    def parts(self, most_sequences: int) -> list[tuple[int, int]]:
        """Ranges that together hold all places, each with ``most_sequences`` rows at most or a single place that has more."""
        longer = [table[order].select("place") for table in (self.seen, self.backoff) for order in range(2, ORDER + 1)]
        sizes = reduce(DataFrame.unionAll, longer).groupBy("place").agg(F.count("*").alias("n")).collect()
        starts, held = [0], 0
        for place, n in sorted(sizes):
            if held and held + n > most_sequences:
                starts.append(place)
                held = 0
            held += n
        return list(zip(starts, [*starts[1:], len(self.langs) << BITS], strict=True))

    def model(self, first: int, end: int) -> Model:
        model = Model(self.langs, first, end)
        inside = (F.col("place") >= first) & (F.col("place") < end)
        for order in range(1, ORDER + 1):
            for kept, table in ((model.seen, self.seen[order]), (model.backoff, self.backoff[order])):
                _keep(kept, self.langs, order, (table if order == 1 else table.where(inside)).drop("place"))
        return model


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> Tables:
    """Count all labelled texts of ``docs`` and fit a model for each label."""
    labelled = docs.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string"), F.col(text))
    level = labelled.mapInArrow(_count, "lang string, seq long, n long").groupBy("lang", "seq").agg(F.sum("n").alias("n"))
    levels = {ORDER: stored(level, "language-counts")}
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("seq").bitwiseAND((1 << BITS * order) - 1)
        levels[order] = stored(levels[order + 1].groupBy("lang", shorter.alias("seq")).agg(F.count("*").alias("n")), "language-counts")
    tables = Tables(sorted(r["lang"] for r in levels[1].select("lang").distinct().collect()))
    if not tables.langs:
        return tables
    below = None
    for order in range(1, ORDER + 1):
        before = F.shiftrightunsigned("seq", BITS)
        rows = levels[order].withColumn("before", before)
        contexts = stored(
            rows.groupBy("lang", "before").agg(F.sum("n").alias("total"), (DISCOUNT * F.count("*") / F.sum("n")).alias("rest")),
            "language-contexts",
        )
        rows = rows.join(contexts, ["lang", "before"])
        own = (F.col("n") - DISCOUNT) / F.col("total")
        if below is None:
            rows = rows.withColumn("p", own + F.col("rest") / (1 << BITS))
        else:
            rows = rows.withColumn("end", F.col("seq").bitwiseAND((1 << BITS * (order - 1)) - 1))
            rows = rows.join(below, ["lang", "end"]).withColumn("p", own + F.col("rest") * F.col("lower"))
        rows = stored(rows.select("lang", "seq", "p"), "language-model")
        below = rows.select("lang", F.col("seq").alias("end"), F.col("p").alias("lower"))
        tables.add(order, rows, contexts)
    return tables


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """The whole model of all labels in memory."""
    tables = fit(docs, text, lang)
    return tables.model(0, len(tables.langs) << BITS)


def _keep(tables: dict, langs: list[str], order: int, rows: DataFrame) -> None:
    found = rows.toPandas()
    keys = found["seq"].to_numpy(np.int64).view(np.uint64)
    for lang in langs:
        own = np.flatnonzero((found["lang"] == lang).to_numpy())
        own = own[np.argsort(keys[own])]
        nothing = np.zeros(1, np.uint64), np.zeros(1)
        tables[lang, order] = (keys[own], found["v"].to_numpy(np.float64)[own]) if len(own) else nothing


def scored(docs: DataFrame, tables: Tables, most_sequences: int) -> DataFrame:
    """Replace ``text`` of (id, label, text) by ``entropies``: one per language, null for a text without a letter."""
    parts = tables.parts(most_sequences)
    if len(parts) == 1:
        return stored(_scored_by(docs, tables.model(*parts[0])), "language-entropies")
    texts = stored(docs.withColumn("row", F.monotonically_increasing_id()), "language-texts")
    shares = [stored(_scored_by(texts, tables.model(*part)).withColumn("part", F.lit(k)), "language-entropies") for k, part in enumerate(parts)]
    every = F.sort_array(F.collect_list(F.struct("part", "entropies")))
    nothing = F.array_repeat(F.lit(0.0), len(tables.langs))
    total = F.aggregate("shares", nothing, lambda s, x: F.zip_with(s, x["entropies"], lambda a, b: a + b))
    rows = reduce(DataFrame.unionAll, shares).groupBy("row").agg(F.first("id").alias("id"), F.first("label").alias("label"), every.alias("shares"))
    return stored(rows.select("id", "label", total.alias("entropies")), "language-entropies")


def _scored_by(docs: DataFrame, model: Model) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def entropies(texts: pd.Series) -> pd.Series:
        out: list = [None] * len(texts)
        at, held, size = [], [], 0
        for k, value in enumerate(texts):
            found = sequences(value)
            if len(found):
                at.append(k)
                held.append(found)
                size += len(found)
            if held and (size >= CHUNK or k == len(texts) - 1):
                for row, values in zip(at, sent.value.cross_entropies(held), strict=True):
                    out[row] = values
                at, held, size = [], [], 0
        if held:
            for row, values in zip(at, sent.value.cross_entropies(held), strict=True):
                out[row] = values
        return pd.Series(out)

    return docs.withColumn("entropies", entropies("text")).drop("text")


def identify(
    docs: DataFrame,
    learn: Column | None = None,
    id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    least_score: float = 0.5,
    most_texts: int = 200_000,
    most_sequences: int = 2_000_000,
) -> DataFrame:
    """(id, lang_pred, score, rejected) for every row of ``docs``, learned from the labelled rows where ``learn`` holds.

    Of more than ``most_texts`` labelled rows, about as many of each language as its share are
    drawn to learn from, by a hash of their ids, so that models keep a size that can be sent
    at once and all texts are read once.
    ``most_sequences`` bounds what is sent to the tasks at once, not what is used:
    larger models are sent in parts, for each of which the texts are read again.
    """
    label = F.when(F.lit(True) if learn is None else learn, F.col(lang).cast("string"))
    asked = docs.select(F.col(id).alias("id"), label.alias("label"), F.col(text).alias("text"))
    n = asked.where("label is not null").count()
    # Multiplied here, as Spark would multiply two ints as an int, which this exceeds.
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) * n < F.lit(most_texts * 1_000_000)
    tables = fit(asked.where(drawn) if n > most_texts else asked, "text", "label")
    if not tables.langs:
        nothing = F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")
        return asked.select(F.col("id").alias(id), *nothing)
    langs = F.array(*[F.lit(x) for x in tables.langs])
    rows = scored(asked, tables, most_sequences)
    own = F.element_at("entropies", F.array_position(langs, F.col("label")).cast("int"))
    truth = rows.where("label is not null and entropies is not null").select("label", "entropies", own.alias("own"))

    def chance(of: Column, scale: float) -> Column:
        return 1 / F.aggregate("entropies", F.lit(0.0), lambda s, e: s + F.exp(F.least((of - e) * scale, F.lit(500.0))))

    losses = truth.agg(*[F.avg(-F.log(chance(F.col("own"), s) + 1e-12)).alias(str(k)) for k, s in enumerate(SCALES)]).first()
    scale = min(zip(losses, SCALES, strict=True))[1]
    limits = {r["label"]: r["most"] for r in truth.groupBy("label").agg(F.percentile_approx("own", 0.999).alias("most")).collect()}
    most = F.array(*[F.lit(float(limits[x])) for x in tables.langs])
    best = F.array_min("entropies")
    place = F.array_position("entropies", best).cast("int")
    judged = rows.select("id", "entropies", best.alias("best"), place.alias("place"))
    score = F.coalesce(chance(F.col("best"), scale), F.lit(0.0))
    return judged.select(
        F.col("id").alias(id),
        # Spark takes element_at over literals as never null, so a missing place needs its own case.
        F.when(F.col("place").isNull(), "und").otherwise(F.element_at(langs, F.col("place"))).alias("lang_pred"),
        score.alias("score"),
        F.coalesce((F.col("best") > F.element_at(most, F.col("place"))) | (score < least_score), F.lit(True)).alias("rejected"),
    )
