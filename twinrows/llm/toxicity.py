"""Toxicity scores from a weighted lexicon of words, learned from labelled texts.

:func:`learn` counts in how many toxic and harmless texts each word occurs. Words that
are surely more frequent in toxic ones form the lexicon, weighted by the least log
odds ratio that the counts allow. Two-word phrases with a lexicon word that are not
more frequent in toxic texts are its exceptions (``trash``, but not ``trash can``). The
weights of a text's matches, less those inside an exception, are added up and divided by
the square root of its number of words. A logistic curve turns that into a score. It is
fitted to texts that are each weighed by a lexicon learned without them.

Words are compared after folding: case, full-width and styled letters, Greek and
Cyrillic letters within Latin words, and digits or signs that stand for letters. An
Aho-Corasick automaton finds all terms and exceptions in one pass over a text.

Texts that are null or have no word score like texts without a match. A text labelled
repeatedly counts once for each label. Without toxic and harmless examples every score
is 0. An empty table gives an empty result. Only the named columns are read.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from math import sqrt

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrows.session import stored

#: Greek, then Cyrillic letters, and the Latin letters they look like.
LOOKALIKES = str.maketrans("αεικνορτυχ" "авекмнорстухіјѕ", "aeikvoptux" "abekmhopctyxijs")
#: Digits and signs, and the letters they are written for.
SUBSTITUTES = str.maketrans("01345789@$", "oieastbgas")
#: Both are written as 1, so they count as one letter.
SAME = str.maketrans("l", "i")
WORD = re.compile(r"[^\W_]+")
LETTER = r"[^\W\d_]"
#: Digits next to a letter and signs before one. Other digits and signs stand for themselves.
STANDING_IN = re.compile(rf"(?<={LETTER})\d+|[\d@$]+(?={LETTER})")
OTHER_SCRIPTS = re.compile("[\u0370-\u052f]")
LATIN = re.compile("[a-z]")

FOLDS = 4
#: Words that a task counts before it passes the counts on.
COUNTS_HELD = 300_000


def folded(text: str | None) -> str:
    """The words of a text in one spelling, with a blank before and after each."""
    if not text:
        return " "
    text = (text if text.isascii() else unicodedata.normalize("NFKC", text)).lower()
    words = WORD.findall(STANDING_IN.sub(lambda found: found[0].translate(SUBSTITUTES), text))
    if OTHER_SCRIPTS.search(text):
        words = [w.translate(LOOKALIKES) if LATIN.search(w) else w for w in words]
    return f" {' '.join(words)} ".translate(SAME) if words else " "


@dataclass(frozen=True)
class Lexicon:
    """Folded terms with their weights, and folded phrases in which terms do not count."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds terms and exceptions between blanks; each ends with its length and weight."""
        found = ahocorasick.Automaton()
        for term in self.exceptions:
            found.add_word(f" {term} ", (len(term), None))
        for term, weight in self.weights.items():
            found.add_word(f" {term} ", (len(term), weight))
        if len(found):
            found.make_automaton()
        return found

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "exceptions": self.exceptions}

    def matches(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, weight) of every term in a folded text that is not part of an exception."""
        if not len(self.automaton):
            return []
        terms, excepted = [], []
        for end, (length, weight) in self.automaton.iter(text):
            (excepted if weight is None else terms).append((end - length, end, weight))
        if not excepted:
            return terms
        starts, ends = np.array([x[:2] for x in sorted(excepted, key=lambda x: x[0])]).T
        reach = np.maximum.accumulate(ends)
        before = np.searchsorted(starts, [x[0] for x in terms], "right") - 1
        return [x for x, k in zip(terms, before, strict=True) if k < 0 or reach[k] < x[1]]

    def density(self, text: str) -> float:
        """The weight of all matches in a folded text for its length."""
        return sum(weight for _, _, weight in self.matches(text)) / sqrt(max(1, text.count(" ") - 1))


@dataclass(frozen=True)
class Model:
    lexicon: Lexicon
    slope: float = 0.0
    #: Without examples of both kinds the curve is flat at 0.
    offset: float = -np.inf


def _counted(batches: Iterator[pa.RecordBatch], pieces) -> Iterator[pa.RecordBatch]:
    """Per piece of the folded texts: in how many toxic and harmless texts of each fold it occurs."""
    held: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(2 * FOLDS, np.int64))

    def counts() -> pa.RecordBatch:
        columns = np.stack(list(held.values())).T
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), *map(pa.array, columns)], ["piece", *COUNTS])

    for batch in batches:
        for text, toxic, fold in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for piece in set(pieces(text)):
                held[piece][fold if toxic else FOLDS + fold] += 1
            if len(held) >= COUNTS_HELD:
                yield counts()
                held.clear()
    if held:
        yield counts()


COUNTS = [f"{kind}{fold}" for kind in ("toxic", "harmless") for fold in range(FOLDS)]


def _pieces(texts: DataFrame, pieces) -> DataFrame:
    schema = "piece string, " + ", ".join(f"{c} long" for c in COUNTS)
    counted = texts.select("text", "toxic", "fold").mapInArrow(lambda batches: _counted(batches, pieces), schema)
    return counted.groupBy("piece").agg(*[F.sum(c).alias(c) for c in COUNTS])


def _least_log_odds(toxic: Column, harmless: Column, all_toxic: int, all_harmless: int, deviations: float) -> Column:
    """The log odds ratio of a piece, less so many standard deviations."""
    cells = [toxic + 0.5, F.lit(all_toxic) - toxic + 0.5, harmless + 0.5, F.lit(all_harmless) - harmless + 0.5]
    ratio = F.log(cells[0]) - F.log(cells[1]) - F.log(cells[2]) + F.log(cells[3])
    return ratio - deviations * F.sqrt(1 / cells[0] + 1 / cells[1] + 1 / cells[2] + 1 / cells[3])


def _lexicons(texts: DataFrame, totals: dict[str, int], deviations: float, least_weight: float) -> list[dict[str, float]]:
    """The weights learned from all texts, then those learned without each fold."""
    weights = []
    for left_out in (None, *range(FOLDS)):
        sums = []
        for kind in ("toxic", "harmless"):
            used = [f"{kind}{fold}" for fold in range(FOLDS) if fold != left_out]
            sums.append((sum((F.col(c) for c in used[1:]), F.col(used[0])), sum(totals[c] for c in used)))
        (toxic, all_toxic), (harmless, all_harmless) = sums
        weights.append(_least_log_odds(toxic, harmless, all_toxic, all_harmless, deviations))
    found = _pieces(texts, str.split).select("piece", *[w.alias(f"w{k}") for k, w in enumerate(weights)])
    rows = found.where(F.greatest(*[f"w{k}" for k in range(len(weights))]) >= least_weight).collect()
    return [{r["piece"]: r[k] for r in rows if r[k] >= least_weight} for k in range(1, len(weights) + 1)]


def phrases(lexicon: Lexicon, text: str) -> Iterable[str]:
    """The two-word phrases of a folded text that hold a term."""
    for start, end, _ in lexicon.matches(text):
        for first, last in ((text.rfind(" ", 0, start - 1) + 1, end), (start, text.find(" ", end + 1))):
            if 0 < first < last:
                yield text[first:last]


def _exceptions(texts: DataFrame, lexicon: Lexicon, totals: dict[str, int], least_texts: int) -> frozenset[str]:
    toxic, harmless = (sum((F.col(c) for c in cs[1:]), F.col(cs[0])) for cs in (COUNTS[:FOLDS], COUNTS[FOLDS:]))
    all_toxic, all_harmless = sum(totals[c] for c in COUNTS[:FOLDS]), sum(totals[c] for c in COUNTS[FOLDS:])
    common = (harmless >= least_texts) & (toxic * all_harmless <= harmless * all_toxic)
    return frozenset(r["piece"] for r in _pieces(texts, lambda text: phrases(lexicon, text)).where(common).select("piece").collect())


def _curve(x: np.ndarray, toxic: np.ndarray, n: np.ndarray, shrink: float = 0.01) -> tuple[float, float]:
    """Slope and offset of the logistic curve through counted values, by Newton's method."""
    at = np.stack([x, np.ones_like(x)], axis=1)
    found = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ found, -500, 500)))
        slope = at.T @ (n * (p - toxic)) + shrink * found
        bend = (at * (n * p * (1 - p))[:, None]).T @ at + shrink * np.eye(2)
        step = np.linalg.solve(bend, slope)
        found -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
    return float(found[0]), float(found[1])


def learn(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    most_texts: int = 100_000,
    deviations: float = 2.0,
    least_weight: float = 1.0,
    least_texts: int = 3,
) -> Model:
    """Learn from the texts of ``docs`` that ``labels`` marks 1 or 0.

    Beyond ``most_texts`` labels, about that many are drawn by a hash of their ids. The
    lexicon takes words with at least ``least_weight``; exceptions need ``least_texts`` harmless texts.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id).isNotNull()).select(F.col(id).alias("id"), (F.col(label) == 1).alias("toxic"))
    n = known.count()
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    # Bounded by most_texts, so the ids can go to every task and the texts stay where they are.
    drawn = F.broadcast(known.where(share * n < F.lit(most_texts * 1_000_000)) if n > most_texts else known)
    fold = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS)).cast("int")

    @F.pandas_udf("string")
    def spelled(texts: pd.Series) -> pd.Series:
        return texts.map(folded)

    read = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(drawn, "id")
    texts = stored(read.select(spelled("text").alias("text"), "toxic", fold.alias("fold")), "labelled-texts")
    totals = {c: 0 for c in COUNTS}
    for r in texts.groupBy("toxic", "fold").count().collect():
        totals[f"{'toxic' if r['toxic'] else 'harmless'}{r['fold']}"] = r["count"]
    if not any(totals[c] for c in COUNTS[:FOLDS]) or not any(totals[c] for c in COUNTS[FOLDS:]):
        return Model(Lexicon({}))
    weights = _lexicons(texts, totals, deviations, least_weight)
    exceptions = _exceptions(texts, Lexicon(weights[0]), totals, least_texts)
    lexicon, *others = (Lexicon(w, exceptions) for w in weights)
    sent = docs.sparkSession.sparkContext.broadcast(others)

    @F.pandas_udf("double")
    def density(texts: pd.Series, folds: pd.Series) -> pd.Series:
        return pd.Series([round(sent.value[fold].density(text), 2) for text, fold in zip(texts, folds, strict=True)], dtype="float64")

    seen = texts.select(density("text", "fold").alias("x"), "toxic").groupBy("x").agg(F.avg(F.col("toxic").cast("int")), F.count("*")).collect()
    return Model(lexicon, *_curve(*np.array(seen, np.float64).T))


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """Add a score from 0 to 1 to every row; the higher, the likelier toxic."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def density(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.lexicon.density(folded(text)) for text in texts], dtype="float64")

    if not np.isfinite(model.offset):
        return docs.withColumn(name, F.lit(0.0))
    return docs.withColumn(name, 1 / (1 + F.exp(-(density(text) * model.slope + model.offset))))
