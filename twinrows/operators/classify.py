"""Sorting unmatched rows into edited rows and rows present on one side only.

An unmatched row whose token set scores at least the threshold with some
unmatched row of the other side is *similar*: it was edited, and it joins the
residual that is paired and diffed. An unmatched row without such a partner is
*only in* its side. The search for a partner runs on distinct identifiers and ends at
the first one found. The verdict per identifier is joined back to every unmatched copy.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrows.functions.joins import null_safe_join
from twinrows.functions.text import identifier
from twinrows.operators.exact import SIDE, SOURCE, TARGET, ExactComparison, text_digest
from twinrows.operators.similarity import IDENT, SET_ID, SIDE_NO, TokenIndex, as_fraction, identifiers
from twinrows.session import stored

SIMILAR = "__twr_similar"
#: Falling thresholds of the search for best scores; each leaves fewer rows for the next.
STAGES = tuple(Fraction(1, k) for k in (2, 7, 10)) + (Fraction(0),)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class SimilarityClassification:
    """Unmatched rows of both sides, each marked similar or only-in.

    ``similar`` may hold per side the identifiers already known to have a similar row
    opposite; then nothing is searched, and there are no pairs or best scores.
    """

    def __init__(self, comparison: ExactComparison, threshold=Fraction(1, 2), cache: bool = True, similar: dict[str, DataFrame] | None = None):
        self.columns = list(comparison.identity.columns)
        self.within = list(comparison.identity.within)
        self.threshold = as_fraction(threshold)
        unmatched = comparison.unmatched()
        if comparison.notable is None:
            # Every result reads these rows several times, and finding them takes a pass over both tables.
            unmatched = stored(unmatched, "unmatched-rows")
        self.unmatched = unmatched.withColumn(IDENT, identifier(unmatched, self.columns))
        if similar is None:
            sides = [identifiers(self.unmatched.where(F.col(SIDE) == side), self.columns, self.within) for side in (SOURCE, TARGET)]
            self.index = TokenIndex.build(*sides, self.within)
        self.similar = similar
        self.cache = cache
        self.marked: dict[str, DataFrame] = {}

    @property
    def classified(self) -> dict[str, DataFrame]:
        return {side: self.marked_rows(side) for side in (SOURCE, TARGET)}

    def marked_rows(self, side: str) -> DataFrame:
        """The unmatched rows of a side, each marked whether a similar row lies opposite. A side is searched when first asked for."""
        if side not in self.marked:
            rows = self._classify(side, self._partnered(side) if self.similar is None else self.similar[side])
            self.marked[side] = rows.persist() if self.cache else rows
        return self.marked[side]

    def _partnered(self, side: str) -> DataFrame:
        side_no = (SOURCE, TARGET).index(side)
        found = self.index.partnered(side_no, self.threshold)
        return self.index.sets.where(F.col(SIDE_NO) == side_no).join(stored(found, "partnered-sets"), SET_ID)

    def _classify(self, side: str, partnered: DataFrame) -> DataFrame:
        # Identifiers repeat the whole row, so digests are sent in their place.
        digest = text_digest(F.col(IDENT))
        similar = partnered.select(*map(_q, self.within), *digest, F.lit(True).alias(SIMILAR))
        rows = self.unmatched.where(F.col(SIDE) == side).select("*", *digest).drop(IDENT)
        names = similar.columns[len(self.within) : -1]
        rows = null_safe_join(rows, similar, [*self.within, *names], "left").drop(*names)
        return rows.select("*", identifier(rows, self.columns).alias(IDENT)).withColumn(SIMILAR, F.coalesce(SIMILAR, F.lit(False)))

    def release(self) -> None:
        """Drop the cached intermediates once every result has been written."""
        for df in self.marked.values():
            df.unpersist()

    @cached_property
    def pairs(self) -> DataFrame:
        """All pairs of similar sets. Only some results need them, so they are written when first asked for."""
        return stored(self.index.verified_pairs(self.threshold), "similar-pairs")

    def _cols(self):
        return [F.col(_q(c)) for c in self.columns]

    def _both_sides(self, wanted: Column) -> DataFrame:
        parts = [rows.where(wanted).select(SIDE, *self._cols()) for rows in self.classified.values()]
        return parts[0].unionByName(parts[1])

    def similar_pairs(self) -> DataFrame:
        """(within..., source_identifier, target_identifier, score) of every similar pair."""
        named = self.index.named(self.pairs, "source_identifier", "target_identifier")
        if self.within:
            groups = self.index.sets.select(F.col(SET_ID).alias("sid_l"), *[F.col(_q(w)) for w in self.within])
            named = named.join(groups, "sid_l")
        return named.select(*[F.col(_q(w)) for w in self.within], "source_identifier", "target_identifier", "score")

    def only_in(self, side: str) -> DataFrame:
        """Unmatched rows of ``side``, every copy, with no similar row opposite."""
        return self.marked_rows(side).where(~F.col(SIMILAR)).select(*self._cols())

    def exclusive_rows(self) -> DataFrame:
        """Only-in rows of both sides, every copy, tagged by side."""
        return self._both_sides(~F.col(SIMILAR))

    def residual_bag(self) -> DataFrame:
        """Similar unmatched rows of both sides, every copy, tagged by side."""
        return self._both_sides(F.col(SIMILAR))

    def residual_distinct(self) -> DataFrame:
        """Similar unmatched rows of both sides, once each (NULL equals NULL), tagged by side."""
        return self.residual_bag().distinct()

    def best_scores(self, stages=STAGES) -> DataFrame:
        """Per side and distinct unmatched identifier: the best score against the other side.

        Returns (side, identifier, best_score). The score is NULL below the last stage, and
        if that is 0, where no token is shared. Each stage leaves fewer rows for the next,
        more expensive one.
        """
        return self._best_scores(stages, F.col(IDENT))

    def _best_scores(self, stages, *names: Column) -> DataFrame:
        """The best scores with ``names``, columns made from the identifier."""
        side = F.when(F.col(SIDE_NO) == 0, SOURCE).otherwise(TARGET).alias(SIDE)
        named = self.index.sets.select(SET_ID, side, *names)
        return self.index.best_scores(None, stages).select(SET_ID, "best_score").join(named, SET_ID).drop(SET_ID)

    def threshold_sweep(self, steps: int = 10) -> DataFrame:
        """Only-in row counts per side for thresholds 1/steps, 2/steps, ..., 1.

        Rows count every copy. Best scores are searched down to the lowest
        threshold only; a row with no partner there is below every threshold.
        """
        levels = [Fraction(k, steps) for k in range(1, steps + 1)]
        stages = sorted({*[s for s in STAGES if s > levels[0]], levels[0]}, reverse=True)
        digest = text_digest(F.col(IDENT))
        best, rows = self._best_scores(stages, *digest), self.unmatched.select(SIDE, *digest)
        rows = rows.join(best, rows.columns, "left")
        aggs = []
        for k, t in enumerate(levels):
            # A score is the double nearest to its fraction, as the threshold is, so no tie is missed.
            below = F.col("best_score").isNull() | (F.col("best_score") < F.lit(float(t)))
            aggs.append(F.count_if(below & (F.col(SIDE) == SOURCE)).alias(f"s{k}"))
            aggs.append(F.count_if(below & (F.col(SIDE) == TARGET)).alias(f"t{k}"))
        counts = rows.agg(*aggs)
        entries = F.array(
            *[
                F.struct(
                    F.lit(float(t)).alias("threshold"),
                    F.col(f"s{k}").alias("only_in_source"),
                    F.col(f"t{k}").alias("only_in_target"),
                )
                for k, t in enumerate(levels)
            ]
        )
        return counts.select(F.inline(entries))
