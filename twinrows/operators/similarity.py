"""Exact set-similarity join of row token sets, by prefix filtering.

Two rows are *similar* when the Jaccard score of their token sets,
``shared / all``, reaches a threshold ``t`` (0.5 by default, compared exactly as
``q * shared >= p * all`` for ``t = p / q``). Comparing every unmatched source row
with every unmatched target row is quadratic, and Catalyst would plan it as a
nested loop, so candidates are found with an equi-join instead (prefix
filtering; Chaudhuri et al. 2006, Bayardo et al. 2007, Vernica et al. 2010):

1. Count all tokens, and order those of every set by how many pairs of sets meet at them, rarest first.
2. A set of ``n`` tokens keeps its first ``n - ceil(t * n) + 1`` tokens, its
   prefix. Two sets scoring at least ``t`` always share a prefix token.
3. Equi-join the prefixes on the token. Keep pairs that can still reach the threshold
   given their sizes (``t * max(n1, n2) <= min(n1, n2)``), the tokens from the shared one
   on, and the sets' signatures.
4. Compare the token lists of the remaining pairs.

A signature has a bit for each token, one of 128 for all tokens. A bit that only one
of two sets has stands for at least one token that the other lacks, so most pairs that
share a frequent token only are dropped without a look at their token lists.

No pair is lost: the filters are exact, and frequent tokens are never dropped. Token
counts are written before they are joined, so that adaptive execution can split the rows of
a token that a large share of all sets has. Where many sets keep a token in their prefix,
its pairs would still meet in one task, so such tokens are tiled: the token's rows on one side are split into
``a`` buckets and on the other into ``b`` buckets, and each row is copied to the
buckets it must meet, so every pair is produced exactly once, in one of
``a x b`` tasks of bounded size.

A token's number tells its place in this order, so a set is kept and sent as a list of plain numbers.

Whether a set has any partner takes less (:meth:`TokenIndex.partnered`). Each set is first
compared with one set of the other side for each of its rarest tokens. That finds a partner for nearly
all sets that have one, also where a thousand sets are all alike on both sides, and
the data moved grows with the number of sets only. A pair found so settles the sets of both sides.
The other sets take a semi join with the conditions above, which builds no pairs.

The best score of a set (:meth:`TokenIndex.best_scores`) is searched with falling thresholds, each for
the sets that the higher ones left open. The size of the smallest set opposite tells how many tokens
must be shared at least, and so many frequent tokens, less one, need not be looked at. Thus few sets are
left for the low thresholds, where many pairs meet, and no list of pairs is written.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinrows.functions.joins import null_safe_join, sifted
from twinrows.functions.text import identifier, tokens
from twinrows.session import stored

IDENT = "identifier"
TOKENS = "tokens"
SIZE = "n"
SET_ID = "sid"
SIDE_NO = "side_no"
RANKED = "ranked"
SIGNATURE = ("bits0", "bits1")

# Candidate pairs one task may produce for a single token before the token's
# rows are tiled over several tasks.
PAIRS_PER_TASK = 2_000_000
# Tokens of a set for each of which it is compared with one set of the other side
# before its partners are searched for.
FIRST_LOOKS = 3
# A token's number: the low bits tell tokens apart, those above grow with the pairs of sets
# that meet at the token, PAIR_STEPS for each doubling. They are zero where no two sets meet.
ID_BITS = 50
PAIR_STEPS = 4


def as_fraction(threshold) -> Fraction:
    t = Fraction(str(threshold)) if isinstance(threshold, float) else Fraction(threshold)
    if not (0 <= t <= 1):
        raise ValueError("threshold must lie in [0, 1]")
    return t


def identifiers(rows: DataFrame, columns=None, within=()) -> DataFrame:
    """Distinct identifiers of ``rows``: (within..., identifier). Sets of different groups ``within`` are never compared."""
    return rows.select(*[F.col(_q(w)) for w in within], identifier(rows, columns).alias(IDENT)).distinct()


def token_sets(rows: DataFrame, columns=None, within=()) -> DataFrame:
    """Distinct identifiers of ``rows`` with their token sets: (within..., identifier, tokens, n)."""
    return identifiers(rows, columns, within).withColumn(TOKENS, tokens(F.col(IDENT))).withColumn(SIZE, F.size(TOKENS))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def prefix_length(n: Column, t: Fraction) -> Column:
    """``n - ceil(t * n) + 1`` in integer arithmetic; all tokens when ``t`` is 0."""
    if t == 0:
        return n
    p, q = t.numerator, t.denominator
    return n - F.floor((n * p + (q - 1)) / q).cast("int") + 1


def least_shared(n: Column, other: Column, t: Fraction) -> Column:
    """How many tokens a set of ``n`` must share to score ``t`` with any set of ``other`` tokens or more; at least one."""
    p, q = t.numerator, t.denominator
    smallest = F.greatest(other, F.ceil(n * p / q))
    return F.greatest(F.lit(1), F.ceil((n + smallest) * p / (p + q))).cast("int")


def reaches(shared: Column, union: Column, t: Fraction) -> Column:
    """``shared / union >= t`` exactly; with ``t == 0`` at least one shared token."""
    if t == 0:
        return shared >= 1
    return shared * t.denominator >= union * t.numerator


def tile_counts(pairs: Column) -> tuple[Column, Column]:
    """Into how many buckets (a, b) to split each side of a key that joins to ``pairs`` pairs."""
    tiles = F.greatest(F.lit(1), F.ceil(pairs / F.lit(PAIRS_PER_TASK)))
    a = F.ceil(F.sqrt(tiles)).cast("int")
    return a, F.ceil(tiles / a).cast("int")


def score(shared: Column, union: Column) -> Column:
    return F.coalesce(F.try_divide(shared.cast("double"), union.cast("double")), F.lit(0.0))


def _may_share(shared: Column, t: Fraction) -> Column:
    """Whether the sets of a pair that share no more than this can reach the threshold."""
    return shared * (t.numerator + t.denominator) >= (F.col("n_l") + F.col("n_r")) * t.numerator


def _missing(end: str, other: str) -> Column:
    """The least number of tokens of one set that the other lacks, by their signatures."""
    bits = [F.bit_count(F.col(f"{c}{end}").bitwiseAND(F.bitwise_not(F.col(f"{c}{other}")))) for c in SIGNATURE]
    return bits[0] + bits[1]


def token_number(pairs: Column) -> Column:
    """A new number for each row's token, at which so many pairs of sets meet."""
    level = F.floor(F.log2(pairs.cast("double") + 1) * PAIR_STEPS)
    return F.shiftleft(level, ID_BITS) + F.monotonically_increasing_id()


def is_met(number: Column) -> Column:
    """Whether any two sets meet at the token."""
    return number >= F.lit(1 << ID_BITS)


def most_pairs(number: Column) -> Column:
    """How many pairs of sets meet at the token, or a few more."""
    return F.pow(F.lit(2.0), (F.shiftright(number, ID_BITS) + 1) / PAIR_STEPS)


def numbered(exploded: DataFrame, two_sided: bool = True) -> DataFrame:
    """Add to rows with a ``token`` its number, ``no``. Sets of one side meet each other only if there is no other side."""
    c0, c1 = F.count_if(F.col(SIDE_NO) == 0), F.count_if(F.col(SIDE_NO) == 1)
    counts = exploded.groupBy("token").agg((c0 * c1 if two_sided else c0 * (c0 - 1) / 2).alias("pairs"))
    return exploded.join(stored(counts.select("token", token_number(F.col("pairs")).alias("no")), "token-counts"), "token")


def ranked_sets(exploded: DataFrame, groups=()) -> DataFrame:
    """Per set the numbers of its tokens, rarest first, how many they are, and its signature.

    ``exploded`` has a row per set and token, with the token's number ``no``.
    """
    ranked = exploded.groupBy(SIDE_NO, SET_ID, *groups).agg(F.sort_array(F.collect_list("no")).alias(RANKED))
    return ranked.select(SIDE_NO, SET_ID, *groups, F.size(RANKED).alias(SIZE), RANKED, *signature(RANKED))


def signature(numbers: str) -> list[Column]:
    """The signature of a column with lists of token numbers."""
    return [F.expr(f"aggregate({numbers}, 0L, (b, no) -> b | if(no & 64 = {64 * k}, shiftleft(1L, int(no & 63)), 0L))").alias(name) for k, name in enumerate(SIGNATURE)]


@dataclass
class TokenIndex:
    """Token sets of one or two sides, ranked once and reused by every join.

    ``sets`` holds (side_no, sid, within..., identifier), and tokens if they were given. ``ranked`` holds per
    set the numbers of its tokens, rarest first, and its signature. ``first_pairs`` holds per threshold
    the pairs that the search for partners found at first look.
    """

    sets: DataFrame
    ranked: DataFrame
    two_sided: bool
    within: tuple[str, ...] = ()
    first_pairs: dict[Fraction, DataFrame] = field(default_factory=dict)

    @staticmethod
    def build(left_sets: DataFrame, right_sets: DataFrame | None = None, within=()) -> "TokenIndex":
        """Index sets with ``tokens``, or identifiers alone, whose pieces are then their tokens."""
        groups = [F.col(_q(w)) for w in within]
        given = [c for c in (IDENT, TOKENS) if c in left_sets.columns]
        sides = left_sets.select(F.lit(0).alias(SIDE_NO), *groups, *given)
        if right_sets is not None:
            sides = sides.unionByName(right_sets.select(F.lit(1).alias(SIDE_NO), *groups, *given))
        sets = stored(sides.withColumn(SET_ID, F.monotonically_increasing_id()), "token-sets")
        pieces = F.col(TOKENS) if TOKENS in given else tokens(F.col(IDENT))
        exploded = sets.select(SIDE_NO, SET_ID, *groups, F.explode(pieces).alias("token"))
        return TokenIndex(sets, stored(ranked_sets(numbered(exploded, right_sets is not None), groups), "token-index"), right_sets is not None, tuple(within))

    def _ranked_rows(self, side_no: int, sids: DataFrame | None) -> DataFrame:
        """The ranked sets of a side, of which ``sids`` names some or holds the rows themselves."""
        if sids is not None and RANKED in sids.columns:
            return sids
        rows = self.ranked.where(F.col(SIDE_NO) == side_no)
        return rows if sids is None else rows.join(sids, SET_ID, "left_semi")

    def _prefixes(self, side_no: int, end: str, t: Fraction, sids: DataFrame | None, lists: bool) -> DataFrame:
        """One row per set of a side and token of its prefix that the other side has; all names but the token's end in ``end``.

        With ``lists``, each has the set's tokens from that one on. At the first token that two sets share, these hold all they share.
        """
        rows = self._ranked_rows(side_no, sids)
        groups = [F.col(_q(w)).alias(f"__twr_w{i}{end}") for i, w in enumerate(self.within)]
        kept = [F.col(c).alias(f"{c}{end}") for c in (SET_ID, SIZE, *SIGNATURE)]
        prefix = F.posexplode(F.slice(RANKED, F.lit(1), prefix_length(F.col(SIZE), t))).alias("at", "token")
        if lists:
            kept.append(F.col(RANKED).alias("all"))
        found = rows.select(*groups, *kept, prefix).where(is_met(F.col("token"))).withColumn(f"after{end}", F.col(f"{SIZE}{end}") - F.col("at") - 1)
        if lists:
            found = found.withColumn(f"{TOKENS}{end}", F.slice("all", F.col("at") + 1, F.col(f"{SIZE}{end}"))).drop("all")
        return found.drop("at")

    def _meeting(self, t: Fraction, left_sids: DataFrame | None, right_sids: DataFrame | None, lists: bool) -> tuple[DataFrame, DataFrame, Column]:
        """The prefixes of both sides, tiled, and the condition under which two rows may be similar."""
        left = self._prefixes(0, "_l", t, left_sids, lists)
        right = self._prefixes(1 if self.two_sided else 0, "_r", t, right_sids, lists)
        a, b = tile_counts(most_pairs(F.col("token")))
        split_l, split_r = F.pmod(F.col("sid_l"), a).cast("int"), F.pmod(F.col("sid_r"), b).cast("int")
        left = left.select("*", split_l.alias("ti"), F.explode(F.sequence(F.lit(0), b - 1)).alias("tj"))
        right = right.select("*", F.explode(F.sequence(F.lit(0), a - 1)).alias("ti"), split_r.alias("tj"))
        cond = (left.token == right.token) & (left.ti == right.ti) & (left.tj == right.tj)
        for i in range(len(self.within)):
            cond = cond & left[f"__twr_w{i}_l"].eqNullSafe(right[f"__twr_w{i}_r"])
        if not self.two_sided:
            cond = cond & (F.col("sid_l") < F.col("sid_r"))
        if t > 0:
            n_l, n_r = F.col("n_l"), F.col("n_r")
            cond = cond & (F.least(n_l, n_r) * t.denominator >= F.greatest(n_l, n_r) * t.numerator)
            # Holds for a similar pair at the first token it shares: no more than these can follow.
            cond = cond & _may_share(F.least("after_l", "after_r") + 1, t)
            cond = cond & _may_share(F.least(n_l - _missing("_l", "_r"), n_r - _missing("_r", "_l")), t)
        return left, right, cond

    def candidate_pairs(self, t: Fraction, left_sids: DataFrame | None = None, right_sids: DataFrame | None = None) -> DataFrame:
        """Distinct (sid_l, sid_r) pairs that share a prefix token and may reach the threshold."""
        left, right, cond = self._meeting(t, left_sids, right_sids, lists=False)
        return left.join(right, cond).select("sid_l", "sid_r").distinct()

    def _looks(self, side_no: int, t: Fraction, mine: DataFrame | None, other: DataFrame | None) -> DataFrame:
        """Pairs (sid_l, sid_r) of every set of a side with one set of the other for each of its rarest tokens found there."""
        sids, ends = (mine, other), ("_l", "_r") if side_no == 0 else ("_r", "_l")
        groups = [f"__twr_w{i}" for i in range(len(self.within))]
        sides = []
        for no, rows_of in zip((side_no, 1 - side_no), sids):
            rows = self._ranked_rows(no, rows_of)
            met = F.filter(F.slice(RANKED, F.lit(1), prefix_length(F.col(SIZE), t)), is_met)
            named = [F.col(_q(w)).alias(g) for w, g in zip(self.within, groups)]
            sides.append(rows.select(*named, SET_ID, F.explode(F.slice(met, 1, FIRST_LOOKS) if no == side_no else met).alias("token")))
        one = sides[1].groupBy(*groups, "token").agg(F.min(SET_ID).alias(f"{SET_ID}{ends[1]}"))
        looks = sides[0].withColumnRenamed(SET_ID, f"{SET_ID}{ends[0]}")
        one = stored(one, "first-looks")
        looks = null_safe_join(looks, one, [*groups, "token"]) if groups else looks.join(one, "token")
        return looks.select("sid_l", "sid_r").distinct()

    def partnered(self, side_no: int, t: Fraction, left_sids: DataFrame | None = None, right_sids: DataFrame | None = None) -> DataFrame:
        """(sid): the sets of one of two sides that score at least ``t`` with any set of the other."""
        mine, other, sid = (left_sids, right_sids, "sid_l") if side_no == 0 else (right_sids, left_sids, "sid_r")
        asked, known = self._ranked_rows(side_no, mine), []
        whole = mine is None and other is None
        if whole and t in self.first_pairs:
            known = [self.first_pairs[t].select(F.col(sid).alias(SET_ID)).distinct()]
            asked = stored(asked.join(known[0], SET_ID, "left_anti"), "sets-to-search")
        pairs = stored(self._verified(self._looks(side_no, t, asked, other), t).select("sid_l", "sid_r"), "first-pairs")
        if whole:
            self.first_pairs.setdefault(t, pairs)
        known.append(pairs.select(F.col(sid).alias(SET_ID)).distinct())
        rest = stored(asked.join(known[-1], SET_ID, "left_anti"), "sets-to-search")
        left, right, cond = self._meeting(t, *((rest, other) if side_no == 0 else (other, rest)), lists=True)
        shared = F.size(F.array_intersect("tokens_l", "tokens_r"))
        cond = cond & reaches(shared, F.col("n_l") + F.col("n_r") - shared, t)
        rows, others = (left, right) if side_no == 0 else (right, left)
        # Most sets opposite have none of these tokens, or few.
        few = sifted(others, rows.select("token"), F.xxhash64("token"))
        if other is not None:
            # Nor do the sets named opposite have most of the tokens that two sets meet at.
            rows = sifted(rows, others.select("token"), F.xxhash64("token"))
        found = rows.join(few, cond, "left_semi").select(F.col(sid).alias(SET_ID)).distinct()
        return reduce(DataFrame.unionByName, known, found)

    def verified_pairs(self, t: Fraction, left_sids: DataFrame | None = None, right_sids: DataFrame | None = None) -> DataFrame:
        """Pairs scoring at least ``t``: (sid_l, sid_r, shared, union, score)."""
        return self._verified(self.candidate_pairs(t, left_sids, right_sids), t)

    def _verified(self, cand: DataFrame, t: Fraction) -> DataFrame:
        """The pairs among ``cand`` that score at least ``t``, with their scores."""
        for end, side_no in (("_l", 0), ("_r", 1 if self.two_sided else 0)):
            lists = self.ranked.where(F.col(SIDE_NO) == side_no).select(SET_ID, F.col(RANKED).alias(TOKENS), SIZE)
            cand = cand.join(lists.select(*[F.col(c).alias(f"{c}{end}") for c in lists.columns]), f"{SET_ID}{end}")
        shared = F.size(F.array_intersect("tokens_l", "tokens_r"))
        joined = cand.withColumn("shared", shared).withColumn("union", F.col("n_l") + F.col("n_r") - F.col("shared"))
        return joined.where(reaches(F.col("shared"), F.col("union"), t)).select(
            "sid_l", "sid_r", "shared", "union", score(F.col("shared"), F.col("union")).alias("score")
        )

    def named(self, pairs: DataFrame, left_name: str, right_name: str) -> DataFrame:
        """Replace set ids by identifiers."""
        ids = self.sets.select(SET_ID, IDENT)
        return (
            pairs.join(ids.select(F.col(SET_ID).alias("sid_l"), F.col(IDENT).alias(left_name)), "sid_l")
            .join(ids.select(F.col(SET_ID).alias("sid_r"), F.col(IDENT).alias(right_name)), "sid_r")
        )

    def side_sids(self, side_no: int) -> DataFrame:
        return self.sets.where(F.col(SIDE_NO) == side_no).select(SET_ID)

    @cached_property
    def least_sizes(self) -> dict[int, int]:
        """The size of the smallest set of each side."""
        return {r[SIDE_NO]: r[SIZE] for r in self.ranked.groupBy(SIDE_NO).agg(F.min(SIZE).alias(SIZE)).collect()}

    def _shareable(self, side_no: int) -> DataFrame:
        """The sets of a side with only those of their tokens that the other side has, rarest first, and a signature of these."""
        groups = [F.col(_q(w)).alias(f"__twr_w{i}") for i, w in enumerate(self.within)]
        rows = self.ranked.where(F.col(SIDE_NO) == side_no).select(*groups, SET_ID, SIZE, F.filter(RANKED, is_met).alias(TOKENS))
        return rows.select("*", *signature(TOKENS))

    def _scored(self, side_no: int, t: Fraction, mine: DataFrame, others: DataFrame) -> DataFrame:
        """(sid_l, sid_r, score) of all pairs of ``mine``, shareable tokens of a side, and ``others`` that score at least ``t``, and of some that do not.

        Pairs are scored where they meet, and can come more than once: the highest score of a pair is right.
        """
        ends = []
        for end, rows, least in (("_l", mine, self.least_sizes.get(1 - side_no, 0)), ("_r", others, self.least_sizes.get(side_no, 0))):
            kept = F.size(TOKENS)
            prefix = F.slice(TOKENS, F.lit(1), F.greatest(F.lit(0), kept - least_shared(F.col(SIZE), F.lit(least), t) + 1))
            rows = rows.select("*", kept.alias("kept"), F.posexplode(prefix).alias("at", "token"))
            rows = rows.withColumn(TOKENS, F.slice(TOKENS, F.col("at") + 1, F.col("kept"))).drop("at")
            ends.append(rows.withColumnsRenamed({c: f"{c}{end}" for c in rows.columns if c != "token"}))
        left, right = ends
        # Where few sets are left to search for, most tokens of the others are of no use.
        right = sifted(right, left.select("token"), F.xxhash64("token"))
        c0, c1 = F.col("c0"), F.col("c1")
        counts = left.groupBy("token").agg(F.count("*").alias("c0")).join(right.groupBy("token").agg(F.count("*").alias("c1")), "token")
        # Few tokens are so frequent. The side with fewer rows of a token is copied more often.
        tiles = F.ceil(c0 * c1 / PAIRS_PER_TASK)
        a = F.least(tiles, F.ceil(F.sqrt(tiles * c0 / c1))).cast("int")
        tiled = F.broadcast(stored(counts.where(tiles > 1).select("token", a.alias("a"), F.ceil(tiles / a).cast("int").alias("b")), "token-tiles"))
        a, b = F.coalesce("a", F.lit(1)), F.coalesce("b", F.lit(1))
        left = left.join(tiled, "token", "left").select("*", F.pmod("sid_l", a).cast("int").alias("ti"), F.explode(F.sequence(F.lit(0), b - 1)).alias("tj")).drop("a", "b")
        right = right.join(tiled, "token", "left").select("*", F.explode(F.sequence(F.lit(0), a - 1)).alias("ti"), F.pmod("sid_r", b).cast("int").alias("tj")).drop("a", "b")
        cond = (left.token == right.token) & (left.ti == right.ti) & (left.tj == right.tj)
        for i in range(len(self.within)):
            cond = cond & left[f"__twr_w{i}_l"].eqNullSafe(right[f"__twr_w{i}_r"])
        if t > 0:
            cond = cond & _may_share(F.least(F.size("tokens_l"), F.size("tokens_r")), t)
            cond = cond & _may_share(F.least(F.col("kept_l") - _missing("_l", "_r"), F.col("kept_r") - _missing("_r", "_l")), t)
        shared = F.size(F.array_intersect("tokens_l", "tokens_r"))
        pairs = left.join(right, cond).select("sid_l", "sid_r", (F.col("n_l") + F.col("n_r")).alias("both"), shared.alias("shared"))
        return pairs.select("sid_l", "sid_r", score(F.col("shared"), F.col("both") - F.col("shared")).alias("score"))

    def best_scores(self, side_no: int | None, stages) -> DataFrame:
        """Best score of every set of a side, or of both sides if None, against the other side: (side_no, sid, best_score).

        ``stages`` is a descending list of thresholds. The first one compares all sets, each other one
        only those still unresolved with the other side. A set is resolved at the first stage where it has a
        partner reaching that stage's threshold, and then its best partner is among
        those compared. Only the best score of each set leaves a task. Sets unresolved after the last stage keep NULL:
        they score below the last threshold, or share no token with the other side if that is 0.
        """
        sides = (0, 1) if side_no is None else (side_no,)
        sets = [stored(self._shareable(no), "shareable-tokens") for no in (0, 1)]
        left, found = {no: sets[no] for no in sides}, []
        for n, t in enumerate(map(as_fraction, stages)):
            if n == 0:
                ends = F.explode(F.array("sid_l", "sid_r")).alias(SET_ID)
                scored = self._scored(0, t, *sets).select(ends, "score")
            else:
                scored = reduce(DataFrame.unionByName, [self._scored(no, t, left[no], sets[1 - no]).select(F.col("sid_l").alias(SET_ID), "score") for no in sides])
            best = scored.groupBy(SET_ID).agg(F.max("score").alias("best_score"))
            # Division rounds equal fractions alike and keeps the order of others.
            found.append(stored(best.where(F.col("best_score") >= F.lit(t.numerator / t.denominator)), "best-scores"))
            left = {no: stored(rows.join(found[-1], SET_ID, "left_anti"), "sets-to-search") for no, rows in left.items()}
        return self.sets.where(F.col(SIDE_NO).isin(*sides)).select(SIDE_NO, SET_ID).join(reduce(DataFrame.unionByName, found), SET_ID, "left")


def similar_pairs(left_sets: DataFrame, right_sets: DataFrame, threshold=Fraction(1, 2)) -> DataFrame:
    """All pairs of a left and a right identifier scoring at least ``threshold``.

    Returns (left_identifier, right_identifier, shared, union, score).
    """
    t = as_fraction(threshold)
    index = TokenIndex.build(left_sets, right_sets)
    return index.named(index.verified_pairs(t), "left_identifier", "right_identifier")


def self_similar_pairs(sets: DataFrame, threshold=Fraction(1, 2)) -> DataFrame:
    """Pairs of distinct identifiers of one table scoring at least ``threshold``.

    Returns (identifier_a, identifier_b, shared, union, score) with a < b by code point.
    """
    t = as_fraction(threshold)
    index = TokenIndex.build(sets)
    named = index.named(index.verified_pairs(t), "x", "y")
    return named.select(
        F.least("x", "y").alias("identifier_a"),
        F.greatest("x", "y").alias("identifier_b"),
        "shared",
        "union",
        "score",
    )
