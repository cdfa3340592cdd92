"""Exact row matching without a key.

Rows are equal under one of two rules:

* ``"text"``: their row texts are equal (non-NULL values joined by ``,``). This is
  the classic rule of keyless comparison jobs; a NULL in another position or a
  comma inside a value can make different rows equal. Row texts are compared
  through a 192-bit digest (MD5 and xxHash64 of the UTF-8 text), so shuffles
  and joins move 40 bytes per row instead of the whole text; two different texts
  would have to collide in both hashes at once to be taken as equal.
* ``"typed"``: every column is equal, NULL equal to NULL, lists element by element.

The plan is the same for both. Both sides are grouped once by the row key, which
yields per key the number of copies on each side (partial aggregation runs before
the shuffle, so a key that holds a large share of all rows is combined map-side).
Each question then selects the keys it is about (unmatched, matched, repeated), which
are written and joined back to the rows. When they are few, Spark sends them to all tasks and
no row is shuffled. When they are many, it can drop most other rows by a Bloom filter
before the shuffle, and it splits the rows of a key with very many copies over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinrows.functions.joins import null_safe_join, sifted
from twinrows.functions.text import row_text
from twinrows.session import stored

SOURCE = "source"
TARGET = "target"

SIDE = "side"
N_SOURCE = "n_source"
N_TARGET = "n_target"
ROW_TEXT = "row_text"

_KEY = "__twr_key"
#: Part of every row key: a 64-bit hash of the row, never NULL.
_HASH = _KEY + "_hash"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class RowIdentity:
    """Which columns define a row and how two rows are compared."""

    columns: tuple[str, ...]
    equality: str = "text"
    within: tuple[str, ...] = ()

    def __post_init__(self):
        if self.equality not in ("text", "typed"):
            raise ValueError(f"equality must be 'text' or 'typed', not {self.equality!r}")
        if any(c.startswith("__twr_") for c in self.columns):
            raise ValueError("column names starting with '__twr_' are reserved")

    @staticmethod
    def of(df: DataFrame, equality: str = "text", within: Sequence[str] = ()) -> "RowIdentity":
        return RowIdentity(tuple(df.columns), equality, tuple(within))

    def key_names(self) -> list[str]:
        return [f"{_KEY}w{i}" for i in range(len(self.within))] + [_KEY, _HASH]

    def key_columns(self, df: DataFrame) -> list[Column]:
        groups = [F.col(_q(c)).alias(f"{_KEY}w{i}") for i, c in enumerate(self.within)]
        if self.equality == "text":
            digest, hashed = text_digest(row_text(df, self.columns))
            # Half as long as bytes. The empty value never occurs, but tells Spark that the key is never NULL.
            return [*groups, F.coalesce(F.unhex(digest), F.lit(b"")).alias(_KEY), hashed]
        typed = [F.col(_q(c)) for c in self.columns]
        # One struct, which is never NULL and equal if all its fields are, also NULL ones.
        return [*groups, F.struct(*[c.alias(f"c{i}") for i, c in enumerate(typed)]).alias(_KEY), F.xxhash64(*typed).alias(_HASH)]

    def with_key(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(_q(c)) for c in self.columns], *self.key_columns(df))

    def drop_key(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(_q(c)) for c in self.columns])


def text_digest(text: Column) -> list[Column]:
    """Two key columns standing for a row text: its MD5 (hex) and its xxHash64.

    Both are non-nullable, so joins on them add no NULL filter that would
    evaluate the row text a second time.
    """
    return [F.md5(text).alias(_KEY), F.xxhash64(text).alias(_HASH)]


def tag_sides(identity: RowIdentity, source: DataFrame, target: DataFrame) -> DataFrame:
    """Both sides with their row key and a ``side`` column, as one DataFrame."""
    return identity.with_key(source).withColumn(SIDE, F.lit(SOURCE)).unionByName(
        identity.with_key(target).withColumn(SIDE, F.lit(TARGET))
    )


def key_counts(identity: RowIdentity, tagged: DataFrame) -> DataFrame:
    """Per distinct row key: copies in the source and in the target."""
    keys = identity.key_names()
    return tagged.select(*keys, SIDE).groupBy(*keys).agg(
        F.count_if(F.col(SIDE) == SOURCE).alias(N_SOURCE),
        F.count_if(F.col(SIDE) == TARGET).alias(N_TARGET),
    )


class ExactComparison:
    """The exact-match results of one source/target pair, sharing one count per row key."""

    def __init__(self, source: DataFrame, target: DataFrame, equality: str = "text", within: Sequence[str] = ()):
        self.identity = RowIdentity.of(source, equality, within)
        self.sides = {SOURCE: source, TARGET: target}
        self.counts = key_counts(self.identity, tag_sides(self.identity, source, target))
        self.settled = False
        self.notable: DataFrame | None = None

    def settle(self) -> None:
        """Write the counts and all unmatched or repeated rows once, for callers that want every result."""
        self.counts = stored(self.counts, "row-counts")
        self.settled = True
        # Keys that the other side alone has would only let more rows through to the shuffle.
        parts = [
            self._with_counts(side, self.counts.where(((F.col(other) == 0) | (F.col(n) > 1)) & (F.col(n) > 0)), sift=True).withColumn(SIDE, F.lit(side))
            for side, n, other in ((SOURCE, N_SOURCE, N_TARGET), (TARGET, N_TARGET, N_SOURCE))
        ]
        self.notable = stored(parts[0].unionByName(parts[1]), "notable-rows")

    def counted_rows(self, side: str, wanted: Column | None = None) -> DataFrame:
        """Rows of ``side``, every copy, with their copy counts, where the counts satisfy ``wanted``."""
        wanted = F.lit(True) if wanted is None else wanted
        if self.settled:
            return self._with_counts(side, self.counts.where(wanted))
        # The condition holds for all written keys; Spark builds Bloom filters only from filtered tables.
        return self._with_counts(side, stored(self.counts.where(wanted), "wanted-rows").where(wanted))

    def _with_counts(self, side: str, counts: DataFrame, sift: bool = False) -> DataFrame:
        """Rows of ``side``, every copy, whose key is in ``counts``, a table read from files.

        With ``sift``, most other rows are dropped before any are shuffled, which pays where few are wanted.
        """
        keys = self.identity.key_names()
        found = counts.select(*keys, F.struct(N_SOURCE, N_TARGET).alias("__twr_found"))
        rows = self.identity.with_key(self.sides[side])
        if sift:
            rows = maybe_among(rows, counts)
        # Only groups can be NULL.
        rows = null_safe_join(rows, found, keys) if self.identity.within else rows.join(found, keys)
        return rows.select(*[F.col(_q(c)) for c in self.identity.columns], f"__twr_found.{N_SOURCE}", f"__twr_found.{N_TARGET}")

    def _rows(self, side: str, wanted: Column) -> DataFrame:
        if self.notable is not None:
            rows = self.notable.where((F.col(SIDE) == side) & wanted)
        else:
            rows = self.counted_rows(side, wanted)
        return rows.select(*[F.col(_q(c)) for c in self.identity.columns])

    def source_unmatched(self) -> DataFrame:
        """Source rows, every copy, with no equal target row."""
        return self._rows(SOURCE, F.col(N_TARGET) == 0)

    def target_unmatched(self) -> DataFrame:
        """Target rows, every copy, with no equal source row."""
        return self._rows(TARGET, F.col(N_SOURCE) == 0)

    def matched_rows(self) -> DataFrame:
        """Source rows, every copy, with an equal target row; target copies do not multiply."""
        return self.identity.drop_key(self.counted_rows(SOURCE, (F.col(N_SOURCE) > 0) & (F.col(N_TARGET) > 0)))

    def matched_sample(self, n: int = 1000) -> DataFrame:
        """At most ``n`` matched source rows (per group of ``within``).

        ``n`` matched row keys are picked by their hash, which takes no sorting of
        rows, and only rows with these keys are read back.
        """
        identity = self.identity
        matched = self.counts.where((F.col(N_SOURCE) > 0) & (F.col(N_TARGET) > 0))
        if not identity.within:
            return identity.drop_key(self._with_counts(SOURCE, stored(matched.orderBy(_HASH).limit(n), "sampled-rows"))).limit(n)
        groups = list(identity.within)
        group_keys = identity.key_names()[: len(groups)]
        found = self._with_counts(SOURCE, stored(top_per_group(matched, group_keys, [F.col(_HASH)], n), "sampled-rows"))
        by_hash = [F.xxhash64(*[F.col(_q(c)) for c in identity.columns])]
        return top_per_group(identity.drop_key(found), groups, by_hash, n)

    def duplicates_in_source(self) -> DataFrame:
        """Every copy of each source row that occurs at least twice in the source."""
        return self._rows(SOURCE, F.col(N_SOURCE) > 1)

    def duplicates_in_target(self) -> DataFrame:
        """Every copy of each target row that occurs at least twice in the target."""
        return self._rows(TARGET, F.col(N_TARGET) > 1)

    def unmatched(self) -> DataFrame:
        """Unmatched rows of both sides with ``side`` and the row columns. Both sides share one count."""
        if self.notable is not None:
            parts = {SOURCE: self.source_unmatched(), TARGET: self.target_unmatched()}
        else:
            counts = stored(self.counts.where((F.col(N_SOURCE) == 0) | (F.col(N_TARGET) == 0)), "wanted-rows")
            parts = {
                side: self.identity.drop_key(self._with_counts(side, counts.where(F.col(missing) == 0), sift=True))
                for side, missing in ((SOURCE, N_TARGET), (TARGET, N_SOURCE))
            }
        tagged = [rows.select(F.lit(side).alias(SIDE), "*") for side, rows in parts.items()]
        return tagged[0].unionByName(tagged[1])


def maybe_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows with a wanted key and few others."""
    return sifted(rows, wanted, F.col(_HASH))


def top_per_group(df: DataFrame, groups: list[str], order: list[Column], n: int, salts: int = 64) -> DataFrame:
    """The first ``n`` rows of every group by ``order``, in two skew-safe steps."""
    gcols = [F.col(_q(g)) for g in groups]
    salt = F.pmod(F.xxhash64(*[F.col(_q(c)) for c in df.columns]), F.lit(salts))
    second = Window.partitionBy(*gcols).orderBy(*order)
    kept = df.withColumn("__twr_salt", salt).withColumn("__twr_r", F.row_number().over(
        Window.partitionBy(*gcols, F.col("__twr_salt")).orderBy(*order))).where(F.col("__twr_r") <= n)
    ranked = kept.withColumn("__twr_r", F.row_number().over(second)).where(F.col("__twr_r") <= n)
    return ranked.drop("__twr_salt", "__twr_r")


def _texts(source: DataFrame, target: DataFrame) -> DataFrame:
    return source.select(row_text(source).alias(ROW_TEXT), F.lit(SOURCE).alias(SIDE)).unionByName(
        target.select(row_text(target, source.columns).alias(ROW_TEXT), F.lit(TARGET).alias(SIDE))
    )


def _counted(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return texts.groupBy(*keys).agg(
        F.count_if(F.col(SIDE) == SOURCE).alias(N_SOURCE),
        F.count_if(F.col(SIDE) == TARGET).alias(N_TARGET),
    )


def _texts_where(source: DataFrame, target: DataFrame, wanted: Column) -> DataFrame:
    """The row texts whose counts satisfy ``wanted``: digests are counted first, so no other text is shuffled."""
    texts = _texts(source, target).select("*", *text_digest(F.col(ROW_TEXT)))
    found = stored(_counted(texts, [_KEY, _HASH]).where(wanted), "wanted-texts").where(wanted)
    return texts.join(found, [_KEY, _HASH], "left_semi").select(ROW_TEXT, SIDE)


def distinct_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per distinct row text of either side: (row_text, n_source, n_target)."""
    return _counted(_texts(source, target), [ROW_TEXT])


def duplicate_groups(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per side and row text held by at least two rows of that side: (side, row_text, n)."""
    repeated = _texts_where(source, target, (F.col(N_SOURCE) > 1) | (F.col(N_TARGET) > 1))
    return repeated.groupBy(SIDE, ROW_TEXT).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)


def multiplicity_diff(source: DataFrame, target: DataFrame) -> DataFrame:
    """Row texts on both sides with a different number of copies on each."""
    uneven = (F.col(N_SOURCE) > 0) & (F.col(N_TARGET) > 0) & (F.col(N_SOURCE) != F.col(N_TARGET))
    return _counted(_texts_where(source, target, uneven), [ROW_TEXT])


def text_equality_collisions(source: DataFrame, target: DataFrame) -> DataFrame:
    """Row texts shared by rows that differ column by column: (row_text, n_variants).

    Distinct typed rows are found first (copies collapse map-side), then counted
    per text.
    """
    columns: Sequence[str] = source.columns
    both = source.unionByName(target)
    typed = both.select(row_text(both, columns).alias(ROW_TEXT), *[F.col(_q(c)) for c in columns]).distinct()
    return (
        typed.groupBy(ROW_TEXT)
        .agg(F.count(F.lit(1)).alias("n_variants"))
        .where(F.col("n_variants") >= 2)
    )
