"""Whitening of embeddings: uncorrelated components of unit variance, largest first.

Spark adds up means and covariances, task by task, and every vector is centred before
products are formed. What reaches the driver depends on the vectors' length, not on
their number. There the leading eigenvalues of the covariance are told apart by slicing its
spectrum: factorising the covariance less a multiple of the identity as LDLᵀ gives
as many positive pivots as there are eigenvalues above that multiple. Halving an
interval until it holds one eigenvalue isolates it, Rayleigh quotient iteration then
finds it with its eigenvector, and two more counts confirm its number.

Vectors that are null, or hold a null, infinite or undefined entry, are left out, and so are
those of another length than most (of equally frequent lengths the greater counts).
Repeated vectors count each time. Directions in which the vectors do not vary have no
component, so a table of equal vectors gives no rows, and neither does an empty one.
Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An eigenvalue below this share of the largest is rounding error.
LEAST_SHARE = 1e-12


def rounded(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """The entries as whole numbers of 1/64, moved by an offset."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(offset).cast("long"))


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is whole, finite and of the usual length."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    whole = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad)
    lengths = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(vector) == (lengths["length"] if lengths else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def added_up(rows: DataFrame, figures: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``figures`` over batches of the only column, a vector, of all rows."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = figures(matrix(batch.column(0))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total)], ["at", "sum"])

    sums = rows.mapInArrow(task, f"at long, sum {kind}").groupBy("at").agg(F.sum("sum").alias("sum")).toPandas()
    return sums.sort_values("at")["sum"].to_numpy()


def covariance(rows: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """The covariance of the vectors in the only column, centred first, with divisor ``n``."""
    products = added_up(rows, lambda x: (x - mean).T @ (x - mean), "double")
    return products.reshape(len(mean), -1) / n


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonal and the entries beside it of a symmetric matrix in a basis where all others are zero."""
    rest = matrix.copy()
    beside = []
    diagonal = []
    while len(rest) > 2:
        column = rest[1:, 0]
        length = float(np.copysign(np.linalg.norm(column), column[0]))
        diagonal.append(rest[0, 0])
        beside.append(-length)
        mirror = column + length * np.eye(len(column))[0]
        rest = rest[1:, 1:]
        if length:
            mirror = mirror / np.linalg.norm(mirror)
            turned = rest @ mirror
            turned = turned - (mirror @ turned) * mirror
            rest = rest - 2 * (np.outer(mirror, turned) + np.outer(turned, mirror))
    return np.array([*diagonal, *rest.diagonal()]), np.array([*beside, *rest.diagonal(1)])


class Spectrum:
    """Counts of a symmetric matrix's eigenvalues above given values.

    By Sylvester's law the pivots of an LDLᵀ factorisation of the matrix less a
    multiple of the identity have the signs of its eigenvalues. The matrix is made
    tridiagonal once, after which a count takes one step for each row.
    """

    def __init__(self, matrix: np.ndarray):
        diagonal, beside = tridiagonal(matrix)
        self.bound = float(np.abs(matrix).sum(axis=1).max())
        #: The rounding error of an eigenvalue.
        self.close = self.bound * len(matrix) * np.finfo(float).eps
        self.rows = list(zip(diagonal.tolist(), [0.0, *(beside**2).tolist()], strict=True))
        self.known = {2 * self.bound: 0}
        self.above(self.close)

    def above(self, value: float) -> int:
        if value not in self.known:
            pivot, count = 1.0, 0
            for entry, square in self.rows:
                pivot = entry - value - square / pivot
                if pivot == 0:
                    pivot = -self.close * np.finfo(float).eps
                count += pivot > 0
            self.known[value] = count
        return self.known[value]

    def around(self, number: int) -> tuple[float, float]:
        """The closest values known to lie below and above the eigenvalue of this number."""
        return max(v for v, n in self.known.items() if n >= number), min(v for v, n in self.known.items() if n < number)

    def isolated(self, number: int) -> tuple[float, float]:
        """An interval with this eigenvalue only, or one as narrow as rounding errors."""
        low, high = self.around(number)
        while high - low > self.close and (self.above(low) != number or self.above(high) != number - 1):
            self.above((low + high) / 2)
            low, high = self.around(number)
        return low, high


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that rounding cannot tell apart share an interval; their vectors are kept
    orthogonal to each other. Those that are zero but for rounding are left out.
    """
    spectrum = Spectrum(matrix)
    values: list[float] = []
    vectors = np.zeros((len(matrix), 0))
    random = np.random.default_rng(0)
    for number in range(1, min(most, spectrum.above(spectrum.close)) + 1):
        value, vector = _refined(matrix, spectrum, number, vectors, random.standard_normal(len(matrix)))
        if value <= LEAST_SHARE * max([value, *values]):
            break
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _refined(matrix: np.ndarray, spectrum: Spectrum, number: int, found: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenvalue of this number and its vector, by Rayleigh quotient iteration."""

    def solved(shift: float, v: np.ndarray) -> np.ndarray:
        try:
            v = np.linalg.solve(matrix - shift * np.eye(len(matrix)), v)
        except np.linalg.LinAlgError:  # the shift is the eigenvalue itself
            v = np.linalg.solve(matrix - (shift + spectrum.close) * np.eye(len(matrix)), v)
        v = v / np.linalg.norm(v)
        for _ in range(2):
            v = v - found @ (found.T @ v)
        return v / np.linalg.norm(v)

    low, high = spectrum.isolated(number)
    while True:
        # A start from the middle of the interval leads to the eigenvalue inside, unless another is nearer.
        vector = solved((low + high) / 2, solved((low + high) / 2, start))
        value = float(vector @ matrix @ vector)
        for _ in range(12):
            if np.linalg.norm(matrix @ vector - value * vector) <= spectrum.close:
                break
            vector = solved(value, vector)
            value = float(vector @ matrix @ vector)
        margin = 4 * spectrum.close
        if high - low <= spectrum.close or spectrum.above(value - margin) >= number > spectrum.above(value + margin):
            return value, vector
        spectrum.above((low + high) / 2)
        low, high = spectrum.around(number)


def whiten(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", most: int = 32) -> DataFrame:
    """Each usable vector, rounded, as its leading components: one row for each.

    Returns (id, component, n, deviation, whitened, explained, identity_error): ``n``
    vectors were fitted; ``deviation`` is the sum of squares of ``n`` times a vector less the sum of
    all, null if a long cannot hold it; ``explained`` is the component's share of the
    variance; ``identity_error`` is the largest entry by which the covariance of all
    whitened vectors departs from the identity.
    """
    kind = vectors.schema[id].dataType.simpleString()
    rows = usable(vectors.select(F.col(id).alias("id"), F.col(vector).alias("x")), "x").select("id", rounded(F.col("x")).alias("x"))
    totals = added_up(rows.select("x"), lambda x: np.append(len(x), x.sum(axis=0)), "long")
    n, sums = (int(totals[0]), totals[1:].astype(np.int64)) if len(totals) else (0, np.zeros(1, np.int64))
    mean = sums / max(1, n)
    fitted = covariance(rows.select("x"), mean, n) if n else np.zeros((1, 1))
    values, directions = leading_components(fitted, most)
    if not len(values):
        schema = f"`{id}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], schema)
    onto = directions / np.sqrt(values)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch.column(1))
            off = x * n - sums
            too_large = (off.astype(np.float64) ** 2).sum(axis=1) >= 2.0**63
            # Whole numbers that wrap around on the way are right again where the total fits.
            deviation = pa.array((off * off).sum(axis=1), mask=too_large)
            white = pa.FixedSizeListArray.from_arrays(pa.array(((x - mean) @ onto).ravel()), len(values)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, white], ["id", "deviation", "white"])

    white = rows.mapInArrow(projected, f"id {kind}, deviation long, white array<double>")
    centre = added_up(white.select("white"), lambda x: x.sum(axis=0), "double") / n
    error = float(np.abs(covariance(white.select("white"), centre, n) - np.eye(len(values))).max())
    explained = values / np.trace(fitted)
    shares = F.array(*[F.lit(float(share)) for share in explained])
    return white.select("id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        F.col("id").alias(id),
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
