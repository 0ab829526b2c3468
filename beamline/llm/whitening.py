"""Whitening vectors by the leading eigenvectors of their covariance, found by a block Jacobi-Davidson method.

The covariance matrix is never built.  Each step needs its product with a few
directions, which tasks add up over blocks of centred vectors.  From a small
search space, the Rayleigh-Ritz method gives approximate eigenvectors.  For
each that is not exact yet, a correction orthogonal to it comes from its
correction equation, solved by MINRES, and widens the space.  All corrections
advance together, so that one pass over the vectors serves every one of them.
Eigenvectors whose residuals have reached double precision are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beamline.llm.components import stored

BLOCK_ENTRIES = 1 << 17  # of a stored block of vectors
PRECISION = 2.0**-46  # largest residual of an eigenvector, as a part of the largest eigenvalue
INNER_STEPS = 4  # of MINRES per correction: few, as every step reads all vectors
SPACE = 12  # directions in the search space for each wanted eigenvector, before it restarts
OUTER_STEPS = 200
LARGEST = 2**33  # whole numbers are held within this, so that products with the number of rows are exact

Product = Callable[[np.ndarray], np.ndarray]


class Fit(NamedTuple):
    """What a fit list holds: its rows, exact sums per dimension, eigenvalues and eigenvectors, and the trace."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def whole_numbers(vector: Column) -> Column:
    """Each entry as the whole number ``floor(1024 * c) + 100000``, cut off at ``LARGEST``."""
    return F.transform(vector, lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(c.cast("double") * 1024))) + 100_000)


def usable(vector: Column) -> Column:
    """True for a vector with entries, none of them null or non-finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def in_blocks(rows: DataFrame) -> DataFrame:
    """The vectors of the one column of ``rows`` as blocks of 64-bit integers, many vectors to a row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).flatten().to_numpy()
            size = values.size // max(1, batch.num_rows)
            step = size * max(1, BLOCK_ENTRIES // max(1, size))
            blocks = [values[i : i + step].tobytes() for i in range(0, values.size, step or 1)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], ["block"])

    return rows.mapInArrow(pack, "block binary")


def added_up(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of the matrices that ``part`` makes of all blocks; tasks and Spark add, the driver gets one matrix."""
    width = part(np.zeros((1, size), dtype=np.int64)).shape[1]
    names = [f"c{i}" for i in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                own = part(np.frombuffer(block.as_buffer(), dtype=np.int64).reshape(-1, size))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), *map(pa.array, total.T.copy())], ["i", *names])

    parts = blocks.mapInArrow(add, "i int, " + ", ".join(f"{c} {kind}" for c in names))
    found = parts.groupBy("i").agg(*(F.sum(c).alias(c) for c in names)).toPandas()
    return found.sort_values("i")[names].to_numpy()


def orthonormal(columns: np.ndarray, others: np.ndarray) -> np.ndarray:
    """An orthonormal base of what ``columns`` add to the orthonormal ``others``; twice, against rounding."""
    for _ in range(2):
        columns = columns - others @ (others.T @ columns)
        u, s, _ = np.linalg.svd(columns, full_matrices=False)
        columns = u[:, s > 1e-8 * max(s.max(initial=0), 1e-300)]
    return columns


def minres(apply: Product, right: np.ndarray, least: float = 1e-2, steps: int = INNER_STEPS) -> np.ndarray:
    """Solves one symmetric system per column of ``right``, side by side, by the minimal residual method."""
    size = np.linalg.norm(right, axis=0)
    safe = lambda x: np.where(x == 0, 1.0, x)
    v, before, beta = right / safe(size), np.zeros_like(right), np.zeros_like(size)
    w1, w2, x = (np.zeros_like(right) for _ in range(3))
    left, cosine, sine = size.copy(), -np.ones_like(size), np.zeros_like(size)
    inner, epsilon = np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        p = apply(v) - beta * before
        alpha = np.einsum("ij,ij->j", v, p)
        p -= alpha * v
        beta = np.linalg.norm(p, axis=0)
        old = epsilon
        delta, gamma = cosine * inner + sine * alpha, sine * inner - cosine * alpha
        epsilon, inner = sine * beta, -cosine * beta
        length = safe(np.hypot(gamma, beta))
        cosine, sine = gamma / length, beta / length
        w1, w2 = w2, (v - old * w1 - delta * w2) / length
        x += cosine * left * w2
        left = sine * left
        if (np.abs(left) <= least * size).all():
            break
        before, v = v, p / safe(beta)
    return x


def leading_eigenpairs(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric operator, falling, and their unit eigenvectors as columns."""
    locked, found = np.zeros((size, 0)), np.zeros(0)
    width = min(size, 2 * count)
    space = orthonormal(np.random.default_rng(0).normal(size=(size, width)), locked)
    image, largest = product(space), 0.0
    for _ in range(OUTER_STEPS):
        small = space.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        largest = max(largest, theta.max(initial=0.0))
        wanted = min(count - found.size, theta.size)
        ritz, turned = space @ turn[:, :wanted], image @ turn[:, :wanted]
        if (np.linalg.norm(turned - ritz * theta[:wanted], axis=0) <= 4 * PRECISION * largest).any():
            turned = product(ritz)  # free of the rounding that the image has gathered
        rest = turned - ritz * theta[:wanted]
        rest -= locked @ (locked.T @ rest)
        exact = np.linalg.norm(rest, axis=0) <= PRECISION * largest
        first = wanted if exact.all() else int(np.argmin(exact))  # only with all larger ones, so that none is passed over
        locked, found = np.column_stack([locked, ritz[:, :first]]), np.append(found, theta[:first])
        if found.size == count:
            return found, locked
        now, rest, shift = ritz[:, first:], rest[:, first:], theta[first:wanted]

        def off(x: np.ndarray) -> np.ndarray:
            """Without what lies along locked vectors and along each column's own approximation."""
            x = x - locked @ (locked.T @ x)
            return x - now * np.einsum("ij,ij->j", now, x)

        steps = minres(lambda x: off(product(off(x)) - shift * off(x)), -off(rest))
        # A space grown too wide restarts from its best directions.
        kept = turn[:, first : first + 2 * count] if space.shape[1] > SPACE * count else turn[:, first:]
        space, image = space @ kept, image @ kept
        new = orthonormal(off(steps), np.column_stack([locked, space]))
        if not new.shape[1]:
            new = orthonormal(rest, np.column_stack([locked, space]))
        if new.shape[1]:
            space, image = np.column_stack([space, new]), np.column_stack([image, product(new)])
    raise ArithmeticError(f"{count - found.size} eigenvectors did not reach double precision in {OUTER_STEPS} steps")


def fit_components(blocks: DataFrame, size: int, count: int) -> Fit:
    """The leading principal components of all vectors in ``blocks``; those without any variance are left out."""
    totals = added_up(blocks, size, lambda x: np.column_stack([x.sum(axis=0), np.full(size, len(x))]), "long")
    sums, n = totals[:, 0], int(totals[0, 1])

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n  # exact up to the division

    def product(directions: np.ndarray) -> np.ndarray:
        if not directions.shape[1]:
            return directions
        return added_up(blocks, size, lambda x: (c := centred(x)).T @ (c @ directions)) / n

    trace = float(added_up(blocks, size, lambda x: (centred(x) ** 2).sum(axis=0)[:, None]).sum()) / n
    values, vectors = leading_eigenpairs(product, size, min(count, size)) if trace else (np.zeros(0), np.zeros((size, 0)))
    some = values > size * 1e-13 * trace
    return Fit(n, sums, values[some], vectors[:, some], trace)


def identity_error(blocks: DataFrame, fit: Fit) -> float:
    """The largest entry by which the covariance of all whitened vectors departs from the identity."""
    scaled = fit.vectors / np.sqrt(fit.values)
    size, count = scaled.shape

    def moments(x: np.ndarray) -> np.ndarray:
        y = (fit.n * x - fit.sums) / fit.n @ scaled
        return np.column_stack([y.T @ y, y.sum(axis=0)])

    found = added_up(blocks, size, moments) / fit.n
    return float(np.abs(found[:, :count] - np.outer(found[:, count], found[:, count]) - np.eye(count)).max())


def whiten(table: DataFrame, count: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error`` of every usable row.

    Entries count as the whole numbers x = ``floor(1024 * c) + 100000``.  All
    ``n`` usable vectors are the fit list.  ``deviation`` is the exact sum
    over the dimensions of (n * x - sum of x) squared.  ``whitened`` has the
    centred vector's part along each of the ``count`` leading principal
    components in units of its standard deviation, ``explained`` each one's
    share of the variance, both by falling variance; components without any
    variance are left out, so equal vectors have none.  ``identity_error``
    is the same for all rows.

    Rows are left out if their vector is null, empty, holds a null or
    non-finite entry, or has another length than most (of equally common
    lengths the longest counts).  Repeated rows and null keys stay; an empty
    table gives no rows; other columns are ignored.
    """
    rows = table.select(F.col(key).alias("row_key"), F.col(vector).alias("vector")).where(usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    key_type = table.schema[key].dataType.simpleString()
    schema = f"row_key {key_type}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    if sizes is None:
        return table.sparkSession.createDataFrame([], schema).withColumnRenamed("row_key", key)

    size = sizes["size"]
    numbers = rows.where(F.size("vector") == size).select("row_key", whole_numbers(F.col("vector")).alias("x"))
    blocks = stored(in_blocks(numbers.select("x")), "vector-blocks")
    fit = fit_components(blocks, size, count)
    scaled = fit.vectors / np.sqrt(fit.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, size)
            y = (fit.n * x - fit.sums) / fit.n @ scaled
            ends = pa.array(np.arange(len(x) + 1) * y.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.ListArray.from_arrays(ends, pa.array(y.ravel()))], ["row_key", "deviation", "whitened"])

    apart = F.zip_with("x", F.lit(fit.sums), lambda x, s: (fit.n * x - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    done = numbers.withColumn("deviation", deviation).mapInArrow(project, f"row_key {key_type}, deviation decimal(38,0), whitened array<double>")
    return done.select(
        F.col("row_key").alias(key),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(fit.values / fit.trace if fit.trace else fit.values).alias("explained"),
        F.lit(identity_error(blocks, fit) if fit.values.size else 0.0).alias("identity_error"),
    )
