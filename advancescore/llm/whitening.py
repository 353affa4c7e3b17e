"""Embedding whitening: principal components with unit variance, by Golub-Kahan-Lanczos bidiagonalisation.

With X the centred vectors, one per row, the bidiagonalisation multiplies a
few directions v by X and the results u by X', in turn, and keeps both sets
orthonormal.  X then acts on these sets as a small (block) bidiagonal matrix,
whose singular values and vectors are those of X, the largest ones first to settle.

Both products run over the rows where they lie.  A vector u has an entry for
every row and is never stored or moved: it is X w for a known w, so tasks
work out its entries from their rows again.  As many directions go together as components are
wanted, which takes fewer passes and also finds components of equal variance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advancescore.llm.vectors import as_integers, whole_vectors
from advancescore.session import staged

COMPONENTS = 4
#: Components are taken as whole multiples of 1 / SCALE.
SCALE = 256
#: Vectors that are kept and multiplied together.
BLOCK = 4096
#: Vectors that are worth a task of their own in each pass.
TASK_ROWS = 8192
#: Directions whose singular value is this much below the largest count as having none.
NOTHING = 1e-10
SETTLED = 1e-13


@dataclass(frozen=True)
class Whitening:
    """``directions`` (dimension, component) are unit vectors by falling ``variances``; ``sums`` and ``n`` give the mean."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.directions / np.sqrt(self.variances)


def distinct_blocks(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Each distinct integer vector once, packed in blocks (column ``rows``), kept for many passes."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.unique(as_integers(batch, scale).astype("<i4"), axis=0) if len(batch.column("vector")) else []
            yield pa.RecordBatch.from_pydict({"row": pa.array([r.tobytes() for r in rows], pa.binary())})

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        for batch in batches:
            held += batch.column("row").to_pylist()
            while len(held) >= BLOCK:
                yield pa.RecordBatch.from_pydict({"rows": [b"".join(held[:BLOCK])]})
                held = held[BLOCK:]
        if held:
            yield pa.RecordBatch.from_pydict({"rows": [b"".join(held)]})

    return staged(vectors.select("vector").mapInArrow(packed, "row binary").distinct().mapInArrow(together, "rows binary"))


def summed(blocks: DataFrame, dimension: int, of_block: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """``of_block`` of every block of integer vectors, added up over all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows in batch.column("rows"):
                part = of_block(np.frombuffer(rows.as_buffer(), dtype="<i4").reshape(-1, dimension))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"parts": [total.ravel()]})

    parts = blocks.mapInArrow(run, f"parts array<{kind}>").select(F.posexplode("parts").alias("at", "part"))
    return np.array([r[0] for r in parts.groupBy("at").agg(F.sum("part").alias("total")).orderBy("at").select("total").collect()])


def _orthonormal(block: np.ndarray, to: np.ndarray, least: float) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the orthonormal columns ``to``, but for parts under ``least``."""
    for _ in range(2):
        block = block - to @ (to.T @ block)
    left, values, _ = np.linalg.svd(block, full_matrices=False)
    left = left[:, values > least]
    return np.linalg.qr(left - to @ (to.T @ left))[0]


def _inverse_root(gram: np.ndarray, least: float) -> np.ndarray:
    """T with T' gram T = 1, leaving out directions whose length is at most ``least``."""
    values, vectors = np.linalg.eigh(gram)
    kept = values > least**2
    return vectors[:, kept] / np.sqrt(values[kept])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, seed: int = 7) -> Whitening | None:
    """The largest principal components of the distinct vectors; None without vectors.

    There are fewer than ``components`` where the vectors vary in fewer directions.
    """
    first = vectors.first()
    if first is None:
        return None
    d = len(first["vector"])
    blocks = distinct_blocks(vectors, scale)
    *sums, n = summed(blocks, d, lambda x: np.append(x.sum(axis=0, dtype=np.int64), len(x)), "bigint").tolist()
    blocks = blocks.coalesce(-(-n // TASK_ROWS))  # the shuffle may have dealt few vectors to many partitions
    sums = np.array(sums)
    mean = sums / n
    squares = summed(blocks, d, lambda x: np.array([((x - mean) ** 2).sum()]))[0]
    largest = np.sqrt(squares)
    v = _orthonormal(np.random.default_rng(seed).normal(size=(d, min(components, d))), np.zeros((d, 0)), 0)
    all_v, w, back = np.zeros((d, 0)), np.zeros((d, 0)), np.zeros((d, 0))  # back is X'u of all u = X w
    values = np.zeros(0)
    while v.shape[1] and squares > 0:

        def forth(x: np.ndarray, v: np.ndarray = v, w: np.ndarray = w) -> np.ndarray:
            centred = x - mean
            y = centred @ v
            return np.concatenate([centred @ w, y], axis=1).T @ y

        # y = X v, less its share in the earlier u, and scaled to length one
        products = summed(blocks, d, forth).reshape(-1, v.shape[1])
        shares, gram = products[: w.shape[1]], products[w.shape[1] :]
        new = (v - w @ shares) @ _inverse_root(gram - shares.T @ shares, NOTHING * largest)
        if new.shape[1]:

            def and_back(x: np.ndarray, new: np.ndarray = new, w: np.ndarray = w) -> np.ndarray:
                centred = x - mean
                u = centred @ new
                return np.concatenate([centred @ w, u, centred], axis=1).T @ u

            # X'u, while what rounding has left of the earlier u in the new ones is measured and taken out
            products = summed(blocks, d, and_back).reshape(-1, new.shape[1])
            shares, gram, returned = np.split(products, [w.shape[1], w.shape[1] + new.shape[1]])
            unit = _inverse_root(gram - shares.T @ shares, NOTHING)
            w, back = np.hstack([w, (new - w @ shares) @ unit]), np.hstack([back, (returned - back @ shares) @ unit])
        else:
            returned = np.zeros((d, 0))
        all_v = np.hstack([all_v, v])
        bidiagonal = back.T @ all_v  # u' X v
        left, values, right = np.linalg.svd(bidiagonal, full_matrices=False)
        found = min(components, len(values))
        unsettled = back @ left[:, :found] - all_v @ right[:found].T * values[:found]
        if found == components and np.linalg.norm(unsettled, axis=0).max() <= SETTLED * values[0]:
            break
        v = _orthonormal(returned, all_v, NOTHING * largest)
    kept = [i for i, value in enumerate(values[:components]) if value > NOTHING * values[0]]
    directions = all_v @ right[kept].T if kept else np.zeros((d, 0))
    if kept:
        directions *= np.sign(directions[np.abs(directions).argmax(axis=0), range(len(kept))])
    fitted = Whitening(n, sums, directions, values[kept] ** 2 / n, squares / n, 0.0)
    if not kept:
        return fitted

    def covariance(x: np.ndarray) -> np.ndarray:
        white = np.hstack([fitted.apply(x), np.ones((len(x), 1))])
        return white.T @ white

    moments = summed(blocks, d, covariance).reshape(len(kept) + 1, -1) / n
    error = np.abs(moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) - np.eye(len(kept))).max()
    return Whitening(n, sums, directions, fitted.variances, fitted.total_variance, float(error))


def squared_deviations(vectors: np.ndarray, sums: np.ndarray, n: int) -> list[int]:
    """The exact squared length of n x - sums for every integer vector x."""
    bound = len(sums) * (n * int(np.abs(vectors).max(initial=0)) + int(np.abs(sums).max(initial=0))) ** 2
    exact = np.int64 if bound < 1 << 63 else object
    return ((n * vectors.astype(exact) - sums.astype(exact)) ** 2).sum(axis=1).tolist()


def whiten(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """One row per vector: id, ``white`` (its place along each component, in deviations), and figures of the fit.

    ``n`` is the number of distinct vectors, ``deviation`` n squared times the
    squared distance from the mean (exact, up to 38 digits), ``explained``
    each component's share of the variance, and ``identity_error`` how far the
    whitened covariance is from the identity at most.

    Rows whose vector is NULL, holds NULL or non-finite components or has
    another length than most are left out.  A NULL id stays; repeated rows
    count once in the fit and are answered alike.  Where all vectors are equal
    there are no components and ``white`` is empty; an empty table gives no rows.
    """
    vectors = whole_vectors(table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("__vector")), "__vector", "id")
    fitted = fit_whitening(vectors, components, scale)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_integers(batch, scale)
            if len(rows):
                deviations = [str(x) for x in squared_deviations(rows, fitted.sums, fitted.n)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(deviations), pa.array(list(fitted.apply(rows)), pa.list_(pa.float64()))], ["id", "deviation", "white"])

    white = vectors.mapInArrow(run, f"id {dict(vectors.dtypes)['id']}, deviation string, white array<double>")
    shares = [] if fitted is None else (fitted.variances / fitted.total_variance).tolist() if len(fitted.variances) else []
    return white.select(
        "id",
        F.lit(fitted.n if fitted else 0).cast("bigint").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "white",
        F.array(*map(F.lit, shares)).cast("array<double>").alias("explained"),
        F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"),
    )
