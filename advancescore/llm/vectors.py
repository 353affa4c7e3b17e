"""Embedding columns as integer matrices, batch by batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advancescore.session import with_bounded_batches

#: Components times the scale stay below this, so that squared distances and their sums fit in 64 bits.
LARGEST = 1 << 26


def whole_vectors(table: DataFrame, vector_col: str, *kept: str) -> DataFrame:
    """Columns ``kept`` and ``vector`` (doubles) of the rows whose vector has only finite components.

    Vectors of another length than most are left out too, as they can't be
    compared with the others; of equally frequent lengths the greatest counts.
    """
    rows = table.select(*kept, F.col(vector_col).cast("array<double>").alias("vector"))
    finite = rows.where("size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    usual = finite.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return with_bounded_batches(finite.where(F.size("vector") == (usual["length"] if usual else 0)))


def as_integers(batch: pa.RecordBatch, scale: int) -> np.ndarray:
    """floor(scale * component) of the batch's column ``vector``, one row per vector."""
    column = batch.column("vector")
    if not len(column):
        return np.zeros((0, 0), dtype=np.int64)
    scaled = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False)).reshape(len(column), -1)
    if np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"vector components must be below {LARGEST // scale} in size")
    return scaled.astype(np.int64)
