"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Finding the nearest entry is what costs.  A part lies in a coarse grid cell,
and in most cells some entries are farther than another one wherever in the
cell the part is.  Which entries are left is worked out once per cell and
remembered, so only those are compared exactly; codes are the same as those of a full search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advancescore.llm.vectors import as_integers, whole_vectors

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components are taken as whole multiples of 1 / SCALE.
SCALE = 4096
#: Width of a grid cell, in these units.
CELL = 768
#: Cells that a task remembers per part; when there are more it starts anew.
MOST_CELLS = 50_000


class CellMemo:
    """Nearest entries of one part's codebook, with the entries worth comparing remembered by grid cell."""

    def __init__(self, codebook: np.ndarray, cell: int = CELL, most_cells: int = MOST_CELLS):
        self.codebook, self.cell, self.most_cells = codebook, cell, most_cells
        self.places: dict[bytes, int] = {}
        self.worth = np.zeros((0, len(codebook)), dtype=bool)

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        """Which entries no other one beats everywhere in a cell."""
        low, high = cells * self.cell, (cells + 1) * self.cell - 1
        norms = (self.codebook**2).sum(axis=1)
        worth = np.ones((len(cells), len(self.codebook)), dtype=bool)
        for other, norm in zip(self.codebook, norms, strict=True):
            # distance to an entry less distance to the other one is linear in the part, so its least value is at a corner
            slope = 2 * (other - self.codebook)
            least = np.maximum(slope, 0) @ low.T - np.maximum(-slope, 0) @ high.T + (norms - norm)[:, None]
            worth &= least.T <= 0
        return worth

    def worth_comparing(self, parts: np.ndarray) -> np.ndarray:
        """Per part the entries that may be nearest."""
        cells, cell_of = np.unique(parts // self.cell, axis=0, return_inverse=True)
        keys = [c.tobytes() for c in cells]
        new = [i for i, key in enumerate(keys) if key not in self.places]
        if len(self.places) + len(new) > self.most_cells:
            self.places, self.worth, new = {}, self.worth[:0], list(range(len(keys)))
        if new:
            self.places.update((keys[i], len(self.worth) + k) for k, i in enumerate(new))
            self.worth = np.concatenate([self.worth, self._undominated(cells[new])])
        return self.worth[[self.places[key] for key in keys]][cell_of.ravel()]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each part's nearest entry, the lowest of equally near ones, and its squared distance."""
        if not len(parts):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        row, entry = np.nonzero(self.worth_comparing(parts))
        distance = ((parts[row] - self.codebook[entry]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(distance, np.searchsorted(row, np.arange(len(parts))))
        hits = np.flatnonzero(distance == best[row])[::-1]
        found = np.empty(len(parts), dtype=np.int64)
        found[row[hits]] = entry[hits]  # written from the highest entry down, so the lowest stays
        return found, best


def _coded(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, scale: int) -> Iterator[tuple]:
    """Each batch with its integer vectors, cut in parts, and their codes and squared distances."""
    memos = [CellMemo(book) for book in codebooks]
    for batch in batches:
        vectors = as_integers(batch, scale)
        if len(vectors):
            parts = vectors.reshape(len(vectors), len(codebooks), -1)
            found = [memo.nearest(parts[:, p]) for p, memo in enumerate(memos)]
            yield batch, parts, np.stack([codes for codes, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def _first_vectors(vectors: DataFrame, entries: int, scale: int) -> np.ndarray:
    """Integer vectors of the ``entries`` smallest ids; the least vector where an id repeats."""
    found: dict = {}
    rest = vectors.where("id IS NOT NULL")
    while len(found) < entries and (rows := rest.orderBy("id", "vector").limit(entries).collect()):
        for row in rows:
            found.setdefault(row["id"], row["vector"])
        rest = vectors.where(F.col("id") > rows[-1]["id"])
    chosen = list(found.values())[:entries] or [r["vector"] for r in vectors.orderBy("vector").limit(entries).collect()]
    return np.floor(scale * np.array(chosen)).astype(np.int64)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks (part, entry, component) fitted by ``rounds`` of assigning all parts and averaging them.

    ``vectors`` has columns id and vector.  Entries start as the parts of the
    vectors with the smallest ids; an average is the floor of sum over count
    and an entry without parts stays.  Only sums per entry leave the tasks.
    """
    first = _first_vectors(vectors, entries, scale)
    if not len(first):
        return np.zeros((parts, 0, 0), dtype=np.int64)
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components can't be cut into {parts} equal parts")
    books = first.reshape(len(first), parts, -1).swapaxes(0, 1).copy()
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
            for _, cut, codes, _ in _coded(batches, books, scale):
                for p in range(len(books)):
                    np.add.at(total[p], codes[:, p], np.concatenate([cut[:, p], np.ones((len(cut), 1), dtype=np.int64)], axis=1))
            part, entry = np.nonzero(total[:, :, -1])
            yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "sums": list(total[part, entry])})

        partial = vectors.select("vector").mapInArrow(sums, "part bigint, entry bigint, sums array<bigint>")
        width = books.shape[2] + 1
        averaged = partial.groupBy("part", "entry").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
        for part, entry, total in averaged.collect():  # at most parts x entries rows
            books[part, entry] = np.array(total[:-1]) // total[-1]
    return books


def compress_vectors(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """(id, label, code, error) per vector, and the codebooks that the codes refer to.

    ``code`` has one entry number per part and ``error`` is the squared
    distance, in squared units of 1 / ``scale``, between the vector and what
    its code stands for.  Rows whose vector is NULL, holds NULL or non-finite
    components or has another length than most are left out; a NULL id or
    label stays; repeated rows are coded alike; an empty table gives no rows.
    """
    vectors = whole_vectors(table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("__vector")), "__vector", "id", "label")
    books = fit_codebooks(vectors, parts, entries, rounds, scale)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, codes, distances in _coded(batches, books, scale):
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(list(codes)), pa.array(distances.sum(axis=1))], ["id", "label", "code", "error"])

    types = dict(vectors.dtypes)
    return vectors.mapInArrow(encode, f"id {types['id']}, label {types['label']}, code array<bigint>, error bigint"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components, written in decimal and joined with commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_group_error(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the errors of all vectors with the same label added up; NULL is a label too."""
    totals = coded.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("__label"))).drop("__label")
