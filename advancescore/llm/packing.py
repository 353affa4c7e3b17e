"""Packing documents into fixed token windows by non-negative least squares.

Piece lengths are put into a histogram.  Shallow combinations of up to three
lengths that fill a window exactly are enumerated once; non-negative least
squares finds how often to repeat each one so that together they use up the
histogram.  The repeats are rounded down, and what is left over is laid end
to end and cut at the window.

Every task packs its own rows block by block, so nothing is shuffled, memory
is bounded by the block, and a repeated task gives the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advancescore.llm.tokens import Encoder, tokenizer_folder
from advancescore.session import with_bounded_batches

WINDOW = 2048
#: Lengths are rounded up to multiples of this for the histogram.
UNIT = 16
#: Pieces that are packed together.
BLOCK = 4096
SCHEMA = "doc_id string, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@lru_cache(maxsize=2)
def combinations_filling(levels: int) -> tuple[np.ndarray, np.ndarray]:
    """All multisets of one to three levels that sum to ``levels`` (0 where shorter), and their histograms."""
    found = [(levels, 0, 0)]
    found += [(a, levels - a, 0) for a in range(levels - 1, 0, -1) if a >= levels - a]
    found += [(a, b, levels - a - b) for a in range(levels - 2, 0, -1) for b in range(min(a, levels - a - 1), 0, -1) if b >= levels - a - b]
    combos = np.array(found)
    uses = np.zeros((levels + 1, len(combos)))
    for column in combos.T:
        np.add.at(uses, (column, np.arange(len(combos))), 1)
    return combos, uses[1:]


@lru_cache(maxsize=2)
def _gram(levels: int) -> np.ndarray:
    uses = combinations_filling(levels)[1]
    return uses.T @ uses


def non_negative_least_squares(gram: np.ndarray, target: np.ndarray, tolerance: float = 1e-6) -> np.ndarray:
    """x >= 0 that minimises |A x - b|, given A'A and A'b, by the active-set method."""
    x = np.zeros(len(target))
    free = np.zeros(len(target), dtype=bool)
    slope = target.copy()
    limit = tolerance * max(1.0, float(np.abs(target).max(initial=0)))
    for _ in range(3 * len(target)):
        open_slope = np.where(free, -np.inf, slope)
        best = int(open_slope.argmax())
        if open_slope[best] <= limit:
            break
        free[best] = True
        while True:
            at = np.flatnonzero(free)
            trial = np.linalg.lstsq(gram[np.ix_(at, at)], target[at], rcond=None)[0]
            if (trial > 0).all():
                break
            down = trial <= 0
            step = float((x[at][down] / (x[at][down] - trial[down] + 1e-300)).min())
            x[at] += step * (trial - x[at])
            free[at[down & (x[at] <= 1e-12)]] = False
            x[~free] = 0
            if not free.any():
                break
        if not free.any():
            break
        x[at] = trial
        slope = target - gram[:, at] @ trial
    return x


def plan_repeats(counts: np.ndarray) -> np.ndarray:
    """How often each combination is used for a histogram of levels 1, 2, ...; never more pieces than there are."""
    combos, uses = combinations_filling(len(counts))
    repeats = np.floor(non_negative_least_squares(_gram(len(counts)), uses.T @ counts) + 1e-6).astype(np.int64)
    left = counts - (uses @ repeats).astype(np.int64)
    for k in np.flatnonzero(repeats):  # the fit may ask for a few more pieces of a length than the histogram has
        own = uses[:, k].astype(np.int64)
        while repeats[k] and (left[own > 0] < 0).any():
            repeats[k] -= 1
            left += own
    return repeats


def pack_block(lengths: np.ndarray, window: int = WINDOW, unit: int = UNIT) -> tuple[list[list[int]], list[int]]:
    """Groups of piece numbers that each fill a window, and the numbers left over, longest first."""
    level = -(-lengths // unit)
    counts = np.bincount(level, minlength=window // unit + 1)[1:]
    order = np.argsort(-level, kind="stable")
    ends = np.cumsum(counts[::-1])[::-1]  # pieces of level k lie at ends[k - 1] - counts[k - 1] .. ends[k - 1] in the order
    taken = ends - counts
    groups = []
    combos = combinations_filling(len(counts))[0]
    repeats = plan_repeats(counts)
    for k in np.flatnonzero(repeats):
        for _ in range(repeats[k]):
            group = []
            for piece in combos[k]:
                if piece:
                    group.append(int(order[taken[piece - 1]]))
                    taken[piece - 1] += 1
            groups.append(group)
    rest = [int(i) for k in range(len(counts), 0, -1) for i in order[taken[k - 1] : ends[k - 1]]]
    return groups, rest


class Packer:
    """Packs the documents of one task; ``rows`` collects finished pieces."""

    def __init__(self, first_sequence: int, window: int, unit: int, block: int):
        self.sequence, self.window, self.unit, self.block = first_sequence, window, unit, block
        self.waiting: list[tuple] = []  # (doc_id, start, ids, doc_tokens)
        self.rows: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), doc_tokens, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        for a in range(0, whole, self.window):
            self._close([(doc_id, a, ids[a : a + self.window], len(ids))])
        if whole < len(ids):
            self.waiting.append((doc_id, whole, ids[whole:].copy(), len(ids)))
        if len(self.waiting) >= self.block:
            self.pack(last=False)

    def pack(self, last: bool) -> None:
        """Pack what waits; unless it is the last block, a window that is not full waits for the next one."""
        pieces, self.waiting = self.waiting, []
        groups, rest = pack_block(np.array([len(p[2]) for p in pieces], dtype=np.int64), self.window, self.unit)
        for group in groups:
            self._close([pieces[i] for i in group])
        room, current = self.window, []
        for i in rest:
            doc_id, start, ids, doc_tokens = pieces[i]
            while len(ids):
                current.append((doc_id, start, ids[:room], doc_tokens))
                start, ids, room = start + room, ids[room:], room - len(current[-1][2])
                if not room:
                    self._close(current)
                    room, current = self.window, []
        if last and current:
            self._close(current)
        elif current:
            self.waiting = current


def pack_documents(
    docs: DataFrame,
    folder: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 1,
    window: int = WINDOW,
    unit: int = UNIT,
    block: int = BLOCK,
) -> DataFrame:
    """One row per piece of a document: its token ids (little-endian, 4 bytes each) and its place in a sequence.

    Every document's ids are followed by ``end_id``; each id lies in exactly
    one piece and pieces stand in a sequence without gaps.  A NULL or empty
    text is the end id alone; repeated rows are packed as often as they occur;
    a NULL id stays NULL; other columns are ignored.  ``folder`` holds the
    vocabulary files and defaults to the environment variable TOKENIZER_DIR.
    """
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    folder = tokenizer_folder(folder)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = Encoder(folder), None
        for batch in batches:
            if not len(batch):
                continue
            packer = packer or Packer(int(batch["task"].iloc[0]) << 36, window, unit, block)
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                packer.add(doc_id, np.append(encoder.ids(text), np.uint32(end_id)))
                if len(packer.rows) >= 1024:
                    yield table(packer)
        if packer:
            packer.pack(last=True)
            yield table(packer)

    def table(packer: Packer) -> pd.DataFrame:
        rows, packer.rows = packer.rows, []
        return pd.DataFrame(rows, columns=names)

    # ids pass through Python as text: pandas would turn a column with NULLs into floats
    columns = (F.spark_partition_id().alias("task"), F.col(id_col).cast("bigint").cast("string").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return with_bounded_batches(docs.select(*columns)).mapInPandas(run, SCHEMA).withColumn("doc_id", F.col("doc_id").cast("bigint"))
