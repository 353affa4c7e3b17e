"""Near-duplicate groups by SimHash, compared with bit-sliced counters.

Each text gets a 64-bit fingerprint from its word shingles.  Two different
fingerprints within the radius agree on some blocks of bits, so candidates
meet by those blocks; the candidates of a task are then compared many at a
time on bit planes.  Links join texts into components, found by star
contraction over the distinct fingerprints only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advancescore.llm.graph import components
from advancescore.session import staged, with_bounded_batches

SEED = 42
BITS = 64
#: Fingerprints of one key that a single task compares with each other; larger keys are dealt to several tasks.
CELL_ROWS = 20_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Bits set in over half of the XXH64 values of the text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    ends = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends.tolist(), strict=True)], dtype=">u8")
    set_in = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > n).tobytes(), "big")


def fingerprinted(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_key, print) of every row; ``text_key`` tells rows with equal ids apart."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"], "print": prints.view(np.int64)})

    # ids pass through Python as text: pandas would turn a column with NULLs into floats
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).cast("bigint").cast("string").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    return with_bounded_batches(rows).mapInPandas(run, "doc_id string, text_key bigint, print bigint").withColumn("doc_id", F.col("doc_id").cast("bigint"))


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Plane b holds bit b of every fingerprint, 64 fingerprints to a word; one spare word ends each plane."""
    padded = np.zeros((-(-len(prints) // 64) + 1) * 64, dtype=np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def within_radius(planes: np.ndarray, shift: int, wanted: np.ndarray, radius: int, block_words: int = 512) -> np.ndarray:
    """Lanes i of ``wanted`` whose fingerprint differs from that at i + ``shift`` in at most ``radius`` bits.

    A carry-save counter per lane, itself bit-sliced, counts differing planes
    up to ``radius`` and remembers any overflow; a block of words is given up
    once every wanted lane in it has overflowed.
    """
    words, rest = divmod(shift, 64)
    found = np.zeros_like(wanted)
    counter_bits = (radius + 1).bit_length()
    for a in range(0, len(wanted), block_words):
        live = wanted[a : a + block_words].copy()
        if not live.any():
            continue
        b = a + len(live)
        own = planes[:, a:b]
        # the counter starts so that its top carry comes with difference number radius + 1
        start = (1 << counter_bits) - (radius + 1)
        counter = [np.full(len(live), np.uint64(0xFFFFFFFFFFFFFFFF) if start >> k & 1 else np.uint64(0)) for k in range(counter_bits)]
        for bit in range(BITS):
            other = planes[bit, a + words : b + words + 1]
            other = np.concatenate([other, np.zeros(len(live) + 1 - len(other), dtype=np.uint64)])
            moved = other[:-1] if not rest else (other[:-1] >> np.uint64(rest)) | (other[1:] << np.uint64(64 - rest))
            carry = own[bit] ^ moved
            for k in range(counter_bits):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            live &= ~carry
            if bit % 8 == 7 and not live.any():
                break
        found[a:b] = live
    return found


def links_in_cells(cells: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that join the linked fingerprints of each cell; ``cells`` is sorted.

    Every pair inside a cell is compared, at one distance in the order after
    another.  Pairs that earlier links have joined already are not returned,
    so there are fewer pairs than fingerprints.
    """
    root = np.arange(len(cells))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    left, right = [], []
    order = np.arange(len(cells))
    shift = 1
    while len(order) > shift:
        same = cells[order[:-shift]] == cells[order[shift:]]
        if not same.any():
            break
        lanes = np.zeros((-(-len(order) // 64)) * 64, dtype=np.uint8)
        lanes[: len(same)] = same
        if shift == 1 or shift & (shift - 1) == 0:  # leave out cells that have no pair this far apart
            last = np.flatnonzero(np.append(cells[order][1:] != cells[order][:-1], True))
            sizes = np.diff(last, prepend=-1)
            order = order[np.repeat(sizes > shift, sizes)]
            planes = bit_planes(prints[order])
            same = cells[order[:-shift]] == cells[order[shift:]]
            lanes = np.zeros((-(-len(order) // 64)) * 64, dtype=np.uint8)
            lanes[: len(same)] = same
        near = within_radius(planes, shift, np.packbits(lanes, bitorder="little").view(np.uint64), radius)
        for i in np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little")):
            a, b = find(order[i]), find(order[i + shift])
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(order[i])
                right.append(order[i + shift])
        shift += 1
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


def block_masks(radius: int) -> list[int]:
    """Masks of the bits that candidates share: of radius + 2 blocks, any two fingerprints in reach agree on two."""
    edges = [round(k * BITS / (radius + 2)) for k in range(radius + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(prints: DataFrame, radius: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has one row per distinct value of ``print``.  A key with more
    than ``cell_rows`` fingerprints is dealt in chunks to one cell for every
    pair of chunks, so no task compares an unbounded number.
    """
    masks = [F.struct(F.lit(k).alias("mask"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("bits")) for k, m in enumerate(block_masks(radius))]
    keyed = prints.select("print", F.explode(F.array(*masks)).alias("key")).select("print", "key.*")
    crowded = keyed.groupBy("mask", "bits").count().where(F.col("count") > cell_rows).select("mask", "bits", F.ceil(F.col("count") / cell_rows).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("print"), F.col("chunks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.least(F.col("chunk"), other) * F.col("chunks") + F.greatest(F.col("chunk"), other))
    dealt = (
        keyed.join(crowded, ["mask", "bits"], "left")
        .withColumn("chunks", F.coalesce("chunks", F.lit(1)))
        .withColumn("chunk", chunk)
        .select("print", F.explode(cells).alias("cell"), "mask", "bits")
        .select(F.xxhash64("mask", "bits", "cell").alias("cell"), "print")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cell = rows["cell"].to_numpy()
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            rest = rows.iloc[whole:]
            yield linked(rows.iloc[:whole])
        if rest is not None:
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["print"].to_numpy()
        left, right = links_in_cells(rows["cell"].to_numpy(), values.view(np.uint64), radius)
        return pd.DataFrame({"a": values[left], "b": values[right]})

    return dealt.repartition("cell").sortWithinPartitions("cell", "print").mapInPandas(run, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, text_key, fingerprint (16 hex digits), component_id and component.

    ``component_id`` is the smallest doc_id that links of at most ``radius``
    differing bits reach, the document's own included; it is NULL only where
    no document of the component has an id.  Different texts may share an id,
    so two components can have the same ``component_id``; ``component``, the
    least fingerprint of each as a signed number, always tells them apart.  A
    NULL or wordless text has fingerprint zero and is linked like any other.
    Repeated rows stay, each with the same answer; other columns are ignored.
    """
    rows = staged(fingerprinted(docs, shingle, id_col, text_col))
    prints = staged(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    joined = components(near_links(prints, radius))
    labelled = prints.join(joined, prints["print"] == joined["node"], "left").select("print", "first_id", F.coalesce("component", "print").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(smallest, "component").select("print", "component_id", "component")
    return rows.join(named, "print").select("doc_id", "text_key", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "component")


def one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are left when one document of each near-duplicate group stays.

    The one with the smallest doc_id stays (rows without an id come last, then
    the text's hash decides); repeated rows count as copies.
    """
    groups = near_duplicate_groups(docs, shingle, radius, id_col, text_col)
    best = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("best"))
    kept = best.select(F.struct("best.no_id", F.coalesce("best.doc_id", F.lit(0)).alias("id"), "best.text_key").alias("__row"))
    own = F.struct(F.col(id_col).isNull().alias("no_id"), F.coalesce(F.col(id_col).cast("bigint"), F.lit(0)).alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("text_key"))
    return docs.withColumn("__row", own).join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
