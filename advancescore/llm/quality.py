"""Text quality rules: repetition counts and zstandard compression bands.

Repetitive text compresses far better than prose and random or encoded text
hardly compresses at all, so a document is kept only when its compression
ratio lies inside a band.  Short texts compress worse than long ones, so each
length has its own band, and long documents are also judged by their fixed
chunks, which shows junk that fills only part of a document.  The chunks are
cut once from the beginning and once from the end, so that every byte counts
and junk weighs the same at either end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advancescore.session import with_bounded_batches

#: (bytes up to, lowest ratio, highest ratio): compressed size over raw size that prose of this length keeps within.
BANDS = (
    (256, 0.30, 1.15),
    (512, 0.25, 0.90),
    (1024, 0.20, 0.80),
    (4096, 0.17, 0.72),
    (16384, 0.15, 0.66),
    (float("inf"), 0.08, 0.62),
)
CHUNK_BYTES = 4096
#: Highest share of a document's full chunks that may lie outside the band of their length.
CHUNK_SHARE = 0.5
WINDOW = 8
WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

SCHEMA = (
    "doc_id string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, ratio double, chunks bigint, chunks_outside bigint"
)


def words_in_repeated_windows(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words occurring at least twice; ``window`` is a power of two.

    Runs are named exactly: equal pairs of names get one new name, which
    doubles the length that a name covers until it reaches the window.
    """
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    names = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)
    width = 1
    while width < window:
        pairs = names[:-width] * (int(names.max()) + 1) + names[width:]
        _, names, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(names):
            return 0
        width *= 2
    starts = np.flatnonzero(counts[names] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def band(n_bytes: int, bands=BANDS) -> tuple[float, float]:
    return next((low, high) for most, low, high in bands if n_bytes <= most)


def compression(data: bytes, compressor: zstandard.ZstdCompressor, chunk_bytes: int, bands) -> tuple[float, int, int, bool]:
    """Ratio of the whole text, its full chunks, those outside their band, and the verdict.

    Of the chunks cut from the beginning and those cut from the end, the ones
    with more outside count.
    """
    if not data:
        return 1.0, 0, 0, False
    ratio = len(compressor.compress(data)) / len(data)
    low, high = band(len(data), bands)
    chunk_low, chunk_high = band(chunk_bytes, bands)
    chunks, rest = divmod(len(data), chunk_bytes) if len(data) > chunk_bytes else (0, 0)

    def outside_from(start: int) -> int:
        cut = (data[i : i + chunk_bytes] for i in range(start, start + chunks * chunk_bytes, chunk_bytes))
        return sum(not chunk_low <= len(compressor.compress(c)) / chunk_bytes <= chunk_high for c in cut)

    outside = max(map(outside_from, {0, rest}))
    return ratio, chunks, outside, low <= ratio <= high and outside <= CHUNK_SHARE * chunks


def judge(text: str | None, compressor: zstandard.ZstdCompressor, chunk_bytes: int = CHUNK_BYTES, bands=BANDS) -> tuple:
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip(WHITE_SPACE)]
    repeated = words_in_repeated_windows(words)
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    ratio, chunks, outside, inside = compression(data, compressor, chunk_bytes, bands)
    return (
        len(words),
        len(data.translate(None, WHITE_SPACE).decode("utf-8", "replace")),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        failed,
        inside and not failed,
        ratio,
        chunks,
        outside,
    )


def compression_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = CHUNK_BYTES, bands=BANDS) -> DataFrame:
    """One row per document with its repetition counts, compression ratios and the verdict ``kept``.

    A document is dropped when it has under 20 words, when over 30 % of its
    words lie in repeated 8-word runs, when its compression ratio is outside
    the band of its length, or when over half of its full chunks, cut from
    either end, are outside theirs.  A NULL text counts as empty and is dropped; a NULL id stays NULL;
    repeated rows are judged alike; other columns are ignored.
    """
    columns = re.findall(r"(\w+) \w+(?:, |$)", SCHEMA)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows = [judge(t, compressor, chunk_bytes, bands) for t in batch["text"]]
            out = pd.DataFrame(rows, columns=columns[1:])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    # ids pass through Python as text: pandas would turn a column with NULLs into floats
    rows = docs.select(F.col(id_col).cast("bigint").cast("string").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return with_bounded_batches(rows).mapInPandas(run, SCHEMA).withColumn("doc_id", F.col("doc_id").cast("bigint"))
