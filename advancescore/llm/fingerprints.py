"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases whose borders depend only on the symbols next
to them: deterministic coin tossing gives each symbol a small label from the
lowest bit in which it differs from its left neighbour, and a phrase begins
at each local maximum of the labels.  Phrases get names by hashing and are
parsed again, level by level, so a passage that occurs in two texts yields
the same names inside it wherever it stands.  Levels follow each other until
one phrase is left.  The names of the upper levels, and of all levels where a text has few,
reduced to the least name in each of a fixed number of slots, are the fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from advancescore.session import with_bounded_batches

SLOTS = 64
#: Names of this level and above enter the fingerprint; a level-3 phrase covers about 35 bytes.
FIRST_LEVEL = 3
#: Names of a lower level enter too if the text has at most this many there, so short texts can be alike in part.
FEW_NAMES = 24
#: Hex digits kept of each slot.
SLOT_HEX = 4

_ONE = np.uint64(1)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _coin_table(size: int) -> np.ndarray:
    """Label of a symbol under ``size`` with a given left neighbour, for one round of coin tossing."""
    left, own = np.meshgrid(np.arange(size), np.arange(size), indexing="ij")
    differ = left ^ own
    bit = np.bitwise_count((differ & -differ) - 1) * (differ > 0)
    return (2 * bit + ((own >> bit) & 1)).astype(np.uint8).ravel()


_BYTE_COINS = _coin_table(256)
_LABEL_COINS = _coin_table(128)
_BYTE_NAMES = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN) | _ONE


def _toss(symbols: np.ndarray, first: np.ndarray, coins: np.ndarray, bits: int) -> np.ndarray:
    """One round over small symbols; the first symbol of a text has the neighbour 0."""
    pair = symbols.astype(np.uint16)
    pair[1:] |= symbols[:-1].astype(np.uint16) << np.uint16(bits)
    pair[first] = symbols[first]
    return coins[pair]


def _toss_names(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One round over 64-bit names."""
    differ = names.copy()
    differ[1:] ^= names[:-1]
    differ[first] = names[first]
    bit = np.bitwise_count((differ & (~differ + _ONE)) - _ONE) & np.uint8(63)
    return 2 * bit + ((names >> bit) & _ONE).astype(np.uint8)


def parse_level(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of many texts at once, and where each text's phrases begin.

    ``symbols`` (bytes, or 64-bit names of the level below) are those of all
    texts one after another and ``first`` the index of each text's first one;
    no text is empty.  A run of one symbol counts as a single symbol.
    """
    is_first = np.zeros(len(symbols), dtype=bool)
    is_first[first] = True
    new = is_first.copy()
    new[1:] |= symbols[1:] != symbols[:-1]
    at = np.flatnonzero(new)
    runs = np.diff(at, append=len(symbols))
    is_first, symbols = is_first[at], symbols[at]
    first = np.flatnonzero(is_first)
    if symbols.dtype == np.uint8:
        labels, names = _toss(symbols, first, _BYTE_COINS, 8), _BYTE_NAMES[symbols]
    else:
        labels, names = _toss(_toss_names(symbols, first), first, _LABEL_COINS, 7), symbols
    for _ in range(2):
        labels = _toss(labels, first, _LABEL_COINS, 7)
    repeated = np.flatnonzero(runs > 1)
    names[repeated] = mix(names[repeated] + runs[repeated].astype(np.uint64) * _GOLDEN)
    peak = is_first.copy()
    peak[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~is_first[2:]
    starts = np.flatnonzero(peak)
    place = np.arange(len(names)) - np.repeat(starts, np.diff(starts, append=len(names)))
    placed = names * (_GOLDEN + (place << 1).astype(np.uint64))
    placed ^= placed >> np.uint64(29)
    return mix(np.add.reduceat(placed, starts)), np.flatnonzero(is_first[starts])


def fingerprint_batch(texts: list[str], slots: int = SLOTS, first_level: int = FIRST_LEVEL) -> list[str]:
    """A fingerprint per text, as hexadecimal digits; equal texts have equal ones.

    Each name belongs to one of the slots (a power of two) by its upper bits
    and each slot keeps its least name; a slot without names has all bits set.
    """
    data = [t.encode("utf-8", "replace") for t in texts]
    filled = np.array([i for i, d in enumerate(data) if d], dtype=np.int64)
    least = np.full(len(texts) * slots, np.iinfo(np.uint64).max, dtype=np.uint64)
    slot_bits = slots.bit_length() - 1
    names = np.frombuffer(b"".join(data), dtype=np.uint8)
    counts = np.array([len(data[i]) for i in filled], dtype=np.int64)
    level = 0
    while len(filled):  # every level has fewer phrases than the one below
        level += 1
        names, first = parse_level(names, np.cumsum(counts) - counts)
        counts = np.diff(first, append=len(names))
        top = counts == 1
        owner = np.repeat(filled, counts)
        into = slice(None) if level >= first_level else np.repeat(counts <= FEW_NAMES, counts)
        slot = (names[into] >> np.uint64(64 - slot_bits)).astype(np.int64)
        np.minimum.at(least, owner[into] * slots + slot, names[into] << np.uint64(slot_bits))
        names, filled, counts = names[np.repeat(~top, counts)], filled[~top], counts[~top]
    digits = (least >> np.uint64(slot_bits)).astype(">u2").tobytes().hex()
    width = SLOT_HEX * slots
    return [digits[k * width : (k + 1) * width] for k in range(len(texts))]


def likeness(a: str, b: str) -> float:
    """Share of equal slots among those that either fingerprint fills: about the share of names the texts have in common."""
    x, y = (np.frombuffer(bytes.fromhex(f), dtype=">u2") for f in (a, b))
    used = (x != 0xFFFF) | (y != 0xFFFF)
    return float(np.mean(x[used] == y[used])) if used.any() else 1.0


def in_batches(texts: list[str], most_chars: int = 400_000) -> Iterator[tuple[int, int]]:
    """Consecutive (start, end) ranges of ``texts`` that hold about ``most_chars`` characters each, or one long text."""
    start = held = 0
    for i, t in enumerate(texts):
        if held and held + len(t) > most_chars:
            yield start, i
            start, held = i, 0
        held += len(t)
    if start < len(texts):
        yield start, len(texts)


def fingerprints(texts: list[str | None], slots: int = SLOTS, first_level: int = FIRST_LEVEL) -> list[str]:
    """Fingerprints of any number of texts in bounded memory; a NULL text counts as empty."""
    texts = [t or "" for t in texts]
    return [f for a, b in in_batches(texts) for f in fingerprint_batch(texts[a:b], slots, first_level)]


@F.pandas_udf(StringType())
def fingerprint_of(texts: pd.Series) -> pd.Series:
    """The fingerprint of a text column; NULL counts as empty, whose fingerprint has all bits set."""
    return pd.Series(fingerprints(texts.tolist()))


@F.pandas_udf(DoubleType())
def likeness_of(one: pd.Series, other: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns, from 0 to 1."""
    return pd.Series([likeness(a, b) for a, b in zip(one, other, strict=True)], dtype="float64")


def add_fingerprints(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``df`` with fingerprints in place of text columns; ``columns`` maps text columns to new names.

    All other columns stay, but for those that have one of the new names.
    Rows may repeat and any column may be NULL.
    """
    others = [c for c in df.columns if c not in columns and c not in columns.values()]
    return with_bounded_batches(df).select(*others, *[fingerprint_of(F.col(text).cast("string")).alias(name) for text, name in columns.items()])
