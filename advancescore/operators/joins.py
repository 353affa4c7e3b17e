"""Equi-joins on the subscriber key with plain join semantics.

Keys are never checked for uniqueness: a key with rows in several inputs gives
the product of its row counts, and NULL keys never match, so every NULL-key
row stays a row of its own.

A chain of N full outer joins re-shuffles the growing result after every join,
because the output key ``coalesce(left.key, right.key)`` carries no known
partitioning.  ``outer_join_many`` plans the same result as a key *spine*
instead: the distinct non-NULL keys of all inputs (one shuffle of the key
column only), left-joined to each input.  Left outer joins keep the spine's
hash partitioning, so each input is shuffled at most once - and not at all
when it is itself the output of an aggregate on the key - and the wide result
is never re-shuffled.  For a key ``k`` with ``c_i`` rows in input ``i`` both
plans give ``prod(max(c_i, 1))`` rows.  NULL-key rows are appended unchanged,
with the other inputs' columns NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _output_columns(dfs: Sequence[DataFrame], key: str) -> list[str]:
    cols = [key]
    for df in dfs:
        for c in df.columns:
            if c != key:
                if c in cols:
                    raise ValueError(f"column {c!r} appears in more than one input")
                cols.append(c)
    return cols


def key_spine(dfs: Sequence[DataFrame], key: str, marks: Sequence[bool] | None = None) -> DataFrame:
    """Distinct non-NULL keys of all inputs.

    With ``marks``, also a boolean ``_marked`` column: whether the key occurs
    in at least one input whose mark is true.
    """
    if marks is None:
        parts = [df.select(key).where(F.col(key).isNotNull()) for df in dfs]
        return _union_all(parts).distinct()
    parts = [
        df.select(key, F.lit(m).alias("_marked")).where(F.col(key).isNotNull()) for df, m in zip(dfs, marks)
    ]
    return _union_all(parts).groupBy(key).agg(F.max("_marked").alias("_marked"))


def outer_join_many(dfs: Sequence[DataFrame], key: str = "ISDN") -> DataFrame:
    """Full outer join of all inputs on ``key``, one key column, nothing filled."""
    if not dfs:
        raise ValueError("outer_join_many needs at least one input")
    cols = _output_columns(dfs, key)
    if len(dfs) == 1:
        return dfs[0].select(*cols)
    keyed = [df.where(F.col(key).isNotNull()) for df in dfs]
    if len(dfs) == 2:
        out = keyed[0].join(keyed[1], key, "full")
    else:
        out = key_spine(dfs, key)
        for df in keyed:
            out = out.join(df, key, "left")
    # rows without a key match nothing; joined, they would all be shuffled to one task
    null_rows = _union_all([df.where(F.col(key).isNull()) for df in dfs])
    return _union_all([out.select(*cols), null_rows]).select(*cols)


def inner_join(left: DataFrame, right: DataFrame, key: str = "ISDN") -> DataFrame:
    """Rows whose key occurs on both sides; repeated keys multiply, NULLs never match."""
    return left.join(right, key, "inner")
