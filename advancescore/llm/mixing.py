"""Mixing sources to target weights by Poisson replication.

Each source gets the repetition rate that brings its share of the text to its
target.  A document is repeated by a Poisson number with that mean, found by
inverting the distribution at a uniform number hashed from the document, so
fractional rates hold on average, and a repeated task draws the same numbers.
The copies are then dealt out and ordered by a hash: a global shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advancescore.llm.literals import literal_table

#: Means above this are drawn as the sum of several Poisson numbers with an equal part of the mean each.
MOST_MEAN = 16.0


def poisson_steps(mean: float) -> list[float]:
    """The cumulative distribution at 0, 1, 2, ..., up to where a double no longer tells it from 1."""
    chance = total = math.exp(-mean)
    steps = [total]
    while total < 1 - 2**-53 and len(steps) < 20 + 8 * mean:
        chance *= mean / len(steps)
        total += chance
        steps.append(total)
    return steps


def repetition_rates(sizes: Mapping[str | None, int], weights: Mapping[str, float], epochs: float) -> dict[str | None, float]:
    """Mean repetitions per source; None stands for all sources without a weight, which share what the others leave.

    Weights of sources without text have no effect; the others are scaled to sum to 1.
    """
    total = sum(sizes.values())
    shares = {s: weights.get(s, 0.0) if s is not None else max(0.0, 1 - sum(weights.values())) for s, size in sizes.items() if size}
    whole = sum(shares.values())
    return {s: epochs * total * shares[s] / whole / size if size and whole else 0.0 for s, size in sizes.items()}


def _uniform(key: Column, draw: Column) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(key, draw), 11) + 0.5) / float(2**53)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float],
    epochs: float = 1.0,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` repeated so that each source's share of the UTF-8 bytes comes to its weight, in shuffled order.

    The result has the columns of ``docs`` and ``copy``, which numbers a
    document's copies from 1; a column of that name is replaced.  ``epochs``
    is the expected size of the result over that of the input.  NULL sources
    belong to those without a weight.  Rows equal in id and text draw the same
    number; documents of a source without any text are left out.
    """
    text = F.col(text_col).cast("string")
    listed = F.when(F.col(source_col).isin(*weights), F.col(source_col)) if weights else F.lit(None).cast("string")
    found = docs.select(listed.alias("source"), F.octet_length(text).alias("size")).groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("size"))
    rates = repetition_rates({r["source"]: r["size"] for r in found.collect()}, weights, epochs)
    rows = []
    for source, rate in rates.items():
        draws = max(1, math.ceil(rate / MOST_MEAN))
        rows.append({"__listed": source is not None, "__source": source or "", "__draws": draws, "__steps": poisson_steps(rate / draws)})
    table = literal_table(docs.sparkSession, rows, "__listed boolean, __source string, __draws int, __steps array<double>")
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("__draws")),
        F.lit(0),
        lambda n, draw: n + F.size(F.filter("__steps", lambda step: step < _uniform(F.col("__key"), draw))),
    )
    keyed = docs.withColumns({"__key": F.xxhash64(F.lit(seed), F.col(id_col), text), "__listed": listed.isNotNull(), "__source": F.coalesce(listed, F.lit(""))})
    # one row per weight and one more, so the size of the broadcast side is that of a parameter
    repeats = keyed.join(F.broadcast(table), ["__listed", "__source"]).withColumn("__n", drawn).where("__n > 0")
    copies = repeats.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__n")))).withColumn("__place", F.xxhash64("__key", "copy"))
    names = [c for c in docs.columns if c != "copy"]
    return copies.select(*names, "copy", "__place").repartition("__place").sortWithinPartitions("__place").drop("__place")
