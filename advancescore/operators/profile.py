"""Table profiles: row counts, key audits, missing values, numeric summaries.

Each profile reads its table once, in an aggregate over rows unpivoted with
``inline`` - no per-column jobs and nothing collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from advancescore.operators.columns import numeric_columns
from advancescore.session import staged


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def row_counts(named: Mapping[str, DataFrame]) -> DataFrame:
    """``TABLE_NAME, ROW_COUNT`` for each named table (repeated and NULL-key rows included)."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("ROW_COUNT")).select(F.lit(n).alias("TABLE_NAME"), "ROW_COUNT") for n, df in named.items()]
    )


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Number of distinct key values, NULL counting as one more value when present."""
    return df.agg(
        (F.countDistinct(key) + F.coalesce(F.max(F.col(key).isNull().cast("int")), F.lit(0))).cast("long").alias(
            "DISTINCT_KEYS"
        )
    )


def key_audit(df: DataFrame, key: str) -> DataFrame:
    """How far ``key`` is from unique: NULL keys, repeated keys, fully repeated rows.

    Whole rows are grouped first (NULLs equal to NULLs), then the distinct rows
    are grouped by key; both aggregates combine map-side, so a hot key costs
    one partial row per partition.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = rows.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    k = F.col(key)
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("ROWS"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("NULL_KEY_ROWS"),
        F.count(k).alias("DISTINCT_KEYS"),
        F.count(F.when(k.isNotNull() & (F.col("_rows") > 1), True)).alias("REPEATED_KEYS"),
        F.max(F.when(k.isNotNull(), F.col("_rows"))).cast("long").alias("MAX_ROWS_PER_KEY"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_distinct"), F.lit(0))).cast("long").alias(
            "REPEATED_ROWS"
        ),
    )


def _missing(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column, one row per column."""
    names = df.columns
    wide = df.agg(*[F.count(F.when(_missing(df, n), True)).alias(f"c{i}") for i, n in enumerate(names)])
    cells = [F.struct(F.lit(n).alias("COLUMN_NAME"), F.col(f"c{i}").alias("NULL_COUNT")) for i, n in enumerate(names)]
    return wide.select(F.inline(F.array(*cells)))


def value_counts(long: DataFrame, group: str = "COLUMN_NAME", value: str = "v") -> DataFrame:
    """How often each ``value`` occurs per ``group`` (column ``_n``), sorted by both, computed once and kept for later reads.

    ``_range`` numbers the ranges that the sort deals the rows to.  NULL
    counts as a value, so a group without any other one stays visible.
    """
    counts = long.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    return staged(counts.orderBy(group, value).withColumn("_range", F.spark_partition_id()))


def count_statistics(
    counts: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75), group: str = "COLUMN_NAME", value: str = "v"
) -> DataFrame:
    """COUNT, MEAN, sample deviation STD, MIN, MAX and exact quantiles ``q<i>`` per group of a ``value_counts`` table.

    A quantile at ``p`` interpolates between the order statistics at ranks
    ``floor(p (n - 1))`` and the next one.  Ranks come from running counts,
    taken within each range in parallel and offset by the totals of the lower
    ranges, so no task holds all values of a group.
    """
    n = F.when(F.col(value).isNotNull(), F.col("_n")).otherwise(0)
    totals = counts.groupBy(group, "_range").agg(
        F.sum(n).alias("_size"), F.sum(F.col(value) * n).alias("_sum"), F.min(value).alias("_min"), F.max(value).alias("_max")
    )
    whole = Window.partitionBy(group)
    below = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    count = F.sum("_size").over(whole)
    offsets = totals.select(
        group,
        "_range",
        F.coalesce(F.sum("_size").over(below), F.lit(0)).alias("_below"),
        count.alias("COUNT"),
        (F.sum("_sum").over(whole) / F.nullif(count, F.lit(0))).alias("MEAN"),
        F.min("_min").over(whole).alias("MIN"),
        F.max("_max").over(whole).alias("MAX"),
    )
    within = Window.partitionBy(group, "_range").orderBy(F.col(value).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_upto", F.sum(n).over(within)).withColumn("_own", n)
    # one row per group and range that it lies in
    placed = ranked.join(F.broadcast(offsets), [group, "_range"])
    picks, quantiles = [], []
    for i, p in enumerate(probs):
        rank = F.lit(float(p)) * (F.col("COUNT") - 1)
        for k in (0, 1):
            wanted = F.least(F.floor(rank) + k, F.col("COUNT") - 1) - F.col("_below")
            picks.append(F.max(F.when((F.col("_upto") - F.col("_own") <= wanted) & (wanted < F.col("_upto")), F.col(value))).alias(f"_v{i}_{k}"))
        picks.append(F.max(rank - F.floor(rank)).alias(f"_f{i}"))
        quantiles.append((F.col(f"_v{i}_0") + F.col(f"_f{i}") * (F.col(f"_v{i}_1") - F.col(f"_v{i}_0"))).alias(f"q{i}"))
    spread = F.sum(F.col("_own") * F.pow(F.col(value) - F.col("MEAN"), F.lit(2)))
    same = [F.max(c).alias(c) for c in ("COUNT", "MEAN", "MIN", "MAX")]
    picked = placed.groupBy(group).agg(*same, spread.alias("_spread"), *picks)
    deviation = F.when(F.col("COUNT") > 1, F.sqrt(F.col("_spread") / (F.col("COUNT") - 1)))
    return picked.select(group, "COUNT", "MEAN", deviation.alias("STD"), "MIN", "MAX", *quantiles)


def numeric_profile(
    df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True, accuracy: int = 10000
) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of every numeric column.

    Values that are NULL or NaN are left out.  The table is read once and
    unpivoted on the fly into (column, value) pairs, of which only how often
    each occurs is kept; all figures come from these counts.  Quartiles
    interpolate between order statistics at ``p (n - 1)``.  With
    ``exact=False`` they are ``percentile_approx`` with relative rank error
    ``1 / accuracy``, from a single aggregate.

    A column without values still gets a row (COUNT 0, NULL elsewhere).
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    cells = [
        F.struct(
            F.lit(n).alias("COLUMN_NAME"),
            F.when(~_missing(df, n), F.col(f"`{n}`").cast("double")).alias("v"),
        )
        for n in cols
    ]
    long = df.select(F.inline(F.array(*cells)))
    names = ("Q25", "Q50", "Q75")
    if exact:
        stats = count_statistics(value_counts(long)).withColumnsRenamed({f"q{i}": n for i, n in enumerate(names)})
    else:
        quartiles = F.percentile_approx("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
        stats = long.groupBy("COLUMN_NAME").agg(
            F.count("v").alias("COUNT"),
            F.avg("v").alias("MEAN"),
            F.stddev_samp("v").alias("STD"),
            F.min("v").alias("MIN"),
            F.max("v").alias("MAX"),
            quartiles.alias("_q"),
        ).select("*", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
    return stats.select("COLUMN_NAME", "COUNT", "MEAN", "STD", "MIN", "Q25", "Q50", "Q75", "MAX")
