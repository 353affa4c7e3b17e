"""Audits and profiles of the stored extracts and of the wide subscriber table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advancescore.operators import profile as P
from advancescore.operators.columns import numeric_columns
from advancescore.operators.metrics import area_under_roc_by_group
from advancescore.plans.assembly import subscriber_table
from advancescore.plans.monthly import call_source, loan_source, topup_source
from advancescore.plans.periods import THREE_MONTHS
from advancescore.session import staged
from advancescore.sources.tables import SUBSCRIBER_TABLES, TABLE_KEYS, read_table


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of each input of the subscriber-table assembly and of its result.

    All counts follow from how many rows each input has per subscriber, so
    every extract is read once, for its key and month alone, and nothing is
    joined: a key's rows in a full outer join are the product of its rows in
    the inputs that have it, while rows without a key stay single.
    """
    widened = {
        "call_wide": call_source(read_table(spark, tables_dir, "call_usage", months=THREE_MONTHS.values())),
        "loan_refund_wide": loan_source(read_table(spark, tables_dir, "loan_history", months=THREE_MONTHS.values())),
        "scratch_wide": topup_source(read_table(spark, tables_dir, "topups", months=THREE_MONTHS.values())),
    }
    as_stored = ("revenue_2019", "revenue_2020", "loan_outcomes", "subscriber_info")
    keys = {name: source.kept_rows().select(F.col(source.key).alias("ISDN")) for name, source in widened.items()}
    keys |= {name: read_table(spark, tables_dir, name).select(F.col("isdn").alias("ISDN")) for name in as_stored}
    rows = reduce(DataFrame.union, [df.select("ISDN", F.lit(name).alias("input")) for name, df in keys.items()])
    per_key = rows.groupBy("ISDN").agg(*[F.expr(f"count_if(input = '{name}') AS {name}") for name in keys])
    # widening leaves one row per key, NULL being one
    per_key = per_key.withColumns({name: F.least(F.col(name), F.lit(1)) for name in widened})

    def joined(*names: str) -> str:
        product, single = " * ".join(f"greatest({n}, 1)" for n in names), " + ".join(names)
        return f"CASE WHEN ISDN IS NULL OR {single} = 0 THEN {single} ELSE {product} END"

    counts = {name: name for name in (*widened, "loan_outcomes", "subscriber_info")}
    counts |= {"revenue_wide": joined("revenue_2019", "revenue_2020"), "subscriber_wide": joined(*keys)}
    totals = per_key.agg(*[F.expr(f"coalesce(sum({rows_of}), 0) AS {name}") for name, rows_of in counts.items()])
    return totals.select(F.inline(F.array(*[F.struct(F.lit(name).alias("TABLE_NAME"), F.col(name).alias("ROW_COUNT")) for name in counts])))


def distinct_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct subscriber keys per stored table, NULL counting as one value."""
    parts = [
        P.distinct_keys(read_table(spark, tables_dir, t), TABLE_KEYS[t]).select(
            F.lit(t).alias("TABLE_NAME"), "DISTINCT_KEYS"
        )
        for t in SUBSCRIBER_TABLES
    ]
    return P._union(parts)


def key_uniqueness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored table: rows, NULL-key rows, distinct and repeated keys, fully repeated rows."""
    parts = [
        P.key_audit(read_table(spark, tables_dir, t), TABLE_KEYS[t]).select(F.lit(t).alias("TABLE_NAME"), "*")
        for t in SUBSCRIBER_TABLES
    ]
    return P._union(parts)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the wide subscriber table."""
    return P.null_counts(subscriber_table(spark, tables_dir))


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric summary of the wide subscriber table with exact interpolated quartiles."""
    return P.numeric_profile(subscriber_table(spark, tables_dir), exact=True)


def numeric_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric summary of the wide subscriber table with approximate quartiles (bounded memory)."""
    return P.numeric_profile(subscriber_table(spark, tables_dir), exact=False)


def separation(df: DataFrame, amount: str = "AMOUNT", status: str = "STATUS") -> DataFrame:
    """How well each numeric column alone separates good from bad requests (rows with a positive ``amount``).

    One row per column with the area under its ROC curve, ranked by the
    distance from 0.5; a column without values, or with one outcome only, has
    neither area nor rank.
    """
    names = numeric_columns(df, exclude=[status])
    cells = [F.struct(F.lit(n).alias("MEASURE"), F.col(n).cast("double").alias("value")) for n in names]
    outcome = F.coalesce(F.col(status) == 1, F.lit(False)).cast("int").alias("outcome")
    areas = area_under_roc_by_group(df.where(F.col(amount) > 0).select(outcome, F.inline(F.array(*cells))), "MEASURE", "outcome", "value")
    measures = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("MEASURE"))
    distance = "round(abs(AUROC - 0.5), 9)"
    return measures.join(areas, "MEASURE", "left").selectExpr(
        "MEASURE",
        "coalesce(N_POSITIVE, 0) AS N_POSITIVE",
        "coalesce(N_NEGATIVE, 0) AS N_NEGATIVE",
        "AUROC",
        f"CASE WHEN AUROC IS NOT NULL THEN rank() OVER (ORDER BY {distance} DESC NULLS LAST) END AS MEASURE_RANK",
    )


def measure_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric measures of the wide subscriber table, ranked by how well each separates the outcomes of requests."""
    return separation(subscriber_table(spark, tables_dir))


DRIFT_MONTHS = ("2019-11-01", "2019-12-01", "2020-01-01", "2020-02-01")


def drift(values: DataFrame, population: int, measures: Sequence[str], months: Sequence[str]) -> DataFrame:
    """How far each measure's distribution moved from every month to the next, over a fixed ``population``.

    ``values`` has one row (MEASURE, MONTH, v) per subscriber with anything to
    add up; all others have 0.  DISTANCE is the largest difference between the
    two months' cumulative shares.  Only how often a value occurs is kept, and
    running differences are taken in ranges of values, so no task holds a measure.
    """
    dates = [F.lit(m).cast("date") for m in months]
    counts = staged(values.groupBy("MEASURE", "MONTH", "v").agg(F.count(F.lit(1)).alias("n")))
    every = values.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, measures))).alias("MEASURE")).select("MEASURE", F.explode(F.array(*dates)).alias("MONTH"))
    given = counts.groupBy("MEASURE", "MONTH").agg(F.sum("n").alias("given"))
    absent = every.join(given, ["MEASURE", "MONTH"], "left").select("MEASURE", "MONTH", F.lit(0).cast("bigint").alias("v"), (population - F.coalesce("given", F.lit(0))).alias("n"))
    next_month = F.element_at(F.create_map(*[m for pair in zip(dates, dates[1:]) for m in pair]), F.col("MONTH"))
    sides = F.array(F.struct(F.col("MONTH").alias("MONTH"), F.lit(1).alias("side")), F.struct(next_month.alias("MONTH"), F.lit(-1).alias("side")))
    both = counts.unionByName(absent).select("MEASURE", "v", "n", F.inline(sides)).where(F.col("MONTH").isin(dates[1:]))
    steps = both.groupBy("MEASURE", "MONTH", "v").agg(
        F.expr("sum(n * side) AS change"), F.expr("coalesce(sum(n * v) FILTER (WHERE side = 1), 0) AS now"), F.expr("coalesce(sum(n * v) FILTER (WHERE side = -1), 0) AS before")
    )
    ranged = staged(steps.orderBy("MEASURE", "MONTH", "v").withColumn("_range", F.spark_partition_id()))
    below = Window.partitionBy("MEASURE", "MONTH").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("MEASURE", "MONTH", "_range").agg(F.sum("change").alias("size")).select("MEASURE", "MONTH", "_range", F.coalesce(F.sum("size").over(below), F.lit(0)).alias("below"))
    within = Window.partitionBy("MEASURE", "MONTH", "_range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    # one row per measure, month and range that it lies in
    placed = ranged.withColumn("upto", F.sum("change").over(within)).join(F.broadcast(offsets), ["MEASURE", "MONTH", "_range"])
    return placed.groupBy("MEASURE", "MONTH").agg(
        (F.sum("now") / population).alias("MEAN"), (F.sum("before") / population).alias("PREVIOUS_MEAN"), (F.max(F.abs(F.col("below") + F.col("upto"))) / population).alias("DISTANCE")
    )


def measure_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each activity measure's distribution over all known subscribers moved from month to month."""
    tables = {name: read_table(spark, tables_dir, name) for name in ("call_usage", "topups", "revenue_2019", "revenue_2020", "loan_history")}
    cells = {
        "call_usage": ("month", {"TOTAL_CALL_OG": "total_call_og", "TOTAL_DURATION_OG": "total_duration_og"}),
        "topups": ("month", {"TOTAL_SCRATCH": "total_scratch", "TOTAL_SCRATCH_VALUE": "total_scratch_value"}),
        "loan_history": ("date_trunc", {c.upper(): c for c in ("loan", "loan_money", "refund", "refund_money")}),
    }
    parts = []
    for name, (time, measures) in cells.items():
        structs = [f"struct('{measure}' AS MEASURE, {time} AS at, {column} AS v)" for measure, column in measures.items()]
        parts.append(tables[name].selectExpr(f"{TABLE_KEYS[name]} AS ISDN", f"inline(array({', '.join(structs)}))").where("at = trunc(at, 'month')"))
    for name, columns in (("revenue_2019", ("201911", "201912")), ("revenue_2020", ("202001", "202002"))):
        structs = [f"struct('REVENUE' AS MEASURE, DATE '{m[:4]}-{m[4:]}-01' AS at, revenue_{m} AS v)" for m in columns]
        parts.append(tables[name].selectExpr("isdn AS ISDN", f"inline(array({', '.join(structs)}))"))
    rows = reduce(DataFrame.union, [p.select("ISDN", "MEASURE", F.col("at").cast("date").alias("MONTH"), F.col("v").cast("bigint").alias("v")) for p in parts])
    known = reduce(DataFrame.union, [df.select(F.col(TABLE_KEYS[name]).alias("ISDN")) for name, df in tables.items()])
    population = known.where("ISDN IS NOT NULL").distinct().count()
    months = [F.lit(m).cast("date") for m in DRIFT_MONTHS]
    measures = [m for _, own in cells.values() for m in own] + ["REVENUE"]
    # one row per subscriber and month goes through the shuffle, not one for each measure
    sums = [F.expr(f"sum(v) FILTER (WHERE MEASURE = '{m}') AS {m}") for m in measures]
    monthly = rows.where(F.col("ISDN").isNotNull() & F.col("MONTH").isin(months)).groupBy("ISDN", "MONTH").agg(*sums)
    summed = monthly.unpivot("MONTH", measures, "MEASURE", "v").where("v IS NOT NULL")
    return drift(summed, population, measures, DRIFT_MONTHS)
