"""Monthly extracts widened to one row per subscriber (three-period layout).

Each job reads one stored extract, binds its columns the way the extract is
delivered (by header name for calls, by position for the others), and widens
three months into suffixed columns with one conditional aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advancescore.operators.columns import fill_zero, rename_positional, select_drop
from advancescore.operators.joins import outer_join_many
from advancescore.operators.widen import PeriodSource, widen_by_period
from advancescore.plans.periods import THREE_MONTH_STARTS, THREE_MONTHS
from advancescore.sources.tables import read_table

CALL_MEASURES = {"TOTAL_CALL_OG": "total_call_og", "TOTAL_DURATION_OG": "total_duration_og"}
SCRATCH_MEASURES = {"TOTAL_SCRATCH": "TOTAL_SCRATCH", "TOTAL_SCRATCH_VALUE": "TOTAL_SCRATCH_VALUE"}
LOAN_MEASURES = {m: m for m in ("LOAN", "LOAN_MONEY", "REFUND", "REFUND_MONEY")}

# Positional column names of the delivered extracts.
TOPUP_NAMES = ("ISDN", "TOTAL_SCRATCH", "TOTAL_SCRATCH_VALUE", "DATE_ID", "MONTH")
LOAN_NAMES = ("ISDN", "DATE_TRUNC", "LOAN", "LOAN_MONEY", "REFUND", "REFUND_MONEY")
REVENUE_2019_NAMES = ("ISDN", "REVENUE_03", "REVENUE_02")
REVENUE_2020_NAMES = ("ISDN", "REVENUE_01", "REVENUE_202002")
OUTCOME_NAMES = ("ISDN", "AMOUNT", "STATUS")
INFO_RENAMES = {
    "isdn": "ISDN",
    "sex": "SEX",
    "sub_age": "SUB_AGE",
    "month_active": "MONTH_ACTIVE",
    "segment": "SEGMENT",
    "package_code": "PACKAGE_CODE",
}


def call_source(calls: DataFrame, periods: Mapping[str, str] = THREE_MONTHS) -> PeriodSource:
    """The call extract, bound by header name: key, month and the two outgoing measures."""
    picked = select_drop(calls, keep=["msisdn", "month", "total_call_og", "total_duration_og"])
    return PeriodSource(picked, "msisdn", "month", periods, CALL_MEASURES)


def topup_source(topups: DataFrame, periods: Mapping[str, str] = THREE_MONTHS) -> PeriodSource:
    """The top-up extract, bound by position; the day column is dropped."""
    named = select_drop(rename_positional(topups, TOPUP_NAMES), drop=["DATE_ID"])
    return PeriodSource(named, "ISDN", "MONTH", periods, SCRATCH_MEASURES)


def loan_source(history: DataFrame, periods: Mapping[str, str] = THREE_MONTH_STARTS) -> PeriodSource:
    """The loan history, bound by position; periods are exact month-start stamps."""
    return PeriodSource(rename_positional(history, LOAN_NAMES), "ISDN", "DATE_TRUNC", periods, LOAN_MEASURES)


def _widen(src: PeriodSource) -> DataFrame:
    return widen_by_period(src.df, src.key, src.period_col, src.periods, src.measures)


def widen_calls(calls: DataFrame, periods: Mapping[str, str] = THREE_MONTHS) -> DataFrame:
    """Outgoing call count and duration per subscriber and period."""
    return _widen(call_source(calls, periods))


def widen_topups(topups: DataFrame, periods: Mapping[str, str] = THREE_MONTHS) -> DataFrame:
    """Top-up card count and value per subscriber and period."""
    return _widen(topup_source(topups, periods))


def widen_loans(history: DataFrame, periods: Mapping[str, str] = THREE_MONTH_STARTS) -> DataFrame:
    """Advances and repayments per subscriber and period, by exact month-start stamp."""
    return _widen(loan_source(history, periods))


def merge_revenue(revenue_2019: DataFrame, revenue_2020: DataFrame) -> DataFrame:
    """Two yearly revenue extracts merged into ``REVENUE_02, REVENUE_03, REVENUE_01``.

    Full outer join on the key with plain join semantics, then NULL revenues
    become 0.  The 2020-02 column is discarded.
    """
    r19 = rename_positional(revenue_2019, REVENUE_2019_NAMES)
    r20 = select_drop(rename_positional(revenue_2020, REVENUE_2020_NAMES), drop=["REVENUE_202002"])
    joined = outer_join_many([r19, r20], "ISDN")
    return fill_zero(joined, never=["ISDN"]).select("ISDN", "REVENUE_02", "REVENUE_03", "REVENUE_01")


def loan_slice_counts(history: DataFrame, periods: Mapping[str, str] = THREE_MONTH_STARTS) -> DataFrame:
    """``SLICE, ROW_COUNT``: rows of each exact month-start slice of the loan history, in one aggregate."""
    named = rename_positional(history, LOAN_NAMES)
    ptype = named.schema["DATE_TRUNC"].dataType
    counts = named.agg(
        *[F.count(F.when(F.col("DATE_TRUNC") == F.lit(v).cast(ptype), 1)).alias(f"c{s}") for s, v in periods.items()]
    )
    cells = [F.struct(F.lit(str(v)).alias("SLICE"), F.col(f"c{s}").alias("ROW_COUNT")) for s, v in periods.items()]
    return counts.select(F.inline(F.array(*cells)))


def loan_slice_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the three loan-history month slices and of the widened result."""
    history = read_table(spark, tables_dir, "loan_history", months=THREE_MONTHS.values())
    result = widen_loans(history).agg(F.count(F.lit(1)).alias("ROW_COUNT")).select(
        F.lit("loan_refund_wide").alias("SLICE"), "ROW_COUNT"
    )
    return loan_slice_counts(history).unionByName(result)


# Queries over a folder of stored tables -------------------------------------------------


def call_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three months of outgoing calls per subscriber: ``TOTAL_CALL_OG_k``, ``TOTAL_DURATION_OG_k``."""
    return widen_calls(read_table(spark, tables_dir, "call_usage", months=THREE_MONTHS.values()))


def scratch_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three months of top-ups per subscriber: ``TOTAL_SCRATCH_k``, ``TOTAL_SCRATCH_VALUE_k``."""
    return widen_topups(read_table(spark, tables_dir, "topups", months=THREE_MONTHS.values()))


def loan_refund_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three months of advances and repayments per subscriber."""
    return widen_loans(read_table(spark, tables_dir, "loan_history", months=THREE_MONTHS.values()))


def revenue_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three months of revenue per subscriber from the two yearly extracts."""
    return merge_revenue(read_table(spark, tables_dir, "revenue_2019"), read_table(spark, tables_dir, "revenue_2020"))


def outer_join_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full outer join of the four widened tables (calls, loans, revenue, top-ups), unfilled."""
    return outer_join_many(
        [
            call_wide(spark, tables_dir),
            loan_refund_wide(spark, tables_dir),
            revenue_wide(spark, tables_dir),
            scratch_wide(spark, tables_dir),
        ],
        "ISDN",
    )


def vintages(loan_history: DataFrame) -> DataFrame:
    """Money lent and repaid by the month of a subscriber's first advance and the months since then.

    Rows are summed per subscriber and month first, so neither a repeated key
    nor the missing one gathers rows in one task.  Rows without a subscriber,
    or of one who never took an advance, form one group of their own.
    """
    monthly = loan_history.groupBy("isdn", F.trunc("date_trunc", "month").alias("month")).agg(
        F.sum("loan_money").alias("lent"), F.sum("refund_money").alias("repaid"), F.max("loan").alias("loan")
    )
    first = F.min(F.expr("IF(loan > 0 AND isdn IS NOT NULL, month, NULL)")).over(Window.partitionBy("isdn"))
    since = "CAST((year(month) - year(VINTAGE)) * 12 + month(month) - month(VINTAGE) AS INT)"
    groups = monthly.withColumn("VINTAGE", first).withColumn("MONTHS_SINCE", F.expr(since)).groupBy("VINTAGE", "MONTHS_SINCE").agg(
        F.countDistinct("isdn").alias("SUBSCRIBERS"),
        F.coalesce(F.sum("lent"), F.lit(0)).alias("LOAN_MONEY"),
        F.coalesce(F.sum("repaid"), F.lit(0)).alias("REFUND_MONEY"),
    )
    so_far = "OVER (PARTITION BY VINTAGE ORDER BY MONTHS_SINCE ROWS UNBOUNDED PRECEDING)"
    return groups.selectExpr("*", f"sum(REFUND_MONEY) {so_far} / CAST(nullif(sum(LOAN_MONEY) {so_far}, 0) AS DOUBLE) AS REPAID_SHARE")


def loan_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow each month's new borrowers: what they were lent and have repaid since."""
    return vintages(read_table(spark, tables_dir, "loan_history"))


def open_debts(loan_history: DataFrame) -> DataFrame:
    """Money still owed by the month in which it was lent; repayments settle the oldest advances first.

    A balance never falls below 0, as repayments beyond it belong to advances
    older than the table.  It ends at the sum of all changes less the lowest
    sum on the way, if that is negative, so one window per subscriber is enough; a
    repeated key is summed per month before.  Rows without a subscriber are left out.
    """
    monthly = loan_history.where("isdn IS NOT NULL").groupBy("isdn", F.trunc("date_trunc", "month").alias("LENT_MONTH")).agg(
        F.expr("coalesce(sum(loan_money), 0) AS lent"), F.expr("coalesce(sum(refund_money), 0) AS repaid")
    )
    in_order = "PARTITION BY isdn ORDER BY LENT_MONTH"
    running = monthly.selectExpr("*", f"sum(lent - repaid) OVER ({in_order}) AS so_far", f"coalesce(sum(lent) OVER ({in_order} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lent_later")
    balance = "sum(lent - repaid) OVER (PARTITION BY isdn) - least(0, min(so_far) OVER (PARTITION BY isdn))"
    remaining = running.selectExpr("*", f"{balance} AS balance").selectExpr("LENT_MONTH", "lent", "least(lent, greatest(0, balance - lent_later)) AS remains")
    months = remaining.groupBy("LENT_MONTH").agg(F.sum("lent").alias("LOAN_MONEY"), F.sum("remains").alias("OUTSTANDING"), F.expr("count_if(remains > 0) AS DEBTORS"))
    age = "CAST(months_between(max(LENT_MONTH) OVER (), LENT_MONTH) AS INT) AS AGE_MONTHS"  # one row per month
    return months.selectExpr("LENT_MONTH", age, "LOAN_MONEY", "OUTSTANDING", "DEBTORS")


def debt_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age the money still owed: what remains of each month's advances, and how many subscribers owe it."""
    return open_debts(read_table(spark, tables_dir, "loan_history"))
