"""The older two-period feature table, its labels and the reports built on it.

Two-period layout: unsuffixed columns are 2020-02, ``_01`` columns 2020-01.
Calls, top-ups and loans are widened together by one aggregate (each extract
read once, one shuffle), which equals the full outer join of the three
widened tables because each has one row per key; the derived columns of all
three are then computed in one projection.  NULL keys give one row per
extract that has them.  The older labels are attached afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advancescore.operators import features as FT
from advancescore.operators.columns import fill_zero, rename_positional, select_drop
from advancescore.operators.joins import inner_join as join_inner
from advancescore.operators.joins import outer_join_many
from advancescore.operators.widen import null_key_groups, widen_many
from advancescore.plans.monthly import call_source, loan_source, topup_source, widen_calls, widen_loans, widen_topups
from advancescore.plans.periods import TWO_MONTH_STARTS, TWO_MONTHS
from advancescore.sources.tables import read_table

LABEL_NAMES = ("INDEX", "ISDN", "LABEL", "AMT")


def call_features_table(calls: DataFrame) -> DataFrame:
    return FT.call_features(widen_calls(calls, TWO_MONTHS))


def scratch_features_table(topups: DataFrame) -> DataFrame:
    return FT.scratch_features(widen_topups(topups, TWO_MONTHS))


def loan_features_table(history: DataFrame) -> DataFrame:
    return FT.loan_refund_features(widen_loans(history, TWO_MONTH_STARTS))


def label_table(label_history: DataFrame) -> DataFrame:
    """Older labels bound by position (``INDEX, ISDN, LABEL, AMT``), without the row index."""
    return select_drop(rename_positional(label_history, LABEL_NAMES), drop=["INDEX"])


def two_period_table(calls: DataFrame, topups: DataFrame, history: DataFrame) -> DataFrame:
    """Full outer join of the call, top-up and loan feature tables; nothing filled."""
    sources = [
        call_source(calls, TWO_MONTHS),
        topup_source(topups, TWO_MONTHS),
        loan_source(history, TWO_MONTH_STARTS),
    ]
    wide = widen_many(sources).drop("_marked").unionByName(null_key_groups(sources), allowMissingColumns=True)
    return wide.select(
        "ISDN", *FT.call_feature_columns(), *FT.scratch_feature_columns(), *FT.loan_feature_columns()
    )


def attach(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Full outer join of features and labels, then every numeric NULL or NaN becomes 0."""
    return fill_zero(outer_join_many([features, labels], "ISDN"), never=["ISDN"])


def _two_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return two_period_table(
        read_table(spark, tables_dir, "call_usage", months=TWO_MONTHS.values()),
        read_table(spark, tables_dir, "topups", months=TWO_MONTHS.values()),
        read_table(spark, tables_dir, "loan_history", months=TWO_MONTHS.values()),
    )


def labelled_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-period features with older labels attached and gaps filled with 0."""
    return attach(_two_period(spark, tables_dir), label_table(read_table(spark, tables_dir, "label_history")))


# Queries ---------------------------------------------------------------------------------


def call_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-period call count and duration with sums and averages."""
    return call_features_table(read_table(spark, tables_dir, "call_usage", months=TWO_MONTHS.values()))


def scratch_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-period top-up columns with ratios, flags, sums and averages."""
    return scratch_features_table(read_table(spark, tables_dir, "topups", months=TWO_MONTHS.values()))


def loan_refund_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-period loan and repayment columns with ratios, flags, sums and averages."""
    return loan_features_table(read_table(spark, tables_dir, "loan_history", months=TWO_MONTHS.values()))


def two_period_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older two-period feature table, one row per key seen in any source."""
    return _two_period(spark, tables_dir)


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-period features full-joined with older labels, gaps filled with 0."""
    return labelled_table(spark, tables_dir)


def inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers present in both the two-period features and the older labels."""
    return join_inner(_two_period(spark, tables_dir), label_table(read_table(spark, tables_dir, "label_history")))


def dormant_counts(labelled: DataFrame) -> DataFrame:
    """Per advance amount: subscribers with no loans, no top-ups and label 0."""
    dormant = labelled.where(
        (F.col("LOAN_SUM") == 0) & (F.col("LABEL") == 0) & (F.col("TOTAL_SCRATCH_VALUE_SUM") == 0)
    )
    return dormant.groupBy("AMT").agg(F.count("ISDN").alias("ISDN_COUNT"))


def dormant_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dormant subscribers per advance amount in the labelled two-period table."""
    return dormant_counts(labelled_table(spark, tables_dir))


def extremes(labelled: DataFrame) -> DataFrame:
    """Whole-table extremes of top-up value columns and the advance amount, with the key count."""
    return labelled.agg(
        F.min("TOTAL_SCRATCH_VALUE").alias("MIN_TOTAL_SCRATCH_VALUE"),
        F.max("TOTAL_SCRATCH_VALUE").alias("MAX_TOTAL_SCRATCH_VALUE"),
        F.min("TOTAL_SCRATCH_VALUE_SUM").alias("MIN_TOTAL_SCRATCH_VALUE_SUM"),
        F.max("TOTAL_SCRATCH_VALUE_SUM").alias("MAX_TOTAL_SCRATCH_VALUE_SUM"),
        F.max("AMT").alias("MAX_AMT"),
        F.count("ISDN").alias("ISDN_COUNT"),
    )


def column_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extremes of top-up values and amount in the labelled table."""
    return extremes(labelled_table(spark, tables_dir))


def preview(labelled: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows with ``AMT = 0`` in key order, ties broken by every other column.

    Planned as a distributed top-k (``TakeOrderedAndProject``): each partition
    keeps its own best ``n`` and only those reach the final merge.
    """
    kept = labelled.where(F.col("AMT") == 0)
    return kept.orderBy(*[F.col(c).asc_nulls_first() for c in kept.columns]).limit(n)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 labelled rows without an advance amount, in key order."""
    return preview(labelled_table(spark, tables_dir))


def two_period_row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the inputs and result of the older two-period flow.

    One row per table: the call, top-up and loan feature tables, the two-period
    feature table, the stored labels and the labelled result.
    """
    from advancescore.operators.profile import row_counts

    labels = label_table(read_table(spark, tables_dir, "label_history"))
    return row_counts(
        {
            "call_features": call_features(spark, tables_dir),
            "scratch_features": scratch_features(spark, tables_dir),
            "loan_refund_features": loan_refund_features(spark, tables_dir),
            "two_period_features": two_period_features(spark, tables_dir),
            "label_history": labels,
            "attach_labels": attach_labels(spark, tables_dir),
        }
    )
