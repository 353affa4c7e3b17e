"""Per-row transforms of single stored extracts: renames, selections, fills, ratios, flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advancescore.functions.arithmetic import guarded_ratio, long_sum, pair_average, positive_flag, round_half_up
from advancescore.operators.columns import file_tag, fill_zero, rename_positional, select_drop, suffix_columns
from advancescore.operators.filters import period_filter as keep_period
from advancescore.plans.assembly import subscriber_table
from advancescore.plans.monthly import LOAN_NAMES
from advancescore.sources.tables import read_table

CALL_MEASURE_COLUMNS = [
    "total_call_og", "total_duration_og", "total_sms_og", "total_call_ic", "total_duration_ic", "data_volume_mb",
]


def rename_loan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan history with its columns named by position."""
    return rename_positional(read_table(spark, tables_dir, "loan_history"), LOAN_NAMES)


def select_call_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key and the two outgoing-call measures of the call extract."""
    return select_drop(read_table(spark, tables_dir, "call_usage"), keep=["msisdn", "total_call_og", "total_duration_og"])


def suffix_extract(calls: DataFrame, source_file: str) -> DataFrame:
    """One monthly call extract with its measures suffixed by the extract's file tag."""
    one = calls.where(F.col("source_file") == source_file).select("msisdn", "total_call_og", "total_duration_og")
    return suffix_columns(one, "msisdn", file_tag(source_file))


def suffix_call_extract(
    spark: SparkSession, tables_dir: str, source_file: str = "extract/other/call_sms_201911_v2.csv"
) -> DataFrame:
    """The November call extract with ``_<tag>`` appended to its measure columns."""
    return suffix_extract(read_table(spark, tables_dir, "call_usage"), source_file)


def fill_call_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call extract with NULL (and NaN) measures replaced by zero; the key is never filled."""
    return fill_zero(read_table(spark, tables_dir, "call_usage"), subset=CALL_MEASURE_COLUMNS, never=["msisdn"])


def loan_period_slice(spark: SparkSession, tables_dir: str, period: str = "2019-12-01 00:00:00") -> DataFrame:
    """Loan-history rows stamped exactly at one month start."""
    return keep_period(read_table(spark, tables_dir, "loan_history", months=[period[:10]]), "date_trunc", period)


def round_data_volume(spark: SparkSession, tables_dir: str, places: int = 0) -> DataFrame:
    """Data volume per call-extract row rounded half up to ``places`` decimals."""
    calls = read_table(spark, tables_dir, "call_usage")
    return calls.select(
        F.col("msisdn").alias("MSISDN"),
        F.col("month").alias("MONTH"),
        round_half_up("data_volume_mb", places).alias("DATA_VOLUME_MB"),
    )


def call_duration_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guarded two-place ratio of outgoing call duration to call count, per row."""
    calls = read_table(spark, tables_dir, "call_usage")
    return calls.select(
        F.col("msisdn").alias("MSISDN"),
        F.col("month").alias("MONTH"),
        guarded_ratio("total_duration_og", "total_call_og").alias("TOTAL_DURATION_OG_PER_TOTAL_CALL_OG"),
    )


def three_period_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and top-up value summed over the three periods of each wide-table row."""
    wide = subscriber_table(spark, tables_dir)
    return wide.select(
        "ISDN",
        "AMOUNT",
        long_sum("REVENUE_03", "REVENUE_02", "REVENUE_01").alias("REVENUE_SUM"),
        long_sum("TOTAL_SCRATCH_VALUE_03", "TOTAL_SCRATCH_VALUE_02", "TOTAL_SCRATCH_VALUE_01").alias(
            "TOTAL_SCRATCH_VALUE_SUM"
        ),
    )


def revenue_2020_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average of the two 2020 monthly revenues per extract row, rounded half up."""
    r20 = read_table(spark, tables_dir, "revenue_2020")
    return r20.select(
        F.col("isdn").alias("ISDN"), pair_average("revenue_202001", "revenue_202002").alias("REVENUE_AVG")
    )


def loan_activity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan-history row: whether an advance was taken and whether a repayment was made."""
    h = read_table(spark, tables_dir, "loan_history")
    return h.select(
        F.col("isdn").alias("ISDN"),
        F.col("date_trunc").alias("DATE_TRUNC"),
        positive_flag("loan").alias("is_LOAN"),
        positive_flag("refund").alias("is_REFUND"),
    )
