"""The model input table: one row per labelled advance request.

Each request with a key, an amount and an outcome, joined to demographics,
gets activity summaries over 2019-11 .. 2020-01: average monthly top-up
value, the number of months with a top-up, the latest month's revenue and the
three-month average revenue.  Missing activity counts as 0.  These summaries
are stand-ins for the operator's own ARPU and top-up features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advancescore.operators.splits import exact_holdout, hash_folds, hash_split
from advancescore.plans.eligibility import ever_loan_subscribers
from advancescore.plans.periods import THREE_MONTHS
from advancescore.sources.csv import csv_scan
from advancescore.sources.tables import read_table

# Schema of a stored model input file, bound to its columns by position.
MODEL_INPUT_SCHEMA = (
    "ISDN string, SEX string, SUB_AGE bigint, AMOUNT bigint, MONTH_ACTIVE bigint, AMOUNT_TOPUP_AVG_MONTH double, "
    "AMOUNT_TOPUP_MONTH_CHECK bigint, ARPU_EACH_MONTH bigint, ARPU_AVG double, STATUS int"
)

# The logistic model's own input files lack sex and age.
LOGISTIC_INPUT_SCHEMA = (
    "ISDN string, AMOUNT bigint, MONTH_ACTIVE bigint, AMOUNT_TOPUP_AVG_MONTH double, "
    "AMOUNT_TOPUP_MONTH_CHECK bigint, ARPU_EACH_MONTH bigint, ARPU_AVG double, STATUS int"
)


def read_model_input(spark: SparkSession, path: str, schema: str = MODEL_INPUT_SCHEMA) -> DataFrame:
    """A model input saved as headed CSV; ``schema`` names its columns by position."""
    return csv_scan(spark, path, schema=schema)


def build_model_input(
    loan_outcomes: DataFrame, subscriber_info: DataFrame, topups: DataFrame, revenue_2019: DataFrame, revenue_2020: DataFrame
) -> DataFrame:
    """Requests joined to demographics and per-key activity summaries.

    Every summary is aggregated to one row per key before the join, so left
    joins never multiply requests; each is shuffled once by key.
    """
    months = [F.lit(m).cast("date") for m in THREE_MONTHS.values()]
    requests = loan_outcomes.where(
        F.col("isdn").isNotNull() & F.col("amount").isNotNull() & F.col("status").isNotNull()
    )
    people = requests.join(subscriber_info, "isdn", "inner")
    top = (
        topups.where(F.col("isdn").isNotNull() & F.col("month").isin(months))
        .groupBy("isdn")
        .agg(F.sum("total_scratch_value").alias("_top"), F.countDistinct("month").alias("_months"))
    )
    r20 = revenue_2020.where(F.col("isdn").isNotNull()).groupBy("isdn").agg(F.sum("revenue_202001").alias("_r01"))
    r19 = (
        revenue_2019.where(F.col("isdn").isNotNull())
        .groupBy("isdn")
        .agg(F.sum(F.coalesce(F.col("revenue_201911"), F.lit(0)) + F.coalesce(F.col("revenue_201912"), F.lit(0))).alias("_r19"))
    )
    joined = people.join(top, "isdn", "left").join(r20, "isdn", "left").join(r19, "isdn", "left")
    r01 = F.coalesce(F.col("_r01"), F.lit(0)).cast("long")
    return joined.select(
        F.col("isdn").alias("ISDN"),
        F.col("sex").alias("SEX"),
        F.col("sub_age").alias("SUB_AGE"),
        F.col("amount").alias("AMOUNT"),
        F.col("month_active").alias("MONTH_ACTIVE"),
        (F.coalesce(F.col("_top"), F.lit(0)).cast("double") / 3.0).alias("AMOUNT_TOPUP_AVG_MONTH"),
        F.coalesce(F.col("_months"), F.lit(0)).cast("long").alias("AMOUNT_TOPUP_MONTH_CHECK"),
        r01.alias("ARPU_EACH_MONTH"),
        ((F.coalesce(F.col("_r19"), F.lit(0)) + r01).cast("double") / 3.0).alias("ARPU_AVG"),
        F.col("status").alias("STATUS"),
    )


def model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("loan_outcomes", "subscriber_info", "topups", "revenue_2019", "revenue_2020")
    return build_model_input(*[read_table(spark, tables_dir, n) for n in names])


def model_input_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query: the model input table."""
    return model_input(spark, tables_dir)


LOGISTIC_SPLIT_SEED = 11
FOREST_SPLIT_SEED = 5043
FOLD_SEED = 7


def split_rows(spark: SparkSession, tables_dir: str, seed: int = LOGISTIC_SPLIT_SEED) -> DataFrame:
    """Model input rows with their ``SPLIT`` by seeded key hash (about 70/30)."""
    return hash_split(model_input(spark, tables_dir), "ISDN", seed)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query: ``ISDN, AMOUNT, STATUS, SPLIT`` per model input row, seed 11."""
    return split_rows(spark, tables_dir).select("ISDN", "AMOUNT", "STATUS", "SPLIT")


def fold_assignment(spark: SparkSession, tables_dir: str, fold_seed: int = FOLD_SEED) -> DataFrame:
    """Query: training rows (seed 11) with a cross-validation fold 0..4 from another seed."""
    train = split_rows(spark, tables_dir).where(F.col("SPLIT") == "train")
    return hash_folds(train, "ISDN", fold_seed).select("ISDN", "AMOUNT", "STATUS", "FOLD")


def ever_borrower_holdout(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Ever-borrower wide rows with exactly ``ceil(0.3 n)`` test rows by seeded key hash.

    The ranked rows are kept in the shared checkpoint folder, from where any
    later model reads them.
    """
    return exact_holdout(ever_loan_subscribers(spark, tables_dir), "ISDN", 0.3, seed)


def exact_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query: ``ISDN, AMOUNT, STATUS, SPLIT`` of the exact ever-borrower hold-out."""
    return ever_borrower_holdout(spark, tables_dir).select("ISDN", "AMOUNT", "STATUS", "SPLIT")
