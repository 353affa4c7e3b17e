"""Hold-out metrics of the revenue-to-amount rule score on advance requests.

The scored set: every advance request with a key, a 0/1 outcome and a
positive amount (repeated requests count each time).  Its score is the
subscriber's 2020-01 revenue (summed over the revenue extract's rows of the
key, 0 when none) divided by the requested amount, and the prediction is
``score >= 1``.  The metrics are exact, so they double as checks of the
metric operators that evaluate the trained models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advancescore.operators import metrics as M
from advancescore.sources.tables import read_table


def scored_requests(loan_outcomes: DataFrame, revenue_2020: DataFrame) -> DataFrame:
    """``ISDN, label, score, prediction`` for each scorable advance request.

    Revenue is summed per key first (one row per key), so the left join never
    multiplies requests.
    """
    requests = loan_outcomes.where(
        F.col("isdn").isNotNull() & F.col("status").isin(0, 1) & (F.col("amount") > 0)
    )
    revenue = revenue_2020.where(F.col("isdn").isNotNull()).groupBy("isdn").agg(
        F.sum("revenue_202001").alias("_rev")
    )
    joined = requests.join(revenue, "isdn", "left")
    score = F.coalesce(F.col("_rev"), F.lit(0)).cast("double") / F.col("amount").cast("double")
    return joined.select(
        F.col("isdn").alias("ISDN"),
        F.col("status").cast("int").alias("label"),
        score.alias("score"),
        (score >= 1).cast("int").alias("prediction"),
    )


def scored_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_requests(read_table(spark, tables_dir, "loan_outcomes"), read_table(spark, tables_dir, "revenue_2020"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored requests by actual and predicted outcome, all four cells."""
    return M.confusion_matrix(scored_set(spark, tables_dir))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ROWS, ACCURACY`` of the rule prediction."""
    c = M.confusion_counts(scored_set(spark, tables_dir))
    return c.select((F.col("TP") + F.col("FP") + F.col("FN") + F.col("TN")).alias("ROWS"), M.accuracy_expr().alias("ACCURACY"))


def precision_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision with each outcome value taken as the positive class."""
    return M.by_label(M.confusion_counts(scored_set(spark, tables_dir)), "PRECISION", M.precision_expr)


def recall_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall with each outcome value taken as the positive class."""
    return M.by_label(M.confusion_counts(scored_set(spark, tables_dir)), "RECALL", M.recall_expr)


def fpr_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """False positive rate with each outcome value taken as the positive class."""
    return M.by_label(M.confusion_counts(scored_set(spark, tables_dir)), "FPR", M.fpr_expr)


def f1_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 with each outcome value taken as the positive class."""
    return M.by_label(M.confusion_counts(scored_set(spark, tables_dir)), "F1", M.f1_expr)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of the 0/1 prediction used as the score."""
    return M.roc_points(scored_set(spark, tables_dir), "label", "prediction")


def area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of the 0/1 prediction."""
    return M.area_under_roc(scored_set(spark, tables_dir), "label", "prediction")


def area_under_pr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the precision-recall curve of the 0/1 prediction."""
    return M.area_under_pr(scored_set(spark, tables_dir), "label", "prediction")


def area_under_roc_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the continuous revenue-to-amount score."""
    return M.area_under_roc(scored_set(spark, tables_dir), "label", "score")


def area_under_roc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of the continuous score from quantile bins, within 0.005."""
    return M.binned_area_under_roc(scored_set(spark, tables_dir), "label", "score")


def binary_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row report: confusion counts and every label-1 metric of the rule prediction."""
    return M.metrics_report(scored_set(spark, tables_dir))
