"""Monthly history: deliveries of a table kept by month, of which each month's latest one counts.

``<tables_dir>/<name>.history`` holds

* ``rows/delivery=<n>/set_aside=<bool>/stored_month=<first day>`` - the rows as delivered, those without a subscriber apart;
* ``months`` - the months of each delivery and their row counts, added once its rows are complete.

A delivery that brings a month again replaces it without touching a file:
readers take each month from the latest delivery.  So a failed import
changes nothing, a running job keeps the files that it reads, and a job that
needs some months leaves the folders of all others unread.
"""

from __future__ import annotations

import time
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advancescore.sources.files import path_exists

# Key and time of the tables that are delivered month by month.
MONTHLY_TABLES = {"call_usage": ("msisdn", "month"), "topups": ("isdn", "month"), "loan_history": ("isdn", "date_trunc")}
PLACE = ("delivery", "set_aside", "stored_month")
# Spark's folder name for a missing partition value.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def history_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.history"


def has_history(spark: SparkSession, tables_dir: str, name: str) -> bool:
    return name in MONTHLY_TABLES and path_exists(spark, f"{history_path(tables_dir, name)}/months")


def import_delivery(rows: DataFrame, tables_dir: str, name: str) -> None:
    """Add a delivery of table ``name``; the months that it brings replace those stored before.

    Rows are stored unchanged, repeated ones each time.  Rows that name no
    subscriber are set aside, by month too.
    """
    spark, root = rows.sparkSession, history_path(tables_dir, name)
    key, time_column = MONTHLY_TABLES[name]
    delivery = time.time_ns()
    placed = rows.withColumns({"set_aside": F.col(key).isNull().cast("string"), "stored_month": F.trunc(F.col(time_column), "month")})
    # one task writes a month's file unless the month is large; adaptive execution splits those
    placed.hint("rebalance", "set_aside", "stored_month").write.partitionBy("set_aside", "stored_month").parquet(f"{root}/rows/delivery={delivery}")
    brought = spark.read.parquet(f"{root}/rows/delivery={delivery}").groupBy("stored_month").agg(
        F.expr("count_if(set_aside = 'false') AS stored"), F.expr("count_if(set_aside = 'true') AS set_aside")
    )
    brought.select(F.lit(delivery).alias("delivery"), F.col("stored_month").cast("date"), "stored", "set_aside").coalesce(1).write.mode("append").parquet(f"{root}/months")


def _folders(spark: SparkSession, tables_dir: str, name: str, months: Collection[str] | None = None) -> dict[str, list[str]]:
    """Folders of each month's latest delivery: those of the rows ``stored``, and of those ``set_aside``."""
    root = history_path(tables_dir, name)
    latest = spark.read.parquet(f"{root}/months").groupBy("stored_month").agg(F.max_by(F.struct("delivery", "stored", "set_aside"), "delivery").alias("of"))
    if months is not None:
        latest = latest.where(F.col("stored_month").isin([F.lit(m).cast("date") for m in months]))
    found: dict[str, list[str]] = {"stored": [], "set_aside": []}
    for month, of in latest.collect():  # one row per month
        for kind, flag in (("stored", "false"), ("set_aside", "true")):
            if of[kind]:
                found[kind].append(f"{root}/rows/delivery={of['delivery']}/set_aside={flag}/stored_month={month or NO_MONTH}")
    return found


def _rows(spark: SparkSession, tables_dir: str, name: str, folders: list[str]) -> DataFrame:
    rows = f"{history_path(tables_dir, name)}/rows"
    if not folders:
        return spark.read.parquet(rows).where("FALSE")
    return spark.read.option("basePath", rows).parquet(*folders)


def read_history(spark: SparkSession, tables_dir: str, name: str, months: Collection[str] | None = None) -> DataFrame:
    """The stored rows of table ``name`` that name a subscriber, of ``months`` (first days) or of all months."""
    return _rows(spark, tables_dir, name, _folders(spark, tables_dir, name, months)["stored"]).drop(*PLACE)


def history_report(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Per month of a history: rows stored and set aside, and distinct subscribers stored."""
    key, _ = MONTHLY_TABLES[name]
    found = _folders(spark, tables_dir, name)
    return _rows(spark, tables_dir, name, found["stored"] + found["set_aside"]).groupBy(F.col("stored_month").alias("MONTH")).agg(
        F.expr("count_if(set_aside = 'false') AS STORED"), F.expr("count_if(set_aside = 'true') AS SET_ASIDE"), F.countDistinct(key).alias("SUBSCRIBERS")
    ).select(F.lit(name).alias("TABLE_NAME"), "*")
