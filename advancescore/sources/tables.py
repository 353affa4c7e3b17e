"""Stored extracts, one Parquet dataset per table in a folder.

The project's tables are raw monthly extracts of a prepaid operator:

* ``call_usage``  - monthly call summaries, key ``msisdn``
* ``topups``      - monthly scratch-card top-ups, key ``isdn``
* ``revenue_2019`` / ``revenue_2020`` - yearly revenue extracts, two months wide
* ``loan_history`` - advances and repayments per subscriber and month
* ``loan_outcomes`` - advance requests of the scoring month and their outcome
* ``subscriber_info`` - demographics and the cohort (``segment``)
* ``label_history`` - labels of an earlier scoring round

Reading is lazy; Catalyst prunes columns and pushes filters into the scan.
Monthly tables may also be kept as a history by month (``sources/history.py``),
and all tables in a catalog database, bucketed by subscriber: a job given
``database:<name>`` for a folder then joins them without shuffling them.
"""

from __future__ import annotations

import os
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from advancescore.sources.history import has_history, read_history

DATABASE = "database:"

SUBSCRIBER_TABLES = (
    "call_usage",
    "topups",
    "revenue_2019",
    "revenue_2020",
    "loan_history",
    "loan_outcomes",
    "subscriber_info",
    "label_history",
)

# Key column of each stored table.
TABLE_KEYS = {
    "call_usage": "msisdn",
    "topups": "isdn",
    "revenue_2019": "isdn",
    "revenue_2020": "isdn",
    "loan_history": "isdn",
    "loan_outcomes": "isdn",
    "subscriber_info": "isdn",
    "label_history": "isdn",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table: ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, months: Collection[str] | None = None) -> DataFrame:
    """Read one stored table by name, from a folder or from ``database:<name>``.

    ``months`` (first days) are those that the caller is going to keep; of a
    table with a history by month no others are read.
    """
    if tables_dir.startswith(DATABASE):
        return spark.table(f"{tables_dir.removeprefix(DATABASE)}.{name}")
    if has_history(spark, tables_dir, name):
        return read_history(spark, tables_dir, name, months)
    return spark.read.parquet(table_path(tables_dir, name))


def bucket_tables(spark: SparkSession, tables_dir: str, database: str, buckets: int, tables: Sequence[str] = SUBSCRIBER_TABLES) -> None:
    """Copy the stored tables into ``database``, bucketed and sorted by subscriber.

    Jobs join bucketed tables in place if ``buckets`` equals
    ``spark.sql.shuffle.partitions``.  An existing table is an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in tables:
        key = TABLE_KEYS[name]
        # dealt by key first, so that each bucket is one file
        rows = read_table(spark, tables_dir, name).repartition(buckets, key)
        rows.write.bucketBy(buckets, key).sortBy(key).saveAsTable(f"`{database}`.{name}")
