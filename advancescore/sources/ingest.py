"""Import of the operator's headed CSV extracts as the Parquet tables that the jobs read."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advancescore.sources.csv import csv_scan, list_csv_files
from advancescore.sources.files import path_exists
from advancescore.sources.history import import_delivery
from advancescore.sources.tables import SUBSCRIBER_TABLES, table_path

# Columns by position; header spellings don't matter, but for the tables in ``NAMED_TABLES``.
TABLE_SCHEMAS = {
    "call_usage": "msisdn string, month date, total_call_og bigint, total_duration_og bigint, total_sms_og bigint, "
    "total_call_ic bigint, total_duration_ic bigint, data_volume_mb double, source_file string",
    "topups": "isdn string, total_scratch bigint, total_scratch_value bigint, date_id string, month date",
    "revenue_2019": "isdn string, revenue_201911 bigint, revenue_201912 bigint",
    "revenue_2020": "isdn string, revenue_202001 bigint, revenue_202002 bigint",
    "loan_history": "isdn string, date_trunc timestamp_ntz, loan bigint, loan_money bigint, refund bigint, refund_money bigint",
    "loan_outcomes": "isdn string, amount bigint, status int",
    "subscriber_info": "isdn string, sex string, sub_age bigint, month_active bigint, segment string, package_code string",
    "label_history": "row_index bigint, isdn string, label int, amt double",
}

# Wide extracts whose columns are found by their header names, in any order.
NAMED_TABLES = frozenset({"call_usage", "subscriber_info"})


def read_extract(spark: SparkSession, path: str, name: str, without: Collection[str] = ()) -> DataFrame:
    """One headed CSV extract of table ``name``, except for the columns in ``without``, which it lacks."""
    fields = [f.split() for f in TABLE_SCHEMAS[name].split(", ")]
    fields = [(column, kind) for column, kind in fields if column not in without]
    if name not in NAMED_TABLES:
        return csv_scan(spark, path, schema=", ".join(map(" ".join, fields)))
    text = csv_scan(spark, path, infer=False)
    return text.select(*[F.col(column).try_cast(kind).alias(column) for column, kind in fields])


def read_monthly_extracts(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` from one CSV file per month, whose file name alone has the month, as ``YYYYMM``."""
    parts = []
    for path in list_csv_files(spark, folder):
        found = re.search(r"(?<!\d)(20\d{2})(0[1-9]|1[0-2])(?!\d)", path.rsplit("/", 1)[-1])
        if not found:
            raise ValueError(f"no month in the file name of {path}")
        month = F.lit(f"{found[1]}-{found[2]}-01").cast("date")
        parts.append(read_extract(spark, path, name, without={"month"}).withColumn("month", month))
    if not parts:
        raise FileNotFoundError(f"no CSV files directly in {folder}")
    columns = [f.split()[0] for f in TABLE_SCHEMAS[name].split(", ")]
    return reduce(DataFrame.unionByName, parts).select(*columns)


def import_csv_tables(spark: SparkSession, csv_dir: str, tables_dir: str, tables: Sequence[str] = SUBSCRIBER_TABLES, monthly: Collection[str] = (), history: Collection[str] = ()) -> None:
    """Write ``<csv_dir>/<table>.csv`` (a file, or a folder of files) as ``<tables_dir>/<table>.parquet``, for each of ``tables``.

    Those in ``monthly`` are folders ``<csv_dir>/<table>`` with one file per
    month.  Those in ``history`` are added to a history kept by month, in which
    the months that they bring replace earlier ones and rows without a
    subscriber are set aside.  Otherwise an existing table is an error; nothing
    is overwritten.
    """
    both = [name for name in history if path_exists(spark, table_path(tables_dir, name))]
    if both:
        raise FileExistsError(f"{both} exist in {tables_dir} as whole tables and can't have a history there too")
    for name in tables:
        if name in monthly:
            rows = read_monthly_extracts(spark, f"{csv_dir}/{name}", name)
        else:
            rows = read_extract(spark, f"{csv_dir}/{name}.csv", name)
        if name in history:
            import_delivery(rows, tables_dir, name)
        else:
            rows.write.parquet(table_path(tables_dir, name))
