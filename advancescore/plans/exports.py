"""Named CSV exports of the job results, and the export round trip.

Each job's result can be handed on as one headed CSV file under a chosen name
(``sources.csv.csv_named_sink``).  Row-count audits go with them.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from advancescore.plans.assembly import subscriber_table
from advancescore.plans.eligibility import advance_limits
from advancescore.plans.profiling import row_count_audit
from advancescore.session import scratch_path
from advancescore.sources.csv import csv_named_sink as write_named
from advancescore.sources.csv import csv_scan
from advancescore.sources.ingest import import_csv_tables
from advancescore.sources.tables import SUBSCRIBER_TABLES


def export_and_read_back(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as one named CSV file in ``folder`` and read that file back with ``df``'s schema.

    Many tasks share the reading.  Only if a text holds a line break or a row
    may be a blank line is the file read as one stream.  To tell, the rows are
    computed once and kept in the shared checkpoint folder, each marked if it
    has a line break; where none has, the files' statistics answer without a scan.
    """
    spark, kept = df.sparkSession, scratch_path(df.sparkSession, "rows")
    texts = [F.coalesce(F.col(f"`{f.name}`").rlike(r"[\r\n]"), F.lit(False)) for f in df.schema if isinstance(f.dataType, T.StringType)]
    df.withColumn("_line_break", reduce(or_, texts, F.lit(False))).write.parquet(kept)
    rows, marks = spark.read.schema(df.schema).parquet(kept), spark.read.schema("_line_break boolean").parquet(kept)
    one_stream = len(df.columns) == 1 or not marks.where("_line_break").isEmpty()
    return csv_scan(spark, write_named(rows, folder, name), schema=df.schema, multi_line=one_stream)


def csv_named_sink(
    spark: SparkSession, tables_dir: str, folder: str | None = None, name: str = "raw_subscribers.csv"
) -> DataFrame:
    """The wide subscriber table exported as one named CSV file, read back.

    Without ``folder`` the file goes to a fresh folder under the shared
    checkpoint folder.
    """
    wide = subscriber_table(spark, tables_dir)
    return export_and_read_back(wide, folder or scratch_path(spark, "exports"), name)


def offer_list(spark: SparkSession, csv_dir: str, folder: str, name: str = "advance_limits.csv") -> DataFrame:
    """From CSV extracts to the offer list of ``advance_limits``, written as one named CSV file and read back.

    ``csv_dir`` holds ``<table>.csv`` files, and folders ``call_usage`` and
    ``topups`` with one file per month.  The row counts of the inputs and of
    the assembled table are printed.
    """
    tables_dir = scratch_path(spark, "tables")
    tables = [t for t in SUBSCRIBER_TABLES if t != "label_history"]
    import_csv_tables(spark, csv_dir, tables_dir, tables, monthly=("call_usage", "topups"))
    row_count_audit(spark, tables_dir).show(truncate=False)
    return export_and_read_back(advance_limits(spark, tables_dir), folder, name)
