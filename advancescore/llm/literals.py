"""Small tables made from driver-side values, without Python on the executors."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """``rows`` as a DataFrame with the columns of ``schema`` (DDL); meant for tables whose size a parameter bounds."""
    text = F.lit(json.dumps(rows))
    return spark.range(1).select(F.inline(F.from_json(text, f"array<struct<{schema}>>")))
