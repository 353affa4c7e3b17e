import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from advancescore.sources.tables import SUBSCRIBER_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = (
        SparkSession.builder.master("local[4]")
        .appName("advancescore-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SUBSCRIBER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, places=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{places}g}")
    if isinstance(v, list):
        return tuple(_norm(x, places) for x in v)
    return v


def as_multiset(rows, places=9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(spark_df, duck_rel, places=9):
    cols = [c[0] for c in duck_rel.description]
    expected = duck_rel.fetchall()
    got = spark_df.collect()
    assert spark_df.columns == cols
    a, b = as_multiset(got, places), as_multiset(expected, places)
    assert a == b, f"only in Spark: {list((a - b).items())[:3]}; only in SQL: {list((b - a).items())[:3]}"
