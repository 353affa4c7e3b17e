"""Tables kept by month, and tables bucketed by subscriber."""

import re

import pytest
from pyspark.sql import functions as F

from advancescore.plans import assembly, monthly
from advancescore.sources.csv import csv_named_sink
from advancescore.sources.history import MONTHLY_TABLES, history_report, import_delivery, read_history
from advancescore.sources.ingest import import_csv_tables
from advancescore.sources.tables import DATABASE, bucket_tables, read_table
from tests.conftest import as_multiset


def rows_of(df):
    return as_multiset(df.collect())


@pytest.fixture(scope="module")
def by_month(spark, odd_dir, tmp_path_factory):
    """A history of two deliveries; the first one's last month is wrong and delivered again."""
    folder = str(tmp_path_factory.mktemp("history"))
    for name, (_, time) in MONTHLY_TABLES.items():
        rows = read_table(spark, odd_dir, name)
        wrong = rows.where(F.trunc(time, "month") == "2020-01-01").limit(5)
        import_delivery(rows.where(F.col(time) < "2020-01-01").union(wrong), folder, name)
        import_delivery(rows.where(F.col(time) >= "2020-01-01"), folder, name)
    return folder


@pytest.mark.parametrize("name", sorted(MONTHLY_TABLES))
def test_history_holds_each_months_latest_delivery(spark, odd_dir, by_month, name):
    key, time = MONTHLY_TABLES[name]
    table = read_table(spark, odd_dir, name)
    stored = read_history(spark, by_month, name)
    assert stored.schema == table.schema
    assert rows_of(stored) == rows_of(table.where(F.col(key).isNotNull()))
    report = history_report(spark, by_month, name)
    expected = table.groupBy(F.trunc(time, "month")).agg(F.count(key), F.count_if(F.col(key).isNull()), F.countDistinct(key)).select(F.lit(name), "*")
    assert rows_of(report) == rows_of(expected)
    import_delivery(table.where(F.col(time) >= "2020-01-01"), by_month, name)
    assert rows_of(history_report(spark, by_month, name)) == rows_of(expected)


@pytest.mark.parametrize("job", [monthly.call_wide, monthly.scratch_wide, monthly.loan_refund_wide, assembly.subscriber_wide])
def test_jobs_read_only_the_months_they_need(spark, odd_dir, by_month, job):
    if job is assembly.subscriber_wide:
        for name in ("revenue_2019", "revenue_2020", "loan_outcomes", "subscriber_info"):
            read_table(spark, odd_dir, name).write.mode("ignore").parquet(f"{by_month}/{name}.parquet")
    result = job(spark, by_month)
    used = {re.search("stored_month=(.{7})", f)[1] for f in result.inputFiles() if ".history" in f}
    assert used == {"2019-11", "2019-12", "2020-01"}
    if job is not assembly.subscriber_wide:
        assert rows_of(result) == rows_of(job(spark, odd_dir).where("ISDN IS NOT NULL"))


def test_csv_deliveries_go_to_the_history(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "topups")
    for k in range(2):
        csv_named_sink(rows.where(f"month = '2020-0{k + 1}-01'"), str(tmp_path / f"csv{k}"), "topups.csv")
        import_csv_tables(spark, str(tmp_path / f"csv{k}"), str(tmp_path / "tables"), tables=["topups"], history=["topups"])
    assert rows_of(read_table(spark, str(tmp_path / "tables"), "topups")) == rows_of(rows.where("month >= '2020-01-01' AND isdn IS NOT NULL"))
    rows.write.parquet(str(tmp_path / "whole" / "topups.parquet"))
    with pytest.raises(FileExistsError):
        import_csv_tables(spark, str(tmp_path / "csv0"), str(tmp_path / "whole"), tables=["topups"], history=["topups"])


def test_bucketed_tables_are_joined_without_a_shuffle(spark, small_dir):
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket_tables(spark, small_dir, "telecom", buckets)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        results = {where: assembly.subscriber_wide(spark, where) for where in (small_dir, f"{DATABASE}telecom")}
        exchanges = [r._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for r in results.values()]
        folder, database = map(rows_of, results.values())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP DATABASE telecom CASCADE")
    assert folder == database
    assert exchanges[1] <= exchanges[0] - 4
