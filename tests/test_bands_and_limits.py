"""Score bands, areas per group, offer limits and monthly CSV extracts."""

import pytest
from pyspark.sql import functions as F

from advancescore.functions import rules as R
from advancescore.operators.metrics import area_under_roc_by_group
from advancescore.plans import eligibility, profiling
from advancescore.plans.model_input import LOGISTIC_INPUT_SCHEMA, read_model_input
from advancescore.sources.csv import csv_named_sink
from advancescore.sources.ingest import import_csv_tables, read_monthly_extracts
from advancescore.sources.tables import read_table


def test_area_per_group_equals_counting_pairs(spark):
    rows = [("a", i * 7 % 3 % 2, float(i * 5 % 11)) for i in range(60)] + [("b", 1, 1.0), ("b", 1, 2.0), ("c", 1, 3.0), ("c", 0, 3.0), ("c", 0, None)]
    got = {r.g: tuple(r)[1:] for r in area_under_roc_by_group(spark.createDataFrame(rows, "g string, y int, s double"), "g", "y", "s").collect()}
    ones, zeros = ([s for g, y, s in rows if g == "a" and y == v] for v in (1, 0))
    won = sum((p > n) + (p == n) / 2 for p in ones for n in zeros)
    assert got == {"a": (len(ones), len(zeros), pytest.approx(won / len(ones) / len(zeros))), "b": (2, 0, None), "c": (1, 1, 0.5)}


def test_separation_of_mirrored_constant_and_missing_measures(spark):
    rows = [(5, i % 2, i, -3 * i, 4, None) for i in range(1, 12)] + [(0, 1, 99, 99, 99, 99)]
    df = spark.createDataFrame(rows, "AMOUNT int, STATUS int, up int, down int, same int, none int")
    got = {r.MEASURE: r for r in profiling.separation(df).collect()}
    assert set(got) == {"AMOUNT", "up", "down", "same", "none"}
    assert got["up"].AUROC == pytest.approx(1 - got["down"].AUROC) and got["same"].AUROC == 0.5
    assert got["up"].N_POSITIVE == 6 and tuple(got["none"])[1:] == (0, 0, None, None)


def test_largest_amount_is_where_the_threshold_ends(spark):
    df = spark.range(0, 3000, 7).selectExpr("id AS a", "id + 1 AS b", "id + 2 AS c")
    for multiple in (1.5, 2, 1.1, 0.3):
        limit = df.withColumn("AMOUNT", R.largest_amount(["a", "b", "c"], multiple))
        reached = R.revenue_threshold(multiple, ["a", "b", "c"])
        assert limit.where(reached != 1).count() == 0
        assert limit.withColumn("AMOUNT", F.col("AMOUNT") + 1).where(reached != 0).count() == 0


def test_eligible_requests_are_within_their_limit(spark, small_dir):
    limits = eligibility.advance_limits(spark, small_dir)
    passed = eligibility.eligible_subscribers(spark, small_dir).where("AMOUNT >= 1 AND ISDN IS NOT NULL").select("ISDN", "AMOUNT")
    joined = passed.join(limits, "ISDN", "left")
    assert joined.count() and joined.where("MAX_AMOUNT IS NULL OR MAX_AMOUNT < AMOUNT").count() == 0


def test_monthly_extracts_take_the_month_from_the_file_name(spark, small_dir, tmp_path):
    calls = read_table(spark, small_dir, "call_usage")
    folder = str(tmp_path / "csv" / "call_usage")
    for month in ("2019-12", "2020-01"):
        rows = calls.where(F.col("month") == f"{month}-01").drop("month")
        # headers decide, so the order of the columns may differ
        csv_named_sink(rows.select(*reversed(rows.columns)), folder, f"calls_{month.replace('-', '')}_v2.csv")
    expected = calls.where("month IN (DATE '2019-12-01', DATE '2020-01-01')")
    import_csv_tables(spark, str(tmp_path / "csv"), str(tmp_path / "tables"), ["call_usage"], monthly=["call_usage"])
    got = read_table(spark, str(tmp_path / "tables"), "call_usage")
    assert got.columns == calls.columns
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
    csv_named_sink(calls.limit(1), folder, "calls.csv")
    with pytest.raises(ValueError, match="no month"):
        read_monthly_extracts(spark, folder, "call_usage")


def test_eight_column_model_input_is_named_by_position(spark, tmp_path):
    (tmp_path / "x.csv").write_text("a,b,c,d,e,f,g,h\n84001,5000,7,1.5,2,30,4.5,1\n")
    row = read_model_input(spark, str(tmp_path / "x.csv"), LOGISTIC_INPUT_SCHEMA).first().asDict()
    assert row["AMOUNT"] == 5000 and row["ARPU_AVG"] == 4.5 and row["STATUS"] == 1 and row["ISDN"] == "84001"
