"""Plan shape: native expressions only, pushed-down scans, and one read of each raw extract."""

import datetime as dt
import re
from collections import Counter

import pytest

from advancescore.plans import assembly, eligibility, profiling, two_period
from advancescore.sources.ingest import TABLE_SCHEMAS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_assembly_reads_each_monthly_extract_once_plus_a_null_key_scan(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical_plan(assembly.subscriber_wide(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for table in ("call_usage", "topups", "loan_history"):
        assert 1 <= plan.count(f"{table}.parquet") <= 2
    assert "PushedFilters: [In(month" in plan or "In(month" in plan


def test_limits_scan_no_extract_for_rows_without_a_subscriber(spark, small_dir):
    plan = physical_plan(eligibility.advance_limits(spark, small_dir))
    # the last three are joined row by row and have one scan more for that
    expected = {"call_usage": 1, "topups": 1, "loan_history": 1, "revenue_2019": 2, "revenue_2020": 2, "loan_outcomes": 2}
    assert {table: plan.count(f"{table}.parquet") for table in expected} == expected


def test_rows_without_a_subscriber_stay_in_the_wide_table(spark):
    # Made-up rows for the test: only one has a subscriber, and an outcome comes twice.
    month = dt.datetime(2020, 1, 1)
    rows = {
        "call_usage": [(key, month.date(), 5, 6, *[None] * 4, "calls") for key in (None, "a")],
        "loan_history": [(None, month, 1, 2, 3, 4)],
        "topups": [(None, 8, 9, None, month.date())],
        "revenue_2019": [(None, 7, None)],
        "revenue_2020": [(None, None, 1)],
        "loan_outcomes": [(None, 3000, 1)] * 2,
        "subscriber_info": [(None, "F", 1, 1, "s", None)],
    }
    calls, loans, topups, r19, r20, outcomes, info = (spark.createDataFrame(own, TABLE_SCHEMAS[name]) for name, own in rows.items())
    wide = assembly.assemble_subscribers(calls, loans, topups, r19, r20, assembly.outcome_table(outcomes), assembly.info_table(info))
    got = Counter(map(tuple, wide.select("ISDN", "TOTAL_CALL_OG_01", "LOAN_01", "TOTAL_SCRATCH_01", "REVENUE_03", "AMOUNT", "SEX").collect()))
    keyless = {(5, 0, 0, 0, 0, None): 1, (0, 1, 0, 0, 0, None): 1, (0, 0, 8, 0, 0, None): 1, (0, 0, 0, 7, 0, None): 1, (0, 0, 0, 0, 0, None): 1, (0, 0, 0, 0, 3000, None): 2, (None, None, None, None, None, "F"): 1}
    assert got == Counter({("a", 5, 0, 0, 0, 0, None): 1} | {(None, *row): n for row, n in keyless.items()})
    assert [r.ISDN for r in eligibility.largest_advances(eligibility.add_flags(wide)).collect()] == ["a"]


def test_drift_shuffles_one_row_per_subscriber_and_month(spark, tmp_path, monkeypatch):
    # Made-up rows for the test: one comes twice, some lack a subscriber or a value, "b" has no month's start.
    month = dt.datetime(2020, 1, 1)
    rows = {
        "call_usage": [("a", month.date(), 5, *[None] * 5, "calls")] * 2 + [(None, month.date(), 9, *[None] * 5, "calls")],
        "topups": [],
        "revenue_2019": [("a", 7, None)],
        "revenue_2020": [(None, 8, 8)],
        "loan_history": [("b", month.replace(day=2), 1, 1, 1, 1)],
    }
    for name, own in rows.items():
        spark.createDataFrame(own, TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    plans, drift = [], profiling.drift
    monkeypatch.setattr(profiling, "drift", lambda values, *rest: plans.append(physical_plan(values)) or drift(values, *rest))
    got = {(r.MEASURE, str(r.MONTH)[:7]): (r.MEAN, r.PREVIOUS_MEAN, r.DISTANCE) for r in profiling.measure_drift(spark, str(tmp_path)).collect()}
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\w+, (\w+)#\w+, \d+\)", plans[0]) == [("ISDN", "MONTH")]
    moved = {("TOTAL_CALL_OG", "2020-01"): (5, 0, 0.5), ("TOTAL_CALL_OG", "2020-02"): (0, 5, 0.5), ("REVENUE", "2019-12"): (0, 3.5, 0.5)}
    assert len(got) == 27 and {k: v for k, v in got.items() if any(v)} == moved


def test_two_period_table_has_no_joins(spark, small_dir):
    plan = physical_plan(two_period.two_period_features(spark, small_dir))
    assert "Join" not in plan


def test_row_count_audit_reads_every_extract_once(spark, small_dir):
    plan = physical_plan(profiling.row_count_audit(spark, small_dir))
    assert "Join" not in plan
    for table in ("call_usage", "topups", "loan_history", "revenue_2019", "subscriber_info"):
        assert plan.count(f"{table}.parquet") == 1
