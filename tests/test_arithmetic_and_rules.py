"""Exact arithmetic and rule flags on small hand-built rows, including NULL and boundary rows."""

from advancescore.functions import rules as R
from advancescore.functions.arithmetic import guarded_ratio, long_sum, pair_average, round_half_up, truncated_avg3


def test_guarded_ratio_rounds_half_up_and_guards_zero_and_null(spark):
    df = spark.createDataFrame(
        [(1, 8), (-1, 8), (29, 200), (201, 200), (5, 0), (0, 5), (None, 0), (3, None)], "a long, b long"
    )
    got = [r[0] for r in df.select(guarded_ratio("a", "b")).collect()]
    assert got == [0.13, -0.12, 0.14, 1.0, 0.0, 0.0, None, None]


def test_round_half_up_keeps_nan_and_null(spark):
    df = spark.createDataFrame([(877.5,), (-2.5,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 0)).collect()]
    assert got[:2] == [878.0, -2.0] and got[2] != got[2] and got[3] is None


def test_long_sum_does_not_wrap(spark):
    df = spark.createDataFrame([(2147483647, 1)], "a int, b int")
    assert df.select(long_sum("a", "b")).first()[0] == 2147483648


def test_pair_average_and_truncated_average(spark):
    df = spark.createDataFrame([(1, 2, -7), (None, 2, 0)], "a long, b long, c long")
    rows = df.select(pair_average("a", "b"), truncated_avg3("a", "b", "c")).collect()
    assert rows[0][0] == 1.5 and rows[0][1] == -1  # (1 + 2 - 7) / 3 truncates towards zero
    assert rows[1][0] is None and rows[1][1] is None


WIDE = (
    "REVENUE_03 long, REVENUE_02 long, REVENUE_01 long, TOTAL_SCRATCH_VALUE_03 long, TOTAL_SCRATCH_VALUE_02 long, "
    "TOTAL_SCRATCH_VALUE_01 long, TOTAL_SCRATCH_02 long, TOTAL_SCRATCH_01 long, LOAN_03 long, LOAN_02 long, "
    "LOAN_01 long, REFUND_03 long, REFUND_02 long, REFUND_01 long, AMOUNT long"
)


def wide_row(rev=(0, 0, 0), top=(0, 0, 0), cards=(1, 1), loans=(0, 0, 0), refunds=(0, 0, 0), d=0):
    return (*rev, *top, *cards, *loans, *refunds, d)


def flags(spark, rows, expr):
    df = spark.createDataFrame(rows, WIDE)
    return [r[0] for r in df.select(expr).collect()]


def test_revenue_any_is_inclusive_and_null_aware(spark):
    rows = [wide_row(rev=(0, 0, 55000)), wide_row(rev=(0, 0, 54999)), wide_row(rev=(None, 0, 55000))]
    assert flags(spark, rows, R.revenue_any()) == [1, 0, None]


def test_scratch_avg_uses_integer_tenth(spark):
    assert flags(spark, [wide_row(top=(16, 16, 16), d=15)], R.scratch_avg_covers()) == [1]


def test_cover_bounds_use_double_factors(spark):
    rows = [wide_row(top=(55000,) * 3, d=25000), wide_row(top=(22000,) * 3, d=10000)]
    assert flags(spark, rows, R.scratch_all_cover()) == [0, 1]
    assert flags(spark, [wide_row(rev=(55000,) * 3, d=50000)], R.revenue_all_cover()) == [0]
    two = [wide_row(top=(22000, 0, 22000), d=10000), wide_row(top=(22000, 0, 0), d=10000)]
    assert flags(spark, two, R.scratch_two_cover()) == [1, 0]
    small = [wide_row(top=(77000,) * 3, d=10000), wide_row(top=(192500,) * 3, d=25000)]
    assert flags(spark, small, R.scratch_all_small()) == [0, 1]


def test_refund_rule_compares_each_period(spark):
    rows = [wide_row(loans=(1, 1, 1), refunds=(1, 1, 1)), wide_row(loans=(1, 1, 1), refunds=(3, 0, 3))]
    assert flags(spark, rows, R.refund_covers_loan()) == [1, 0]


def test_continuity_is_three_valued(spark):
    rows = [wide_row(rev=(0, 1, 1)), wide_row(rev=(0, 0, 1)), wide_row(rev=(0, 0, None))]
    assert flags(spark, rows, R.continuous("REVENUE_01", "REVENUE_02")) == [1, 0, None]


def test_thresholds_truncate_the_average(spark):
    assert flags(spark, [wide_row(rev=(4, 5, 5), d=3)], R.revenue_threshold()) == [0]
    assert flags(spark, [wide_row(top=(4, 5, 5), d=3)], R.scratch_threshold()) == [0]
    assert flags(spark, [wide_row(top=(0, 0, 0), d=0)], R.scratch_threshold()) == [1]


def test_recent_stability_reads_the_latest_period(spark):
    rows = [wide_row(top=(6, 7, 4)), wide_row(top=(10, 10, 1))]
    assert flags(spark, rows, R.recent_stability(R.TOPUP_VALUE)) == [1, 0]


def test_policy_treats_null_as_not_one(spark):
    df = spark.createDataFrame(
        [(None, 1, 1, None, None, 1), (None, 0, 1, 1, 1, 1), (1, 1, 0, 0, 1, 1)],
        ", ".join(f"{n} int" for n in R.live_rules()),
    )
    assert [r[0] for r in df.select(R.policy()).collect()] == [True, False, False]


def test_all_rules_have_distinct_names(spark):
    names = list(R.all_rules())
    assert len(names) == 13 and len(set(names)) == 13
