"""Seeded splits and profiles on built rows."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from advancescore.operators.profile import count_statistics, key_audit, null_counts, numeric_profile, value_counts


def py_hash(seed, key):
    return int(hashlib.md5(f"{seed}:{key or ''}".encode()).hexdigest()[:8], 16)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    r = numeric_profile(df).first()
    assert (r.COUNT, r.Q25, r.Q50, r.Q75, r.MIN, r.MAX) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)
    empty = numeric_profile(df.where("x IS NULL")).first()
    assert (empty.COUNT, empty.Q50, empty.MAX) == (0, None, None)
    approx = numeric_profile(df, exact=False).first()
    assert approx.MIN <= approx.Q25 <= approx.Q50 <= approx.Q75 <= approx.MAX
    single = numeric_profile(spark.createDataFrame([(5.0,)], "x double")).first()
    assert single.STD is None and single.MEAN == pytest.approx(5.0)


def test_null_counts_and_key_audit(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 1.0), ("a", 2.0), (None, float("nan")), (None, None), ("b", 3.0), ("", 4.0)],
        "k string, x double",
    )
    assert {r.COLUMN_NAME: r.NULL_COUNT for r in null_counts(df).collect()} == {"k": 2, "x": 2}
    r = key_audit(df, "k").first()
    assert (r.ROWS, r.NULL_KEY_ROWS, r.DISTINCT_KEYS, r.REPEATED_KEYS, r.MAX_ROWS_PER_KEY, r.REPEATED_ROWS) == (
        7, 2, 3, 1, 3, 1,
    )


def test_exact_quantiles_match_sorting(spark):
    import random

    rng = random.Random(3)
    rows = [("a", float(rng.randint(0, 50))) for _ in range(300)] + [("b", float(rng.gauss(0, 5))) for _ in range(41)]
    rows += [("c", 7.0)] + [("d", None)]
    long = spark.createDataFrame(rows, "COLUMN_NAME string, v double")
    got = {r.COLUMN_NAME: (r.q0, r.q1, r.q2) for r in count_statistics(value_counts(long)).collect()}

    def interpolated(values, p):
        values = sorted(values)
        pos = p * (len(values) - 1)
        lo = int(math.floor(pos))
        hi = min(lo + 1, len(values) - 1)
        return values[lo] + (pos - lo) * (values[hi] - values[lo])

    for name in ("a", "b", "c"):
        values = [v for c, v in rows if c == name]
        assert got[name] == pytest.approx(tuple(interpolated(values, p) for p in (0.25, 0.5, 0.75)))
    assert got["d"] == (None, None, None)
