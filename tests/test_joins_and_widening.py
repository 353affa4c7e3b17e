"""Widening and multi-way joins against brute-force results on rows with repeated and NULL keys."""

import datetime as dt
from collections import Counter

from advancescore.operators.joins import outer_join_many
from advancescore.operators.widen import widen_by_period


def brute_full_join(tables):
    """Chained full outer joins over lists of tuples (key first), NULL keys never matching."""
    acc = [(r[0], r[1:]) for r in tables[0]]
    width = len(tables[0][0]) - 1
    for t in tables[1:]:
        w = len(t[0]) - 1
        out, matched = [], set()
        for k, vals in acc:
            hits = [r for r in t if k is not None and r[0] == k]
            for h in hits:
                out.append((k, vals + h[1:]))
            if not hits:
                out.append((k, vals + (None,) * w))
            matched.update(id(h) for h in hits)
        for r in t:
            if id(r) not in matched:
                out.append((r[0], (None,) * width + r[1:]))
        acc, width = out, width + w
    return Counter((k, *v) for k, v in acc)


def test_outer_join_many_equals_chained_full_joins(spark):
    a = [("k1", 1), ("k1", 2), ("k2", 3), (None, 4)]
    b = [("k1", 10), ("k3", 30), (None, 40), (None, 41)]
    c = [("k2", 100), ("k3", 300), ("k3", 301), ("k4", 400)]
    d = [("k5", 1000)]
    dfs = [spark.createDataFrame(t, f"ISDN string, v{i} long") for i, t in enumerate((a, b, c, d))]
    got = Counter(tuple(r) for r in outer_join_many(dfs, "ISDN").collect())
    assert got == brute_full_join([a, b, c, d])


def test_widening_sums_per_period_and_ignores_other_months(spark):
    nov, dec, feb = dt.date(2019, 11, 1), dt.date(2019, 12, 1), dt.date(2020, 2, 1)
    rows = [("a", nov, 1), ("a", nov, 1), ("a", dec, None), ("b", feb, 7), (None, dec, 3), (None, nov, 2)]
    df = spark.createDataFrame(rows, "k string, month date, m long")
    wide = widen_by_period(df, "k", "month", {"03": "2019-11-01", "02": "2019-12-01"}, {"M": "m"})
    got = {r["ISDN"]: (r["M_03"], r["M_02"]) for r in wide.collect()}
    assert got == {"a": (2, 0), None: (2, 3)}


def test_widening_plan_has_one_shuffle_and_no_python(spark):
    df = spark.createDataFrame([("a", dt.date(2019, 11, 1), 1)], "k string, month date, m long")
    wide = widen_by_period(df, "k", "month", {"03": "2019-11-01"}, {"M": "m"})
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_widen_many_equals_joined_single_widenings(spark):
    from advancescore.operators.widen import PeriodSource, null_key_groups, widen_many

    nov, dec = dt.date(2019, 11, 1), dt.date(2019, 12, 1)
    calls = spark.createDataFrame(
        [("a", nov, 1), ("a", nov, 2), ("b", dec, None), (None, nov, 5), ("c", dt.date(2020, 2, 1), 9)],
        "k string, month date, m long",
    )
    loans = spark.createDataFrame([("a", dec, 7), ("d", nov, 1), (None, dec, 3), (None, dec, 4)], "k string, month date, n long")
    periods = {"03": "2019-11-01", "02": "2019-12-01"}
    sources = [PeriodSource(calls, "k", "month", periods, {"M": "m"}), PeriodSource(loans, "k", "month", periods, {"N": "n"})]
    keys = spark.createDataFrame([("e",), ("a",), (None,)], "k string")
    together = widen_many(sources, key_frames=[(keys, "k", False)])
    got = {r["ISDN"]: (r["M_03"], r["M_02"], r["N_03"], r["N_02"], r["_marked"]) for r in together.collect()}
    assert got == {
        "a": (3, 0, 0, 7, True),
        "b": (0, 0, None, None, True),
        "d": (None, None, 1, 0, True),
        "e": (None, None, None, None, False),
    }
    nulls = Counter((r["M_03"], r["M_02"], r["N_03"], r["N_02"]) for r in null_key_groups(sources).collect())
    assert nulls == Counter([(5, 0, None, None), (None, None, 0, 7)])
    separate = outer_join_many(
        [widen_by_period(calls, "k", "month", periods, {"M": "m"}), widen_by_period(loans, "k", "month", periods, {"N": "n"})],
        "ISDN",
    )
    expected = Counter(tuple(r) for r in separate.collect())
    combined = together.drop("_marked").where("ISDN != 'e'").unionByName(null_key_groups(sources))
    assert Counter(tuple(r) for r in combined.select(*separate.columns).collect()) == expected


def test_two_inputs_keep_their_rows_without_a_key(spark):
    left = spark.createDataFrame([(None, 1)] * 50 + [("a", 2)], "ISDN string, x int")
    right = spark.createDataFrame([(None, 3)] * 40 + [("a", 4), ("b", 5)], "ISDN string, y int")
    rows = Counter(map(tuple, outer_join_many([left, right]).collect()))
    assert rows == Counter({(None, 1, None): 50, (None, None, 3): 40, ("a", 2, 4): 1, ("b", None, 5): 1})
