"""Metric operators against hand counts and brute-force pair counting."""

import random

import pytest

from advancescore.operators import metrics as M

# (label, prediction) rows giving TP 4, FP 1, FN 2, TN 3.
EXAMPLE = [(1, 1)] * 4 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 3


def test_report_from_confusion_counts(spark):
    df = spark.createDataFrame(EXAMPLE, "label int, prediction int")
    r = M.metrics_report(df).first()
    assert (r.TP, r.FP, r.FN, r.TN) == (4, 1, 2, 3)
    assert r.ACCURACY == pytest.approx(0.7)
    assert r.PRECISION == pytest.approx(0.8)
    assert r.RECALL == pytest.approx(2 / 3)
    assert r.FPR == pytest.approx(0.25)
    assert r.F1 == pytest.approx(8 / 11)
    assert r.AUROC == pytest.approx(17 / 24)
    assert r.AUPRC == pytest.approx(23 / 30)


def test_curve_areas_agree_with_the_report_on_hard_predictions(spark):
    df = spark.createDataFrame(EXAMPLE, "label int, prediction int")
    assert M.area_under_roc(df, "label", "prediction").first()[0] == pytest.approx(17 / 24)
    assert M.area_under_pr(df, "label", "prediction").first()[0] == pytest.approx(23 / 30)
    points = sorted(tuple(r) for r in M.roc_points(df, "label", "prediction").collect())
    assert points == [(0, 0.0, 0.0), (1, 0.25, 4 / 6), (2, 1.0, 1.0), (3, 1.0, 1.0)]


def test_confusion_matrix_lists_all_cells(spark):
    df = spark.createDataFrame([(1, 1), (1, 1)], "label int, prediction int")
    cells = {(r.LABEL, r.PREDICTION): r.COUNT for r in M.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 2}


def test_undefined_metrics(spark):
    df = spark.createDataFrame([(1, 0), (1, 0)], "label int, prediction int")
    r = M.metrics_report(df).first()
    assert r.PRECISION == 0.0 and r.FPR is None and r.AUROC is None and r.F1 == 0.0


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_bucketed_cumulative_counts_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 1), float(rng.randint(0, 40))) for _ in range(400)]
    df = spark.createDataFrame(rows, "label int, score double")
    g = M.score_counts(df, "label", "score").withColumn("one", M.F.lit(1))
    cum = {r.score: (r.cum_pos, r.cum_neg, r.cum_one) for r in M.cumulative_from_top(g, ranges=7).collect()}
    for s, (tp, fp, k) in cum.items():
        assert tp == sum(1 for y, x in rows if x >= s and y == 1)
        assert fp == sum(1 for y, x in rows if x >= s and y == 0)
        assert k == len({x for _, x in rows if x >= s})
    auc = M.area_under_roc(df, "label", "score", ranges=5).first()[0]
    assert auc == pytest.approx(brute_auc(rows))


def test_binned_area_is_within_tolerance(spark):
    rng = random.Random(9)
    rows = [(y, rng.gauss(y * 0.7, 1.0)) for y in (rng.randint(0, 1) for _ in range(3000))]
    df = spark.createDataFrame(rows, "label int, score double")
    est = M.binned_area_under_roc(df, "label", "score", bins=200).first()[0]
    assert abs(est - brute_auc(rows)) <= 0.005


def test_binned_area_with_many_ties_is_exact_for_them(spark):
    rng = random.Random(4)
    rows = [(rng.randint(0, 1), float(rng.choice([0, 0, 0, 1, 2]))) for _ in range(2000)]
    df = spark.createDataFrame(rows, "label int, score double")
    assert M.binned_area_under_roc(df, "label", "score", bins=100).first()[0] == pytest.approx(brute_auc(rows))


def test_areas_without_rows_or_with_one_label_are_null(spark):
    df = spark.createDataFrame([(1, 0.5), (1, 0.7)], "label int, score double")
    for scored in (df, df.limit(0)):
        assert M.area_under_roc(scored, "label", "score").first()[0] is None
        assert M.binned_area_under_roc(scored, "label", "score").first()[0] is None
    assert M.roc_points(df.limit(0), "label", "score").count() == 2


def test_area_of_billions_of_rows(spark):
    counts = spark.sql("SELECT * FROM VALUES (2.0D, 5000000000L, 0L, 1), (1.0D, 0L, 5000000000L, 1) AS t(score, pos, neg, one)")
    assert M.area_of_curve(M.cumulative_from_top(counts)).first()[0] == 1.0
