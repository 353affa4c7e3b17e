"""Binary classification metrics over a scored DataFrame.

Inputs are a label column (0/1), a 0/1 prediction column and, for curves, any
numeric score column.  Count-based metrics come from one aggregate of the
confusion counts; every later metric is an expression on that one-row result,
so the scored data is scanned once.

Curves use the cumulative counts ``TP(t)`` and ``FP(t)`` of rows scoring at or
above each distinct score ``t``.  The areas need no ``lag``: the previous
curve point is ``(TP(t) - pos(t), FP(t) - neg(t))``.  The cumulative counts are
computed without a single-task window: distinct scores are cut into buckets at
approximate quantiles, running sums are taken within each bucket in
parallel, and each bucket is offset by the totals of the buckets above it (a
table with one row per bucket).  The plan is the same for every size of input.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advancescore.session import staged

LABELS = (0, 1)
#: Ranges of scores that the running counts of a curve are taken in.
RANGES = 64


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, True))


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row ``TP, FP, FN, TN`` for label 1 as the positive class."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        _count((y == 1) & (p == 1)).alias("TP"),
        _count((y == 0) & (p == 1)).alias("FP"),
        _count((y == 1) & (p == 0)).alias("FN"),
        _count((y == 0) & (p == 0)).alias("TN"),
    )


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``LABEL, PREDICTION, COUNT`` for all four cells of {0, 1} x {0, 1}, empty cells as 0."""
    c = confusion_counts(df, label, prediction)
    cells = [
        F.struct(F.lit(y).alias("LABEL"), F.lit(p).alias("PREDICTION"), F.col(n).alias("COUNT"))
        for y, p, n in ((0, 0, "TN"), (0, 1, "FP"), (1, 0, "FN"), (1, 1, "TP"))
    ]
    return c.select(F.inline(F.array(*cells)))


def _ratio(num: Column, den: Column, empty: Column) -> Column:
    return F.when(den == 0, empty).otherwise(num.cast("double") / den.cast("double"))


def _null_double() -> Column:
    return F.lit(None).cast("double")


def accuracy_expr() -> Column:
    n = F.col("TP") + F.col("FP") + F.col("FN") + F.col("TN")
    return _ratio(F.col("TP") + F.col("TN"), n, _null_double())


def _per_label(label_value: int) -> dict[str, Column]:
    """Counts with ``label_value`` taken as the positive class."""
    if label_value == 1:
        return {"tp": F.col("TP"), "fp": F.col("FP"), "fn": F.col("FN"), "tn": F.col("TN")}
    return {"tp": F.col("TN"), "fp": F.col("FN"), "fn": F.col("FP"), "tn": F.col("TP")}


def precision_expr(label_value: int = 1) -> Column:
    """TP / (TP + FP); 0.0 when nothing is predicted as the class."""
    c = _per_label(label_value)
    return _ratio(c["tp"], c["tp"] + c["fp"], F.lit(0.0))


def recall_expr(label_value: int = 1) -> Column:
    """TP / (TP + FN); NULL when no row has the class."""
    c = _per_label(label_value)
    return _ratio(c["tp"], c["tp"] + c["fn"], _null_double())


def fpr_expr(label_value: int = 1) -> Column:
    """FP / (FP + TN); NULL when no row has another class."""
    c = _per_label(label_value)
    return _ratio(c["fp"], c["fp"] + c["tn"], _null_double())


def f1_expr(label_value: int = 1) -> Column:
    """2PR / (P + R); 0.0 when P + R = 0; NULL when R is NULL."""
    p, r = precision_expr(label_value), recall_expr(label_value)
    return F.when(r.isNull(), _null_double()).when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def hard_auroc_expr() -> Column:
    """Area under the ROC curve of a 0/1 prediction: (TPR + TNR) / 2; NULL without both labels."""
    pos = F.col("TP") + F.col("FN")
    neg = F.col("FP") + F.col("TN")
    tpr = F.col("TP").cast("double") / pos
    tnr = F.col("TN").cast("double") / neg
    return F.when((pos == 0) | (neg == 0), _null_double()).otherwise((tpr + tnr) / 2)


def hard_auprc_expr() -> Column:
    """Area under the precision-recall curve of a 0/1 prediction; NULL without positives.

    With both predictions present it is ``R P + (1 - R)(P + prevalence) / 2``;
    with a single predicted value the curve is flat at the prevalence.
    """
    pos = F.col("TP") + F.col("FN")
    n = pos + F.col("FP") + F.col("TN")
    prevalence = pos.cast("double") / n
    predicted = F.col("TP") + F.col("FP")
    prec = F.col("TP").cast("double") / predicted
    rec = F.col("TP").cast("double") / pos
    both = rec * prec + (1 - rec) * (prec + prevalence) / 2
    return (
        F.when(pos == 0, _null_double())
        .when((predicted == 0) | (predicted == n), prevalence)
        .otherwise(both)
    )


def by_label(counts: DataFrame, name: str, expr_for) -> DataFrame:
    """One row per label in {0, 1} with ``name`` computed by ``expr_for(label)``."""
    cells = [F.struct(F.lit(v).alias("LABEL"), expr_for(v).alias(name)) for v in LABELS]
    return counts.select(F.inline(F.array(*cells)))


def metrics_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: confusion counts and every label-1 metric, from one scan of ``df``."""
    return confusion_counts(df, label, prediction).select(
        "TP", "FP", "FN", "TN",
        accuracy_expr().alias("ACCURACY"),
        precision_expr(1).alias("PRECISION"),
        recall_expr(1).alias("RECALL"),
        fpr_expr(1).alias("FPR"),
        f1_expr(1).alias("F1"),
        hard_auroc_expr().alias("AUROC"),
        hard_auprc_expr().alias("AUPRC"),
    )


# Curves ----------------------------------------------------------------------------------


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """``score, pos, neg``: positive and negative rows per distinct score (map-side combined)."""
    y = F.col(label)
    return df.groupBy(F.col(score).cast("double").alias("score")).agg(
        _count(y == 1).alias("pos"), _count(y == 0).alias("neg")
    )


def range_splits(scored: DataFrame, parts: int, relative_error: float) -> list[float]:
    """Borders of about ``parts`` ranges of ``score`` with equal numbers of rows.

    A score that fills a whole range by itself gets one that holds nothing else.
    """
    found = scored.approxQuantile("score", [i / parts for i in range(1, parts)], relative_error)
    repeated = {a for a, b in zip(found, found[1:]) if a == b}
    cuts = {*found, *(math.nextafter(c, math.inf) for c in repeated)}
    return [-math.inf, *sorted(cuts or {0.0}), math.inf]


def in_ranges(scored: DataFrame, splits: list[float]) -> DataFrame:
    """Add ``_b``, the number of the range that ``score`` lies in."""
    return Bucketizer(splits=splits, inputCol="score", outputCol="_b").transform(scored)


def cumulative_from_top(g: DataFrame, columns=("pos", "neg", "one"), ranges: int = RANGES) -> DataFrame:
    """Add ``cum_<c>`` (sum over all scores >= this one) and ``tot_<c>`` for each column.

    ``g`` holds one row per distinct ``score``.  Scores are cut at approximate
    quantiles into ``ranges``, the running sums run within each range in
    parallel, and each range is offset by the totals of the ranges above it -
    a table with one row per range, which bounds what is broadcast.  Larger
    clusters take more ranges.
    """
    bucketed = in_ranges(g, range_splits(g, ranges, 0.1 / ranges))
    within = Window.partitionBy("_b").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    local = bucketed.select("*", *[F.sum(c).over(within).alias(f"_l_{c}") for c in columns])
    totals = bucketed.groupBy("_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    above = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = totals.select(
        "_b",
        *[F.coalesce(F.sum(f"_t_{c}").over(above), F.lit(0)).alias(f"_o_{c}") for c in columns],
        *[F.sum(f"_t_{c}").over(everything).alias(f"tot_{c}") for c in columns],
    )
    joined = local.join(F.broadcast(offsets), "_b")
    return joined.select(
        *g.columns,
        *[(F.col(f"_l_{c}") + F.col(f"_o_{c}")).alias(f"cum_{c}") for c in columns],
        *[f"tot_{c}" for c in columns],
    )


def _curve(df: DataFrame, label: str, score: str, ranges: int = RANGES) -> DataFrame:
    """Cumulative counts per distinct score; the scored rows are read once."""
    return cumulative_from_top(staged(score_counts(df, label, score).withColumn("one", F.lit(1))), ranges=ranges)


def roc_points(df: DataFrame, label: str, score: str, ranges: int = RANGES) -> DataFrame:
    """``POINT, FPR, TPR``: (0, 0), then ``(FP(t)/N, TP(t)/P)`` per distinct score descending, then (1, 1).

    Rates are NULL when there are no negatives (FPR) or no positives (TPR).
    """
    g = staged(score_counts(df, label, score).withColumn("one", F.lit(1)))
    cum = cumulative_from_top(g, ranges=ranges)

    def rate(num: Column, den: Column) -> Column:
        return F.when(den > 0, num.cast("double") / den)

    mid = cum.select(
        F.col("cum_one").cast("int").alias("POINT"),
        rate(F.col("cum_neg"), F.col("tot_neg")).alias("FPR"),
        rate(F.col("cum_pos"), F.col("tot_pos")).alias("TPR"),
    )
    tot = g.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("K"))
    ends = tot.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit(0).alias("POINT"),
                    F.when(F.col("N") > 0, F.lit(0.0)).alias("FPR"),
                    F.when(F.col("P") > 0, F.lit(0.0)).alias("TPR"),
                ),
                F.struct(
                    (F.col("K") + 1).cast("int").alias("POINT"),
                    F.when(F.col("N") > 0, F.lit(1.0)).alias("FPR"),
                    F.when(F.col("P") > 0, F.lit(1.0)).alias("TPR"),
                ),
            )
        )
    )
    return ends.unionByName(mid)


def _wins(cum_pos: Column) -> Column:
    """Twice the pairs won by positives against this score's negatives, as doubles: the product outgrows 64 bits."""
    return F.col("neg").cast("double") * (2.0 * cum_pos.cast("double") - F.col("pos").cast("double"))


def area_expr() -> Column:
    """Aggregate of ``pos``, ``neg`` and ``cum_pos`` per score, or per range of scores, to the area; NULL without both labels."""
    p, n = F.sum("pos").cast("double"), F.sum("neg").cast("double")
    return F.when((p > 0) & (n > 0), F.sum(_wins(F.col("cum_pos"))) / (2.0 * p * n))


def area_of_curve(cum: DataFrame) -> DataFrame:
    """``AUROC`` from rows with ``pos``, ``neg`` and ``cum_pos`` per score or per range of scores."""
    return cum.agg(area_expr().alias("AUROC"))


def area_under_roc(df: DataFrame, label: str, score: str, ranges: int = RANGES) -> DataFrame:
    """``AUROC``: trapezoid area under the ROC points; ties count one half; NULL without both labels.

    Equals the share of (positive, negative) pairs where the positive scores
    higher, ties counting one half.
    """
    return area_of_curve(_curve(df, label, score, ranges))


def area_under_roc_by_group(df: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """``group, N_POSITIVE, N_NEGATIVE, AUROC``: the exact area of every group; rows without a score are left out.

    Rows are first counted per group and distinct score.  These counts are
    dealt to ranges of group and score; running sums run within each range and
    are offset by the group's totals in the ranges above.
    """
    y = F.col(label)
    scored = df.where(F.col(score).isNotNull())
    counts = scored.groupBy(group, F.col(score).cast("double").alias("score")).agg(_count(y == 1).alias("pos"), _count(y == 0).alias("neg"))
    ranged = staged(counts.repartitionByRange(F.col(group), F.col("score").desc()).withColumn("_b", F.spark_partition_id()))
    within = Window.partitionBy(group, "_b").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    above = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(group, "_b").agg(F.sum("pos").alias("_t"))
    offsets = totals.select(group, "_b", F.coalesce(F.sum("_t").over(above), F.lit(0)).alias("_o"))
    cum = ranged.withColumn("_l", F.sum("pos").over(within)).join(offsets, [group, "_b"]).withColumn("cum_pos", F.col("_l") + F.col("_o"))
    return cum.groupBy(group).agg(F.sum("pos").alias("N_POSITIVE"), F.sum("neg").alias("N_NEGATIVE"), area_expr().alias("AUROC"))


def area_under_pr(df: DataFrame, label: str, score: str, ranges: int = RANGES) -> DataFrame:
    """``AUPRC``: trapezoid area over recall, starting at (0, precision of the top score); NULL without positives."""
    cum = _curve(df, label, score, ranges)
    tp, fp = F.col("cum_pos").cast("double"), F.col("cum_neg").cast("double")
    prec = tp / (tp + fp)
    prev_tp, prev_fp = tp - F.col("pos"), fp - F.col("neg")
    prev_prec = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(prec)
    p = F.sum("pos")
    area = F.sum(F.col("pos") * (prec + prev_prec) / 2)
    return cum.agg(F.when(p > 0, area / p.cast("double")).alias("AUPRC"))


def binned_area_under_roc(df: DataFrame, label: str, score: str, bins: int = 2000) -> DataFrame:
    """``AUROC`` estimated from score bins, for very large scored sets; NULL without both labels.

    Scores are cut at ``bins`` approximate quantiles, and a score that many
    rows share has a bin of its own.  Pairs in different bins are ordered by
    bin and pairs in one bin count one half, which is exact for shared scores;
    other bins hold at most about two ``bins``-ths of the rows, so the error is
    at most about ``2 / bins``.  Only the table of bins is windowed.
    """
    scored = df.select(F.col(score).cast("double").alias("score"), F.col(label).alias("_y"))
    binned = in_ranges(scored, range_splits(scored, bins, 0.1 / bins))
    per_bin = binned.groupBy("_b").agg(_count(F.col("_y") == 1).alias("pos"), _count(F.col("_y") == 0).alias("neg"))
    above = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return area_of_curve(per_bin.withColumn("cum_pos", F.sum("pos").over(above)))
