"""Eligibility rules, the policy and cohort reports over the wide subscriber table.

Flags are native column expressions added in one projection; the reports are
single aggregates (one shuffle, partial aggregation map-side) whose output is
one small row per cohort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advancescore.functions import rules as R
from advancescore.operators.filters import all_zero_filter, any_positive_filter
from advancescore.plans.assembly import subscriber_table

LOAN_COUNTS = ["LOAN_01", "LOAN_02", "LOAN_03"]


def add_flags(df: DataFrame, flags: Mapping[str, Column] | None = None) -> DataFrame:
    """Add flag columns in one pass; the default is the six live policy flags."""
    return df.withColumns(dict(R.live_rules() if flags is None else flags))


def eligible(df: DataFrame, groups: Sequence[Sequence[str]] = R.POLICY_GROUPS) -> DataFrame:
    """Rows passing the policy (an AND of ORs of flags equal to 1)."""
    return df.where(R.policy(groups))


def ever_borrowers(df: DataFrame) -> DataFrame:
    """Rows with an advance in at least one of the three periods."""
    return any_positive_filter(df, LOAN_COUNTS)


def never_borrowers(df: DataFrame) -> DataFrame:
    """Rows with no advance in any of the three periods (NULL loan columns fail)."""
    return all_zero_filter(df, LOAN_COUNTS)


def cohort_counts(df: DataFrame, cohort: str = "SEGMENT", status: str = "STATUS") -> DataFrame:
    """Per cohort: rows passing the policy and those of them with positive outcome.

    Every cohort present in the input appears, with 0 when nothing passes;
    NULL cohorts form one group.  Flags must already be present.
    """
    passing = R.policy_sql()
    return df.groupBy(cohort).agg(
        F.expr(f"count_if({passing}) AS ELIGIBLE"),
        F.expr(f"count_if(({passing}) AND `{status}` = 1) AS POSITIVE"),
    )


def rule_value_counts(
    df: DataFrame, rule_names: Sequence[str], cohort: str = "SEGMENT", status: str = "STATUS"
) -> DataFrame:
    """Per cohort, rule and flag value 0/1: rows and positive rows, in one aggregate.

    All ``2 * len(rule_names)`` rows appear for each cohort; NULL flags count
    in neither value.
    """
    aggs = []
    cells = []
    for i, r in enumerate(rule_names):
        for v in (0, 1):
            aggs.append(F.expr(f"count_if(`{r}` = {v}) AS n{i}_{v}"))
            aggs.append(F.expr(f"count_if(`{r}` = {v} AND `{status}` = 1) AS p{i}_{v}"))
            cells.append(f"struct('{r}' AS RULE, {v} AS VALUE, n{i}_{v} AS N_ROWS, p{i}_{v} AS N_POSITIVE)")
    wide = df.groupBy(cohort).agg(*aggs)
    return wide.selectExpr(f"`{cohort}` AS SEGMENT", f"inline(array({', '.join(cells)}))")


def rule_lift(df: DataFrame, rule_names: Sequence[str], cohort: str = "SEGMENT", status: str = "STATUS", amount: str = "AMOUNT") -> DataFrame:
    """Per cohort and rule: positive rates of requests with flag 1 and flag 0, their ratio and the rule's rank.

    Rules are ranked within a cohort by the distance between the two rates.
    Only rows with a positive amount count, but every cohort of ``df`` appears.
    """
    aggs, cells = [], []
    for i, r in enumerate(rule_names):
        for v in (0, 1):
            aggs.append(F.expr(f"count_if(`{r}` = {v} AND `{amount}` > 0) AS n{i}_{v}"))
            aggs.append(F.expr(f"count_if(`{r}` = {v} AND `{amount}` > 0 AND `{status}` = 1) AS p{i}_{v}"))
        cells.append(f"struct('{r}' AS RULE, n{i}_1 AS FLAGGED, n{i}_0 AS UNFLAGGED, p{i}_1 / nullif(n{i}_1, 0) AS FLAGGED_RATE, p{i}_0 / nullif(n{i}_0, 0) AS UNFLAGGED_RATE)")
    rates = df.groupBy(cohort).agg(*aggs).selectExpr(f"`{cohort}` AS SEGMENT", f"inline(array({', '.join(cells)}))")
    distance = "round(abs(FLAGGED_RATE - UNFLAGGED_RATE), 9)"
    return rates.selectExpr(
        "*",
        "FLAGGED_RATE / nullif(UNFLAGGED_RATE, 0) AS LIFT",
        f"CASE WHEN {distance} IS NOT NULL THEN rank() OVER (PARTITION BY SEGMENT ORDER BY {distance} DESC NULLS LAST) END AS RULE_RANK",
    )


def threshold_sweep(
    df: DataFrame, revenue_multiples: Sequence[float], scratch_multiples: Sequence[float], cohort: str = "SEGMENT", status: str = "STATUS", amount: str = "AMOUNT"
) -> DataFrame:
    """Per cohort and pair of threshold multiples: rows passing the policy, positives and requests among them.

    All pairs are counted in one aggregate over the flagged rows.
    """
    flags = {f"_revenue_{i}": R.revenue_threshold(m) for i, m in enumerate(revenue_multiples)}
    flags |= {f"_scratch_{i}": R.scratch_threshold(m) for i, m in enumerate(scratch_multiples)}
    aggs, cells = [], []
    for i, revenue in enumerate(revenue_multiples):
        for j, scratch in enumerate(scratch_multiples):
            swapped = {"revenueThreshold": f"_revenue_{i}", "scratchThreshold": f"_scratch_{j}"}
            passing = R.policy_sql([[swapped.get(f, f) for f in group] for group in R.POLICY_GROUPS])
            counts = {"ELIGIBLE": "true", "POSITIVE": f"`{status}` = 1", "REQUESTS": f"`{amount}` > 0"}
            aggs += [F.expr(f"count_if(({passing}) AND {also}) AS {name}_{i}_{j}") for name, also in counts.items()]
            named = ", ".join(f"{name}_{i}_{j} AS {name}" for name in counts)
            cells.append(f"struct({float(revenue)}D AS REVENUE_MULTIPLE, {float(scratch)}D AS SCRATCH_MULTIPLE, {named})")
    return df.withColumns(flags).groupBy(cohort).agg(*aggs).selectExpr(f"`{cohort}` AS SEGMENT", f"inline(array({', '.join(cells)}))")


def largest_advances(df: DataFrame, revenue_multiple: float = 1.5, scratch_multiple: float = 2, key: str = "ISDN") -> DataFrame:
    """Per non-NULL key the largest advance that the policy would grant one of its rows, 0 when it grants none.

    The policy's conditions other than the thresholds don't depend on the
    amount; the thresholds are solved for it.  Flags must already be present.
    """
    thresholds = {"revenueThreshold", "scratchThreshold"}
    others = R.policy([group for group in R.POLICY_GROUPS if not thresholds & set(group)])
    covered = F.greatest(R.largest_amount(R.REVENUE, revenue_multiple), R.largest_amount(R.TOPUP_VALUE, scratch_multiple), F.lit(0))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.when(others, covered).otherwise(0)).cast("bigint").alias("MAX_AMOUNT"))


def best_policies(df: DataFrame, rule_names: Sequence[str], cohort: str = "SEGMENT", status: str = "STATUS", amount: str = "AMOUNT") -> DataFrame:
    """Per cohort the policies that no other beats in both requests reached and their share of positive outcomes.

    A policy is any set of the rules, all of which must flag a request.  Rows
    with a positive amount are first counted by which rules flag them; every
    such pattern then counts for each subset of its rules.  So the search works on
    at most 2 ** len(rule_names) patterns per cohort, however many rows there are.
    """
    rules = sorted(rule_names, key=str.encode)
    pattern = " + ".join(f"IF(`{name}` = 1, {1 << bit}, 0)" for bit, name in enumerate(rules))
    patterns = df.where(f"`{amount}` > 0").groupBy(F.col(cohort).alias("SEGMENT"), F.expr(pattern).alias("pattern")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(status) == 1, True)).alias("good")
    )
    subsets = f"aggregate(sequence(0, {len(rules) - 1}), array(pattern), (sets, bit) -> IF(getbit(pattern, bit) = 1, concat(sets, transform(sets, s -> s ^ shiftleft(1, bit))), sets))"
    reached = patterns.selectExpr("SEGMENT", "n", "good", f"explode({subsets}) AS policy").where("policy > 0").groupBy("SEGMENT", "policy").agg(
        F.sum("n").alias("REQUESTS"), F.sum("good").alias("POSITIVE")
    )
    names = ", ".join(f"IF(getbit(policy, {bit}) = 1, '{name}', NULL)" for bit, name in enumerate(rules))
    shortest = reached.groupBy("SEGMENT", "REQUESTS", "POSITIVE").agg(F.expr(f"min(struct(bit_count(policy) AS size, concat_ws('+', {names}) AS RULES)).RULES AS RULES"))
    # decimals tell any two different shares of fewer than three billion requests apart
    share = "CAST(POSITIVE AS DECIMAL(19,0)) / CAST(REQUESTS AS DECIMAL(19,0))"
    ranked = shortest.selectExpr("*", f"{share} AS share", "max(POSITIVE) OVER (PARTITION BY SEGMENT, REQUESTS) AS most")
    wider = "max(share) OVER (PARTITION BY SEGMENT ORDER BY REQUESTS DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    unbeaten = ranked.selectExpr("*", f"{wider} AS wider").where("POSITIVE = most AND (wider IS NULL OR share > wider)")
    return unbeaten.selectExpr("SEGMENT", "RULES", "REQUESTS", "POSITIVE", "POSITIVE / REQUESTS AS POSITIVE_SHARE")


def would_pass(wide: DataFrame, requests: DataFrame) -> DataFrame:
    """(ISDN, AMOUNT, POLICY) per distinct request: whether a wide-table row of the subscriber would pass the policy at that amount."""
    asked = requests.select("ISDN", "AMOUNT").distinct()
    judged = add_flags(wide.drop("AMOUNT").join(asked, "ISDN")).withColumn("passes", R.policy())
    found = judged.groupBy("ISDN", "AMOUNT").agg(F.max("passes").alias("POLICY"))
    return asked.join(found, ["ISDN", "AMOUNT"], "left").withColumn("POLICY", F.coalesce("POLICY", F.lit(False)))


# Queries ---------------------------------------------------------------------------------


def _rule_query(spark: SparkSession, tables_dir: str, name: str, expr: Column) -> DataFrame:
    wide = subscriber_table(spark, tables_dir)
    return wide.select("ISDN", "AMOUNT", expr.alias(name))


def rule_revenue_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``REVENUE_CHECK`` per wide-table row."""
    return _rule_query(spark, tables_dir, "REVENUE_CHECK", R.revenue_any())


def rule_scratch_avg_covers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ScratchAvgAmt`` per wide-table row."""
    return _rule_query(spark, tables_dir, "ScratchAvgAmt", R.scratch_avg_covers())


def rule_scratch_all_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ScratchAllAmt`` per wide-table row."""
    return _rule_query(spark, tables_dir, "ScratchAllAmt", R.scratch_all_cover())


def rule_revenue_all_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``RevenueAllAmt`` per wide-table row."""
    return _rule_query(spark, tables_dir, "RevenueAllAmt", R.revenue_all_cover())


def rule_scratch_two_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ScratchAllAmt2`` per wide-table row."""
    return _rule_query(spark, tables_dir, "ScratchAllAmt2", R.scratch_two_cover())


def rule_scratch_all_small(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ScratchAllAmtSmall`` per wide-table row."""
    return _rule_query(spark, tables_dir, "ScratchAllAmtSmall", R.scratch_all_small())


def rule_refund_covers_loan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``isRefundBigger`` per wide-table row."""
    return _rule_query(spark, tables_dir, "isRefundBigger", R.refund_covers_loan())


def rule_continuous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``revenueContinuous`` and ``scratchContinuous`` per wide-table row."""
    live = R.live_rules()
    return subscriber_table(spark, tables_dir).select(
        "ISDN", "AMOUNT", live["revenueContinuous"].alias("revenueContinuous"),
        live["scratchContinuous"].alias("scratchContinuous"),
    )


def rule_revenue_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``revenueThreshold`` per wide-table row."""
    return _rule_query(spark, tables_dir, "revenueThreshold", R.revenue_threshold())


def rule_scratch_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``scratchThreshold`` per wide-table row."""
    return _rule_query(spark, tables_dir, "scratchThreshold", R.scratch_threshold())


def rule_recent_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ratioScratchVariance`` and ``ratioRevenueVariance`` per wide-table row."""
    live = R.live_rules()
    return subscriber_table(spark, tables_dir).select(
        "ISDN", "AMOUNT", live["ratioScratchVariance"].alias("ratioScratchVariance"),
        live["ratioRevenueVariance"].alias("ratioRevenueVariance"),
    )


def rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide subscriber table with the six live flags added."""
    return add_flags(subscriber_table(spark, tables_dir))


def eligible_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged wide-table rows that pass the eligibility policy."""
    return eligible(rule_flags(spark, tables_dir))


def ever_loan_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide-table rows of subscribers with at least one advance in the three periods."""
    return ever_borrowers(subscriber_table(spark, tables_dir))


def zero_activity_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide-table rows of subscribers with no advance in any of the three periods."""
    return never_borrowers(subscriber_table(spark, tables_dir))


def cohort_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: per cohort, subscribers passing the policy and positives among them."""
    return cohort_counts(add_flags(subscriber_table(spark, tables_dir)))


def ever_loan_cohort_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort report restricted to subscribers who took an advance in the three periods."""
    return cohort_counts(add_flags(ever_borrowers(subscriber_table(spark, tables_dir))))


def rule_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort, rule and flag value: rows and positive rows, one rule at a time."""
    flags = R.all_rules()
    return rule_value_counts(add_flags(subscriber_table(spark, tables_dir), flags), list(flags))


def rule_lift_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort, how well each rule separates good requests from bad ones."""
    flags = R.all_rules()
    return rule_lift(add_flags(subscriber_table(spark, tables_dir), flags), list(flags))


def policy_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search all combinations of the rules, per cohort, for the policies worth considering."""
    flags = R.all_rules()
    return best_policies(add_flags(subscriber_table(spark, tables_dir), flags), list(flags))


SWEPT_MULTIPLES = (1.0, 1.5, 2.0, 2.5, 3.0)


def policy_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort, what the policy would let through at other revenue and top-up thresholds."""
    return threshold_sweep(add_flags(subscriber_table(spark, tables_dir)), SWEPT_MULTIPLES, SWEPT_MULTIPLES)


def advance_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer list: for each subscriber the largest advance that the eligibility policy would grant."""
    return largest_advances(add_flags(subscriber_table(spark, tables_dir)))
