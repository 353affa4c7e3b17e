"""The wide subscriber table: calls, loans, revenue, top-ups, outcome and demographics.

Assembly semantics: full outer join of the widened calls, loans, revenue and
top-ups and the outcome on ``ISDN`` (plain join semantics: repeated keys
multiply, NULL keys never match), every NULL numeric column set to 0 - so a
subscriber without an outcome gets ``AMOUNT = 0, STATUS = 0`` - and then a
full outer join with demographics, whose own keys keep NULL measures.

Plan: one aggregate reads the three monthly extracts once, widens them and
collects the keys of every other input, which gives one row per subscriber
already hash-partitioned by key.  That row set is the spine: the revenue
extracts, the outcome and demographics are left-joined to it, each shuffled
once, and the wide table itself is never re-shuffled.  For a key with ``c_i``
rows in input ``i`` this yields ``prod(max(c_i, 1))`` rows, exactly as the
chain of full outer joins.  NULL-key rows are appended as rows of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advancescore.operators.columns import rename_positional, select_drop
from advancescore.operators.widen import null_key_groups, widen_many
from advancescore.plans.monthly import (
    INFO_RENAMES,
    OUTCOME_NAMES,
    REVENUE_2019_NAMES,
    REVENUE_2020_NAMES,
    call_source,
    loan_source,
    topup_source,
)
from advancescore.plans.periods import THREE_MONTHS
from advancescore.sources.tables import read_table

CALL_COLUMNS = [
    "TOTAL_CALL_OG_03", "TOTAL_DURATION_OG_03", "TOTAL_CALL_OG_02",
    "TOTAL_DURATION_OG_02", "TOTAL_CALL_OG_01", "TOTAL_DURATION_OG_01",
]
LOAN_COLUMNS = [
    f"{m}_{s}" for s in ("03", "02", "01") for m in ("LOAN", "LOAN_MONEY", "REFUND", "REFUND_MONEY")
]
REVENUE_COLUMNS = ["REVENUE_02", "REVENUE_03", "REVENUE_01"]
SCRATCH_COLUMNS = [
    "TOTAL_SCRATCH_03", "TOTAL_SCRATCH_VALUE_03", "TOTAL_SCRATCH_02",
    "TOTAL_SCRATCH_VALUE_02", "TOTAL_SCRATCH_01", "TOTAL_SCRATCH_VALUE_01",
]
OUTCOME_COLUMNS = ["AMOUNT", "STATUS"]
INFO_COLUMNS = ["SEX", "SUB_AGE", "MONTH_ACTIVE", "SEGMENT", "PACKAGE_CODE"]
SUBSCRIBER_COLUMNS = [
    "ISDN", *CALL_COLUMNS, *LOAN_COLUMNS, *REVENUE_COLUMNS, *SCRATCH_COLUMNS, *OUTCOME_COLUMNS, *INFO_COLUMNS,
]


def outcome_table(loan_outcomes: DataFrame) -> DataFrame:
    """Advance requests as ``ISDN, AMOUNT, STATUS`` (bound by position)."""
    return rename_positional(loan_outcomes, OUTCOME_NAMES)


def info_table(subscriber_info: DataFrame) -> DataFrame:
    """Demographics with upper-case names, text kept exactly as stored."""
    return subscriber_info.select(*[F.col(src).alias(dst) for src, dst in INFO_RENAMES.items()])


def _union(dfs):
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def assemble_subscribers(
    calls: DataFrame,
    loan_history: DataFrame,
    topups: DataFrame,
    revenue_2019: DataFrame,
    revenue_2020: DataFrame,
    outcome: DataFrame,
    info: DataFrame,
) -> DataFrame:
    """Assemble the wide subscriber table from the raw extracts, outcome and demographics."""
    sources = [call_source(calls), loan_source(loan_history), topup_source(topups)]
    r19 = rename_positional(revenue_2019, REVENUE_2019_NAMES)
    r20 = select_drop(rename_positional(revenue_2020, REVENUE_2020_NAMES), drop=["REVENUE_202002"])
    joined_inputs = [r19, r20, outcome]
    spine = widen_many(
        sources, key_frames=[*[(df, "ISDN", True) for df in joined_inputs], (info, "ISDN", False)]
    )
    out = spine
    for df in [*joined_inputs, info]:
        out = out.join(df.where("ISDN IS NOT NULL"), "ISDN", "left")
    measures = [c for c in SUBSCRIBER_COLUMNS if c not in INFO_COLUMNS and c != "ISDN"]
    zero = {c: "CAST(0 AS INT)" if c == "STATUS" else "CAST(0 AS BIGINT)" for c in measures}
    keyed = out.selectExpr(
        "ISDN",
        *[f"CASE WHEN _marked THEN coalesce({c}, {zero[c]}) ELSE {c} END AS {c}" for c in measures],
        *INFO_COLUMNS,
    )
    early_nulls = _union(
        [null_key_groups(sources), *[df.where("ISDN IS NULL") for df in joined_inputs], info.where("FALSE")]
    )
    early_nulls = early_nulls.selectExpr(
        "ISDN", *[f"coalesce({c}, {zero[c]}) AS {c}" for c in measures], *INFO_COLUMNS
    )
    # their key is a constant, so that a job that drops these rows doesn't scan for them
    early_nulls = early_nulls.withColumn("ISDN", F.lit(None).cast(keyed.schema["ISDN"].dataType))
    info_nulls = _union([info.where("ISDN IS NULL"), keyed.where("FALSE")])
    return _union([keyed, early_nulls, info_nulls]).select(*SUBSCRIBER_COLUMNS)


def subscriber_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide subscriber table built from the stored extracts of ``tables_dir``."""
    return assemble_subscribers(
        read_table(spark, tables_dir, "call_usage", months=THREE_MONTHS.values()),
        read_table(spark, tables_dir, "loan_history", months=THREE_MONTHS.values()),
        read_table(spark, tables_dir, "topups", months=THREE_MONTHS.values()),
        read_table(spark, tables_dir, "revenue_2019"),
        read_table(spark, tables_dir, "revenue_2020"),
        outcome_table(read_table(spark, tables_dir, "loan_outcomes")),
        info_table(read_table(spark, tables_dir, "subscriber_info")),
    )


def subscriber_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query: the assembled wide subscriber table."""
    return subscriber_table(spark, tables_dir)
