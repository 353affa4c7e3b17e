"""Derived per-row features of the older two-period layout.

For a measure ``X`` held as ``X`` (current period) and ``X_01`` (previous):

* ``X_SUM``  = ``X_01 + X`` in 64-bit integers,
* ``X_AVG``  = ``(X_01 + X) / 2`` rounded half up to two places,
* ``A_PER_B`` = guarded ratio ``A / B`` (0.0 when either is 0), on the current
  period and as ``A_SUM_PER_B_SUM`` on the sums,
* ``is_X``   = ``X > 0`` as 0/1, on the current period and on the sum.

The ``_01`` columns are dropped.  All values follow the NULL rule of
``functions.arithmetic``: anything computed from a NULL input is NULL, so a
subscriber missing from one extract gets NULL in that extract's features.
Each function returns the output columns as expressions over the widened
columns, so several extracts' features can be computed in one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advancescore.functions.arithmetic import guarded_ratio_sql, long_sum_sql, pair_average_sql, positive_flag_sql, q


def _sum(m: str) -> str:
    return long_sum_sql(q(f"{m}_01"), q(m))


def _col(sql: str, name: str) -> Column:
    return F.expr(f"{sql} AS {q(name)}")


def sum_col(m: str) -> Column:
    return _col(_sum(m), f"{m}_SUM")


def avg_col(m: str) -> Column:
    return _col(pair_average_sql(q(f"{m}_01"), q(m)), f"{m}_AVG")


def ratio_col(a: str, b: str) -> Column:
    return _col(guarded_ratio_sql(q(a), q(b)), f"{a}_PER_{b}")


def sum_ratio_col(a: str, b: str) -> Column:
    return _col(guarded_ratio_sql(_sum(a), _sum(b)), f"{a}_SUM_PER_{b}_SUM")


def flag_col(m: str, name: str) -> Column:
    return _col(positive_flag_sql(q(m)), name)


def sum_flag_col(m: str, name: str) -> Column:
    return _col(positive_flag_sql(_sum(m)), name)


def call_feature_columns() -> list[Column]:
    """Call count and duration with their two-period sums and averages."""
    ms = ["TOTAL_CALL_OG", "TOTAL_DURATION_OG"]
    return [*[F.col(m) for m in ms], *[sum_col(m) for m in ms], *[avg_col(m) for m in ms]]


def scratch_feature_columns() -> list[Column]:
    """The top-up columns with ratio, flag, sum and average columns."""
    return [
        F.col("TOTAL_SCRATCH"),
        F.col("TOTAL_SCRATCH_VALUE"),
        ratio_col("TOTAL_SCRATCH_VALUE", "TOTAL_SCRATCH"),
        flag_col("TOTAL_SCRATCH", "is_SCRATCH"),
        sum_col("TOTAL_SCRATCH"),
        sum_col("TOTAL_SCRATCH_VALUE"),
        sum_ratio_col("TOTAL_SCRATCH_VALUE", "TOTAL_SCRATCH"),
        sum_flag_col("TOTAL_SCRATCH", "is_SCRATCH_SUM"),
        avg_col("TOTAL_SCRATCH"),
        avg_col("TOTAL_SCRATCH_VALUE"),
    ]


LOAN_RATIOS: Sequence[tuple[str, str]] = (
    ("LOAN_MONEY", "LOAN"),
    ("REFUND_MONEY", "REFUND"),
    ("REFUND_MONEY", "LOAN_MONEY"),
    ("REFUND", "LOAN"),
)
LOAN_MEASURES = ("LOAN", "LOAN_MONEY", "REFUND", "REFUND_MONEY")


def loan_feature_columns() -> list[Column]:
    """The loan and repayment columns with twenty ratio, flag, sum and average columns."""
    return [
        *[F.col(m) for m in LOAN_MEASURES],
        *[ratio_col(a, b) for a, b in LOAN_RATIOS],
        flag_col("REFUND", "is_REFUND"),
        flag_col("LOAN", "is_LOAN"),
        *[sum_col(m) for m in LOAN_MEASURES],
        *[sum_ratio_col(a, b) for a, b in LOAN_RATIOS],
        sum_flag_col("REFUND", "is_REFUND_SUM"),
        sum_flag_col("LOAN", "is_LOAN_SUM"),
        *[avg_col(m) for m in LOAN_MEASURES],
    ]


def call_features(wide: DataFrame, key: str = "ISDN") -> DataFrame:
    return wide.select(F.col(key), *call_feature_columns())


def scratch_features(wide: DataFrame, key: str = "ISDN") -> DataFrame:
    return wide.select(F.col(key), *scratch_feature_columns())


def loan_refund_features(wide: DataFrame, key: str = "ISDN") -> DataFrame:
    return wide.select(F.col(key), *loan_feature_columns())
