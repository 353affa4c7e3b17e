"""Exact per-row arithmetic of the feature and rule formulas.

Every helper returns a native Spark expression, so the work stays inside
whole-stage code generation; nothing here is a Python UDF.  Each formula is
written once as SQL text (the ``*_sql`` builders, which take SQL expressions
and nest freely) and wrapped as a ``Column`` over named columns; Spark parses
the text once per expression, which keeps wide feature sets cheap to build.

The formulas follow the scoring jobs' integer-and-double arithmetic:

* rounding is half up (ties towards positive infinity), ``floor(x * 10^p + 0.5) / 10^p``,
  which differs from Spark's ``round`` (half away from zero) on negative ties
  and on values such as 29/200;
* sums are 64-bit and never wrap;
* averages of three periods are integer divisions truncated towards zero;
* any value computed from a NULL input is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def round_half_up_sql(x: str, places: int = 2) -> str:
    """SQL: ``x`` as a double rounded half up; NULL stays NULL, NaN and infinities pass through."""
    d = f"CAST({x} AS DOUBLE)"
    scale = f"CAST({float(10 ** places)!r} AS DOUBLE)"
    return (
        f"CASE WHEN isnan({d}) OR abs({d}) = CAST('Infinity' AS DOUBLE) THEN {d} "
        f"ELSE CAST(floor({d} * {scale} + CAST(0.5 AS DOUBLE)) AS DOUBLE) / {scale} END"
    )


def guarded_ratio_sql(a: str, b: str, places: int = 2) -> str:
    """SQL: a / b rounded half up; 0.0 when either side is 0; NULL when either is NULL."""
    ratio = round_half_up_sql(f"CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE)", places)
    return (
        f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN CAST(NULL AS DOUBLE) "
        f"WHEN {a} = 0 OR {b} = 0 THEN CAST(0.0 AS DOUBLE) ELSE {ratio} END"
    )


def long_sum_sql(*xs: str) -> str:
    """SQL: the sum in 64-bit integers; NULL when any addend is NULL."""
    return "(" + " + ".join(f"CAST({x} AS BIGINT)" for x in xs) + ")"


def pair_average_sql(a: str, b: str, places: int = 2) -> str:
    """SQL: (a + b) / 2 as a double, rounded half up; NULL when either is NULL."""
    return round_half_up_sql(f"CAST({long_sum_sql(a, b)} AS DOUBLE) / CAST(2.0 AS DOUBLE)", places)


def positive_flag_sql(x: str) -> str:
    """SQL: 1 when x > 0, else 0; NULL when x is NULL."""
    return f"CAST({x} > 0 AS INT)"


def round_half_up(name: str, places: int = 2) -> Column:
    """Round a named column half up to ``places`` decimals."""
    return F.expr(round_half_up_sql(q(name), places))


def guarded_ratio(a: str, b: str, places: int = 2) -> Column:
    """Guarded, rounded ratio of two named columns."""
    return F.expr(guarded_ratio_sql(q(a), q(b), places))


def long_sum(*names: str) -> Column:
    """64-bit sum of named columns."""
    return F.expr(long_sum_sql(*[q(n) for n in names]))


def pair_average(a: str, b: str, places: int = 2) -> Column:
    """Rounded average of two named columns."""
    return F.expr(pair_average_sql(q(a), q(b), places))


def positive_flag(name: str) -> Column:
    """0/1 flag of a named column being positive."""
    return F.expr(positive_flag_sql(q(name)))


def truncated_avg3(a: str, b: str, c: str) -> Column:
    """Three-period average of named columns as a 64-bit integer, truncated towards zero.

    Uses SQL ``div``, which truncates like Java integer division; NULL when any
    input is NULL.
    """
    return F.expr(f"{long_sum_sql(q(a), q(b), q(c))} div 3")
