"""Eligibility rules as 0/1 flag columns over the wide subscriber table.

Notation (three-period layout, period 3 oldest, period 1 latest):

* ``Rev_k``  = ``REVENUE_0k``
* ``Top_k``  = ``TOTAL_SCRATCH_VALUE_0k`` (top-up value)
* ``Cards_k`` = ``TOTAL_SCRATCH_0k`` (top-up card count)
* ``d``      = ``AMOUNT`` (requested advance)
* ``avg3(x)`` = ``(x_3 + x_2 + x_1) div 3`` in 64-bit integers, truncated towards zero

Every flag is NULL when any column it reads is NULL (rows known only from
demographics), otherwise 1 or 0.  Fractional factors are IEEE doubles applied
in the order written, so ``(25000 * 2) * 1.1`` is 55000.00000000001 and a
top-up of exactly 55000 fails that bound.

The default thresholds are the scoring policy's constants:
revenue bar 55000; cover factor 1.1; top-up multiple 2; small-top-up multiple 7;
revenue-threshold multiple 1.5; top-up-threshold multiple 2; stability share 0.8.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


REVENUE = ("REVENUE_03", "REVENUE_02", "REVENUE_01")
TOPUP_VALUE = ("TOTAL_SCRATCH_VALUE_03", "TOTAL_SCRATCH_VALUE_02", "TOTAL_SCRATCH_VALUE_01")
TOPUP_CARDS = ("TOTAL_SCRATCH_03", "TOTAL_SCRATCH_02", "TOTAL_SCRATCH_01")
LOANS = ("LOAN_03", "LOAN_02", "LOAN_01")
REFUNDS = ("REFUND_03", "REFUND_02", "REFUND_01")
AMOUNT = "AMOUNT"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _avg3(cols: Sequence[str]) -> str:
    a, b, c = (f"CAST({_q(x)} AS BIGINT)" for x in cols)
    return f"(({a} + {b} + {c}) div 3)"


def _d(amount: str) -> str:
    return f"CAST({_q(amount)} AS BIGINT)"


def _num(x: float) -> str:
    # A double literal, so that fractional factors stay IEEE doubles.
    return f"CAST({float(x)!r} AS DOUBLE)"


def flag(condition: str, inputs: Sequence[str]) -> Column:
    """1 when the SQL ``condition`` holds, 0 when not, NULL when any input is NULL.

    Rules are written as SQL text and become one native expression each; Spark
    parses them once, which keeps building wide rule sets cheap.
    """
    nulls = " OR ".join(f"{_q(c)} IS NULL" for c in inputs)
    return F.expr(f"CASE WHEN {nulls} THEN CAST(NULL AS INT) WHEN {condition} THEN 1 ELSE 0 END")


def revenue_any(bar: int = 55000, revenue: Sequence[str] = REVENUE) -> Column:
    """``REVENUE_CHECK``: some period's revenue reaches ``bar`` (inclusive)."""
    return flag(" OR ".join(f"{_q(r)} >= {int(bar)}" for r in revenue), revenue)


def scratch_avg_covers(topup: Sequence[str] = TOPUP_VALUE, amount: str = AMOUNT) -> Column:
    """``ScratchAvgAmt``: avg3(Top) >= d + (d div 10), all in integers."""
    return flag(f"{_avg3(topup)} >= {_d(amount)} + ({_d(amount)} div 10)", [*topup, amount])


def scratch_all_cover(
    multiple: int = 2, factor: float = 1.1, topup: Sequence[str] = TOPUP_VALUE, amount: str = AMOUNT
) -> Column:
    """``ScratchAllAmt``: every Top_k >= (d * multiple) * factor."""
    bound = f"(({_d(amount)} * {int(multiple)}) * {_num(factor)})"
    return flag(" AND ".join(f"{_q(t)} >= {bound}" for t in topup), [*topup, amount])


def revenue_all_cover(
    multiple: int = 1, factor: float = 1.1, revenue: Sequence[str] = REVENUE, amount: str = AMOUNT
) -> Column:
    """``RevenueAllAmt``: every Rev_k >= (d * multiple) * factor."""
    bound = f"(({_d(amount)} * {int(multiple)}) * {_num(factor)})"
    return flag(" AND ".join(f"{_q(r)} >= {bound}" for r in revenue), [*revenue, amount])


def scratch_two_cover(
    multiple: int = 2, factor: float = 1.1, topup: Sequence[str] = TOPUP_VALUE, amount: str = AMOUNT
) -> Column:
    """``ScratchAllAmt2``: at least two Top_k >= (d * multiple) * factor."""
    bound = f"(({_d(amount)} * {int(multiple)}) * {_num(factor)})"
    hits = " + ".join(f"CAST({_q(t)} >= {bound} AS INT)" for t in topup)
    return flag(f"{hits} >= 2", [*topup, amount])


def scratch_all_small(
    factor: float = 1.1, multiple: int = 7, topup: Sequence[str] = TOPUP_VALUE, amount: str = AMOUNT
) -> Column:
    """``ScratchAllAmtSmall``: every Top_k < (d * factor) * multiple, strictly."""
    bound = f"(({_d(amount)} * {_num(factor)}) * {int(multiple)})"
    return flag(" AND ".join(f"{_q(t)} < {bound}" for t in topup), [*topup, amount])


def refund_covers_loan(loans: Sequence[str] = LOANS, refunds: Sequence[str] = REFUNDS) -> Column:
    """``isRefundBigger``: LOAN_k <= REFUND_k in every period (counts, not money)."""
    cond = " AND ".join(f"{_q(l)} <= {_q(r)}" for l, r in zip(loans, refunds))
    return flag(cond, [*loans, *refunds])


def continuous(latest: str, previous: str) -> Column:
    """``revenueContinuous`` / ``scratchContinuous``: both latest periods > 0."""
    return flag(f"{_q(latest)} > 0 AND {_q(previous)} > 0", [latest, previous])


def revenue_threshold(multiple: float = 1.5, revenue: Sequence[str] = REVENUE, amount: str = AMOUNT) -> Column:
    """``revenueThreshold``: avg3(Rev) >= d * multiple (double)."""
    return flag(f"{_avg3(revenue)} >= {_d(amount)} * {_num(multiple)}", [*revenue, amount])


def scratch_threshold(multiple: float = 2, topup: Sequence[str] = TOPUP_VALUE, amount: str = AMOUNT) -> Column:
    """``scratchThreshold``: avg3(Top) >= multiple * d, in integers if the multiple is whole."""
    times = f"CAST({int(multiple)} AS BIGINT)" if float(multiple).is_integer() else _num(multiple)
    return flag(f"{_avg3(topup)} >= {times} * {_d(amount)}", [*topup, amount])


def recent_stability(periods: Sequence[str], share: float = 0.8) -> Column:
    """``ratio*Variance``: latest period >= avg3 * share (double).  Not a variance."""
    latest = periods[-1]
    return flag(f"{_q(latest)} >= {_avg3(periods)} * {_num(share)}", periods)


def largest_amount(periods: Sequence[str], multiple: float) -> Column:
    """The largest whole d with avg3(periods) >= d * multiple; NULL when a period is NULL."""
    average, times = F.expr(_avg3(periods)), F.lit(float(multiple))
    near = F.floor(average / times)  # the division may round across a whole number
    return F.when((near + 1) * times <= average, near + 1).when(near * times > average, near - 1).otherwise(near)


def live_rules() -> dict[str, Column]:
    """The six flags the eligibility policy reads, by output column name."""
    return {
        "revenueContinuous": continuous("REVENUE_01", "REVENUE_02"),
        "scratchContinuous": continuous("TOTAL_SCRATCH_01", "TOTAL_SCRATCH_02"),
        "revenueThreshold": revenue_threshold(),
        "scratchThreshold": scratch_threshold(),
        "ratioScratchVariance": recent_stability(TOPUP_VALUE),
        "ratioRevenueVariance": recent_stability(REVENUE),
    }


def all_rules() -> dict[str, Column]:
    """All thirteen flags, in the order the rule report lists them."""
    return {
        "REVENUE_CHECK": revenue_any(),
        "ScratchAvgAmt": scratch_avg_covers(),
        "ScratchAllAmt": scratch_all_cover(),
        "RevenueAllAmt": revenue_all_cover(),
        "ScratchAllAmt2": scratch_two_cover(),
        "ScratchAllAmtSmall": scratch_all_small(),
        "isRefundBigger": refund_covers_loan(),
        **live_rules(),
    }


# The eligibility policy: an AND of ORs over the live flags.
POLICY_GROUPS: tuple[tuple[str, ...], ...] = (
    ("revenueContinuous", "scratchContinuous"),
    ("revenueThreshold", "scratchThreshold"),
    ("ratioScratchVariance", "ratioRevenueVariance"),
)


def policy_sql(groups: Sequence[Sequence[str]] = POLICY_GROUPS) -> str:
    """The policy as SQL text: every group has a flag equal to 1; NULL never counts as 1."""
    return " AND ".join("(" + " OR ".join(f"coalesce({_q(f)} = 1, false)" for f in g) + ")" for g in groups)


def policy(groups: Sequence[Sequence[str]] = POLICY_GROUPS) -> Column:
    """True when every group has a flag equal to 1; a NULL flag never counts as 1."""
    return F.expr(policy_sql(groups))
