"""Long-to-wide reshaping of monthly extracts: one row per subscriber.

A month's measures become suffixed columns (``LOAN_03``, ``LOAN_02``,
``LOAN_01``).  The whole reshape is one conditional aggregate:
``groupBy(key).agg(sum(when(period = p, m)))``.  That is a single scan and a
single shuffle, against one filtered scan and one join per month for the
slice-and-join formulation, and the map-side partial aggregate collapses a hot
key (a shared service line with a tenth of the rows) before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def widen_by_period(
    df: DataFrame,
    key: str,
    period_col: str,
    periods: Mapping[str, object],
    measures: Mapping[str, str],
    out_key: str = "ISDN",
) -> DataFrame:
    """Sum measures per key and period into ``<MEASURE>_<suffix>`` columns.

    ``periods`` maps a suffix to the period value (``{"03": "2019-11-01", ...}``,
    in output order); ``measures`` maps an output measure name to its source
    column.  Rows of other periods are ignored; a key with no row in any listed
    period is absent.  Repeated rows add, NULL measures are skipped, and a
    period with nothing to add gives 0.  NULL keys form one group.
    """
    src = PeriodSource(df, key, period_col, periods, measures)
    sums = [F.expr(f"coalesce(sum({_q(c)}), CAST(0 AS BIGINT)) AS {_q(c)}") for c in src.wide_columns()]
    return src.pivoted_rows(out_key).groupBy(out_key).agg(*sums)


def suffixed(name: str, suffix: str) -> str:
    """``NAME_suffix``, or ``NAME`` alone for the empty suffix (the current period)."""
    return f"{name}_{suffix}" if suffix else name


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class PeriodSource:
    """One monthly extract to widen: its key, period column, periods and measures.

    The row-level expressions are written as SQL text and handed to
    ``selectExpr`` in one call; Spark parses and optimises them exactly like
    the equivalent ``Column`` expressions, with far fewer round trips from
    Python while the plan is built.
    """

    df: DataFrame
    key: str
    period_col: str
    periods: Mapping[str, object]
    measures: Mapping[str, str]

    def wide_columns(self) -> list[str]:
        return [suffixed(name, s) for s in self.periods for name in self.measures]

    def _period_literals(self) -> dict[str, str]:
        sql_type = self.df.schema[self.period_col].dataType.simpleString()
        return {s: f"CAST('{v}' AS {sql_type})" for s, v in self.periods.items()}

    def kept_rows(self) -> DataFrame:
        """Rows of the listed periods (an ``IN`` filter pushed into the scan)."""
        values = ", ".join(self._period_literals().values())
        return self.df.where(f"{_q(self.period_col)} IN ({values})")

    def cell_exprs(self) -> list[str]:
        """One SQL expression per wide column: the measure when the row is in that period, else NULL."""
        lits = self._period_literals()
        return [
            f"CASE WHEN {_q(self.period_col)} = {lits[s]} THEN CAST({_q(src)} AS BIGINT) END AS {_q(suffixed(name, s))}"
            for s in self.periods
            for name, src in self.measures.items()
        ]

    def pivoted_rows(self, out_key: str) -> DataFrame:
        """Kept rows as ``out_key`` plus one column per (measure, period), set only in the row's period."""
        return self.kept_rows().selectExpr(f"{_q(self.key)} AS {_q(out_key)}", *self.cell_exprs())


def widen_many(
    sources: Sequence[PeriodSource],
    key_frames: Sequence[tuple[DataFrame, str, bool]] = (),
    out_key: str = "ISDN",
    mark_sources: bool = True,
) -> DataFrame:
    """Widen several extracts at once: one aggregate, one shuffle, each raw table read once.

    Every source's kept rows are pivoted in place (a narrow projection), all
    sources are unioned together with the keys of ``key_frames`` and grouped
    by key.  The result has one row per non-NULL key seen in any input, with

    * each source's wide columns: the per-period sums, 0 for a period without
      values, and NULL when the key has no kept row in that source;
    * ``_marked``: true when the key occurs in a source (if ``mark_sources``)
      or in a key frame whose mark is true.

    Aggregating keys and measures together lets the result serve as the key
    spine of later left joins without reading the raw extracts again.  NULL
    keys are left out (see ``null_key_groups``).
    """
    all_cols = [c for src in sources for c in src.wide_columns()]
    flags = [f"_in{i}" for i in range(len(sources))]

    def row(key_expr: str, cells: dict[str, str], own: int | None, mark: bool) -> list[str]:
        out = [f"{key_expr} AS {_q(out_key)}"]
        out += [cells.get(c, f"CAST(NULL AS BIGINT) AS {_q(c)}") for c in all_cols]
        out += [f"{1 if i == own else 'CAST(NULL AS INT)'} AS {f}" for i, f in enumerate(flags)]
        out.append(f"{str(mark).upper()} AS _mark")
        return out

    parts = []
    for i, src in enumerate(sources):
        cells = dict(zip(src.wide_columns(), src.cell_exprs()))
        kept = src.kept_rows().where(f"{_q(src.key)} IS NOT NULL")
        parts.append(kept.selectExpr(*row(_q(src.key), cells, i, mark_sources)))
    for df, key, mark in key_frames:
        parts.append(df.where(f"{_q(key)} IS NOT NULL").selectExpr(*row(_q(key), {}, None, mark)))
    union = reduce(lambda a, b: a.union(b), parts)
    aggs = [F.expr("max(_mark) AS _marked")]
    for i, src in enumerate(sources):
        for c in src.wide_columns():
            aggs.append(F.expr(f"CASE WHEN count(_in{i}) > 0 THEN coalesce(sum({_q(c)}), CAST(0 AS BIGINT)) END AS {_q(c)}"))
    return union.groupBy(out_key).agg(*aggs)


def null_key_groups(sources: Sequence[PeriodSource], out_key: str = "ISDN") -> DataFrame:
    """One row per source that has NULL-key rows: its wide columns summed, other sources' NULL.

    The NULL-key filter is pushed into each scan, so Parquet skips row groups
    whose statistics show no NULL keys.
    """
    all_cols = [c for src in sources for c in src.wide_columns()]
    parts = []
    for src in sources:
        rows = src.kept_rows().where(f"{_q(src.key)} IS NULL").selectExpr(
            f"{_q(src.key)} AS {_q(out_key)}", *src.cell_exprs()
        )
        own = set(src.wide_columns())
        sums = [
            F.expr(f"coalesce(sum({_q(c)}), CAST(0 AS BIGINT)) AS {_q(c)}" if c in own else f"CAST(NULL AS BIGINT) AS {_q(c)}")
            for c in all_cols
        ]
        parts.append(rows.groupBy(out_key).agg(*sums))
    return reduce(lambda a, b: a.union(b), parts)
