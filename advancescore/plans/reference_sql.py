"""Reference SQL of the queries, as plain statements for DuckDB or Spark SQL.

Each query whose result plain SQL can state exactly has a ``sql/<name>.sql``
file written the direct way - chained full outer joins, brute-force rank sums
- independent of how the Spark plan computes it.  Tests run these statements
over the same tables to check the DataFrame plans.  A file may start with
``-- requires: a, b``; those files are prepended as common table expressions.
Files listed in ``PARTS`` are such shared building blocks, not queries.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

PARTS = frozenset(
    {"call_wide_two", "scratch_wide_two", "loan_wide_two", "scored_set", "confusion_counts"}
)

_REQUIRES = re.compile(r"^--\s*requires:\s*(.*)$")


def _read(name: str) -> tuple[list[str], str]:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        text = f.read()
    first, _, rest = text.partition("\n")
    m = _REQUIRES.match(first)
    if m:
        return [r.strip() for r in m.group(1).split(",") if r.strip()], rest.strip()
    return [], text.strip()


def _closure(name: str, seen: list[str]) -> None:
    deps, _ = _read(name)
    for d in deps:
        if d not in seen:
            _closure(d, seen)
    if name not in seen:
        seen.append(name)


def query_sql(name: str) -> str:
    """The statement for ``name`` with every required part as a common table expression."""
    order: list[str] = []
    _closure(name, order)
    parts = order[:-1]
    body = _read(name)[1]
    if not parts:
        return body
    ctes = ",\n".join(f"{p} AS (\n{_read(p)[1]}\n)" for p in parts)
    if body.upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n)"
    return f"WITH {ctes}\n{body}"


def available_queries() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
    return [n for n in names if n not in PARTS]
