"""Command line: run one job over a folder of stored tables.

    python -m advancescore import --csv /data/csv --tables /data/extracts
    python -m advancescore list
    python -m advancescore run cohort_outcomes --tables /data/extracts
    python -m advancescore run subscriber_wide --tables /data/extracts --out /data/exports --name raw_04.csv

``--audit`` prints the job's row counts (inputs and result where the job
has an audit, otherwise the result's row count).  ``--out``/``--name`` write the result as one headed CSV file of that name
(replacing only that file); ``--parts`` writes a folder of part files
instead, for large results.  Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from advancescore.plans.catalog import AUDITS, JOBS
from advancescore.session import build_session
from advancescore.sources.csv import csv_named_sink
from advancescore.sources.history import MONTHLY_TABLES
from advancescore.sources.ingest import import_csv_tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="advancescore")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="folder for the CSV result")
    run.add_argument("--name", help="file name of the CSV result (default <job>.csv)")
    run.add_argument("--parts", action="store_true", help="write a folder of part files")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    run.add_argument("--audit", action="store_true", help="print the job's row-count audit first")
    load = sub.add_parser("import", help="turn headed CSV extracts into the tables that the jobs read")
    load.add_argument("--csv", required=True, help="folder holding <table>.csv files or folders")
    load.add_argument("--tables", required=True, help="folder for the <table>.parquet tables")
    load.add_argument("--only", nargs="*", help="import these tables alone")
    load.add_argument("--monthly", nargs="*", default=[], help="tables that are a folder with one file per month, named by month")
    load.add_argument("--history", nargs="*", default=[], choices=sorted(MONTHLY_TABLES), help="tables to add to a history kept by month, whose months can be delivered again")
    load.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(master=args.master)
    if args.command == "import":
        import_csv_tables(spark, args.csv, args.tables, monthly=args.monthly, history=args.history, **({"tables": args.only} if args.only else {}))
        return 0
    if args.audit:
        audit = AUDITS.get(args.job)
        if audit is None:
            print(f"rows: {JOBS[args.job](spark, args.tables).count()}")
        else:
            audit(spark, args.tables).show(truncate=False)
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        path = csv_named_sink(result, args.out, args.name or f"{args.job}.csv", single_file=not args.parts)
        print(f"wrote {path}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
