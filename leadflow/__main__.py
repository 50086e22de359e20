"""Run one analysis from the command line.

    python -m leadflow funnel_summary /data/funnel
    python -m leadflow exit_stage_by_education /data/funnel --out /data/reports/exit_stage
    python -m leadflow --list

``/data/funnel`` holds the raw tables as ``<table>.parquet``.  Without
``--out`` the result is printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from leadflow.config import build_session
from leadflow.plans import jobs, loading, report

RUNNABLE = {
    **{
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    },
    "load_raw_tables": loading.load_raw_tables_job,
    "cleaned_leads": loading.cleaned_leads,
    "cleaned_demos": loading.cleaned_demos,
    "cleaned_reasons": loading.cleaned_reasons,
    "cleaned_assignments": loading.cleaned_assignments,
    "cleaned_interactions": loading.cleaned_interactions,
    "analysis_report_run": report.analysis_report_job,
}


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m leadflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("analysis", nargs="?", help="name of the analysis")
    parser.add_argument("data_dir", nargs="?", help="folder of the raw tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--master", help="Spark master, e.g. local[*]")
    parser.add_argument("--list", action="store_true", help="list the analyses")
    args = parser.parse_args()
    if args.list or not args.analysis:
        for name in sorted(RUNNABLE):
            doc = (RUNNABLE[name].__doc__ or "").strip().splitlines()
            print(f"{name:35s} {doc[0] if doc else ''}")
        return
    if args.analysis not in RUNNABLE or not args.data_dir:
        parser.error("give a listed analysis and the folder of the raw tables")
    spark = build_session(args.master)
    result = RUNNABLE[args.analysis](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
