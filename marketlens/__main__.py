"""Command line: list the reports, or run one over a table folder.

    python -m marketlens list
    python -m marketlens run rfm_scores /data/tables --show 20
    python -m marketlens run order_integrity_audit /data/tables --out /shared/reports/integrity

``run`` prints the first rows, or with ``--out`` writes the whole report as a new Parquet
version under that folder (nothing there is overwritten).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ("marketlens.plans.sales", "marketlens.plans.customers", "marketlens.plans.catalog",
                "marketlens.plans.operations", "marketlens.plans.audits", "marketlens.plans.jobs",
                "marketlens.streaming.monitors")


def reports() -> dict:
    """Report name -> function of (spark, root) with every other parameter defaulted."""
    out = {}
    for module in PLAN_MODULES:
        m = importlib.import_module(module)
        for name, fn in vars(m).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != m.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "root"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                out.setdefault(name, fn)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report")
    run.add_argument("root", help="folder holding one <table>.parquet per table")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--out", help="folder to publish the report into as Parquet")
    run.add_argument("--master", help="Spark master, e.g. local[8] (default: from spark-submit)")
    args = parser.parse_args(argv)

    found = reports()
    if args.command == "list":
        for name in sorted(found):
            doc = (inspect.getdoc(found[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.report not in found:
        print(f"unknown report {args.report!r}; see 'python -m marketlens list'", file=sys.stderr)
        return 2
    from marketlens.session import build_session
    from marketlens.sources.ingest import land
    spark = build_session(f"marketlens-{args.report}", master=args.master)
    df = found[args.report](spark, args.root)
    if args.out:
        print(land(df, args.out))
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
