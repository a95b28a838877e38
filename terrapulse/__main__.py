"""Command line: run the weekly pipeline or one job and write its result.

    python -m terrapulse refresh TABLES_DIR [--warehouse ROOT] [--as-of YYYY-MM-DD]
    python -m terrapulse run MODULE.JOB TABLES_DIR --out PATH [--format parquet]

``MODULE.JOB`` names a job function of ``terrapulse.plans`` taking
(spark, tables_dir), for example ``fires.fires_weekly``. With spark-submit,
pass the same arguments after the module path.
"""

from __future__ import annotations

import argparse
import importlib
from datetime import date

from terrapulse.session import build_session


def _job(path: str):
    module, _, name = path.rpartition(".")
    if not module or not name:
        raise SystemExit(f"expected MODULE.JOB, got {path!r}")
    return getattr(importlib.import_module(f"terrapulse.plans.{module}"), name)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="terrapulse")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh_cmd = sub.add_parser("refresh", help="load, audit, restage, rebuild marts, alert")
    refresh_cmd.add_argument("tables_dir")
    refresh_cmd.add_argument("--warehouse")
    refresh_cmd.add_argument("--as-of", type=date.fromisoformat, required=True)
    run_cmd = sub.add_parser("run", help="run one job and write its result")
    run_cmd.add_argument("job")
    run_cmd.add_argument("tables_dir")
    run_cmd.add_argument("--out", required=True)
    run_cmd.add_argument("--format", default="parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=8)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    if args.command == "refresh":
        from terrapulse.plans import refresh
        summary = refresh.weekly_refresh(spark, args.tables_dir, args.warehouse, as_of=args.as_of)
        summary.show(truncate=False)
    else:
        df = _job(args.job)(spark, args.tables_dir)
        df.write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
