"""Command line: run a job over a folder of tables and write its result.

    python -m trailfold list
    python -m trailfold run profiles_capped --tables /data/day --out /data/out/profiles
    python -m trailfold nightly --lines /data/day/log_lines.parquet --out /data/out --run-id 42
    python -m trailfold nightly --text '/var/log/edge/*/access-*' --out /data/out --run-id 43 \\
        --jdbc-url jdbc:postgresql://db/shop --jdbc-table profiles --jdbc-user etl

`run` writes any job of `trailfold.plans.jobs` as Parquet to a new output
folder (an existing folder is refused, never replaced). `nightly` runs the staged nightly job with quarantine,
profiles and run report, from a stored table or from raw log files, and can
append the profiles to a database table. The database password is read from
the environment variable JDBC_PASSWORD. Use spark-submit options for cluster settings.
"""

from __future__ import annotations

import argparse
import inspect
import json
import os

from trailfold.plans import jobs, nightly
from trailfold.session import build_session


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and name != "actions"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trailfold")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=_job_names())
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    night = sub.add_parser("nightly")
    source = night.add_mutually_exclusive_group(required=True)
    source.add_argument("--lines", help="Parquet table of log lines")
    source.add_argument("--text", help="pattern of raw log files")
    night.add_argument("--out", required=True)
    night.add_argument("--run-id", type=int, required=True)
    for name in ("url", "table", "driver", "user"):
        night.add_argument(f"--jdbc-{name}")
    args = parser.parse_args(argv)
    if args.cmd == "nightly" and bool(args.jdbc_url) != bool(args.jdbc_table):
        parser.error("--jdbc-url and --jdbc-table go together")

    if args.cmd == "list":
        print("\n".join(_job_names()))
        return
    spark = build_session()
    if args.cmd == "run":
        getattr(jobs, args.job)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
        return
    database = None
    if args.jdbc_url:
        database = {name: getattr(args, f"jdbc_{name}") for name in ("url", "table", "driver", "user")}
        database["password"] = os.environ.get("JDBC_PASSWORD")
    job, source = (nightly.run_text_job, args.text) if args.text else (nightly.run_profile_job, args.lines)
    print(json.dumps(job(spark, source, args.out, args.run_id, database=database)))


if __name__ == "__main__":
    main()
