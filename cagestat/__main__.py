"""Run one job over a folder of landed tables and write its result.

    python -m cagestat <job> <tables_dir> <output_path> [--format parquet|json|csv]
    python -m cagestat --list

The job names are the functions of ``cagestat.plans.jobs``.  The session is
taken from the environment (for example ``spark-submit`` settings).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cagestat.plans import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cagestat", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--work-dir", help="lasting folder of a stream or document job, which resumes from it")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list:
        width = max(map(len, known))
        for name in sorted(known):
            summary = (known[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:<{width}}  {summary}")
        return
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"cagestat-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables_dir, **({"work_dir": args.work_dir} if args.work_dir else {}))
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
