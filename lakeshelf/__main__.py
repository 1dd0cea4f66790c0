"""Command line: ``python -m lakeshelf <command> ...``.

    python -m lakeshelf list
    python -m lakeshelf refresh --data <landing folder> --lake <lake root> [--csv]
    python -m lakeshelf land <files> --table <name> --source <system> --lake <lake root> [--parquet]
    python -m lakeshelf run <job> --data <landing folder> --out <parquet folder>
    python -m lakeshelf run <job> --lake <lake root> --out <parquet folder>

``run`` executes one ``*_job`` report and writes its result to a new Parquet
folder (an existing folder is never replaced).  It cleans the landed feeds
first or, with ``--lake``, starts from the tables that a refresh stored.
``land`` adds any other table to the lake's bronze layer: headed CSV with types
inferred from the values or, with ``--parquet``, Parquet.  Reports that need more than
the four refreshed feeds find such tables there by name.
The session takes master and resources from the usual Spark configuration
(``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``).
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

from lakeshelf.session import build_session
from lakeshelf.sources.lake import Lake

JOB_PACKAGES = ["lakeshelf.plans"]


def discover_jobs() -> dict:
    """Every ``<name>_job`` function of the plan modules, by ``<name>``."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(package_name)
        for info in pkgutil.walk_packages(package.__path__, package_name + "."):
            module = importlib.import_module(info.name)
            for attr in dir(module):
                if attr.endswith("_job") and callable(getattr(module, attr)):
                    jobs.setdefault(attr[: -len("_job")], getattr(module, attr))
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakeshelf")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the runnable jobs")
    refresh = commands.add_parser("refresh", help="rebuild all layer tables")
    refresh.add_argument("--data", required=True)
    refresh.add_argument("--lake", required=True)
    refresh.add_argument("--csv", action="store_true", help="the feeds are headed CSV files")
    land = commands.add_parser("land", help="add a table to the bronze layer")
    land.add_argument("files")
    land.add_argument("--table", required=True)
    land.add_argument("--source", required=True, help="tag of the system that sent the rows")
    land.add_argument("--lake", required=True)
    land.add_argument("--parquet", action="store_true", help="the files are Parquet, not headed CSV")
    run = commands.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--data")
    source.add_argument("--lake")
    run.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    jobs = discover_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return
    spark = build_session(app_name=f"lakeshelf-{args.command}")
    if args.command == "refresh":
        from lakeshelf.plans.layers.refresh import full_refresh
        full_refresh(spark, args.data, Lake(spark, args.lake), csv=args.csv).show(truncate=False)
        return
    if args.command == "land":
        from lakeshelf.plans.layers.bronze import ingest_csv_to_bronze, ingest_parquet_to_bronze
        ingest = ingest_parquet_to_bronze if args.parquet else ingest_csv_to_bronze
        ingest(spark, args.files, Lake(spark, args.lake), args.table, args.source).printSchema()
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m lakeshelf list'")
    source = Lake(spark, args.lake) if args.lake else args.data
    jobs[args.job](spark, source).write.parquet(args.out)


if __name__ == "__main__":
    main()
