"""Run a job by name: ``python -m tessera run NAME DATASET_FOLDER OUTPUT``.

The job reads its tables from the dataset folder (one ``<table>.parquet`` per table) and
its result is written as Parquet to ``OUTPUT``, which must not exist yet. ``python -m
tessera list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tessera.plans.catalog import ALL_JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("name", choices=sorted(ALL_JOBS))
    run.add_argument("dataset_folder")
    run.add_argument("output")
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(ALL_JOBS):
            doc = (inspect.getdoc(ALL_JOBS[name]) or "").split("\n")[0]
            print(f"{name}: {doc}")
        return 0
    from tessera.session import build_session, recommended_conf

    spark = build_session(f"tessera-{args.name}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(args.dataset_folder)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    partitions = "spark.sql.shuffle.partitions"
    spark.conf.set(partitions, recommended_conf(files.getContentSummary(folder).getLength())[partitions])
    result = ALL_JOBS[args.name](spark, args.dataset_folder)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
