"""Run one job and write its result: ``python -m honeyflow JOB DATA_DIR OUT [--format F]``.

DATA_DIR holds the input tables as ``<name>.parquet``; OUT receives the job's
rows (Parquet by default).  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from honeyflow.plans import agent, archive, context, hunts, ingest, metrics, predictions, rollups, streams

JOB_MODULES = [ingest, archive, agent, rollups, metrics, context, streams, predictions, hunts]


def jobs() -> dict:
    """Every public job function ``(spark, data_dir) -> DataFrame`` by name."""
    found = {}
    for module in JOB_MODULES:
        for name in getattr(module, "JOBS", []):
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="honeyflow", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.data_dir or not args.out:
        parser.error("give a known job, a data folder and an output folder")
    spark = SparkSession.builder.appName(f"honeyflow-{args.job}").getOrCreate()
    table[args.job](spark, args.data_dir).write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
