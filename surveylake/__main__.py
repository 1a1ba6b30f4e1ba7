"""Run one job from the command line.

    python -m surveylake top_roles /data/sources --show 20
    spark-submit --py-files surveylake.zip surveylake/__main__.py publish_report s3://bucket/sources

The job's result is written as Parquet to ``--output`` (replacing what is
there) or shown. The session comes from the environment (``spark-submit``
settings), so cluster sizing stays outside the library.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from surveylake.plans import building_blocks, jobs


def _job(name: str):
    fn = getattr(building_blocks, f"{name}_job", None) or getattr(jobs, name, None)
    if fn is None or not callable(fn) or name.startswith("_"):
        raise SystemExit(f"unknown job {name!r}")
    return fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="surveylake", description="Run one surveylake job over a source folder.")
    parser.add_argument("job", help="job name, e.g. top_roles, publish_report, ingest_answer_events")
    parser.add_argument("source_root", help="folder holding <table>.parquet for every source table")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"surveylake-{args.job}").getOrCreate()
    result = _job(args.job)(spark, args.source_root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
