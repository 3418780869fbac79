"""Run one job over a folder of input tables and store its result as Parquet.

    spark-submit snoutline/cli.py match_reports /data/tables /data/out/matches
    python -m snoutline match_reports /data/tables /data/out/matches

Job names are the ``*_job`` functions of ``snoutline.plans`` without the suffix.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    from snoutline.plans import catalog, datasets, detections, evaluation, features, labelled, matching, streams, sync, training

    jobs = {}
    for module in (catalog, datasets, detections, evaluation, features, labelled, matching, streams, sync, training):
        for name in dir(module):
            if name.endswith("_job"):
                jobs[name[: -len("_job")]] = getattr(module, name)
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="snoutline", description="Run a snoutline job and write its result as Parquet.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables", help="folder holding one Parquet file per input table")
    parser.add_argument("output", help="folder to write the result to (replaced)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"snoutline-{args.job}").getOrCreate()
    jobs[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
