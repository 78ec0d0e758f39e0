"""Run one named job and write its result.

    python -m pricewell JOB BASE_DIR OUT_PATH [--mode overwrite] [--format parquet]
    python -m pricewell --list

Under ``spark-submit`` the session takes the submitted settings (master,
``spark.checkpoint.dir``); started directly it runs in local mode.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    from pricewell.plans.catalog import JOBS

    parser = argparse.ArgumentParser(prog="python -m pricewell", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("base_dir", nargs="?", help="folder with one Parquet dataset per input table")
    parser.add_argument("out_path", nargs="?", help="where to write the result")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "error"])
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.base_dir and args.out_path):
        parser.error("JOB, BASE_DIR and OUT_PATH are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; use --list")

    from pyspark.sql import SparkSession

    from pricewell.session import build_session
    # The master comes from spark-submit; started directly, Spark runs locally.
    spark = SparkSession.getActiveSession() or build_session()
    df = JOBS[args.job](spark, args.base_dir)
    df.write.mode(args.mode).format(args.format).save(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
