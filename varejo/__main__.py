"""Run one warehouse job from the command line.

    python -m varejo <job> <source folder> [--out PATH] [--format parquet|csv] [--show N]

Without ``--out`` the first rows are printed.  ``python -m varejo list``
prints the job names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from varejo.catalog import JOBS
from varejo.config import apply_recommended_conf


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="varejo")
    ap.add_argument("job", help="job name, or 'list'")
    ap.add_argument("source", nargs="?", help="folder of landed source files")
    ap.add_argument("--out", help="write the result here instead of printing it")
    ap.add_argument("--format", default="parquet")
    ap.add_argument("--show", type=int, default=20)
    args = ap.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.source:
        ap.error(f"unknown job {args.job!r} or missing source; try 'list'")
    spark = SparkSession.builder.appName(f"varejo-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    df = JOBS[args.job](spark, args.source)
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
