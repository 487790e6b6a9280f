"""Run one named job from the command line.

    python -m alertlens district_report /data/alerts --start 2019-01-01 --end 2019-12-31
    python -m alertlens feed_status /data/alerts --out /data/reports/feed_status

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from alertlens import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m alertlens", description="Run one alertlens job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding alert_rows.parquet, workbook_files.parquet, ...")
    parser.add_argument("--start", help="first day of the range (YYYY-MM-DD), for jobs that take one")
    parser.add_argument("--end", help="last day of the range (YYYY-MM-DD), for jobs that take one")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    # Master and settings are those that spark-submit or the environment gives.
    spark = SparkSession.builder.appName(f"alertlens {args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    kwargs = {k: v for k, v in (("start", args.start), ("end", args.end)) if v is not None and k in params}
    df = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
