"""Run one job from the command line.

    python -m leadflow JOB INPUT_FOLDER [--out PATH] [--show N]
    spark-submit --py-files leadflow.zip leadflow/__main__.py JOB INPUT_FOLDER [--out PATH]

(``leadflow.zip`` is the ``leadflow`` folder zipped, so executors and the
submitted script can import the package.)

Report jobs write their result as Parquet to ``--out``, which must not exist
yet, or print ``--show`` rows. Refresh and stream jobs store their tables under
``--out`` (default: a new folder in the session's checkpoint or warehouse
directory) and print the row counts they return.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from leadflow import jobs

NOT_JOBS = {"model", "work_dir", "stream_path", "load_inputs"}


def job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and n not in NOT_JOBS
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="leadflow", description="Run a leadflow job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder with one <table>.parquet per input table")
    parser.add_argument("--out", help="where to write the result (reports) or the stored tables (refreshes)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"leadflow-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    stores = "root" in inspect.signature(fn).parameters
    result = fn(spark, args.folder, args.out) if stores else fn(spark, args.folder)
    if args.out and not stores:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
