"""Run one job over a folder of tables and write its result.

    python -m ledgerline JOB INPUT_FOLDER OUTPUT_PATH [--format parquet|csv|json]
    python -m ledgerline --list

JOB is a function name in ``ledgerline.jobs`` (for example
``geography_analysis`` or ``request_kpis``). The output path must not exist.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerline import jobs


def available() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("input_folder", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available()))
        return
    if not (args.job and args.input_folder and args.output_path):
        parser.error("JOB, INPUT_FOLDER and OUTPUT_PATH are required")
    if args.job not in available():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.input_folder)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true").option("escape", '"')
    writer.format(args.format).save(args.output_path)


if __name__ == "__main__":
    main()
