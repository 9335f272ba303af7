"""Run one catlens job from the command line.

    python -m catlens distribution_report /data/enrolment
    python -m catlens count_table /data/enrolment --output /data/out/count_table

    python -m catlens dashboard_page /data/enrolment --column major --sort-by Count \
        --terms 202410 202420 --percentages --cross-row gender --cross-col age_group

``dashboard_page`` takes what a user chooses on the page; choices left out have
its defaults. Without ``--output`` the first rows are shown; with it the whole result is
written as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect
from dataclasses import fields

from pyspark.sql import SparkSession

from catlens.constants import DIMENSIONS
from catlens.plans import jobs
from catlens.plans.page import PageSettings


#: Functions of the jobs module that only serve its jobs.
HELPERS = ("records", "record_source", "student_records", "selected", "compacted", "selected_counts", "count_table_root", "stored_count_table")


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
                  and name not in HELPERS)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m catlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding the dataset's Parquet tables")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    page = parser.add_argument_group("choices of dashboard_page")
    page.add_argument("--column", choices=DIMENSIONS, help="dimension to chart")
    page.add_argument("--sort-by", choices=["Name", "Count"])
    page.add_argument("--terms", nargs="*", help="term labels; all if left out")
    page.add_argument("--majors", nargs="*", help="major labels; all if left out")
    page.add_argument("--percentages", dest="show_percentages", action="store_const", const=True, help="chart shares")
    page.add_argument("--sampling", dest="use_sampling", action="store_const", const=True, help="sample large selections")
    page.add_argument("--cross-row", choices=DIMENSIONS)
    page.add_argument("--cross-col", choices=DIMENSIONS)
    args = parser.parse_args(argv)
    chosen = {f.name: getattr(args, f.name) for f in fields(PageSettings) if getattr(args, f.name) is not None}
    if chosen and args.job != "dashboard_page":
        parser.error(f"{args.job} takes no choices of dashboard_page")
    settings = [PageSettings(**chosen)] if args.job == "dashboard_page" else []

    spark = SparkSession.builder.appName(f"catlens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir, *settings)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
