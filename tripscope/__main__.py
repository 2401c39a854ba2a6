"""Command line: ``python -m tripscope job=<name> input=<path> output=<path> [format=...]``.

``job=all`` runs all five jobs in turn. Prints the rows written per output folder.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from tripscope.plans.jobs import parse_job_args, run_all_jobs, run_named_job


def main(argv: list[str]) -> int:
    options = parse_job_args(argv)
    spark = (
        SparkSession.builder.appName(f"tripscope-{options.get('job', 'job')}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if options.get("job") == "all":
        written = run_all_jobs(spark, [a for a in argv if not a.startswith("job=")])
    else:
        written = run_named_job(spark, argv)
    for row in written.collect():
        print(f"{row.output}\t{'' if row.rows is None else row.rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
