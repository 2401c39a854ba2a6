"""The five batch jobs and their command-line entry points.

Each job reads one trip input, computes its outputs and writes them under an output
folder. The four report jobs share the one-pass plan in ``tripscope.plans.onepass``: the
input is read once per run, not once per report. Every output is written in overwrite
mode, so a rerun after a stop leaves one complete copy of each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.plans import demand
from tripscope.plans.ingest import PARTITION_COLUMNS
from tripscope.plans.onepass import ReportRun
from tripscope.plans.reports import JOB_REPORTS, REPORT_SQL, REPORTS, long_form_sql, report
from tripscope.schema import PICKUP
from tripscope.sources.checks import require_trip_columns
from tripscope.sources.readers import READ_TRIP_FILES_SQL, read_trip_input
from tripscope.sources.sinks import materialize, remove_stored, save_model, write_csv, write_single_csv

METRICS_OUTPUT = "5_metrics.csv"
MODEL_OUTPUT = "5_lr_model"
METRICS_SCHEMA = "rmse double, r2 double, mae double, mse double"
JOB_NAMES = ("trip_analysis", "tip_analysis", "fare_analysis", "traffic_analysis", "demand_prediction")
WRITTEN_SCHEMA = T.StructType(
    [T.StructField("output", T.StringType()), T.StructField("rows", T.LongType())]
)


def write_report(trips: DataFrame, name: str, output_dir: str) -> DataFrame:
    """Compute one report, write it to its folder as one ordered CSV part, and return its rows."""
    spec = next(spec for spec in REPORTS if spec.name == name)
    order = spec.order_columns()
    rows = materialize(report(trips, name), "report")
    write_single_csv(rows, f"{output_dir.rstrip('/')}/{spec.output}", order)
    return rows.orderBy(*order) if order else rows


def run_report_job(trips: DataFrame, job: str, output_dir: str) -> tuple[DataFrame, dict]:
    """Write one report job's reports; returns them in long form and rows per folder."""
    run = ReportRun(trips, JOB_REPORTS[job])
    written = run.write(output_dir)
    return run.long_form(), written


def run_all_reports(trips: DataFrame, output_dir: str) -> tuple[DataFrame, dict]:
    """All seventeen reports from one reading of ``trips``."""
    run = ReportRun(trips, REPORTS)
    written = run.write(output_dir)
    return run.long_form(), written


def run_demand_job(
    trips: DataFrame, output_dir: str, seed: int | None = None
) -> tuple[DataFrame, dict]:
    """Fit the demand model, write its held-out metrics and the model.

    Returns the metrics as written, read back with their schema.
    """
    fitted = demand.run(trips, seed=seed)
    try:
        return write_demand_outputs(fitted, output_dir)
    finally:
        remove_stored(trips.sparkSession, fitted.stored)


def write_demand_outputs(fitted: demand.DemandRun, output_dir: str) -> tuple[DataFrame, dict]:
    """Write a fitted demand model's held-out metrics and the model itself."""
    spark = fitted.cells.sparkSession
    metrics_path = f"{output_dir.rstrip('/')}/{METRICS_OUTPUT}"
    write_csv(fitted.metrics().coalesce(1), metrics_path)
    save_model(fitted.model, f"{output_dir.rstrip('/')}/{MODEL_OUTPUT}")
    written = spark.read.schema(METRICS_SCHEMA).option("header", "true").csv(metrics_path)
    return written, {METRICS_OUTPUT: 1, MODEL_OUTPUT: None}


def window_folder(start: datetime, end: datetime) -> str:
    """Folder name of a pickup window, such as ``window_20220301T000000_20220401T000000``."""
    return f"window_{start:%Y%m%dT%H%M%S}_{end:%Y%m%dT%H%M%S}"


def in_window(start: datetime, end: datetime):
    """``start <= pickup < end`` as wall-clock literals, so Parquet can skip row groups."""
    lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
    return (F.col(PICKUP) >= lo) & (F.col(PICKUP) < hi)


def restrict_to_window(trips: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Trips with ``start <= pickup < end``.

    On a table partitioned by pickup year and month (as the ingest writes it) the window
    also bounds those columns, so only the partitions it covers are listed and read.
    """
    condition = in_window(start, end)
    if set(PARTITION_COLUMNS) <= set(trips.columns):
        last = end - timedelta(microseconds=1)
        year_month = F.col(PARTITION_COLUMNS[0]) * 100 + F.col(PARTITION_COLUMNS[1])
        condition = condition & year_month.between(
            start.year * 100 + start.month, last.year * 100 + last.month
        )
    return trips.where(condition)


def run_trip_analysis_for_window(
    trips: DataFrame, start: datetime, end: datetime, output_dir: str
) -> DataFrame:
    """The trip-profile job over pickups in ``[start, end)``, written under a window folder."""
    long_form, _ = run_report_job(
        restrict_to_window(trips, start, end),
        "trip_analysis",
        f"{output_dir.rstrip('/')}/{window_folder(start, end)}",
    )
    return long_form


def run_job(
    spark: SparkSession,
    job: str,
    input_path: str,
    output_path: str,
    format: str = "parquet",
    seed: int | None = None,
    window: tuple[datetime, datetime] | None = None,
) -> dict:
    """Run one job by name over an input path; returns rows written per output folder.

    With ``window`` = (start, end) only pickups in ``[start, end)`` count, and the outputs
    go under a folder named for the window, as when rerunning one month.
    """
    if job not in JOB_NAMES:
        raise ValueError(f"unknown job {job!r}; expected one of {', '.join(JOB_NAMES)}")
    trips = read_trip_input(spark, input_path, format)
    require_trip_columns({input_path: trips})
    if window:
        trips = restrict_to_window(trips, *window)
        output_path = f"{output_path.rstrip('/')}/{window_folder(*window)}"
    if job == "demand_prediction":
        return run_demand_job(trips, output_path, seed=seed)[1]
    return run_report_job(trips, job, output_path)[1]


def run_all(
    spark: SparkSession, input_path: str, output_path: str, format: str = "parquet"
) -> dict:
    """All five jobs in turn on one input, writing all nineteen outputs.

    The input is read once, for the report base sets and the demand cells alike. Each job's
    outputs are complete before the next job starts.
    """
    trips = read_trip_input(spark, input_path, format)
    require_trip_columns({input_path: trips})
    written = {}
    run = ReportRun(trips, REPORTS, with_cells=True)
    try:
        for job in JOB_NAMES[:4]:
            written.update(run.write(output_path, JOB_REPORTS[job]))
        written.update(write_demand_outputs(demand.run_on_cells(run.cells), output_path)[1])
    finally:
        run.release()
    return written


def written_frame(spark: SparkSession, written: Mapping[str, int | None]) -> DataFrame:
    """Rows written per output folder as a DataFrame of (output, rows)."""
    return spark.createDataFrame(list(written.items()), WRITTEN_SCHEMA)


# Accepted spellings of the path arguments.
_ALIASES = {"input_path": "input", "output_path": "output"}


def parse_job_args(args: Sequence[str]) -> dict[str, str]:
    """``key=value`` arguments; each splits at its first '=', so values may hold '='.

    ``input_path`` and ``output_path`` are accepted for ``input`` and ``output``.
    """
    parsed = {}
    for arg in args:
        key, sep, value = arg.partition("=")
        if not sep or not key:
            raise ValueError(f"argument {arg!r} is not of the form key=value")
        key = key.strip()
        parsed[_ALIASES.get(key, key)] = value
    return parsed


def run_named_job(spark: SparkSession, args: Sequence[str]) -> DataFrame:
    """Run the job named by ``job=...`` with ``input=``, ``output=`` and ``format=``.

    Optional ``start=`` and ``end=`` restrict the job to a pickup window. A missing or
    unknown job name, a missing path or a bad window fails before anything is read.
    """
    options = parse_job_args(args)
    job = options.get("job")
    if job not in JOB_NAMES:
        raise ValueError(f"unknown or missing job {job!r}; expected one of {', '.join(JOB_NAMES)}")
    for key in ("input", "output"):
        if not options.get(key):
            raise ValueError(f"missing {key}=<path> argument")
    written = run_job(
        spark, job, options["input"], options["output"], options.get("format", "parquet"),
        window=parse_window(options),
    )
    return written_frame(spark, written)


def parse_window(options: Mapping[str, str]) -> tuple[datetime, datetime] | None:
    """The pickup window of ``start=`` and ``end=`` arguments (ISO wall-clock times), if any."""
    if "start" not in options and "end" not in options:
        return None
    if not options.get("start") or not options.get("end"):
        raise ValueError("a window needs both start=<time> and end=<time>")
    start, end = datetime.fromisoformat(options["start"]), datetime.fromisoformat(options["end"])
    if end <= start:
        raise ValueError("the window's end must be after its start")
    return start, end


def run_all_jobs(spark: SparkSession, args: Sequence[str]) -> DataFrame:
    """Run all five jobs with ``input=``, ``output=`` and ``format=`` arguments."""
    options = parse_job_args(args)
    for key in ("input", "output"):
        if not options.get(key):
            raise ValueError(f"missing {key}=<path> argument")
    written = run_all(spark, options["input"], options["output"], options.get("format", "parquet"))
    return written_frame(spark, written)


# DuckDB statements of the report jobs in long form, over views ``trips`` and
# ``trips_newfmt``.
TRIP_ANALYSIS_SQL = long_form_sql(JOB_REPORTS["trip_analysis"])
TIP_ANALYSIS_SQL = long_form_sql(JOB_REPORTS["tip_analysis"])
FARE_ANALYSIS_SQL = long_form_sql(JOB_REPORTS["fare_analysis"])
TRAFFIC_ANALYSIS_SQL = long_form_sql(JOB_REPORTS["traffic_analysis"])
ALL_REPORTS_SQL = long_form_sql(REPORTS)
ALL_REPORTS_ALL_LAYOUTS_SQL = long_form_sql(REPORTS, f"({READ_TRIP_FILES_SQL})")
TRIP_ANALYSIS_FOR_DEFAULT_WINDOW_SQL = long_form_sql(
    JOB_REPORTS["trip_analysis"],
    "(SELECT * FROM trips WHERE tpep_pickup_datetime >= TIMESTAMP '2022-03-01 00:00:00'"
    " AND tpep_pickup_datetime < TIMESTAMP '2022-04-01 00:00:00')",
)



def written_rows_sql(specs, with_demand: bool = False) -> str:
    """DuckDB statement of the rows a run writes per output folder."""
    parts = [
        f"SELECT '{spec.output}' AS output, CAST(count(*) AS BIGINT) AS rows FROM ({REPORT_SQL[spec.name]})"
        for spec in specs
    ]
    if with_demand:
        parts += [
            f"SELECT '{METRICS_OUTPUT}' AS output, CAST(1 AS BIGINT) AS rows",
            f"SELECT '{MODEL_OUTPUT}' AS output, CAST(NULL AS BIGINT) AS rows",
        ]
    return "\nUNION ALL\n".join(parts)


# What the entry points write by default: the trip job, and all five jobs.
RUN_NAMED_TRIP_JOB_SQL = written_rows_sql(JOB_REPORTS["trip_analysis"])
RUN_ALL_JOBS_SQL = written_rows_sql(REPORTS, with_demand=True)
