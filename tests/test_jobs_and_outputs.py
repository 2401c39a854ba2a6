"""Jobs write the right folders, one ordered CSV part each, and reruns overwrite."""

from __future__ import annotations

import glob
import os

import pytest

from tests.conftest import data_dir
from tripscope.plans import jobs
from tripscope.plans.reports import JOB_REPORTS, REPORTS
from tripscope.sources.readers import read_trips, table_path

ALL_OUTPUTS = {r.output for r in REPORTS} | {"5_metrics.csv", "5_lr_model"}


def csv_parts(folder):
    return sorted(glob.glob(os.path.join(folder, "part-*.csv")))


def test_report_job_writes_single_ordered_parts(spark, scratch):
    trips = read_trips(spark, data_dir("sf0.01"))
    _, written = jobs.run_report_job(trips, "trip_analysis", scratch)
    assert set(written) == {s.output for s in JOB_REPORTS["trip_analysis"]}
    for spec in JOB_REPORTS["trip_analysis"]:
        parts = csv_parts(f"{scratch}/{spec.output}")
        assert len(parts) == 1
        with open(parts[0]) as fh:
            lines = fh.read().splitlines()
        assert lines[0].split(",") == spec.columns
        assert len(lines) - 1 == written[spec.output]
    with open(csv_parts(f"{scratch}/1_hour_analysis")[0]) as fh:
        hours = [int(line.split(",")[0]) for line in fh.read().splitlines()[1:]]
    assert hours == sorted(hours)
    with open(csv_parts(f"{scratch}/1_top_pickup_locations")[0]) as fh:
        counts = [int(line.split(",")[1]) for line in fh.read().splitlines()[1:]]
    assert counts == sorted(counts, reverse=True) and len(counts) == 10


def test_rerun_overwrites(spark, scratch):
    trips = read_trips(spark, data_dir("sf0.001"))
    jobs.run_report_job(trips, "fare_analysis", scratch)
    jobs.run_report_job(trips, "fare_analysis", scratch)
    for spec in JOB_REPORTS["fare_analysis"]:
        assert len(csv_parts(f"{scratch}/{spec.output}")) == 1


def test_named_job_arguments(spark, scratch):
    folder = data_dir("sf0.001")
    # The output path holds '=' on purpose: values split at the first '=' only.
    out = f"{scratch}/run=1"
    written = jobs.run_named_job(
        spark, ["job=tip_analysis", f"input={table_path(folder, 'trips')}", f"output={out}"]
    )
    assert {r.output for r in written.collect()} == {s.output for s in JOB_REPORTS["tip_analysis"]}
    assert os.path.isdir(f"{out}/2_payment_tip_analysis")


@pytest.mark.parametrize(
    "args",
    [
        ["job=nope", "input=/x", "output=/y"],
        ["input=/x", "output=/y"],
        ["job=trip_analysis", "output=/y"],
        ["job=trip_analysis", "input"],
    ],
)
def test_bad_arguments_fail_before_reading(spark, args):
    with pytest.raises(ValueError):
        jobs.run_named_job(spark, args)


def test_run_all_jobs_writes_nineteen_outputs(spark, scratch):
    folder = data_dir("sf0.001")
    written = {
        r.output: r.rows
        for r in jobs.run_all_jobs(spark, [f"input={table_path(folder, 'trips')}", f"output={scratch}"]).collect()
    }
    assert set(written) == ALL_OUTPUTS
    assert written["5_lr_model"] is None and written["5_metrics.csv"] == 1
    assert set(os.listdir(scratch)) >= ALL_OUTPUTS


def test_missing_required_column_stops_before_writing(spark, scratch):
    trips = read_trips(spark, data_dir("sf0.001")).drop("tip_amount")
    path = f"{scratch}/input"
    trips.write.parquet(path)
    with pytest.raises(ValueError, match="tip_amount"):
        jobs.run_job(spark, "trip_analysis", path, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_command_line(spark, scratch, capsys):
    from tripscope.__main__ import main

    folder = data_dir("sf0.001")
    assert main(["job=traffic_analysis", f"input={table_path(folder, 'trips')}", f"output={scratch}"]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert set(printed) == {s.output for s in JOB_REPORTS["traffic_analysis"]}
    assert printed["4_hour_speed_analysis"] == "24"


def test_csv_input_gives_the_same_reports(spark, scratch):
    folder = data_dir("sf0.001")
    csv_dir = f"{scratch}/trips-csv"
    read_trips(spark, folder).write.option("header", "true").csv(csv_dir)
    from_csv = jobs.run_job(spark, "tip_analysis", csv_dir, f"{scratch}/a", format="csv")
    from_parquet = jobs.run_job(spark, "tip_analysis", table_path(folder, "trips"), f"{scratch}/b")
    assert from_csv == from_parquet
    for spec in JOB_REPORTS["tip_analysis"]:
        with open(csv_parts(f"{scratch}/a/{spec.output}")[0]) as a, open(csv_parts(f"{scratch}/b/{spec.output}")[0]) as b:
            assert a.read() == b.read()


def test_argument_parsing():
    assert jobs.parse_job_args(["job=x", "input_path=/a=b", "output=/c"]) == {
        "job": "x", "input": "/a=b", "output": "/c"}


def test_window_arguments_match_the_window_query(spark, scratch):
    from tripscope import catalog

    folder = data_dir("sf0.01")
    written = jobs.run_named_job(spark, [
        "job=trip_analysis", f"input={table_path(folder, 'trips')}", f"output={scratch}",
        "start=2022-03-01T00:00:00", "end=2022-04-01T00:00:00",
    ])
    window_dir = f"{scratch}/window_20220301T000000_20220401T000000"
    assert os.path.isdir(f"{window_dir}/1_hour_analysis")
    long_form = catalog.trip_analysis_for_window(spark, folder, output_dir=f"{scratch}/q")
    per_report = {}
    for r in long_form.collect():
        per_report.setdefault(r.report, set()).add((r.key1, r.key2))
    assert {r.output: r.rows for r in written.collect()} == {k: len(v) for k, v in per_report.items()}
    with pytest.raises(ValueError):
        jobs.run_named_job(spark, ["job=trip_analysis", "input=/x", "output=/y", "start=2022-03-01"])


def test_single_csv_from_many_partitions(spark, scratch):
    from pyspark.sql import functions as F

    from tripscope.sources.sinks import write_single_csv

    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("k"))
    write_single_csv(df, f"{scratch}/out", [F.col("k").desc()])
    parts = csv_parts(f"{scratch}/out")
    assert len(parts) == 1
    with open(parts[0]) as fh:
        values = [int(v) for v in fh.read().splitlines()[1:]]
    assert values == sorted(values, reverse=True) and len(values) == 1000


def test_empty_window_gives_no_rows(spark, scratch):
    from datetime import datetime

    from tripscope import catalog

    rows = catalog.trip_analysis_for_window(
        spark, data_dir("sf0.001"), datetime(1990, 1, 1), datetime(1990, 2, 1), output_dir=scratch
    ).collect()
    assert rows == []
