"""Every analysis over tables with no rows: empty results, NULL statistics, clear errors."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tripscope import catalog
from tripscope.plans.demand import EmptyTrainingSetError
from tripscope.sources.readers import read_table, table_path

RAISES = {
    "demand_fit", "demand_predictions", "demand_metrics", "demand_fit_repeatable",
    "demand_metrics_repeatable", "demand_prediction", "score_with_saved_model", "run_all_jobs",
    "trip_duration_model",
}
SINGLE_ROW = {"distance_fare_correlation", "distance_fare_correlation_pairwise"}
FIXED_ROWS = {"check_trip_columns": 18, "trip_quality_profile": 20, "run_named_job": 5,
              "approx_distinct_routes": 1}
NAMES = sorted(
    n for n in dir(catalog)
    if not n.startswith("_") and callable(getattr(catalog, n)) and getattr(catalog, n).__module__ == catalog.__name__
)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    source = data_dir("sf0.001")
    for table in ("trips", "trips_newfmt", "trip_messages", "zones"):
        read_table(spark, table_path(source, table)).limit(0).write.parquet(table_path(folder, table))
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_empty_tables(spark, empty_folder, name):
    build = getattr(catalog, name)
    if name in RAISES:
        with pytest.raises(EmptyTrainingSetError):
            build(spark, empty_folder).collect()
        return
    rows = build(spark, empty_folder).collect()
    if name in SINGLE_ROW:
        assert [tuple(r) for r in rows] == [(None,)]
    elif name in FIXED_ROWS:
        assert len(rows) == FIXED_ROWS[name]
    elif name in ("fare_analysis", "all_reports_one_pass", "all_reports_all_layouts"):
        assert [(r.report, r.value) for r in rows] == [("3_distance_fare_correlation", None)]
    else:
        assert rows == []


def test_failed_demand_job_leaves_finished_reports(spark, empty_folder, tmp_path):
    from tripscope.plans import jobs
    from tripscope.plans.reports import REPORTS

    out = str(tmp_path / "out")
    with pytest.raises(EmptyTrainingSetError):
        jobs.run_all_jobs(spark, [f"input={table_path(empty_folder, 'trips')}", f"output={out}"])
    for spec in REPORTS:
        written = spark.read.option("header", "true").csv(f"{out}/{spec.output}")
        assert written.columns == spec.columns


def test_failed_run_releases_its_stored_base(spark, empty_folder, tmp_path, monkeypatch):
    from tripscope.plans import jobs, onepass
    from tripscope.sources.sinks import path_exists

    runs = []
    original = onepass.ReportRun.__init__

    def remember(self, *args, **kwargs):
        original(self, *args, **kwargs)
        runs.append(self)

    monkeypatch.setattr(onepass.ReportRun, "__init__", remember)
    with pytest.raises(EmptyTrainingSetError):
        jobs.run_all_jobs(spark, [f"input={table_path(empty_folder, 'trips')}", f"output={tmp_path}/o"])
    assert runs and not path_exists(spark, runs[0].base_path)
