"""Small hand-built trips whose report values are checked by hand.

Rows cover NULL keys, zero fares, zero and negative durations, a NULL distance, a NULL
in a column no report reads, ISO week edges and ties.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tripscope.functions.measures import duration_seconds
from tripscope.operators.aggregates import correlation
from tripscope.operators.cleaning import complete_rows, paid_trips
from tripscope.plans import demand
from tripscope.plans.onepass import ReportRun
from tripscope.plans.reports import REPORTS, report

SCHEMA = (
    "id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "PULocationID bigint, DOLocationID bigint, passenger_count double, trip_distance double, "
    "payment_type bigint, fare_amount double, tip_amount double, surcharge double"
)


def ts(text):
    return datetime.fromisoformat(text) if text else None


# Made-up trips for the test; ids 1-8 name the rows in the expectations below.
ROWS = [
    (1, "2021-01-03 08:00:00", "2021-01-03 08:30:00", 1, 2, 1.0, 10.0, 1, 20.0, 4.0, 0.0),
    (2, "2021-01-03 08:10:00", "2021-01-03 09:10:00", 1, 2, 1.0, 10.0, 1, 40.0, 4.0, 0.0),
    (3, "2021-01-04 08:00:00", "2021-01-04 08:00:00", 2, 1, 2.0, 1.0, 2, 0.0, 1.0, 0.0),
    (4, "2021-01-04 23:45:00", "2021-01-05 00:15:00", 2, 3, None, 6.0, 1, 10.0, 3.0, 0.0),
    (5, "2021-02-06 12:00:00", "2021-02-06 11:45:00", 3, 3, 1.0, 2.0, 3, -10.0, 1.0, 0.0),
    (6, "2021-02-06 12:30:00", "2021-02-06 12:45:00", 3, 1, 0.0, None, 4, 50.0, 0.0, 0.0),
    (7, "2024-12-30 00:00:00", "2024-12-30 00:15:00", 4, 1, 2.0, 3.0, 1, 10.0, 2.0, None),
    (8, None, None, None, 1, 1.0, 4.0, 4, 10.0, 0.0, 0.0),
]


@pytest.fixture(scope="module")
def trips_with_id(spark):
    rows = [(r[0], ts(r[1]), ts(r[2]), *r[3:]) for r in ROWS]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def trips(trips_with_id):
    return trips_with_id.drop("id")


def as_dict(df, key, *values):
    out = {}
    for row in df.collect():
        vals = tuple(None if row[v] is None else round(row[v], 6) for v in values)
        out[row[key]] = vals if len(vals) > 1 else vals[0]
    return out


def test_profile_by_hour(trips):
    got = as_dict(report(trips, "trip_profile_by_hour"), "hour",
                  "average_trip_time_in_minutes", "average_trip_distance")
    assert got == {None: (None, 4.0), 0: (15.0, 3.0), 8: (30.0, 7.0), 12: (0.0, 2.0), 23: (30.0, 6.0)}


def test_top_pickup_zones_ties_by_key(trips):
    rows = [tuple(r) for r in report(trips, "top_pickup_zones").collect()]
    assert rows == [(1, 2), (2, 2), (3, 2), (None, 1), (4, 1)]


def test_tip_by_payment_type(trips):
    got = as_dict(report(trips, "tip_by_payment_type"), "payment_type", "average_tip_percentage")
    assert got == {1: 20.0, 4: 0.0, 3: -10.0, 2: None}


def test_fare_by_passenger_count(trips):
    got = as_dict(report(trips, "fare_by_passenger_count"), "passenger_count", "average_fare")
    assert got == {None: 10.0, 0.0: 50.0, 1.0: 15.0, 2.0: 5.0}


def test_correlation_null_as_zero_and_pairwise(trips):
    assert round(correlation(trips, "trip_distance", "fare_amount").first()[0], 6) == 0.232159
    pairwise = correlation(trips, "trip_distance", "fare_amount", nulls_as_zero=False)
    assert round(pairwise.first()[0], 6) == 0.861433


def test_speed_by_route_is_mean_of_ratios(trips):
    got = {
        (r["PULocationID"], r["DOLocationID"]): None if r["average_speed"] is None else round(r["average_speed"], 6)
        for r in report(trips, "speed_by_route").collect()
    }
    assert got == {(1, 2): 15.0, (2, 3): 12.0, (4, 1): 12.0, (3, 3): -8.0,
                   (None, 1): None, (2, 1): None, (3, 1): None}


def test_speed_by_weekday_and_iso_week(trips):
    assert as_dict(report(trips, "speed_by_weekday"), "dayofweek", "average_speed") == {
        None: None, 1: 15.0, 2: 12.0, 7: -8.0}
    assert as_dict(report(trips, "speed_by_week"), "weekofyear", "average_speed") == {
        None: None, 1: 12.0, 5: -8.0, 53: 15.0}


def test_cleaning_keeps_the_right_rows(trips_with_id):
    complete = sorted(r.id for r in complete_rows(trips_with_id).collect())
    paid = sorted(r.id for r in paid_trips(trips_with_id).collect())
    assert complete == [1, 2, 3, 5]
    assert paid == [1, 2]


def test_demand_cells(trips_with_id):
    cells = [tuple(r) for r in demand.demand_cells(trips_with_id.drop("id")).collect()]
    assert cells == [(8, 1, 1, 10.0, 1, 2, 1.0, 2)]


def test_one_pass_equals_single_reports(spark, trips):
    run = ReportRun(trips, REPORTS)
    for spec in REPORTS:
        single = sorted(map(tuple, report(trips, spec.name).collect()), key=str)
        rolled = sorted(map(tuple, run.report(spec).collect()), key=str)
        assert [tuple(None if v is None else round(v, 9) for v in r) for r in single] == [
            tuple(None if v is None else round(v, 9) for v in r) for r in rolled
        ], spec.name


def test_whole_seconds(spark):
    df = spark.createDataFrame(
        [(datetime(2021, 1, 1, 0, 0, 0, 900000), datetime(2021, 1, 1, 0, 0, 1, 100000))],
        "p timestamp_ntz, d timestamp_ntz",
    )
    assert df.select(duration_seconds("p", "d")).first()[0] == 1


def test_wall_clock_duration_across_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(datetime(2021, 3, 14, 1, 50), datetime(2021, 3, 14, 3, 10))],
            "p timestamp_ntz, d timestamp_ntz",
        )
        assert df.select(duration_seconds("p", "d")).first()[0] == 80 * 60
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_correlation_degenerate_inputs(spark):
    pairs = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (None, 50.0)], "x double, y double")
    assert round(correlation(pairs, "x", "y").first()[0], 6) == -0.72786
    assert round(correlation(pairs, "x", "y", nulls_as_zero=False).first()[0], 6) == 1.0
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert correlation(constant, "x", "y").first()[0] is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert correlation(one, "x", "y").first()[0] is None
    empty = spark.createDataFrame([], "x double, y double")
    assert correlation(empty, "x", "y").collect()[0][0] is None


def test_nan_makes_the_mean_nan_and_cleaning_drops_it(spark, trips_with_id):
    nan_row = trips_with_id.limit(1).withColumn("fare_amount", F.lit(float("nan")))
    got = report(nan_row, "fare_by_passenger_count").first()["average_fare"]
    assert got != got
    assert complete_rows(nan_row).count() == 0


def test_empty_input_gives_empty_reports(spark, trips):
    empty = trips.limit(0)
    assert report(empty, "trip_profile_by_hour").count() == 0
    run = ReportRun(empty, REPORTS)
    corr = run.report(next(s for s in REPORTS if s.name == "distance_fare_correlation")).collect()
    assert [tuple(r) for r in corr] == [(None,)]


def test_completeness_on_a_column_subset(trips_with_id):
    kept = complete_rows(trips_with_id, ["trip_distance", "passenger_count"])
    assert sorted(r.id for r in kept.collect()) == [1, 2, 3, 5, 7, 8]


def test_demand_cells_are_stored_without_room_for_report_sums(spark, trips):
    run = ReportRun(trips, REPORTS, with_cells=True)
    stored = spark.read.parquet(*{path.rpartition("/")[0] for path in run.cells.inputFiles()})
    assert len(stored.columns) == len(demand.FEATURES) + 2  # the name of the set and the count
    # A row that lacks a value in a column no report reads is still left out.
    assert sorted(map(tuple, run.cells.collect())) == sorted(map(tuple, demand.demand_cells(trips).collect()))
    assert run.cells.count() < trips.count()
    run.release()
