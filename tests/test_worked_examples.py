"""Wider profiles, written reports and demand splits against values worked out by hand.

The trips are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripscope import catalog
from tripscope.plans import demand, durations, profiles, quality, zones
from tripscope.plans.charges import audit_charges
from tripscope.plans.forecast import zone_demand_forecast
from tripscope.plans.quality import quality_profile
from tripscope.plans.reports import REPORTS
from tripscope.schema import DISTANCE, DO_ZONE, DROPOFF, FARE, PASSENGERS, PICKUP, PU_ZONE, TOTAL, TRIP_SCHEMA
from tripscope.sources.sinks import checkpoint_root
from tripscope.functions.measures import with_trip_measures


def trip(pickup, minutes, distance, fare, tip, start, end, passengers=1.0):
    day, hour = pickup
    row = dict.fromkeys(f.name for f in TRIP_SCHEMA.fields)
    row.update({
        PICKUP: datetime(2022, 3, day, hour), DROPOFF: datetime(2022, 3, day, hour, minutes), DISTANCE: distance,
        FARE: fare, "tip_amount": tip, PU_ZONE: start, DO_ZONE: end, PASSENGERS: passengers, TOTAL: fare + tip,
    })
    return tuple(row.values())


@pytest.fixture(scope="module")
def trips(spark):
    # 2022-03-01 was a Tuesday, day 3 of a week that starts on Sunday.
    return spark.createDataFrame([
        trip((1, 8), 30, 10.0, 20.0, 2.0, 1, 2),  # 20 mph, tip 10%
        trip((1, 8), 15, 10.0, 40.0, 8.0, 1, 2),  # 40 mph, tip 20%
        trip((2, 8), 30, 5.0, 10.0, 0.0, 1, 3),  # 10 mph, no tip
        trip((2, 9), 0, 5.0, 0.0, 1.0, 3, 1),  # no duration and no fare: neither speed nor tip share
    ], TRIP_SCHEMA)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(
        [(1, "North", "Airport", "A"), (2, "South", "Old Town", "B"), (3, None, None, None)],
        "LocationID bigint, Borough string, Zone string, service_zone string",
    )


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_measures(trips):
    found = rows(with_trip_measures(trips).select("average_speed", "tip_percentage", "hour", "dayofweek", "month"), "hour", "dayofweek", "average_speed")
    assert found == [(20.0, 10.0, 8, 3, 3), (40.0, 20.0, 8, 3, 3), (10.0, 0.0, 8, 4, 3), (None, None, 9, 4, 3)]


def test_profiles(trips):
    assert rows(profiles.speed_by_weekday_hour(trips), "dayofweek", "hour") == [(3, 8, 30.0, 2), (4, 8, 10.0, 1), (4, 9, None, 1)]
    assert rows(profiles.tip_by_route(trips), PU_ZONE, DO_ZONE) == [(1, 2, 15.0, 2), (1, 3, 0.0, 1), (3, 1, None, 1)]
    assert rows(profiles.route_profile(trips), PU_ZONE, DO_ZONE) == [
        (1, 2, 2, 10.0, 30.0, 30.0), (1, 3, 1, 5.0, 10.0, 10.0), (3, 1, 1, 5.0, 0.0, None)]
    zone = profiles.pickup_zone_profile(trips).where(f"{PU_ZONE} = 3").first()
    assert tuple(zone) == (3, 1, 0.0, 5.0, 0.0, None, None)


def test_volumes(trips):
    assert rows(quality.pickups_by_zone_hour(trips), PU_ZONE, "hour") == [(1, 8, 3, 2, 1.5), (3, 9, 1, 1, 1.0)]
    assert rows(quality.monthly_volume(trips), "pickup_year") == [(2022, 3, 4, 17.5, 81.0)]


def test_zone_lookups(trips, lookup):
    pairs = {tuple(r)[:2]: tuple(r)[2:] for r in zones.trips_by_borough_pair(trips, lookup).collect()}
    assert pairs[("North", "South")] == (2, 30.0)
    named = zones.top_pickup_zones_named(trips, lookup).collect()
    assert [(r[PU_ZONE], r["count"]) for r in named] == [(1, 3), (3, 1)]
    assert sum(r["trips"] for r in zones.pickups_by_borough_hour(trips, lookup).collect()) == 4
    assert sum(r["trips"] for r in zones.tip_by_borough_pair(trips, lookup).collect()) == 4
    assert {r[1] for r in zones.unmatched_zone_trips(trips, lookup).collect()} == {3}


def test_quality_counts(trips):
    counts = {r.check: r.rows for r in quality_profile({"trips": trips.union(trips.limit(1))}).collect()}
    assert counts["zero_duration"] == counts["zero_fare"] == 1
    assert counts["repeated_row"] == 1 and counts["negative_fare"] == 0


def test_rows_that_differ_in_where_a_null_stands_are_distinct(spark):
    row = dict.fromkeys(f.name for f in TRIP_SCHEMA.fields)
    pair = [tuple((row | {"mta_tax": 2.5}).values()), tuple((row | {"tip_amount": 2.5}).values())]
    profile = quality_profile({"trips": spark.createDataFrame(pair, TRIP_SCHEMA)})
    assert profile.where("check = 'repeated_row'").first()["rows"] == 0


@pytest.mark.parametrize("spec", REPORTS, ids=lambda spec: spec.name)
def test_single_report_is_written_and_replaced(spark, scratch, spec):
    for _ in range(2):
        returned = getattr(catalog, spec.name)(spark, data_dir("sf0.001"), output_dir=scratch).collect()
    written = spark.read.option("header", "true").csv(f"{scratch}/{spec.output}")
    assert written.inputFiles() and len(written.inputFiles()) == 1
    assert written.columns == spec.columns and written.count() == len(returned) > 0


def test_small_splits_fill_both_parts(spark, trips):
    cells = demand.demand_cells(trips.na.fill(1.0).na.fill("N")).limit(0)
    values = [(hour, 1, 1, 1.0, 1, 1, 1.0, 1) for hour in range(10)]
    cells = spark.createDataFrame(values, cells.schema)
    for seed in range(25):
        split = demand.split_cells(cells, seed=demand.filling_seed(cells, seed))
        assert {r.split for r in split.collect()} == {"train", "test"}


def test_fits_leave_no_cells_behind(spark):
    def stored():
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint_root(spark))
        files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop_path)
        return {f.getPath().getName() for f in files if "demand-cells" in f.getPath().getName()}

    before = stored()
    for name in ("demand_fit", "demand_metrics", "demand_fit_repeatable", "demand_metrics_repeatable"):
        assert getattr(catalog, name)(spark, data_dir("sf0.001")).count() > 0
    assert stored() == before


def test_medians_balance_and_airports(trips, lookup):
    named = rows(zones.speed_by_route_named(trips, lookup), PU_ZONE, DO_ZONE)
    assert named == [(1, 2, "Airport", "Old Town", 30.0, 30.0), (1, 3, "Airport", None, 10.0, 10.0), (3, 1, None, "Airport", None, None)]
    assert rows(profiles.fare_per_mile_by_route(trips), PU_ZONE, DO_ZONE) == [(1, 2, 3.0), (1, 3, 2.0), (3, 1, 0.0)]
    assert rows(profiles.zone_balance_by_hour(trips), "LocationID", "hour") == [
        (1, 8, 3, 0, -3), (1, 9, 0, 1, 1), (2, 8, 0, 2, 2), (3, 8, 0, 1, 1), (3, 9, 1, 0, -1)]
    airports = lookup.replace({"A": "Airports"}, subset="service_zone")
    assert rows(zones.airport_trip_profile(trips, airports), "airport_pickup") == [
        (False, 9, 1, 0.0, None, 0.0), (True, 8, 3, pytest.approx(70 / 3), 10.0, 25.0)]


def test_charges(trips, scratch):
    whole = trips.fillna(0.0).withColumn(TOTAL, F.expr(f"{TOTAL} + IF({PU_ZONE} = 3, 0.25, 0)"))
    counts = audit_charges(whole.withColumn("extra", F.expr(f"IF({DO_ZONE} = 3, NULL, extra)")), scratch)
    assert rows(counts, "difference_cents") == [(0, None, 1), (0, 0, 2), (0, 25, 1)]
    assert [r.difference_cents for r in trips.sparkSession.read.parquet(scratch).collect()] == [25]


def test_forecast(spark):
    # Ten weeks of history; zone 1 has as many trips each Tuesday at 8 as the week's number.
    first, start = datetime(2022, 1, 1), datetime(2022, 3, 12)
    pickups = [(datetime(2022, 1, 4, 8, 30) + timedelta(weeks=week), 1) for week in range(10) for _ in range(week + 1)]
    found = zone_demand_forecast(spark.createDataFrame(pickups, f"{PICKUP} TIMESTAMP_NTZ, {PU_ZONE} BIGINT"), first, start)
    assert found.count() == 168 and found.where("forecast > 0").count() == 1
    # Weeks 3 to 10 average 6.5; the rule was 4.5 too low for weeks 9 and 10.
    assert tuple(found.where("forecast > 0").first()) == (1, datetime(2022, 3, 15, 8), 6.5, 4.5)


def test_saved_durations_predict_again(spark, scratch):
    found = catalog.trip_duration_model(spark, data_dir("sf0.01"), model_dir=scratch)
    assert found.where("prediction IS NULL").count() == 0
    assert found.groupBy(PU_ZONE, DO_ZONE).agg(F.count_distinct("prediction").alias("n")).where("n > 1").count() == 0
    again = durations.predict(durations.load(spark, scratch), found.drop("prediction"))
    assert again.exceptAll(found).count() == 0
    overall = durations.load(spark, scratch).where("level = 3").first().minutes
    error = lambda guess: F.avg((F.col(durations.MINUTES) - guess) ** 2)
    model, mean = found.agg(error(F.col("prediction")), error(F.lit(overall))).first()
    assert model < 0.9 * mean
