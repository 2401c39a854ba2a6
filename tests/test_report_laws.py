"""Laws of the reports on random small trip tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import normalized
from tripscope.plans.onepass import ReportRun
from tripscope.plans.reports import REPORTS, report

SCHEMA = (
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID bigint, "
    "DOLocationID bigint, passenger_count double, trip_distance double, payment_type bigint, "
    "fare_amount double, tip_amount double"
)
START = datetime(2021, 12, 27)

# Made-up trips for the test: small ranges so that keys repeat and edge values recur.
trip = st.tuples(
    st.one_of(st.none(), st.integers(0, 60 * 24 * 14)),  # pickup, minutes after START
    st.integers(-30, 120),  # duration in minutes, negative and zero included
    st.one_of(st.none(), st.integers(1, 4)),
    st.integers(1, 3),
    st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.0])),
    st.one_of(st.none(), st.sampled_from([0.0, 0.5, 3.25, 10.0])),
    st.one_of(st.none(), st.integers(1, 3)),
    st.sampled_from([-5.0, 0.0, 7.5, 20.0]),
    st.sampled_from([0.0, 1.0, 2.5]),
)


def to_rows(trips):
    rows = []
    for minute, duration, pu, do, n, dist, pay, fare, tip in trips:
        pickup = None if minute is None else START + timedelta(minutes=minute)
        dropoff = None if pickup is None else pickup + timedelta(minutes=duration)
        rows.append((pickup, dropoff, pu, do, n, dist, pay, fare, tip))
    return rows


def rounded(df):
    return normalized(tuple(r) for r in df.collect())


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip, min_size=1, max_size=25))
def test_one_pass_and_duplication_laws(spark, trips):
    df = spark.createDataFrame(to_rows(trips), SCHEMA)
    run = ReportRun(df, REPORTS)
    doubled = df.unionByName(df)
    for spec in REPORTS:
        single = report(df, spec.name)
        assert rounded(run.report(spec)) == rounded(single), spec.name
        if spec.name in ("top_pickup_zones", "top_dropoff_zones"):
            twice = {r[0]: r[1] for r in report(doubled, spec.name).collect()}
            once = {r[0]: r[1] for r in single.collect()}
            assert twice == {k: 2 * v for k, v in once.items()}
        elif spec.name != "distance_fare_correlation":
            assert rounded(report(doubled, spec.name)) == rounded(single), spec.name
