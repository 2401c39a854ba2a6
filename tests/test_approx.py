"""Approximate statistics against brute-force exact answers within their stated error."""

from __future__ import annotations

import math

import pytest

from tests.conftest import data_dir, duck
from tripscope.plans import approx
from tripscope.sources.readers import read_trips


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _rank_ok(values, got, q):
    """True when ``got`` occurs in ``values`` at a rank within 1% of ceil(q * n)."""
    if not values:
        return got is None
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


def test_duration_quantiles(spark, folder):
    got = approx.duration_quantiles_by_hour(read_trips(spark, folder)).collect()
    rows = duck(folder).execute(
        "SELECT CAST(hour(tpep_pickup_datetime) AS INT), "
        "(epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000) / 60.0 FROM trips"
    ).fetchall()
    groups = {}
    for h, d in rows:
        groups.setdefault(h, []).append(d)
    assert {r.hour for r in got} == set(groups)
    for r in got:
        values = [v for v in groups[r.hour] if v is not None]
        assert r.trips == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, r[name], q), (r.hour, name)


def test_fare_quantiles(spark, folder):
    got = approx.fare_quantiles_by_payment_type(read_trips(spark, folder)).collect()
    rows = duck(folder).execute("SELECT payment_type, fare_amount FROM trips").fetchall()
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    for r in got:
        values = [v for v in groups[r.payment_type] if v is not None]
        assert r.trips == len(groups[r.payment_type])
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            assert _rank_ok(values, r[name], q)


def test_speed_median(spark, folder):
    got = approx.speed_median_by_route(read_trips(spark, folder)).collect()
    rows = duck(folder).execute(
        "SELECT PULocationID, DOLocationID, trip_distance / nullif(CAST(epoch_us(tpep_dropoff_datetime) // 1000000 "
        "- epoch_us(tpep_pickup_datetime) // 1000000 AS DOUBLE) / 3600, 0) FROM trips"
    ).fetchall()
    groups = {}
    for a, b, v in rows:
        groups.setdefault((a, b), []).append(v)
    assert len(got) == len(groups)
    for r in got:
        values = [v for v in groups[(r.PULocationID, r.DOLocationID)] if v is not None]
        assert _rank_ok(values, r.median_speed, 0.5)


def test_top_pickup_zones(spark, folder):
    got = {r.PULocationID: r["count"] for r in approx.top_pickup_zones(read_trips(spark, folder)).collect()}
    exact = dict(duck(folder).execute("SELECT PULocationID, count(*) FROM trips GROUP BY 1").fetchall())
    n = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    assert len(got) == min(10, len(exact))
    for zone, count in got.items():
        assert abs(count - exact[zone]) <= 0.001 * n
        assert exact[zone] >= c10 - 0.002 * n
    for zone, count in exact.items():
        if count > c10 + 0.002 * n:
            assert zone in got


def test_distinct_routes(spark, folder):
    got = {r.PULocationID: r.routes for r in approx.distinct_routes(read_trips(spark, folder)).collect()}
    con = duck(folder)
    exact = dict(con.execute(
        "SELECT PULocationID, count(DISTINCT DOLocationID) FROM trips WHERE PULocationID IS NOT NULL GROUP BY 1"
    ).fetchall())
    exact[None] = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT PULocationID, DOLocationID FROM trips "
        "WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)"
    ).fetchall()[0][0]
    assert set(got) == set(exact)
    for zone, count in exact.items():
        assert abs(got[zone] - count) <= 0.05 * count
