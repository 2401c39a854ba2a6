"""Analyses without a SQL form against plain Python and their laws, on small made-up trips."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, normalized
from tripscope import catalog
from tripscope.plans import double_charges, periods, zone_patterns
from tripscope.schema import DO_ZONE, DROPOFF, FARE, PICKUP, PU_ZONE, TOTAL, TRIP_SCHEMA
from tripscope.sources.readers import read_all_trips, read_trips
from tripscope.sources.sinks import materialize

START = datetime(2022, 3, 1)


def made_up_trips(spark, rows):
    """Trips with the given columns; all others are NULL."""
    return spark.createDataFrame([tuple(row.get(f.name) for f in TRIP_SCHEMA.fields) for row in rows], TRIP_SCHEMA)


@pytest.mark.parametrize("seconds", [3_000, 40_000])
def test_double_charges(spark, scratch, seconds):
    rng = random.Random(seconds)
    rows = []
    for _ in range(250):
        began = START + timedelta(seconds=rng.randrange(seconds))
        rows.append({
            "VendorID": rng.choice([1, 2]), PU_ZONE: 1, DO_ZONE: rng.choice([2, 3]), PICKUP: began,
            DROPOFF: began + timedelta(seconds=rng.choice([300, 600, 601, 900, 1_500])), TOTAL: rng.choice([-5.0, 0.0, 10.0, 12.5, 20.0]),
        })
    rows += rows[:20] + [{**rows[0], "VendorID": None}] * 2
    charged = [dict(r) for r in {tuple(r.items()) for r in rows} if dict(r)[TOTAL] > 0 and dict(r)["VendorID"]]
    parent = list(range(len(charged)))

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    limit = timedelta(minutes=5)
    for a, b in combinations(range(len(charged)), 2):
        x, y = charged[a], charged[b]
        if all(x[c] == y[c] for c in ("VendorID", PU_ZONE, DO_ZONE)) and abs(x[PICKUP] - y[PICKUP]) <= limit and abs(x[DROPOFF] - y[DROPOFF]) <= limit:
            parent[root(a)] = root(b)
    groups = {}
    for n, row in enumerate(charged):
        groups.setdefault(root(n), []).append(row)
    want = [
        (g[0]["VendorID"], g[0][PU_ZONE], g[0][DO_ZONE], min(r[PICKUP] for r in g), len(g), sum(r[TOTAL] for r in g) - max(r[TOTAL] for r in g))
        for g in groups.values() if len(g) > 1
    ]
    found = double_charges.suspected_double_charges(made_up_trips(spark, rows), f"{scratch}/charges")
    assert normalized(map(tuple, found.collect())) == normalized(want) and len(want) > 5
    written = spark.read.parquet(f"{scratch}/charges")
    assert written.columns == [*TRIP_SCHEMA.names, double_charges.GROUP] and written.count() == sum(row[4] for row in want)


def test_only_trips_with_a_close_pickup_are_compared(spark, scratch, monkeypatch):
    stored = {}

    def counted(df, purpose):
        rows = materialize(df, purpose)
        stored[purpose] = rows.count()
        return rows

    def trip(minutes, total=10.0, **other):
        began = START + timedelta(minutes=minutes)
        return {"VendorID": 1, PU_ZONE: 1, DO_ZONE: 2, PICKUP: began, DROPOFF: began + timedelta(minutes=9), TOTAL: total} | other

    monkeypatch.setattr(double_charges, "materialize", counted)
    # Two like trips on either side of a full hour, one delivered twice, two without a time, and 20 far from all others.
    rows = [trip(359), trip(361, 12.0), trip(30), trip(30), trip(90, **{PICKUP: None}), trip(90, **{DROPOFF: None})]
    rows += [trip(600 + 10 * n) for n in range(20)]
    found = double_charges.suspected_double_charges(made_up_trips(spark, rows), f"{scratch}/close-charges").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, START + timedelta(minutes=359), 2, 10.0)]
    assert stored["charge-cells"] == 3


def test_long_run_shares_stay_as_they_are(spark):
    trips = read_trips(spark, data_dir("sf0.01"))
    shares = {r.LocationID: r.long_run_share for r in zone_patterns.zone_flow_rank(trips).collect()}
    assert sum(shares.values()) == pytest.approx(1, abs=1e-12)
    routes = Counter((r[0], r[1]) for r in trips.select(PU_ZONE, DO_ZONE).collect())
    pickups = Counter()
    for (a, _), n in routes.items():
        pickups[a] += n
    after = Counter()
    for (a, b), n in routes.items():
        after[b] += 0.85 * shares[a] * n / pickups[a]
    empty = 1 - sum(after.values())
    for zone, n in pickups.items():
        after[zone] += empty * n / sum(pickups.values())
    assert after == pytest.approx(shares, abs=1e-12)
    doubled = {r.LocationID: r.long_run_share for r in zone_patterns.zone_flow_rank(trips.union(trips)).collect()}
    assert doubled == pytest.approx(shares, abs=1e-12)


def test_no_single_zone_fits_better_elsewhere():
    rng = np.random.default_rng(1)
    shapes = np.concatenate([rng.dirichlet(np.roll([9, 5, 1, 1, 1, 1], 2 * k), 20) for k in range(3)])

    def spread(number):
        return sum(((shapes[number == k] - shapes[number == k].mean(axis=0)) ** 2).sum() for k in set(number))

    for clusters in (1, 3, 5):
        number = zone_patterns.clustered(shapes, clusters)
        least = spread(number)
        for row in range(len(shapes)):
            for other in range(1, clusters + 1):
                moved = number.copy()
                moved[row] = other
                assert spread(moved) >= least * (1 - 1e-9)
        first = [int(np.flatnonzero(number == k)[0]) for k in sorted(set(number))]
        assert first == sorted(first)


def test_zones_of_one_rhythm_share_a_cluster(spark):
    rng = random.Random(2)
    peaks = {"office": 9, "night": 23, "airport": 5}
    rows = []
    for zone in range(1, 16):
        peak = list(peaks.values())[zone % 3]
        for _ in range(40 * zone):
            hour = peak if rng.random() < 0.8 else rng.randrange(24)
            rows.append({PU_ZONE: zone, PICKUP: START + timedelta(days=rng.randrange(28), hours=hour)})
    trips = made_up_trips(spark, rows)
    found = [zone_patterns.zone_clusters(t, 3).collect() for t in (trips, trips.orderBy(F.rand(1)).repartition(5))]
    assert {r[PU_ZONE]: r.cluster for r in found[0]} == {zone: (zone - 1) % 3 + 1 for zone in range(1, 16)}
    assert sorted(found[0]) == sorted(found[1])


def test_spans_of_months(spark):
    folder = data_dir("sf0.01")
    months = {}
    for row in read_all_trips(spark, folder).select(PICKUP, FARE, PU_ZONE, DO_ZONE).collect():
        months.setdefault(row[0].date().replace(day=1), []).append(row)
    found = {(r.first_month, r.last_month): r for r in catalog.routes_in_any_period(spark, folder).collect()}
    assert len(found) == len(months) * (len(months) + 1) // 2
    for (first, last), row in found.items():
        rows = [r for month, each in months.items() if first <= month <= last for r in each]
        assert (row.trips, row.average_fare) == (len(rows), pytest.approx(sum(r[1] for r in rows) / len(rows)))
        exact = len({(r[2], r[3]) for r in rows})
        assert abs(row.routes - exact) <= max(1, 0.05 * exact)


def cheapest_division(counts, least):
    """Begins of the cheapest division, by trying all of them."""
    n, noise = len(counts), np.mean(np.diff(counts) ** 2) / 2
    options = []
    for size in range(n // least):
        for cuts in combinations(range(least, n - least + 1), size):
            begins = [0, *cuts]
            parts = np.split(counts, cuts)
            if min(map(len, parts)) >= least:
                cost = sum(((p - p.mean()) ** 2).sum() + 3 * np.log(n) * noise for p in parts)
                options.append((cost, len(parts), begins))
    lowest = min(options)[0]
    return min((size, begins) for cost, size, begins in options if cost <= lowest * (1 + 1e-9) + 1e-12)[1]


def test_cheapest_periods_of_short_series():
    rng = np.random.default_rng(3)
    for _ in range(60):
        levels = rng.integers(0, 12, 4)
        counts = np.repeat(levels, rng.integers(2, 7, 4)).astype(float) + rng.integers(0, 2, 1)
        counts += rng.integers(0, 3, len(counts))
        assert periods.steady_periods(counts, 3) == cheapest_division(counts, 3)
    assert periods.steady_periods(np.full(300, 7.0)) == [0]
    assert periods.steady_periods(np.zeros(20)) == [0]


def test_lasting_jumps_are_found(spark):
    rng = random.Random(4)
    rows = []
    for day in range(200):
        level = 3 if day < 80 else 12 if day < 140 else 5
        rows += [{PU_ZONE: 1, PICKUP: START + timedelta(days=day, hours=rng.randrange(24))} for _ in range(level + rng.randrange(2))]
        rows += [{PU_ZONE: 2, PICKUP: START + timedelta(days=day)}] * 4
    begin, end = START.date(), START.date() + timedelta(days=200)
    found = sorted(periods.demand_change_points(made_up_trips(spark, rows), begin, end).collect())
    assert [(r[0], (r.first_day - begin).days, (r.last_day - begin).days) for r in found] == [(1, 0, 79), (1, 80, 139), (1, 140, 199), (2, 0, 199)]
    assert found[3].average_pickups == 4.0
    assert [r.first_day for r in periods.demand_change_points(made_up_trips(spark, rows), begin, date(2022, 3, 11)).collect()] == [begin] * 2
