"""Demand model: cell laws, split laws, the closed-form ridge fit, metrics and the model sink."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripscope.operators.cleaning import paid_trips
from tripscope.plans import demand, jobs
from tripscope.sources.readers import read_trips


@pytest.fixture(scope="module")
def trips(spark):
    return read_trips(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def repeatable(trips):
    return demand.run(trips, repeatable=True)


def test_cells_sum_to_paid_trips(trips):
    cells = demand.demand_cells(trips)
    total, smallest, nulls = cells.agg(
        F.sum("pickup_count"), F.min("pickup_count"),
        F.count_if(F.greatest(*[F.col(c).isNull() for c in demand.FEATURES])),
    ).first()
    assert total == paid_trips(trips).count()
    assert smallest >= 1
    assert nulls == 0


def test_random_split_is_partition_independent_and_about_80_percent(trips):
    cells = demand.demand_cells(trips)
    a = demand.split_cells(cells, seed=7)
    b = demand.split_cells(cells.repartition(3), seed=7)
    joined = a.join(b, list(demand.FEATURES))
    assert joined.where(a.split != b.split).count() == 0
    share = a.agg(F.avg((F.col("split") == "train").cast("double"))).first()[0]
    assert abs(share - 0.8) < 0.05
    assert a.count() == cells.count()


def _closed_form(train_rows):
    x = np.array([[float(v) for v in r[:7]] for r in train_rows])
    y = np.array([float(r[7]) for r in train_rows])
    cxx = np.cov(x, rowvar=False, bias=True)
    cxy = np.array([np.mean((x[:, i] - x[:, i].mean()) * (y - y.mean())) for i in range(7)])
    lhs = cxx + (0.1 / y.std()) * np.diag(np.diag(cxx))
    beta = np.linalg.solve(lhs, cxy)
    return y.mean() - beta @ x.mean(axis=0), beta


def test_repeatable_fit_solves_the_ridge_equation(repeatable):
    train = [tuple(r) for r in repeatable.train.select(*demand.FEATURES, "pickup_count").collect()]
    intercept, beta = _closed_form(train)
    got = {r.term: r.coefficient for r in repeatable.coefficients().collect()}
    assert list(got) == ["intercept", *demand.FEATURES]
    assert got["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-6)
    for name, b in zip(demand.FEATURES, beta):
        assert got[name] == pytest.approx(b, rel=1e-5, abs=1e-8)


def test_repeatable_split_matches_md5_rule(repeatable):
    share = repeatable.cells.agg(F.avg((F.col("split") == "train").cast("double"))).first()[0]
    assert abs(share - 0.8) < 0.05
    row = repeatable.cells.first()
    text = "|".join(
        str(v) for v in (row.hour, row.dayofweek, row.month, int(round(row.trip_distance * 100)),
                         row.PULocationID, row.DOLocationID, int(row.passenger_count))
    )
    import hashlib

    expected = "train" if hashlib.md5(text.encode()).hexdigest() < "cccccccc" else "test"
    assert row.split == expected


def test_metrics_laws(repeatable):
    m = repeatable.metrics().first()
    assert m.rmse ** 2 == pytest.approx(m.mse, rel=1e-12)
    assert 0 <= m.mae <= m.rmse
    assert m.r2 <= 1


def test_predictions_cover_only_test_cells(repeatable):
    preds = repeatable.predictions()
    assert preds.count() == repeatable.test.count()
    assert preds.join(repeatable.train, list(demand.FEATURES), "left_semi").count() == 0


def test_empty_training_set_raises(spark, trips):
    with pytest.raises(demand.EmptyTrainingSetError):
        demand.run(trips.limit(0))


def test_constant_label_gives_null_r2(spark):
    # Made-up cells for the test: every cell has the same trip count.
    cells = spark.createDataFrame(
        [(h, 1, 1, 1.0 + h, 1, 2, 1.0, 3) for h in range(24)],
        "hour int, dayofweek int, month int, trip_distance double, PULocationID bigint, "
        "DOLocationID bigint, passenger_count double, pickup_count bigint",
    )
    model = demand.fit(cells)
    assert model.intercept == pytest.approx(3.0)
    assert all(abs(c) < 1e-9 for c in model.coefficients)
    assert demand.metrics(demand.predict(model, cells)).first().r2 is None


def test_demand_job_writes_metrics_and_a_reloadable_model(spark, trips, scratch):
    metrics, written = jobs.run_demand_job(trips, scratch, seed=3)
    assert written == {"5_metrics.csv": 1, "5_lr_model": None}
    assert metrics.count() == 1
    csv = spark.read.option("header", "true").csv(f"{scratch}/5_metrics.csv")
    assert csv.columns == ["rmse", "r2", "mae", "mse"]
    loaded = LinearRegressionModel.load(f"{scratch}/5_lr_model")
    cells = demand.demand_cells(trips)
    again = demand.predict(loaded, cells).withColumnRenamed("prediction", "p2")
    fitted = demand.run(trips, seed=3)
    first = demand.predict(fitted.model, cells)
    diff = first.join(again, list(demand.FEATURES)).agg(F.max(F.abs(F.col("prediction") - F.col("p2"))))
    assert diff.first()[0] < 1e-9


def test_cells_from_the_shared_report_scan_equal_demand_cells(spark):
    from tests.conftest import normalized
    from tripscope.plans.onepass import ReportRun
    from tripscope.plans.reports import REPORTS

    trips = read_trips(spark, data_dir("odd"))
    shared = ReportRun(trips, REPORTS, with_cells=True).cells
    assert normalized(map(tuple, shared.collect())) == normalized(
        map(tuple, demand.demand_cells(trips).collect()))


def test_other_features(spark, trips):
    features = ("weekofyear", "PULocationID", "trip_distance")
    fitted = demand.run(trips, seed=5, features=features)
    terms = [r.term for r in fitted.coefficients().collect()]
    assert terms == ["intercept", *features]
    assert fitted.predictions().columns == [*features, "pickup_count", "prediction"]
    total = demand.demand_cells(trips, features).agg(F.sum("pickup_count")).first()[0]
    assert total == paid_trips(trips).count()
    with pytest.raises(ValueError):
        demand.split_cells(demand.demand_cells(trips, features), repeatable=True, features=features)


def test_score_with_saved_model_scores_every_cell(spark):
    from tripscope import catalog

    folder = data_dir("sf0.001")
    scored = catalog.score_with_saved_model(spark, folder)
    cells = demand.demand_cells(read_trips(spark, folder))
    assert scored.count() == cells.count()
    assert scored.join(cells, [*demand.FEATURES, "pickup_count"], "left_anti").count() == 0
    assert scored.where(F.col("prediction").isNull()).count() == 0
