"""Pickup-demand regression: cells, features, split, ridge fit, scores and held-out error.

The model counts cleaned trips per *cell*, a distinct combination of seven raw features,
and regresses that count on the features with MLlib's ``LinearRegression``
(``regParam=0.1``; intercept, standardization and squared error as defaulted). The cell
table is as large as the distinct feature combinations, so it is stored once in the shared
checkpoint folder and every later step (split, fit, scoring, metrics) reads that table
instead of rescanning the trips.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.measures import CALENDAR_KEYS
from tripscope.operators.cleaning import PAID_TRIPS_SQL, paid_trips
from tripscope.schema import DISTANCE, DO_ZONE, PASSENGERS, PU_ZONE
from tripscope.sources.sinks import materialize_at, remove_stored, shared_work_dir

FEATURES = ("hour", "dayofweek", "month", DISTANCE, PU_ZONE, DO_ZONE, PASSENGERS)
LABEL = "pickup_count"
REG_PARAM = 0.1
TRAIN_SHARE = 0.8
TRAIN = "train"
TEST = "test"

# Hex MD5 prefix below which a cell trains in the repeatable split (0xcccccccc / 2**32
# is 0.8, the training share).
REPEATABLE_TRAIN_BELOW = "cccccccc"


class EmptyTrainingSetError(ValueError):
    """The training split holds no cell, so no model can be fitted."""


def feature_expr(name: str) -> Column:
    """A feature by name: a calendar key of the pickup, or a trip column as recorded."""
    if name in CALENDAR_KEYS:
        return CALENDAR_KEYS[name]().alias(name)
    return F.col(name)


def demand_cells(trips: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Trips per distinct cell of the features, after the demand job's cleaning.

    Cleaning drops a row with a NULL or NaN in any column, used or not, and keeps positive
    fares with at least one passenger. Distance and duration are not checked. The default
    features are the seven of the demand job, in order; ``hour``, ``dayofweek``,
    ``month`` and ``weekofyear`` are taken from the pickup, other names are trip columns.
    """
    return (
        paid_trips(trips)
        .groupBy(*[feature_expr(f) for f in features])
        .agg(F.count(F.lit(1)).alias(LABEL))
    )


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """The raw features as one ARRAY<DOUBLE>, unscaled and unencoded, in order."""
    return F.array(*[F.col(f).cast("double") for f in features])


def with_feature_array(
    cells: DataFrame, name: str = "features", features: Sequence[str] = FEATURES
) -> DataFrame:
    return cells.withColumn(name, feature_array(features))


def assemble(cells: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Cells plus the MLlib feature vector in ``features``."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(cells)


def random_split_expr(
    seed: int, train_share: float = TRAIN_SHARE, features: Sequence[str] = FEATURES
) -> Column:
    """'train' or 'test' for a cell from a seeded hash of its features.

    Unlike ``randomSplit``, the outcome depends only on the cell and the seed, not on the
    partitioning or row order, so recomputing a lost partition cannot move a cell.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(f) for f in features], F.lit(seed)), F.lit(1_000_000))
    return F.when(bucket < int(train_share * 1_000_000), F.lit(TRAIN)).otherwise(F.lit(TEST))


def repeatable_split_expr() -> Column:
    """'train' when the hex MD5 of the cell's text key is below ``cccccccc``."""
    text = F.concat_ws(
        "|",
        F.col("hour").cast("string"),
        F.col("dayofweek").cast("string"),
        F.col("month").cast("string"),
        F.round(F.col(DISTANCE) * 100).cast("bigint").cast("string"),
        F.col(PU_ZONE).cast("string"),
        F.col(DO_ZONE).cast("string"),
        F.col(PASSENGERS).cast("bigint").cast("string"),
    )
    return F.when(F.md5(text) < F.lit(REPEATABLE_TRAIN_BELOW), F.lit(TRAIN)).otherwise(F.lit(TEST))


def split_cells(
    cells: DataFrame,
    seed: int | None = None,
    repeatable: bool = False,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Cells with a ``split`` column, 'train' for about 80% and 'test' for the rest.

    ``repeatable`` uses the MD5 rule, defined for the default features; otherwise a
    seeded hash, with a fresh random seed when none is given.
    """
    if repeatable:
        if tuple(features) != FEATURES:
            raise ValueError("the repeatable split is defined for the default demand features")
        return cells.withColumn("split", repeatable_split_expr())
    if seed is None:
        seed = random.randrange(1 << 31)
    return cells.withColumn("split", random_split_expr(seed, features=features))


def filling_seed(cells: DataFrame, seed: int | None = None, features: Sequence[str] = FEATURES) -> int:
    """The first seed, counting up from ``seed``, whose split leaves neither part empty.

    ``cells`` should be stored, as they are counted once per seed tried. With a single cell,
    or none, one part must stay empty and the first seed serves.
    """
    seed = random.randrange(1 << 31) if seed is None else seed
    if cells.limit(2).count() < 2:
        return seed
    while split_cells(cells, seed, features=features).select("split").distinct().count() < 2:
        seed += 1
    return seed


def fit(
    train: DataFrame, reg_param: float = REG_PARAM, features: Sequence[str] = FEATURES
) -> LinearRegressionModel:
    """Ridge regression of ``pickup_count`` on the features over training cells."""
    if train.limit(1).count() == 0:
        raise EmptyTrainingSetError("the demand training set is empty: no cell to fit on")
    regression = LinearRegression(
        featuresCol="features", labelCol=LABEL, predictionCol="prediction", regParam=reg_param
    )
    return regression.fit(assemble(train, features))


def coefficients(
    model: LinearRegressionModel, spark: SparkSession, features: Sequence[str] = FEATURES
) -> DataFrame:
    """The fitted terms as rows of (term, coefficient), intercept first.

    Eight numbers from the fitted model; no trip data passes through the Spark driver.
    """
    rows = [("intercept", float(model.intercept))]
    rows += [(name, float(v)) for name, v in zip(features, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def predict(
    model: LinearRegressionModel, cells: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Cells with the model's unclamped, unrounded ``prediction``."""
    scored = model.transform(assemble(cells, features))
    return scored.select(*features, LABEL, "prediction")


def metrics(predictions: DataFrame) -> DataFrame:
    """Held-out rmse, r2, mae and mse in one aggregate; r2 is NULL at zero label variance."""
    err = F.col(LABEL) - F.col("prediction")
    mse = F.avg(err * err)
    return predictions.agg(
        F.sqrt(mse).alias("rmse"),
        (F.lit(1.0) - F.try_divide(mse, F.var_pop(F.col(LABEL).cast("double")))).alias("r2"),
        F.avg(F.abs(err)).alias("mae"),
        mse.alias("mse"),
    )


@dataclass
class DemandRun:
    """One fit of the demand model over one trip input."""

    cells: DataFrame
    model: LinearRegressionModel
    features: tuple[str, ...] = FEATURES
    stored: str | None = None  # folder of cells this run stored, if any

    @property
    def train(self) -> DataFrame:
        return self.cells.where(F.col("split") == TRAIN).drop("split")

    @property
    def test(self) -> DataFrame:
        return self.cells.where(F.col("split") == TEST).drop("split")

    def predictions(self) -> DataFrame:
        return predict(self.model, self.test, self.features)

    def metrics(self) -> DataFrame:
        return metrics(self.predictions())

    def coefficients(self) -> DataFrame:
        return coefficients(self.model, self.cells.sparkSession, self.features)


def run(
    trips: DataFrame,
    seed: int | None = None,
    repeatable: bool = False,
    features: Sequence[str] = FEATURES,
) -> DemandRun:
    """Clean, count cells (stored once), split, and fit on the training cells."""
    spark = trips.sparkSession
    path = shared_work_dir(spark, "demand-cells")
    cells = materialize_at(demand_cells(trips, features), path)
    try:
        fitted = run_on_cells(cells, seed, repeatable, features)
    except Exception:
        remove_stored(spark, path)
        raise
    fitted.stored = path
    return fitted


def fitted_once(trips: DataFrame, result: Callable[[DemandRun], DataFrame], **options) -> DataFrame:
    """A small result of one fit, such as its metrics, without leaving the cells stored."""
    spark = trips.sparkSession
    fitted = run(trips, **options)
    try:
        rows = result(fitted)
        return spark.createDataFrame(rows.collect(), rows.schema)
    finally:
        remove_stored(spark, fitted.stored)


def run_on_cells(
    cells: DataFrame,
    seed: int | None = None,
    repeatable: bool = False,
    features: Sequence[str] = FEATURES,
) -> DemandRun:
    """Split stored cells and fit on the training part.

    The split is a pure function of each cell and the seed, so the training and test
    parts read from the stored cells always agree, however often they are recomputed.
    """
    seed = None if repeatable else filling_seed(cells, seed, features)
    split = split_cells(cells, seed=seed, repeatable=repeatable, features=features)
    model = fit(split.where(F.col("split") == TRAIN).drop("split"), features=features)
    return DemandRun(split, model, tuple(features))


# DuckDB statements of the deterministic demand steps, over a view ``trips``.
DEMAND_CELLS_SQL = f"""
WITH paid AS ({PAID_TRIPS_SQL})
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
  CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS dayofweek,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
  trip_distance, PULocationID, DOLocationID, passenger_count, count(*) AS pickup_count
FROM paid GROUP BY 1, 2, 3, 4, 5, 6, 7"""
DEMAND_FEATURES_SQL = f"""
SELECT *, [CAST(hour AS DOUBLE), CAST(dayofweek AS DOUBLE), CAST(month AS DOUBLE), trip_distance,
  CAST(PULocationID AS DOUBLE), CAST(DOLocationID AS DOUBLE), passenger_count] AS features
FROM ({DEMAND_CELLS_SQL})"""


def _repeatable_fit_ctes() -> str:
    """DuckDB CTEs solving the repeatable ridge fit: ``beta`` (list) and ``aug`` (means).

    The training cells' population moments form the augmented system
    (Cxx + (0.1 / sd(y)) diag(Cxx)) b = Cxy, solved by Gauss-Jordan elimination in a
    recursive CTE (no pivoting: the matrix is positive definite when no feature is constant).
    """
    n = len(FEATURES)
    xs = [f"x{i}" for i in range(1, n + 1)]
    rows = []
    for i, xi in enumerate(xs):
        cells = [
            f"covar_pop({xi}, {xj})" + (f" + {REG_PARAM} / stddev_pop(y) * var_pop({xi})" if i == j else "")
            for j, xj in enumerate(xs)
        ]
        rows.append("[" + ", ".join(cells + [f"covar_pop({xi}, y)"]) + "]")
    casts = ", ".join(f"CAST({f} AS DOUBLE) AS {x}" for f, x in zip(FEATURES, xs))
    return f"""RECURSIVE cells AS ({DEMAND_CELLS_SQL}),
tagged AS (
  SELECT *, md5(concat_ws('|', hour, dayofweek, month, CAST(round(trip_distance * 100) AS BIGINT),
    PULocationID, DOLocationID, CAST(passenger_count AS BIGINT))) < '{REPEATABLE_TRAIN_BELOW}' AS train,
    {casts}, CAST(pickup_count AS DOUBLE) AS y
  FROM cells
),
aug AS (
  SELECT [{", ".join(rows)}] AS a, [{", ".join(f"avg({x})" for x in xs)}] AS mx, avg(y) AS my
  FROM tagged WHERE train
),
ge(k, a) AS (
  SELECT 0, a FROM aug
  UNION ALL
  SELECT k + 1, list_transform(range(1, {n + 1}), lambda i: CASE WHEN i = k + 1
      THEN list_transform(a[i], lambda v: v / a[i][i])
      ELSE list_transform(range(1, {n + 2}), lambda j: a[i][j] - a[i][k + 1] / a[k + 1][k + 1] * a[k + 1][j]) END)
  FROM ge WHERE k < {n}
),
fit AS (
  SELECT list_transform(ge.a, lambda r: r[{n + 1}]) AS b, aug.mx, aug.my
  FROM ge, aug WHERE ge.k = {n}
),
model AS (
  SELECT b, my - list_sum(list_transform(range(1, {n + 1}), lambda i: b[i] * mx[i])) AS intercept FROM fit
)"""


DEMAND_FIT_REPEATABLE_SQL = f"""WITH {_repeatable_fit_ctes()}
SELECT 'intercept' AS term, intercept AS coefficient FROM model
UNION ALL
SELECT t.term, model.b[t.i] AS coefficient
FROM model, (VALUES {", ".join(f"({i}, '{f}')" for i, f in enumerate(FEATURES, 1))}) AS t(i, term)"""

DEMAND_METRICS_REPEATABLE_SQL = f"""WITH {_repeatable_fit_ctes()},
errors AS (
  SELECT y, y - (model.intercept + {" + ".join(f"model.b[{i}] * x{i}" for i in range(1, len(FEATURES) + 1))}) AS e
  FROM tagged, model WHERE NOT tagged.train
)
SELECT sqrt(avg(e * e)) AS rmse, 1 - avg(e * e) / nullif(var_pop(y), 0) AS r2,
  avg(abs(e)) AS mae, avg(e * e) AS mse
FROM errors"""
