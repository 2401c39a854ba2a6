"""Many reports from one reading of the trips.

Run separately, the seventeen reports would scan the trip table seventeen times. Here one
aggregate reads it once and produces a few small *base sets*; every report is then a
cheap roll-up of one base set:

* ``calendar``   - (pickup date, pickup hour): hour, weekday, month and ISO week all derive
  from it, and it holds at most 24 rows per calendar day;
* ``route``      - (pickup zone, drop-off zone): routes, pickup zones and drop-off zones;
* ``payment``    - payment type; ``passengers`` - party size;
* ``all``        - the whole table, for the correlation.

Each base row carries the row count and, per measure, the sum and the count of non-NULL
values, so a mean rolls up exactly as ``sum(sums) / sum(counts)``. The map-side partial
aggregate shrinks every task's output to the number of distinct base keys, so a hot zone
never skews the shuffle, and the base table's size is bounded by calendar days and zone
pairs, not by the number of trips. The base table is stored once; the reports and the
CSV writes read only it.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.measures import CALENDAR_KEYS, day_of_week, month_of_year
from tripscope.operators.aggregates import correlation_expr, mean_of_sums
from tripscope.operators.cleaning import incomplete_expr, paid_expr
from tripscope.plans.demand import FEATURES, LABEL
from tripscope.plans.reports import (
    BY_COUNT,
    SINGLE_ROW,
    ReportSpec,
    measure_expr,
)
from tripscope.schema import DISTANCE, DO_ZONE, DROPOFF, FARE, PASSENGERS, PAYMENT, PICKUP, PU_ZONE, TIP
from tripscope.sources.sinks import (
    materialize,
    materialize_at,
    remove_stored,
    shared_work_dir,
    write_single_csv,
)

MEASURE_KINDS = ("duration_minutes", "distance", "tip_percentage", "fare", "speed")
LONG_COLUMNS = ["report", "key1", "key2", "measure", "value"]
# Spark type of each report key, to restore keys from the long form's DOUBLE columns.
KEY_TYPES = {
    "hour": "int",
    "dayofweek": "int",
    "month": "int",
    "weekofyear": "int",
    PU_ZONE: "bigint",
    DO_ZONE: "bigint",
    PAYMENT: "bigint",
    PASSENGERS: "double",
}

CELLS = "cells"
_DATE = "pickup_date"
_HOUR = "hour"
# Keys of the demand-cell set, in feature order. The set reuses the report keys it shares
# (hour, both zones, party size) and adds three of its own, keeping its rows narrow.
_CELL_ONLY = {"dayofweek": "cell_dayofweek", "month": "cell_month", DISTANCE: "cell_trip_distance"}
_CELL_KEYS = tuple(_CELL_ONLY.get(f, f) for f in FEATURES)
_BASE_KEYS = {
    "calendar": (_DATE, _HOUR),
    "route": (PU_ZONE, DO_ZONE),
    "payment": (PAYMENT,),
    "passengers": (PASSENGERS,),
    "all": (),
    CELLS: _CELL_KEYS,
}
_REPORT_KEYS = [_DATE, _HOUR, PU_ZONE, DO_ZONE, PAYMENT, PASSENGERS]
BASE_SET = "base_set"
# The trip columns that the base sets are made of.
_USED = (PICKUP, DROPOFF, PU_ZONE, DO_ZONE, PAYMENT, PASSENGERS, DISTANCE, FARE, TIP)


def base_set_of(spec: ReportSpec) -> str:
    """The base set a report rolls up from."""
    if spec.order == SINGLE_ROW:
        return "all"
    key = spec.keys[0]
    if key in CALENDAR_KEYS:
        return "calendar"
    if key in (PU_ZONE, DO_ZONE):
        return "route"
    if key == PAYMENT:
        return "payment"
    if key == PASSENGERS:
        return "passengers"
    raise ValueError(f"no base set for key {key!r}")


def base_aggregates(
    trips: DataFrame, specs: Sequence[ReportSpec], with_cells: bool = False
) -> DataFrame:
    """The aggregate behind ``specs``: one scan, one shuffle.

    Every trip is emitted once into each base set the reports need, carrying only the
    keys and measures of that set (NULL elsewhere), and one ``groupBy`` on (set, keys)
    sums them. Unlike ``GROUPING SETS``, where every set carries every aggregate, a set
    here pays only for its own measures, and only the whole-table set computes the
    correlation moments. ``with_cells`` adds the demand cells as one more set, emitted
    only for rows the demand cleaning keeps, so the demand model needs no second scan;
    without ``specs`` the cells are the only set and have only their own columns.
    """
    bases = sorted({base_set_of(s) for s in specs}, key=list(_BASE_KEYS).index)
    kinds_of = {
        b: {kind for s in specs if base_set_of(s) == b for _, kind in s.measures if kind in MEASURE_KINDS}
        for b in bases
    }
    kinds = [k for k in MEASURE_KINDS if any(k in v for v in kinds_of.values())]
    with_corr = "all" in bases
    keys = _REPORT_KEYS + (list(_CELL_ONLY.values()) if with_cells else []) if specs else list(_CELL_KEYS)
    columns = [
        F.to_date(F.col(PICKUP)).alias(_DATE),
        CALENDAR_KEYS["hour"]().alias(_HOUR),
        F.col(PU_ZONE),
        F.col(DO_ZONE),
        F.col(PAYMENT),
        F.col(PASSENGERS),
        *[measure_expr(k).alias(f"m_{k}") for k in kinds],
    ]
    if with_corr:
        columns += [
            F.coalesce(F.col(DISTANCE).cast("double"), F.lit(0.0)).alias("cx"),
            F.coalesce(F.col(FARE).cast("double"), F.lit(0.0)).alias("cy"),
        ]
    if with_cells:
        columns += [
            day_of_week().alias(_CELL_ONLY["dayofweek"]),
            month_of_year().alias(_CELL_ONLY["month"]),
            F.col(DISTANCE).alias(_CELL_ONLY[DISTANCE]),
            (~incomplete_expr(trips) & paid_expr()).alias("_kept"),
        ]
        bases.append(CELLS)
        kinds_of[CELLS] = set()
    projected = trips.select(*columns)
    types = {f.name: f.dataType.simpleString() for f in projected.schema.fields}
    values = [f"m_{k}" for k in kinds] + (["cx", "cy"] if with_corr else [])

    def entry(base: str) -> str:
        used = set(_BASE_KEYS[base]) | {f"m_{k}" for k in kinds_of[base]}
        if base == "all" and with_corr:
            used |= {"cx", "cy"}
        fields = [f"'{BASE_SET}', '{base}'"] + [
            f"'{c}', {f'`{c}`' if c in used else f'CAST(NULL AS {types[c]})'}" for c in keys + values
        ]
        if with_cells:
            fields.append(f"'_keep', {'_kept' if base == CELLS else 'true'}")
        return f"named_struct({', '.join(fields)})"

    rows = projected.selectExpr(f"inline(array({', '.join(entry(b) for b in bases)}))")
    if with_cells:
        rows = rows.where(F.col("_keep")).drop("_keep")
    aggs: list[Column] = [F.count(F.lit(1)).alias("n")]
    for k in kinds:
        aggs += [F.sum(f"m_{k}").alias(f"s_{k}"), F.count(f"m_{k}").alias(f"c_{k}")]
    if with_corr:
        aggs.append(correlation_expr(F.col("cx"), F.col("cy")).alias("corr"))
    return rows.groupBy(BASE_SET, *keys).agg(*aggs)


def used_columns(trips: DataFrame) -> DataFrame:
    """The columns of ``trips`` that ``base_aggregates`` needs, which gives the same result from them.

    ``complete`` is NULL for a row that lacks a value in any other column, so such a row still
    counts as incomplete.
    """
    return trips.select(*_USED, F.when(~incomplete_expr(trips), True).alias("complete"))


def cells_from_base(base: DataFrame) -> DataFrame:
    """The demand cells stored in a base aggregate built ``with_cells``."""
    part = base.where(F.col(BASE_SET) == CELLS)
    return part.select(
        *[F.col(c).alias(f) for c, f in zip(_CELL_KEYS, FEATURES)], F.col("n").alias(LABEL)
    )


def _rolled_key_sql(name: str) -> str:
    """SQL of a report key computed from base-set columns."""
    if name == _HOUR:
        return _HOUR
    if name in CALENDAR_KEYS:
        return f"{name}({_DATE})"
    return f"`{name}`"


def _entries_sql(spec: ReportSpec) -> list[str]:
    """Per base row, one struct per measure of ``spec``, NULL when the row is not in its set."""
    key1 = f"CAST({_rolled_key_sql(spec.keys[0])} AS DOUBLE)" if spec.keys else "CAST(NULL AS DOUBLE)"
    key2 = f"CAST({_rolled_key_sql(spec.keys[1])} AS DOUBLE)" if len(spec.keys) > 1 else "CAST(NULL AS DOUBLE)"
    out = []
    for name, kind in spec.measures:
        if spec.order == SINGLE_ROW:
            s, c, what, corr = "CAST(NULL AS DOUBLE)", "0L", "corr", "corr"
        elif spec.order == BY_COUNT:
            s, c, what, corr = "CAST(NULL AS DOUBLE)", "0L", "count", "CAST(NULL AS DOUBLE)"
        else:
            s, c, what, corr = f"s_{kind}", f"c_{kind}", "mean", "CAST(NULL AS DOUBLE)"
        out.append(
            f"CASE WHEN {BASE_SET} = '{base_set_of(spec)}' THEN named_struct("
            f"'report', '{spec.output}', 'key1', {key1}, 'key2', {key2}, 'measure', '{name}', "
            f"'kind', '{what}', 'top', {spec.limit or 0}, 's', {s}, 'c', {c}, 'n', n, 'corr', {corr}) END"
        )
    return out


def long_from_base(base: DataFrame, specs: Sequence[ReportSpec]) -> DataFrame:
    """All reports of ``specs`` in long form, as one plan over the base aggregate.

    Each base row is emitted once into every report that rolls up from its set, the
    emitted rows are summed per (report, key1, key2, measure), and the top-k reports keep
    their first rows by count, ties broken by key ascending. The generator is one SQL
    expression, so the plan is built with a single call into the JVM.
    """
    entries = ", ".join(e for spec in specs for e in _entries_sql(spec))
    rows = base.selectExpr(f"inline(filter(array({entries}), e -> e IS NOT NULL))")
    if any(s.order == SINGLE_ROW for s in specs):
        # The whole-table set has no row on an empty input; its correlation is then NULL.
        corr_spec = next(s for s in specs if s.order == SINGLE_ROW)
        empty = base.sparkSession.range(1).selectExpr(
            f"'{corr_spec.output}' AS report", "CAST(NULL AS DOUBLE) AS key1",
            "CAST(NULL AS DOUBLE) AS key2", f"'{corr_spec.measures[0][0]}' AS measure",
            "'corr' AS kind", "0 AS top", "CAST(NULL AS DOUBLE) AS s", "0L AS c", "0L AS n",
            "CAST(NULL AS DOUBLE) AS corr",
        )
        rows = rows.unionByName(empty)
    summed = rows.groupBy("report", "key1", "key2", "measure", "kind", "top").agg(
        F.sum("s").alias("s"), F.sum("c").alias("c"), F.sum("n").alias("n"), F.max("corr").alias("corr")
    )
    valued = summed.select(
        "report",
        "key1",
        "key2",
        "measure",
        "kind",
        "top",
        F.when(F.col("kind") == "count", F.col("n").cast("double"))
        .when(F.col("kind") == "corr", F.col("corr"))
        .otherwise(mean_of_sums(F.col("s"), F.col("c")))
        .alias("value"),
    )
    rank = F.row_number().over(
        Window.partitionBy("report").orderBy(F.col("value").desc(), F.col("key1").asc_nulls_first())
    )
    ranked = valued.withColumn("_rank", F.when(F.col("kind") == "count", rank))
    return ranked.where((F.col("top") == 0) | (F.col("_rank") <= F.col("top"))).select(*LONG_COLUMNS)


def wide_from_long(long_form: DataFrame, spec: ReportSpec) -> DataFrame:
    """One report with its own columns and types from the long form."""
    part = long_form.where(F.col("report") == spec.output)
    keys = [
        F.col(f"key{i + 1}").cast(KEY_TYPES.get(k, "double")).alias(k) for i, k in enumerate(spec.keys)
    ]
    measures = [
        F.max(F.when(F.col("measure") == name, F.col("value"))).alias(name) for name, _ in spec.measures
    ]
    if spec.order == BY_COUNT:
        measures = [F.max(F.col("value")).cast("bigint").alias(spec.measures[0][0])]
    if not keys:
        return part.agg(*measures)
    return part.groupBy(*keys).agg(*measures)


class ReportRun:
    """The reports of one run over one trip input.

    The trips are read once into the base aggregate; the long form of every report is
    computed from it in one small plan and stored. Report files and row counts are read
    from that stored table, so the trips are never read again. ``with_cells`` also makes the
    demand cells; the one reading then stores the few columns that both are made of.
    """

    def __init__(self, trips: DataFrame, specs: Sequence[ReportSpec], with_cells: bool = False):
        self.specs = tuple(specs)
        spark = trips.sparkSession
        self.base_path = shared_work_dir(spark, "report-base")
        self.cells = None
        if with_cells:
            # Nearly every trip is a cell of its own. Aggregated apart from the reports, cells
            # take no room for report sums, so their tasks hold less than half as much.
            trips_path = f"{self.base_path}/trips"
            trips = materialize_at(used_columns(trips), trips_path)
            self.cells = cells_from_base(
                materialize_at(base_aggregates(trips, (), with_cells=True), f"{self.base_path}/cells")
            )
        base = materialize_at(base_aggregates(trips, self.specs), f"{self.base_path}/reports")
        # The long form is bounded by calendar days and zone pairs: each report's file is
        # then written from one partition, with no shuffle.
        self.long = materialize(long_from_base(base, self.specs), "report-long").coalesce(1)
        remove_stored(spark, trips_path if with_cells else self.base_path)

    def release(self) -> None:
        """Delete the stored tables once the demand cells in them are no longer needed."""
        remove_stored(self.long.sparkSession, self.base_path)

    def report(self, spec: ReportSpec) -> DataFrame:
        return wide_from_long(self.long, spec).select(*spec.columns)

    def long_form(self) -> DataFrame:
        return self.long

    def row_counts(self) -> dict[str, int]:
        """Rows per report folder, from the stored long form."""
        per_report = self.long.groupBy("report").agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("measure").alias("m")
        )
        counts = {r["report"]: r["n"] // max(r["m"], 1) for r in per_report.collect()}
        return {s.output: counts.get(s.output, 0) for s in self.specs}

    def write(self, output_dir: str, specs: Sequence[ReportSpec] | None = None) -> dict[str, int]:
        """Write reports as ordered single-part CSVs; returns rows written per folder.

        Each report is a small job over the stored long form, so the jobs are submitted
        concurrently and share the cluster's cores.
        """
        specs = tuple(specs or self.specs)
        root = output_dir.rstrip("/")

        def write_one(spec: ReportSpec) -> None:
            write_single_csv(
                self.report(spec), f"{root}/{spec.output}", spec.order_columns(), small=True
            )

        with ThreadPoolExecutor(max_workers=min(8, len(specs))) as pool:
            list(pool.map(write_one, specs))
        counts = self.row_counts()
        return {s.output: counts[s.output] for s in specs}


def reports_long(trips: DataFrame, specs: Sequence[ReportSpec]) -> DataFrame:
    """The given reports in long form from one reading of ``trips``."""
    return ReportRun(trips, specs).long_form()
