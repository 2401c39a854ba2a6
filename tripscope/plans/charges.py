"""Charge audit: does each trip's total equal the sum of its parts?"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.schema import FARE, TOTAL
from tripscope.sources.readers import READ_TRIP_FILES_SQL

PARTS = (
    FARE, "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "airport_fee",
)
DIFFERENCE = "difference_cents"


def cents(amount: str) -> Column:
    """An amount in whole cents, to the nearest one."""
    return F.round(F.col(amount) * 100).try_cast("bigint")


def charge_difference() -> Column:
    """Total less the sum of its parts in cents; NULL when an amount is missing."""
    return cents(TOTAL) - reduce(add, map(cents, PARTS))


def audit_charges(trips: DataFrame, output_dir: str) -> DataFrame:
    """Write the trips whose total is wrong, with their difference, and count differences.

    Returns trips per provider and difference, 0 and NULL (not checkable) included.
    """
    checked = trips.withColumn(DIFFERENCE, charge_difference())
    checked.where(F.col(DIFFERENCE) != 0).write.mode("overwrite").parquet(output_dir)
    return checked.groupBy("VendorID", DIFFERENCE).agg(F.count(F.lit(1)).alias("trips"))


# DuckDB statement of the counts.
CHARGE_AUDIT_SQL = f"""WITH all_trips AS ({READ_TRIP_FILES_SQL})
SELECT VendorID, CAST(round(total_amount * 100) - ({" + ".join(f"round({part} * 100)" for part in PARTS)}) AS BIGINT)
  AS difference_cents, count(*) AS trips
FROM all_trips GROUP BY 1, 2"""
