"""Column roles of the trip table and the common schema of both file layouts."""

from __future__ import annotations

from pyspark.sql import types as T

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PU_ZONE = "PULocationID"
DO_ZONE = "DOLocationID"
PASSENGERS = "passenger_count"
DISTANCE = "trip_distance"
PAYMENT = "payment_type"
FARE = "fare_amount"
TIP = "tip_amount"
TOTAL = "total_amount"

# The common trip schema every reader produces: column names, in file order, and the
# widened type each layout is cast to.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField(PICKUP, T.TimestampNTZType()),
        T.StructField(DROPOFF, T.TimestampNTZType()),
        T.StructField(PASSENGERS, T.DoubleType()),
        T.StructField(DISTANCE, T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField(PU_ZONE, T.LongType()),
        T.StructField(DO_ZONE, T.LongType()),
        T.StructField(PAYMENT, T.LongType()),
        T.StructField(FARE, T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField(TIP, T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField(TOTAL, T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# The newer file layout as delivered: narrower integers, integer counts, ``Airport_fee``.
NEWER_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField(PICKUP, T.TimestampNTZType()),
        T.StructField(DROPOFF, T.TimestampNTZType()),
        T.StructField(PASSENGERS, T.LongType()),
        T.StructField(DISTANCE, T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField(PU_ZONE, T.IntegerType()),
        T.StructField(DO_ZONE, T.IntegerType()),
        T.StructField(PAYMENT, T.LongType()),
        T.StructField(FARE, T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField(TIP, T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField(TOTAL, T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
    ]
)

# Columns the jobs name, and the kind of type each must have to be usable.
REQUIRED_COLUMNS = {
    PICKUP: "timestamp",
    DROPOFF: "timestamp",
    PU_ZONE: "integer",
    DO_ZONE: "integer",
    PASSENGERS: "numeric",
    DISTANCE: "numeric",
    PAYMENT: "integer",
    FARE: "numeric",
    TIP: "numeric",
}

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)


def type_is_usable(data_type: T.DataType, kind: str) -> bool:
    """True when a column of ``data_type`` can play a role of the given kind."""
    if kind == "timestamp":
        return isinstance(data_type, (T.TimestampType, T.TimestampNTZType))
    if kind == "integer":
        return isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    if kind == "numeric":
        return isinstance(data_type, T.NumericType)
    raise ValueError(f"unknown column kind {kind!r}")


def find_column(schema: T.StructType, name: str) -> T.StructField | None:
    """The field of ``schema`` whose name equals ``name`` ignoring case, or None."""
    lowered = name.lower()
    for field in schema.fields:
        if field.name.lower() == lowered:
            return field
    return None
