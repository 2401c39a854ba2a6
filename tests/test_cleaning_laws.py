"""Laws of the cleaning steps on random small tables with NULLs, NaNs and repeats."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import normalized
from tripscope.operators.cleaning import (
    complete_rows,
    dedup_rows,
    paid_trips,
    quarantine,
    repeated_row_groups,
)

SCHEMA = "zone bigint, passenger_count double, fare_amount double, flag string"

# Made-up rows for the test: few values, so repeats, NULLs and NaNs are common.
row = st.tuples(
    st.one_of(st.none(), st.integers(1, 3)),
    st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.0, float("nan")])),
    st.one_of(st.none(), st.sampled_from([-3.0, 0.0, 5.0, float("nan")])),
    st.one_of(st.none(), st.sampled_from(["Y", "N"])),
)


def rows_of(df):
    return normalized(tuple(r) for r in df.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=30))
def test_cleaning_laws(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    complete = complete_rows(df)
    paid = paid_trips(df)
    assert rows_of(complete_rows(complete)) == rows_of(complete)
    assert rows_of(paid_trips(paid)) == rows_of(paid)
    tagged = quarantine(df)
    assert tagged.count() == df.count()
    kept = tagged.where("reason IS NULL").drop("reason")
    assert rows_of(kept) == rows_of(paid)
    assert tagged.where("reason = 'incomplete'").count() == df.count() - complete.count()
    unique = dedup_rows(df)
    assert rows_of(dedup_rows(unique)) == rows_of(unique)
    copies = repeated_row_groups(df).agg({"copies": "sum"}).first()[0] or 0
    groups = repeated_row_groups(df).count()
    assert copies - groups == df.count() - unique.count()
