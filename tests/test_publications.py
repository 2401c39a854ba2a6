"""Published message counts over files that keep arriving, with restarts between them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, normalized
from tripscope import catalog
from tripscope.plans.messages import RECEIVED
from tripscope.sources.readers import read_table, table_path
from tripscope.streaming import jobs


@pytest.fixture(scope="module")
def messages(spark):
    return read_table(spark, table_path(data_dir("sf0.001"), "trip_messages")).cache()


@pytest.mark.parametrize("files_per_batch", [1, 1_000])
def test_files_and_restarts_change_nothing(spark, scratch, monkeypatch, messages, files_per_batch):
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", files_per_batch)
    whole = normalized(map(tuple, catalog.stream_message_corrections(spark, data_dir("sf0.001")).collect()))
    assert sum(row[2] for row in whole) == messages.count()
    cuts = messages.select(F.percentile(F.unix_timestamp(RECEIVED), [0.0, 0.2, 0.21, 0.6, 1.0])).first()[0]
    work, published = os.path.join(scratch, "work"), []
    for begin, end in zip(cuts, [*cuts[1:-1], cuts[-1] + 1]):
        second = F.unix_timestamp(RECEIVED)
        part = messages.where((second >= begin) & (second < end))
        part.coalesce(1).write.mode("append").parquet(table_path(scratch, "trip_messages"))
        result = catalog.stream_message_corrections(spark, scratch, work_dir=work)
        rows = {tuple(r) for r in spark.read.parquet(f"{work}/output").select("window_start", "published_at", "added").collect()}
        # What is published stays as it is.
        assert not published or published[-1] <= rows
        published.append(rows)
    assert normalized(map(tuple, result.collect())) == whole
    assert len(published[0]) < len(published[-1]) < len(whole)


def test_messages_in_a_late_file_are_not_lost(spark, scratch, messages):
    days = F.dayofmonth(RECEIVED)
    for part in (messages.where(days > 15), messages.where(days <= 15)):
        part.coalesce(1).write.mode("append").parquet(table_path(scratch, "trip_messages"))
        result = catalog.stream_message_corrections(spark, scratch, work_dir=os.path.join(scratch, "work"))
    assert result.agg(F.sum("added")).first()[0] == messages.count()
    assert result.groupBy("window_start", "published_at").count().where("count > 1").count() == 0
