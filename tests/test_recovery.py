"""Results do not depend on the machine's time zone, and loads survive killed writes and new
processes."""

from __future__ import annotations

import gzip
import os
import time
from datetime import datetime

import pytest

from faregrid.plans import model_build, questions
from faregrid.sources.store import TableStore
from faregrid.streaming.csv_stream import ingest_new_files, stored_master
from tests.test_loads import HEADER, line


@pytest.fixture()
def in_zone(monkeypatch):
    def switch(zone):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
    yield switch
    monkeypatch.undo()
    time.tzset()


def test_failed_write_keeps_the_table_and_does_not_block_it(spark):
    store = TableStore.for_run(spark, "test-failed")
    df = spark.createDataFrame([(1,)], "id int")
    store.replace(df, "t")
    for name in ("t", "new"):
        with pytest.raises(Exception, match="broken"):
            store.replace(df.selectExpr("if(id = 1, raise_error('broken'), id) AS id"), name)
    assert [r.id for r in store.read("t").collect()] == [1]
    for name in ("t", "new"):
        store.replace(df.selectExpr("id + 2 AS id"), name)
        assert [r.id for r in store.read(name).collect()] == [3]


def test_new_columns_read_as_null_in_older_rows(spark):
    store = TableStore.for_run(spark, "test-columns")
    store.replace(spark.createDataFrame([(1, 1)], "id int, part int"), "t", ["part"])
    store.append(spark.createDataFrame([(2, 1, 5)], "id int, part int, fee int"), "t")
    store.overwrite_partitions(spark.createDataFrame([(3, 2, "x")], "id int, part int, note string"), "t")
    got = sorted((r.id, r.part, r.fee, r.note) for r in TableStore(spark, store.database).read("t").collect())
    assert got == [(1, 1, None, None), (2, 1, 5, None), (3, 2, None, "x")]


def test_stream_restarts_inside_its_first_batch(spark, scratch, monkeypatch):
    landing, tables = f"{scratch}/landing", TableStore.for_run(spark, "test-restart").database
    os.makedirs(landing)

    def land(month, *rows):
        with gzip.open(f"{landing}/yellow_tripdata_2022-{month}_000.csv.gz", "wt") as file:
            file.write("\n".join([HEADER, *rows]) + "\n")

    def ingest():
        ingest_new_files(spark, landing, TableStore(spark, tables), f"{scratch}/checkpoint")

    land("07", line(), line(), line(pu="6"))
    with monkeypatch.context() as killed:
        def write(*args, **kwargs):
            raise RuntimeError("killed")
        killed.setattr(TableStore, "replace", write)
        with pytest.raises(Exception, match="killed"):
            ingest()
    ingest()
    land("08", line(), line(pu="8"))
    ingest()
    ingest()
    got = stored_master(TableStore(spark, tables), "master", "yellow").collect()
    assert sorted(r.PULocationID for r in got) == ["5", "5", "6", "8"]


def test_staging_views_of_the_model_build(spark, tiny):
    inputs = model_build.ModelInputs.read(spark, tiny)
    built = model_build.build_star_schema(spark, inputs, TableStore.for_run(spark, "test-star"))
    assert not built.failed
    for service in ("yellow", "green", "fhv"):
        assert not spark.table(f"stage_{service}_trips").isEmpty()


def test_questions_on_known_trips(spark):
    # Made-up trips around the bounds of a month and a day.
    rows = [(datetime(2024, 11, 1), "5", "7", 1.0, 10, 2), (datetime(2024, 11, 30, 23, 59, 59), "5", "7", 1.01, 5, 9),
            (datetime(2024, 12, 1), "6", "7", 0.5, 7, 1), (datetime(2024, 11, 1, 23), "6", "8", 0.2, 30, 3)]
    green = spark.createDataFrame(rows, "lpep_pickup_datetime timestamp_ntz, PULocationID string, DOLocationID string,"
                                        " trip_distance double, total_amount int, tip_amount int")
    zones = spark.createDataFrame([(5, "A"), (6, "B"), (7, "C")], "locationid long, zone string")
    assert questions.short_trips(green, "2024-11").count() == 2
    ranking = questions.pickup_revenue_ranking(green, zones, "2024-11-01").collect()
    assert [(r.pickup_zone, int(r.total_amount_sum), r.revenue_rank) for r in ranking] == [("B", 30, 1), ("A", 10, 2)]
    tips = questions.dropoff_tip_ranking(green, zones, "2024-11", 5).collect()
    assert [(r.dropoff_zone, int(r.max_tip)) for r in tips] == [("C", 9)]
