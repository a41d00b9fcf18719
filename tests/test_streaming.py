"""Streams resume from their checkpoints without losing or double-counting rows; keyed merges update in place."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ridelens.plans import value
from ridelens.plans.context import RideData
from ridelens.sources.tables import RAW_SCHEMAS
from ridelens.streaming import keyed_table
from ridelens.streaming.jobs import (FeatureUpsert, add_first_deliveries, add_to_totals, driver_revenue_stream,
                                      ride_event_stream_ingest, weekly_revenue_stream)
from ridelens.streaming.keyed_table import KeyedTable
from tests.tables import events_for, write_tables

DRIVERS = [("A", "2021-03-01"), ("B", "2021-03-02"), ("C", None)]
RIDES = [("A", "a1", 1000.0, 300.0, 0.0), ("A", "a2", 5000.0, 900.0, 50.0), ("B", "b1", 2000.0, 600.0, 0.0),
         ("B", "b2", None, 600.0, 0.0), ("C", "c1", 3000.0, 700.0, 25.0), ("Z", "z1", 100.0, 60.0, 0.0)]


def write_rides(spark, folder, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS["rides"]).coalesce(1).write.mode("append").parquet(folder)


def test_revenue_stream_resumes_without_double_counting(spark, workdir):
    source, out = f"{workdir}/rides_in", f"{workdir}/out"
    drivers = spark.createDataFrame(DRIVERS, RAW_SCHEMAS["drivers"])
    write_rides(spark, source, RIDES[:3])
    first = {r["driver_id"]: r["num_rides"] for r in driver_revenue_stream(spark, source, drivers, out).collect()}
    assert first == {"A": 2, "B": 1}
    # Later files repeat earlier rides (redeliveries) and bring new ones, one with a null distance.
    write_rides(spark, source, [RIDES[0], RIDES[3]])
    write_rides(spark, source, RIDES[4:] + [RIDES[1]])
    got = driver_revenue_stream(spark, source, drivers, out)
    batch_dir = write_tables(spark, f"{workdir}/batch", DRIVERS, RIDES, [])
    want = {r["driver_id"]: (r["num_rides"], r["driver_revenue"]) for r in value.driver_lifetime_value(spark, batch_dir).collect()}
    assert {r["driver_id"]: (r["num_rides"], pytest.approx(r["driver_revenue"])) for r in got.collect()} == want
    assert set(want) == {"A", "C"}


def test_keyed_table_updates_inserts_and_deletes(spark, workdir):
    table = KeyedTable(spark, f"{workdir}/kt", ["k"], buckets=4)
    table.merge(spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int"))
    table.merge(spark.createDataFrame([("b", 20), ("d", 4)], "k string, v int"),
                spark.createDataFrame([("c",), ("b",)], "k string"))
    assert sorted((r["k"], r["v"]) for r in table.read().collect()) == [("a", 1), ("b", 20), ("d", 4)]
    table.merge(spark.createDataFrame([("c", 30)], "k string, v int"))
    assert sorted((r["k"], r["v"]) for r in table.read().collect()) == [("a", 1), ("b", 20), ("c", 30), ("d", 4)]


def test_a_stopped_merge_changes_nothing(spark, workdir, monkeypatch):
    table = KeyedTable(spark, f"{workdir}/kt", ["k"], buckets=2)
    rows = [(f"k{i}", i) for i in range(20)]
    table.merge(spark.createDataFrame(rows, "k string, v int"))
    before = table.read()

    def stop(*_):
        raise RuntimeError("stopped")

    change = spark.createDataFrame([("k3", 300), ("new", 1)], "k string, v int")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(keyed_table, "replace_file", stop)
        table.merge(change)
    # A restarted job sees the old rows and merges the batch again; who reads the old table may go on.
    restarted = KeyedTable(spark, f"{workdir}/kt", ["k"])
    assert sorted(tuple(r) for r in restarted.read().collect()) == sorted(rows)
    restarted.merge(change)
    want = sorted({**dict(rows), "k3": 300, "new": 1}.items())
    assert sorted(tuple(r) for r in restarted.read().collect()) == want
    assert sorted(tuple(r) for r in before.collect()) == sorted(rows)


def test_a_keyed_table_may_lose_all_rows_and_drops_replaced_buckets(spark, workdir):
    table = KeyedTable(spark, f"{workdir}/kt", ["k"], buckets=1)
    for value in range(4):
        table.merge(spark.createDataFrame([("a", value)], "k string, v int"))
    assert len(glob.glob(f"{workdir}/kt/merge-*/_bucket=0")) == 2
    table.merge(spark.createDataFrame([], "k string, v int"), spark.createDataFrame([("a",)], "k string"))
    assert table.read().columns == ["k", "v"] and table.read().count() == 0
    table.merge(spark.createDataFrame([("b", 1)], "k string, v int"))
    assert [tuple(r) for r in table.read().collect()] == [("b", 1)]


def test_feature_upsert_tracks_batches_and_resumes(spark, workdir):
    events = events_for("a1", "2021-03-06 08:00:00", 300) + events_for("b1", "2021-03-07 09:00:00", 600)
    batches = [
        {"drivers": DRIVERS[:2], "rides": RIDES[:1], "ride_events": events[:5]},
        {"drivers": DRIVERS[2:], "rides": RIDES[1:], "ride_events": events[5:] + events[:2]},
    ]
    frames = [{n: spark.createDataFrame(rows, RAW_SCHEMAS[n]) for n, rows in b.items()} for b in batches]
    upsert = FeatureUpsert(spark, f"{workdir}/features")
    upsert.merge_batch(0, frames[0])
    assert [r["driver_id"] for r in upsert.current().collect()] == ["A"]
    # A restarted job skips the merged batch and goes on with the next one.
    resumed = FeatureUpsert(spark, f"{workdir}/features")
    assert resumed.last_merged() == 0
    resumed.merge_batch(0, frames[0])
    resumed.merge_batch(1, frames[1])
    batch_dir = write_tables(spark, f"{workdir}/all", DRIVERS, RIDES, events)
    want = {r["driver_id"]: r.asDict() for r in RideData(spark, batch_dir).features.collect()}
    got = {r["driver_id"]: r.asDict() for r in resumed.current().collect()}
    assert set(got) == set(want) == {"A", "C"}
    for k in want:
        for col, v in want[k].items():
            assert got[k][col] == (pytest.approx(v) if isinstance(v, float) else v), (k, col)


def test_feature_upsert_reads_received_rows_once_and_counts_late_ones(spark, workdir):
    a1, a2 = events_for("a1", "2021-03-06 08:00:00", 300), events_for("a2", "2021-03-08 09:00:00", 900)
    # Events come before their ride (a2), after it (a1), twice, without a ride (x9) and without an id.
    batches = [
        {"drivers": DRIVERS, "rides": RIDES[:1] + RIDES[4:], "ride_events": a1[:3] + a2 + [("x9", "accepted_at", None)]},
        {"drivers": [], "rides": RIDES[1:2], "ride_events": [(None, "accepted_at", "2021-03-09 10:00:00")]},
        {"drivers": DRIVERS[:1], "rides": [], "ride_events": a1[2:] + a2[:1]},
    ]
    schemas = {n: StructType([StructField(f.name, f.dataType) for f in schema]) for n, schema in RAW_SCHEMAS.items()}
    upsert, received = FeatureUpsert(spark, f"{workdir}/features"), {n: [] for n in RAW_SCHEMAS}
    for k, batch in enumerate(batches):
        upsert.merge_batch(k, {n: spark.createDataFrame(rows, schemas[n]) for n, rows in batch.items()})
        for n, rows in batch.items():
            received[n] += rows
        want = RideData.from_frames(spark, *[spark.createDataFrame(received[n], schemas[n]) for n in RAW_SCHEMAS]).features
        assert sorted(map(str, upsert.current().collect())) == sorted(map(str, want.collect()))
    affected = spark.createDataFrame([("A",)], "driver_id string")
    plan = upsert._features_of(affected, 2)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 3


def shuffle_files(spark):
    return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ").count("shuffle_")


def test_feature_upsert_leaves_no_shuffle_files(spark, workdir):
    events = events_for("a1", "2021-03-06 08:00:00", 300)
    batch = {"drivers": DRIVERS, "rides": RIDES, "ride_events": events}
    upsert = FeatureUpsert(spark, f"{workdir}/features")
    before = shuffle_files(spark)
    upsert.merge_batch(0, {n: spark.createDataFrame(rows, RAW_SCHEMAS[n]) for n, rows in batch.items()})
    assert shuffle_files(spark) <= before


def test_event_stream_finds_repeats_in_files_and_keeps_no_state(spark, workdir):
    first = events_for("a1", "2021-03-06 08:00:00", 300)
    second = events_for("b1", "2021-03-07 09:00:00", 600)
    source, out = f"{workdir}/events_in", f"{workdir}/out"
    for rows in (first + first[:2], first[2:] + second, second[:1] + [("c1", "accepted_at", "no time")]):
        spark.createDataFrame(rows, RAW_SCHEMAS["ride_events"]).coalesce(1).write.mode("append").parquet(source)
    got = ride_event_stream_ingest(spark, source, out).collect()
    assert sorted((r["ride_id"], r["event"]) for r in got) == sorted((r, e) for r, e, _ in first + second + [("c1", "accepted_at", "")])
    assert [r["ride_id"] for r in got if r["event_time"] is None] == ["c1"]
    assert not os.path.exists(f"{out}/_checkpoints/ride_events/state")


def test_revenue_streams_keep_no_state(spark, workdir):
    drivers, rides = (spark.createDataFrame(rows, RAW_SCHEMAS[n]) for n, rows in (("drivers", DRIVERS), ("rides", RIDES)))
    write_rides(spark, f"{workdir}/rides_in", RIDES)
    driver_revenue_stream(spark, f"{workdir}/rides_in", drivers, f"{workdir}/out")
    assert not os.path.exists(f"{workdir}/out/_checkpoints/driver_revenue/state")
    source = f"{workdir}/events_in"
    for rows in (events_for("a1", "2021-03-06 08:00:00", 300), events_for("a1", "2021-03-06 08:00:00", 300)
                 + events_for("a2", "2021-03-06 10:00:00", 300)):
        spark.createDataFrame(rows, RAW_SCHEMAS["ride_events"]).coalesce(1).write.mode("append").parquet(source)
    weeks = weekly_revenue_stream(spark, source, drivers, rides, f"{workdir}/out").collect()
    assert [(r["driver_id"], r["rides"]) for r in weeks] == [("A", 2)]
    assert not os.path.exists(f"{workdir}/out/_checkpoints/weekly_revenue/state")


def test_a_batch_that_runs_again_after_a_stop_counts_once(spark, workdir):
    batches = [spark.createDataFrame(rows, "k string, v double") for rows in
               ([("a", 1.0), ("b", 2.0), (None, 5.0)], [("b", 2.0), ("c", None), (None, 5.0)])]
    table = KeyedTable(spark, f"{workdir}/totals", ["g"])
    for batch_id in (0, 1, 1):
        new = add_first_deliveries(batches[batch_id], batch_id, f"{workdir}/received", ["k"])
        sums = new.groupBy(F.lit("all").alias("g")).agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("v"))
        add_to_totals(table, sums, batch_id)
        # The job stops before the batch is noted as merged.
        if batch_id == 1:
            os.remove(f"{workdir}/totals__commits/1")
    assert [(r["n"], r["v"]) for r in table.read().collect()] == [(4, 8.0)]
