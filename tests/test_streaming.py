"""Streaming loads survive restarts: resuming adds the rest, replaying adds nothing."""

import glob
import os
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vaultkit.functions.audit import LOAD_TIME
from vaultkit.plans import history_jobs, stream_jobs
from vaultkit.sources.catalog import Layer, store_table
from vaultkit.sources.files import source_path
from vaultkit.streaming.loads import BATCH_ID, MONTH, new_keys_writer


def split_source(data_dir, scratch, name, parts):
    """Copy a source table into ``parts`` Parquet files under a new folder, in row order."""
    table = pq.read_table(source_path(f"{data_dir}/sf0.001", name))
    folder = f"{scratch}/feed"
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/{name}.parquet.part{i}")
    return sorted(glob.glob(f"{folder}/*"))


def deliver(part, folder, index):
    """Make one feed file visible, newer than every file delivered before it."""
    target = f"{folder}/flight.parquet-{index}"
    shutil.copy(part, target)
    stamp = time.time() + index
    os.utime(target, (stamp, stamp))


@pytest.mark.parametrize("job", ["flight_feed_stream_load", "flight_satellite_stream_changes"])
def test_flight_streams_resume_without_loss_or_duplicates(spark, data_dir, scratch, job):
    parts = split_source(data_dir, scratch, "flight", 4)
    run = getattr(stream_jobs, job)
    root, visible = f"{scratch}/run", f"{scratch}/visible"
    os.makedirs(visible, exist_ok=True)
    for i, part in enumerate(parts[:2]):
        deliver(part, visible, i)
    first = run(spark, visible, root=root, max_files_per_trigger=1).count()
    for i, part in enumerate(parts[2:], start=2):
        deliver(part, visible, i)
    resumed = run(spark, visible, root=root, max_files_per_trigger=1)
    replayed = run(spark, visible, root=root, max_files_per_trigger=1)
    assert replayed.count() == resumed.count() >= first
    whole = f"{data_dir}/sf0.001"
    if job == "flight_feed_stream_load":
        expected = history_jobs.hub_unique(spark, whole).select("HubFlightHashKey", "AirlineCode", "FlightNumber",
                                                                "ScheduledDepartureTime")
        got = resumed.select(*expected.columns)
        assert resumed.where("LoadDateTime IS NULL").count() == 0
    else:
        expected = stream_jobs.flight_satellite_stream_changes(spark, whole, root=f"{scratch}/whole")
        got = resumed
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_changes_are_the_same_for_any_order_of_files(spark, data_dir, scratch):
    table = pq.read_table(source_path(f"{data_dir}/sf0.001", "flight"))
    partition = table.column("KafkaPartition").to_pylist()
    visible, root = f"{scratch}/visible", f"{scratch}/run"
    os.makedirs(visible, exist_ok=True)
    # A consumer that read bus partitions 12-23 before partitions 0-11: their messages interleave in time.
    for i, part in enumerate((table.filter([p >= 12 for p in partition]), table.filter([p < 12 for p in partition]))):
        pq.write_table(part, f"{scratch}/part{i}")
        deliver(f"{scratch}/part{i}", visible, i)
    got = stream_jobs.flight_satellite_stream_changes(spark, visible, root=root, max_files_per_trigger=1)
    whole = stream_jobs.flight_satellite_stream_changes(spark, f"{data_dir}/sf0.001")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))


def test_streams_read_a_folder_of_part_files(spark, data_dir, scratch):
    spark.read.parquet(f"{data_dir}/sf0.001/flight.parquet").repartition(5).write.parquet(f"{scratch}/in/flight.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/booking.parquet").repartition(3).write.parquet(f"{scratch}/in/booking.parquet")
    for job in (stream_jobs.flight_feed_stream_load, stream_jobs.flight_satellite_stream_changes, stream_jobs.booking_stream_link_load):
        single, parts = (job(spark, d).drop("LoadDateTime") for d in (f"{data_dir}/sf0.001", f"{scratch}/in"))
        assert sorted(map(str, parts.collect())) == sorted(map(str, single.collect())) != []


def test_a_half_written_batch_is_completed(spark, scratch):
    layer = Layer(scratch, "bds_half_batch_test")
    rows = [("k1", 3, "late", "2024-01"), ("k1", 1, "first", "2024-01"), ("k2", 1, "x", "2024-02")]
    batch = spark.createDataFrame(rows, f"k string, at int, v string, {MONTH} string")
    columns = ["k", LOAD_TIME, "v"]
    store_table(batch.limit(0).withColumns({LOAD_TIME: F.lit(None).cast("timestamp_ntz"), BATCH_ID: F.lit(None).cast("long")}).select(
        *columns, MONTH, BATCH_ID), layer, "H", "overwrite_partitions", [MONTH, BATCH_ID])
    write = new_keys_writer(layer, "H", "k", ["at"], columns)
    # The first attempt got only as far as January; the second one replays the whole batch.
    write(batch.where(F.col(MONTH) == "2024-01"), 0)
    write(batch, 0)
    write(batch, 1)
    assert sorted((r.k, r.v, r[BATCH_ID]) for r in spark.table(layer.name("H")).collect()) == [("k1", "first", 0), ("k2", "x", 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streamed_hub_and_link_equal_their_batch_versions(spark, data_dir, scratch, folder):
    from vaultkit.functions.hashing import hash_key

    source = f"{data_dir}/{folder}"
    hub = stream_jobs.flight_feed_stream_load(spark, source, root=f"{scratch}/hub")
    expected_hub = history_jobs.hub_unique(spark, source).drop("LoadDateTime")
    assert sorted(map(tuple, hub.drop("LoadDateTime").collect())) == sorted(map(tuple, expected_hub.collect()))
    assert hub.where("LoadDateTime IS NULL").count() == 0

    link = stream_jobs.booking_stream_link_load(spark, source, root=f"{scratch}/link")
    booking = spark.read.parquet(f"{source}/booking.parquet")
    keys = booking.select(hash_key("BookingRef").alias("b"),
                          hash_key("AirlineCode", "FlightNumber", "ScheduledDepartureTime").alias("f"))
    expected_link = keys.select(hash_key("b", "f").alias("k"), "b", "f").distinct()
    got = link.select("LinkBookingFlightHashKey", "HubBookingHashKey", "HubFlightHashKey")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected_link.collect()))
    assert link.where(F.col("ResourceSource") != "FlightSearchDb.dbo.Booking").count() == 0
