"""Streaming jobs over the flight and booking feeds.

Each job drains its source once (``availableNow``) into stored tables and
returns what the tables hold. Run it again with the same root and it
resumes from its checkpoint: nothing is lost and nothing is added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.functions.audit import LOAD_TIME, RECORD_SOURCE
from vaultkit.functions.hashing import hash_key
from vaultkit.plans import flightsearch as fs
from vaultkit.session import new_run_dir
from vaultkit.streaming.loads import (
    BATCH_ID,
    MONTH,
    changes_writer,
    checkpoint_folder,
    departure_month,
    ensure_table,
    new_keys_writer,
    read_back,
    read_stream,
    run_to_end,
)

FLIGHT_KEY = fs.FLIGHT.hash_key
STATUS_ATTRIBUTES = list(fs.FLIGHT_STATUS_ATTRIBUTES)


def flight_feed_stream_load(spark: SparkSession, source_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep an insert-only flight hub from the flight feed read as a stream.

    Each new key is stored once, with the business key of its first message in
    the micro-batch that brings it and that micro-batch's time.
    """
    base = root or new_run_dir(spark, "flight-stream")
    layer = fs.staging_layer(spark, "flight-stream", root, base)
    columns = [FLIGHT_KEY, LOAD_TIME, RECORD_SOURCE, *fs.FLIGHT_KEYS]

    def to_rows(batch):
        return batch.select(hash_key(*fs.FLIGHT_KEYS).alias(FLIGHT_KEY), F.lit(fs.FLIGHT_SOURCE).alias(RECORD_SOURCE),
                            *fs.FLIGHT_KEYS, *fs.FLIGHT_ORDER, departure_month("ScheduledDepartureTime"))

    table = fs.FLIGHT.hub_table
    ensure_table(spark, layer, table, "flight", to_rows, columns, [MONTH, BATCH_ID])
    run_to_end(to_rows(read_stream(spark, source_dir, "flight", max_files_per_trigger)),
               new_keys_writer(layer, table, FLIGHT_KEY, fs.FLIGHT_ORDER, columns), checkpoint_folder(base, table))
    return read_back(spark, layer, table).select(*columns)


def flight_satellite_stream_changes(spark: SparkSession, source_dir: str, root: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Store a flight status satellite row only when a flight's descriptive attributes change.

    The result is the same for any order of files: a message that arrives late
    takes its place among its flight's earlier ones.
    """
    base = root or new_run_dir(spark, "status-stream")
    layer = fs.staging_layer(spark, "status-stream", root, base)
    table = "SatelliteFlightStatus"
    columns = [FLIGHT_KEY, *fs.FLIGHT_ORDER, *STATUS_ATTRIBUTES]

    def to_rows(batch):
        return batch.select(hash_key(*fs.FLIGHT_KEYS).alias(FLIGHT_KEY), *fs.FLIGHT_ORDER, *STATUS_ATTRIBUTES,
                            departure_month("ScheduledDepartureTime"))

    ensure_table(spark, layer, table, "flight", to_rows, columns, [MONTH])
    ensure_table(spark, layer, table + "Messages", "flight", to_rows, columns, [MONTH, BATCH_ID])
    run_to_end(to_rows(read_stream(spark, source_dir, "flight", max_files_per_trigger)),
               changes_writer(layer, table, FLIGHT_KEY, list(fs.FLIGHT_ORDER), STATUS_ATTRIBUTES, columns), checkpoint_folder(base, table))
    return read_back(spark, layer, table).select(FLIGHT_KEY, "KafkaPartition", "KafkaOffset", *STATUS_ATTRIBUTES)


def booking_stream_link_load(spark: SparkSession, source_dir: str, root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the booking-to-flight link insert-only from bookings read as a stream.

    Each link key is stored once, with the time of the micro-batch that first holds it.
    """
    base = root or new_run_dir(spark, "booking-stream")
    layer = fs.staging_layer(spark, "booking-stream", root, base)
    table, key = "linkBookingFlight", "LinkBookingFlightHashKey"
    columns = [key, LOAD_TIME, RECORD_SOURCE, "HubBookingHashKey", FLIGHT_KEY]

    def to_rows(batch):
        keyed = batch.select(hash_key("BookingRef").alias("HubBookingHashKey"), hash_key(*fs.FLIGHT_KEYS).alias(FLIGHT_KEY),
                             "BookedAt", "BookingId", departure_month("ScheduledDepartureTime"))
        return keyed.withColumn(key, hash_key("HubBookingHashKey", FLIGHT_KEY)).withColumn(RECORD_SOURCE, F.lit(fs.BOOKING_SOURCE))

    ensure_table(spark, layer, table, "booking", to_rows, columns, [MONTH, BATCH_ID])
    run_to_end(to_rows(read_stream(spark, source_dir, "booking", max_files_per_trigger)),
               new_keys_writer(layer, table, key, ["BookedAt", "BookingId"], columns), checkpoint_folder(base, table))
    return read_back(spark, layer, table).select(*columns)
