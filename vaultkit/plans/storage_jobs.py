"""Storage jobs: overwrite, append, register, evolve schemas, partition by day, validate.

Each job writes into a new folder under the session's shared folder and
returns what the catalog serves for the table afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.functions.audit import DEFAULT_LOAD_TS, LOAD_TIME, RECORD_SOURCE
from vaultkit.operators.staging import hub, satellite
from vaultkit.plans import flightsearch as fs
from vaultkit.plans.model import stage_entity, store_entity
from vaultkit.session import join_path, new_run_dir
from vaultkit.sources.catalog import register_external as register_folder
from vaultkit.sources.catalog import store_table, write_parquet
from vaultkit.sources.files import read_declared


def store_overwrite(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS,
                    root: str | None = None) -> DataFrame:
    """Store the airport hub for part of the catalog, then overwrite it with all of it."""
    staged = stage_entity(fs.read(spark, source_dir, "airport"), fs.AIRPORT, load_ts)
    rows = hub(staged, fs.AIRPORT.hash_key, fs.AIRPORT.keys)
    layer = fs.staging_layer(spark, "overwrite", root)
    first = staged.where(F.col("LocationId") <= 1500)
    store_table(hub(first, fs.AIRPORT.hash_key, fs.AIRPORT.keys), layer, fs.AIRPORT.hub_table)
    return store_table(rows, layer, fs.AIRPORT.hub_table, mode="overwrite")


def store_append(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS,
                 root: str | None = None) -> DataFrame:
    """Store the flight hub rows ingested before 2024, then append all rows; duplicates stay."""
    staged = stage_entity(fs.read(spark, source_dir, "flight"), fs.FLIGHT, load_ts)
    columns = [fs.FLIGHT.hash_key, LOAD_TIME, RECORD_SOURCE, *fs.FLIGHT_KEYS, "KafkaPartition", "KafkaOffset"]
    layer = fs.staging_layer(spark, "append", root)
    early = staged.where(F.col("IngestTime") < F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    store_table(early.select(*columns), layer, fs.FLIGHT.hub_table)
    return store_table(staged.select(*columns), layer, fs.FLIGHT.hub_table, mode="append")


def register_external(spark: SparkSession, source_dir: str, database: str | None = None,
                      table: str = "airline", root: str | None = None) -> DataFrame:
    """Write the airline table as Parquet and make the folder queryable by (quoted) name.

    Registering the name again, even for another folder, leaves it unchanged.
    Without a ``database`` each run registers into a database of its own.
    """
    base = root or new_run_dir(spark, "register")
    database = database or "reference_" + base.rstrip("/").rsplit("-", 1)[-1]
    folder = join_path(base, "airline")
    write_parquet(fs.read(spark, source_dir, "airline"), folder)
    register_folder(spark, database, table, folder)
    other = join_path(base, "airline-copy")
    write_parquet(fs.read(spark, source_dir, "airline"), other)
    return register_folder(spark, database, table, other)


def replace_table_schema(spark: SparkSession, source_dir: str, cutoff: str = "2024-01-01 00:00:00",
                         root: str | None = None) -> DataFrame:
    """Store early bookings, append later ones with an added BookedDate column, re-declare the table."""
    booking = fs.read(spark, source_dir, "booking")
    layer = fs.staging_layer(spark, "schema", root)
    boundary = F.lit(cutoff).cast("timestamp_ntz")
    store_table(booking.where(F.col("BookedAt") < boundary), layer, "SourceBooking")
    later = booking.where(F.col("BookedAt") >= boundary).withColumn("BookedDate", F.to_date("BookedAt"))
    return store_table(later, layer, "SourceBooking", mode="append")


def satellite_by_date_key(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS,
                          root: str | None = None) -> DataFrame:
    """Store the flight satellite in one folder per departure date key and read it back.

    Rows are range-partitioned by (date key, hash key, message) before the write:
    light days share a task, a busy day or flight is split across several, and each day ends
    up in few files however many tasks read the source. Only the date keys
    present in the frame are replaced.
    """
    staged = stage_entity(fs.read(spark, source_dir, "flight"), fs.FLIGHT, load_ts)
    day = F.date_format("ScheduledDepartureTime", "yyyyMMdd")
    laid_out = satellite(staged.repartitionByRange(day, fs.FLIGHT.hash_key, "FlightId"), fs.FLIGHT.hash_key,
                         fs.FLIGHT.attributes).withColumn("DepartureDateKey", day)
    return store_table(laid_out, fs.staging_layer(spark, "by-date-key", root), fs.FLIGHT.satellite_table,
                       mode="overwrite_partitions", partition_by=["DepartureDateKey"])


def key_check(df: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``reason``: the first missing part of the flight business key."""
    reason = (F.when(F.col("AirlineCode").isNull() | (F.trim(F.col("AirlineCode")) == ""), F.lit("missing AirlineCode"))
              .when(F.col("FlightNumber").isNull(), F.lit("missing FlightNumber"))
              .when(F.col("ScheduledDepartureTime").isNull(), F.lit("missing ScheduledDepartureTime")))
    return df.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())


def read_flight_feed_validated(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS,
                               root: str | None = None) -> DataFrame:
    """Read the raw flight files with the declared schema and check business keys.

    Valid rows are staged into HubFlight and SatelliteFlight; invalid rows go
    to a quarantine table with their reason. Returns the verdict per message.
    """
    checked = key_check(read_declared(spark, source_dir, "flight"))
    layer = fs.staging_layer(spark, "validated", root)
    valid = stage_entity(checked.where("is_valid").drop("is_valid", "reason"), fs.FLIGHT, load_ts)
    store_entity(valid, fs.FLIGHT, layer)
    store_table(checked.where(~F.col("is_valid")).drop("is_valid"), layer, "QuarantineFlight")
    return checked.select("KafkaPartition", "KafkaOffset", "is_valid", "reason")
