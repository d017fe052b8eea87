"""Staging jobs: scan sources, add keys and audit columns, store hubs and satellites.

Every job takes the folder holding the source extracts and returns a lazy
DataFrame. Jobs that store tables write a new folder under the session's
shared folder and register the tables in the staging database.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.functions import derive
from vaultkit.functions.audit import DEFAULT_LOAD_TS, RECORD_SOURCE, with_load_time, with_record_source
from vaultkit.functions.hashing import hash_key as md5_key
from vaultkit.operators.staging import drop_duplicate_columns as drop_repeated_columns
from vaultkit.operators.staging import hub, project, satellite
from vaultkit.plans import flightsearch as fs
from vaultkit.plans.model import stage_entity, store_entity
from vaultkit.sources.catalog import register_external as register_folder
from vaultkit.sources.catalog import store_table
from vaultkit.sources.files import source_path


def source_database(source_dir: str) -> str:
    """A catalog database for one folder of source extracts, named after its path."""
    return "src_" + hashlib.md5(source_dir.rstrip("/").encode()).hexdigest()[:12]


def source_scan(spark: SparkSession, source_dir: str, table: str = "airport") -> DataFrame:
    """Read a whole source table by its catalog name: every row and column as stored."""
    return register_folder(spark, source_database(source_dir), table, source_path(source_dir, table))


def load_timestamp(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """The airport extract with the run's load time in LoadDateTime."""
    return with_load_time(fs.read(spark, source_dir, "airport"), load_ts)


def record_source(spark: SparkSession, source_dir: str, source: str = fs.BOOKING_SOURCE) -> DataFrame:
    """The booking extract with a constant record source in ResourceSource."""
    return with_record_source(fs.read(spark, source_dir, "booking"), source)


def hash_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every flight message keyed by the MD5 of its composite business key."""
    flight = fs.read(spark, source_dir, "flight")
    return flight.select("KafkaPartition", "KafkaOffset", md5_key(*fs.FLIGHT_KEYS).alias(fs.FLIGHT.hash_key))


def project_columns(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """The staged flight feed cut to the satellite's columns, in order."""
    staged = stage_entity(fs.read(spark, source_dir, "flight"), fs.FLIGHT, load_ts)
    return project(staged, [fs.FLIGHT.hash_key, "LoadDateTime", RECORD_SOURCE, *fs.FLIGHT.attributes])


def drop_duplicate_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport joined to its revisions on LocationId, repeated columns removed (left kept)."""
    airport = fs.read(spark, source_dir, "airport")
    revision = fs.read(spark, source_dir, "airport_revision")
    joined = airport.join(revision, airport["LocationId"] == revision["LocationId"], "inner")
    return drop_repeated_columns(joined)


def staging_hub(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """The staging airport hub: one row per source row."""
    staged = stage_entity(fs.read(spark, source_dir, "airport"), fs.AIRPORT, load_ts)
    return hub(staged, fs.AIRPORT.hash_key, fs.AIRPORT.keys)


def staging_satellite(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """The staging flight satellite: one row per source row, descriptive columns only."""
    staged = stage_entity(fs.read(spark, source_dir, "flight"), fs.FLIGHT, load_ts)
    return satellite(staged, fs.FLIGHT.hash_key, fs.FLIGHT.attributes)


def _stage_and_store(spark, source_dir, entity, load_ts, root=None) -> DataFrame:
    staged = stage_entity(fs.read(spark, source_dir, entity.source), entity, load_ts)
    store_entity(staged, entity, fs.staging_layer(spark, f"stage-{entity.source}", root))
    return staged


def stage_airport(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS, root: str | None = None) -> DataFrame:
    """Stage the airport catalog, store HubAirport and SatelliteAirport, return the staged rows."""
    return _stage_and_store(spark, source_dir, fs.AIRPORT, load_ts, root)


def stage_flight(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS, root: str | None = None) -> DataFrame:
    """Stage the flight feed, store HubFlight and SatelliteFlight, return the staged rows."""
    return _stage_and_store(spark, source_dir, fs.FLIGHT, load_ts, root)


def stage_booking(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS, root: str | None = None) -> DataFrame:
    """Stage bookings keyed by record locator, store HubBooking and SatelliteBooking."""
    return _stage_and_store(spark, source_dir, fs.BOOKING, load_ts, root)


def stage_airline(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS, root: str | None = None) -> DataFrame:
    """Stage the airline reference table, store HubAirline and SatelliteAirline."""
    return _stage_and_store(spark, source_dir, fs.AIRLINE, load_ts, root)


def partner_airport_satellite(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The partner airport feed as its own satellite on the shared airport hub.

    The nested location is flattened; the partner's update time is the load time.
    """
    partner = fs.read(spark, source_dir, "partner_airport")
    sat = partner.select(
        md5_key("AirportCode").alias(fs.AIRPORT.hash_key),
        F.col("UpdatedAt").alias("LoadDateTime"),
        F.lit(fs.PARTNER_SOURCE).alias(RECORD_SOURCE),
        "AiportName", "City", "CountryCode",
        F.col("Location.Latitude").alias("Latitude"),
        F.col("Location.Longitude").alias("Longitude"),
        F.col("Location.ElevationFt").alias("ElevationFt"),
        "Aliases",
    )
    return store_table(sat, fs.staging_layer(spark, "partner-airport", root), "SatellitePartnerAirport")


def _flight_with(spark, source_dir, column, expr) -> DataFrame:
    return fs.read(spark, source_dir, "flight").select("KafkaPartition", "KafkaOffset", column, expr)


def derive_date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """A yyyyMMdd text key cut from each message's raw departure time text."""
    return _flight_with(spark, source_dir, "ActualDepartureText", derive.date_key("ActualDepartureText").alias("DateKey"))


def derive_hour_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """An hour-times-10000 key cut from each message's raw departure time text."""
    return _flight_with(spark, source_dir, "ActualDepartureText", derive.hour_key("ActualDepartureText").alias("HourKey"))


def derive_kilobytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each message's payload size in kilobytes, single precision."""
    return _flight_with(spark, source_dir, "PayloadBytes", derive.bytes_to_kb("PayloadBytes").alias("PayloadKB"))


def derive_mb_gb(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each message's payload size in megabytes and gigabytes, single precision."""
    flight = fs.read(spark, source_dir, "flight")
    return flight.select(
        "KafkaPartition", "KafkaOffset", "PayloadBytes",
        derive.bytes_to_mb("PayloadBytes").alias("PayloadMB"),
        derive.bytes_to_gb("PayloadBytes").alias("PayloadGB"),
    )
