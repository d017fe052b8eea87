"""Audit and reporting jobs over the flight-search vault."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultkit.functions.hashing import hash_key, key_text
from vaultkit.operators.audits import column_profile, load_trace, normal_code, shared_hashes, spelling_variants
from vaultkit.operators.graph import min_label_components
from vaultkit.operators.history import last_by
from vaultkit.operators.sequence import time_bucket, with_neighbor
from vaultkit.plans import flightsearch as fs
from vaultkit.plans.history_jobs import flight_hub_rows, unique_hub
from vaultkit.sources.catalog import store_table


def audit_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and first and last load per source table and record source."""
    def r(name):
        return fs.read(spark, source_dir, name)

    return load_trace([
        ("flight", r("flight"), fs.FLIGHT_SOURCE, "IngestTime"),
        ("airport_revision", r("airport_revision"), fs.AIRPORT_SOURCE, "ExtractedAt"),
        ("booking", r("booking"), fs.BOOKING_SOURCE, "BookedAt"),
        ("partner_airport", r("partner_airport"), fs.PARTNER_SOURCE, "UpdatedAt"),
    ])


def _airport_codes(spark, source_dir) -> DataFrame:
    def r(name):
        return fs.read(spark, source_dir, name)

    flight = r("flight")
    return (r("airport").select(F.col("AirportCode").alias("code"))
            .unionByName(r("partner_airport").select(F.col("AirportCode").alias("code")))
            .unionByName(r("airport_revision").select(F.col("AirportCode").alias("code")))
            .unionByName(flight.select(F.col("DepartureAirportCode").alias("code")))
            .unionByName(flight.select(F.col("ArrivalAirportCode").alias("code"))))


def key_variant_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport codes arriving in several spellings that differ only in case or surrounding spaces."""
    return spelling_variants(_airport_codes(spark, source_dir))


def hash_collision_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hash keys shared by different business keys across the airport, flight, booking and airline hubs."""
    def r(name):
        return fs.read(spark, source_dir, name)


    def members(df, hub, keys):
        return df.select(hash_key(*keys).alias("HashKey"),
                         F.concat(F.lit(hub + ":"), key_text(list(keys))).alias("member"))

    all_members = (members(r("airport"), "HubAirport", ["AirportCode"])
                   .unionByName(members(r("flight"), "HubFlight", list(fs.FLIGHT_KEYS)))
                   .unionByName(members(r("booking"), "HubBooking", ["BookingRef"]))
                   .unionByName(members(r("airline"), "HubAirline", ["AirlineCode"])))
    return shared_hashes(all_members)


def approx_flight_keys_per_month(spark: SparkSession, source_dir: str, relative_error: float = 0.01) -> DataFrame:
    """An estimate (HyperLogLog++) of distinct flight keys per departure month."""
    flight = fs.read(spark, source_dir, "flight")
    return flight.groupBy(F.date_format("ScheduledDepartureTime", "yyyy-MM").alias("DepartureMonth")).agg(
        F.approx_count_distinct(hash_key(*fs.FLIGHT_KEYS), relative_error).cast("double").alias("ApproxKeys"))


def flights_between(daily: DataFrame, first_day: str, last_day: str) -> float:
    """About how many different flights were reported from one day to another, from their daily summaries."""
    return float(daily.where(F.col("FeedDate").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("Flights")), F.lit(0))).first()[0])


def flight_keys_any_period(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """About how many different flights were reported in each period of whole months.

    Each feed day is stored once as a sketch of 16 KB at most, which merges with
    others without counting a flight twice (standard error 0.8%). Periods are
    answered from the sketches alone; ``flights_between`` takes any two days.
    """
    flight = fs.read(spark, source_dir, "flight").where(F.col("IngestTime").isNotNull())
    daily = store_table(flight.groupBy(F.to_date("IngestTime").alias("FeedDate")).agg(
        F.hll_sketch_agg(hash_key(*fs.FLIGHT_KEYS, strict=True), F.lit(14)).alias("Flights")),
        fs.staging_layer(spark, "flight-summaries", root), "FlightKeysPerDay")
    months = daily.groupBy(F.date_format("FeedDate", "yyyy-MM").alias("ToMonth")).agg(F.hll_union_agg("Flights").alias("Flights"))
    # Each pair of months is a row of the result; their number depends on the calendar, not on the feed's size.
    periods = months.select(F.col("ToMonth").alias("FromMonth")).join(months, F.col("FromMonth") <= F.col("ToMonth"))
    so_far = Window.partitionBy("FromMonth").orderBy("ToMonth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return periods.select("FromMonth", "ToMonth", F.hll_sketch_estimate(F.hll_union_agg("Flights").over(so_far)).cast("double").alias("ApproxFlights"))


def flight_booking_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings and passengers per flight, for every flight in the hub."""
    flights = unique_hub(flight_hub_rows(fs.read(spark, source_dir, "flight"))).select(
        fs.FLIGHT.hash_key, *fs.FLIGHT_KEYS)
    booking = fs.read(spark, source_dir, "booking").select(
        hash_key(*fs.FLIGHT_KEYS).alias(fs.FLIGHT.hash_key), "BookingId", "Passengers")
    per_booking = booking.groupBy(fs.FLIGHT.hash_key, "BookingId").agg(F.max("Passengers").alias("Passengers"))
    per_flight = per_booking.groupBy(fs.FLIGHT.hash_key).agg(
        F.count(F.lit(1)).alias("booking_count"), F.sum("Passengers").cast("long").alias("passenger_total"))
    return flights.join(per_flight, fs.FLIGHT.hash_key, "left").select(
        fs.FLIGHT.hash_key, *fs.FLIGHT_KEYS,
        F.coalesce("booking_count", F.lit(0)).cast("long").alias("booking_count"),
        F.coalesce("passenger_total", F.lit(0)).cast("long").alias("passenger_total"))


def airport_same_as_groups(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Airport codes the partner declares the same place, grouped under one master code.

    Alias chains are followed to the end; the master is the smallest normal
    form in the group. The result is stored as a same-as link table.
    """
    airport = fs.read(spark, source_dir, "airport")
    partner = fs.read(spark, source_dir, "partner_airport")
    nodes = (airport.select(normal_code("AirportCode").alias("node"))
             .unionByName(partner.select(normal_code("AirportCode").alias("node"))))
    edges = partner.select(normal_code("AirportCode").alias("src"), F.explode("Aliases").alias("alias")).select(
        "src", normal_code("alias").alias("dst"))
    groups = min_label_components(nodes, edges).select(
        F.col("node").alias("NormalizedCode"), F.col("label").alias("MasterCode"))
    link = groups.select(
        hash_key("NormalizedCode", "MasterCode").alias("LinkSameAsAirportHashKey"),
        hash_key("NormalizedCode").alias("HubAirportHashKey"), hash_key("MasterCode").alias("MasterAirportHashKey"),
        "NormalizedCode", "MasterCode")
    stored = store_table(link, fs.staging_layer(spark, "same-as", root), "linkSameAsAirport")
    return stored.select("NormalizedCode", "MasterCode")


def airline_delay_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights, cancellations and mean arrival delay in minutes per airline and departure month.

    Each flight counts once, by its first and last messages; messages are
    reduced to one partial row per flight and task before they are shuffled.
    """
    position = F.struct(*fs.FLIGHT_ORDER)
    arrival = F.when(F.col("ScheduleArrivalTime").isNotNull(), F.struct(position, F.col("ScheduleArrivalTime").alias("at")))
    flights = fs.read(spark, source_dir, "flight").groupBy(*fs.FLIGHT_KEYS).agg(
        F.max(F.struct(position, "FlightStatus"))["FlightStatus"].alias("status"),
        F.min(arrival)["at"].alias("planned"), F.max(arrival)["at"].alias("latest"))
    cancelled = F.coalesce(F.col("status") == "CANCELLED", F.lit(False))
    minutes = F.timestamp_diff("MICROSECOND", F.col("planned"), F.col("latest")) / F.lit(60e6)
    return flights.groupBy("AirlineCode", F.date_format("ScheduledDepartureTime", "yyyy-MM").alias("DepartureMonth")).agg(
        F.count("*").alias("flight_count"), F.count_if(cancelled).alias("cancelled_count"),
        F.avg(F.when(~cancelled, minutes)).alias("mean_delay_minutes"))


def satellite_version_retention(spark: SparkSession, source_dir: str, as_of: str = "2025-02-01 00:00:00",
                                retention_days: int = 30) -> DataFrame:
    """Superseded version folders that a cleanup job may remove: in no table's use and out of use long enough."""
    commits = fs.read(spark, source_dir, "table_commit").distinct()
    order = ["CommittedAt", "CommitId"]
    before = with_neighbor(commits, ["TableName"], order, "VersionFolder", "previous", bucket=time_bucket("CommittedAt"))
    superseded = before.where(F.col("previous") != F.col("VersionFolder")).groupBy(F.col("previous").alias("VersionFolder")).agg(
        F.max("CommittedAt").alias("SupersededAt"))
    current = last_by(commits, ["TableName"], order, ["VersionFolder"]).select("VersionFolder")
    limit = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(retention_days))
    return superseded.where(F.col("SupersededAt") < limit).join(current, "VersionFolder", "left_anti")


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and different values of every source column: a business key has few NULLs and many values."""
    names = ("airport", "partner_airport", "airline", "flight", "airport_revision", "booking")
    return reduce(DataFrame.unionByName, [column_profile(fs.read(spark, source_dir, name), name) for name in names])
