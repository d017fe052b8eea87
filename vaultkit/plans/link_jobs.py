"""Link jobs: flight messages to airports, airlines and bookings.

Small reference tables (airports, airlines) are broadcast after a run-time
row-count check; bookings and flight messages, both large, meet in a
sort-merge join that adaptive execution can split for the hot flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.functions.audit import DEFAULT_LOAD_TS, LOAD_TIME, RECORD_SOURCE, load_time_literal
from vaultkit.functions.hashing import hash_key
from vaultkit.operators.links import band_join_sides, build_link, chain_links, semi_anti_split
from vaultkit.plans import flightsearch as fs
from vaultkit.plans.history_jobs import flight_current_status
from vaultkit.plans.model import link_frame, stage_entity
from vaultkit.sources.catalog import store_table

LINK_COLUMNS = ["LinkFlightAirportHashKey", LOAD_TIME, RECORD_SOURCE, "HubFlightHashKey", "HubAirportHashKey",
                "AirlineCode", "FlightNumber", "ScheduledDepartureTime", "AirportCode"]
BOOKING_LINK_COLUMNS = ["LinkBookingFlightHashKey", LOAD_TIME, RECORD_SOURCE, "HubBookingHashKey",
                        "HubFlightHashKey", "BookingId", "KafkaPartition", "KafkaOffset"]
TWO_HOURS = 2 * 3600


def _staged(spark, source_dir, entity, load_ts):
    return stage_entity(fs.read(spark, source_dir, entity.source), entity, load_ts)


def _flight_airport(spark, source_dir, how, null_safe=False, load_ts=DEFAULT_LOAD_TS, code="DepartureAirportCode"):
    flights = _staged(spark, source_dir, fs.FLIGHT, load_ts)
    airports = _staged(spark, source_dir, fs.AIRPORT, load_ts)
    return build_link(flights, airports, [(code, "AirportCode")], "LinkFlightAirportHashKey",
                      ["HubFlightHashKey", "HubAirportHashKey"], LINK_COLUMNS, how=how, null_safe=null_safe,
                      broadcast=True)


def link_broadcast(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Inner link of flight messages to the (broadcast) airport table on the departure code."""
    return _flight_airport(spark, source_dir, "inner", load_ts=load_ts)


def link_left(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Link keeping flights whose departure airport is unknown or NULL."""
    return _flight_airport(spark, source_dir, "left", load_ts=load_ts)


def link_right(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Link keeping airports no flight departs from."""
    return _flight_airport(spark, source_dir, "right", load_ts=load_ts)


def link_full_outer(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Link keeping unmatched rows of both sides."""
    return _flight_airport(spark, source_dir, "outer", load_ts=load_ts)


def link_null_safe(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Inner link in which a NULL departure code matches a NULL airport code."""
    return _flight_airport(spark, source_dir, "inner", null_safe=True, load_ts=load_ts)


def link_flight_departure_airport(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS,
                                  root: str | None = None) -> DataFrame:
    """Build and store the flight-to-departure-airport link (null-safe), read back by name."""
    flights = _staged(spark, source_dir, fs.FLIGHT, load_ts)
    airports = _staged(spark, source_dir, fs.AIRPORT, load_ts)
    link = link_frame(fs.FLIGHT_DEPARTURE_AIRPORT, fs.FLIGHT_VAULT, {"Flight": flights, "Airport": airports})
    return store_table(link, fs.staging_layer(spark, "departure-link", root), fs.FLIGHT_DEPARTURE_AIRPORT.table)


def link_flight_arrival_airport(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS,
                                root: str | None = None) -> DataFrame:
    """Build and store the flight-to-arrival-airport link (plain equality), read back by name."""
    flights = _staged(spark, source_dir, fs.FLIGHT, load_ts)
    airports = _staged(spark, source_dir, fs.AIRPORT, load_ts)
    link = link_frame(fs.FLIGHT_ARRIVAL_AIRPORT, fs.FLIGHT_VAULT, {"Flight": flights, "Airport": airports})
    return store_table(link, fs.staging_layer(spark, "arrival-link", root), fs.FLIGHT_ARRIVAL_AIRPORT.table)


def _booking_flight_sides(spark, source_dir, load_ts):
    bookings = _staged(spark, source_dir, fs.BOOKING, load_ts)
    flights = _staged(spark, source_dir, fs.FLIGHT, load_ts).select(
        "HubFlightHashKey", LOAD_TIME, RECORD_SOURCE, *fs.FLIGHT_KEYS, "KafkaPartition", "KafkaOffset")
    return bookings, flights


def link_shuffle(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Bookings linked to every message of their flight: a sort-merge join, never broadcast."""
    bookings, flights = _booking_flight_sides(spark, source_dir, load_ts)
    pairs = [(k, k) for k in fs.FLIGHT_KEYS]
    return build_link(bookings, flights, pairs, "LinkBookingFlightHashKey", ["HubBookingHashKey", "HubFlightHashKey"],
                      BOOKING_LINK_COLUMNS, how="inner", broadcast=False)


def link_theta(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS,
               window_seconds: int = TWO_HOURS) -> DataFrame:
    """Bookings linked to messages of the same airline and flight number departing within two hours.

    The range is evaluated as an equi-join on (airline, number, time bucket)
    plus the exact band predicate, so no flight number pairs every booking
    with every date it flies.
    """
    bookings, flights = _booking_flight_sides(spark, source_dir, load_ts)
    b, f = band_join_sides(bookings, flights, "ScheduledDepartureTime", "ScheduledDepartureTime", window_seconds)

    def condition(left, right):
        lt, rt = left["ScheduledDepartureTime"], right["ScheduledDepartureTime"]
        return ((left["AirlineCode"] == right["AirlineCode"]) & (left["FlightNumber"] == right["FlightNumber"])
                & (left["_band"] == right["_band"])
                & (rt >= lt - F.expr(f"INTERVAL {window_seconds} SECONDS"))
                & (rt <= lt + F.expr(f"INTERVAL {window_seconds} SECONDS")))

    return build_link(b, f, condition, "LinkBookingFlightHashKey", ["HubBookingHashKey", "HubFlightHashKey"],
                      BOOKING_LINK_COLUMNS, how="inner", broadcast=False)


def link_semi_anti(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flight message labelled 'semi' if its departure airport exists, else 'anti'."""
    flights = fs.read(spark, source_dir, "flight").select(
        "KafkaPartition", "KafkaOffset", hash_key(*fs.FLIGHT_KEYS).alias("HubFlightHashKey"), "DepartureAirportCode")
    airports = fs.read(spark, source_dir, "airport").select("AirportCode")
    return semi_anti_split(flights, airports, "DepartureAirportCode", "AirportCode")


def link_multiway(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Each flight message linked to its flight, both airports and its airline at once."""
    flights = fs.read(spark, source_dir, "flight").select(
        hash_key(*fs.FLIGHT_KEYS).alias("HubFlightHashKey"), load_time_literal(load_ts).alias(LOAD_TIME),
        F.lit(fs.FLIGHT_SOURCE).alias(RECORD_SOURCE), "AirlineCode", "DepartureAirportCode", "ArrivalAirportCode",
        "KafkaPartition", "KafkaOffset")
    airports = fs.read(spark, source_dir, "airport").select("AirportCode")
    departure = airports.select(F.col("AirportCode").alias("_dep_code"),
                                hash_key("AirportCode").alias("HubDepartureAirportHashKey"))
    arrival = airports.select(F.col("AirportCode").alias("_arr_code"),
                              hash_key("AirportCode").alias("HubArrivalAirportHashKey"))
    airline = fs.read(spark, source_dir, "airline").select(F.col("AirlineCode").alias("_airline_code"),
                                                           hash_key("AirlineCode").alias("HubAirlineHashKey"))
    parent_keys = ["HubFlightHashKey", "HubDepartureAirportHashKey", "HubArrivalAirportHashKey", "HubAirlineHashKey"]
    return chain_links(
        flights,
        [(departure, [("DepartureAirportCode", "_dep_code")]), (arrival, [("ArrivalAirportCode", "_arr_code")]),
         (airline, [("AirlineCode", "_airline_code")])],
        "LinkFlightRouteHashKey", parent_keys,
        ["LinkFlightRouteHashKey", LOAD_TIME, RECORD_SOURCE, *parent_keys, "KafkaPartition", "KafkaOffset"],
    )


def _booking_link_keys(bookings: DataFrame) -> DataFrame:
    return bookings.withColumns({
        "HubBookingHashKey": hash_key("BookingRef"),
        "HubFlightHashKey": hash_key(*fs.FLIGHT_KEYS),
    }).withColumn("LinkBookingFlightHashKey", hash_key("HubBookingHashKey", "HubFlightHashKey"))


def link_satellite(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """Descriptive booking columns attached to the booking-to-flight link."""
    keyed = _booking_link_keys(fs.read(spark, source_dir, "booking"))
    return keyed.select("LinkBookingFlightHashKey", load_time_literal(load_ts).alias(LOAD_TIME),
                        F.lit(fs.BOOKING_SOURCE).alias(RECORD_SOURCE),
                        "Passengers", "FareAmount", "Currency", "CabinClass", "Channel")


def link_orphan_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking-to-flight link rows whose flight key occurs in no flight message."""
    keyed = _booking_link_keys(fs.read(spark, source_dir, "booking"))
    hub_keys = fs.read(spark, source_dir, "flight").select(hash_key(*fs.FLIGHT_KEYS).alias("HubFlightHashKey")).distinct()
    orphans = keyed.join(hub_keys, "HubFlightHashKey", "left_anti")
    return orphans.select("BookingId", "LinkBookingFlightHashKey", "HubFlightHashKey", *fs.FLIGHT_KEYS)


def bridge_booking_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each booking with its flight and that flight's current departure and arrival airport keys.

    A bridge for route reporting: the airports come from the flight's latest
    message, so a changed gate or diversion moves the booking with it.
    Bookings of flights the feed never sent keep NULL airport keys.
    """
    keyed = _booking_link_keys(fs.read(spark, source_dir, "booking"))
    current = flight_current_status(spark, source_dir).select(
        "HubFlightHashKey", "DepartureAirportCode", "ArrivalAirportCode", F.lit(True).alias("_known"))
    joined = keyed.select("BookingId", "LinkBookingFlightHashKey", "HubBookingHashKey", "HubFlightHashKey").join(
        current, "HubFlightHashKey", "left")
    return joined.select(
        "BookingId", "LinkBookingFlightHashKey", "HubBookingHashKey", "HubFlightHashKey",
        F.when(F.col("_known"), hash_key("DepartureAirportCode")).alias("HubDepartureAirportHashKey"),
        F.when(F.col("_known"), hash_key("ArrivalAirportCode")).alias("HubArrivalAirportHashKey"),
        "DepartureAirportCode", "ArrivalAirportCode")
