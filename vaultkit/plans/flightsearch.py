"""The flight-search warehouse: its sources, entities and links.

Airports come from the catalog database, flights from the message bus,
bookings from the search front end, airlines from a reference table and a
second airport feed from a partner. Column names keep the sources' spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultkit.plans.model import Entity, LinkSpec, Model
from vaultkit.session import new_run_dir
from vaultkit.sources.catalog import Layer
from vaultkit.sources.files import read_source

# Record sources, as each system names itself.
AIRPORT_SOURCE = "FlightSearchDb.dbo.Airport"
FLIGHT_SOURCE = "Kafka"
BOOKING_SOURCE = "FlightSearchDb.dbo.Booking"
AIRLINE_SOURCE = "FlightSearchDb.dbo.Airline"
PARTNER_SOURCE = "PartnerFeed.airports"

STAGING_DATABASE = "bds"
ENTERPRISE_DATABASE = "bde"

AIRPORT_ATTRIBUTES = ("AiportName", "IANATimeZone", "LocationId", "City", "State", "PostalCode", "CountryCode")
FLIGHT_KEYS = ("AirlineCode", "FlightNumber", "ScheduledDepartureTime")
FLIGHT_ORDER = ("IngestTime", "KafkaPartition", "KafkaOffset")
FLIGHT_STATUS_ATTRIBUTES = ("AirlineName", "DepartureAirportCode", "ArrivalAirportCode", "ScheduleArrivalTime",
                            "FlightStatus")

AIRPORT = Entity(
    name="Airport", source="airport", record_source=AIRPORT_SOURCE,
    keys=("AirportCode",), attributes=AIRPORT_ATTRIBUTES,
)

FLIGHT = Entity(
    name="Flight", source="flight", record_source=FLIGHT_SOURCE, keys=FLIGHT_KEYS,
    attributes=("FlightId", "AirlineName", "DepartureAirportCode", "ArrivalAirportCode",
                "ScheduledDepartureTime", "ScheduleArrivalTime"),
)

BOOKING = Entity(
    name="Booking", source="booking", record_source=BOOKING_SOURCE, keys=("BookingRef",),
    attributes=("BookingId", "AirlineCode", "FlightNumber", "ScheduledDepartureTime", "BookedAt", "Channel",
                "Passengers", "FareAmount", "Currency", "CabinClass"),
)

AIRLINE = Entity(
    name="Airline", source="airline", record_source=AIRLINE_SOURCE, keys=("AirlineCode",),
    attributes=("AirlineName", "CountryCode", "Alliance", "IsActive"),
)

# Each flight message linked to its departure airport; NULL codes match each other.
FLIGHT_DEPARTURE_AIRPORT = LinkSpec(
    table="linkFlightAirport", hash_key="LinkFlightAirportHashKey", left="Flight", right="Airport",
    on=(("DepartureAirportCode", "AirportCode"),), null_safe=True,
    columns=("AirlineCode", "FlightNumber", "ScheduledDepartureTime", "AirportCode"),
)

FLIGHT_ARRIVAL_AIRPORT = LinkSpec(
    table="linkFlightArrivalAirport", hash_key="LinkFlightArrivalAirportHashKey", left="Flight", right="Airport",
    on=(("ArrivalAirportCode", "AirportCode"),),
    columns=("AirlineCode", "FlightNumber", "ScheduledDepartureTime", "AirportCode"),
)

FLIGHT_VAULT = Model(entities=(AIRPORT, FLIGHT), links=(FLIGHT_DEPARTURE_AIRPORT,))

# The declarative description of the whole flight-search model.
FLIGHT_SEARCH_DESCRIPTION = {
    "entities": [
        {"name": "Airport", "source": "airport", "record_source": AIRPORT_SOURCE,
         "keys": ["AirportCode"], "attributes": list(AIRPORT_ATTRIBUTES)},
        {"name": "Flight", "source": "flight", "record_source": FLIGHT_SOURCE, "keys": list(FLIGHT_KEYS),
         "attributes": list(FLIGHT.attributes)},
        {"name": "Booking", "source": "booking", "record_source": BOOKING_SOURCE, "keys": ["BookingRef"],
         "attributes": list(BOOKING.attributes)},
        {"name": "Airline", "source": "airline", "record_source": AIRLINE_SOURCE, "keys": ["AirlineCode"],
         "attributes": list(AIRLINE.attributes)},
        {"name": "PartnerAirport", "source": "partner_airport", "record_source": PARTNER_SOURCE,
         "keys": ["AirportCode"], "hash_key": "HubAirportHashKey", "hub_table": "HubPartnerAirport",
         "attributes": ["AiportName", "City", "CountryCode", "Location", "Aliases", "UpdatedAt"]},
    ],
    "links": [
        {"table": "linkFlightAirport", "hash_key": "LinkFlightAirportHashKey", "left": "Flight", "right": "Airport",
         "on": [["DepartureAirportCode", "AirportCode"]], "null_safe": True,
         "columns": ["AirlineCode", "FlightNumber", "ScheduledDepartureTime", "AirportCode"]},
        {"table": "linkFlightArrivalAirport", "hash_key": "LinkFlightArrivalAirportHashKey", "left": "Flight",
         "right": "Airport", "on": [["ArrivalAirportCode", "AirportCode"]],
         "columns": ["AirlineCode", "FlightNumber", "ScheduledDepartureTime", "AirportCode"]},
        {"table": "linkFlightAirline", "hash_key": "LinkFlightAirlineHashKey", "left": "Flight", "right": "Airline",
         "on": [["AirlineCode", "AirlineCode"]], "columns": ["FlightNumber", "ScheduledDepartureTime", "AirlineCode"]},
        {"table": "linkBookingFlight", "hash_key": "LinkBookingFlightHashKey", "left": "Booking", "right": "Flight",
         "on": [["AirlineCode", "AirlineCode"], ["FlightNumber", "FlightNumber"],
                ["ScheduledDepartureTime", "ScheduledDepartureTime"]],
         "broadcast": False, "columns": ["BookingRef", "BookingId", "KafkaPartition", "KafkaOffset"]},
    ],
}


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name)


def _layer(spark: SparkSession, database: str, purpose: str, root: str | None, folder: str | None = None) -> Layer:
    """A layer under ``root``, or in a new folder with a database of its own.

    A table name belongs to one root, so runs that bring no root mustn't share a database.
    """
    if root:
        return Layer(root, database)
    folder = folder or new_run_dir(spark, purpose)
    return Layer(folder, f"{database}_{folder.rstrip('/').rsplit('-', 1)[-1]}")


def staging_layer(spark: SparkSession, purpose: str, root: str | None = None, folder: str | None = None) -> Layer:
    """The staging layer under ``root``, or one of its own in ``folder`` or a new folder."""
    return _layer(spark, STAGING_DATABASE, purpose, root, folder)


def enterprise_layer(spark: SparkSession, purpose: str, root: str | None = None) -> Layer:
    """The enterprise layer under ``root``, or one of its own in a new folder."""
    return _layer(spark, ENTERPRISE_DATABASE, purpose, root)
