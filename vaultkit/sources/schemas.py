"""Declared schemas of the flight-search sources.

Reading with a declared schema keeps a malformed file from silently changing
types; a file whose columns do not fit fails the read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STRING, INT, BIGINT, TS = StringType(), IntegerType(), LongType(), TimestampNTZType()

_AIRPORT_FIELDS = (
    ("AirportCode", STRING), ("AiportName", STRING), ("IANATimeZone", STRING), ("LocationId", INT),
    ("City", STRING), ("State", STRING), ("PostalCode", STRING), ("CountryCode", STRING),
)

AIRPORT = _schema(*_AIRPORT_FIELDS)

AIRPORT_REVISION = _schema(*_AIRPORT_FIELDS, ("ExtractedAt", TS), ("BatchId", INT))

PARTNER_AIRPORT = _schema(
    ("AirportCode", STRING), ("AiportName", STRING), ("City", STRING), ("CountryCode", STRING),
    ("Location", _schema(("Latitude", DoubleType()), ("Longitude", DoubleType()), ("ElevationFt", INT))),
    ("Aliases", ArrayType(STRING, True)), ("UpdatedAt", TS),
)

AIRLINE = _schema(
    ("AirlineCode", STRING), ("AirlineName", STRING), ("CountryCode", STRING), ("Alliance", STRING),
    ("IsActive", BooleanType()),
)

FLIGHT = _schema(
    ("FlightId", BIGINT), ("AirlineCode", STRING), ("FlightNumber", INT), ("AirlineName", STRING),
    ("DepartureAirportCode", STRING), ("ArrivalAirportCode", STRING),
    ("ScheduledDepartureTime", TS), ("ScheduleArrivalTime", TS),
    ("FlightStatus", STRING), ("ActualDepartureText", STRING), ("PayloadBytes", BIGINT),
    ("EventTime", TS), ("IngestTime", TS), ("KafkaPartition", INT), ("KafkaOffset", BIGINT),
    ("Aircraft", _schema(("Type", STRING), ("Seats", INT))),
    ("Codeshares", ArrayType(STRING, True)), ("Remarks", STRING),
)

BOOKING = _schema(
    ("BookingId", BIGINT), ("BookingRef", STRING), ("AirlineCode", STRING), ("FlightNumber", INT),
    ("ScheduledDepartureTime", TS), ("BookedAt", TS), ("Channel", STRING), ("Passengers", INT),
    ("FareAmount", DecimalType(12, 2)), ("Currency", STRING), ("CabinClass", STRING),
)

SOURCES = {
    "airport": AIRPORT,
    "airport_revision": AIRPORT_REVISION,
    "partner_airport": PARTNER_AIRPORT,
    "airline": AIRLINE,
    "flight": FLIGHT,
    "booking": BOOKING,
}
