"""Link joins: modes, NULL-safe matching, broadcast bounds, band joins, the example model."""

import datetime as dt
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from vaultkit.operators.links import band_join_sides, build_link, fits_broadcast, semi_anti_split
from vaultkit.plans import flightsearch as fs
from vaultkit.plans.model import load_model, stage_entity
from vaultkit.sources.catalog import Layer

AIRPORTS = [("JFK", "Kennedy", "America/New_York", 1, "New York", "NY", "11430", "US"),
            ("LAX", "Los Angeles", "America/Los_Angeles", 2, "Los Angeles", "CA", "90045", "US"),
            ("SCL", "Santiago", "America/Santiago", 3, "Santiago", None, None, "CL"),
            (None, "Unknown", None, 4, None, None, None, None)]
T = dt.datetime
FLIGHTS = [(1, "AA", 100, "Alpha", "JFK", "LAX", T(2020, 1, 2, 3, 4, 5), T(2020, 1, 2, 9)),
           (2, "AA", 100, "Alpha", "JFK", "LAX", T(2020, 1, 2, 3, 4, 5), T(2020, 1, 2, 9, 30)),
           (3, "BB", 7, "Bravo", "LAX", "JFK", T(2020, 1, 2, 10), T(2020, 1, 2, 15)),
           (4, "CC", 9, "Charlie", "ORD", "JFK", T(2020, 1, 3, 8), T(2020, 1, 3, 10)),
           (5, "CC", 11, "Charlie", None, "LAX", T(2020, 1, 3, 12), None)]


@pytest.fixture()
def sides(spark):
    airport = spark.createDataFrame(AIRPORTS, "AirportCode string, AiportName string, IANATimeZone string, LocationId int, "
                                              "City string, State string, PostalCode string, CountryCode string")
    flight = spark.createDataFrame(FLIGHTS, "FlightId bigint, AirlineCode string, FlightNumber int, AirlineName string, "
                                            "DepartureAirportCode string, ArrivalAirportCode string, "
                                            "ScheduledDepartureTime timestamp_ntz, ScheduleArrivalTime timestamp_ntz")
    return stage_entity(flight, fs.FLIGHT), stage_entity(airport, fs.AIRPORT)


COLUMNS = ["LinkFlightAirportHashKey", "LoadDateTime", "ResourceSource", "HubFlightHashKey", "HubAirportHashKey",
           "AirlineCode", "FlightNumber", "ScheduledDepartureTime", "AirportCode"]


def link(left, right, how, null_safe, broadcast=True, **kw):
    cols = COLUMNS if how not in ("left_semi", "left_anti") else ["LinkFlightAirportHashKey", "HubFlightHashKey"]
    parents = ["HubFlightHashKey", "HubAirportHashKey"] if how not in ("left_semi", "left_anti") else ["HubFlightHashKey"]
    return build_link(left, right, [("DepartureAirportCode", "AirportCode")], "LinkFlightAirportHashKey", parents, cols,
                      how=how, null_safe=null_safe, broadcast=broadcast, **kw)


@pytest.mark.parametrize("null_safe,expected", [(False, [3, 5, 5, 7, 3, 2]), (True, [4, 5, 5, 6, 4, 1])])
@pytest.mark.parametrize("broadcast", [True, False, None])
def test_join_modes_row_counts(sides, null_safe, expected, broadcast):
    flight, airport = sides
    got = [link(flight, airport, how, null_safe, broadcast).count()
           for how in ("inner", "left", "right", "outer", "left_semi", "left_anti")]
    assert got == expected


def test_outer_link_audit_columns_come_from_the_present_side(sides):
    flight, airport = sides
    rows = link(flight, airport, "outer", False).collect()
    airport_only = [r for r in rows if r["HubFlightHashKey"] is None]
    assert {r["AirportCode"] for r in airport_only} == {"SCL", None}
    assert all(r["ResourceSource"] == fs.AIRPORT_SOURCE and r["LoadDateTime"] is not None for r in airport_only)
    flight_only = [r for r in rows if r["HubAirportHashKey"] is None]
    assert all(r["ResourceSource"] == "Kafka" for r in flight_only)
    # An unmatched row's link key hashes the present side alone.
    for r in flight_only:
        assert r["LinkFlightAirportHashKey"] == hashlib.md5(r["HubFlightHashKey"].encode()).hexdigest()


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_below_the_bound(spark, sides):
    flight, airport = sides
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan_text(link(flight, airport, "inner", True, broadcast=True))
        over = link(flight, airport, "inner", True, broadcast=True, max_broadcast_rows=2)
        assert "BroadcastHashJoin" not in plan_text(over) and over.count() == 4
        assert "SortMergeJoin" in plan_text(link(flight, airport, "inner", False, broadcast=False))
        right = link(flight, airport, "right", False, broadcast=True)
        assert "BroadcastHashJoin" in plan_text(right) and right.count() == 5
        heavy = link(flight, airport, "inner", True, broadcast=True, max_broadcast_bytes=10)
        assert "BroadcastHashJoin" not in plan_text(heavy)
        assert sorted(map(tuple, heavy.collect())) == sorted(map(tuple, link(flight, airport, "inner", True).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_broadcast_bound_counts_rows_and_bytes(spark):
    # Made-up rows: a few short ones and one long free-text remark.
    small = spark.createDataFrame([(1, "a"), (2, "b")], "id int, note string")
    wide = small.unionByName(spark.createDataFrame([(3, "x" * 5000)], "id int, note string"))
    assert fits_broadcast(small, max_rows=2, max_bytes=100)
    assert not fits_broadcast(small, max_rows=1)
    assert fits_broadcast(wide, max_rows=3) and not fits_broadcast(wide, max_rows=3, max_bytes=4096)
    assert fits_broadcast(small.limit(0), max_rows=0)
    assert fits_broadcast(small.select(F.col("id"), F.col("id")), max_rows=2)


def test_semi_anti_split_matches_join_types(sides):
    flight, airport = sides
    split = semi_anti_split(flight, airport, "DepartureAirportCode", "AirportCode")
    sides_by_id = {r["FlightId"]: r["side"] for r in split.collect()}
    semi = {r["FlightId"] for r in flight.join(airport, flight["DepartureAirportCode"] == airport["AirportCode"], "left_semi").collect()}
    assert {k for k, v in sides_by_id.items() if v == "semi"} == semi
    assert len(sides_by_id) == 5


def test_band_join_equals_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    left = [(i, rng.choice("AB"), base + dt.timedelta(minutes=rng.randint(0, 600))) for i in range(60)]
    right = [(j, rng.choice("AB"), base + dt.timedelta(minutes=rng.randint(0, 600))) for j in range(60)]
    right.append((999, "A", None))  # a NULL time never matches
    lf = spark.createDataFrame(left, "lid int, k string, t timestamp_ntz")
    rf = spark.createDataFrame(right, "rid int, k string, t timestamp_ntz")
    width = 7200
    lb, rb = band_join_sides(lf, rf, "t", "t", width)
    cond = ((lb["k"] == rb["k"]) & (lb["_band"] == rb["_band"])
            & (rb["t"] >= lb["t"] - F.expr("INTERVAL 7200 SECONDS")) & (rb["t"] <= lb["t"] + F.expr("INTERVAL 7200 SECONDS")))
    got = sorted((r["lid"], r["rid"]) for r in lb.join(rb, cond).select("lid", "rid").collect())
    expected = sorted((a, b) for a, ka, ta in left for b, kb, tb in right
                      if ka == kb and tb is not None and abs((tb - ta).total_seconds()) <= width)
    assert got == expected


def test_example_model_loads_five_tables(spark, sides, scratch):
    flight, airport = sides
    sources = {"airport": flight.sparkSession.createDataFrame(AIRPORTS, airport.drop(
        "HubAirportHashKey", "LoadDateTime", "ResourceSource").schema),
        "flight": flight.drop("HubFlightHashKey", "LoadDateTime", "ResourceSource")}
    tables = load_model(fs.FLIGHT_VAULT, lambda n: sources[n], Layer(scratch, "bds_model_test"), "2024-02-01 00:00:00")
    counts = {name: df.count() for name, df in tables.items()}
    assert counts == {"HubAirport": 4, "SatelliteAirport": 4, "HubFlight": 5, "SatelliteFlight": 5, "linkFlightAirport": 4}
    assert tables["SatelliteAirport"].columns == ["HubAirportHashKey", "LoadDateTime", "ResourceSource", *fs.AIRPORT_ATTRIBUTES]
    assert tables["linkFlightAirport"].columns == COLUMNS
    loads = {r[0] for name, df in tables.items() for r in df.select("LoadDateTime").distinct().collect()}
    assert loads == {dt.datetime(2024, 2, 1)}
