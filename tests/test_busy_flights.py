"""Flights with very many messages, and counts of flights over any period."""

import glob
import shutil

import pytest
from pyspark.sql import functions as F

from tests.rowsets import SOURCE_TABLES, compare
from vaultkit.plans import audit_jobs, history_jobs, sql
from vaultkit.plans import flightsearch as fs


@pytest.mark.parametrize("job", [history_jobs.effectivity_satellite_departure, history_jobs.codeshare_multi_active_satellite,
                                 history_jobs.flight_status_pit_hourly])
def test_one_flight_with_half_of_all_messages_in_one_hour(spark, data_dir, scratch, job):
    # Made-up feed: every other message becomes one of the same flight, minutes apart at most.
    flights = spark.read.parquet(f"{data_dir}/sf0.001/flight.parquet")
    hot = F.pmod(F.hash("KafkaPartition", "KafkaOffset"), F.lit(2)) == 0
    same = {"AirlineCode": F.lit("ZZ"), "FlightNumber": F.lit(1), "ScheduledDepartureTime": F.lit("2024-03-01 10:00:00").cast("timestamp_ntz"),
            "IngestTime": F.lit("2024-03-01 08:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.pmod(F.col("KafkaOffset"), F.lit(3600)))}
    flights.withColumns({c: F.when(hot, v).otherwise(F.col(c)) for c, v in same.items()}).coalesce(1).write.parquet(f"{scratch}/made")
    for table in set(SOURCE_TABLES) - {"flight"}:
        shutil.copy(f"{data_dir}/sf0.001/{table}.parquet", f"{scratch}/{table}.parquet")
    shutil.copy(glob.glob(f"{scratch}/made/*.parquet")[0], f"{scratch}/flight.parquet")
    assert compare(job(spark, scratch), scratch, sql.load(job.__name__)) is None


def test_flights_of_any_period(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.01"
    got = {(r.FromMonth, r.ToMonth): r.ApproxFlights for r in audit_jobs.flight_keys_any_period(spark, source, scratch).collect()}
    seen = spark.read.parquet(f"{source}/flight.parquet").select(
        F.struct(*fs.FLIGHT_KEYS).alias("key"), F.to_date("IngestTime").alias("day")).where("day is not null").distinct().toPandas()
    seen["key"], seen["day"] = seen.key.map(str), seen.day.map(str)
    months = sorted(set(seen.day.str[:7]))
    assert sorted(got) == [(a, b) for a in months for b in months if a <= b]
    for (a, b), estimate in got.items():
        exact = seen[seen.day.str[:7].between(a, b)].key.nunique()
        assert abs(estimate - exact) <= 0.05 * exact
    daily = spark.table(fs.staging_layer(spark, "flight-summaries", scratch).name("FlightKeysPerDay"))
    days = sorted(set(seen.day))
    for a, b in ((days[3], days[3]), (days[5], days[-9])):
        exact = seen[seen.day.between(a, b)].key.nunique()
        assert abs(audit_jobs.flights_between(daily, a, b) - exact) <= max(1, 0.05 * exact)
