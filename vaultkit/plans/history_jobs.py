"""History jobs: unique hubs, change-driven satellites and views over their history.

The airport satellite is loaded from the daily revision extracts, bookings are
tracked per record locator and flights per business key. Rows at one key and
load time are cut to the one with the smallest attribute text, so results do
not depend on file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultkit.functions.audit import DEFAULT_LOAD_TS, LOAD_TIME, RECORD_SOURCE, load_time_literal
from vaultkit.functions.hashing import attribute_hash, attribute_text, hash_key
from vaultkit.operators.history import (
    MARKER,
    as_of,
    as_of_each,
    daily_points_in_time,
    hourly_points_in_time,
    first_by,
    last_by,
    load_satellite_batch,
    satellite_history as change_history,
    versions,
    with_validity,
)
from vaultkit.operators.sequence import RANGE, in_ranges, keep_changes, time_bucket, with_latest, with_neighbor
from vaultkit.plans import flightsearch as fs
from vaultkit.plans.incremental import append_new_keys
from vaultkit.session import fixed
from vaultkit.sources.catalog import layer_table, store_table

AIRPORT_KEY = fs.AIRPORT.hash_key
FLIGHT_KEY = fs.FLIGHT.hash_key
BOOKING_KEY = fs.BOOKING.hash_key
AIRPORT_ATTRS = list(fs.AIRPORT_ATTRIBUTES)
SAT_AIRPORT_COLUMNS = [AIRPORT_KEY, LOAD_TIME, RECORD_SOURCE, *AIRPORT_ATTRS]
HUB_FLIGHT_COLUMNS = [FLIGHT_KEY, LOAD_TIME, RECORD_SOURCE, *fs.FLIGHT_KEYS]
MESSAGE_ORDER = list(fs.FLIGHT_ORDER)
BOOKING_ATTRS = ["AirlineCode", "FlightNumber", "ScheduledDepartureTime", "Channel", "Passengers", "FareAmount",
                 "Currency", "CabinClass"]


# ---------------------------------------------------------------- flight hub

def flight_hub_rows(flight: DataFrame) -> DataFrame:
    """Each flight message as a hub row whose load time is its ingest time."""
    return flight.select(hash_key(*fs.FLIGHT_KEYS).alias(FLIGHT_KEY), F.col("IngestTime").alias(LOAD_TIME),
                         F.lit(fs.FLIGHT_SOURCE).alias(RECORD_SOURCE), *fs.FLIGHT_KEYS, "KafkaPartition", "KafkaOffset")


def unique_hub(rows: DataFrame) -> DataFrame:
    """One row per flight key: the earliest by load time, record source, partition, offset."""
    return first_by(rows, [FLIGHT_KEY], [LOAD_TIME, RECORD_SOURCE, "KafkaPartition", "KafkaOffset"], HUB_FLIGHT_COLUMNS)


def hub_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flight hub reduced to one row per business key; the earliest load wins."""
    return unique_hub(flight_hub_rows(fs.read(spark, source_dir, "flight")))


def insert_only_load(spark: SparkSession, source_dir: str, cutoff: str = "2024-07-01 00:00:00",
                     root: str | None = None) -> DataFrame:
    """Store the hub of messages ingested before ``cutoff``, then append only new keys of the rest.

    Returns the rows appended; loading the same batch again appends nothing.
    """
    rows = flight_hub_rows(fs.read(spark, source_dir, "flight"))
    layer = fs.staging_layer(spark, "insert-only", root)
    boundary = F.lit(cutoff).cast("timestamp_ntz")
    store_table(unique_hub(rows.where(F.col(LOAD_TIME) < boundary)), layer, fs.FLIGHT.hub_table)
    batch = unique_hub(rows.where(F.col(LOAD_TIME) >= boundary))
    return append_new_keys(batch, layer, fs.FLIGHT.hub_table, FLIGHT_KEY)


# ---------------------------------------------------------- airport satellite

def airport_revision_rows(revision: DataFrame) -> DataFrame:
    """Revision extracts as satellite rows: key, load time = extract time, attributes."""
    return revision.select(hash_key("AirportCode").alias(AIRPORT_KEY), F.col("ExtractedAt").alias(LOAD_TIME),
                           *AIRPORT_ATTRS, "AirportCode", "BatchId")


def airport_history(spark: SparkSession, source_dir: str, carry=()) -> DataFrame:
    """The airport satellite history with its change marker, before the final projection."""
    rows = airport_revision_rows(fs.read(spark, source_dir, "airport_revision"))
    return change_history(rows, AIRPORT_KEY, LOAD_TIME, AIRPORT_ATTRS, carry).withColumn(
        RECORD_SOURCE, F.lit(fs.AIRPORT_SOURCE))


def satellite_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airport satellite built from repeated extracts, a row only when attributes change."""
    return airport_history(spark, source_dir).select(*SAT_AIRPORT_COLUMNS)


def snapshot_as_of(spark: SparkSession, source_dir: str, ts: str = "2024-01-15 00:00:00") -> DataFrame:
    """Each airport's satellite row in force at ``ts``."""
    return as_of(airport_history(spark, source_dir), AIRPORT_KEY, LOAD_TIME, ts, SAT_AIRPORT_COLUMNS)


def dimension_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airport history as a type-2 dimension with half-open validity periods."""
    h = airport_history(spark, source_dir, carry=["AirportCode"])
    return with_validity(h, AIRPORT_KEY, LOAD_TIME).select(
        AIRPORT_KEY, "AirportCode", *AIRPORT_ATTRS, "ValidFrom", "ValidTo", "IsCurrent")


def pit_airport_daily(spark: SparkSession, source_dir: str, last_day: str = "2024-12-31") -> DataFrame:
    """For each airport key and day, the load time of the satellite row in force at the day's end."""
    return daily_points_in_time(airport_history(spark, source_dir), AIRPORT_KEY, LOAD_TIME, last_day)


def late_satellite_rows(spark: SparkSession, source_dir: str, first_new_batch: int = 365,
                        root: str | None = None) -> DataFrame:
    """Load the batches from ``first_new_batch`` on into the stored airport satellite.

    Newer changed rows are appended; rows at or before their key's latest
    stored load time are written to a side table and returned.
    """
    rows = airport_revision_rows(fs.read(spark, source_dir, "airport_revision"))
    layer = fs.staging_layer(spark, "late-rows", root)
    earlier = change_history(rows.where(F.col("BatchId") < first_new_batch), AIRPORT_KEY, LOAD_TIME, AIRPORT_ATTRS)
    stored = store_table(earlier.withColumn(RECORD_SOURCE, F.lit(fs.AIRPORT_SOURCE)).select(*SAT_AIRPORT_COLUMNS),
                         layer, fs.AIRPORT.satellite_table)
    batch = rows.where(F.col("BatchId") >= first_new_batch)
    new_rows, late = load_satellite_batch(stored, batch, AIRPORT_KEY, LOAD_TIME, AIRPORT_ATTRS)
    late_table = store_table(
        late.select(AIRPORT_KEY, "AirportCode", "LocationId", F.col(LOAD_TIME).alias("ExtractedAt"), "BatchId"),
        layer, fs.AIRPORT.satellite_table + "Late")
    new_fixed = fixed(new_rows.withColumn(RECORD_SOURCE, F.lit(fs.AIRPORT_SOURCE)).select(*SAT_AIRPORT_COLUMNS))
    store_table(new_fixed, layer, fs.AIRPORT.satellite_table, mode="append")
    return late_table


def batch_fold(rows: DataFrame, key: str, load_time: str, batch: str, attributes: list[str]) -> DataFrame:
    """The satellite that loading ``rows`` batch by batch, in batch order, would store.

    Per batch, rows at or before the key's latest stored load time are late
    and dropped; the rest are stored when they differ from the previous row.
    The stored rows equal the changes along the non-late rows in (batch, load
    time) order, and a row is late when its load time is at or before the
    latest stored load time of earlier batches. That circular definition only
    looks backwards in batch order, so iterating it from a first guess fixes
    at least one more batch per round and stops at the exact answer. Each
    round cuts lineage through the shared folder.
    """
    text_rows = _per_batch_versions(rows, key, load_time, batch, attributes)
    prior = Window.partitionBy(key).orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    # First guess: late when at or before any earlier batch's rows.
    seen = text_rows.groupBy(key, batch).agg(F.max(load_time).alias("_mx"))
    bound = seen.select(key, batch, F.max("_mx").over(prior).alias("_bound"))
    state = fixed(text_rows.join(bound, [key, batch], "left").select(
        *text_rows.columns, F.coalesce(F.col(load_time) <= F.col("_bound"), F.lit(False)).alias("_late")))
    while True:
        stored = keep_changes(state.where(~F.col("_late")), [key], [batch, load_time], MARKER, F.col(batch))
        per_batch = stored.groupBy(key, batch).agg(F.max(load_time).alias("_mx"))
        pairs = state.select(key, batch).distinct().join(per_batch, [key, batch], "full")
        bound = pairs.select(key, batch, F.max("_mx").over(prior).alias("_bound"))
        nxt = fixed(state.drop("_late").join(bound, [key, batch], "left").select(
            *text_rows.columns, F.coalesce(F.col(load_time) <= F.col("_bound"), F.lit(False)).alias("_late")))
        changed = nxt.join(state.select(key, batch, load_time, F.col("_late").alias("_was")), [key, batch, load_time]) \
            .where(F.col("_late") != F.col("_was")).limit(1).count()
        state = nxt
        if changed == 0:
            return keep_changes(state.where(~F.col("_late")), [key], [batch, load_time], MARKER, F.col(batch)).drop("_late")


def _per_batch_versions(rows: DataFrame, key: str, load_time: str, batch: str, attributes: list[str]) -> DataFrame:
    """One row per key, batch and load time: the smallest attribute text, with its hash."""
    text = attribute_text(attributes)
    picked = rows.groupBy(key, batch, load_time).agg(
        F.min(F.struct(text.alias("_t"), *[F.col(a) for a in attributes])).alias("_v"))
    return picked.select(key, batch, load_time, *[F.col(f"_v.{a}").alias(a) for a in attributes],
                         F.md5(F.col("_v._t")).alias(MARKER))


def satellite_daily_batches(spark: SparkSession, source_dir: str, root: str | None = None, up_to: int | None = None) -> DataFrame:
    """The airport satellite after loading the revision extracts one daily batch at a time.

    Only batches after the last finished one are loaded (to ``up_to``, if given),
    each key starting from its latest stored row. A run writes a partition named
    for the batch it started after and then notes the last one it finished, so a
    run that stopped halfway is replaced and a rerun without new batches writes nothing.
    """
    layer = fs.staging_layer(spark, "daily-batches", root)
    table, log = fs.AIRPORT.satellite_table, fs.AIRPORT.satellite_table + "Batches"
    notes, stored = layer_table(spark, layer, log), layer_table(spark, layer, table)
    last = -1 if notes is None else notes.agg(F.max("BatchId")).first()[0]
    rows = airport_revision_rows(fs.read(spark, source_dir, "airport_revision")).where(F.col("BatchId") > last)
    rows = rows if up_to is None else rows.where(F.col("BatchId") <= up_to)
    newest = rows.agg(F.max("BatchId")).first()[0]
    if newest is not None or stored is None:
        if stored is not None:
            known = last_by(stored.where(F.col("AfterBatch") < last), [AIRPORT_KEY], [LOAD_TIME], [LOAD_TIME, *AIRPORT_ATTRS])
            rows = rows.unionByName(known.withColumn("BatchId", F.lit(last)), allowMissingColumns=True)
        folded = batch_fold(rows, AIRPORT_KEY, LOAD_TIME, "BatchId", AIRPORT_ATTRS).where(F.col("BatchId") > last)
        new = folded.withColumns({RECORD_SOURCE: F.lit(fs.AIRPORT_SOURCE), "AfterBatch": F.lit(last)})
        store_table(fixed(new.select(*SAT_AIRPORT_COLUMNS, "BatchId", "AfterBatch")), layer, table, "overwrite_partitions", ["AfterBatch"])
        if newest is not None:
            store_table(spark.createDataFrame([(newest,)], "BatchId int"), layer, log, mode="append")
    return layer_table(spark, layer, table).select(*SAT_AIRPORT_COLUMNS)


# ------------------------------------------------------------ other histories

def booking_satellite_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change history of bookings per record locator."""
    booking = fs.read(spark, source_dir, "booking")
    rows = booking.select(hash_key("BookingRef").alias(BOOKING_KEY), F.col("BookedAt").alias(LOAD_TIME), *BOOKING_ATTRS)
    h = change_history(rows, BOOKING_KEY, LOAD_TIME, BOOKING_ATTRS)
    return h.select(BOOKING_KEY, LOAD_TIME, F.lit(fs.BOOKING_SOURCE).alias(RECORD_SOURCE), *BOOKING_ATTRS)


def flight_current_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flight's latest known state: its last message by ingest time, partition, offset."""
    flight = fs.read(spark, source_dir, "flight").withColumn(FLIGHT_KEY, hash_key(*fs.FLIGHT_KEYS))
    state = ["AirlineName", "DepartureAirportCode", "ArrivalAirportCode", "ScheduleArrivalTime", "FlightStatus"]
    latest = last_by(flight, [FLIGHT_KEY], MESSAGE_ORDER, [*fs.FLIGHT_KEYS, *state, "IngestTime"])
    return latest.select(FLIGHT_KEY, *fs.FLIGHT_KEYS, *state, F.col("IngestTime").alias("LastLoadDateTime"))


def flight_status_pit_hourly(spark: SparkSession, source_dir: str, bucket_unit: str = "hour") -> DataFrame:
    """For each flight and hour it was reported in, the status satellite row in force at the hour's end.

    The status satellite keeps a flight's message whenever its status
    attributes differ from the previous message's (in ingest order). The
    hours run from the flight's first message through its last; each names
    the satellite row by load time, partition and offset, so marts can join
    a flight's status as of every hour without searching its history.
    A flight's messages are compared in ranges of equal size, however busy its
    hours are; ``bucket_unit`` sets how finely its hours are split afterwards.
    """
    flight = in_ranges(fs.read(spark, source_dir, "flight").select(
        hash_key(*fs.FLIGHT_KEYS).alias(FLIGHT_KEY), *MESSAGE_ORDER,
        attribute_hash(list(fs.FLIGHT_STATUS_ATTRIBUTES)).alias(MARKER)), [FLIGHT_KEY], MESSAGE_ORDER)
    changes = keep_changes(flight, [FLIGHT_KEY], MESSAGE_ORDER, MARKER, F.col(RANGE)).drop(RANGE)
    last_seen = flight.groupBy(FLIGHT_KEY).agg(F.max("IngestTime").alias("LastIngestTime"))
    return hourly_points_in_time(changes, last_seen, FLIGHT_KEY, MESSAGE_ORDER, bucket_unit=bucket_unit,
                                 last_time="LastIngestTime")


def effectivity_satellite_departure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flight, the periods during which each departure airport was in effect."""
    flight = in_ranges(fs.read(spark, source_dir, "flight").select(
        hash_key(*fs.FLIGHT_KEYS).alias(FLIGHT_KEY), *MESSAGE_ORDER, "DepartureAirportCode",
        attribute_hash(["DepartureAirportCode"]).alias(MARKER)), [FLIGHT_KEY], MESSAGE_ORDER)
    starts = keep_changes(flight, [FLIGHT_KEY], MESSAGE_ORDER, MARKER, F.col(RANGE))
    periods = with_neighbor(starts, [FLIGHT_KEY], MESSAGE_ORDER, "IngestTime", "EndTime", "next", F.col(RANGE))
    return periods.select(FLIGHT_KEY, "KafkaPartition", "KafkaOffset", "DepartureAirportCode",
                          hash_key("DepartureAirportCode").alias(AIRPORT_KEY), F.col("IngestTime").alias("StartTime"),
                          "EndTime")


def codeshare_multi_active_satellite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flight's set of codeshare designators, a new set stored only when it changes."""
    flight = fs.read(spark, source_dir, "flight").where(F.col("Codeshares").isNotNull())
    sets = flight.select(hash_key(*fs.FLIGHT_KEYS).alias(FLIGHT_KEY), *MESSAGE_ORDER,
                         F.array_sort(F.array_distinct("Codeshares")).alias("_set"))
    marked = in_ranges(sets.withColumn(MARKER, F.md5(F.to_json(F.col("_set")))), [FLIGHT_KEY], MESSAGE_ORDER)
    stored = keep_changes(marked, [FLIGHT_KEY], MESSAGE_ORDER, MARKER, F.col(RANGE))
    return stored.select(FLIGHT_KEY, "KafkaPartition", "KafkaOffset", F.explode_outer("_set").alias("Designator"))


def hub_multi_source(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    """One airport hub fed by the catalog and the partner feed, each key once."""
    def rows(name, source):
        return fs.read(spark, source_dir, name).select(
            hash_key("AirportCode").alias(AIRPORT_KEY), load_time_literal(load_ts).alias(LOAD_TIME),
            F.lit(source).alias(RECORD_SOURCE), "AirportCode")

    both = rows("airport", fs.AIRPORT_SOURCE).unionByName(rows("partner_airport", fs.PARTNER_SOURCE))
    return first_by(both, [AIRPORT_KEY], [LOAD_TIME, RECORD_SOURCE, "AirportCode"],
                    [AIRPORT_KEY, LOAD_TIME, RECORD_SOURCE, "AirportCode"])


def hub_delete_detection(spark: SparkSession, source_dir: str, load_ts: str = DEFAULT_LOAD_TS,
                         root: str | None = None) -> DataFrame:
    """Flag vault airport keys missing from the latest full catalog extract; nothing is deleted.

    The flags are appended to a record-tracking satellite.
    """
    vault = first_by(fs.read(spark, source_dir, "airport_revision").select(
        hash_key("AirportCode").alias(AIRPORT_KEY), "AirportCode"), [AIRPORT_KEY], ["AirportCode"], [AIRPORT_KEY, "AirportCode"])
    current = fs.read(spark, source_dir, "airport").select(hash_key("AirportCode").alias("_current")).distinct()
    flagged = vault.join(current, vault[AIRPORT_KEY] == current["_current"], "left").select(
        AIRPORT_KEY, "AirportCode", F.col("_current").isNull().alias("IsDeleted"))
    tracking = flagged.select(AIRPORT_KEY, load_time_literal(load_ts).alias(LOAD_TIME),
                              F.lit(fs.AIRPORT_SOURCE).alias(RECORD_SOURCE), "IsDeleted")
    store_table(tracking, fs.staging_layer(spark, "delete-detection", root), "SatelliteAirportTracking", mode="append")
    return flagged


def booking_flight_effectivity(spark: SparkSession, source_dir: str, bucket_unit: str = "day") -> DataFrame:
    """Per record locator (the driving key), the periods during which it pointed at one flight.

    Booking rows of a locator are ordered by (BookedAt, BookingId); a period
    starts at the first row and wherever the flight key differs from the
    previous row's. EndTime is the next period's start, NULL for the last.
    """
    booking = fs.read(spark, source_dir, "booking").select(
        hash_key("BookingRef").alias(BOOKING_KEY), "BookedAt", "BookingId",
        hash_key(*fs.FLIGHT_KEYS).alias(FLIGHT_KEY))
    order = ["BookedAt", "BookingId"]
    bucket = time_bucket("BookedAt", bucket_unit)
    starts = keep_changes(booking, [BOOKING_KEY], order, FLIGHT_KEY, bucket)
    periods = with_neighbor(starts, [BOOKING_KEY], order, "BookedAt", "EndTime", "next", bucket)
    return periods.select(BOOKING_KEY, "BookingId", FLIGHT_KEY, F.col("BookedAt").alias("StartTime"), "EndTime")


def flight_record_tracking(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store, per flight and feed day, whether the flight was reported that day.

    A flight's days run from its first report to its last one or its departure,
    whichever is later, but not past the newest day of the feed.
    """
    flight = fs.read(spark, source_dir, "flight").select(
        hash_key(*fs.FLIGHT_KEYS).alias(FLIGHT_KEY), F.to_date("IngestTime").alias("FeedDate"), F.to_date("ScheduledDepartureTime").alias("departure"))
    reported = fixed(flight.groupBy(FLIGHT_KEY, "FeedDate").agg(F.max("departure").alias("departure")))
    newest = reported.agg(F.max("FeedDate")).first()[0]
    end = F.least(F.greatest(F.max("FeedDate"), F.max("departure")), F.lit(newest).cast("date"))
    days = reported.groupBy(FLIGHT_KEY).agg(F.min("FeedDate").alias("first"), end.alias("end")).select(
        FLIGHT_KEY, F.explode(F.sequence("first", "end")).alias("FeedDate"))
    tracked = days.join(reported.select(FLIGHT_KEY, "FeedDate", F.lit(True).alias("seen")), [FLIGHT_KEY, "FeedDate"], "left").select(
        FLIGHT_KEY, "FeedDate", F.coalesce("seen", F.lit(False)).alias("IsReported"))
    return store_table(tracked, fs.staging_layer(spark, "record-tracking", root), "SatelliteFlightRecordTracking")


def booking_fact_as_was(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each booking with its departure airport as that was described when the booking was made.

    The airport is that of the flight's last message; its description is the
    latest revision extracted by then. Later revisions never change a fact.
    """
    facts = first_by(fs.read(spark, source_dir, "booking"), ["BookingId"], ["BookedAt"],
                     ["BookedAt", "Passengers", "FareAmount", "Currency", *fs.FLIGHT_KEYS])
    flights = last_by(fs.read(spark, source_dir, "flight"), list(fs.FLIGHT_KEYS), MESSAGE_ORDER, ["DepartureAirportCode"])
    routed = facts.join(flights, list(fs.FLIGHT_KEYS), "left").select(
        "BookingId", "BookedAt", "Passengers", "FareAmount", "Currency", "DepartureAirportCode")
    revisions = versions(fs.read(spark, source_dir, "airport_revision").withColumnRenamed("AirportCode", "DepartureAirportCode"),
                         "DepartureAirportCode", "ExtractedAt", AIRPORT_ATTRS)
    return as_of_each(routed, revisions, "DepartureAirportCode", "BookedAt", "ExtractedAt", ["AiportName", "City", "CountryCode"])


def flight_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flight's periods of one status, departure airport and set of codeshares, without gap or overlap.

    Status and airport are the last message's; codeshares those of the last
    message that has a list. Messages of one moment make one change.
    """
    key = FLIGHT_KEY
    place = ["KafkaPartition", "KafkaOffset"]
    listed = F.array_sort(F.array_distinct(F.array_compact("Codeshares")))
    moments = fs.read(spark, source_dir, "flight").groupBy(*fs.FLIGHT_KEYS, "IngestTime").agg(
        F.max(F.struct(*place, "FlightStatus", "DepartureAirportCode")).alias("last"),
        F.max(F.when(F.col("Codeshares").isNotNull(), F.struct(*place, listed.alias("list")))).alias("codes"))
    ranged = in_ranges(moments.select(hash_key(*fs.FLIGHT_KEYS, strict=True).alias(key), *fs.FLIGHT_KEYS, F.col("IngestTime").alias("StartTime"),
                                      "last.FlightStatus", "last.DepartureAirportCode", F.col("codes.list").alias("listed")), [key], ["StartTime"])
    states = with_latest(ranged, [key], ["StartTime"], "listed", "Designators").withColumn(
        MARKER, attribute_hash(["FlightStatus", "DepartureAirportCode", F.to_json("Designators")]))
    changes = keep_changes(states, [key], ["StartTime"], MARKER, F.col(RANGE))
    return with_neighbor(changes, [key], ["StartTime"], "StartTime", "EndTime", "next", F.col(RANGE)).select(
        *fs.FLIGHT_KEYS, "StartTime", "EndTime", "FlightStatus", "DepartureAirportCode", "Designators")
