"""History operators: change detection, validity, batches, points in time, unique keys."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vaultkit.operators.history import (
    daily_points_in_time,
    first_by,
    hourly_points_in_time,
    load_satellite_batch,
    satellite_history,
    with_validity,
)
from vaultkit.operators.sequence import time_bucket, with_neighbor
from vaultkit.plans.history_jobs import batch_fold

def D(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def history_rows(spark, values):
    return spark.createDataFrame([("k", D(i + 1), v) for i, v in enumerate(values)], "hk string, t timestamp_ntz, value string")


def test_satellite_keeps_changes_only(spark):
    h = satellite_history(history_rows(spark, ["A", "A", "B", "A", None, None, ""]), "hk", "t", ["value"])
    got = sorted((r["t"].day, r["value"]) for r in h.collect())
    assert got == [(1, "A"), (3, "B"), (4, "A"), (5, None), (7, "")]
    valid = sorted((r["t"].day, r["ValidTo"].day if r["ValidTo"] else None) for r in with_validity(h, "hk", "t").collect())
    assert valid == [(1, 3), (3, 4), (4, 5), (5, 7), (7, None)]


def test_ties_at_one_load_time_pick_the_smallest_attribute_text(spark):
    rows = spark.createDataFrame([("k", D(1), "b"), ("k", D(1), "a"), ("k", D(1), "a"), ("k", D(2), "a")],
                                 "hk string, t timestamp_ntz, value string")
    got = sorted((r["t"].day, r["value"]) for r in satellite_history(rows, "hk", "t", ["value"]).collect())
    assert got == [(1, "a")]


@pytest.mark.parametrize("unit", ["hour", "day", "month"])
@pytest.mark.parametrize("direction", ["previous", "next"])
def test_bucketed_neighbors_equal_a_plain_window(spark, unit, direction):
    rng = random.Random(11)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 20)}"
        rows.append((key, start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 40)), i, rng.choice(["x", "y", None])))
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, seq int, v string")
    got = with_neighbor(df, ["k"], ["t", "seq"], "v", "out", direction, time_bucket("t", unit))
    w = Window.partitionBy("k").orderBy("t", "seq")
    ref = df.withColumn("out", (F.lag if direction == "previous" else F.lead)("v").over(w))
    assert sorted(map(tuple, got.select("seq", "out").collect())) == sorted(map(tuple, ref.select("seq", "out").collect()))


def test_neighbors_ignore_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = ["2024-03-10 01:59:00", "2024-03-10 02:30:00", "2024-03-10 02:59:00", "2024-03-10 03:10:00",
                 "2024-11-03 01:30:00", "2024-11-03 01:45:00", "2024-11-03 02:05:00"]
        df = spark.createDataFrame([("k", t, i) for i, t in enumerate(times)], "k string, t string, seq int").select(
            "k", F.col("t").cast("timestamp_ntz").alias("t"), "seq")
        got = with_neighbor(df, ["k"], ["t", "seq"], "seq", "prev", "previous", time_bucket("t", "hour"))
        assert sorted((r["seq"], r["prev"]) for r in got.collect()) == [(i, i - 1 if i else None) for i in range(7)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_replayed_batch_adds_nothing_and_late_rows_come_back(spark):
    stored = spark.createDataFrame([("k", D(5), "A")], "hk string, t timestamp_ntz, value string")
    batch = spark.createDataFrame([("k", D(3), "Z"), ("k", D(6), "A"), ("k", D(7), "B"), ("j", D(1), "Q")],
                                  "hk string, t timestamp_ntz, value string")
    new, late = load_satellite_batch(stored, batch, "hk", "t", ["value"])
    assert sorted((r["hk"], r["t"].day, r["value"]) for r in new.collect()) == [("j", 1, "Q"), ("k", 7, "B")]
    assert [(r["hk"], r["t"].day) for r in late.collect()] == [("k", 3)]
    stored2 = stored.unionByName(new.select("hk", "t", "value"))
    again, _ = load_satellite_batch(stored2, batch, "hk", "t", ["value"])
    assert again.count() == 0


def test_versions_of_a_batch_are_worked_out_once(spark):
    """Change detection reads the new rows several times; sorting out the batch again each time would repeat most of the work."""
    stored = spark.createDataFrame([("k", D(5), "A")], "hk string, t timestamp_ntz, value string")
    batch = spark.createDataFrame([("k", D(6), "B"), ("j", D(1), "Q")], stored.schema)
    new, _ = load_satellite_batch(stored, batch, "hk", "t", ["value"])
    assert "_attr_text" not in new._jdf.queryExecution().analyzed().toString()
    assert sorted(r["hk"] for r in new.collect()) == ["j", "k"]


def sequential_batches(spark, rows):
    """Load batch by batch with the incremental loader: the slow, obvious way."""
    stored = spark.createDataFrame([], "hk string, t timestamp_ntz, value string")
    for b in sorted({r[3] for r in rows}):
        batch = spark.createDataFrame([r[:3] for r in rows if r[3] == b], "hk string, t timestamp_ntz, value string")
        new, _ = load_satellite_batch(stored, batch, "hk", "t", ["value"])
        stored = spark.createDataFrame(stored.collect() + new.select("hk", "t", "value").collect(), stored.schema)
    return sorted((r["hk"], r["t"], r["value"]) for r in stored.collect())


def test_batch_fold_equals_loading_batch_by_batch(spark):
    rows = [  # (key, load time, value, batch): late rows, repeats and unchanged rows that do not move the bound
        ("k", D(1), "A", 1), ("k", D(2), "A", 2), ("k", D(3), "B", 3), ("k", D(2, 12), "C", 4), ("k", D(4), "B", 4),
        ("k", D(1, 12), "D", 5), ("k", D(5), "A", 5), ("k", D(5), "A", 5), ("k", D(4, 6), "E", 6), ("k", D(6), None, 6),
        ("j", D(3), "x", 2), ("j", D(1), "y", 3), ("j", D(3), "x", 3), ("j", D(8), "x", 6), ("j", D(7), "z", 6),
        ("m", D(2), "p", 1), ("m", D(2, 1), "p", 2), ("m", D(2, 2), "q", 2), ("m", D(1, 23), "r", 3),
    ]
    rng = random.Random(3)
    for i in range(80):
        b = rng.randint(1, 8)
        rows.append((f"r{rng.randint(0, 3)}", D(b + 1, rng.randint(0, 23)) - dt.timedelta(days=rng.choice([0, 0, 0, 1, 2])),
                     rng.choice(["u", "v", None]), b))
    df = spark.createDataFrame(rows, "hk string, t timestamp_ntz, value string, batch int")
    folded = batch_fold(df, "hk", "t", "batch", ["value"])
    got = sorted((r["hk"], r["t"], r["value"]) for r in folded.collect())
    assert got == sequential_batches(spark, rows)


def test_daily_points_in_time_equal_brute_force(spark):
    h = spark.createDataFrame([("k", dt.datetime(2024, 12, 25, 10)), ("k", dt.datetime(2024, 12, 25, 20)),
                               ("k", dt.datetime(2024, 12, 28, 0)), ("j", dt.datetime(2024, 12, 30, 5)),
                               ("late", dt.datetime(2025, 1, 3))], "hk string, t timestamp_ntz")
    got = sorted((r["hk"], r["SnapshotDate"], r["SatLoadDateTime"]) for r in
                 daily_points_in_time(h, "hk", "t", "2024-12-31").collect())
    loads = [(r["hk"], r["t"]) for r in h.collect()]
    expected = []
    for key in {k for k, _ in loads}:
        times = sorted(t for k, t in loads if k == key)
        day = times[0].date()
        while day <= dt.date(2024, 12, 31):
            nxt = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
            expected.append((key, day, max(t for t in times if t < nxt)))
            day += dt.timedelta(days=1)
    assert got == sorted(expected)


def test_hourly_points_in_time_equal_brute_force(spark):
    # Ties at one load time (broken by partition and offset), a row superseded
    # within its own hour, an hour with no change, a key reported once, and a
    # busy key with many rows in one hour.
    def T(day, hour, minute=0):
        return dt.datetime(2024, 6, day, hour, minute)

    rows = [("k", T(1, 10, 5), 0, 1), ("k", T(1, 10, 5), 0, 2), ("k", T(1, 10, 50), 1, 1),
            ("k", T(1, 13, 0), 2, 7), ("k", T(2, 0, 0), 0, 9),
            ("one", T(3, 23, 59), 3, 3)]
    rows += [("hot", T(5, 8, m), m % 4, m) for m in range(60)] + [("hot", T(5, 11, 30), 0, 100)]
    h = spark.createDataFrame(rows, "hk string, t timestamp_ntz, p int, o long")
    last = {"k": T(2, 2, 15), "one": T(3, 23, 59), "hot": T(5, 12, 0)}
    seen = spark.createDataFrame(list(last.items()), "hk string, t timestamp_ntz")
    got = sorted((r["hk"], r["SnapshotHour"], r["SatLoadDateTime"], r["p"], r["o"]) for r in
                 hourly_points_in_time(h, seen, "hk", ["t", "p", "o"]).collect())
    expected = []
    for key, end in last.items():
        mine = sorted((t, p, o) for k, t, p, o in rows if k == key)
        hour = mine[0][0].replace(minute=0)
        while hour <= end:
            expected.append((key, hour, *max(r for r in mine if r[0] < hour + dt.timedelta(hours=1))))
            hour += dt.timedelta(hours=1)
    assert got == sorted(expected)


def test_first_by_handles_a_hot_key(spark):
    rows = [("hot", i, f"v{i}") for i in range(2000)] + [("cold", 5, "c5"), ("cold", 3, "c3")]
    rng = random.Random(1)
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, pos int, v string").repartition(8)
    got = {r["k"]: (r["pos"], r["v"]) for r in first_by(df, ["k"], ["pos"], ["pos", "v"]).collect()}
    assert got == {"hot": (0, "v0"), "cold": (3, "c3")}


@pytest.mark.parametrize("unit", ["minute", "day"])
def test_hourly_flight_pit_does_not_depend_on_the_bucket(spark, data_dir, unit):
    from vaultkit.plans.history_jobs import flight_status_pit_hourly

    source = f"{data_dir}/odd"
    hourly = flight_status_pit_hourly(spark, source)
    other = flight_status_pit_hourly(spark, source, bucket_unit=unit)
    assert hourly.exceptAll(other).count() == 0 and other.exceptAll(hourly).count() == 0


def test_hourly_flight_pit_points_at_stored_status_rows(spark, data_dir):
    from tests.rowsets import duck
    from vaultkit.plans import sql
    from vaultkit.plans.history_jobs import flight_status_pit_hourly

    source = f"{data_dir}/odd"
    columns, rows = duck(source, sql.load("flight_satellite_stream_changes"))
    at = {c: i for i, c in enumerate(columns)}
    stored = {(r[at["HubFlightHashKey"]], r[at["KafkaPartition"]], r[at["KafkaOffset"]]) for r in rows}
    pit = flight_status_pit_hourly(spark, source).select("HubFlightHashKey", "KafkaPartition", "KafkaOffset").distinct()
    named = {tuple(r) for r in pit.collect()}
    assert named and named <= stored
