"""Hash keys, attribute texts, derived keys and sizes, column de-duplication."""

import datetime as dt
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vaultkit.functions import derive
from vaultkit.functions.audit import load_time_literal, with_load_time, with_record_source
from vaultkit.functions.hashing import attribute_text, hash_key
from vaultkit.operators.staging import drop_duplicate_columns, project

import pytest


def one(spark, df, expr):
    return df.select(expr.alias("v")).collect()[0]["v"]


def test_hash_key_edge_cases(spark):
    df = spark.createDataFrame(
        [("JFK", "jfk", "AA", 100, dt.datetime(2020, 1, 2, 3, 4, 5))],
        "a string, b string, code string, num int, ts timestamp_ntz")
    assert one(spark, df, hash_key("a")) == "e8178f8f26527f80a53bfc4c51e7812b"
    assert one(spark, df, hash_key("b")) == "cf79b13ddf1b3ae7647532b712c1fe5a"
    assert one(spark, df, hash_key("code", "num", "ts")) == "f6c0db533312009c5b31e8260d7efce8"
    flight = "f6c0db533312009c5b31e8260d7efce8"
    assert one(spark, df, hash_key(F.lit(flight), F.lit("e8178f8f26527f80a53bfc4c51e7812b"))) == "cb511213fec424c1cb7736b7e64ff324"
    assert one(spark, df, hash_key(F.lit(flight), F.lit(None).cast("string"))) == "a51b809b5174bab0be0c7fd137bf23d0"


def test_hash_key_collisions_are_kept(spark):
    df = spark.createDataFrame([("a", None, "", "a||b", "c", "b||c")], "x string, n string, e string, ab string, c string, bc string")
    assert one(spark, df, hash_key("x", "n")) == one(spark, df, hash_key("n", "x")) == "0cc175b9c0f1b6a831c399e269772661"
    assert one(spark, df, hash_key("x", "e")) == "0ae6123d3c5880f7dcd032e2411f563b"
    assert one(spark, df, hash_key("n", "n")) == "d41d8cd98f00b204e9800998ecf8427e"
    assert one(spark, df, hash_key("ab", "c")) == one(spark, df, hash_key("x", "bc")) == "92898c938a529ca24beb9ce670122326"


def test_strict_keys_tell_collisions_apart(spark):
    df = spark.createDataFrame([("a", None, "a||b", "c", "b||c")], "x string, n string, ab string, c string, bc string")
    assert one(spark, df, hash_key("x", "n", strict=True)) != one(spark, df, hash_key("n", "x", strict=True))
    assert one(spark, df, hash_key("ab", "c", strict=True)) != one(spark, df, hash_key("x", "bc", strict=True))
    assert one(spark, df, hash_key("x", strict=True)) == hashlib.md5(b"1:a").hexdigest()


def test_empty_key_list_is_an_error():
    with pytest.raises(ValueError):
        hash_key()


def test_attribute_text_tells_moved_values_apart(spark):
    df = spark.createDataFrame([("a", None, "")], "x string, n string, e string")
    assert one(spark, df, attribute_text(["x", "n"])) == "1:a||N"
    assert one(spark, df, attribute_text(["n", "x"])) == "N||1:a"
    assert one(spark, df, attribute_text(["e"])) == "0:"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=4))
def test_hash_key_matches_hashlib(spark, values):
    schema = StructType([StructField(f"c{i}", StringType()) for i in range(len(values))])
    df = spark.createDataFrame([tuple(values)], schema)
    expected = hashlib.md5("||".join(v for v in values if v is not None).encode()).hexdigest()
    assert one(spark, df, hash_key(*schema.names)) == expected


def test_date_and_hour_keys(spark):
    rows = [("2020-01-02 00:30:00.000+0000", "20200102", 0), ("2020-01-02 09:45:10.000+0000", "20200102", 90000),
            ("2020-01-02 23:59:59.999-0500", "20200102", 230000), ("2020-13-45 99:00", "20201345", 990000),
            ("2020-01-02", "20200102", None), ("2020-01-02T03:04:05", "20200102T03:04:05", None),
            ("", "", None), ("n/a", "n/a", None), ("2020-01-02 1.5:00", "20200102", None),
            ("2020-01-02 99999999999:00", "20200102", None), (None, None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string")
    got = df.select(derive.date_key("t").alias("d"), derive.hour_key("t").alias("h")).collect()
    assert [(g["d"], g["h"]) for g in got] == [(r[1], r[2]) for r in rows]


def test_byte_sizes(spark):
    values = [0, 1, 1536, -2048, 16777217, -1, None]
    df = spark.createDataFrame([(v,) for v in values], StructType([StructField("b", LongType())]))
    kb = [r["kb"] for r in df.select(derive.bytes_to_kb("b").alias("kb")).collect()]
    assert kb == [0.0, 0.0009765625, 1.5, -2.0, 16384.0, -0.0009765625, None]
    assert dict(df.select(derive.bytes_to_kb("b")).dtypes).popitem()[1] == "float"
    mb = df.select(derive.bytes_to_mb("b").alias("m"), derive.bytes_to_gb("b").alias("g")).collect()
    assert mb[2]["m"] == pytest.approx(1536 / 1024**2) and mb[2]["g"] == pytest.approx(1536 / 1024**3, rel=1e-6)


def test_unknown_transformation_is_rejected():
    with pytest.raises(ValueError):
        derive.check_transformations([("PayloadBytes", "transformBytesToPetabytes")])


def test_drop_duplicate_columns_keeps_rows(spark):
    df = spark.createDataFrame([(1, "a", 2, "x", "b"), (1, "a", 2, "x", "b")], ["Id", "Name", "ID", "City", "name"])
    out = drop_duplicate_columns(df)
    assert out.columns == ["id", "name", "city"]
    assert [tuple(r) for r in out.collect()] == [(1, "a", "x"), (1, "a", "x")]


def test_project_rejects_unknown_columns(spark):
    df = spark.createDataFrame([(1, 2)], ["a", "b"])
    assert project(df, ["b", "a"]).columns == ["b", "a"]
    with pytest.raises(ValueError):
        project(df, ["a", "nope"])


def test_audit_columns_replace_existing_ones(spark):
    df = spark.createDataFrame([(1, "old", "old")], ["id", "LoadDateTime", "ResourceSource"])
    out = with_record_source(with_load_time(df, "2025-02-01 00:00:00"), "Kafka")
    assert out.columns == ["id", "LoadDateTime", "ResourceSource"]
    row = out.collect()[0]
    assert row["LoadDateTime"] == dt.datetime(2025, 2, 1) and row["ResourceSource"] == "Kafka"
    assert dict(out.dtypes)["LoadDateTime"] == "timestamp_ntz"
    assert out.select(load_time_literal(dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)).alias("t")).first()["t"] == dt.datetime(2025, 2, 1)
