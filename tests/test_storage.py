"""Stored tables: overwrite, append, schema evolution, registration, refusals, codec."""

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vaultkit.sources.catalog import Layer, register_external, store_table, table_location, write_parquet


def parquet_files(folder):
    return [f for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)]


def test_overwrite_keeps_only_new_rows_and_old_files(spark, scratch):
    layer = Layer(scratch, "bds_store_test")
    first = store_table(spark.range(5).withColumn("v", F.lit("a")), layer, "T")
    first_location = table_location(spark, layer.name("T"))
    store_table(spark.range(3).withColumn("v", F.lit("b")), layer, "T")
    back = spark.table(layer.name("T"))
    assert sorted(r["id"] for r in back.collect()) == [0, 1, 2] and {r["v"] for r in back.collect()} == {"b"}
    assert parquet_files(first_location.replace("file:", ""))
    assert spark.catalog.getTable(layer.name("T")).tableType == "EXTERNAL"
    assert first.count() == 5  # a frame read before the overwrite still reads its own version


def test_files_are_gzip_parquet(spark, scratch):
    layer = Layer(scratch, "bds_codec_test")
    store_table(spark.range(10), layer, "G")
    files = parquet_files(scratch)
    assert files and all(".gz." in os.path.basename(f) for f in files)


def test_append_keeps_duplicates_and_accepts_new_columns(spark, scratch):
    layer = Layer(scratch, "bds_append_test")
    store_table(spark.createDataFrame([(1, "a")], "id int, v string"), layer, "A")
    store_table(spark.createDataFrame([(1, "a", 7)], "id int, v string, extra int"), layer, "A", mode="append")
    store_table(spark.createDataFrame([(1, "a")], "id int, v string"), layer, "A", mode="append")
    rows = Counter((r["id"], r["v"], r["extra"]) for r in spark.table(layer.name("A")).collect())
    assert rows == Counter([(1, "a", 7), (1, "a", None), (1, "a", None)])
    with pytest.raises(ValueError):
        store_table(spark.createDataFrame([("x", "a")], "id string, v string"), layer, "A", mode="append")
    assert spark.table(layer.name("A")).count() == 3


def test_refuses_to_replace_a_managed_table(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS bds_managed_test")
    spark.sql("DROP TABLE IF EXISTS bds_managed_test.M")
    spark.range(2).write.saveAsTable("bds_managed_test.M")
    with pytest.raises(ValueError):
        store_table(spark.range(1), Layer(scratch, "bds_managed_test"), "M")
    assert spark.table("bds_managed_test.M").count() == 2


def test_refuses_to_overwrite_a_folder_the_frame_reads(spark, scratch):
    path = f"{scratch}/self"
    write_parquet(spark.range(4), path)
    src = spark.read.parquet(path)
    with pytest.raises(ValueError):
        write_parquet(src.where("id > 1"), path)
    assert spark.read.parquet(path).count() == 4


def test_register_external_leaves_an_existing_name(spark, scratch):
    write_parquet(spark.range(3), f"{scratch}/one")
    write_parquet(spark.range(7), f"{scratch}/two")
    assert register_external(spark, "reg_test_db", "select", f"{scratch}/one").count() == 3
    assert register_external(spark, "reg_test_db", "select", f"{scratch}/two").count() == 3


def test_partition_overwrite_replaces_only_present_keys(spark, scratch):
    layer = Layer(scratch, "bds_partition_test")
    df = spark.createDataFrame([(1, "d1"), (2, "d2")], "id int, day string")
    store_table(df, layer, "P", mode="overwrite_partitions", partition_by=["day"])
    store_table(spark.createDataFrame([(3, "d2"), (4, "d3")], "id int, day string"), layer, "P",
                mode="overwrite_partitions", partition_by=["day"])
    assert sorted((r["id"], r["day"]) for r in spark.table(layer.name("P")).collect()) == [(1, "d1"), (3, "d2"), (4, "d3")]


def test_declared_schema_rejects_a_mismatching_file(spark, scratch):
    from vaultkit.sources.files import read_declared

    # A made-up flight extract whose FlightNumber arrives as text.
    spark.createDataFrame([(1, "AA", "100")], "FlightId bigint, AirlineCode string, FlightNumber string").write.parquet(
        f"{scratch}/flight.parquet")
    with pytest.raises(ValueError, match="FlightNumber"):
        read_declared(spark, scratch, "flight")


def test_insert_only_append_twice_adds_nothing(spark, scratch):
    from vaultkit.plans.incremental import append_new_keys

    layer = Layer(scratch, "bds_insert_only_test")
    batch = spark.createDataFrame([("k1", 1), ("k2", 2)], "hk string, v int")
    assert append_new_keys(batch, layer, "H", "hk").count() == 2
    more = spark.createDataFrame([("k2", 9), ("k3", 3)], "hk string, v int")
    assert sorted(r["hk"] for r in append_new_keys(more, layer, "H", "hk").collect()) == ["k3"]
    assert append_new_keys(more, layer, "H", "hk").count() == 0
    assert sorted((r["hk"], r["v"]) for r in spark.table(layer.name("H")).collect()) == [("k1", 1), ("k2", 2), ("k3", 3)]


def test_promotion_appends_under_the_given_root(spark, data_dir, scratch):
    from vaultkit.plans.enterprise import promote_link

    counts = promote_link(spark, f"{data_dir}/sf0.001", enterprise_root=f"{scratch}/bde")
    assert [r["table_name"] for r in counts.collect()] == ["BDE_linkFlightAirport"]
    assert table_location(spark, "bde.BDE_linkFlightAirport").replace("file:", "").startswith(f"{scratch}/bde/")


def test_append_refuses_a_name_of_another_root(spark, scratch):
    one, two = Layer(f"{scratch}/one", "bds_roots_test"), Layer(f"{scratch}/two", "bds_roots_test")
    store_table(spark.range(5), one, "T", mode="append")
    with pytest.raises(ValueError, match="refusing to append"):
        store_table(spark.range(2), two, "T", mode="append")
    assert spark.table(one.name("T")).count() == 5
    store_table(spark.range(2), one, "T", mode="append")
    assert spark.table(one.name("T")).count() == 7


@pytest.mark.parametrize("lost", ["Remarks", "Aircraft.Seats"])
def test_one_file_without_a_declared_column_fails_before_anything_is_stored(spark, data_dir, scratch, lost):
    from vaultkit.plans.storage_jobs import read_flight_feed_validated

    flights = spark.read.parquet(f"{data_dir}/sf0.001/flight.parquet").limit(20)
    column, _, field = lost.partition(".")
    part = flights.withColumn(column, F.col(column).dropFields(field)) if field else flights.drop(column)
    folder = f"{scratch}/a folder/flight.parquet"
    flights.repartition(3).write.parquet(folder)
    assert read_flight_feed_validated(spark, f"{scratch}/a folder", root=f"{scratch}/whole").count() == 20
    part.coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(ValueError, match=lost if not field else column):
        read_flight_feed_validated(spark, f"{scratch}/a folder", root=f"{scratch}/stored")
    assert not os.path.exists(f"{scratch}/stored")
