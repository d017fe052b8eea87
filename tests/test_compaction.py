"""Merging a table's files keeps every row once, wherever a run stops."""

import pytest
from pyspark.sql import functions as F

from vaultkit.sources import catalog
from vaultkit.sources.catalog import Layer, compact_table, file_sizes, store_table


@pytest.fixture()
def layer(spark, scratch):
    layer = Layer(scratch, "compaction_" + scratch.rsplit("-", 1)[-1].lower())
    for month in range(6):
        rows = spark.range(100, numPartitions=5).select((F.col("id") % 40).alias("Key"), F.lit(month).alias("Month"), F.lit(None).cast("string").alias("Note"))
        store_table(rows, layer, "Sat", mode="append")
    return layer


def rows(spark, layer):
    return sorted(tuple(r) for r in spark.table(layer.name("Sat")).select("Month", "Key").collect())


def test_few_files_with_the_same_rows(spark, layer):
    before, schema = rows(spark, layer), spark.table(layer.name("Sat")).schema
    old_files = {r.path for r in file_sizes(spark.table(layer.name("Sat"))).collect()}
    merged = compact_table(spark, layer, "Sat")
    assert len(old_files) == 30 and file_sizes(merged).count() == 1
    assert rows(spark, layer) == before and merged.schema == schema
    place = catalog.table_location(spark, layer.name("Sat"))
    compact_table(spark, layer, "Sat")
    assert catalog.table_location(spark, layer.name("Sat")) == place  # nothing left to merge
    store_table(merged.limit(3), layer, "Sat", mode="append")
    assert len(rows(spark, layer)) == len(before) + 3


def test_large_and_small_files_are_dealt_by_bytes(spark, scratch):
    layer = Layer(scratch, "compaction_mixed_" + scratch.rsplit("-", 1)[-1].lower())
    for rows_each, files in ((6000, 8), (10, 40)):  # about 50 kB and 1 kB a file
        store_table(spark.range(rows_each * files, numPartitions=files).select("id", F.rand(7).alias("Value")), layer, "Mixed", mode="append")
    before = sorted(tuple(r) for r in spark.table(layer.name("Mixed")).collect())
    merged = compact_table(spark, layer, "Mixed", target_bytes=150_000)
    sizes = [r.bytes for r in file_sizes(merged).collect()]
    assert len(sizes) < 10 and max(sizes) <= 150_000
    assert sorted(tuple(r) for r in merged.collect()) == before


def test_a_stop_at_any_step_loses_and_doubles_nothing(spark, layer, monkeypatch):
    before = rows(spark, layer)

    class Stopped(Exception):
        pass

    def stop(*args, **kwargs):
        raise Stopped

    write = catalog.write_parquet

    def write_half(df, path, **options):
        write(df.limit(50), path, **options)
        raise Stopped

    for step, broken in ((catalog, ("write_parquet", stop)), (catalog, ("write_parquet", write_half)), (catalog, ("_sql_text", stop))):
        with monkeypatch.context() as m:
            m.setattr(step, *broken)
            with pytest.raises(Stopped):
                compact_table(spark, layer, "Sat")
        assert rows(spark, layer) == before
    with monkeypatch.context() as m:
        m.setattr(type(spark.catalog), "refreshTable", lambda self, name: None)  # stopped right after the switch
        compact_table(spark, layer, "Sat")
    spark.catalog.refreshTable(layer.name("Sat"))
    assert rows(spark, layer) == before and file_sizes(spark.table(layer.name("Sat"))).count() == 1


def test_tables_that_are_refused(spark, layer):
    with pytest.raises(ValueError, match="isn't stored"):
        compact_table(spark, layer, "Missing")
    store_table(spark.range(4).withColumn("Day", F.col("id") % 2), layer, "Daily", partition_by=["Day"])
    with pytest.raises(ValueError, match="partitioned"):
        compact_table(spark, layer, "Daily")
