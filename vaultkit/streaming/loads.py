"""Micro-batch writers for hubs, links and satellites fed by a stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.functions.audit import LOAD_TIME, now_utc_text
from vaultkit.functions.hashing import attribute_hash
from vaultkit.operators.history import MARKER, first_by
from vaultkit.operators.sequence import keep_changes, time_bucket
from vaultkit.session import fixed, join_path
from vaultkit.sources.catalog import Layer, layer_table, store_table
from vaultkit.sources.schemas import SOURCES


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a source's Parquet files with its declared schema.

    The source is ``<source_dir>/<name>.parquet``, a file or a folder of part
    files; further files beside it may start so (``flight.parquet-0001``).
    """
    reader = spark.readStream.schema(SOURCES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(join_path(source_dir, f"{name}.parquet*"))


def run_to_end(stream: DataFrame, merge: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True):
    """Run ``merge`` on every micro-batch until the source is drained (or forever when streaming).

    Returns the streaming query (already finished when ``available_now``).
    """
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


BATCH_ID = "StreamBatchId"
MONTH = "DepartureMonth"


def departure_month(column: str) -> Column:
    """The month that a flight's rows are stored under; part of its key, so all of them are."""
    return F.coalesce(F.date_format(column, "yyyy-MM"), F.lit("none")).alias(MONTH)


def _of_months(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored rows of the months that a micro-batch touches."""
    months = [r[MONTH] for r in batch.select(MONTH).distinct().collect()]
    return stored.where(F.col(MONTH).isin(months))


def new_keys_writer(layer: Layer, table: str, key: str, order: Sequence[str], columns: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """Store the keys of each micro-batch that the table lacks, each with its first row by ``order``.

    Rows lie in one partition per month and micro-batch. A replay compares with
    the other micro-batches' rows and overwrites its own partitions, so one that
    stopped halfway is completed and one that had finished stays as it was.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        held = [c for c in columns if c != LOAD_TIME]
        first = fixed(first_by(batch, [key], list(order), [*held, MONTH]))
        stored = layer_table(batch.sparkSession, layer, table)
        others = _of_months(stored.where(F.col(BATCH_ID).isNull() | (F.col(BATCH_ID) != batch_id)), first)
        new = fixed(first.join(others.select(key), key, "left_anti").withColumns(
            {LOAD_TIME: F.lit(now_utc_text()).cast("timestamp_ntz"), BATCH_ID: F.lit(batch_id).cast("long")}))
        store_table(new.select(*columns, MONTH, BATCH_ID), layer, table, "overwrite_partitions", [MONTH, BATCH_ID])

    return write


def changes_writer(layer: Layer, table: str, key: str, order: Sequence[str], attributes: Sequence[str],
                   columns: Sequence[str], bucket_unit: str = "hour") -> Callable[[DataFrame, int], None]:
    """Keep in ``table`` the messages that change their key's attributes, whatever order files arrive in.

    All messages go to ``<table>Messages``, one partition per month and
    micro-batch. The changes of the months that a micro-batch touches are then
    found anew among all their messages and replace those months' partitions.
    Both writes give the same partitions when they are repeated.
    """
    log = table + "Messages"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns, MONTH).withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        store_table(rows, layer, log, "overwrite_partitions", [MONTH, BATCH_ID])
        messages = _of_months(layer_table(batch.sparkSession, layer, log), batch).withColumn(MARKER, attribute_hash(list(attributes)))
        changes = keep_changes(messages, [key], list(order), MARKER, time_bucket(order[0], bucket_unit))
        store_table(changes.select(*columns, MONTH), layer, table, "overwrite_partitions", [MONTH])

    return write


def ensure_table(spark: SparkSession, layer: Layer, table: str, source: str, to_rows: Callable[[DataFrame], DataFrame],
                 columns: Sequence[str], partition_by: Sequence[str]) -> None:
    """Declare the target table (empty) before the first micro-batch, so readers always find it."""
    if layer_table(spark, layer, table) is None:
        empty = to_rows(spark.createDataFrame([], SOURCES[source]))
        for name, kind in ((LOAD_TIME, "timestamp_ntz"), (BATCH_ID, "long")):
            if name not in empty.columns:
                empty = empty.withColumn(name, F.lit(None).cast(kind))
        store_table(empty.select(*columns, *partition_by), layer, table, "overwrite_partitions", list(partition_by))


def read_back(spark: SparkSession, layer: Layer, table: str) -> DataFrame:
    """Read a table a stream has written to.

    Micro-batches run in a clone of the session, so this session's cached
    file listing is refreshed first.
    """
    stored = layer_table(spark, layer, table)
    if stored is None:
        raise ValueError(f"{layer.name(table)} holds no table of this layer")
    return stored


def checkpoint_folder(root: str, name: str) -> str:
    return join_path(root, "_checkpoints", name)
