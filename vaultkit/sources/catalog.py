"""Storing DataFrames as gzip Parquet tables registered in the catalog.

A layer is a root folder plus a database. Each table lives under
``<root>/<table>/`` in version folders: an overwrite writes a new version and
then points the catalog entry at it, so a failed write leaves the previous
table readable and a frame may safely read the table it replaces. Appends add
files to the current version, and ``compact_table`` merges them into few large
ones. Old versions are left for a retention job; this module never deletes
files.

Catalog entries are external data-source tables declared through quoted
identifiers, so unusual names are safe. Plain Parquet has no transactions:
run one writer per table.
"""

from __future__ import annotations

import datetime as _dt
import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultkit.session import join_path

COMPRESSION = "gzip"


@dataclass(frozen=True)
class Layer:
    """Where a layer's tables live: a root folder and a catalog database."""

    root: str
    database: str

    def folder(self, table: str) -> str:
        return join_path(self.root, table)

    def name(self, table: str) -> str:
        return qualified(self.database, table)


def quote(identifier: str) -> str:
    """Backtick-quote an identifier, doubling any backtick inside it."""
    return "`" + identifier.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder a registered table reads, or None if it is not registered."""
    if not spark.catalog.tableExists(name):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row[0] == "Location":
            return row[1]
    return None


def _strip_scheme(path: str) -> str:
    """A local path without its ``file:`` scheme and extra slashes; other URIs unchanged."""
    if path.startswith("file:"):
        return "/" + path[len("file:") :].lstrip("/")
    return path


def _same_folder(a: str, b: str) -> bool:
    return _strip_scheme(a).rstrip("/").lstrip("/") == _strip_scheme(b).rstrip("/").lstrip("/")


def _is_managed(spark: SparkSession, name: str) -> bool:
    return spark.catalog.getTable(name).tableType == "MANAGED"


def new_version_folder(folder: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return join_path(folder, f"v-{stamp}-{uuid.uuid4().hex[:8]}")


def reads_folder(df: DataFrame, folder: str) -> bool:
    """True if the frame scans ``folder``, a folder inside it, or one that holds it."""
    own = _strip_scheme(folder).rstrip("/") + "/"
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in (leaves.apply(k) for k in range(leaves.size())):
        if leaf.getClass().getSimpleName() != "LogicalRelation" or leaf.relation().getClass().getSimpleName() != "HadoopFsRelation":
            continue
        roots = leaf.relation().location().rootPaths()
        for root in (_strip_scheme(roots.apply(k).toString()).rstrip("/") + "/" for k in range(roots.size())):
            if root.startswith(own) or own.startswith(root):
                return True
    return False


def merged_schema(old: StructType, new: StructType) -> StructType:
    """Old columns in their order, then columns new to the frame.

    A column whose type differs between the two is rejected.
    """
    new_types = {f.name.lower(): f for f in new.fields}
    changed = [
        f"{f.name}: {f.dataType.simpleString()} -> {new_types[f.name.lower()].dataType.simpleString()}"
        for f in old.fields
        if f.name.lower() in new_types and new_types[f.name.lower()].dataType != f.dataType
    ]
    if changed:
        raise ValueError("column types may not change on append: " + "; ".join(changed))
    old_names = {f.name.lower() for f in old.fields}
    return StructType(list(old.fields) + [f for f in new.fields if f.name.lower() not in old_names])


def _declare(spark: SparkSession, name: str, path: str, schema: StructType, partition_by: list[str]) -> None:
    if not partition_by:
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
        return
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(quote(c) for c in partition_by)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({parts}) LOCATION {_sql_text(path)}")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                  compression: str = COMPRESSION) -> None:
    """Write gzip Parquet to a path; refuse to overwrite a folder the frame reads."""
    if mode == "overwrite" and reads_folder(df, path):
        raise ValueError(f"refusing to overwrite {path}: the frame reads from it")
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def store_table(df: DataFrame, layer: Layer, table: str, mode: str = "overwrite",
                partition_by: list[str] | None = None, compression: str = COMPRESSION) -> DataFrame:
    """Store a frame as a registered gzip Parquet table and return it read back by name.

    ``overwrite`` replaces the table's rows with a new version folder.
    ``append`` adds the rows, keeping duplicates; added columns are allowed
    (older rows read them as NULL) but type changes are rejected before writing,
    and so is a name that is registered under another root.
    ``overwrite_partitions`` replaces only the partitions present in the frame.
    A managed table of the same name, or a frame that reads the folder it would
    overwrite, is refused. The catalog entry is declared after the write.
    """
    if mode not in ("overwrite", "append", "overwrite_partitions"):
        raise ValueError(f"unknown store mode {mode!r}")
    if mode == "overwrite_partitions" and not partition_by:
        raise ValueError("overwrite_partitions needs partition columns")
    spark = df.sparkSession
    ensure_database(spark, layer.database)
    name = layer.name(table)
    folder = layer.folder(table)
    current = table_location(spark, name)
    if current is not None and _is_managed(spark, name):
        raise ValueError(f"refusing to replace managed table {name}")
    if current is not None and not _strip_scheme(current).rstrip("/").startswith(_strip_scheme(folder).rstrip("/") + "/"):
        if mode == "append":
            raise ValueError(f"refusing to append to {name}: its rows are in {current}, not under {layer.root}")
        current = None  # registered elsewhere: this layer starts its own copy
    old_schema = spark.table(name).schema if current is not None else None
    schema = df.schema if old_schema is None or mode == "overwrite" else merged_schema(old_schema, df.schema)

    if mode == "overwrite":
        if reads_folder(df, folder):
            raise ValueError(f"refusing to overwrite {name}: the frame reads the table it replaces")
        target = new_version_folder(folder)
        write_parquet(df, target, "overwrite", partition_by, compression)
    elif mode == "append":
        target = current or new_version_folder(folder)
        write_parquet(df, target, "append", partition_by, compression)
    elif current is None:
        target = new_version_folder(folder)
        write_parquet(df, target, "append", partition_by, compression)
    else:
        target = current
        write_parquet(df, target, "overwrite", partition_by, compression)

    redeclare = current is None or not _same_folder(current, target) or old_schema != schema
    if redeclare:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        _declare(spark, name, target, schema, partition_by or [])
    else:
        if partition_by:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        spark.catalog.refreshTable(name)
    return spark.table(name)


def file_sizes(df: DataFrame) -> DataFrame:
    """The path and bytes of each file that a frame scans and that holds rows; no column is read."""
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes")).distinct()


def _session_with_splits(spark: SparkSession, size: int) -> SparkSession:
    """A session with the same catalog and settings, but whose scans deal files to tasks by up to ``size`` bytes.

    A task gets whole files, or row groups of a larger one. The caller's session, which
    other threads may use, keeps its own split size.
    """
    session = spark.newSession()
    splits = {"maxPartitionBytes": size, "openCostInBytes": 0, "minPartitionNum": 1}
    for key, value in (spark.conf.getAll | {f"spark.sql.files.{k}": str(v) for k, v in splits.items()}).items():
        # Spark's own settings that are fixed at its start are shared already.
        if (not key.startswith("spark.") or spark.conf.isModifiable(key)) and session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def compact_table(spark: SparkSession, layer: Layer, table: str, target_bytes: int = 512 * 1024 * 1024,
                  compression: str = COMPRESSION) -> DataFrame:
    """Merge a layer's table of many small files into files of about ``target_bytes``; return it read back by name.

    Rows, repeated ones too, name and schema stay. Files are merged where they
    are read, without a shuffle. They are dealt to tasks by their bytes, so that
    no task reads much more than ``target_bytes``, however large the table and
    however unequal its files. The merged files are a new version folder, and
    one change of the catalog entry puts them in the old ones' place: a run that
    stops before it leaves the table as it was, and readers see either all old
    files or all new ones. A table that would keep more than half of its number
    of files is left alone. Partitioned tables are refused.
    """
    name = layer.name(table)
    stored = layer_table(spark, layer, table)
    if stored is None:
        raise ValueError(f"{name} isn't stored under {layer.root}")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        raise ValueError(f"{name} is partitioned; rewrite its partitions instead")
    found = file_sizes(stored).agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes")).first()
    wanted = max(1, math.ceil((found["bytes"] or 0) / target_bytes))
    if 2 * wanted > found["files"]:
        return stored
    target = new_version_folder(layer.folder(table))
    write_parquet(_session_with_splits(spark, target_bytes).table(name), target, compression=compression)
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_text(target)}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def layer_table(spark: SparkSession, layer: Layer, table: str) -> DataFrame | None:
    """The layer's stored table, or None if the name is unregistered or points elsewhere.

    A table belongs to a layer by its folder; a catalog entry left by a layer
    with another root is not this layer's data.
    """
    name = layer.name(table)
    current = table_location(spark, name)
    if current is None:
        return None
    if not _strip_scheme(current).rstrip("/").startswith(_strip_scheme(layer.folder(table)).rstrip("/") + "/"):
        return None
    spark.catalog.refreshTable(name)
    return spark.table(name)


def register_external(spark: SparkSession, database: str, table: str, path: str) -> DataFrame:
    """Make a folder of Parquet files queryable by name; an existing name is left unchanged."""
    ensure_database(spark, database)
    name = qualified(database, table)
    if not spark.catalog.tableExists(name):
        schema = spark.read.parquet(path).schema
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return spark.table(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole registered table by name: every row and column as stored."""
    return spark.table(name)
