"""Reading source extracts from Parquet, by folder and table name."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from vaultkit.session import join_path
from vaultkit.sources.schemas import SOURCES


def source_path(source_dir: str, name: str) -> str:
    """Where a source extract lives: ``<dir>/<name>.parquet``."""
    return join_path(source_dir, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over more tasks when its files yield fewer splits than the session's parallelism.

    A Parquet row group is never split, so a large extract written as one
    row group would otherwise be hashed and written by one task. A scan of many
    files already has enough splits and is returned unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_source(spark: SparkSession, source_dir: str, name: str, schema: StructType | None = None,
                spread_splits: bool = True) -> DataFrame:
    """Read a whole source extract: every row and column as stored."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(source_path(source_dir, name))
    return spread(df) if spread_splits else df


def _names(schema: DataType, prefix: str = "") -> list[str]:
    """Names of all columns of a schema, with the fields of structs as ``column.field``."""
    if isinstance(schema, ArrayType):
        return _names(schema.elementType, prefix)
    if not isinstance(schema, StructType):
        return []
    return [n for f in schema.fields for n in (prefix + f.name, *_names(f.dataType, f"{prefix}{f.name}."))]


def _footer_names(schema: pa.Schema | pa.DataType, prefix: str = "") -> set[str]:
    """The same for the schema in a Parquet file's footer."""
    if isinstance(schema, pa.DataType):
        if pa.types.is_list(schema):
            return _footer_names(schema.value_type, prefix)
        if not pa.types.is_struct(schema):
            return set()
        schema = [schema.field(i) for i in range(schema.num_fields)]
    return {n for f in schema for n in (prefix + f.name, *_footer_names(f.type, f"{prefix}{f.name}."))}


def missing_columns(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Per Parquet file under a path, the declared columns and struct fields that it lacks: ``path``, ``column``.

    The executors read the footers only, each those of its own files.
    """
    wanted = _names(declared)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["path"].to_pylist():
                # Local paths come as file:/x; file systems expect file:///x.
                filesystem, name = FileSystem.from_uri(quote(re.sub(r"^file:/+", "file:///", file), safe=":/@"))
                held = _footer_names(pq.read_schema(name, filesystem=filesystem))
                lacks = [c for c in wanted if c not in held]
                yield pa.RecordBatch.from_pydict({"path": pa.array([file] * len(lacks), pa.string()), "column": pa.array(lacks, pa.string())})

    return spark.read.format("binaryFile").load(path).select("path").mapInArrow(compare, "path string, column string")


def read_declared(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a known source with its declared schema and check that each of its files agrees.

    A column that any file lacks, holds with another type or holds beside the
    declared ones fails here instead of loading NULLs.
    """
    declared = SOURCES[name]
    path = source_path(source_dir, name)
    actual = spark.read.option("mergeSchema", "true").parquet(path).schema
    found = {f.name: f.dataType for f in actual.fields}
    problems = [
        f"{f.name}: expected {f.dataType.simpleString()}, found "
        + (found[f.name].simpleString() if f.name in found else "nothing")
        for f in declared.fields
        if found.get(f.name) != f.dataType
    ] + [f"{c}: not declared" for c in found if c not in declared.names]
    if problems:
        raise ValueError(f"{path} does not match the declared {name} schema: " + "; ".join(problems))
    lacking = missing_columns(spark, path, declared).take(10)
    if lacking:
        raise ValueError(f"files do not match the declared {name} schema: " + "; ".join(f"{r.path} lacks {r.column}" for r in lacking))
    return spread(spark.read.schema(declared).parquet(path))
