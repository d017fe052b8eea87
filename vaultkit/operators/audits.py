"""Audits over loaded data: lineage counts, key spellings and hash collisions.

Each audit first reduces its input to distinct values with map-side
combining, so only small groups ever meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def load_trace(sources: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Per table: record source, row count (repeats included), first and last load time.

    ``sources`` holds ``(table_name, frame, record_source, load_time_column)``.
    """
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.min(load).alias("first_load"), F.max(load).alias("last_load"))
        .select(F.lit(name).alias("table_name"), F.lit(source).alias("ResourceSource"), "row_count", "first_load", "last_load")
        for name, df, source, load in sources
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def normal_code(c: str | Column) -> Column:
    """A code's normal form: spaces trimmed at both ends, upper case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def spelling_variants(codes: DataFrame, code: str = "code", normal: str = "NormalizedCode") -> DataFrame:
    """Normal forms reached by at least two distinct raw codes, with those codes sorted."""
    distinct = codes.where(F.col(code).isNotNull()).select(code).distinct()
    grouped = distinct.groupBy(normal_code(code).alias(normal)).agg(
        F.count(F.lit(1)).cast("int").alias("variant_count"), F.array_sort(F.collect_list(code)).alias("variants"))
    return grouped.where(F.col("variant_count") >= 2)


def shared_hashes(members: DataFrame, hash_col: str = "HashKey", member: str = "member") -> DataFrame:
    """Hash keys reached by at least two distinct members, with the members sorted.

    Distinct (hash, member) pairs are grouped once; a hash normally has one member.
    """
    return members.select(hash_col, member).distinct().groupBy(hash_col).agg(
        F.count(F.lit(1)).cast("int").alias("pair_count"), F.array_sort(F.collect_list(member)).alias("members")).where(
        F.col("pair_count") >= 2)


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULLs and exact number of different values of every column, a struct or array being one column.

    Each column is read and grouped by itself, so a task holds the different
    values of one column in its share of the rows, and no row carries the other
    columns along. Equal structs may hold NULLs; an empty array or a struct of
    NULLs is a value.
    """
    plain = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    total = lambda n: F.coalesce(F.sum(n), F.lit(0))
    return reduce(DataFrame.unionByName, [
        plain.groupBy(F.col(c).alias("_value")).agg(F.count(F.lit(1)).alias("_rows")).agg(
            total("_rows").alias("row_count"), total(F.when(F.col("_value").isNull(), F.col("_rows"))).alias("null_count"),
            F.count("_value").alias("distinct_count")).select(
            F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), "row_count", "null_count", "distinct_count")
        for name, c in zip(df.columns, plain.columns, strict=True)])
