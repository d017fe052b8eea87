"""Staging: hash keys and audit columns, hubs, satellites and projections.

Staging keeps one row per source row. Deduplication and history belong to the
history operators, so a replayed extract can be inspected before it is loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.functions.audit import LOAD_TIME, RECORD_SOURCE, load_time_literal
from vaultkit.functions.hashing import hash_key

AUDIT = (LOAD_TIME, RECORD_SOURCE)


def stage(df: DataFrame, hash_name: str, keys: Sequence[str], record_source: str, load_ts=None) -> DataFrame:
    """All source columns, then the hash key, the load time and the record source.

    An existing column of any of the three names is replaced in place.
    """
    return df.withColumns(
        {
            hash_name: hash_key(*keys),
            LOAD_TIME: load_time_literal(load_ts),
            RECORD_SOURCE: F.lit(record_source),
        }
    )


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns in the listed order; an unknown name raises."""
    known = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in known]
    if missing:
        raise ValueError(f"unknown columns {missing}; available: {df.columns}")
    return df.select(*[F.col(c).alias(c) for c in columns])


def hub(staged: DataFrame, hash_name: str, keys: Sequence[str]) -> DataFrame:
    """Hash key, audit columns and business key: one row per staged row."""
    return project(staged, [hash_name, *AUDIT, *keys])


def satellite(staged: DataFrame, hash_name: str, attributes: Sequence[str]) -> DataFrame:
    """Parent hash key, audit columns and descriptive columns: one row per staged row."""
    return project(staged, [hash_name, *AUDIT, *attributes])


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Remove repeated columns (not rows): names compared ignoring case, leftmost kept.

    Every remaining name is lower-cased. Works positionally, so two columns
    that share a name after a join are told apart.
    """
    lowered = [c.lower() for c in df.columns]
    keep, seen = [], set()
    for i, name in enumerate(lowered):
        if name not in seen:
            seen.add(name)
            keep.append(i)
    positional = df.toDF(*[f"_col{i}" for i in range(len(lowered))])
    return positional.select(*[F.col(f"_col{i}").alias(lowered[i]) for i in keep])


def combine(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames by column name; a column missing from a frame reads as NULL."""
    if not frames:
        raise ValueError("nothing to combine")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
