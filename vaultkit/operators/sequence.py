"""Ordered sequences per key without putting a whole key into one task.

A window partitioned by a key sends all of that key's rows to one task, so a
key holding a large share of the data would stall the job. These helpers cut
each key's sequence into contiguous buckets (for example one day of load
time): neighbours are found by a window over ``(key, bucket)``, and only the
rows at the buckets' ends, one per bucket, are ordered per key to carry a
value across bucket edges. The result is exact for any bucket choice that
never decreases along the order. Pick the unit from the feed's density: a
message bus spreads a busy key over hours, daily extracts over days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultkit.session import fixed

BUCKET = "_seq_bucket"
RANGE = "_seq_range"


# Fixed-width text of a timestamp cut to a unit; text order is time order.
BUCKET_FORMATS = {
    "year": "yyyy",
    "month": "yyyy-MM",
    "day": "yyyy-MM-dd",
    "hour": "yyyy-MM-dd HH",
    "minute": "yyyy-MM-dd HH:mm",
}


def time_bucket(column: str, unit: str = "day") -> Column:
    """A bucket that never decreases with ``column``: the timestamp cut to ``unit``, as text.

    Formatting a TIMESTAMP_NTZ involves no time zone, so buckets keep their
    order whatever the session's zone (a zoned truncation can reorder
    wall-clock times around a daylight-saving change).
    """
    if unit not in BUCKET_FORMATS:
        raise ValueError(f"bucket unit is one of {sorted(BUCKET_FORMATS)}")
    return F.date_format(F.col(column), BUCKET_FORMATS[unit])


def in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The rows sorted into ranges of about equal size, with the range's number in ``_seq_range``.

    Ranges follow the keys and then the order, so the number is a bucket that
    splits any key, however many of its rows share a moment. The rows are
    written to the shared folder once, since sampling them again might cut
    elsewhere.
    """
    return fixed(df.repartitionByRange(*keys, *order).withColumn(RANGE, F.spark_partition_id()))


def with_neighbor(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str, out: str,
                  direction: str = "previous", bucket: Column | None = None) -> DataFrame:
    """Add ``out``: the ``value`` of the previous (or next) row of the same key.

    NULL where there is none. ``order`` must be a total order within a key and
    ``bucket`` must never decrease along it; key and bucket columns must not be
    NULL. Without a bucket a plain per-key window is used.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    toward, away = (F.lag, F.lead) if direction == "previous" else (F.lead, F.lag)
    if bucket is None:
        return df.withColumn(out, toward(F.col(value)).over(Window.partitionBy(*keys).orderBy(*order)))
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    d = df.withColumn(BUCKET, bucket).withColumns(
        {
            out: toward(F.col(value)).over(w),
            "_seq_needs_carry": toward(F.lit(1)).over(w).isNull(),
            "_seq_is_end": away(F.lit(1)).over(w).isNull(),
        }
    )
    ends = d.where("_seq_is_end").select(*keys, BUCKET, F.col(value).alias("_seq_end"))
    carry = ends.select(
        *keys, BUCKET, toward(F.col("_seq_end")).over(Window.partitionBy(*keys).orderBy(BUCKET)).alias("_seq_carry")
    )
    joined = d.join(carry, [*keys, BUCKET], "left")
    return joined.withColumn(
        out, F.when(F.col("_seq_needs_carry"), F.col("_seq_carry")).otherwise(F.col(out))
    ).drop(BUCKET, "_seq_needs_carry", "_seq_is_end", "_seq_carry")


def with_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str, bucket: str = RANGE) -> DataFrame:
    """Add ``out``: the last ``value`` that isn't NULL among the key's rows up to this one.

    ``bucket`` is a column that never decreases along the order, as from
    ``in_ranges``. Each bucket's last value is carried on to the ones after it.
    """
    so_far = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = df.groupBy(*keys, bucket).agg(F.max(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_value")))).alias("_end"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, bucket, F.last("_end", ignorenulls=True).over(before)["_value"].alias("_carried")).where("_carried is not null")
    found = df.withColumn(out, F.last(value, ignorenulls=True).over(so_far)).join(carried, [*keys, bucket], "left")
    return found.withColumn(out, F.coalesce(out, "_carried")).drop("_carried")


def keep_changes(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], marker: str,
                 bucket: Column | None = None) -> DataFrame:
    """Rows that are first for their key or whose ``marker`` differs from the previous row's.

    ``marker`` must never be NULL (use a hash of an injective attribute text).
    A, A, B, A keeps three rows.
    """
    d = with_neighbor(df, keys, order, marker, "_seq_prev", "previous", bucket)
    return d.where(F.col("_seq_prev").isNull() | (F.col("_seq_prev") != F.col(marker))).drop("_seq_prev")
