"""Insert-only hubs and change-driven satellites, and views over their history.

Every "one row per key" result is an aggregation, so Spark combines rows on
the map side before the shuffle and a hot key costs no more than a cold one.
Sequences (change detection, validity periods) go through
``vaultkit.operators.sequence``, which splits a key's sequence into buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultkit.functions.hashing import attribute_hash, attribute_text
from vaultkit.operators.sequence import in_ranges, keep_changes, time_bucket, with_latest, with_neighbor
from vaultkit.session import fixed

ATTR_TEXT = "_attr_text"
MARKER = "_attr_hash"


def _unique(names: Sequence[str]) -> list[str]:
    out, seen = [], set()
    for n in names:
        if n.lower() not in seen:
            seen.add(n.lower())
            out.append(n)
    return out


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], smallest: bool) -> DataFrame:
    fields = _unique([*order, *columns])
    packed = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])
    agg = (F.min if smallest else F.max)(packed).alias("_pick")
    out = df.groupBy(*keys).agg(agg)
    wanted = _unique([*keys, *columns])
    index = {c.lower(): i for i, c in enumerate(fields)}
    return out.select(*[F.col(c) if c in keys else F.col(f"_pick.f{index[c.lower()]}").alias(c) for c in wanted])


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: the columns of its first row by ``order`` (NULLs sort first)."""
    return _pick(df, keys, order, columns, smallest=True)


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: the columns of its last row by ``order``."""
    return _pick(df, keys, order, columns, smallest=False)


def new_keys(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Batch rows whose key the stored table does not hold; only the stored key column is read."""
    return batch.join(stored.select(key).distinct(), key, "left_anti")


def versions(staged: DataFrame, key: str, load_time: str, attributes: Sequence[str],
             carry: Sequence[str] = ()) -> DataFrame:
    """One row per key and load time: the one with the smallest attribute text.

    Adds ``_attr_hash``, the MD5 of that text, as a compact change marker.
    ``carry`` columns ride along with the chosen row.
    """
    text = attribute_text(list(attributes))
    picked = staged.groupBy(key, load_time).agg(
        F.min(F.struct(text.alias(ATTR_TEXT), *[F.col(c) for c in _unique([*attributes, *carry])])).alias("_v")
    )
    return picked.select(key, load_time, "_v.*").withColumn(MARKER, F.md5(F.col(ATTR_TEXT))).drop(ATTR_TEXT)


def satellite_history(staged: DataFrame, key: str, load_time: str, attributes: Sequence[str],
                      carry: Sequence[str] = (), bucket_unit: str = "day") -> DataFrame:
    """Rows kept when first for their key or different from the key's previous row.

    Rows at one key and load time are first cut to one (``versions``). The
    result carries ``_attr_hash`` for later comparisons.
    """
    v = versions(staged, key, load_time, attributes, carry)
    return keep_changes(v, [key], [load_time], MARKER, time_bucket(load_time, bucket_unit))


def latest_stored(stored: DataFrame, key: str, load_time: str, attributes: Sequence[str]) -> DataFrame:
    """Per key, the latest stored load time and the change marker of that row."""
    marked = stored.select(key, load_time, attribute_hash(list(attributes)).alias(MARKER))
    return last_by(marked, [key], [load_time], [load_time, MARKER]).withColumnsRenamed(
        {load_time: "_stored_time", MARKER: "_stored_marker"}
    )


def load_satellite_batch(stored: DataFrame, batch: DataFrame, key: str, load_time: str,
                         attributes: Sequence[str], carry: Sequence[str] = (), bucket_unit: str = "day"
                         ) -> tuple[DataFrame, DataFrame]:
    """Load a batch of satellite rows against what is stored.

    Returns ``(new_rows, late_rows)``. Batch rows at or before their key's
    latest stored load time are late: they are returned, not inserted. The
    rest, cut to one per key and load time, are kept when they differ from the
    previous row, the first compared with the key's latest stored row.
    Loading the same batch again therefore inserts nothing.

    The batch's versions are written to the shared folder once, since several
    later steps read them.
    """
    latest = latest_stored(stored, key, load_time, attributes)
    flagged = batch.join(latest, key, "left")
    late = flagged.where(F.col(load_time) <= F.col("_stored_time")).drop("_stored_time", "_stored_marker")
    fresh = flagged.where(F.col("_stored_time").isNull() | (F.col(load_time) > F.col("_stored_time"))).drop(
        "_stored_time", "_stored_marker"
    )
    v = fixed(versions(fresh, key, load_time, attributes, carry)).withColumn("_seed", F.lit(False))
    seeds = latest.join(v.select(key).distinct(), key, "left_semi").select(
        key, F.col("_stored_time").alias(load_time), F.col("_stored_marker").alias(MARKER), F.lit(True).alias("_seed")
    )
    seq = v.unionByName(seeds, allowMissingColumns=True)
    changed = keep_changes(seq, [key], [load_time], MARKER, time_bucket(load_time, bucket_unit))
    return changed.where(~F.col("_seed")).drop("_seed"), late


def as_of(history: DataFrame, key: str, load_time: str, ts: str | Column, columns: Sequence[str]) -> DataFrame:
    """Each key's history row in force at ``ts``: its latest row with load time <= ts."""
    t = ts if isinstance(ts, Column) else F.lit(ts).cast("timestamp_ntz")
    return last_by(history.where(F.col(load_time) <= t), [key], [load_time], columns)


def as_of_each(facts: DataFrame, history: DataFrame, key: str, fact_time: str, load_time: str,
               columns: Sequence[str]) -> DataFrame:
    """Each fact with ``columns`` of its key's history row in force at the fact's own time.

    That is the key's latest row with load time <= fact time; ``history`` has one
    row per key and load time. Without such a row, or with a NULL key or time,
    the columns are NULL. ``key`` is named alike in both frames.

    Facts and history rows are sorted together into ranges, so one busy key is
    spread over many tasks.
    """
    known = F.col(key).isNotNull() & F.col(fact_time).isNotNull()
    row, state = F.struct(*[F.col(c) for c in facts.columns]), F.struct(*[F.col(c) for c in columns])
    events = facts.where(known).select(F.col(key).alias("_key"), F.col(fact_time).alias("_time"), F.lit(True).alias("_is_fact"), row.alias("_fact"))
    changes = history.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(load_time).alias("_time"), F.lit(False).alias("_is_fact"), state.alias("_state"))
    ranged = in_ranges(events.unionByName(changes, allowMissingColumns=True), ["_key"],
                       ["_time", "_is_fact", F.xxhash64("_fact")])
    answered = with_latest(ranged, ["_key"], ["_time", "_is_fact"], "_state", "_found").where("_is_fact").select("_fact.*", "_found")
    unknown = facts.where(~F.coalesce(known, F.lit(False))).withColumn("_found", F.lit(None).cast(answered.schema["_found"].dataType))
    return answered.unionByName(unknown).select(*facts.columns, *[F.col("_found")[c].alias(c) for c in columns])


def with_validity(history: DataFrame, key: str, load_time: str, valid_from: str = "ValidFrom",
                  valid_to: str = "ValidTo", current: str = "IsCurrent", bucket_unit: str = "day") -> DataFrame:
    """Half-open validity: from the row's load time to the key's next load time (NULL if latest)."""
    nxt = with_neighbor(history, [key], [load_time], load_time, valid_to, "next", time_bucket(load_time, bucket_unit))
    return nxt.withColumn(valid_from, F.col(load_time)).withColumn(current, F.col(valid_to).isNull())


def daily_points_in_time(history: DataFrame, key: str, load_time: str, last_day: str,
                         day: str = "SnapshotDate", sat_time: str = "SatLoadDateTime",
                         bucket_unit: str = "day") -> DataFrame:
    """One row per key and day from the key's first load day through ``last_day``.

    Each day carries the load time of the row in force at the day's end: the
    key's latest load time before the next midnight. Each history row expands
    to the days it covers, so no day needs a search.
    """
    nxt = with_neighbor(history.select(key, load_time), [key], [load_time], load_time, "_next", "next",
                        time_bucket(load_time, bucket_unit))
    end = F.to_date(F.lit(last_day))
    first_day = F.to_date(F.col(load_time))
    last_cover = F.least(F.date_sub(F.to_date(F.col("_next")), 1), end)
    covered = nxt.withColumn("_from", first_day).withColumn(
        "_to", F.when(F.col("_next").isNull(), end).otherwise(last_cover)
    ).where(F.col("_from") <= F.col("_to"))
    return covered.select(
        key,
        F.explode(F.sequence(F.col("_from"), F.col("_to"), F.expr("INTERVAL 1 DAY"))).alias(day),
        F.col(load_time).alias(sat_time),
    )


def hour_start(column: str | Column) -> Column:
    """A TIMESTAMP_NTZ cut to its hour, built from its fields so no time zone is involved."""
    c = F.col(column) if isinstance(column, str) else column
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def hourly_points_in_time(history: DataFrame, last_seen: DataFrame, key: str, order: Sequence[str],
                          carry: Sequence[str] = (), hour: str = "SnapshotHour",
                          sat_time: str = "SatLoadDateTime", bucket_unit: str = "hour",
                          last_time: str | None = None) -> DataFrame:
    """One row per key and hour from the key's first history hour through its last-seen hour.

    ``history`` holds a key's satellite rows; ``order`` is their total order
    and starts with the load time. ``last_seen`` has one row per key: the key
    and the time it was last reported, in ``last_time`` (by default a column
    named like the load time).
    Each hour carries the load time, the other ``order`` columns and the
    ``carry`` columns of the row in force at the hour's end: the key's last
    row loaded before the next hour. Rows superseded within their own hour
    cover no hour. Each row expands to
    the hours it covers, so no hour needs a search, and neighbours are found
    per (key, ``bucket_unit``) bucket so a busy key is spread over many tasks.
    """
    load_time = order[0]
    nxt = with_neighbor(history.select(key, *order, *carry), [key], order, load_time, "_next", "next",
                        time_bucket(load_time, bucket_unit))
    covered = nxt.join(last_seen.select(key, F.col(last_time or load_time).alias("_last")), key, "left").withColumns(
        {
            "_from": hour_start(load_time),
            "_to": F.when(F.col("_next").isNull(), hour_start("_last"))
                    .otherwise(hour_start("_next") - F.expr("INTERVAL 1 HOUR")),
        }
    ).where(F.col("_from") <= F.col("_to"))
    return covered.select(
        key,
        F.explode(F.sequence(F.col("_from"), F.col("_to"), F.expr("INTERVAL 1 HOUR"))).alias(hour),
        F.col(load_time).alias(sat_time),
        *order[1:],
        *carry,
    )
