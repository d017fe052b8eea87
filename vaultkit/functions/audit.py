"""Audit columns: the load time and the record source of every row.

One load time is fixed per run and given as a literal, so a hub, its
satellite and its links written by one run carry the same value however
often the plan is evaluated (``current_timestamp`` would be read again on
every action).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOAD_TIME = "LoadDateTime"
RECORD_SOURCE = "ResourceSource"
DEFAULT_LOAD_TS = "2025-02-01 00:00:00"


def load_time_literal(load_ts: str | _dt.datetime | Column | None = None) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for the run's load time (UTC wall clock)."""
    if load_ts is None:
        load_ts = DEFAULT_LOAD_TS
    if isinstance(load_ts, Column):
        return load_ts.cast("timestamp_ntz")
    if isinstance(load_ts, _dt.datetime):
        if load_ts.tzinfo is not None:
            load_ts = load_ts.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        load_ts = load_ts.isoformat(sep=" ")
    return F.lit(str(load_ts)).cast("timestamp_ntz")


def now_utc_text() -> str:
    """The current UTC wall-clock time as text, for a run's load time."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")


def with_load_time(df: DataFrame, load_ts=None, name: str = LOAD_TIME) -> DataFrame:
    """Stamp every row with the load time, replacing a column of that name."""
    return df.withColumn(name, load_time_literal(load_ts))


def with_record_source(df: DataFrame, source: str, name: str = RECORD_SOURCE) -> DataFrame:
    """Stamp every row with a constant record source, replacing a column of that name."""
    return df.withColumn(name, F.lit(source))
