"""The batch-by-batch airport satellite equals a plain Python loader run batch after batch."""

import hashlib
import pathlib
from collections import defaultdict

import pytest

from vaultkit.plans.flightsearch import AIRPORT_ATTRIBUTES
from vaultkit.plans.history_jobs import satellite_daily_batches


def text(values):
    return "||".join("N" if v is None else f"{len(str(v))}:{v}" for v in values)


def python_loader(rows):
    """rows: (key, load time, attributes, batch). Returns the stored satellite as (key, time, attributes)."""
    stored = defaultdict(list)
    for batch in sorted({r[3] for r in rows}):
        cut = {}
        for key, t, attrs, b in rows:
            if b == batch and ((key, t) not in cut or text(attrs) < text(cut[(key, t)])):
                cut[(key, t)] = attrs
        per_key = defaultdict(list)
        for (key, t), attrs in cut.items():
            if not stored[key] or t > stored[key][-1][0]:
                per_key[key].append((t, attrs))
        for key, items in per_key.items():
            previous = stored[key][-1][1] if stored[key] else None
            for t, attrs in sorted(items, key=lambda x: x[0]):
                if previous is None or attrs != previous:
                    stored[key].append((t, attrs))
                previous = attrs
    return sorted((k, t, a) for k, versions in stored.items() for t, a in versions)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sequential_loading(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    raw = spark.read.parquet(f"{source}/airport_revision.parquet").collect()
    rows = [(hashlib.md5((r["AirportCode"] or "").encode()).hexdigest(), r["ExtractedAt"],
             tuple(r[a] for a in AIRPORT_ATTRIBUTES), r["BatchId"]) for r in raw]
    got = sorted((r["HubAirportHashKey"], r["LoadDateTime"], tuple(r[a] for a in AIRPORT_ATTRIBUTES))
                 for r in satellite_daily_batches(spark, source).collect())
    assert got == python_loader(rows)


def test_resumes_after_the_last_finished_batch(spark, data_dir, scratch):
    source, columns = f"{data_dir}/odd", ["HubAirportHashKey", "LoadDateTime", *AIRPORT_ATTRIBUTES]
    files = lambda: sorted(str(p) for p in pathlib.Path(scratch).rglob("*.parquet"))
    first = satellite_daily_batches(spark, source, root=scratch, up_to=300)
    stored = first.count()
    resumed = satellite_daily_batches(spark, source, root=scratch)
    before, rows = files(), sorted(map(str, resumed.select(columns).collect()))
    at_once = satellite_daily_batches(spark, source)
    assert 0 < stored < len(rows) and rows == sorted(map(str, at_once.select(columns).collect()))
    assert satellite_daily_batches(spark, source, root=scratch).count() == len(rows) and files() == before
