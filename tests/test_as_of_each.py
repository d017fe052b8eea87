"""Facts joined to the history row in force at their own time, compared with a plain search."""

import random

import pytest
from pyspark.sql import functions as F

from tests.rowsets import compare
from vaultkit.operators.history import as_of_each
from vaultkit.operators.sequence import RANGE, in_ranges
from vaultkit.plans import history_jobs, sql


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Small test tables would otherwise make a single range."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_equals_a_plain_search(spark):
    draw = random.Random(4)
    history = {(draw.choice("abc"), draw.randint(0, 60)): (draw.choice([None, "x", "y"]), draw.randint(0, 9)) for _ in range(90)}
    facts = [(i, draw.choice(["a", "a", "a", "b", "c", "d", None]), draw.choice([None, *range(60)])) for i in range(900)]
    time = lambda df, c: df.withColumn(c, F.timestamp_seconds(c).cast("timestamp_ntz"))
    rows = time(spark.createDataFrame([(k, t, *v) for (k, t), v in history.items()], "code string, loaded long, name string, size int"), "loaded")
    asked = time(spark.createDataFrame(facts, "id int, code string, at long"), "at")
    got = {r.id: (r.name, r.size) for r in as_of_each(asked, rows, "code", "at", "loaded", ["name", "size"]).collect()}
    assert len(got) == len(facts)
    for i, code, at in facts:
        earlier = [t for k, t in history if k == code and at is not None and t <= at]
        assert got[i] == (history[code, max(earlier)] if earlier else (None, None))
    assert as_of_each(asked.limit(0), rows, "code", "at", "loaded", ["name"]).count() == 0
    assert as_of_each(asked, rows.limit(0), "code", "at", "loaded", ["name"]).where("name is null").count() == len(facts)


def test_one_busy_key_is_spread(spark):
    busy = spark.range(200_000).select(F.lit("hot").alias("code"), F.col("id").alias("at"))
    sizes = [r["count"] for r in in_ranges(busy, ["code"], ["at"]).groupBy(RANGE).count().collect()]
    assert len(sizes) > 1 and max(sizes) < 2 * 200_000 / len(sizes)


@pytest.mark.parametrize("job", [history_jobs.flight_timeline, history_jobs.booking_fact_as_was])
def test_jobs_carry_on_across_ranges(spark, data_dir, job):
    source = f"{data_dir}/sf0.001"
    assert compare(job(spark, source), source, sql.load(job.__name__)) is None
