"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from tests.jobs import job
from tests.rowsets import compare
from vaultkit.plans import sql

NAMES = sql.available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, data_dir, name):
    source = f"{data_dir}/sf0.01"
    assert compare(job(name)(spark, source), source, sql.load(name)) is None


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    odd = f"{data_dir}/odd"
    if not os.path.exists(f"{odd}/flight.parquet"):
        pytest.skip("no odd-row tables beside the scale folders")
    assert compare(job(name)(spark, odd), odd, sql.load(name)) is None
