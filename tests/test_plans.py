"""Jobs stay inside the JVM: no physical plan evaluates Python row by row or in batches."""

import pytest

from vaultkit.cli import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
BATCH_JOBS = sorted(name for name, fn in jobs().items() if fn.__module__ != "vaultkit.plans.stream_jobs")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_the_plan(spark, data_dir, name):
    df = jobs()[name](spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
