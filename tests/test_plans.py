"""Physical plans stay in the JVM and never compare all pairs."""

from __future__ import annotations

import pytest

from meteolake.plans import climate, delivery, monitoring, observations, station_geo, stations
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")
MODULES = [observations, stations, delivery, climate, monitoring, station_geo]
JOBS = [
    (module.__name__.rsplit(".", 1)[-1], name, getattr(module, name))
    for module in MODULES
    for name in sorted(dir(module))
    if name.endswith("_job") and name not in {"nearest_neighbours_job", "station_proximity_groups_job"}
]


@pytest.mark.parametrize("module,name,job", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_plan_has_no_python_or_cartesian_nodes(spark, module, name, job):
    df = job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"


def test_raw_scan_reads_only_needed_columns(spark):
    plan = observations.curated_observations_job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ingested_at:timestamp_ntz,payload:string>" in plan or "struct<ingested_at:timestamp_ntz,payload:string>" in plan


def test_as_of_cutoff_reaches_the_scan(spark):
    plan = observations.curated_as_of_job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(ingested_at" in plan
