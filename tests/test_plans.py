"""Physical plans: the analytics path stays in the JVM and scans only the columns it needs."""

import pytest

from wxframe.plans import observations as O

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [O.monthly_means, O.location_means, O.heatmap_layer, O.monthly_series,
                                 O.location_series, O.points_by_measure])
def test_no_python_and_pruned_scan(spark, tables, job):
    df = job(spark, tables("sf0.01"))
    plan = plan_of(df)
    assert not any(n in plan for n in PYTHON_NODES), plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read = scan.split("ReadSchema: struct<")[1].split(">")[0]
    assert sorted(f.split(":")[0] for f in read.split(",")) == sorted(
        ["DATE", "LATITUDE", "LONGITUDE", "HourlyDryBulbTemperature"])
    assert "PushedFilters: [Not(EqualNullSafe(LATITUDE,LATITUDE))]" in scan


def test_partial_aggregation_before_shuffle(spark, tables):
    plan = plan_of(O.monthly_means(spark, tables("sf0.01")))
    assert "partial_avg" in plan and "partial_count" in plan


def test_layer_broadcasts_only_ranges(spark, tables):
    plan = plan_of(O.heatmap_layer(spark, tables("sf0.01")))
    assert "BroadcastExchange" in plan
    assert "BroadcastHashJoin" in plan


def test_plans_do_not_depend_on_the_number_of_splits(spark, tables):
    plan = plan_of(O.project_readings(spark, tables("sf0.01")))
    assert "RoundRobin" not in plan
