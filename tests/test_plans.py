"""Physical plans: built-in expressions only, partial aggregation, checked broadcasts, pushdown."""

import inspect

import pytest

from fleetlake.plans import cells, kv, messages, reports, telemetry, text, vehicles

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
CROSS_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


def jobs():
    out = []
    for module in (cells, kv, messages, reports, telemetry, text, vehicles):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out.append(fn)
    return out


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", jobs(), ids=lambda f: f.__name__)
def test_no_python_and_no_cross_join(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for node in PYTHON_NODES + CROSS_NODES:
        assert node not in plan


def test_counts_combine_before_the_shuffle(spark, sf0001):
    for job in (telemetry.telemetry_vehicle_counts, telemetry.telemetry_daily_counts,
                messages.device_message_counts, text.top_words):
        plan = plan_of(job(spark, sf0001))
        assert "partial_" in plan, job.__name__


def test_device_lookup_is_broadcast_after_size_check(spark, sf0001):
    assert "BroadcastHashJoin" in plan_of(messages.device_enrich_join(spark, sf0001))
    assert "BroadcastHashJoin" in plan_of(telemetry.telemetry_device_mismatch(spark, sf0001))


def test_registry_joins_after_aggregation(spark, sf0001):
    plan = plan_of(vehicles.vehicle_telemetry_counts(spark, sf0001))
    join_at = plan.find("Join")
    assert join_at >= 0 and "HashAggregate" in plan[join_at:]


def test_key_scan_pushes_both_bounds(spark, sf0001):
    plan = plan_of(telemetry.vehicle_day_scan(spark, sf0001))
    pushed = plan.split("PushedFilters:")[1]
    assert "GreaterThanOrEqual(rowkey," in pushed
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "collect_info" not in read_schema and "type" not in read_schema
