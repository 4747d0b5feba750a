"""Plan checks: no cross joins, lookups broadcast, filters and columns pushed into the scan."""

import inspect

import pytest

from monthend.plans import forecasting, gross, projections, sales

MODULES = [sales, projections, gross, forecasting]


def query_functions():
    out = []
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                out.append((f"{mod.__name__.rsplit('.', 1)[1]}.{name}", fn))
    return out


@pytest.mark.parametrize("name,fn", query_functions(), ids=[n for n, _ in query_functions()])
def test_no_cross_join(spark, sf001, name, fn):
    if name.endswith(".branch_pivot"):
        pytest.skip("its result is every pair of labels")
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_lookups_broadcast_and_scan_pruned(spark, sf001):
    df = sales.daily_actuals(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastExchange") >= 2
    assert "SortMergeJoin" not in plan
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "EqualTo(month,202308)" in scan
    read = scan[scan.index("ReadSchema"):].split("\n")[0]
    for unused in ("kind_code", "speed", "segmentation", "cell_class", "city", "loaded_at", "record_id"):
        assert unused not in read


def test_series_fit_has_one_shuffle_per_aggregation_level(spark, sf001):
    plan = forecasting.month_end_forecast_given(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # day sums and the per-series collect: two hash exchanges, nothing else.
    assert plan.count("Exchange hashpartitioning") == 2
