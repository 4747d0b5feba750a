"""Property tests with Hypothesis on small generated series and tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthend.operators import series as S
from monthend.operators.pivots import pivot_totals
from monthend.plans import runs, sales
from tests.conftest import tmp_folder

D0 = dt.date(2024, 1, 1)
FAST = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

points = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 60), st.one_of(st.none(), st.floats(-50, 50, allow_nan=False))),
    min_size=1, max_size=60,
)


@FAST
@given(rows=points)
def test_densify_preserves_sums_and_leaves_no_gaps(spark, rows):
    df = spark.createDataFrame([(k, D0 + dt.timedelta(days=t), v) for k, t, v in rows], "k string, date date, qty double")
    dense = S.densify(df, ["k"]).collect()
    for key in {k for k, _, _ in rows}:
        got = [r for r in dense if r.k == key]
        days = [t for k, t, _ in rows if k == key]
        assert len(got) == max(days) - min(days) + 1
        assert len({r.date for r in got}) == len(got)
        want = sum(v for k, _, v in rows if k == key and v is not None)
        assert abs(sum(r.qty for r in got) - want) < 1e-6


@FAST
@given(values=st.lists(st.floats(-100, 100, allow_nan=False), min_size=14, max_size=70))
def test_decomposition_adds_back_and_seasons_sum_to_zero(spark, values):
    df = spark.createDataFrame([("s", D0 + dt.timedelta(days=t), v) for t, v in enumerate(values)], "k string, date date, qty double")
    arrays = S.series_arrays(S.daily_points(df, ["k"]), ["k"])
    rows = S.decompose(arrays, ["k"], 7).orderBy("date").collect()
    assert len(rows) == len(values)
    for r in rows:
        if r.trend is not None:
            assert abs(r.observed - r.trend - r.seasonal - r.residual) < 1e-6
    assert abs(sum(r.seasonal for r in rows[:7])) < 1e-6


cells = st.lists(
    st.tuples(st.sampled_from(["r1", "r2", "r3", None]), st.sampled_from(["x", "y", None]), st.floats(-10, 10, allow_nan=False)),
    min_size=1, max_size=30,
)


@FAST
@given(rows=cells)
def test_pivot_margins_equal_sums_of_cells(spark, rows):
    df = spark.createDataFrame(rows, "r string, c string, v double")
    out = pivot_totals(df, ["r"], ["c"], "v").collect()
    inner = [x for x in out if not x.is_total_row and not x.is_total_col]
    grand = [x for x in out if x.is_total_row and x.is_total_col]
    kept = [v for r, c, v in rows if r is not None and c is not None]
    if not kept:
        assert out == []
        return
    assert len(grand) == 1 and abs(grand[0].v - sum(kept)) < 1e-6
    assert abs(sum(x.v for x in inner) - sum(kept)) < 1e-6
    for x in out:
        if x.is_total_col and not x.is_total_row:
            assert abs(x.v - sum(y.v for y in inner if y.r == x.r)) < 1e-6


def test_results_do_not_depend_on_partitioning(spark, odd):
    from monthend.operators import aggregates as agg
    from monthend.sources import read_sales_records, read_table

    fact = read_sales_records(spark, odd)
    cm, rm = read_table(spark, odd, "channel_map"), read_table(spark, odd, "region_map")
    a = agg.daily_actuals(fact, cm, rm, "202308")
    b = agg.daily_actuals(fact.repartition(7, "territory").sortWithinPartitions("qty"), cm, rm, "202308")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert sales.daily_actuals(spark, odd).count() == a.count()


def test_forecast_append_adds_rows_each_run(spark, odd):
    out = tmp_folder()
    first = runs.month_end_forecast_append(spark, odd, as_of="2024-12-21", out=out).count()
    runs.month_end_forecast_append(spark, odd, as_of="2024-12-21", out=out)
    staging = spark.read.parquet(f"{out}/staging")
    assert staging.count() == 2 * first
    assert set(staging.columns) == {*runs.STAGING_COLUMNS, "month"}
    assert staging.filter(F.col("kind") != "forecast").count() == 0
