"""Pivot margins, sink round trips and rerun behaviour of the publishing jobs."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from monthend.operators.estimation import estimate_frame
from monthend.operators.pivots import pivot_totals
from monthend.plans import runs, sales
from monthend.sources import export_csv, read_csv_export, read_refreshed, read_written, refresh_table, replace_partition, replace_partitions
from tests.conftest import tmp_folder


def test_pivot_margins_fixture(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 2.0), ("b", "x", 4.0), (None, "x", 8.0)],
                               "r string, c string, v double")
    got = {(r.r, r.c): r.v for r in pivot_totals(df, ["r"], ["c"], "v").collect()}
    assert got == {
        ("a", "x"): 1.0, ("a", "y"): 2.0, ("a", "TOTAL"): 3.0,
        ("b", "x"): 4.0, ("b", "y"): 0.0, ("b", "TOTAL"): 4.0,
        ("TOTAL", "x"): 5.0, ("TOTAL", "y"): 2.0, ("TOTAL", "TOTAL"): 7.0,
    }


def test_pivot_flags_mark_margins_even_for_a_real_total_key(spark):
    df = spark.createDataFrame([("TOTAL", "x", 1.0), ("b", "x", 2.0)], "r string, c string, v double")
    rows = pivot_totals(df, ["r"], ["c"], "v").collect()
    real = [r for r in rows if r.r == "TOTAL" and not r.is_total_row and not r.is_total_col]
    assert len(real) == 1 and real[0].v == 1.0


def test_pivot_with_many_column_labels(spark):
    n = 12_000
    df = spark.range(n).selectExpr("if(id % 2 = 0, 'a', 'b') AS r", "id AS c", "1.0D AS v")
    rows = pivot_totals(df, ["r"], ["c"], "v")
    got = {(r.is_total_row, r.is_total_col): (r.n, r.v) for r in rows.groupBy("is_total_row", "is_total_col").agg(
        F.count("*").alias("n"), F.sum("v").alias("v")).collect()}
    assert got == {(False, False): (2 * n, n), (False, True): (2, n), (True, False): (n, n), (True, True): (1, n)}


def test_export_csv_round_trip_and_other_runs_untouched(spark):
    root = tmp_folder()
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 2), "VL", None, 1.5), (dt.date(2024, 1, 1), "VL", " FIBRA ", 2.0)],
        "date date, indicator string, product string, qty double",
    )
    schema = "date date, indicator string, product string, qty double"
    p1 = export_csv(df, root, "20240101", ["date"])
    export_csv(df.limit(1), root, "20240102", ["date"])
    back = read_csv_export(spark, p1, schema).collect()
    assert [r.date for r in back] == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    assert [r.product for r in back] == [" FIBRA ", None]
    export_csv(df.filter(F.col("qty") > 1.8), root, "20240102", ["date"])
    assert read_csv_export(spark, p1, schema).count() == 2
    with open(next(f for f in sorted(os.listdir(p1)) if f.startswith("part-")).join([p1 + "/", ""])) as fh:
        assert fh.readline().strip() == "date;indicator;product;qty"


def test_replace_partitions_rerun_leaves_one_copy(spark):
    path = tmp_folder() + "/t"
    a = spark.createDataFrame([("202401", 1), ("202402", 2)], "month string, v int")
    replace_partitions(a, path, ["month"])
    replace_partitions(a.filter(F.col("month") == "202402"), path, ["month"])
    replace_partitions(spark.createDataFrame([("202402", 5)], "month string, v int"), path, ["month"])
    got = sorted((r.month, r.v) for r in read_written(spark, path, a.schema).collect())
    assert got == [("202401", 1), ("202402", 5)]


def test_actuals_history_equals_daily_actuals_per_month(spark, odd):
    out = tmp_folder()
    first = runs.actuals_history_upsert(spark, odd, out=out).count()
    again = runs.actuals_history_upsert(spark, odd, months=["202308"], out=out)
    assert again.count() == first
    month = again.filter(F.col("month") == "202308").drop("month")
    want = sales.daily_actuals(spark, odd, "202308")
    assert month.exceptAll(want).count() == 0 and want.exceptAll(month).count() == 0


def test_ingest_rerun_gives_same_table(spark, odd):
    out = tmp_folder()
    first = runs.sales_records_ingest(spark, odd, out=out).collect()
    second = runs.sales_records_ingest(spark, odd, out=out).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    ids = [r.record_id for r in first]
    assert len(ids) == len(set(ids))
    q = spark.read.parquet(f"{out}/quarantine")
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"bad_date", "bad_month", "null_qty", "bad_indicator"}


def test_staging_rerun_keeps_one_copy(spark, odd):
    out = tmp_folder()
    a = runs.combine_to_staging(spark, odd, "2023-08-21", out=out).count()
    b = runs.combine_to_staging(spark, odd, "2023-08-21", out=out).count()
    assert a == b > 0


def test_refresh_and_append_share_one_staging_table(spark, odd):
    out = tmp_folder()
    actuals = runs.month_to_date_actuals_refresh(spark, odd, "2024-12-21", out=out).count()
    forecasts = runs.month_end_forecast_append(spark, odd, "2024-12-21", out=out).count()
    kinds = {r["kind"]: r["count"] for r in spark.read.parquet(f"{out}/staging").groupBy("kind").count().collect()}
    assert forecasts > 0
    assert kinds == {k: n for k, n in (("actual", actuals), ("forecast", forecasts)) if n}


def test_partition_recomputed_to_nothing_is_cleared(spark):
    path = f"{tmp_folder()}/t"
    df = spark.createDataFrame([("202301", 1), ("202302", 2)], "month string, v int")
    replace_partitions(df, path, ["month"])
    replace_partition(df.limit(0), path, "month", "202301")
    assert [tuple(r) for r in read_written(spark, path, df.schema).select("month", "v").collect()] == [("202302", 2)]


def test_series_without_a_finite_fit_fails_alone():
    good = [float(i % 7 + 1) for i in range(35)]
    series = [good, [float("nan"), *good[1:]], [float("inf"), *good[1:]], good[:5]]
    fits = estimate_frame(pd.DataFrame({"n": [len(y) for y in series], "ys": series}))
    assert list(fits["status"]) == ["ok", "failed", "failed", "too_short"]
    assert fits["alpha"].isna().tolist() == [False, True, True, True]


def test_deflator_refresh_export_matches_table(spark, odd):
    out = tmp_folder()
    exported = runs.deflator_refresh(spark, odd, out=out)
    table = read_refreshed(spark, f"{out}/deflator", exported.schema)
    assert exported.exceptAll(table).count() == 0 and table.exceptAll(exported).count() == 0
    keys = [tuple(r)[:4] for r in exported.collect()]
    norm = [tuple("" if v is None else v for v in k) for k in keys]
    assert norm == sorted(norm)


def test_refreshed_table_survives_a_failed_write(spark):
    path = tmp_folder() + "/t"
    old = refresh_table(spark.range(3), path)
    broken = spark.range(9).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        refresh_table(broken, path)
    assert read_refreshed(spark, path, old.schema).count() == 3
    # The new table may be computed from the old one.
    refresh_table(read_refreshed(spark, path, old.schema).select((F.col("id") * 2).alias("id")), path)
    assert sorted(r.id for r in read_refreshed(spark, path, old.schema).collect()) == [0, 2, 4]


def test_locale_csv_decimal_commas(spark):
    # Made-up extract rows: a quoted type holding the separator, a thousands dot, a missing value.
    root = tmp_folder()
    with open(f"{root}/extract.csv", "w", encoding="utf-8") as fh:
        fh.write('type;market;produced\n"a;b";VAREJO;1234,5\nINSTALACAO;EMPRESARIAL;1.234,5\nX;VAREJO;n/d\n')
    from monthend.sources import read_locale_csv

    rows = read_locale_csv(spark, f"{root}/extract.csv", ["type", "market", "produced"], ["produced"]).collect()
    assert [(r.type, r.market, r.produced) for r in rows] == [
        ("a;b", "VAREJO", 1234.5), ("INSTALACAO", "EMPRESARIAL", 1234.5), ("X", "VAREJO", None)
    ]


def test_label_series(spark):
    from monthend.operators.filters import label_series

    df = spark.createDataFrame([(1, 2.0)], "d int, v double")
    row = label_series(df, {"d": "date", "v": "value"}, indicator="VL", product="FIBRA").collect()[0]
    assert row.asDict() == {"date": 1, "value": 2.0, "indicator": "VL", "product": "FIBRA"}
