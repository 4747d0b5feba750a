"""Saved forecasting models, one per series, that are carried forward every day.

A run reads only the records loaded since the run before.  A series whose new sales
all lie after its last day goes on from its saved level, trend and seasons.  One
whose past days changed through late records is fitted anew over its saved values.
So running every day gives the same models as one run over everything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.functions.dates import as_date, reference_day_of
from monthend.operators import holt_winters as hw
from monthend.operators import series as S
from monthend.plans import forecasting as FC
from monthend.plans.closing import sales_of
from monthend.session import run_dir
from monthend.sources import read_refreshed, refresh_table

#: Run date of the saved models when none is given.
AS_OF = "2024-12-16"

#: A saved series: its model, its daily values, and sales known for days after the last one.
MODELS_SCHEMA = (
    "indicator string, product string, unit string, management string, as_of date, first date, n int, ys array<double>, "
    "ahead array<struct<date:date,qty:double>>, status string, level double, trend double, season array<double>"
)


def saved_points(models: DataFrame) -> DataFrame:
    """The daily values of saved series, and those ahead, as points."""
    past = S.series_rows(models, FC.KEYS)
    return past.unionByName(models.select(*FC.KEYS, F.inline("ahead")))


def updated_models(saved: DataFrame | None, sales: DataFrame, as_of: str | dt.date, a=FC.ALPHA, c=FC.BETA, g=FC.GAMMA) -> DataFrame:
    """The models as of a run date, from those of an earlier run and the sales loaded since.

    ``sales`` comes from :func:`~monthend.operators.aggregates.sale_rows` and holds all
    records; those loaded up to the earlier run's day are filtered out in the scan.
    """
    day, r = as_date(as_of), reference_day_of(as_of)
    new = sales.filter((F.col("loaded_at") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")) & (F.col("date") >= F.lit(FC.HISTORY_START).cast("date")))
    if saved is not None:
        before = saved.agg(F.max("as_of")).first()[0]
        new = new.filter(F.col("loaded_at") >= F.lit(before + dt.timedelta(days=1)).cast("timestamp_ntz")) if before else new
    new = new.groupBy(*FC.KEYS, "date").agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty"))
    points = new.withColumn("new", F.lit(True))
    if saved is not None:
        points = points.unionByName(saved_points(saved).withColumn("new", F.lit(False)))
    points = points.groupBy(*FC.KEYS, "date").agg(F.sum("qty").alias("qty"), F.max("new").alias("new"))
    past = F.col("date") <= F.lit(r)
    totals = {
        "ahead": F.collect_list(F.when(~past, F.struct("date", "qty"))),
        "_changed": F.min(F.when(F.col("new"), F.col("date"))),
    }
    series = S.series_arrays(points, FC.KEYS, r, where=past, totals=totals)
    if saved is None:
        old = series.select(*FC.KEYS).limit(0).selectExpr("*", "0 AS _n", "0D AS _level", "0D AS _trend", "array(0D) AS _season")
    else:
        old = saved.filter("status = 'ok'").select(
            *FC.KEYS, F.col("n").alias("_n"), F.col("level").alias("_level"), F.col("trend").alias("_trend"), F.col("season").alias("_season")
        )
    same = [series[k].eqNullSafe(old[k]) for k in FC.KEYS]
    series = hw.with_simple_start(series.join(old, same, "left").select(series["*"], "_n", "_level", "_trend", "_season"))
    goes_on = F.col("_n").isNotNull() & (F.coalesce("_changed", F.lit(dt.date.max)) >= F.date_add("first", F.col("_n")))
    state = F.when(
        goes_on, hw.fold(F.slice("ys", F.col("_n") + 1, F.col("n") - F.col("_n")), F.col("_level"), F.col("_trend"), F.col("_season"), a, c, g)
    ).when(F.col("n") >= 2 * hw.PERIOD, hw.fold(F.col("ys"), F.col("_l0"), F.col("_b0"), F.col("_s0"), a, c, g))
    return series.withColumn("_state", state).select(
        *FC.KEYS, F.lit(day).alias("as_of"), "first", "n", "ys", "ahead",
        F.when(F.col("_state").isNull(), "too_short").otherwise("ok").alias("status"),
        F.col("_state.l").alias("level"), F.col("_state.b").alias("trend"), F.col("_state.season").alias("season"),
    )


def saved_models_daily_update(
    spark: SparkSession, folder: str, as_of: str = AS_OF, a=FC.ALPHA, c=FC.BETA, g=FC.GAMMA, out: str | None = None
) -> DataFrame:
    """Bring the saved model of every series up to the day before ``as_of``.

    Where nothing is saved yet, the models of the day before are built first, so every
    run goes on from saved ones.  A run for a day that the saved models already cover
    leaves them as they are; an earlier day can't be asked for.
    """
    path = f"{out or run_dir(spark, 'saved_models')}/models"
    sales = sales_of(spark, folder)
    saved = read_refreshed(spark, path, MODELS_SCHEMA)
    if saved is None:
        saved = refresh_table(updated_models(None, sales, as_date(as_of) - dt.timedelta(days=1), a, c, g), path)
    reached = saved.agg(F.max("as_of")).first()[0]
    if reached and reached > as_date(as_of):
        raise ValueError(f"the saved models already hold {reached}")
    if reached != as_date(as_of):
        saved = refresh_table(updated_models(saved, sales, as_of, a, c, g), path)
    return saved.filter("n is not null").select(  # some series have only sales ahead
        *FC.KEYS, F.date_add("first", F.col("n") - 1).alias("fitted_to"), "n", "status", "level", "trend", "season"
    )
