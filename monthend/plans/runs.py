"""Jobs that publish tables: refreshes, appends, snapshots, merges and the daily run.

Each job computes its result lazily, writes it with one bulk Spark write and
returns the written table read back.  Output folders default to a fresh
folder under the cluster's shared folder (``spark.checkpoint.dir``); pass
``out`` to publish somewhere else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.functions.dates import as_date, reference_day_of
from monthend.operators import aggregates as agg
from monthend.operators import holt_winters as hw
from monthend.operators import quality
from monthend.operators import series as S
from monthend.operators.filters import label_series
from monthend.operators.pivots import widen
from monthend.plans import forecasting as FC
from monthend.plans import gross, projections, sales
from monthend.plans.sqlparts import SALES_DETAILS as _DET
from monthend.plans.sqlparts import code as _c
from monthend.plans.sqlparts import day as _day
from monthend.plans.sqlparts import enriched as _enriched
from monthend.session import run_dir
from monthend.sources import (
    append_rows,
    by_month,
    export_csv,
    read_csv_export,
    read_sales_records,
    read_table,
    refresh_table,
    read_written,
    replace_partition,
    replace_partitions,
    snapshot,
    stamp_load,
    write_report,
)

# Run date used for dated exports when none is given.
RUN_DATE = "2024-12-21"
STAGING_COLUMNS = ["date", "indicator", "product", "unit", "management", "qty", "kind"]
ACTUALS_SCHEMA = "date date, indicator string, product string, unit string, management string, qty double"
DEFLATOR_SCHEMA = (
    "product string, unit string, management string, week string, qty_vl double, qty_vll double, pct double"
)


def _key(day) -> str:
    return as_date(day).strftime("%Y%m%d")


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or run_dir(spark, name)


def deflator_refresh(
    spark: SparkSession, folder: str, base_month: str = "202308", run_date: str = RUN_DATE, out: str | None = None
) -> DataFrame:
    """Rebuild the deflator table for a base month (replaced only once computed)
    and export it sorted by its four keys as a dated ';' file."""
    root = _out(spark, out, "deflator_refresh")
    result = sales.deflator(spark, folder, [base_month])
    table = refresh_table(result, f"{root}/deflator")
    path = export_csv(table, f"{root}/export", f"deflator_{_key(run_date)}",
                      ["product", "unit", "management", "week"])
    return read_csv_export(spark, path, DEFLATOR_SCHEMA)


def month_to_date_rows(spark: SparkSession, folder: str, as_of) -> DataFrame:
    """The run month's daily actuals up to the reference day, tagged ``actual``.

    Rows with an unparsable day stay as their own group (their month matches).
    """
    r = reference_day_of(as_of)
    month = as_date(as_of).strftime("%Y%m")
    rows = sales.daily_actuals(spark, folder, month)
    return rows.filter(F.col("date").isNull() | (F.col("date") <= F.lit(r))).withColumn("kind", F.lit("actual"))


def month_to_date_actuals_refresh(
    spark: SparkSession, folder: str, as_of: str = RUN_DATE, out: str | None = None
) -> DataFrame:
    """Replace the run month's staging rows with its actuals and export them by date."""
    root = _out(spark, out, "month_to_date_actuals_refresh")
    month = as_date(as_of).strftime("%Y%m")
    rows = month_to_date_rows(spark, folder, as_of).withColumn("month", F.lit(month))
    replace_partition(rows, f"{root}/staging", "month", month)
    staged = read_written(spark, f"{root}/staging", rows.schema).filter(F.col("month") == month).drop("month")
    export_csv(staged, f"{root}/export", f"tendencia_{_key(as_of)}", ["date", "indicator", "product", "unit", "management"])
    return staged.select(*STAGING_COLUMNS)


def month_end_forecast_append(
    spark: SparkSession, folder: str, as_of: str = RUN_DATE, out: str | None = None
) -> DataFrame:
    """Estimate a model per grid series, forecast to month end and append the rows
    to the staging table and to the run's export.  A series that cannot be fitted
    (too short or not finite) gets no rows; the others continue."""
    root = _out(spark, out, "month_end_forecast_append")
    fit = hw.fit_estimated(FC.month_end_arrays(spark, folder, as_of), FC.KEYS, horizon=FC.month_end_horizon(as_of))
    rows = hw.forecast_rows(fit, FC.KEYS).select(
        "date", *FC.KEYS, F.col("forecast").alias("qty"), F.lit("forecast").alias("kind")
    )
    # Materialise once: the same rows go to two sinks.
    path = f"{root}/_forecasts"
    rows.write.mode("overwrite").parquet(path)
    forecasts = spark.read.parquet(path)
    month = as_date(as_of).strftime("%Y%m")
    append_rows(forecasts.withColumn("month", F.lit(month)), f"{root}/staging", STAGING_COLUMNS, ["month"])
    export_csv(forecasts, f"{root}/export", f"tendencia_{_key(as_of)}", ["date"], mode="append")
    return forecasts


def combine_to_staging(
    spark: SparkSession, folder: str, as_of: str = RUN_DATE, out: str | None = None
) -> DataFrame:
    """Actuals and forecasts of the run month written once, replacing that month."""
    root = _out(spark, out, "staging")
    month = as_date(as_of).strftime("%Y%m")
    combined = FC.combine_actuals_forecasts(spark, folder, as_of).withColumn("month", F.lit(month))
    replace_partition(combined, f"{root}/staging", "month", month)
    return read_written(spark, f"{root}/staging", combined.schema).filter(F.col("month") == month).drop("month")


def projection_tables(spark: SparkSession, folder: str, month: str) -> dict[str, DataFrame]:
    """The four report tables: branch detail and pivot, daily detail and pivot."""
    summary = projections.branch_summary(spark, folder, month)
    daily = projections.daily_projection_rows(read_table(spark, folder, "daily_projection"), month)
    return {
        "branch_detail": summary,
        "branch_pivot": projections.branch_pivot_table(summary),
        "daily_detail": daily,
        "daily_pivot": projections.daily_pivot_table(daily, month),
    }


def wide_projection_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Both pivots of the report with a column per indicator and product, or per day."""
    return {
        "branch_pivot_wide": widen(tables["branch_pivot"], ["branch"], ["indicator", "product"], "qty"),
        "daily_pivot_wide": widen(tables["daily_pivot"], ["indicator", "product", "management"], ["date"], "qty_final"),
    }


def _report_index(spark: SparkSession, tables: dict[str, DataFrame], paths: dict[str, str], run_date) -> DataFrame:
    """Row count of every published report table for the run date, read back."""
    parts = [
        read_written(spark, p, tables[name].schema.add("run_date", "date"))
        .filter(F.col("run_date") == F.lit(as_date(run_date)))
        .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("run_date", F.lit(as_date(run_date)))


def projection_report(
    spark: SparkSession, folder: str, month: str = projections.REPORT_MONTH, run_date: str = RUN_DATE,
    out: str | None = None,
) -> DataFrame:
    """Publish the projection report for the run date; returns the row count of each table.

    The tables are the branch detail, the daily detail and their pivots, long and wide.
    """
    root = _out(spark, out, "projection_report")
    tables = projection_tables(spark, folder, month)
    tables |= wide_projection_tables(tables)
    paths = write_report(tables, root, as_date(run_date))
    return _report_index(spark, tables, paths, run_date)


def projection_report_wide(
    spark: SparkSession, folder: str, month: str = projections.REPORT_MONTH, run_date: str = RUN_DATE,
    out: str | None = None,
) -> DataFrame:
    """Publish the report's wide pivots for the run date; returns the one by branch.

    Its columns are the branch, one per indicator and product, and the total.
    """
    root = _out(spark, out, "projection_report_wide")
    tables = wide_projection_tables(projection_tables(spark, folder, month))
    paths = write_report(tables, root, as_date(run_date))
    published = read_written(spark, paths["branch_pivot_wide"], tables["branch_pivot_wide"].schema.add("run_date", "date"))
    return published.filter(F.col("run_date") == F.lit(as_date(run_date))).drop("run_date")


def daily_projection_run(
    spark: SparkSession, folder: str, as_of: str = RUN_DATE, base_month: str = "202308", out: str | None = None
) -> DataFrame:
    """The daily run: deflator, month-to-date actuals, estimated month-end
    forecasts, combined staging table with the net projection, and reports.

    Returns the staging table of the run month: actual and forecast VL rows,
    each with the deflator-implied net quantity.
    """
    root = _out(spark, out, "daily_projection_run")
    month = as_date(as_of).strftime("%Y%m")
    defl = refresh_table(sales.deflator(spark, folder, [base_month]), f"{root}/deflator")
    actual = month_to_date_rows(spark, folder, as_of).drop("kind")
    fit = hw.fit_estimated(FC.month_end_arrays(spark, folder, as_of), FC.KEYS, horizon=FC.month_end_horizon(as_of))
    fc = hw.forecast_rows(fit, FC.KEYS).withColumnRenamed("forecast", "qty")
    combined = S.combine(actual, fc, ["date", "indicator", "product", "unit", "management", "qty"])
    staged = FC.with_net(combined, defl).drop("week", "pct")
    staged = staged.withColumn("month", F.lit(month))
    replace_partition(staged, f"{root}/staging", "month", month)
    write_report(projection_tables(spark, folder, month), f"{root}/reports", as_date(as_of))
    return read_written(spark, f"{root}/staging", staged.schema).filter(F.col("month") == month).drop("month")


def model_study(
    spark: SparkSession, folder: str, indicator: str = "VLL", first: str = "202301", last: str = "202308",
    cutoff: str = "2023-08-01", horizon: int = 31, ahead: int = 7, run_date: str = RUN_DATE, out: str | None = None,
) -> DataFrame:
    """Study one indicator summed over all other dimensions; publishes ``profile`` and ``study``.

    Profiles the study extract, densifies its daily totals, decomposes them at periods 7
    and 30, backtests a hold-out month with estimated parameters and refits on
    everything for ``ahead`` days.  Returns the study, one row per day: observed value,
    components, hold-out forecast and refit forecast.
    """
    root = _out(spark, out, "model_study")
    extract = agg.study_extract(read_sales_records(spark, folder), first, last)
    pts = S.daily_points(label_series(extract.filter(F.col("indicator") == indicator), series=indicator), ["series"])
    arrays = S.series_arrays(pts, ["series"])
    w = S.decompose_rows(arrays, ["series"], 7).select("date", F.col("trend").alias("trend_7"), F.col("seasonal").alias("seasonal_7"))
    mth = S.decompose_rows(arrays, ["series"], 30).select("date", F.col("trend").alias("trend_30"),
                                                          F.col("seasonal").alias("seasonal_30"))
    train = FC.training_part(arrays, ["series"], F.lit(as_date(cutoff)), horizon).filter(F.col("n") >= 14)
    back = FC.aligned_forecasts(hw.fit_estimated(train, ["series", "_act"], horizon=horizon), ["series"])
    refit = hw.forecast_rows(hw.fit_estimated(arrays, ["series"], horizon=ahead), ["series"])
    days = S.series_rows(arrays, ["series"]).select("date", F.col("qty").alias("observed"))
    study = (
        days.join(w, "date", "left").join(mth, "date", "left")
        .join(back.select("date", F.col("forecast").alias("holdout_forecast")), "date", "full_outer")
        .join(refit.select("date", F.col("forecast").alias("refit_forecast")), "date", "full_outer")
    )
    paths = write_report({"profile": agg.profile(extract), "study": study}, root, as_date(run_date))
    published = read_written(spark, paths["study"], study.schema.add("run_date", "date"))
    return published.filter(F.col("run_date") == F.lit(as_date(run_date))).drop("run_date")


def gross_statement(
    spark: SparkSession, folder: str, month: str = gross.GROSS_MONTH, run_date: str = RUN_DATE, out: str | None = None
) -> DataFrame:
    """Monthly gross statement: snapshot the month's extract, parse it and publish
    the installation pivot and migration summary; returns their row counts."""
    root = _out(spark, out, "gross_statement")
    lines = read_table(spark, folder, "gross_lines").filter(F.col("file_month") == month)
    snapshot(lines, f"{root}/snapshot", as_date(run_date))
    from monthend.sources import parse_gross_lines

    rows = parse_gross_lines(lines)
    tables = {"installation": gross.installation_table(rows), "migration": gross.migration_table(rows)}
    paths = write_report(tables, f"{root}/reports", as_date(run_date))
    return _report_index(spark, tables, paths, run_date)


def gross_extract_snapshot(
    spark: SparkSession, folder: str, month: str = gross.GROSS_MONTH, run_date: str = RUN_DATE, out: str | None = None
) -> DataFrame:
    """Keep the month's raw extract lines under the run date's partition."""
    root = _out(spark, out, "gross_extract_snapshot")
    lines = read_table(spark, folder, "gross_lines").filter(F.col("file_month") == month).select("line_no", "line")
    snapshot(lines, f"{root}/snapshot", as_date(run_date))
    schema = lines.schema.add("run_date", "date")
    return read_written(spark, f"{root}/snapshot", schema).filter(F.col("run_date") == F.lit(as_date(run_date)))


def load_status_stamp(
    spark: SparkSession, folder: str, at: str = "2024-12-21 06:30:15", out: str | None = None
) -> DataFrame:
    """Stamp every load status row with the run's load time and keep it as a new snapshot."""
    root = _out(spark, out, "load_status_stamp")
    stamped = stamp_load(read_table(spark, folder, "load_status"), at).select("table_name", "loaded_at")
    stamp_key = dt.datetime.fromisoformat(str(at)).strftime("%Y%m%d%H%M%S")
    path = f"{root}/load_status/stamp={stamp_key}"
    stamped.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_sorted_csv(
    spark: SparkSession, folder: str, month: str = sales.BASE_MONTH, run_date: str = RUN_DATE, out: str | None = None
) -> DataFrame:
    """Export one month's daily actuals as a sorted ';' CSV into the run date's folder."""
    root = _out(spark, out, "export_sorted_csv")
    rows = sales.daily_actuals(spark, folder, month)
    keys = ["date", "indicator", "product", "unit", "management"]
    path = export_csv(rows, root, _key(run_date), [F.col(k).asc_nulls_first() for k in keys])
    return read_csv_export(spark, path, ACTUALS_SCHEMA)


def upsert_month_actuals(actuals: DataFrame, path: str) -> None:
    """Merge recomputed months into the actuals history.

    ``actuals`` holds complete months (a ``month`` column); each month present
    replaces its partition, so new keys appear, changed ones update and keys
    no longer present disappear, while other months stay untouched.
    """
    replace_partitions(actuals, path, ["month"])


def actuals_history_upsert(
    spark: SparkSession, folder: str, months: list[str] | None = None, out: str | None = None
) -> DataFrame:
    """Maintain daily actuals for all months by merging each month's recomputed rows."""
    root = _out(spark, out, "actuals_history")
    fact = read_sales_records(spark, folder)
    if months is not None:
        fact = fact.filter(F.col("month").isin(*months))
    cm, rm = read_table(spark, folder, "channel_map"), read_table(spark, folder, "region_map")
    rows = agg.daily_actuals(fact.filter(F.col("month").isNotNull()), cm, rm, None, with_month=True)
    upsert_month_actuals(rows, f"{root}/actuals")
    if months is not None:
        found = {r["month"] for r in rows.select("month").distinct().collect()}
        for month in set(months) - found:  # recomputed to nothing
            replace_partition(rows.limit(0), f"{root}/actuals", "month", month)
    return read_written(spark, f"{root}/actuals", rows.schema).select(
        "month", "date", "indicator", "product", "unit", "management", "qty"
    )


def sales_records_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the raw fact with its declared schema, validate, drop reloaded copies,
    write the clean table partitioned by month and the failures to quarantine."""
    root = _out(spark, out, "sales_records_ingest")
    fact = read_sales_records(spark, folder)
    checked = quality.validated(fact)
    clean = quality.clean_rows(checked)
    by_month(clean, months=fact, distinct=True).write.mode("overwrite").partitionBy("month").parquet(f"{root}/clean")
    checked.filter(F.col("reason").isNotNull()).select(
        "record_id", "date_text", "month", "qty", "indicator", "reason"
    ).write.mode("overwrite").parquet(f"{root}/quarantine")
    return read_written(spark, f"{root}/clean", clean.schema).select(*quality.CLEAN_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RUN_MONTH = as_date(RUN_DATE).strftime("%Y%m")
_RUN_REF = reference_day_of(RUN_DATE)

_VALIDATED = f"""(
  SELECT *, CASE
      WHEN d IS NULL THEN 'bad_date'
      WHEN month IS NULL OR NOT (month = strftime(d, '%Y%m') OR month = strftime(d + INTERVAL 1 MONTH, '%Y%m')) THEN 'bad_month'
      WHEN qty IS NULL THEN 'null_qty'
      WHEN indicator IS NULL OR upper(trim(indicator)) NOT IN ('VL', 'VLL', 'GROSS') THEN 'bad_indicator'
    END AS reason
  FROM (SELECT *, {_day('date_text')} AS d FROM sales_records)
)"""

SALES_RECORDS_INGEST_SQL = f"""
SELECT DISTINCT record_id, d AS date, month, qty, {_c('indicator')} AS indicator, {_c('detail')} AS detail,
       {_c('product')} AS product, {_c('unit')} AS unit, {_c('territory')} AS territory, rtrim(city) AS city,
       {_c('channel')} AS channel, loaded_at
FROM {_VALIDATED} WHERE reason IS NULL
"""

DEFLATOR_REFRESH_SQL = sales.DEFLATOR_SQL

EXPORT_SORTED_CSV_SQL = sales.DAILY_ACTUALS_SQL

MONTH_TO_DATE_ACTUALS_REFRESH_SQL = f"""
SELECT date, indicator, product, unit, management, qty, 'actual' AS kind
FROM ({sales.DAILY_ACTUALS_SQL.replace(f"month = '{sales.BASE_MONTH}'", f"month = '{_RUN_MONTH}'")})
WHERE date IS NULL OR date <= DATE '{_RUN_REF}'
"""

ACTUALS_HISTORY_UPSERT_SQL = f"""
SELECT month, {_day('date_text')} AS date, {_c('indicator')} AS indicator, {_c('product')} AS product,
       {_c('unit')} AS unit, management, sum(qty) AS qty
FROM {_enriched(f"(SELECT * FROM sales_records WHERE month IS NOT NULL AND {_c('indicator')} = 'VL' AND {_c('detail')} IN {_DET})")}
GROUP BY ALL
"""

LOAD_STATUS_STAMP_SQL = """
SELECT table_name, '2024-12-21 06:30:15' AS loaded_at FROM load_status
"""

GROSS_EXTRACT_SNAPSHOT_SQL = f"""
SELECT line_no, line, DATE '{RUN_DATE}' AS run_date FROM gross_lines WHERE file_month = '{gross.GROSS_MONTH}'
"""
