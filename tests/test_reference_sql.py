"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import duckdb
import pytest

from monthend.plans import closing, forecasting, gross, projections, runs, sales
from monthend.streaming import jobs
from tests.conftest import normalise

TABLES = ["sales_records", "channel_map", "region_map", "series_history", "branch_projection", "daily_projection",
          "load_status", "gross_lines"]

CASES = {
    "daily_actuals": (sales.daily_actuals, sales.DAILY_ACTUALS_SQL),
    "deflator": (sales.deflator, sales.DEFLATOR_SQL),
    "indicator_sums": (sales.indicator_sums, sales.INDICATOR_SUMS_SQL),
    "study_extract": (sales.study_extract, sales.STUDY_EXTRACT_SQL),
    "month_extract": (sales.month_extract, sales.MONTH_EXTRACT_SQL),
    "daily_by_product": (sales.daily_by_product, sales.DAILY_BY_PRODUCT_SQL),
    "daily_total": (sales.daily_total, sales.DAILY_TOTAL_SQL),
    "weekday_profile": (sales.weekday_profile, sales.WEEKDAY_PROFILE_SQL),
    "parse_day_first_dates": (sales.parse_day_first_dates, sales.PARSE_DAY_FIRST_DATES_SQL),
    "run_calendar": (sales.run_calendar, sales.RUN_CALENDAR_SQL),
    "date_keys": (sales.date_keys, sales.DATE_KEYS_SQL),
    "week_bucket_totals": (sales.week_bucket_totals, sales.WEEK_BUCKET_TOTALS_SQL),
    "format_thousands": (sales.format_thousands, sales.FORMAT_THOUSANDS_SQL),
    "month_over_month_change": (sales.month_over_month_change, sales.MONTH_OVER_MONTH_CHANGE_SQL),
    "late_rows_report": (sales.late_rows_report, sales.LATE_ROWS_REPORT_SQL),
    "duplicate_records_report": (sales.duplicate_records_report, sales.DUPLICATE_RECORDS_REPORT_SQL),
    "unmatched_lookup_keys": (sales.unmatched_lookup_keys, sales.UNMATCHED_LOOKUP_KEYS_SQL),
    "scope_sales": (sales.scope_sales, sales.SCOPE_SALES_SQL),
    "enrich_management": (sales.enrich_management, sales.ENRICH_MANAGEMENT_SQL),
    "channel_lookup_join": (sales.channel_lookup_join, sales.CHANNEL_LOOKUP_JOIN_SQL),
    "region_lookup_join": (sales.region_lookup_join, sales.REGION_LOOKUP_JOIN_SQL),
    "net_to_gross_daily_ratio": (sales.net_to_gross_daily_ratio, sales.NET_TO_GROSS_DAILY_RATIO_SQL),
    "top_cities_by_qty": (sales.top_cities_by_qty, sales.TOP_CITIES_BY_QTY_SQL),
    "sales_records_quarantine": (sales.sales_records_quarantine, sales.SALES_RECORDS_QUARANTINE_SQL),
    "dashboard_feed": (sales.dashboard_feed, sales.DASHBOARD_FEED_SQL),
    "net_actuals_month_to_date": (sales.net_actuals_month_to_date, sales.NET_ACTUALS_MONTH_TO_DATE_SQL),
    "actuals_restatement": (sales.actuals_restatement, sales.ACTUALS_RESTATEMENT_SQL),
    "deflator_base_check": (sales.deflator_base_check, sales.DEFLATOR_BASE_CHECK_SQL),
    "study_extract_profile": (sales.study_extract_profile, sales.STUDY_EXTRACT_PROFILE_SQL),
    "projection_coverage": (sales.projection_coverage, sales.PROJECTION_COVERAGE_SQL),
    "series_history_build": (closing.series_history_build, closing.SERIES_HISTORY_BUILD_SQL),
    "branch_summary": (projections.branch_summary, projections.BRANCH_SUMMARY_SQL),
    "exclude_base_and_gross": (projections.exclude_base_and_gross, projections.EXCLUDE_BASE_AND_GROSS_SQL),
    "branch_pivot": (projections.branch_pivot, projections.BRANCH_PIVOT_SQL),
    "daily_pivot": (projections.daily_pivot, projections.DAILY_PIVOT_SQL),
    "history_since": (forecasting.history_since, forecasting.HISTORY_SINCE_SQL),
    "training_history": (forecasting.training_history, forecasting.TRAINING_HISTORY_SQL),
    "slice_series": (forecasting.slice_series, forecasting.SLICE_SERIES_SQL),
    "series_grid_restrict": (forecasting.series_grid_restrict, forecasting.SERIES_GRID_RESTRICT_SQL),
    "series_grid_missing": (forecasting.series_grid_missing, forecasting.SERIES_GRID_MISSING_SQL),
    "stale_series_report": (forecasting.stale_series_report, forecasting.STALE_SERIES_REPORT_SQL),
    "series_head_tail": (forecasting.series_head_tail, forecasting.SERIES_HEAD_TAIL_SQL),
    "densify_daily": (forecasting.densify_daily, forecasting.DENSIFY_DAILY_SQL),
    "split_train_test": (forecasting.split_train_test, forecasting.SPLIT_TRAIN_TEST_SQL),
    "decompose_weekly": (forecasting.decompose_weekly, forecasting.DECOMPOSE_WEEKLY_SQL),
    "holt_winters_fit_given": (forecasting.holt_winters_fit_given, forecasting.HOLT_WINTERS_FIT_GIVEN_SQL),
    "holt_winters_forecast_given": (forecasting.holt_winters_forecast_given, forecasting.HOLT_WINTERS_FORECAST_GIVEN_SQL),
    "month_end_forecast_given": (forecasting.month_end_forecast_given, forecasting.MONTH_END_FORECAST_GIVEN_SQL),
    "residual_anomaly_days": (forecasting.residual_anomaly_days, forecasting.RESIDUAL_ANOMALY_DAYS_SQL),
    "decompose_monthly": (forecasting.decompose_monthly, forecasting.DECOMPOSE_MONTHLY_SQL),
    "forecast_timeline": (forecasting.forecast_timeline, forecasting.FORECAST_TIMELINE_SQL),
    "backtest_holdout_given": (forecasting.backtest_holdout_given, forecasting.BACKTEST_HOLDOUT_GIVEN_SQL),
    "backtest_error_summary": (forecasting.backtest_error_summary, forecasting.BACKTEST_ERROR_SUMMARY_SQL),
    "apply_deflator": (forecasting.apply_deflator, forecasting.APPLY_DEFLATOR_SQL),
    "combine_actuals_forecasts": (forecasting.combine_actuals_forecasts, forecasting.COMBINE_ACTUALS_FORECASTS_SQL),
    "forecast_vs_upstream_projection": (forecasting.forecast_vs_upstream_projection, forecasting.FORECAST_VS_UPSTREAM_PROJECTION_SQL),
    "holt_winters_fit_grid": (forecasting.holt_winters_fit_grid, forecasting.HOLT_WINTERS_FIT_GRID_SQL),
    "city_series_month_end_forecast": (forecasting.city_series_month_end_forecast, forecasting.CITY_SERIES_MONTH_END_FORECAST_SQL),
    "territory_weekly_seasonality": (forecasting.territory_weekly_seasonality, forecasting.TERRITORY_WEEKLY_SEASONALITY_SQL),
    "format_si": (sales.format_si, sales.FORMAT_SI_SQL),
    "gross_lines_parse": (gross.gross_lines_parse, gross.GROSS_LINES_PARSE_SQL),
    "gross_type_market_filter": (gross.gross_type_market_filter, gross.GROSS_TYPE_MARKET_FILTER_SQL),
    "installation_pivot": (gross.installation_pivot, gross.INSTALLATION_PIVOT_SQL),
    "migration_summary": (gross.migration_summary, gross.MIGRATION_SUMMARY_SQL),
    "month_end_forecast_grid": (forecasting.month_end_forecast_grid, forecasting.MONTH_END_FORECAST_GRID_SQL),
    "column_profile": (sales.column_profile, sales.COLUMN_PROFILE_SQL),
    "sales_records_ingest": (runs.sales_records_ingest, runs.SALES_RECORDS_INGEST_SQL),
    "deflator_refresh": (runs.deflator_refresh, runs.DEFLATOR_REFRESH_SQL),
    "export_sorted_csv": (runs.export_sorted_csv, runs.EXPORT_SORTED_CSV_SQL),
    "month_to_date_actuals_refresh": (runs.month_to_date_actuals_refresh, runs.MONTH_TO_DATE_ACTUALS_REFRESH_SQL),
    "actuals_history_upsert": (runs.actuals_history_upsert, runs.ACTUALS_HISTORY_UPSERT_SQL),
    "load_status_stamp": (runs.load_status_stamp, runs.LOAD_STATUS_STAMP_SQL),
    "gross_extract_snapshot": (runs.gross_extract_snapshot, runs.GROSS_EXTRACT_SNAPSHOT_SQL),
    "stream_validated_ingest": (jobs.stream_validated_ingest, jobs.STREAM_VALIDATED_INGEST_SQL),
    "stream_month_to_date_actuals": (jobs.stream_month_to_date_actuals, jobs.STREAM_MONTH_TO_DATE_ACTUALS_SQL),
    "stream_daily_totals_with_lateness": (jobs.stream_daily_totals_with_lateness, jobs.STREAM_DAILY_TOTALS_WITH_LATENESS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root, odd):
    return odd if request.param == "odd" else f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, duck, name):
    fn, sql = CASES[name]
    got = fn(spark, folder)
    rel = duck.sql(sql)
    assert [c.lower() for c in got.columns] == [c.lower() for c in rel.columns]
    want = rel.fetchall()
    have = [tuple(r) for r in got.collect()]
    assert len(have) == len(want)
    assert normalise(have) == normalise(want)
