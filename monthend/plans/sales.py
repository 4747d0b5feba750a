"""Queries over the sales fact: actuals, deflators, extracts, profiles and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthend.functions import code, format_si as si_label, format_thousands as thousands_label, parse_day
from monthend.functions.dates import as_date, reference_day_of
from monthend.operators import aggregates as agg
from monthend.operators import enrich, filters, quality
from monthend.plans.sqlparts import SALES_DETAILS as _DET, code as _c, day as _day, enriched as _enriched, week as _week
from monthend.sources import read_sales_records, read_table

# Month of the daily actuals and the deflator's base month when none is given.
BASE_MONTH = "202308"
# Month shown by the dashboard when none is given.
DASHBOARD_MONTH = "202310"
# Run date of the month-to-date reports when none is given.
RUN_DATE = "2024-12-21"


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return read_sales_records(spark, folder)


def _lookups(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "channel_map"), read_table(spark, folder, "region_map")


def daily_actuals(spark: SparkSession, folder: str, month: str = BASE_MONTH) -> DataFrame:
    """New-customer and acquisition sales (VL) of one month by day, indicator,
    product, unit and management unit."""
    cm, rm = _lookups(spark, folder)
    return agg.daily_actuals(_fact(spark, folder), cm, rm, month)


def deflator(spark: SparkSession, folder: str, months: Sequence[str] = (BASE_MONTH,)) -> DataFrame:
    """Net-to-gross deflator by product, unit, management and week bucket for base months."""
    cm, rm = _lookups(spark, folder)
    return agg.deflator(_fact(spark, folder), cm, rm, list(months))


def indicator_sums(
    spark: SparkSession, folder: str, keys: Sequence[str] = ("product", "unit", "territory"),
    a: str = "VL", b: str = "VLL",
) -> DataFrame:
    """Sums of two indicators side by side per key combination."""
    return agg.indicator_sums(_fact(spark, folder), keys, a, b)


def study_extract(spark: SparkSession, folder: str, first: str = "202301", last: str = "202308") -> DataFrame:
    """Daily sums over a month range by product, indicator, unit, territory, city and channel."""
    return agg.study_extract(_fact(spark, folder), first, last)


def month_extract(spark: SparkSession, folder: str, month: str = DASHBOARD_MONTH) -> DataFrame:
    """One month summed over ten descriptive dimensions as stored."""
    return agg.month_extract(_fact(spark, folder), month)


def daily_by_product(
    spark: SparkSession, folder: str, indicators: Sequence[str] = ("VL", "VLL", "GROSS")
) -> DataFrame:
    """Daily quantity per product for each requested indicator."""
    return agg.daily_by_product(_fact(spark, folder), indicators)


def daily_total(spark: SparkSession, folder: str) -> DataFrame:
    """One total and row count per indicator and day."""
    return agg.daily_total(_fact(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, NULL count and non-NULL count of every column of the fact."""
    return agg.profile(read_table(spark, folder, "sales_records"))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily quantity per weekday and indicator over days with sales."""
    return agg.weekday_profile(_fact(spark, folder))


def parse_day_first_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct day text of the fact with its lenient parse."""
    return quality.parsed_day_texts(_fact(spark, folder))


def run_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The run calendar for every sale day taken as a run date."""
    return quality.run_calendar(quality.distinct_days(_fact(spark, folder)))


def date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report text keys of every parsed sale day."""
    return quality.date_keys(quality.distinct_days(_fact(spark, folder)))


def week_bucket_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and rows by month, week-of-month bucket and indicator."""
    return agg.week_bucket_totals(_fact(spark, folder))


def format_thousands(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals per indicator as whole numbers with '.' thousands separators."""
    t = agg.indicator_day_totals(_fact(spark, folder))
    return t.withColumn("text", thousands_label("qty"))


def format_si(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals per indicator as two-significant-digit SI labels."""
    t = agg.indicator_day_totals(_fact(spark, folder))
    return t.withColumn("label", si_label("qty"))


def month_over_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly quantity per indicator and product and its change from the month before."""
    return agg.month_over_month(_fact(spark, folder))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale month, how many records were loaded more than a day late."""
    return quality.late_rows(_fact(spark, folder))


def duplicate_records_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records loaded more than once."""
    return quality.duplicate_records(_fact(spark, folder))


def unmatched_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Channels and territories of the fact that the lookups do not resolve."""
    cm, rm = _lookups(spark, folder)
    return quality.unmatched_keys(_fact(spark, folder), cm, rm)


def scope_sales(
    spark: SparkSession, folder: str, months: Sequence[str] | tuple[str, str] = ("202301", "202312"),
    between: bool = True, details: Sequence[str] = filters.SALES_DETAILS, indicators: Sequence[str] = ("VL",),
) -> DataFrame:
    """The fact scoped to months (a list, or an inclusive range), details and indicators."""
    fact = _fact(spark, folder)
    return filters.scope(fact, months, details=details, indicators=indicators, between=between).select(
        "record_id", "date_text", "month", "qty", "indicator", "detail", "product",
        "unit", "territory", "city", "channel", "loaded_at",
    )


def enrich_management(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its lookup attributes and management unit."""
    cm, rm = _lookups(spark, folder)
    fact = _fact(spark, folder).select("record_id", "channel", "territory")
    return enrich.with_management(fact, cm, rm).select(
        "record_id", "channel", "territory", "management_type", "final_channel", "region_code", "management"
    )


def channel_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Records left-joined to the channel lookup."""
    cm, _ = _lookups(spark, folder)
    fact = _fact(spark, folder).select("record_id", "channel")
    return enrich.with_channel(fact, cm).select("record_id", "channel", "management_type", "final_channel")


def region_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Records left-joined to the territory-to-region lookup."""
    _, rm = _lookups(spark, folder)
    fact = _fact(spark, folder).select("record_id", "territory")
    return enrich.with_region(fact, rm).select("record_id", "territory", "region_code")


def net_to_gross_daily_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ratio of net sales to sales per product."""
    return agg.net_to_gross_daily_ratio(_fact(spark, folder))


def approx_distinct_cities_by_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct cities per territory and month (HLL sketches)."""
    return agg.approx_distinct_cities(_fact(spark, folder))


def approx_qty_quantiles_by_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of record quantity per territory."""
    return agg.approx_qty_quantiles(_fact(spark, folder))


def top_cities_by_qty(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top ``k`` cities by sales quantity in each territory."""
    return agg.top_cities(_fact(spark, folder), k)


def sales_records_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records failing validation with the first failed rule."""
    return quality.quarantine(_fact(spark, folder))


def dashboard_feed(spark: SparkSession, folder: str, month: str = DASHBOARD_MONTH,
                   indicators: Sequence[str] = ("VL", "VLL", "GROSS")) -> DataFrame:
    """One month's daily quantity per product for three indicators, with day
    totals and their display labels."""
    fact = _fact(spark, folder).filter(F.col("month") == month)
    per_product = agg.daily_by_product(fact, indicators)
    day = Window.partitionBy("indicator", "date")
    return per_product.withColumn("day_total", F.sum("qty").over(day)).withColumn(
        "label", thousands_label("day_total")
    )


def study_extract_profile(spark: SparkSession, folder: str, first: str = "202301", last: str = "202308") -> DataFrame:
    """Type, NULL count and non-NULL count of every column of the study extract."""
    return agg.profile(study_extract(spark, folder, first, last))


def net_actuals_month_to_date(spark: SparkSession, folder: str, as_of: str = RUN_DATE) -> DataFrame:
    """Net sales (VLL) per day and series of the run's month, up to the day before it."""
    month = as_date(as_of).strftime("%Y%m")
    rows = agg.daily_actuals(_fact(spark, folder), *_lookups(spark, folder), month, indicators=("VLL",))
    return rows.filter(F.col("date") <= F.lit(reference_day_of(as_of)))


def actuals_restatement(
    spark: SparkSession, folder: str, earlier: str = "2024-06-01 00:00:00", later: str = "2024-07-01 00:00:00"
) -> DataFrame:
    """Daily actuals of any month that changed between two points in time as more records were loaded."""
    times = (F.lit(t).cast("timestamp_ntz") for t in (earlier, later))
    rows = agg.sale_rows(_fact(spark, folder), *_lookups(spark, folder), indicators=("VL",))
    return agg.restated_actuals(rows, *times)


def deflator_base_check(spark: SparkSession, folder: str, base_month: str = BASE_MONTH) -> DataFrame:
    """How well the base month's net-to-gross ratios give the net sales of every month."""
    return agg.base_month_check(agg.sale_rows(_fact(spark, folder), *_lookups(spark, folder)), base_month)


def projection_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """What becomes of all sales on the way to the projected series, by booking month and indicator."""
    from monthend.plans.forecasting import GRID

    return quality.coverage(_fact(spark, folder), *_lookups(spark, folder), {k: v for k, v in GRID.items() if k != "indicator"})


# ---------------------------------------------------------------- reference SQL (DuckDB)


DAILY_ACTUALS_SQL = f"""
SELECT {_day('date_text')} AS date, {_c('indicator')} AS indicator, {_c('product')} AS product,
       {_c('unit')} AS unit, management, sum(qty) AS qty
FROM {_enriched(f"(SELECT * FROM sales_records WHERE month = '{BASE_MONTH}' AND {_c('indicator')} = 'VL' AND {_c('detail')} IN {_DET})")}
GROUP BY ALL
"""

DEFLATOR_SQL = f"""
SELECT product, unit, management, week, qty_vl, qty_vll,
       CASE WHEN qty_vl = 0 THEN NULL ELSE qty_vll / qty_vl - 1 END AS pct
FROM (
  SELECT {_c('product')} AS product, {_c('unit')} AS unit, management, {_week(_day('date_text'))} AS week,
         coalesce(sum(CASE WHEN {_c('indicator')} = 'VL' THEN qty END), 0) AS qty_vl,
         coalesce(sum(CASE WHEN {_c('indicator')} = 'VLL' THEN qty END), 0) AS qty_vll
  FROM {_enriched(f"(SELECT * FROM sales_records WHERE month IN ('{BASE_MONTH}') AND {_c('indicator')} IN ('VL', 'VLL') AND {_c('detail')} IN {_DET})")}
  GROUP BY ALL
)
"""

INDICATOR_SUMS_SQL = f"""
SELECT {_c('product')} AS product, {_c('unit')} AS unit, {_c('territory')} AS territory,
       coalesce(sum(CASE WHEN {_c('indicator')} = 'VL' THEN qty END), 0) AS qty_a,
       coalesce(sum(CASE WHEN {_c('indicator')} = 'VLL' THEN qty END), 0) AS qty_b
FROM sales_records WHERE {_c('indicator')} IN ('VL', 'VLL')
GROUP BY ALL
"""

STUDY_EXTRACT_SQL = f"""
SELECT {_day('date_text')} AS date, {_c('product')} AS product, {_c('indicator')} AS indicator, {_c('unit')} AS unit,
       {_c('territory')} AS territory, rtrim(city) AS city, {_c('channel')} AS channel, sum(qty) AS qty
FROM sales_records WHERE month >= '202301' AND month <= '202308' AND {_c('detail')} IN {_DET}
GROUP BY ALL
"""

MONTH_EXTRACT_SQL = f"""
SELECT kind_code, product, indicator, detail, date_text, speed, month, unit, segmentation, cell_class, sum(qty) AS qty
FROM sales_records WHERE month = '{DASHBOARD_MONTH}'
GROUP BY ALL
"""

DAILY_BY_PRODUCT_SQL = f"""
SELECT indicator, date, product, coalesce(sum(qty), 0) AS qty FROM (
  SELECT {_c('indicator')} AS indicator, {_day('date_text')} AS date, {_c('product')} AS product, qty
  FROM sales_records WHERE {_c('indicator')} IN ('VL', 'VLL', 'GROSS')
) WHERE date IS NOT NULL AND product IS NOT NULL
GROUP BY ALL
"""

DAILY_TOTAL_SQL = f"""
SELECT indicator, date, coalesce(sum(qty), 0) AS qty, count(*) AS rows FROM (
  SELECT {_c('indicator')} AS indicator, {_day('date_text')} AS date, qty FROM sales_records
) WHERE date IS NOT NULL
GROUP BY ALL
"""

WEEKDAY_PROFILE_SQL = f"""
SELECT indicator, CAST(isodow(date) AS INTEGER) AS weekday, count(*) AS days, avg(qty) AS mean_qty FROM (
  {DAILY_TOTAL_SQL}
) GROUP BY ALL
"""

PARSE_DAY_FIRST_DATES_SQL = f"""
SELECT date_text, {_day('date_text')} AS date FROM (SELECT DISTINCT date_text FROM sales_records WHERE date_text IS NOT NULL)
"""

_DAYS = f"(SELECT DISTINCT {_day('date_text')} AS date FROM sales_records WHERE {_day('date_text')} IS NOT NULL)"

RUN_CALENDAR_SQL = f"""
SELECT date AS as_of, CAST(date - 1 AS DATE) AS reference_day, last_day(CAST(date - 1 AS DATE)) AS month_end,
       CAST(last_day(CAST(date - 1 AS DATE)) - CAST(date - 1 AS DATE) AS INTEGER) AS days_left,
       strftime(date, '%Y%m') AS month_key, strftime(date - INTERVAL 1 MONTH, '%Y%m') AS prev_month_key,
       strftime(date, '%Y%m%d') AS run_key
FROM {_DAYS}
"""

DATE_KEYS_SQL = f"""
SELECT date, strftime(date, '%Y%m%d') AS ymd, strftime(date, '%Y%m') AS ym, strftime(date, '%Y-%m-%d') AS iso,
       strftime(date, '%d/%m/%Y') AS dmy
FROM {_DAYS}
"""

WEEK_BUCKET_TOTALS_SQL = f"""
SELECT month, {_week(_day('date_text'))} AS week, {_c('indicator')} AS indicator,
       coalesce(sum(qty), 0) AS qty, count(*) AS rows
FROM sales_records GROUP BY ALL
"""

FORMAT_THOUSANDS_SQL = f"""
SELECT indicator, date, qty,
       replace(format('{{:,.0f}}', CASE WHEN round_even(qty, 0) = 0 THEN 0.0 ELSE round_even(qty, 0) END), ',', '.') AS text
FROM ({DAILY_TOTAL_SQL})
"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH m AS (
  SELECT month, {_c('indicator')} AS indicator, {_c('product')} AS product, coalesce(sum(qty), 0) AS qty
  FROM sales_records WHERE month IS NOT NULL GROUP BY ALL
)
SELECT a.month, a.indicator, a.product, a.qty, b.qty AS prev_qty,
       CASE WHEN b.qty IS NULL OR b.qty = 0 THEN NULL ELSE a.qty / b.qty - 1 END AS change
FROM m AS a LEFT JOIN m AS b
  ON b.month = strftime(strptime(a.month, '%Y%m') - INTERVAL 1 MONTH, '%Y%m')
 AND a.indicator = b.indicator AND a.product IS NOT DISTINCT FROM b.product
"""

LATE_ROWS_REPORT_SQL = f"""
SELECT sale_month, count(*) AS rows, count(*) FILTER (WHERE delay > 1) AS late_rows,
       (count(*) FILTER (WHERE delay > 1)) / count(*) AS late_share, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (
  SELECT strftime(d, '%Y%m') AS sale_month, CAST(loaded_at AS DATE) - d AS delay
  FROM (SELECT {_day('date_text')} AS d, loaded_at FROM sales_records) WHERE d IS NOT NULL
) GROUP BY ALL
"""

DUPLICATE_RECORDS_REPORT_SQL = """
SELECT record_id, count(*) AS copies, any_value(qty) AS qty FROM sales_records GROUP BY record_id HAVING count(*) > 1
"""

UNMATCHED_LOOKUP_KEYS_SQL = f"""
SELECT 'channel' AS lookup, {_c('channel')} AS value, count(*) AS rows, coalesce(sum(qty), 0) AS qty
FROM sales_records
WHERE channel IS NOT NULL AND {_c('channel')} NOT IN (SELECT {_c('raw_channel')} FROM channel_map WHERE raw_channel IS NOT NULL)
GROUP BY ALL
UNION ALL
SELECT 'territory' AS lookup, {_c('territory')} AS value, count(*) AS rows, coalesce(sum(qty), 0) AS qty
FROM sales_records
WHERE territory IS NOT NULL AND {_c('territory')} NOT IN (SELECT {_c('territory')} FROM region_map WHERE territory IS NOT NULL)
GROUP BY ALL
"""

SCOPE_SALES_SQL = f"""
SELECT record_id, date_text, month, qty, indicator, detail, product, unit, territory, city, channel, loaded_at
FROM sales_records
WHERE month >= '202301' AND month <= '202312' AND {_c('detail')} IN {_DET} AND {_c('indicator')} IN ('VL')
"""

ENRICH_MANAGEMENT_SQL = f"""
SELECT record_id, channel, territory, management_type, final_channel, region_code, management
FROM {_enriched("(SELECT record_id, channel, territory FROM sales_records)")}
"""

CHANNEL_LOOKUP_JOIN_SQL = f"""
SELECT f.record_id, f.channel, {_c('c.management_type')} AS management_type, {_c('c.final_channel')} AS final_channel
FROM sales_records AS f LEFT JOIN channel_map AS c ON {_c('f.channel')} = {_c('c.raw_channel')}
"""

REGION_LOOKUP_JOIN_SQL = f"""
SELECT f.record_id, f.territory, {_c('r.region_code')} AS region_code
FROM sales_records AS f LEFT JOIN region_map AS r ON {_c('f.territory')} = {_c('r.territory')}
"""

NET_TO_GROSS_DAILY_RATIO_SQL = f"""
SELECT date, product, qty_vl, qty_vll, CASE WHEN qty_vl = 0 THEN NULL ELSE qty_vll / qty_vl END AS ratio FROM (
  SELECT date, product,
         coalesce(sum(CASE WHEN ind = 'VL' THEN qty END), 0) AS qty_vl,
         coalesce(sum(CASE WHEN ind = 'VLL' THEN qty END), 0) AS qty_vll
  FROM (
    SELECT {_day('date_text')} AS date, {_c('product')} AS product, {_c('indicator')} AS ind, qty FROM sales_records
    WHERE {_c('detail')} IN {_DET} AND {_c('indicator')} IN ('VL', 'VLL')
  ) WHERE date IS NOT NULL AND product IS NOT NULL
  GROUP BY ALL
)
"""

TOP_CITIES_BY_QTY_SQL = f"""
SELECT territory, CAST(rank AS INTEGER) AS rank, city, qty FROM (
  SELECT territory, city, qty,
         row_number() OVER (PARTITION BY territory ORDER BY qty DESC NULLS LAST, city ASC) AS rank
  FROM (
    SELECT {_c('territory')} AS territory, upper(rtrim(city)) AS city, sum(qty) AS qty
    FROM sales_records WHERE {_c('indicator')} = 'VL' AND territory IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
  )
) WHERE rank <= 5
"""

SALES_RECORDS_QUARANTINE_SQL = f"""
SELECT record_id, date_text, month, qty, indicator, reason FROM (
  SELECT *, CASE
      WHEN d IS NULL THEN 'bad_date'
      WHEN month IS NULL OR NOT (month = strftime(d, '%Y%m') OR month = strftime(d + INTERVAL 1 MONTH, '%Y%m')) THEN 'bad_month'
      WHEN qty IS NULL THEN 'null_qty'
      WHEN upper(trim(indicator)) NOT IN ('VL', 'VLL', 'GROSS') OR indicator IS NULL THEN 'bad_indicator'
    END AS reason
  FROM (SELECT *, {_day('date_text')} AS d FROM sales_records)
) WHERE reason IS NOT NULL
"""

DASHBOARD_FEED_SQL = f"""
SELECT indicator, date, product, qty, day_total,
       replace(format('{{:,.0f}}', CASE WHEN round_even(day_total, 0) = 0 THEN 0.0 ELSE round_even(day_total, 0) END), ',', '.') AS label
FROM (
  SELECT indicator, date, product, qty, sum(qty) OVER (PARTITION BY indicator, date) AS day_total FROM (
    SELECT indicator, date, product, coalesce(sum(qty), 0) AS qty FROM (
      SELECT {_c('indicator')} AS indicator, {_day('date_text')} AS date, {_c('product')} AS product, qty
      FROM sales_records WHERE month = '{DASHBOARD_MONTH}' AND {_c('indicator')} IN ('VL', 'VLL', 'GROSS')
    ) WHERE date IS NOT NULL AND product IS NOT NULL
    GROUP BY ALL
  )
)
"""

_SI = """CASE WHEN qty = 0 THEN '0.0' ELSE (
  SELECT (CASE WHEN qty < 0 THEN '-' ELSE '' END)
         || CASE WHEN i = 1 THEN substr(ds, 1, 1) || '.' || substr(ds, 2, 1) WHEN i = 2 THEN ds ELSE ds || '0' END
         || ['y', 'z', 'a', 'f', 'p', 'n', 'µ', 'm', '', 'k', 'M', 'G', 'T', 'P', 'E', 'Z', 'Y'][p + 9]
  FROM (SELECT CAST(CAST(dv AS INTEGER) AS VARCHAR) AS ds, e - 3 * p + 1 AS i, p FROM (
    SELECT CASE WHEN m >= 100 THEN 10 ELSE m END AS dv, CASE WHEN m >= 100 THEN e0 + 1 ELSE e0 END AS e,
           greatest(-8, least(8, CAST(floor((CASE WHEN m >= 100 THEN e0 + 1 ELSE e0 END) / 3) AS INTEGER))) AS p
    FROM (SELECT e0, floor(CASE WHEN e0 >= 1 THEN abs(qty) / pow(10.0, e0 - 1) ELSE abs(qty) * pow(10.0, 1 - e0) END + 0.5) AS m
          FROM (SELECT CAST(floor(log10(abs(qty))) AS INTEGER) AS e0))))
) END"""

FORMAT_SI_SQL = f"""
SELECT indicator, date, qty, {_SI} AS label FROM ({DAILY_TOTAL_SQL})
"""

_PROFILE_TYPES = [
    ("record_id", "bigint"), ("date_text", "string"), ("month", "string"), ("qty", "double"),
    ("indicator", "string"), ("detail", "string"), ("product", "string"), ("unit", "string"),
    ("territory", "string"), ("city", "string"), ("channel", "string"), ("kind_code", "string"),
    ("speed", "string"), ("segmentation", "string"), ("cell_class", "string"), ("loaded_at", "timestamp_ntz"),
]

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, '{t}' AS type, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if t == "double" else "")
    + f") AS nulls, count(*) - count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if t == "double" else "")
    + ") AS non_nulls FROM sales_records"
    for c, t in _PROFILE_TYPES
)

_SALES = f"""(
  SELECT month, {_day('date_text')} AS date, {_c('indicator')} AS indicator, {_c('product')} AS product, {_c('unit')} AS unit,
         management, loaded_at, qty
  FROM {_enriched(f"(SELECT * FROM sales_records WHERE {_c('indicator')} IN ('VL', 'VLL') AND {_c('detail')} IN {_DET})")}
)"""

NET_ACTUALS_MONTH_TO_DATE_SQL = f"""
SELECT date, indicator, product, unit, management, sum(qty) AS qty FROM {_SALES}
WHERE month = '{as_date(RUN_DATE):%Y%m}' AND indicator = 'VLL' AND date <= DATE '{reference_day_of(RUN_DATE)}'
GROUP BY ALL
"""

ACTUALS_RESTATEMENT_SQL = f"""
WITH s AS (SELECT * FROM {_SALES} WHERE month IS NOT NULL AND indicator = 'VL' AND loaded_at < TIMESTAMP '2024-07-01')
SELECT month, date, indicator, product, unit, management,
       sum(qty) FILTER (WHERE loaded_at < TIMESTAMP '2024-06-01') AS qty_before, sum(qty) AS qty_after,
       coalesce(sum(qty), 0) - coalesce(sum(qty) FILTER (WHERE loaded_at < TIMESTAMP '2024-06-01'), 0) AS change
FROM s GROUP BY ALL HAVING max(loaded_at) >= TIMESTAMP '2024-06-01'
"""

DEFLATOR_BASE_CHECK_SQL = f"""
WITH w AS (
  SELECT month, product, unit, management, {_week('date')} AS week,
         coalesce(sum(qty) FILTER (WHERE indicator = 'VL'), 0) AS vl, coalesce(sum(qty) FILTER (WHERE indicator = 'VLL'), 0) AS vll
  FROM {_SALES} WHERE month IS NOT NULL GROUP BY ALL
), b AS (SELECT * FROM w WHERE month = '{BASE_MONTH}' AND vl <> 0), j AS (
  SELECT w.*, b.vll / b.vl AS ratio FROM w LEFT JOIN b ON w.week = b.week AND w.product IS NOT DISTINCT FROM b.product
   AND w.unit IS NOT DISTINCT FROM b.unit AND w.management IS NOT DISTINCT FROM b.management
), t AS (
  SELECT month, product, unit, management, sum(vl) FILTER (WHERE ratio IS NOT NULL) AS qty_vl,
         sum(vll) FILTER (WHERE ratio IS NOT NULL) AS qty_vll, sum(vl * ratio) AS implied_vll,
         coalesce(sum(vl) FILTER (WHERE ratio IS NULL), 0) AS uncovered_vl
  FROM j GROUP BY ALL
)
SELECT month, product, unit, management, qty_vl, qty_vll, implied_vll,
       CASE WHEN qty_vll <> 0 THEN implied_vll / qty_vll END AS ratio, uncovered_vl FROM t
"""

_EXTRACT_TYPES = {"date": "date", "product": "string", "indicator": "string", "unit": "string", "territory": "string",
                  "city": "string", "channel": "string", "qty": "double"}

STUDY_EXTRACT_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", '{t}' AS type, count(*) - count({c}) AS nulls, count({c}) AS non_nulls FROM ({STUDY_EXTRACT_SQL})"""
    for c, t in _EXTRACT_TYPES.items()
)

PROJECTION_COVERAGE_SQL = f"""
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY record_id) AS copy, {_day('date_text')} AS d, {_c('indicator')} AS ind, {_c('detail')} IN {_DET} AS counted
  FROM sales_records WHERE {_c('indicator')} IN ('VL', 'VLL')
), base AS (
  SELECT month, ind AS indicator, coalesce(sum(qty) FILTER (WHERE copy = 1), 0) AS sold, coalesce(sum(qty) FILTER (WHERE copy > 1), 0) AS reloaded,
         coalesce(sum(qty) FILTER (WHERE counted IS NOT TRUE), 0) AS other_detail,
         coalesce(sum(qty) FILTER (WHERE counted AND d IS NULL), 0) AS no_day,
         coalesce(sum(qty) FILTER (WHERE counted AND d IS NOT NULL), 0) AS behind
  FROM f GROUP BY ALL
), j AS (
  SELECT month, ind AS indicator, management, qty,
         coalesce({_c('product')} IN ('FIBRA', 'NOVA FIBRA') AND {_c('unit')} IN ('VAREJO', 'EMPRESARIAL')
                  AND management IN ('RSE', 'RCS', 'RNN', 'TLV', 'WEB', 'OUTROS NACIONAIS'), false) AS inside
  FROM {_enriched("(SELECT * FROM f WHERE counted AND d IS NOT NULL)")}
), joined AS (
  SELECT month, indicator, coalesce(sum(qty), 0) AS total, coalesce(sum(qty) FILTER (WHERE management IS NULL), 0) AS no_management,
         coalesce(sum(qty) FILTER (WHERE management IS NOT NULL AND NOT inside), 0) AS other_series,
         coalesce(sum(qty) FILTER (WHERE inside), 0) AS projected
  FROM j GROUP BY ALL
)
SELECT b.month, b.indicator, sold, reloaded, coalesce(total, 0) - behind AS lookup_repeats, other_detail, no_day,
       coalesce(no_management, 0) AS no_management, coalesce(other_series, 0) AS other_series, coalesce(projected, 0) AS projected
FROM base AS b LEFT JOIN joined AS j ON b.month IS NOT DISTINCT FROM j.month AND b.indicator = j.indicator
"""
