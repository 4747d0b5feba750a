"""Queries over the monthly gross extract (semicolon text lines)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.operators.filters import match_type
from monthend.operators.pivots import pivot_totals
from monthend.sources import GROSS_HEADER, parse_gross_lines, read_table

# Extract month used when none is given.
GROSS_MONTH = "202308"
# Markets reported in the gross statement.
MARKETS = ("VAREJO", "EMPRESARIAL")


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parse_gross_lines(read_table(spark, folder, "gross_lines"))


def gross_lines_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every non-header extract line."""
    return parsed_lines(spark, folder)


def gross_type_market_filter(
    spark: SparkSession, folder: str, pattern: str = "INSTALACAO",
    markets: Sequence[str] = MARKETS, month: str = GROSS_MONTH,
) -> DataFrame:
    """Parsed rows of a month whose type contains ``pattern`` and market is listed."""
    rows = parsed_lines(spark, folder).filter(F.col("file_month") == month)
    return match_type(rows, pattern, markets)


def installation_table(rows: DataFrame, markets: Sequence[str] = MARKETS, label: str = "INSTALACAO") -> DataFrame:
    """State x market pivot of projected installations with ``label`` margins."""
    kept = match_type(rows, "INSTALACAO", markets)
    p = pivot_totals(kept, ["state"], ["market"], "projected", label, column_labels=[(m,) for m in markets])
    return p.select("state", "market", "projected")


def installation_pivot(spark: SparkSession, folder: str, month: str = GROSS_MONTH) -> DataFrame:
    """Projected installations by state and market for one extract month."""
    rows = parsed_lines(spark, folder).filter(F.col("file_month") == month)
    return installation_table(rows)


def migration_table(rows: DataFrame, markets: Sequence[str] = MARKETS, label: str = "MIGRACAO") -> DataFrame:
    """Produced and projected migrations per market plus a ``label`` total row."""
    kept = match_type(rows, "MIGRACAO", markets)
    out = kept.rollup("market").agg(
        F.coalesce(F.sum("produced"), F.lit(0.0)).alias("produced"),
        F.coalesce(F.sum("projected"), F.lit(0.0)).alias("projected"),
        F.grouping("market").alias("_g"),
    )
    return out.select(
        F.when(F.col("_g") == 1, F.lit(label)).otherwise(F.col("market")).alias("market"),
        "produced", "projected",
    )


def migration_summary(spark: SparkSession, folder: str, month: str = GROSS_MONTH) -> DataFrame:
    """Produced and projected migrations by market for one extract month."""
    rows = parsed_lines(spark, folder).filter(F.col("file_month") == month)
    return migration_table(rows)


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _num(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '-?[0-9]+(\\.[0-9]{{3}})*(,[0-9]+)?') "
        f"OR regexp_full_match({x}, '-?[0-9]+(,[0-9]+)?') "
        f"THEN CAST(replace(replace({x}, '.', ''), ',', '.') AS DOUBLE) END"
    )


GROSS_LINES_PARSE_SQL = f"""
SELECT line_no, file_month,
       CASE WHEN len(f) = 5 THEN f[1] END AS type, CASE WHEN len(f) = 5 THEN f[2] END AS market,
       CASE WHEN len(f) = 5 THEN f[3] END AS state,
       CASE WHEN len(f) = 5 THEN {_num('f[4]')} END AS produced, CASE WHEN len(f) = 5 THEN {_num('f[5]')} END AS projected
FROM (
  SELECT line_no, file_month,
         list_transform(regexp_extract_all(line || ';', '((?:"[^"]*"|[^;"])*);', 1), lambda x: replace(x, '"', '')) AS f
  FROM gross_lines WHERE line <> '{GROSS_HEADER}'
)
"""

_MARKETS = "(" + ", ".join(f"'{m}'" for m in MARKETS) + ")"

GROSS_TYPE_MARKET_FILTER_SQL = f"""
SELECT * FROM ({GROSS_LINES_PARSE_SQL})
WHERE file_month = '{GROSS_MONTH}' AND strpos(type, 'INSTALACAO') > 0 AND market IN {_MARKETS}
"""

INSTALLATION_PIVOT_SQL = f"""
WITH k AS (
  SELECT * FROM ({GROSS_LINES_PARSE_SQL})
  WHERE file_month = '{GROSS_MONTH}' AND strpos(type, 'INSTALACAO') > 0 AND market IN {_MARKETS} AND state IS NOT NULL
), grid AS (
  SELECT s.state, m.market, coalesce((SELECT sum(projected) FROM k WHERE k.state = s.state AND k.market = m.market), 0) AS projected
  FROM (SELECT DISTINCT state FROM k) AS s, (SELECT unnest([{", ".join(f"'{m}'" for m in MARKETS)}]) AS market) AS m
)
SELECT state, market, projected FROM grid
UNION ALL SELECT state, 'INSTALACAO', sum(projected) FROM grid GROUP BY state
UNION ALL SELECT 'INSTALACAO', market, sum(projected) FROM grid GROUP BY market
UNION ALL SELECT 'INSTALACAO', 'INSTALACAO', sum(projected) FROM grid HAVING count(*) > 0
"""

MIGRATION_SUMMARY_SQL = f"""
WITH k AS (
  SELECT * FROM ({GROSS_LINES_PARSE_SQL})
  WHERE file_month = '{GROSS_MONTH}' AND strpos(type, 'MIGRACAO') > 0 AND market IN {_MARKETS}
)
SELECT market, coalesce(sum(produced), 0) AS produced, coalesce(sum(projected), 0) AS projected FROM k GROUP BY market
UNION ALL
SELECT 'MIGRACAO', coalesce(sum(produced), 0), coalesce(sum(projected), 0) FROM k HAVING count(*) > 0
"""
