"""Parsing of semicolon text with quotes and decimal commas.

The gross extract arrives as raw text lines.  Splitting and number parsing
stay in JVM expressions, so a month of lines parses in one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Header line of every monthly gross extract.
GROSS_HEADER = "type;market;state;produced;projected"
GROSS_FIELDS = ("type", "market", "state", "produced", "projected")

# A ';' that is followed by an even number of double quotes lies outside quotes.
_SEMICOLON_OUTSIDE_QUOTES = ';(?=(?:[^"]*"[^"]*")*[^"]*$)'


def decimal_comma(c: Column) -> Column:
    """Number with '.' thousands separators and a decimal comma; else NULL."""
    cleaned = F.replace(F.replace(c, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(
        c.rlike(r"^-?[0-9]+(\.[0-9]{3})*(,[0-9]+)?$") | c.rlike(r"^-?[0-9]+(,[0-9]+)?$"),
        cleaned.try_cast("double"),
    )


def split_fields(line: Column) -> Column:
    """Split on ';' outside double quotes, then drop the quotes."""
    parts = F.split(line, _SEMICOLON_OUTSIDE_QUOTES, -1)
    return F.transform(parts, lambda p: F.regexp_replace(p, '"', ""))


def parse_gross_lines(lines: DataFrame) -> DataFrame:
    """Typed rows from gross extract lines (``line_no, file_month, line``).

    Header lines are skipped.  A line with a field count other than five gives
    one row with every field NULL.  Text fields keep their spelling.
    """
    ok = F.size("_f") == len(GROSS_FIELDS)
    return (
        lines.filter(F.col("line") != GROSS_HEADER)
        .select("line_no", "file_month", split_fields(F.col("line")).alias("_f"))
        .select(
            "line_no",
            "file_month",
            F.when(ok, F.get("_f", 0)).alias("type"),
            F.when(ok, F.get("_f", 1)).alias("market"),
            F.when(ok, F.get("_f", 2)).alias("state"),
            F.when(ok, decimal_comma(F.get("_f", 3))).alias("produced"),
            F.when(ok, decimal_comma(F.get("_f", 4))).alias("projected"),
        )
    )


def read_locale_csv(
    spark: SparkSession, path: str, columns: list[str], numeric: list[str], sep: str = ";"
) -> DataFrame:
    """Read a quoted ``sep``-separated CSV with decimal commas.

    Every field is read as text and numbers are converted afterwards, because
    the CSV reader's locale option silently gives NULL for doubles.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    raw = spark.read.options(header=True, sep=sep, quote='"').schema(schema).csv(path)
    return raw.select(
        *[decimal_comma(F.col(c)).alias(c) if c in numeric else F.col(c) for c in columns]
    )
