"""Readers for the input tables.

Inputs are Parquet folders or files named ``<folder>/<table>.parquet``.  The
sales fact has a declared schema so that ingest never depends on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("territory", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("kind_code", T.StringType()),
        T.StructField("speed", T.StringType()),
        T.StructField("segmentation", T.StringType()),
        T.StructField("cell_class", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_sales_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sales fact with its declared schema (no inference)."""
    return spark.read.schema(SALES_RECORDS_SCHEMA).parquet(table_path(folder, "sales_records"))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table or subquery through JDBC.

    With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` parallel range queries instead of one connection.
    Connection options (driver, user, password) come from the caller.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    return reader.load()
