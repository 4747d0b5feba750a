"""Small made-up input tables for tests whose results are worked out by hand."""

import datetime as dt

from monthend.sources import SALES_RECORDS_SCHEMA
from tests.conftest import tmp_folder


def record(i, day, qty, indicator="VL", territory="NORTE", channel="loja", loaded=None, month=None, detail="NOVOS CLIENTES",
           product="FIBRA", unit="VAREJO"):
    """One sales record, loaded the morning after its day unless said otherwise."""
    loaded = loaded or dt.datetime.combine(day + dt.timedelta(days=1), dt.time(6))
    return (i, day.strftime("%d/%m/%Y"), month or day.strftime("%Y%m"), qty, indicator, detail, product, unit, territory,
            "City", channel, "k", "s", "g", "c", loaded)


def days(first, last):
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def write_tables(spark, rows):
    """The fact and both lookups in a new folder: regional channel ``loja``, branches NORTE (RNN), LESTE (RNN) and SUL (RSE)."""
    folder = tmp_folder()
    spark.createDataFrame(rows, SALES_RECORDS_SCHEMA).write.parquet(f"{folder}/sales_records.parquet")
    spark.createDataFrame(
        [("loja", "GESTAO REGIONAL", "LOJA"), ("site", "GESTAO NACIONAL", "WEB")],
        "raw_channel string, management_type string, final_channel string",
    ).write.parquet(f"{folder}/channel_map.parquet")
    spark.createDataFrame(
        [("NORTE", "RNN"), ("LESTE", "RNN"), ("SUL", "RSE")], "territory string, region_code string"
    ).write.parquet(f"{folder}/region_map.parquet")
    return folder
