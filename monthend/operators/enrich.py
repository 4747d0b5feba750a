"""Lookup joins of the sales fact to the channel and region lookups.

Spark broadcasts the lookups while they are below its own size threshold.
Matching ignores case and trailing spaces, and every matching lookup row
counts, as in a plain SQL left join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from monthend.functions import code, management_rule


def channel_lookup(channel_map: DataFrame) -> DataFrame:
    return channel_map.select(
        code("raw_channel").alias("_channel_key"),
        code("management_type").alias("management_type"),
        code("final_channel").alias("final_channel"),
    )


def region_lookup(region_map: DataFrame) -> DataFrame:
    return region_map.select(
        code("territory").alias("_territory_key"),
        code("region_code").alias("region_code"),
    )


def with_channel(fact: DataFrame, channel_map: DataFrame, channel_col: str = "channel") -> DataFrame:
    """Left join to the channel lookup; adds ``management_type`` and ``final_channel``."""
    lk = channel_lookup(channel_map)
    return fact.join(lk, code(fact[channel_col]) == lk["_channel_key"], "left").drop("_channel_key")


def with_region(fact: DataFrame, region_map: DataFrame, territory_col: str = "territory") -> DataFrame:
    """Left join to the territory lookup; adds ``region_code``."""
    lk = region_lookup(region_map)
    return fact.join(lk, code(fact[territory_col]) == lk["_territory_key"], "left").drop("_territory_key")


def with_management(fact: DataFrame, channel_map: DataFrame, region_map: DataFrame) -> DataFrame:
    """Both lookups plus the ``management`` unit from :func:`management_rule`."""
    out = with_region(with_channel(fact, channel_map), region_map)
    return out.withColumn(
        "management", management_rule("management_type", "final_channel", "region_code")
    )
