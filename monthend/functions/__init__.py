"""Column expressions shared by all operators."""

from monthend.functions.codes import (
    code,
    city_name,
    city_key,
    management_rule,
    week_bucket,
    NATIONAL,
    REGIONAL,
    TELESALES_CHANNELS,
    WEB_CHANNELS,
)
from monthend.functions.dates import (
    parse_day,
    parse_slash_day,
    date_key,
    run_calendar_columns,
)
from monthend.functions.formats import (
    format_thousands,
    format_si,
    relative_change,
    to_quantity,
)

__all__ = [
    "code",
    "city_name",
    "city_key",
    "management_rule",
    "week_bucket",
    "NATIONAL",
    "REGIONAL",
    "TELESALES_CHANNELS",
    "WEB_CHANNELS",
    "parse_day",
    "parse_slash_day",
    "date_key",
    "run_calendar_columns",
    "format_thousands",
    "format_si",
    "relative_change",
    "to_quantity",
]
