"""Day parsing, date keys and the run calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first text: one or two digit day and month, four digit year, one
# separator used twice, nothing else (no spaces).
_DAY_FIRST = r"^[0-9]{1,2}([/-])[0-9]{1,2}\1[0-9]{4}$"
_DAY_FIRST_SLASH = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: str | Column) -> Column:
    """Parse ``d/M/yyyy`` or ``d-M-yyyy`` text into a date; anything else is NULL.

    Impossible dates such as 31/02/2023 give NULL instead of an error.
    """
    text = _col(c)
    return F.when(
        text.rlike(_DAY_FIRST), F.try_to_date(F.translate(text, "-", "/"), "d/M/yyyy")
    )


def parse_slash_day(c: str | Column) -> Column:
    """Parse ``dd/MM/yyyy`` text (one or two digit day and month); else NULL."""
    text = _col(c)
    return F.when(text.rlike(_DAY_FIRST_SLASH), F.try_to_date(text, "d/M/yyyy"))


_STYLES = {
    "ymd": "yyyyMMdd",
    "ym": "yyyyMM",
    "iso": "yyyy-MM-dd",
    "dmy": "dd/MM/yyyy",
    "timestamp": "yyyy-MM-dd HH:mm:ss",
}


def date_key(c: str | Column, style: str) -> Column:
    """Format a date or timestamp as one of the report keys.

    ``ymd`` yyyyMMdd, ``ym`` yyyyMM, ``iso`` yyyy-MM-dd, ``dmy`` dd/MM/yyyy,
    ``timestamp`` yyyy-MM-dd HH:mm:ss (seconds truncated, 24-hour clock).
    """
    return F.date_format(_col(c), _STYLES[style])


def run_calendar_columns(as_of: str | Column) -> dict[str, Column]:
    """Run calendar derived from the run date ``as_of``.

    The reference day is the day before the run; the horizon runs from the
    day after it to its month end, so a run on the 1st has 0 days left while
    its month key is already the new month.
    """
    a = _col(as_of)
    reference_day = F.date_sub(a, 1)
    month_end = F.last_day(reference_day)
    return {
        "as_of": a,
        "reference_day": reference_day,
        "month_end": month_end,
        "days_left": F.datediff(month_end, reference_day),
        "month_key": F.date_format(a, "yyyyMM"),
        "prev_month_key": F.date_format(F.add_months(a, -1), "yyyyMM"),
        "run_key": F.date_format(a, "yyyyMMdd"),
    }


def as_date(value: str | dt.date) -> dt.date:
    """Accept ISO text or a date object."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def reference_day_of(as_of: str | dt.date) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=1)


def month_end_of(day: dt.date) -> dt.date:
    nxt = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)
