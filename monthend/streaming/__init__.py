"""Structured Streaming versions of ingest, month-to-date actuals and daily totals.

Each job reads the sales records as a stream, keeps its progress in a
checkpoint under the cluster's shared folder and writes through
``foreachBatch`` with idempotent, batch-keyed writes, so a restart from the
checkpoint neither loses nor double-counts input.
"""

from monthend.streaming.jobs import (
    read_sales_stream,
    run_validated_ingest,
    run_month_to_date_actuals,
    run_daily_totals,
    stream_validated_ingest,
    stream_month_to_date_actuals,
    stream_daily_totals_with_lateness,
)

__all__ = [
    "read_sales_stream",
    "run_validated_ingest",
    "run_month_to_date_actuals",
    "run_daily_totals",
    "stream_validated_ingest",
    "stream_month_to_date_actuals",
    "stream_daily_totals_with_lateness",
]
