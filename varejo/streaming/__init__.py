"""Structured Streaming jobs that keep the fact and monthly figures current."""

from varejo.streaming.jobs import (
    active_customers_stream,
    append_fact_stream,
    read_latest,
    revenue_by_month_stream,
    stream_active_customers,
    stream_fact_append,
    stream_revenue_by_month,
    stream_table,
)

__all__ = [
    "active_customers_stream",
    "append_fact_stream",
    "read_latest",
    "revenue_by_month_stream",
    "stream_active_customers",
    "stream_fact_append",
    "stream_revenue_by_month",
    "stream_table",
]
