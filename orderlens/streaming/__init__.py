"""Continuous versions of the order model and reports, built on Structured Streaming.

Each stream reads arriving table files with the declared schema, keeps whatever it must
remember between micro-batches in the state store (the rows already seen), and writes results so that a stop and restart
at any point resumes from the recorded progress with nothing lost or counted twice.
"""

from orderlens.streaming.streams import (
    StreamPaths,
    churn_alerts_stream,
    compact_current_orders,
    customer_last_order_stream,
    daily_net_sales_stream,
    ingest_order_lines,
    kpi_totals_stream,
    read_churn_alert_changes,
    read_churn_alerts,
    read_current_orders,
    read_customer_last_order,
    read_daily_net_sales,
    read_ingested_lines,
    read_kpi_totals,
    read_kpi_totals_by_batch,
    read_stream,
    upsert_sales_orders,
)

__all__ = [
    "StreamPaths",
    "churn_alerts_stream",
    "compact_current_orders",
    "customer_last_order_stream",
    "daily_net_sales_stream",
    "ingest_order_lines",
    "kpi_totals_stream",
    "read_churn_alert_changes",
    "read_churn_alerts",
    "read_current_orders",
    "read_customer_last_order",
    "read_daily_net_sales",
    "read_ingested_lines",
    "read_kpi_totals",
    "read_kpi_totals_by_batch",
    "read_stream",
    "upsert_sales_orders",
]
