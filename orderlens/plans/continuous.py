"""Run the order streams over a source folder until every file present has been taken.

Each function starts its stream(s) with the catch-up trigger, waits until they stop, and
returns the stored result. Called again with the same ``root`` after new files arrive (or
after a crash), a stream resumes from its recorded progress and only takes the new files.
For an always-on deployment, start the streams from ``orderlens.streaming`` with a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens import streaming as S


def _wait(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def run_order_lines_ingest(
    spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest arriving order lines into ``<root>/order_lines``; return the stored table."""
    paths = S.StreamPaths(root)
    _wait(S.ingest_order_lines(S.read_stream(spark, source_dir, "order_lines", files_per_batch), paths))
    return S.read_ingested_lines(spark, paths)


def run_sales_orders_upsert(
    spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Merge the arriving order change feed into the stored current-orders table; return it."""
    paths = S.StreamPaths(root)
    _wait(S.upsert_sales_orders(S.read_stream(spark, source_dir, "sales_orders", files_per_batch), paths))
    S.compact_current_orders(spark, paths)
    return S.read_current_orders(spark, paths)


def run_kpi_totals(
    spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Running company totals over the arriving lines; return the current one-row totals."""
    paths = S.StreamPaths(root)
    _wait(S.kpi_totals_stream(S.read_stream(spark, source_dir, "order_lines", files_per_batch), paths))
    return S.read_kpi_totals(spark, paths)


def run_daily_net_sales(
    spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Per-day net sales from arriving lines and orders; return the current per-day table."""
    paths = S.StreamPaths(root)
    lines = S.read_stream(spark, source_dir, "order_lines", files_per_batch)
    orders = S.read_stream(spark, source_dir, "sales_orders", files_per_batch)
    _wait(S.daily_net_sales_stream(lines, orders, paths))
    return S.read_daily_net_sales(spark, paths)


def run_customer_last_order(
    spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Per-customer order count and latest order date; return the current table."""
    paths = S.StreamPaths(root)
    _wait(S.customer_last_order_stream(S.read_stream(spark, source_dir, "sales_orders", files_per_batch), paths))
    return S.read_customer_last_order(spark, paths)


def run_churn_alerts(
    spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Alerts on customers six months without an order; return those that stand."""
    paths = S.StreamPaths(root)
    _wait(S.churn_alerts_stream(S.read_stream(spark, source_dir, "sales_orders", files_per_batch), paths))
    return S.read_churn_alerts(spark, paths)
