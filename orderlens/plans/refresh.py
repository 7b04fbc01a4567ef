"""The nightly refresh: validate the raw tables, rebuild the current model, write reports.

Order of work:

1. The load checks (missing required values, repeated or null keys, unresolved references)
   run first; their findings are published under ``<out_root>/checks`` for the operators.
2. The three current model tables are built from the raw loads and published. Reports are
   then computed from the published current tables, so replayed lines and restated orders
   are collapsed once for all reports instead of once per report. Orders and lines are stored
   in buckets by order_id, so the reports join them without shuffling them again. Totals per
   customer, product and day that several reports need are stored once under
   ``<out_root>/totals``.
3. Every report is published as a new complete version of its table (see
   ``orderlens.sources.sinks``): readers see the previous version until the new one is fully
   written, so no output is ever half-written. The same input gives the same outputs.

The outputs within each step do not depend on one another, so they are submitted together
from a small pool of threads (Spark runs jobs from several threads at once). A large report
still spreads over the whole cluster; small ones no longer wait behind it in a queue.

The returned summary has one row per written output with its row count.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.model import Model
from orderlens.plans import checks, common, customers, products, reports, sales
from orderlens.sources.sinks import bucketed_name, publish_bucketed, publish_table
from orderlens.sources.tables import SCHEMAS, RawTables

CURRENT_TABLES = ("sales_orders_current", "customer_accounts_current", "order_lines_dedupe")
CURRENT_SCHEMAS = {
    "sales_orders_current": SCHEMAS["sales_orders"],
    "customer_accounts_current": SCHEMAS["customer_accounts"],
    "order_lines_dedupe": SCHEMAS["order_lines"],
}
BY_ORDER = ("sales_orders_current", "order_lines_dedupe")


def _check_tables(raw: RawTables) -> dict[str, DataFrame]:
    return {
        "check_required_values": checks.check_required_values(raw),
        "check_primary_keys": checks.check_primary_keys(raw),
        "orphan_references": checks.orphan_references(raw),
    }


def _current_tables(raw: RawTables) -> dict[str, DataFrame]:
    return {
        "sales_orders_current": checks.sales_orders_current(raw),
        "customer_accounts_current": checks.customer_accounts_current(raw),
        "order_lines_dedupe": checks.order_lines_dedupe(raw),
    }


def _reports(model: Model, as_of: str) -> dict[str, DataFrame]:
    return {
        "overview_report": reports.overview_report(model),
        "sales_report": reports.sales_report(model),
        "product_report": reports.product_report(model),
        "customer_report": customers.customer_report(model),
        "logistics_report": reports.logistics_report(model),
        "rfm_report": customers.rfm_report(model, as_of=as_of),
        "churn_report": customers.churn_report(model),
        "best_seller_per_category": products.best_seller_per_category(model),
        "top_customers": customers.top_customers(model),
    }


def _publish_current(df: DataFrame, root: str, name: str) -> str:
    if name in BY_ORDER:
        return publish_bucketed(df, root, name, "order_id")
    return publish_table(df, root, name)


def _stored_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    if name in BY_ORDER:
        return spark.table(bucketed_name(path))
    return spark.read.schema(CURRENT_SCHEMAS[name]).parquet(path)


def _publish_all(
    tables: dict[str, DataFrame], root: str, workers: int,
    publish: Callable[[DataFrame, str, str], str] = publish_table,
) -> dict[str, str]:
    """Publish every table under ``root`` concurrently; return each name's version path.

    Any failed write is raised once all submitted writes have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        futures = {name: pool.submit(publish, df, root, name) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def _with_totals(model: Model, out_root: str, workers: int) -> Model:
    """The model with the totals that several reports need worked out and stored."""
    totals = {
        "orders_per_customer": customers.orders_per_customer(model),
        "lines_per_customer": customers.lines_per_customer(model),
        "totals_per_product": common.totals_per_product(model),
        "sales_per_day": sales.sales_per_day(model),
    }
    paths = _publish_all(totals, f"{out_root.rstrip('/')}/totals", workers)
    spark = model.raw.order_lines.sparkSession
    stored = {name: spark.read.schema(totals[name].schema).parquet(path) for name, path in paths.items()}
    return Model(model.raw, current=model.current | stored)


def nightly_report_refresh(
    raw: RawTables, out_root: str, as_of: str = "2025-01-01", workers: int = 4,
) -> DataFrame:
    """Run the checks, publish the current tables and every report under ``out_root``.

    ``workers`` bounds how many outputs are written at the same time.
    """
    spark = raw.order_lines.sparkSession
    _publish_all(_check_tables(raw), f"{out_root.rstrip('/')}/checks", workers)

    tables = _current_tables(raw)
    written = _publish_all(tables, out_root, workers, _publish_current)
    named = [bucketed_name(written[name]) for name in BY_ORDER]
    try:
        stored = {name: _stored_table(spark, name, path) for name, path in written.items()}
        model = _with_totals(Model(raw, current=stored), out_root, workers)
        reported = _reports(model, as_of)
        written.update(_publish_all(reported, out_root, workers))
    finally:
        for name in named:
            spark.sql(f"DROP TABLE IF EXISTS {name}")

    # Twelve small counts, read back from the published files; with the schema given, Spark need not look for it.
    schemas = {name: df.schema for name, df in (tables | reported).items()}

    def rows_in(name: str) -> int:
        return spark.read.schema(schemas[name]).parquet(written[name]).count()

    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        counts = list(zip(written, pool.map(rows_in, written)))
    return spark.createDataFrame(counts, "output_name string, rows bigint")
