"""Runnable jobs: each reads the order tables under ``base_dir`` and returns one report.

Every function has the signature ``(spark, base_dir) -> DataFrame``. Reports run when the caller
writes, counts or collects the result; jobs that store tables or rank rows run their steps first.
``base_dir`` holds one Parquet table per name (``order_lines.parquet``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.model import load_model
from orderlens.plans import (
    adhoc, approx, as_reported, audit, checks, continuous, customer_counts, customers, dashboard,
    dumps, forecast, learning, logistics, products, refresh, reports, sales, staff, web_shop,
)
from orderlens.session import checkpoint_root, new_work_dir
from orderlens.sources.sinks import publish_table, upsert_versions

AS_OF = "2025-01-01"

# ------------------------------------------------------------------ company reports


def overview_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine company-wide KPIs; freight counted once per joined line."""
    return reports.overview_report(load_model(spark, base_dir))


def overview_report_order_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    """The company KPIs with freight counted once per order."""
    return reports.overview_report(load_model(spark, base_dir), grain="order")


def sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month x year x supplier x employee sales summaries."""
    return reports.sales_report(load_model(spark, base_dir))


def product_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category sales per year beside all-year totals and unit shares."""
    return reports.product_report(load_model(spark, base_dir))


def customer_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segmented customers (line grain) followed by per-category rows."""
    return customers.customer_report(load_model(spark, base_dir))


def customer_report_order_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer report with orders counted as orders."""
    return customers.customer_report(load_model(spark, base_dir), grain="order")


def logistics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipping totals x carrier shares x orders per customer company."""
    return reports.logistics_report(load_model(spark, base_dir))


def rfm_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM quintile scores and segment labels, recency measured to 2025-01-01."""
    return customers.rfm_report(load_model(spark, base_dir), as_of=AS_OF)


def rfm_report_best_high(spark: SparkSession, base_dir: str) -> DataFrame:
    """The RFM report with scores flipped so that 5 is best."""
    return customers.rfm_report(load_model(spark, base_dir), as_of=AS_OF, best_score=5)


def rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact global RFM quintiles per customer with lines."""
    return customers.rfm_scores(load_model(spark, base_dir), as_of=AS_OF)


def rfm_segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, spend and share per RFM segment label."""
    return customers.rfm_segment_counts(load_model(spark, base_dir), as_of=AS_OF)


def churn_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn or Active per ordering customer (six-month rule)."""
    return customers.churn_report(load_model(spark, base_dir))


def churn_rate_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of churned ordering customers per account country."""
    return customers.churn_rate_by_country(load_model(spark, base_dir))


def _written(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` in a folder of this run and return a read of the stored table."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish_table(df, new_work_dir(spark, "tables"), name))


def customer_360(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile row per current customer account."""
    return _written(customers.customer_360(load_model(spark, base_dir), as_of=AS_OF), "customer_360")


def best_seller_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best-selling product name of each category."""
    return products.best_seller_per_category(load_model(spark, base_dir))


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest net spenders (total_orders counts lines)."""
    return customers.top_customers(load_model(spark, base_dir))


def top_customers_order_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest net spenders with true order counts."""
    return customers.top_customers(load_model(spark, base_dir), grain="order")


def top_customers_reranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top-ten spenders positioned by order count and by spend."""
    return customers.top_customers_reranked(load_model(spark, base_dir))


def most_frequent_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten customers with the most orders."""
    return customers.most_frequent_customers(load_model(spark, base_dir))


def chart_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bar-chart data: best sellers, top customers by orders and by spend."""
    return reports.chart_series(load_model(spark, base_dir))


# ------------------------------------------------------------------ sales breakdowns


def monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross sales per month name, pooled over years."""
    return sales.monthly_sales(load_model(spark, base_dir))


def monthly_sales_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross sales per year and month."""
    return sales.monthly_sales(load_model(spark, base_dir), by_year=True)


def yearly_order_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order year's share of all orders."""
    return sales.yearly_order_share(load_model(spark, base_dir))


def supplier_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and gross revenue per supplier name."""
    return sales.supplier_sales(load_model(spark, base_dir))


def employee_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales per employee name."""
    return sales.employee_sales(load_model(spark, base_dir))


def employee_supplier_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and net per employee and supplier."""
    return sales.employee_supplier_sales(load_model(spark, base_dir))


def employee_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and net per employee and month."""
    return sales.employee_monthly_sales(load_model(spark, base_dir))


def country_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, net and orders per shipping country."""
    return sales.country_sales(load_model(spark, base_dir))


def monthly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company sales KPIs per calendar month."""
    return sales.monthly_kpis(load_model(spark, base_dir))


# ------------------------------------------------------------------ products


def category_year_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and net per category and order year."""
    return products.category_year_sales(load_model(spark, base_dir))


def category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time units and net per category."""
    return products.category_totals(load_model(spark, base_dir))


def category_quantity_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's share of all units."""
    return products.category_quantity_share(load_model(spark, base_dir))


def category_discounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, net and discount per category."""
    return products.category_discounts(load_model(spark, base_dir))


def category_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders and gross sales per category."""
    return products.category_order_counts(load_model(spark, base_dir))


def category_month_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and net per category and month."""
    return products.category_month_sales(load_model(spark, base_dir))


def product_year_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity, gross, net and margin over list per category, product and year."""
    return products.product_year_sales(load_model(spark, base_dir))


def product_rank_in_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product names numbered by units sold within each category."""
    return products.product_rank_in_category(load_model(spark, base_dir))


# ------------------------------------------------------------------ customers


def customer_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer metrics over shipped orders."""
    return customers.customer_metrics(load_model(spark, base_dir))


def customer_segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and spend per value segment and discount behaviour."""
    return customers.customer_segment_counts(load_model(spark, base_dir))


def customer_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per customer company name."""
    return customers.customer_order_counts(load_model(spark, base_dir))


def customer_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days since each customer's latest order, to 2025-01-01."""
    return customers.customer_recency(load_model(spark, base_dir), as_of=AS_OF)


def customer_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per customer."""
    return customers.customer_frequency(load_model(spark, base_dir))


def customer_monetary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net spend per customer."""
    return customers.customer_monetary(load_model(spark, base_dir))


def customer_last_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest order date per customer."""
    return customers.customer_last_order(load_model(spark, base_dir))


def customer_category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and net per customer and category."""
    return customers.customer_category_sales(load_model(spark, base_dir))


def customer_month_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and net per customer and month."""
    return customers.customer_month_sales(load_model(spark, base_dir))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active customers per first-order cohort and months since."""
    return customers.customer_cohort_retention(load_model(spark, base_dir))


# ------------------------------------------------------------------ logistics


def shipping_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freight, shipped orders and mean days to ship."""
    return logistics.shipping_summary(load_model(spark, base_dir))


def ordering_customer_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of customers with at least one order."""
    return logistics.ordering_customer_count(load_model(spark, base_dir))


def shipper_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and share per carrier."""
    return logistics.shipper_share(load_model(spark, base_dir))


def carrier_delivery_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-carrier delivery performance and freight."""
    return logistics.carrier_delivery_times(load_model(spark, base_dir))


def carrier_shipping_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each carrier's orders still waiting after so many days, open orders included."""
    return logistics.carrier_shipping_curve(load_model(spark, base_dir))


def distinct_customers_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct customers of the last 1, 3 and 12 months, at every month."""
    root = new_work_dir(spark, "distinct_customers_by_period")
    customer_counts.store_customer_months(load_model(spark, base_dir).orders, root)
    return customer_counts.distinct_customers(spark, root)


# ------------------------------------------------------------------ validation and model tables


def _raw(spark: SparkSession, base_dir: str):
    from orderlens.sources.tables import read_raw_tables

    return read_raw_tables(spark, base_dir)


def check_required_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values in declared NOT NULL columns."""
    return checks.check_required_values(_raw(spark, base_dir))


def check_text_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text values over their declared length."""
    return checks.check_text_lengths(_raw(spark, base_dir))


def check_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated and null primary-key values."""
    return checks.check_primary_keys(_raw(spark, base_dir))


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unresolved references per relation."""
    return checks.orphan_references(_raw(spark, base_dir))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, type and fill count of every column."""
    return checks.column_profiles(_raw(spark, base_dir))


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of every table."""
    return checks.table_shapes(_raw(spark, base_dir))


def sales_orders_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order change feed merged to one current row per order."""
    return upsert_versions(_raw(spark, base_dir).sales_orders, new_work_dir(spark, "current"),
                           "sales_orders", ["order_id"], "loaded_at")


def customer_accounts_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer account versions merged to one current row per customer."""
    return upsert_versions(_raw(spark, base_dir).customer_accounts,
                           new_work_dir(spark, "current"), "customer_accounts", ["customer_id"],
                           "updated_at")


def order_lines_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines without replayed rows."""
    return _written(checks.order_lines_dedupe(_raw(spark, base_dir)), "order_lines")


def stock_cover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days that each product's stock lasts at the last year's sales."""
    return products.stock_cover(load_model(spark, base_dir))


def stock_for_waiting_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each order not yet shipped gets of the stock at hand, oldest first."""
    return products.stock_for_waiting_orders(load_model(spark, base_dir))


def monthly_sales_as_reported(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every month's sales as they stood at every month-end close."""
    raw = _raw(spark, base_dir)
    return as_reported.monthly_sales_as_reported(raw.order_lines, raw.sales_orders)


def web_customer_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each web-shop customer's orders over twelve months, and the chance of any."""
    return web_shop.web_customer_forecast(_raw(spark, base_dir).web_orders)


def category_sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per category for the next twelve months, beside last year's forecast and sales."""
    return forecast.category_sales_forecast(load_model(spark, base_dir))


def dashboard_sales_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard tables, stored; returns the sales lines."""
    return dashboard.dashboard_sales_model(
        load_model(spark, base_dir), new_work_dir(spark, "dashboard"))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product pairs that share at least five orders, with their lift."""
    return products.products_bought_together(load_model(spark, base_dir))


def result_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five best sellers and top customers."""
    return reports.result_preview(load_model(spark, base_dir))


# ------------------------------------------------------------------ dump loads


def load_dump_order_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order-detail rows from the dump text; failing lines quarantined elsewhere."""
    return dumps.dump_order_details(_raw(spark, base_dir).dump_lines, new_work_dir(spark, "dump"))


def load_dump_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed customer rows from the dump text."""
    return dumps.dump_customers(_raw(spark, base_dir).dump_lines, new_work_dir(spark, "dump"))


def load_dump_shippers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed shipper rows (shippers and shippers_tmp kept apart) from the dump text."""
    return dumps.dump_shippers(_raw(spark, base_dir).dump_lines, new_work_dir(spark, "dump"))


def dump_restore(spark: SparkSession, base_dir: str) -> DataFrame:
    """All dumped tables restored, each key once; insert lines counted by outcome."""
    return dumps.dump_restore(_raw(spark, base_dir).dump_lines, new_work_dir(spark, "dump"))


def dump_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dump insert lines that cannot load, with the first failing check."""
    return dumps.dump_rejects(_raw(spark, base_dir).dump_lines)


# ------------------------------------------------------------------ staff, sketches, audit


def staff_reporting_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every direct and indirect manager of each employee."""
    return staff.staff_reporting_chain(load_model(spark, base_dir))


def manager_team_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team size, orders and net of each staff member's whole team."""
    return staff.manager_team_sales(load_model(spark, base_dir))


def approx_distinct_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    return approx.approx_distinct_customers_by_month(load_model(spark, base_dir))


def approx_customer_spend_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate deciles of customer net spend."""
    return approx.approx_customer_spend_percentiles(load_model(spark, base_dir))


def approx_delivery_days_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days to ship per carrier."""
    return approx.approx_delivery_days_percentiles(load_model(spark, base_dir))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products selling at least one percent of all units."""
    return approx.approx_top_products(load_model(spark, base_dir))


def late_arrival_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows loaded more than a week after their order date, per table and month."""
    return audit.late_arrival_audit(load_model(spark, base_dir))


# ------------------------------------------------------------------ streams


def order_lines_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the order lines into a stored table without replays."""
    root = new_work_dir(spark, "order_lines_stream_ingest")
    return continuous.run_order_lines_ingest(spark, base_dir, root)


def sales_orders_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the order change feed into a current-orders table."""
    root = new_work_dir(spark, "sales_orders_stream_upsert")
    return continuous.run_sales_orders_upsert(spark, base_dir, root)


def stream_kpi_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running company totals over the streamed order lines."""
    root = new_work_dir(spark, "stream_kpi_totals")
    return continuous.run_kpi_totals(spark, base_dir, root)


def stream_daily_net_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales per order date from streamed lines and orders."""
    root = new_work_dir(spark, "stream_daily_net_sales")
    return continuous.run_daily_net_sales(spark, base_dir, root)


def stream_customer_last_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's order count and latest order date from the streamed orders."""
    root = new_work_dir(spark, "stream_customer_last_order")
    return continuous.run_customer_last_order(spark, base_dir, root)


def stream_churn_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each time a customer went six months without an order, and when they came back."""
    root = new_work_dir(spark, "stream_churn_alerts")
    return continuous.run_churn_alerts(spark, base_dir, root)


# ------------------------------------------------------------------ nightly refresh


def nightly_report_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate, rebuild the current tables and publish every report; one row per output.

    Outputs are published under ``<spark.checkpoint.dir>/orderlens/reports``.
    """
    out_root = f"{checkpoint_root(spark)}/orderlens/reports"
    return refresh.nightly_report_refresh(_raw(spark, base_dir), out_root, as_of=AS_OF)


# ------------------------------------------------------------------ ad-hoc SQL


def run_sql(spark: SparkSession, base_dir: str, sql_text: str | None = None) -> DataFrame:
    """Run SQL text (by default the example category-year question) over the order tables."""
    return adhoc.run_sql(load_model(spark, base_dir), sql_text or adhoc.EXAMPLE_SQL)


# ------------------------------------------------------------------ learned segments


def rfm_cluster_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers grouped by k-means over recency (to 2025-01-01), frequency and spend."""
    return learning.rfm_cluster_segments(load_model(spark, base_dir), as_of=AS_OF)


def churn_propensity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned six-month churn probability per ordering customer."""
    return learning.churn_propensity_scores(load_model(spark, base_dir))
