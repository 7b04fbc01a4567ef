"""Ad-hoc SQL over the order tables.

``run_sql`` registers every raw table as a temporary view under its own name, together with
the three current model tables (``order_lines_dedupe``, ``sales_orders_current``,
``customer_accounts_current``), and runs the user's SQL text with Spark SQL. The views are
lazy plans, so Catalyst still prunes columns, pushes filters into the Parquet scans and
picks join strategies for whatever the user writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.operators.model import Model
from orderlens.sources.tables import MODEL_TABLES

# A typical analyst question, used when no SQL text is given: orders and net sales per
# product category and order year, over the current (deduplicated) order model.
EXAMPLE_SQL = """
SELECT c.category_name,
       year(o.order_date) AS order_year,
       count(DISTINCT o.order_id) AS orders,
       sum(l.quantity) AS units,
       sum(l.unit_price * l.quantity * (1 - l.discount)) AS net_sales
FROM order_lines_dedupe l
JOIN sales_orders_current o ON o.order_id = l.order_id
JOIN product_catalog p ON p.product_id = l.product_id
JOIN product_categories c ON c.category_id = p.category_id
GROUP BY c.category_name, year(o.order_date)
"""


def register_views(model: Model) -> list[str]:
    """Register the raw and current tables as temporary views; return their names."""
    names = []
    for name in MODEL_TABLES:
        model.raw.table(name).createOrReplaceTempView(name)
        names.append(name)
    current = {
        "order_lines_dedupe": model.lines,
        "sales_orders_current": model.raw_current_orders,
        "customer_accounts_current": model.customers,
    }
    for name, df in current.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names


def run_sql(model: Model, sql_text: str = EXAMPLE_SQL) -> DataFrame:
    """Run ``sql_text`` with the order tables registered as views."""
    register_views(model)
    return model.raw.order_lines.sparkSession.sql(sql_text)
