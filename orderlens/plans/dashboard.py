"""The tables behind the sales dashboards: sales lines, orders and the dimensions they name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import MONEY_SUM, NET_SUM
from orderlens.operators.model import Model
from orderlens.plans.common import with_measures
from orderlens.sources.sinks import publish_table


def dimension_tables(m: Model) -> dict[str, DataFrame]:
    """Each dimension by name, one row per key in its first column."""
    tables = {
        "customers": m.customers, "products": m.products, "suppliers": m.suppliers,
        "categories": m.categories, "employees": m.staff, "carriers": m.carriers,
    }
    return {
        name: df.filter(F.col(df.columns[0]).isNotNull()).dropDuplicates([df.columns[0]])
        for name, df in tables.items()
    }


def _known(df: DataFrame, key: str, dimension: DataFrame) -> DataFrame:
    """``df`` with ``key`` set to null where ``dimension`` has no such row."""
    found = dimension.select(F.col(dimension.columns[0]).alias(key), F.lit(True).alias("_found"))
    return df.join(found, key, "left").withColumn(key, F.when(F.col("_found"), F.col(key))).drop("_found")


def order_facts(m: Model, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per order: its date, country, freight and the keys that find a dimension row."""
    orders = m.orders.select(
        "order_id", "order_date", "ship_country", "customer_id", "employee_id",
        F.col("ship_via").alias("shipper_id"), "freight")
    for key, name in (("customer_id", "customers"), ("employee_id", "employees"),
                      ("shipper_id", "carriers")):
        orders = _known(orders, key, dims[name])
    return orders.select("order_id", "order_date", "ship_country", "customer_id", "employee_id",
                         "shipper_id", "freight")


def sales_lines(m: Model, orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every distinct order line with its order's facts, its product's keys and its amounts.

    Lines whose order or product is unknown stay, with nulls in its place.
    """
    products = dims["products"].select("product_id", "supplier_id", "category_id")
    products = _known(_known(products, "supplier_id", dims["suppliers"]),
                      "category_id", dims["categories"])
    # Orders come first: lines are already dealt out by order_id. The product join is last, so
    # that adaptive execution may split a product that holds a large part of all lines.
    lines = m.lines.join(orders.drop("freight"), "order_id", "left").join(products, "product_id", "left")
    return with_measures(lines).select(
        "order_id", "product_id", "unit_price", "quantity", "discount", "loaded_at", "order_date",
        "ship_country", "customer_id", "employee_id", "shipper_id", "supplier_id", "category_id",
        F.col("gross").cast(MONEY_SUM).alias("gross"),
        F.col("disc").cast(NET_SUM).alias("discount_amount"),
        F.col("net").cast(NET_SUM).alias("net"),
    )


def dashboard_sales_model(m: Model, out_root: str) -> DataFrame:
    """Publish the dashboard tables under ``out_root`` and return the stored sales lines.

    Writes ``sales_lines``, ``orders`` (where freight stands once per order) and the six
    dimensions. Another run publishes new versions, equal for equal input.
    """
    spark = m.raw.order_lines.sparkSession
    dims = dimension_tables(m)
    for name, df in dims.items():
        publish_table(df, out_root, name)
    facts = order_facts(m, dims)
    orders = spark.read.schema(facts.schema).parquet(publish_table(facts, out_root, "orders"))
    lines = sales_lines(m, orders, dims)
    return spark.read.schema(lines.schema).parquet(publish_table(lines, out_root, "sales_lines"))
