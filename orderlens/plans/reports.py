"""End-to-end reports composed from the analyses.

``sales_report`` and ``logistics_report`` are cross products of independent summaries (every
month x year x supplier x employee, every carrier x customer). Their columns cannot be summed
across rows; read the parts (``plans.sales``, ``plans.logistics``) for totals. The parts
that do not grow with the data are combined first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import MONEY_SUM, NET_SUM
from orderlens.operators.model import Model
from orderlens.plans import customers as cust
from orderlens.plans import logistics, products, sales
from orderlens.plans.common import sort_asc, sort_desc, sum_as, with_measures


def overview_report(m: Model, grain: str = "line") -> DataFrame:
    """Nine company KPIs over lines joined to orders, products, customers and employees.

    Only lines whose order, product, customer and employee all exist count. With the default
    ``grain="line"`` an order's freight counts once per joined line; ``grain="order"`` counts
    it once per order. Lines are reduced to one row per order before meeting the order,
    customer and staff tables; suppliers are counted from a separate distinct projection.
    """
    lines = with_measures(m.lines).join(
        m.products.select("product_id", "supplier_id"), "product_id"
    )
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("gross").alias("gross"),
        F.sum("net").alias("net"),
        F.sum("disc").alias("disc"),
    )
    valid = (
        m.orders.select("order_id", "customer_id", "employee_id", "freight")
        .join(m.customers.select("customer_id"), "customer_id")
        .join(m.staff.select("employee_id"), "employee_id")
    )
    v = per_order.join(valid, "order_id")
    freight = F.col("freight") * F.col("line_count") if grain == "line" else F.col("freight")
    kpis = v.agg(
        sum_as("gross", MONEY_SUM, "total_gross_sales"),
        sum_as("net", NET_SUM, "total_net_sales"),
        F.count_distinct("employee_id").alias("total_employees"),
        sum_as("quantity", "bigint", "total_sales_quantity"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        sum_as("disc", NET_SUM, "total_discount_amount"),
        sum_as(freight, MONEY_SUM, "total_freight"),
    )
    suppliers = (
        lines.select("order_id", "supplier_id")
        .join(valid.select("order_id"), "order_id", "left_semi")
        .agg(F.count_distinct("supplier_id").alias("total_suppliers"))
    )
    return kpis.crossJoin(suppliers).select(
        "total_gross_sales", "total_net_sales", "total_employees", "total_sales_quantity",
        "total_orders", "total_customers", "total_discount_amount", "total_freight",
        "total_suppliers",
    )


def sales_report(m: Model) -> DataFrame:
    """Every (month, year, supplier, employee) combination of the four sales summaries.

    Sorted by month text, year, supplier revenue (desc) and employee sales (desc).
    """
    small = (
        sales.monthly_sales(m)
        .crossJoin(sales.yearly_order_share(m))
        .crossJoin(sales.employee_sales(m))
    )
    rows = sales.supplier_sales(m).crossJoin(small)
    return rows.select(
        "month", "total_gross_sales", "year", "percentage_of_orders", "supplier_name",
        "total_quantity_sold", "total_revenue", "employee_name", "total_sales",
    ).orderBy(
        sort_asc("month"), sort_asc("year"), sort_desc("total_revenue"),
        sort_desc("total_sales"), sort_asc("supplier_name"), sort_asc("employee_name"),
    )


def product_report(m: Model) -> DataFrame:
    """Category sales per order year beside all-year category totals and unit shares."""
    totals = products.category_totals(m).select(
        "category_name",
        F.col("total_quantity_sold").alias("toplam_satis_miktari"),
        F.col("total_revenue").alias("brut_satis"),
    )
    return (
        products.category_year_sales(m)
        .join(totals, "category_name")
        .join(products.category_quantity_share(m), "category_name")
        .select(
            "category_name", "order_year", "total_quantity_sold", "total_revenue",
            "toplam_satis_miktari", "brut_satis", "category_percentage",
        )
        .orderBy(sort_asc("order_year"), sort_asc("category_name"))
    )


def logistics_report(m: Model) -> DataFrame:
    """Shipping totals and customer count x carrier shares x orders per customer company."""
    small = (
        logistics.shipping_summary(m)
        .crossJoin(logistics.current_customer_count(m))
        .crossJoin(
            logistics.shipper_share(m).select(
                "shipping_company",
                F.col("total_orders").alias("shipping_company_orders"),
                "order_percentage",
            )
        )
    )
    per_customer = cust.customer_order_counts(m).select(
        "customer_company", F.col("total_orders").alias("customer_total_orders")
    )
    return per_customer.crossJoin(small).select(
        "total_shipping_cost", "total_shipping_quantity", "avg_shipping_time",
        "total_customers", "shipping_company", "shipping_company_orders", "order_percentage",
        "customer_company", "customer_total_orders",
    ).orderBy(
        sort_desc("customer_total_orders"), sort_asc("customer_company"),
        sort_asc("shipping_company"),
    )


def chart_series(m: Model) -> DataFrame:
    """Data behind three bar charts: best sellers per category, top-ten by orders and spend.

    ``value`` is the mean per bar (label, hue), as a bar chart estimates it, and ``caption``
    the value truncated toward zero as integer text.
    """
    best = products.best_seller_per_category(m).select(
        F.lit("best_sellers").alias("chart"),
        F.col("product_name").alias("label"),
        F.col("category_name").alias("hue"),
        F.col("total_quantity_sold").cast("double").alias("v"),
    )
    top = cust.top_customers(m)
    orders = top.select(
        F.lit("top_orders").alias("chart"), F.col("company_name").alias("label"),
        F.lit(None).cast("string").alias("hue"), F.col("total_orders").cast("double").alias("v"),
    )
    spent = top.select(
        F.lit("top_spent").alias("chart"), F.col("company_name").alias("label"),
        F.lit(None).cast("string").alias("hue"), F.col("total_spent").cast("double").alias("v"),
    )
    bars = best.unionByName(orders).unionByName(spent)
    return bars.groupBy("chart", "label", "hue").agg(F.avg("v").alias("value")).select(
        "chart", "label", "hue", "value",
        F.col("value").cast("long").cast("string").alias("caption"),
    )


def result_preview(m: Model, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the best sellers and of the top customers, numbered from 1."""
    best = products.best_seller_per_category(m)
    top = cust.top_customers(m)

    def first(rows: DataFrame, order: list, result: str, row_id: str, name: str) -> DataFrame:
        position = F.row_number().over(Window.orderBy(*order))
        rows = rows.orderBy(*order).limit(n)
        return rows.select(
            F.lit(result).alias("result"), position.alias("position"),
            F.col(row_id).cast("string").alias("id"), F.col(name).alias("name"),
            *[F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c)
              for c, kind in (("product_name", "string"), ("total_quantity_sold", "bigint"),
                              ("total_orders", "bigint"), ("total_spent", NET_SUM))],
        )

    return first(
        best, [sort_desc("total_quantity_sold"), F.col("category_id")],
        "best_seller_per_category", "category_id", "category_name",
    ).unionByName(first(
        top, [sort_desc("total_spent"), F.col("customer_id")], "top_customers", "customer_id",
        "company_name"))
