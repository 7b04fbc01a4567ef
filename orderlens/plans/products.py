"""Product and category breakdowns.

Lines are first reduced to one row per product (or per product and year); only those small
frames meet the catalogue and the category table. Categories are matched by name where the
reports group by name, so two categories sharing a name merge.

Note on names: ``total_revenue`` is net in the category reports, and ``gross_sales`` of the
discount report is net as well; the names are kept because downstream users read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import MONEY_SUM, NET_SUM, order_year, percentage, month_start
from orderlens.operators.model import Model
from orderlens.operators.ranking import exact_row_number, top_n_per_group
from orderlens.plans.common import (
    product_categories, sort_desc, sum_as, totals_per_product, with_measures,
)


def _categorised_totals(m: Model) -> DataFrame:
    """Per-product totals of products that have a known category."""
    return totals_per_product(m).join(product_categories(m.products, m.categories), "product_id")


def category_totals(m: Model) -> DataFrame:
    """All-time units and net per category name; orders are not read."""
    return _categorised_totals(m).groupBy("category_name").agg(
        sum_as("quantity", "bigint", "total_quantity_sold"),
        sum_as("net", NET_SUM, "total_revenue"),
    )


def category_quantity_share(m: Model) -> DataFrame:
    """Each category's share of all units sold, including lines of unknown products."""
    per_product = totals_per_product(m)
    total = per_product.agg(F.sum("quantity").alias("_all"))
    per_cat = (
        per_product.join(product_categories(m.products, m.categories), "product_id")
        .groupBy("category_name")
        .agg(F.sum("quantity").alias("_q"))
    )
    return per_cat.crossJoin(F.broadcast(total)).select(
        "category_name", percentage(F.col("_q"), F.col("_all")).alias("category_percentage")
    )


def category_discounts(m: Model) -> DataFrame:
    """Units, net (named gross_sales) and discount per category name, shipped or not."""
    return _categorised_totals(m).groupBy("category_name").agg(
        sum_as("quantity", "bigint", "total_sales_quantity"),
        sum_as("net", NET_SUM, "gross_sales"),
        sum_as("disc", NET_SUM, "total_discount"),
    )


def category_year_sales(m: Model) -> DataFrame:
    """Units and net per category name and order year (a null order date gives a null year)."""
    lines = with_measures(m.lines).join(
        m.orders.select("order_id", order_year().alias("order_year")), "order_id"
    )
    # One row per category and year leaves a task; per product and year it would be most lines.
    per_category_year = (
        lines.join(m.products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id", "order_year")
        .agg(F.sum("quantity").alias("quantity"), F.sum("net").alias("net"))
    )
    return (
        per_category_year.join(m.categories.select("category_id", "category_name"), "category_id")
        .groupBy("category_name", "order_year")
        .agg(
            sum_as("quantity", "bigint", "total_quantity_sold"),
            sum_as("net", NET_SUM, "total_revenue"),
        )
    )


def category_month_sales(m: Model) -> DataFrame:
    """Units and net per category and calendar month of the order date."""
    lines = with_measures(m.lines).join(
        m.orders.filter(F.col("order_date").isNotNull()).select(
            "order_id", month_start().alias("month")
        ),
        "order_id",
    )
    per_product_month = lines.groupBy("product_id", "month").agg(
        F.sum("quantity").alias("quantity"), F.sum("net").alias("net")
    )
    return (
        per_product_month.join(product_categories(m.products, m.categories), "product_id")
        .groupBy("category_id", "month", "category_name")
        .agg(sum_as("quantity", "bigint", "quantity"), sum_as("net", NET_SUM, "net"))
    )


def category_order_counts(m: Model) -> DataFrame:
    """Distinct orders touching each category and the category's gross sales."""
    lines = with_measures(m.lines).join(
        product_categories(m.products, m.categories), "product_id"
    )
    per_order_cat = lines.groupBy("category_id", "category_name", "order_id").agg(
        F.sum("gross").alias("gross")
    )
    return per_order_cat.groupBy("category_id", "category_name").agg(
        F.count(F.lit(1)).alias("order_count"), sum_as("gross", MONEY_SUM, "total_gross_sales")
    )


def product_year_sales(m: Model) -> DataFrame:
    """Quantity, gross, net and margin over list price per category, product and order year.

    The margin subtracts the catalogue list value of the units; the catalogue has no cost, so
    it is a margin over list, not a profit. Per line it is null when net, quantity or list price
    is null, and such lines are skipped: the margin is summed over lines with both known.
    """
    lines = with_measures(m.lines).join(
        m.orders.select("order_id", order_year().alias("order_year")), "order_id"
    )
    known = F.col("net").isNotNull() & F.col("quantity").isNotNull()
    per_product_year = lines.groupBy("product_id", "order_year").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("gross").alias("gross"),
        F.sum("net").alias("net"),
        F.sum(F.when(known, F.col("net"))).alias("_m_net"),
        F.sum(F.when(known, F.col("quantity"))).alias("_m_qty"),
    )
    products = m.products.select(
        "product_id", "product_name", "category_id", F.col("unit_price").alias("list_price")
    )
    j = per_product_year.join(products, "product_id").join(
        m.categories.select("category_id", "category_name"), "category_id", "left"
    )
    return j.select(
        "category_name", "product_id", "order_year", "product_name",
        F.col("quantity").cast("bigint").alias("total_quantity"),
        F.col("gross").cast(MONEY_SUM).alias("gross"),
        F.col("net").cast(NET_SUM).alias("net"),
        (F.col("_m_net") - F.col("list_price") * F.col("_m_qty")).cast(NET_SUM).alias(
            "margin_over_list"
        ),
    )


def _category_product_units(m: Model) -> DataFrame:
    """Units per (category_id, category_name, product_name); namesakes in a category merge."""
    return (
        totals_per_product(m)
        .join(m.products.select("product_id", "product_name", "category_id"), "product_id")
        .join(m.categories.select("category_id", "category_name"), "category_id")
        .groupBy("category_id", "category_name", "product_name")
        .agg(sum_as("quantity", "bigint", "total_quantity_sold"))
    )


def _rank_order():
    return (sort_desc("total_quantity_sold"), F.col("product_name").asc_nulls_last())


def product_rank_in_category(m: Model) -> DataFrame:
    """Number product names within each category by units sold (ties by binary name order).

    A category can hold any number of products, so the numbering is range-partitioned
    rather than a window that would move each category into one task.
    """
    return exact_row_number(
        _category_product_units(m), _rank_order(), partition_by=["category_id"], name="rn"
    ).withColumn("rn", F.col("rn").cast("int"))


def best_seller_per_category(m: Model, n: int = 1) -> DataFrame:
    """The ``n`` best-selling product names of each category (rank 1 when ``n`` is 1).

    Names without any known quantity come last. Sorted by units sold, most first.
    """
    order = (F.col("total_quantity_sold").desc_nulls_last(), F.col("product_name").asc_nulls_last())
    best = top_n_per_group(_category_product_units(m), ["category_id"], order, n)
    return best.select(
        "category_id", "category_name", "product_name", "total_quantity_sold"
    ).orderBy(sort_desc("total_quantity_sold"), "category_id")


def stock_cover(m: Model, months: int = 12) -> DataFrame:
    """Per product on sale: units available, units sold lately, and how long the stock lasts.

    Counts the ``months`` up to the latest order date. ``days_of_cover`` is null for products
    that did not sell; ``reorder_due`` marks stock at or below the reorder level.
    """
    latest = m.orders.agg(F.max("order_date").alias("_latest"))
    recent = m.orders.select("order_id", "order_date").crossJoin(F.broadcast(latest)).filter(
        F.col("order_date") > F.add_months("_latest", -months))
    sold = m.lines.select("order_id", "product_id", "quantity").join(
        recent.select("order_id"), "order_id"
    ).groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    available = F.col("units_in_stock").cast("bigint") + F.col("units_on_order")
    units_sold = F.coalesce("_sold", F.lit(0)).cast("bigint")
    return m.products.filter(F.col("discontinued") == 0).join(sold, "product_id", "left").select(
        "product_id", "product_name", available.alias("units_available"),
        units_sold.alias("units_sold"),
        F.when(units_sold > 0, available.cast("double") * 365 / units_sold).alias("days_of_cover"),
        (available <= F.col("reorder_level")).alias("reorder_due"),
    )


def stock_for_waiting_orders(m: Model) -> DataFrame:
    """What each order not yet shipped gets of the stock at hand, oldest orders first.

    ``order_ready`` marks orders that get all they want. Each product is shared out by itself, by
    running totals that hold for any number of orders waiting for it.
    """
    waiting = m.orders.filter(F.col("shipped_date").isNull()).select("order_id", "order_date")
    wanted = m.lines.groupBy("order_id", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units_wanted")).filter("units_wanted > 0")
    stock = m.products.select("product_id", F.greatest("units_in_stock", F.lit(0)).alias("_stock"))
    rows = wanted.join(waiting, "order_id")
    # Days before an order's own are summed per product and day; a day's orders then follow by id.
    day = F.coalesce("order_date", F.lit("9999-12-31").cast("date"))
    rows = rows.withColumn("_day", day)
    earlier = Window.partitionBy("product_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("product_id", "_day").agg(F.sum("units_wanted").alias("_units")).select(
        "product_id", "_day", F.coalesce(F.sum("_units").over(earlier), F.lit(0)).alias("_before"))
    same_day = Window.partitionBy("product_id", "_day").orderBy("order_id").rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.col("_before") + F.coalesce(F.sum("units_wanted").over(same_day), F.lit(0))
    left = F.greatest(F.coalesce("_stock", F.lit(0)) - before, F.lit(0))
    shared = rows.join(days, ["product_id", "_day"]).join(stock, "product_id", "left").select(
        "order_id", "product_id", "units_wanted",
        F.least("units_wanted", left).cast("bigint").alias("units_from_stock"))
    short = F.col("units_wanted") - F.col("units_from_stock")
    return shared.select(
        "*", short.alias("units_short"),
        (F.max(short).over(Window.partitionBy("order_id")) == 0).alias("order_ready"))


def products_bought_together(m: Model, min_orders: int = 5) -> DataFrame:
    """Pairs of products found together in at least ``min_orders`` orders, and their lift.

    Products in fewer orders than that cannot be part of such a pair and are left out before
    orders are joined with themselves.
    """
    bought = m.raw.order_lines.select("order_id", "product_id").distinct()
    n = bought.agg(F.count_distinct("order_id").alias("_n"))
    per_product = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = per_product.filter(F.col("orders") >= min_orders)
    items = bought.join(frequent.select("product_id"), "product_id")
    pairs = (
        items.select("order_id", F.col("product_id").alias("product_a"))
        .join(items.select("order_id", F.col("product_id").alias("product_b")), "order_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
        .filter(F.col("orders_together") >= min_orders)
    )
    return (
        pairs.join(frequent.toDF("product_a", "orders_a"), "product_a")
        .join(frequent.toDF("product_b", "orders_b"), "product_b")
        .crossJoin(F.broadcast(n))
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together").cast("double") * F.col("_n")
                 / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )
