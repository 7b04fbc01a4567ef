"""Customer analyses: spend metrics, value and discount segments, RFM scores, churn, rankings.

Definitions worth knowing before reading the numbers:

* In ``customer_report`` and ``top_customers`` ``total_orders`` counts order *lines*, so the
  per-order average is per line and the delivery mean is line-weighted. The ``*_order_grain``
  variants count each order once.
* RFM scores are quintiles where score 1 is the most recent, most frequent and most valuable
  fifth. The segment labels were written for the opposite direction, so the best customers
  carry the "hibernating" label; ``best_score=5`` flips the scores so that the labels read
  as named.
* ``total_profit`` / ``margin_over_list`` subtract the catalogue list value: there is no cost.
* Recency is measured to a fixed ``as_of`` date; churn to the latest order date in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import (
    NET_SUM, days_between, days_since, month_start, ratio_round_half_up,
)
from orderlens.functions.segments import (
    churn_status, discount_behavior, rfm_segment, value_segment,
)
from orderlens.operators.model import Model
from orderlens.operators.ranking import rerank, top_k
from orderlens.operators.selection import ascending, descending, exact_tiles
from orderlens.plans.common import (
    order_totals, product_categories, sort_desc, sum_as, with_measures,
)
from orderlens.plans.products import category_discounts

DEFAULT_AS_OF = "2025-01-01"


def _with_company(m: Model, per_customer: DataFrame) -> DataFrame:
    """Rows already reduced to one per customer id, for the current accounts among them.

    A customer may hold a large share of all orders, so orders are always aggregated (partly
    before their shuffle) before they meet the accounts.
    """
    return per_customer.join(m.customers.select("customer_id", "company_name"), "customer_id")


def orders_per_customer(m: Model) -> DataFrame:
    """Last order date and number of orders per customer id, read from storage if the model has them."""
    if "orders_per_customer" in m.current:
        return m.current["orders_per_customer"]
    return m.orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("frequency"),
    )


def lines_per_customer(m: Model) -> DataFrame:
    """Lines, orders with lines and net per customer id, read from storage if the model has them."""
    if "lines_per_customer" in m.current:
        return m.current["lines_per_customer"]
    return (
        order_totals(m.lines)
        .join(m.orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(
            F.sum("line_count").alias("lines"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("net").alias("net"),
        )
    )


def customer_order_counts(m: Model) -> DataFrame:
    """Orders per customer company name as stored (companies sharing a name merge)."""
    return (
        _with_company(m, orders_per_customer(m))
        .groupBy(F.col("company_name").alias("customer_company"))
        .agg(F.sum("frequency").alias("total_orders"))
    )


def _order_history(m: Model, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per ordering customer: company, last order date, recency and order count."""
    return _with_company(m, orders_per_customer(m)).withColumn(
        "recency", days_since("last_order_date", as_of).cast("int"))


def customer_recency(m: Model, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Days from each ordering customer's latest order date to ``as_of``."""
    return _order_history(m, as_of).select("customer_id", "company_name", "recency")


def customer_frequency(m: Model) -> DataFrame:
    """Number of orders per ordering customer, with or without lines."""
    return _order_history(m).select("customer_id", "frequency")


def customer_last_order(m: Model) -> DataFrame:
    """Latest order date per ordering customer (null when all its dates are null)."""
    return _order_history(m).select("customer_id", "company_name", "last_order_date")


def _customer_line_totals(m: Model) -> DataFrame:
    """Per customer account with a joined line: company, lines, distinct orders and net."""
    return _with_company(m, lines_per_customer(m))


def customer_monetary(m: Model) -> DataFrame:
    """Net spend per customer with at least one joined line."""
    return _customer_line_totals(m).select(
        "customer_id", F.col("net").cast(NET_SUM).alias("monetary")
    )


def _top_order():
    return (sort_desc("total_spent"), F.col("customer_id").asc())


def top_customers(m: Model, k: int = 10, grain: str = "line") -> DataFrame:
    """The ``k`` highest net spenders (ties by customer_id).

    ``grain="line"`` counts lines as ``total_orders``; ``grain="order"`` counts orders.
    """
    t = _customer_line_totals(m).select(
        "customer_id", "company_name",
        F.col("lines" if grain == "line" else "orders").cast("bigint").alias("total_orders"),
        F.col("net").cast(NET_SUM).alias("total_spent"),
    )
    return top_k(t, _top_order(), k)


def top_customers_reranked(m: Model, k: int = 10) -> DataFrame:
    """The top-``k`` spenders listed twice: positioned by total_orders and by total_spent."""
    top = top_customers(m, k)
    return rerank(top, ["total_orders", "total_spent"], [F.col("customer_id").asc()]).select(
        "metric", "position", "customer_id", "company_name", "total_orders", "total_spent"
    )


def most_frequent_customers(m: Model, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most orders, over all customers (ties by customer_id)."""
    counts = _order_history(m).select(
        "customer_id", "company_name", F.col("frequency").alias("total_orders")
    )
    return top_k(counts, (sort_desc("total_orders"), F.col("customer_id").asc()), k)


def customer_category_sales(m: Model) -> DataFrame:
    """Units and net per customer and product category.

    Distinct lines are already dealt out by order_id, so they meet their orders before anything
    deals them out anew.
    """
    lines = m.lines.join(m.orders.select("order_id", "customer_id"), "order_id").join(
        product_categories(m.products, m.categories), "product_id"
    )
    return (
        with_measures(lines)
        .groupBy("customer_id", "category_id", "category_name")
        .agg(sum_as("quantity", "bigint", "quantity"), sum_as("net", NET_SUM, "net"))
        .join(m.customers.select("customer_id"), "customer_id", "left_semi")
    )


def customer_month_sales(m: Model) -> DataFrame:
    """Units and net per customer id and order month; accounts are not required."""
    orders = m.orders.filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    ).select("order_id", "customer_id", month_start().alias("month"))
    return (
        order_totals(m.lines)
        .join(orders, "order_id")
        .groupBy("customer_id", "month")
        .agg(sum_as("quantity", "bigint", "quantity"), sum_as("net", NET_SUM, "net"))
    )


# ---------------------------------------------------------------- customer metrics / report


def _shipped_line_totals(m: Model) -> DataFrame:
    """Per shipped order with joined lines (known products): line and money totals."""
    lines = with_measures(m.lines).join(
        m.products.select("product_id", F.col("unit_price").alias("list_price")), "product_id"
    )
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("net").alias("net"),
        F.sum("disc").alias("disc"),
        F.sum(F.col("net") - F.col("list_price") * F.col("quantity")).alias("margin"),
    )
    shipped = m.orders.filter(F.col("shipped_date").isNotNull()).select(
        "order_id", "customer_id",
        days_between("shipped_date", "order_date").alias("days"),
    )
    return per_order.join(shipped, "order_id")


def _customer_shipping_metrics(m: Model) -> DataFrame:
    t = _shipped_line_totals(m)
    has_days = F.col("days").isNotNull()
    return _with_company(m, t.groupBy("customer_id").agg(
        F.sum("line_count").alias("line_count"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("net").alias("net"),
        F.sum("disc").alias("disc"),
        F.sum("margin").alias("margin"),
        F.sum(F.col("days") * F.col("line_count")).alias("line_days"),
        F.sum(F.when(has_days, F.col("line_count"))).alias("lines_with_days"),
        F.sum("days").alias("order_days"),
        F.count("days").alias("orders_with_days"),
    ))


def customer_metrics(m: Model) -> DataFrame:
    """Per customer over shipped orders: lines, net, net per line, discount, days, margin."""
    t = _customer_shipping_metrics(m)
    return t.select(
        "customer_id", "company_name",
        F.col("line_count").cast("bigint").alias("line_count"),
        F.col("net").cast(NET_SUM).alias("net"),
        ratio_round_half_up("net", "line_count").alias("net_per_line"),
        F.col("disc").cast(NET_SUM).alias("discount_amount"),
        ratio_round_half_up("line_days", "lines_with_days").alias("avg_delivery_days"),
        F.col("margin").cast(NET_SUM).alias("margin_over_list"),
    )


REPORT_COLUMNS = (
    "customer_id", "company_name", "total_orders", "total_spent", "avg_order_value",
    "total_discount_given", "avg_delivery_days", "total_profit", "customer_segment",
    "discount_behavior",
)


def customer_rows(
    m: Model, grain: str = "line", high=10000, medium=(5000, 9999), bounds=(500, 1000),
) -> DataFrame:
    """Customer rows of the customer report (see ``customer_report``)."""
    t = _customer_shipping_metrics(m)
    if grain == "line":
        count, days_num, days_den = "line_count", "line_days", "lines_with_days"
    else:
        count, days_num, days_den = "order_count", "order_days", "orders_with_days"
    return t.select(
        "customer_id", "company_name",
        F.col(count).cast("bigint").alias("total_orders"),
        F.col("net").cast(NET_SUM).alias("total_spent"),
        ratio_round_half_up("net", count).alias("avg_order_value"),
        F.col("disc").cast(NET_SUM).alias("total_discount_given"),
        ratio_round_half_up(days_num, days_den).alias("avg_delivery_days"),
        F.col("margin").cast(NET_SUM).alias("total_profit"),
        value_segment(F.col("net"), high, medium).alias("customer_segment"),
        discount_behavior(F.col("disc"), bounds).alias("discount_behavior"),
    )


def customer_report(
    m: Model, grain: str = "line", high=10000, medium=(5000, 9999), bounds=(500, 1000),
) -> DataFrame:
    """Segmented customers over shipped orders, followed by one row per category.

    Customer rows: spend, discount, averages (rounded half away from zero to 2 decimals),
    margin over list, value segment and discount behaviour. Category rows (all orders,
    shipped or not) carry the category name in ``company_name``, units in ``total_orders``,
    net in ``total_spent`` and discount in ``total_discount_given``; the rest is null.
    Sorted by total_spent descending, nulls first, across both kinds of row.
    """
    cust = customer_rows(m, grain, high, medium, bounds)
    cats = category_discounts(m).select(
        F.lit(None).cast("string").alias("customer_id"),
        F.col("category_name").alias("company_name"),
        F.col("total_sales_quantity").alias("total_orders"),
        F.col("gross_sales").alias("total_spent"),
        F.lit(None).cast("decimal(38,2)").alias("avg_order_value"),
        F.col("total_discount").alias("total_discount_given"),
        F.lit(None).cast("decimal(38,2)").alias("avg_delivery_days"),
        F.lit(None).cast(NET_SUM).alias("total_profit"),
        F.lit(None).cast("string").alias("customer_segment"),
        F.lit(None).cast("string").alias("discount_behavior"),
    )
    return cust.unionByName(cats).orderBy(
        sort_desc("total_spent"), F.col("customer_id").asc_nulls_last(),
        F.col("company_name").asc_nulls_last(),
    )


def customer_segment_counts(m: Model) -> DataFrame:
    """Customers and spend per (value segment, discount behaviour) of the customer rows."""
    return customer_rows(m).groupBy("customer_segment", "discount_behavior").agg(
        F.count(F.lit(1)).alias("customers"), sum_as("total_spent", NET_SUM, "total_spent")
    )


# ---------------------------------------------------------------- RFM


def rfm_inputs(m: Model, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency and frequency over all orders, monetary over lines; customers with lines only."""
    history = _order_history(m, as_of).select(
        "customer_id", "company_name", "recency", "frequency"
    )
    money = _customer_line_totals(m).select("customer_id", F.col("net").alias("monetary"))
    return history.join(money, "customer_id").select(
        "customer_id", "company_name", "recency",
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast(NET_SUM).alias("monetary"),
    )


def rfm_scores(m: Model, as_of: str = DEFAULT_AS_OF, best_score: int = 1,
               keep_company: bool = False) -> DataFrame:
    """Exact global quintiles of recency (asc), frequency (desc) and monetary (desc).

    Ties go to the smaller customer_id; nulls sort last ascending and first descending.
    Score 1 is the first fifth; ``best_score=5`` reports ``6 - score`` instead.
    """
    base = rfm_inputs(m, as_of)
    if not keep_company:
        base = base.drop("company_name")
    scored = exact_tiles(base, {
        "r_score": ascending("recency"), "f_score": descending("frequency"),
        "m_score": descending("monetary")}, "customer_id", 5)
    if best_score == 5:
        scored = scored.select(
            *[c for c in scored.columns if not c.endswith("_score")],
            *[(F.lit(6) - F.col(c)).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")],
        )
    return scored.withColumn(
        "rfm_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"),
            F.col("m_score").cast("string"),
        ),
    )


def rfm_rows(m: Model, as_of: str = DEFAULT_AS_OF, best_score: int = 1) -> DataFrame:
    """Rows of ``rfm_report`` in no particular order."""
    scored = rfm_scores(m, as_of, best_score, keep_company=True)
    return scored.select(
        "customer_id", "company_name", "recency", "frequency", "monetary",
        "r_score", "f_score", "m_score", "rfm_score",
        rfm_segment("r_score", "f_score").alias("customer_segment"),
    )


def rfm_report(m: Model, as_of: str = DEFAULT_AS_OF, best_score: int = 1) -> DataFrame:
    """RFM quintile scores with the segment label of the (R, F) grid, by rfm_score desc."""
    return rfm_rows(m, as_of, best_score).orderBy(
        sort_desc("rfm_score"), F.col("customer_id").asc()
    )


def rfm_segment_counts(m: Model, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers, their net spend and their share per RFM segment label."""
    rep = rfm_rows(m, as_of)
    per = rep.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), sum_as("monetary", NET_SUM, "monetary")
    )
    total = rep.agg(F.count(F.lit(1)).alias("_n"))
    return per.crossJoin(F.broadcast(total)).select(
        "customer_segment", "customers", "monetary",
        (F.col("customers") * F.lit(100.0) / F.col("_n")).alias("share"),
    )


# ---------------------------------------------------------------- churn


def churn_rows(m: Model, months: int = 6) -> DataFrame:
    """Rows of ``churn_report`` in no particular order.

    The latest date is a one-row global aggregate attached to every customer by broadcast.
    """
    latest = orders_per_customer(m).agg(F.max("last_order_date").alias("_latest"))
    return customer_last_order(m).crossJoin(F.broadcast(latest)).select(
        "customer_id", "company_name", "last_order_date",
        churn_status("last_order_date", "_latest", months).alias("customer_status"),
    )


def churn_report(m: Model, months: int = 6) -> DataFrame:
    """Churn or Active per ordering customer, against the latest order date of all orders.

    Churn means the last order is strictly before the latest order date minus ``months``
    calendar months. Sorted by last order date, newest first, nulls first.
    """
    return churn_rows(m, months).orderBy(
        sort_desc("last_order_date"), F.col("customer_id").asc()
    )


def churn_rate_by_country(m: Model, months: int = 6) -> DataFrame:
    """Share of ordering customers marked Churn, per current account country."""
    rows = churn_rows(m, months).join(
        m.customers.select("customer_id", "country"), "customer_id"
    )
    per = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("customer_status") == "Churn", 1)).alias("churned"),
    )
    return per.withColumn("churn_share", F.col("churned") / F.col("customers"))


# ---------------------------------------------------------------- profile


def customer_360(m: Model, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One profile row per current account, including customers that never order."""
    freq = customer_frequency(m).withColumnRenamed("frequency", "order_count")
    churn = churn_rows(m).select("customer_id", "last_order_date", "customer_status")
    rfm = rfm_rows(m, as_of).select(
        "customer_id", "monetary", "rfm_score", F.col("customer_segment").alias("rfm_segment")
    )
    seg = customer_rows(m).select(
        "customer_id", F.col("customer_segment").alias("value_segment"), "discount_behavior"
    )
    base = m.customers.select("customer_id", "company_name")
    return (
        base.join(freq, "customer_id", "left")
        .join(churn, "customer_id", "left")
        .join(rfm, "customer_id", "left")
        .join(seg, "customer_id", "left")
        .select(
            "customer_id", "company_name", "order_count", "last_order_date", "customer_status",
            "monetary", "rfm_score", "rfm_segment", "value_segment", "discount_behavior",
        )
    )


def customer_cohort_retention(m: Model) -> DataFrame:
    """Per first-order cohort month: customers ordering again N calendar months later."""
    active = (
        m.orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", month_start().alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = active.join(cohorts, "customer_id").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    )
    return (
        j.groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort_month")
    )
