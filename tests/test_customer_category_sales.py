"""Customer category sales over rows made up for these tests, and how their lines meet the orders."""

from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

from orderlens.operators.model import Model
from orderlens.plans.customers import customer_category_sales
from tests.test_planted_rows import table

NOON = datetime(2024, 6, 1, 12)


def made_up_model(spark, lines):
    """(order, product, quantity) lines; customer A has an account, B has none, order 3 no customer."""
    return Model(SimpleNamespace(
        order_lines=table(spark, "order_lines", [
            {"order_id": o, "product_id": p, "quantity": q, "unit_price": Decimal(10),
             "discount": None if q == 7 else Decimal("0.5"), "loaded_at": NOON} for o, p, q in lines]),
        sales_orders=table(spark, "sales_orders", [
            {"order_id": o, "customer_id": c, "ship_address": "a", "ship_city": "b",
             "ship_country": "c", "loaded_at": NOON} for o, c in ((1, "A  "), (2, "B"), (3, None), (4, "A"))]),
        customer_accounts=table(spark, "customer_accounts", [
            {"customer_id": "A", "company_name": "a", "updated_at": NOON}]),
        product_catalog=table(spark, "product_catalog", [
            {"product_id": p, "product_name": "p", "category_id": c}
            for p, c in ((1, 1), (2, 1), (3, 2), (3, 2), (4, None))]),
        product_categories=table(spark, "product_categories", [
            {"category_id": 1, "category_name": "c1"}, {"category_id": 2, "category_name": None}]),
    ))


def test_null_keys_unknown_rows_and_repeated_products(spark):
    lines = [(1, 1, 2), (1, 1, 2), (1, 2, 3), (4, 1, None), (4, 3, 7), (1, 4, 5), (1, 9, 5), (2, 1, 5),
             (3, 1, 5), (9, 1, 5)]
    rows = {tuple(r) for r in customer_category_sales(made_up_model(spark, lines)).collect()}
    # A replayed line counts once; a line counts for each catalogue row of its product.
    assert rows == {("A", 1, "c1", 5, Decimal(25)), ("A", 2, None, 14, None)}
    assert customer_category_sales(made_up_model(spark, [])).count() == 0


def test_lines_are_dealt_out_by_order_only_once(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        sales = customer_category_sales(made_up_model(spark, [(1, 1, 2)]))
        plan = sales._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert plan.count("hashpartitioning(order_id") == 2  # the lines, and the versions of the orders
