"""The sales report over three made-up orders, worked out by hand, in the order it is printed."""

from datetime import date, datetime
from decimal import Decimal as D

from orderlens.operators.model import Model
from orderlens.plans.reports import sales_report
from orderlens.sources.tables import RawTables
from tests.test_planted_rows import table


def test_every_combination_in_order(spark):
    noon = datetime(2024, 6, 1, 12)
    orders = [(1, date(2023, 3, 5), 1), (2, date(2024, 5, 1), 2), (3, date(2024, 3, 9), 2)]
    lines = [(1, 1, 2, "0.10"), (2, 2, 1, "0"), (3, 1, 1, "0"), (3, 1, 1, "0")]  # the last is a replay
    price = {1: D(10), 2: D(5)}
    model = Model(RawTables.from_frames({
        "order_lines": table(spark, "order_lines", [
            {"order_id": o, "product_id": p, "unit_price": price[p], "quantity": q, "discount": D(d),
             "loaded_at": noon} for o, p, q, d in lines]),
        "sales_orders": table(spark, "sales_orders", [
            {"order_id": o, "customer_id": "AAA", "order_date": day, "employee_id": e, "loaded_at": noon}
            for o, day, e in orders]),
        "product_catalog": table(spark, "product_catalog", [
            {"product_id": p, "product_name": f"p{p}", "supplier_id": p, "unit_price": price[p]} for p in price]),
        "product_suppliers": table(spark, "product_suppliers", [
            {"supplier_id": 1, "company_name": "Anchor"}, {"supplier_id": 2, "company_name": "Birch"}]),
        "staff_members": table(spark, "staff_members", [
            {"employee_id": 1, "first_name": "Ada", "last_name": "Low"},
            {"employee_id": 2, "first_name": "Bo", "last_name": "High"}]),
    }))
    got = [(r.month, r.total_gross_sales, r.year, round(r.percentage_of_orders, 6), r.supplier_name,
            r.total_quantity_sold, r.total_revenue, r.employee_name, r.total_sales)
           for r in sales_report(model).collect()]
    assert got == [
        (month, gross, year, share, *supplier, *employee)
        for month, gross in (("March    ", D(30)), ("May      ", D(5)))
        for year, share in ((2023, 33.333333), (2024, 66.666667))
        for supplier in (("Anchor", 3, D(30)), ("Birch", 1, D(5)))
        for employee in (("Ada Low", D(18)), ("Bo High", D(15)))]
