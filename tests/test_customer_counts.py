"""Distinct customers from stored months, over loads that add and replace months."""

import datetime as dt
import tempfile

from orderlens.plans.customer_counts import distinct_customers, store_customer_months


def rows_for(orders, spans):
    """Brute force: the set of customers in every run of months."""
    months = {(d.year * 12 + d.month - 1, c) for c, d in orders if c and d}
    first, last = min(m for m, _ in months), max(m for m, _ in months)
    out = {}
    for end in range(first, last + 1):
        for span in spans:
            found = {c for m, c in months if end - span < m <= end}
            if found:
                out[dt.date(end // 12, end % 12 + 1, 1), span] = len(found)
    return out


def counted(spark, root, spans):
    return {(r.month, r.months): r.customers for r in distinct_customers(spark, root, spans).collect()}


def test_months_are_added_and_replaced(spark):
    # Made-up orders: more customers than one bitmap piece holds, repeats, nulls, an empty month.
    root, spans = tempfile.mkdtemp(), (1, 2, 5)
    schema = "customer_id string, order_date date"
    first = [(f"C{i:05d}", dt.date(2023, 11 + i % 2, 1 + i % 28)) for i in range(33_000)]
    first += [("C00001", dt.date(2023, 11, 3)), (None, dt.date(2023, 11, 3)), ("C00002", None)]
    store_customer_months(spark.createDataFrame(first, schema), root)
    assert counted(spark, root, spans) == rows_for(first, spans)

    second = [("C00000", dt.date(2023, 12, 5)), ("NEW", dt.date(2023, 12, 31)),
              ("NEW", dt.date(2024, 2, 29)), ("A", dt.date(2024, 2, 1))]
    store_customer_months(spark.createDataFrame(second, schema), root)
    kept = [(c, d) for c, d in first if d and d.month != 12]
    assert counted(spark, root, spans) == rows_for(kept + second, spans)
