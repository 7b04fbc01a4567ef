"""Reporting chains against a brute-force walk, and sketches against exact answers."""

import math
import os

import pyarrow.parquet as pq

from orderlens.operators.graph import ancestor_pairs
from orderlens.plans import jobs
from tests.conftest import data_root


def brute_chain(edges):
    ids = {e for e, _ in edges}
    parent = {e: p for e, p in edges if p is not None and p in ids}
    out = {}
    for start in ids:
        cur, depth, seen = start, 0, set()
        while cur in parent:
            nxt = parent[cur]
            depth += 1
            if nxt in seen:
                break
            seen.add(nxt)
            out.setdefault((start, nxt), depth)
            cur = nxt
    return out


def test_chain_handles_cycles_self_loops_and_dangling(spark):
    # Made-up hierarchy: 1 is the top, 2-3-4 form a cycle, 5 names a missing manager,
    # 6 manages itself, 7 reports into the cycle.
    edges = [(1, None), (2, 3), (3, 4), (4, 2), (5, 99), (6, 6), (7, 2), (8, 1), (9, 8)]
    df = spark.createDataFrame(edges, "employee_id long, reports_to long")
    got = {(r.employee_id, r.manager_id): r.depth for r in ancestor_pairs(df).collect()}
    assert got == brute_chain(edges)
    assert got[(2, 2)] == 3 and got[(6, 6)] == 1 and (5, 99) not in got


def test_team_sales_cover_each_order_once(spark, odd_dir):
    teams = {r.employee_id: r for r in jobs.manager_team_sales(spark, odd_dir).collect()}
    staff = pq.read_table(os.path.join(odd_dir, "staff_members.parquet")).to_pylist()
    chain = brute_chain([(s["employee_id"], s["reports_to"]) for s in staff])
    for s in staff:
        e = s["employee_id"]
        members = {e} | {a for (a, b) in chain if b == e}
        assert teams[e].team_size == len(members)


def _exact_distinct_by_month(base):
    orders = pq.read_table(os.path.join(base, "sales_orders.parquet")).to_pandas()
    orders = orders.sort_values("loaded_at").drop_duplicates("order_id", keep="last")
    orders = orders[orders.order_date.notna() & orders.customer_id.notna()]
    orders["cid"] = orders.customer_id.str.rstrip(" ")
    orders["month"] = orders.order_date.map(lambda d: d.replace(day=1))
    return orders.groupby("month").cid.nunique().to_dict()


def test_distinct_customer_estimates_within_bounds(spark):
    base = os.path.join(data_root(), "sf0.01")
    exact = _exact_distinct_by_month(base)
    got = {r.month: r.customers for r in jobs.approx_distinct_customers_by_month(spark, base).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= math.ceil(0.95 * len(errors))


def test_spend_deciles_are_input_values_near_rank(spark, odd_dir):
    spend = sorted(
        r.monetary for r in jobs.customer_monetary(spark, odd_dir).collect()
        if r.monetary is not None
    )
    n = len(spend)
    rows = sorted(jobs.approx_customer_spend_percentiles(spark, odd_dir).collect())
    assert [r.percentile for r in rows] == list(range(10, 100, 10))
    for r in rows:
        target = math.ceil(r.percentile / 100 * n)
        ranks = [i + 1 for i, v in enumerate(spend) if v == r.monetary]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
    assert [r.monetary for r in rows] == sorted(r.monetary for r in rows)


def test_top_products_thresholds(spark, odd_dir):
    lines = pq.read_table(os.path.join(odd_dir, "order_lines.parquet")).to_pandas()
    lines = lines.drop_duplicates()
    lines = lines[lines.quantity.notna() & (lines.quantity > 0)]
    units = lines.groupby("product_id").quantity.sum()
    total = units.sum()
    got = {r.product_id: r.units for r in jobs.approx_top_products(spark, odd_dir).collect()}
    for pid, u in units.items():
        if u >= 0.01 * total:
            assert pid in got and abs(got[pid] - u) <= 0.001 * total
        if u < 0.005 * total:
            assert pid not in got
    assert units.idxmax() in got
