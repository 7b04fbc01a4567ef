"""Reports over a handful of rows made up for these tests, with answers worked out by hand."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderlens.operators.model import Model, distinct_lines, load_model
from orderlens.plans import approx, audit, dashboard, dumps, forecast, products, reports, staff
from orderlens.plans.learning import cluster_rfm
from orderlens.sources.dump import load_dump_table, rejected_inserts
from orderlens.sources.sinks import read_published, upsert_versions
from orderlens.sources.tables import SCHEMAS


def table(spark, name, rows):
    """A frame of table ``name`` from dicts; columns not given are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame(
        [tuple(r.get(f.name) for f in schema) for r in rows], schema)


@pytest.fixture(scope="module")
def model(spark):
    from decimal import Decimal as D
    noon = datetime(2024, 6, 1, 12)

    def line(order, product, quantity, loaded=noon):
        return {"order_id": order, "product_id": product, "unit_price": D(10), "discount": D(0),
                "quantity": quantity, "loaded_at": loaded}

    def order(i, customer, day, employee=1):
        return {"order_id": i, "customer_id": customer, "order_date": day, "employee_id": employee,
                "ship_address": "a", "ship_city": "b", "ship_country": "c", "loaded_at": noon}

    lines = [line(i, 1, 2) for i in range(1, 7)] + [line(i, 2, 1) for i in range(1, 6)]
    lines += [line(6, 3, None), line(7, 4, 90), line(1, 1, 2)]  # the last is a replay
    orders = [order(i, "AAA ", date(2024, 5, i)) for i in range(1, 7)]
    orders += [order(7, "BBB", date(2022, 1, 1), 2), order(8, "BBB", date(2024, 5, 1), 2)]
    return Model(SimpleNamespace(
        order_lines=table(spark, "order_lines", lines),
        sales_orders=table(spark, "sales_orders", orders),
        customer_accounts=table(spark, "customer_accounts", [
            {"customer_id": c, "company_name": c.lower(), "updated_at": noon}
            for c in ("AAA", "BBB", "CCC")]),
        product_catalog=table(spark, "product_catalog", [
            {"product_id": i, "product_name": f"p{i}", "category_id": category,
             "units_in_stock": 5, "units_on_order": 1, "reorder_level": level, "discontinued": 0}
            for i, category, level in ((1, 1, 3), (2, 1, 6), (3, 2, 0), (4, 3, 9))]),
        product_categories=table(spark, "product_categories", [
            {"category_id": i, "category_name": f"c{i}"} for i in (1, 2, 3)]),
        staff_members=table(spark, "staff_members", [
            {"employee_id": 1}, {"employee_id": 2, "reports_to": 1}]),
    ))


def test_lines_are_compared_in_as_many_tasks_as_set(model, spark):
    lines = distinct_lines(model.raw.order_lines.union(model.raw.order_lines))
    tasks = lines.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 1  # few rows, which adaptive execution would put into one task
    assert sum(r["count"] for r in tasks) == 13


def test_best_sellers_come_sorted_with_unknown_quantities_first(model):
    rows = products.best_seller_per_category(model).collect()
    assert [(r.category_name, r.product_name, r.total_quantity_sold) for r in rows] == [
        ("c2", "p3", None), ("c3", "p4", 90), ("c1", "p1", 12)]


def test_preview_numbers_both_results(model):
    rows = reports.result_preview(model).orderBy("result", "position").collect()
    assert [(r.result, r.position, r.id, r.name) for r in rows] == [
        ("best_seller_per_category", 1, "2", "c2"), ("best_seller_per_category", 2, "3", "c3"),
        ("best_seller_per_category", 3, "1", "c1"),
        ("top_customers", 1, "BBB", "bbb"), ("top_customers", 2, "AAA", "aaa")]


def test_stock_cover_counts_the_last_year(model):
    rows = {r.product_id: r for r in products.stock_cover(model).collect()}
    assert (rows[1].units_sold, rows[1].days_of_cover, rows[1].reorder_due) == (12, 182.5, False)
    assert (rows[2].units_sold, rows[2].reorder_due) == (5, True)
    assert (rows[4].units_sold, rows[4].days_of_cover, rows[4].reorder_due) == (0, None, True)


def test_products_bought_together(model):
    rows = [tuple(r) for r in products.products_bought_together(model).collect()]
    assert rows == [(1, 2, 5, 6, 5, 5 * 7 / 30)]


def test_best_seller_always_among_top_products(model):
    assert [r.product_id for r in approx.approx_top_products(model, share=2.0).collect()] == [4]


def test_orders_without_lines_are_no_team_orders(model):
    rows = {r.employee_id: (r.team_size, r.team_orders) for r in
            staff.manager_team_sales(model).collect()}
    assert rows == {1: (2, 7), 2: (1, 1)}


def test_utc_date_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    late = spark.sql("SELECT timestamp_seconds(1704067199) AS t")  # 2023-12-31 23:59:59 UTC
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert late.select(audit.utc_date("t")).first()[0] == date(2023, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_customers_without_dates_cluster_with_the_oldest(spark):
    rows = [(i, 5 + i % 3, 50, 900.0) for i in range(20)] + [
        (20 + i, None if i == 0 else 900 + i, 1, 5.0) for i in range(20)]
    rfm = spark.createDataFrame(rows, "id int, recency int, frequency long, monetary double")
    found = {r.id: r.value_rank for r in cluster_rfm(rfm, k=2).collect()}
    assert found[20] == found[25] == 2 and found[0] == 1


def dump(spark, *values):
    return spark.createDataFrame(
        [(i, "f.sql", i, f"INSERT INTO shippers VALUES ({v});") for i, v in enumerate(values)],
        SCHEMAS["dump_lines"])


def test_dump_load_appends_once_and_keeps_rejects(spark, tmp_path):
    lines = dump(spark, "1, 'Fast, cheap', NULL", "2, 'It''s here', '5'", "x, 'Bad', NULL")
    first = load_dump_table(lines, "shippers", str(tmp_path), ["shipper_id"])
    assert first["appended"] and first["rows"].count() == 2
    assert {r.company_name for r in first["rows"].collect()} == {"Fast, cheap", "It's here"}
    again = load_dump_table(lines, "shippers", str(tmp_path), ["shipper_id"])
    assert not again["appended"] and again["repeated"].count() == 2
    assert [r.reason for r in again["rejects"].collect()] == ["cast"]
    assert spark.read.parquet(f"{tmp_path}/shippers").count() == 2


def test_very_long_literals_are_rejected_by_length(spark):
    lines = dump(spark, f"1, '{'a' * 1_000_000}', NULL", f"1, '{chr(39) * 200_000}', NULL",
                 "1, 'open, NULL")
    found = rejected_inserts(lines).orderBy("line_id").collect()
    assert [r.reason for r in found] == ["length", "length", "field_count"]


def test_upsert_gives_the_same_table_in_any_batches(spark, tmp_path):
    rows = spark.createDataFrame(
        [(1, 1, "old"), (1, 3, "new"), (1, 2, "mid"), (2, 1, "only")], "k int, v int, t string")

    def state(folder, batches):
        for b in batches:
            out = upsert_versions(b, f"{tmp_path}/{folder}", "t", ["k"], "v")
        return sorted(map(tuple, out.collect()))

    late = [rows.where("v = 3"), rows.where(F.col("v") < 3), rows.where("v = 2")]
    assert state("a", [rows]) == state("b", late) == [(1, 3, "new"), (2, 1, "only")]


def test_restore_stores_each_key_once_and_accounts_for_every_line(spark, tmp_path):
    text = [("b", 1, "(1, 'late', NULL)"), ("a", 2, "(1, 'second', NULL)"), ("a", 1, "(1, 'first', NULL)"),
            ("a", 3, "('x', 'bad', NULL)"), ("b", 2, "(2, 'two', '5')")]
    lines = spark.createDataFrame(
        [(i, f, n, f"INSERT INTO shippers VALUES {v};") for i, (f, n, v) in enumerate(text)],
        SCHEMAS["dump_lines"])
    for _ in range(2):  # restoring again stores nothing new and reports the same
        found = {tuple(r) for r in dumps.dump_restore(lines, str(tmp_path)).collect()}
        assert found == {("a", "shippers", 3, 1, 1, 1), ("b", "shippers", 2, 1, 0, 1)}
        stored = spark.read.parquet(f"{tmp_path}/shippers").collect()
        assert sorted((r.shipper_id, r.company_name) for r in stored) == [(1, "first"), (2, "two")]
    kept = read_published(spark, str(tmp_path), "shippers_quarantine").collect()
    assert sorted((r.line_id, r.reason) for r in kept) == [(0, "repeated_key"), (1, "repeated_key"), (3, "cast")]


def test_forecast_follows_growth_and_season(spark):
    noon = datetime(2024, 6, 1, 12)
    months = [(year, month) for year in range(2020, 2025) for month in range(1, 13)]
    units = {(y, m): (y - 2019) * (30 if m == 12 else 10) for y, m in months}
    model = Model(SimpleNamespace(
        order_lines=table(spark, "order_lines", [
            {"order_id": y * 100 + m, "product_id": 1, "quantity": q, "loaded_at": noon}
            for (y, m), q in units.items()]),
        sales_orders=table(spark, "sales_orders", [
            {"order_id": y * 100 + m, "order_date": date(y, m, 9), "ship_address": "a",
             "ship_city": "b", "ship_country": "c", "loaded_at": noon} for y, m in months]),
        product_catalog=table(spark, "product_catalog", [
            {"product_id": 1, "product_name": "p", "category_id": 1, "units_in_stock": 0,
             "reorder_level": 0, "discontinued": 0}]),
        product_categories=table(spark, "product_categories", [
            {"category_id": 1, "category_name": "c"}]),
    ))
    rows = forecast.category_sales_forecast(model).orderBy("month").collect()
    assert [r.month for r in rows] == [date(y, m, 1) for y in (2024, 2025) for m in range(1, 13)]
    assert [r.actual_units for r in rows] == [units[2024, m] for m in range(1, 13)] + [None] * 12
    assert [r.forecast_units for r in rows] == pytest.approx(
        [n * (30 if m == 12 else 10) for n in (5, 6) for m in range(1, 13)])


def test_dashboard_keys_find_one_row_each(spark, odd_dir, tmp_path):
    raw = load_model(spark, odd_dir)
    root, runs = str(tmp_path), []
    for _ in range(2):
        lines = dashboard.dashboard_sales_model(raw, root)
        orders = read_published(spark, root, "orders")
        assert orders.count() == orders.select("order_id").distinct().count()
        runs.append((lines.count(), orders.agg(F.sum("freight")).first()[0]))
    assert runs[0] == runs[1]
    for name, key in (("customers", "customer_id"), ("suppliers", "supplier_id"), ("carriers", "shipper_id"),
                      ("categories", "category_id"), ("employees", "employee_id")):
        keyed = lines.filter(F.col(key).isNotNull())
        assert keyed.join(read_published(spark, root, name).select(key), key).count() == keyed.count()
