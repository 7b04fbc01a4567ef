"""The nightly refresh writes exactly each report's rows and is stable on rerun; ad-hoc SQL
sees the raw and current tables as views."""

import tempfile

from orderlens.plans import adhoc, customers, jobs, logistics, products, refresh, reports
from orderlens.operators.model import Model, load_model
from orderlens.plans.common import order_totals
from orderlens.sources.sinks import read_published
from orderlens.sources.tables import read_raw_tables
from tests.support import norm_rows


def test_refresh_publishes_every_report_whole_and_rerun_is_identical(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="orderlens-refresh-test-")
    first = norm_rows(refresh.nightly_report_refresh(read_raw_tables(spark, odd_dir), root).collect())
    second = norm_rows(refresh.nightly_report_refresh(read_raw_tables(spark, odd_dir), root).collect())
    assert first == second
    assert len(first) == 12
    for name, rows in first:
        stored = read_published(spark, root, name)
        want = getattr(jobs, name)(spark, odd_dir)
        assert stored.count() == rows
        assert stored.columns == want.columns
        assert norm_rows(stored.collect()) == norm_rows(want.collect()), name
    for check in ("check_required_values", "check_primary_keys", "orphan_references"):
        assert read_published(spark, f"{root}/checks", check) is not None


def test_stored_orders_and_lines_are_joined_without_a_shuffle(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="orderlens-refresh-test-")
    raw = read_raw_tables(spark, odd_dir)
    stored = {}
    for name, df in refresh._current_tables(raw).items():
        stored[name] = refresh._stored_table(spark, name, refresh._publish_current(df, root, name))
    sales = order_totals(Model(raw, current=stored).lines).join(stored["sales_orders_current"], "order_id")
    plan = sales._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
    want = order_totals(load_model(spark, odd_dir).lines).join(
        load_model(spark, odd_dir).raw_current_orders, "order_id")
    assert norm_rows(sales.collect()) == norm_rows(want.collect())


def test_run_sql_sees_raw_and_current_views(spark, odd_dir):
    model = load_model(spark, odd_dir)
    got = adhoc.run_sql(
        model,
        "SELECT (SELECT count(*) FROM order_lines) AS raw_rows, "
        "(SELECT count(*) FROM order_lines_dedupe) AS distinct_rows, "
        "(SELECT count(*) FROM sales_orders_current) AS orders",
    ).collect()[0]
    lines = spark.read.parquet(f"{odd_dir}/order_lines.parquet")
    orders = spark.read.parquet(f"{odd_dir}/sales_orders.parquet")
    assert got.raw_rows == lines.count()
    assert got.distinct_rows == lines.distinct().count()
    assert got.orders == orders.select("order_id").distinct().count()


def test_reports_share_stored_totals_instead_of_reading_lines_again(spark, odd_dir):
    model = load_model(spark, odd_dir)
    shared = refresh._with_totals(model, tempfile.mkdtemp(prefix="orderlens-refresh-test-"), 4)
    for build in (reports.sales_report, products.best_seller_per_category, products.category_totals,
                  products.category_quantity_share, customers.top_customers):
        found = build(shared)
        assert not [f for f in found.inputFiles() if "order_lines" in f], build.__name__
        assert norm_rows(found.collect()) == norm_rows(build(model).collect()), build.__name__
    for build in (customers.churn_report, logistics.current_customer_count):
        found = build(shared)
        assert not [f for f in found.inputFiles() if "sales_orders" in f], build.__name__
        assert norm_rows(found.collect()) == norm_rows(build(model).collect()), build.__name__
