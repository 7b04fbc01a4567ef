"""Validation and profiling reports over the raw tables, and the current-model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.model import current_customers, current_orders, distinct_lines
from orderlens.operators.profiling import column_profile, table_shape, union_all
from orderlens.operators.quality import (
    count_nulls, count_over_length, duplicate_keys, orphan_counts,
)
from orderlens.sources.tables import (
    MODEL_TABLES, PRIMARY_KEYS, REQUIRED_COLUMNS, SCHEMAS, TEXT_LIMITS, RawTables,
)


def check_required_values(raw: RawTables) -> DataFrame:
    """Null counts of every declared NOT NULL column, every row counted."""
    return union_all(
        [count_nulls(raw.table(t), t, cols) for t, cols in REQUIRED_COLUMNS.items()]
    )


def check_text_lengths(raw: RawTables) -> DataFrame:
    """Values longer than their declared limit (characters, trailing blanks ignored)."""
    return union_all(
        [count_over_length(raw.table(t), t, limits) for t, limits in TEXT_LIMITS.items()]
    )


def check_primary_keys(raw: RawTables) -> DataFrame:
    """Repeated key values and null-key rows per table; customer ids ignore trailing blanks."""
    parts = []
    for t, keys in PRIMARY_KEYS.items():
        cols = [F.rtrim(F.col(k)) if t == "customer_accounts" else F.col(k) for k in keys]
        parts.append(duplicate_keys(raw.table(t), t, cols))
    return union_all(parts)


def orphan_references(raw: RawTables) -> DataFrame:
    """Per relation: child rows whose reference finds no parent row, and null references."""
    r = raw
    return union_all([
        orphan_counts(r.order_lines, F.col("order_id"), r.sales_orders, F.col("order_id"),
                      "line_order"),
        orphan_counts(r.order_lines, F.col("product_id"), r.product_catalog,
                      F.col("product_id"), "line_product"),
        orphan_counts(r.sales_orders, F.rtrim("customer_id"), r.customer_accounts,
                      F.col("customer_id"), "order_customer"),
        orphan_counts(r.sales_orders, F.col("employee_id"), r.staff_members,
                      F.col("employee_id"), "order_employee"),
        orphan_counts(r.sales_orders, F.col("ship_via"), r.freight_carriers,
                      F.col("shipper_id"), "order_carrier"),
        orphan_counts(r.product_catalog, F.col("supplier_id"), r.product_suppliers,
                      F.col("supplier_id"), "product_supplier"),
        orphan_counts(r.product_catalog, F.col("category_id"), r.product_categories,
                      F.col("category_id"), "product_category"),
    ])


PROFILED_TABLES = (*MODEL_TABLES, "dump_lines")


def column_profiles(raw: RawTables) -> DataFrame:
    """Name, position, type and non-null count of every column of the nine tables."""
    return union_all([column_profile(raw.table(t), t) for t in PROFILED_TABLES])


def table_shapes(raw: RawTables) -> DataFrame:
    """Row and column counts of the nine tables."""
    return union_all([table_shape(raw.table(t), t) for t in PROFILED_TABLES])


def sales_orders_current(raw: RawTables) -> DataFrame:
    """One row per order: its latest-loaded version, columns unchanged."""
    return current_orders(raw.sales_orders).select(*SCHEMAS["sales_orders"].fieldNames())


def customer_accounts_current(raw: RawTables) -> DataFrame:
    """One row per customer: its latest account version, columns unchanged."""
    return current_customers(raw.customer_accounts).select(
        *SCHEMAS["customer_accounts"].fieldNames()
    )


def order_lines_dedupe(raw: RawTables) -> DataFrame:
    """Order lines with replayed rows dropped; distinct rows all stay."""
    return distinct_lines(raw.order_lines)
