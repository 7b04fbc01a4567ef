"""Dump-text loads: typed order details, customers and shippers, and the rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.dump import (
    load_dump_table, rejected_inserts, restore_tables, stored_inserts,
)

DUMP_KEYS = {
    "order_details": ["order_id", "product_id"], "customers": ["customer_id"],
    "shippers": ["shipper_id"], "shippers_tmp": ["shipper_id"],
}


def dump_order_details(dump_lines: DataFrame, out_root: str) -> DataFrame:
    """Typed order-detail rows of the lines that load; repeated (order, product) pairs stay."""
    return load_dump_table(dump_lines, "order_details", out_root, ["order_id", "product_id"])["rows"]


def dump_customers(dump_lines: DataFrame, out_root: str) -> DataFrame:
    """Typed customer rows of the lines that load (ids without trailing blanks)."""
    return load_dump_table(dump_lines, "customers", out_root, ["customer_id"])["rows"]


def dump_shippers(dump_lines: DataFrame, out_root: str) -> DataFrame:
    """Typed shipper rows of both shipper tables, told apart by ``table_name``."""
    tables = ("shippers", "shippers_tmp")
    parsed = stored_inserts(dump_lines, out_root, *tables)
    first, second = (
        load_dump_table(dump_lines, t, out_root, ["shipper_id"], parsed)["rows"].select(
            "line_id", F.lit(t).alias("table_name"), "shipper_id", "company_name", "phone")
        for t in tables
    )
    return first.unionByName(second)


def dump_rejects(dump_lines: DataFrame) -> DataFrame:
    """Every insert line of the four dumped tables that does not load, with its reason."""
    return rejected_inserts(dump_lines)


def dump_restore(dump_lines: DataFrame, out_root: str) -> DataFrame:
    """Restore all dumped tables under ``out_root``; what became of each file's insert lines.

    One row per file and table. The counts are those of a restore into empty tables, so restoring
    the same dumps again gives the same rows, although it then stores nothing new.
    """
    outcome = restore_tables(dump_lines, out_root, DUMP_KEYS)
    return outcome.groupBy("file_name", "table_name").agg(
        F.count(F.lit(1)).alias("insert_lines"),
        F.count_if(F.col("reason").isNull()).alias("loaded_rows"),
        F.count_if(F.col("reason") != "repeated_key").alias("rejected_rows"),
        F.count_if(F.col("reason") == "repeated_key").alias("repeated_keys"),
    )
