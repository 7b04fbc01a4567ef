"""The current order model built from raw, replayed and versioned loads.

Raw loads repeat rows and restate orders, so every analysis reads this model instead:

* ``lines``     -- distinct order-line rows (replayed loads collapse; a product repeated on an
  order in distinct rows stays).
* ``orders``    -- the latest-``loaded_at`` version of each order, with ``customer_id``
  stripped of its insignificant trailing blanks so that it joins to accounts.
* ``customers`` -- the latest-``updated_at`` version of each customer account.
* products, suppliers, categories, staff and carriers as delivered.

"Latest version per key" is a ``row_number`` window filtered to 1. Spark plans it as a
partial per-key top-1 before the shuffle (``WindowGroupLimit``), so only one row per key and
map task crosses the network, and Catalyst prunes every column the caller does not use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import clean_customer_id
from orderlens.sources.tables import RawTables, read_raw_tables


def latest_per_key(df: DataFrame, keys: list[str] | str, version_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``version_col``.

    Rows equal in key and version are exact copies, so which copy survives does not matter.
    Nulls in ``version_col`` sort last and only win when no version is known.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(version_col).desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_orders(sales_orders: DataFrame) -> DataFrame:
    """One row per order_id: its latest-loaded version, every column unchanged."""
    return latest_per_key(sales_orders, "order_id", "loaded_at")


def current_customers(customer_accounts: DataFrame) -> DataFrame:
    """One row per customer_id: its latest account version, every column unchanged."""
    return latest_per_key(customer_accounts, "customer_id", "updated_at")


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Drop replayed order-line rows: one row per distinct row over all columns.

    Nulls compare equal to nulls, as in ``SELECT DISTINCT``. Equal rows share their order_id, so
    the lines are dealt out by it once, and totals per order need no second shuffle.

    A task holds all its lines in memory to compare them. The number of partitions is therefore
    given in full: adaptive execution would merge them into about one for each core.
    """
    partitions = int(order_lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return order_lines.repartition(partitions, "order_id").dropDuplicates()


class Model:
    """Lazy current model over the raw tables; each attribute is a DataFrame."""

    def __init__(self, raw: RawTables, current: dict[str, DataFrame] | None = None):
        """``current`` may hold already-built current tables (``order_lines_dedupe``,
        ``sales_orders_current``, ``customer_accounts_current``), e.g. read back from
        storage, so the model reuses them instead of deduplicating the raw tables again, and
        totals that several reports need (``orders_per_customer``, ``lines_per_customer``,
        ``totals_per_product``, ``sales_per_day``)."""
        self.raw = raw
        self.current = dict(current or {})

    @cached_property
    def lines(self) -> DataFrame:
        if "order_lines_dedupe" in self.current:
            return self.current["order_lines_dedupe"]
        return distinct_lines(self.raw.order_lines)

    @cached_property
    def raw_current_orders(self) -> DataFrame:
        """The latest version of each order with every column as delivered."""
        if "sales_orders_current" in self.current:
            return self.current["sales_orders_current"]
        return current_orders(self.raw.sales_orders)

    @cached_property
    def orders(self) -> DataFrame:
        return self.raw_current_orders.withColumn("customer_id", clean_customer_id("customer_id"))

    @cached_property
    def customers(self) -> DataFrame:
        if "customer_accounts_current" in self.current:
            return self.current["customer_accounts_current"]
        return current_customers(self.raw.customer_accounts)

    @property
    def products(self) -> DataFrame:
        return self.raw.product_catalog

    @property
    def suppliers(self) -> DataFrame:
        return self.raw.product_suppliers

    @property
    def categories(self) -> DataFrame:
        return self.raw.product_categories

    @property
    def staff(self) -> DataFrame:
        return self.raw.staff_members

    @property
    def carriers(self) -> DataFrame:
        return self.raw.freight_carriers


def load_model(spark: SparkSession, base_dir: str) -> Model:
    """Read the raw tables under ``base_dir`` and wrap them in the lazy current model."""
    return Model(read_raw_tables(spark, base_dir))
