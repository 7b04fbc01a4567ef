"""Declared schemas of the raw order tables and typed readers for them.

Each table is read from ``<base_dir>/<name>.parquet`` and given its declared schema: the
columns in declared order with declared types. Reading goes through the Parquet source, so
Catalyst prunes columns and pushes filters into the scan for every downstream query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LONG, _INT, _STR = T.LongType(), T.IntegerType(), T.StringType()
_DATE, _TS, _BIN = T.DateType(), T.TimestampType(), T.BinaryType()
MONEY = T.DecimalType(12, 2)
FRACTION = T.DecimalType(3, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "order_lines": _schema(
        ("order_id", _LONG), ("product_id", _LONG), ("unit_price", MONEY),
        ("quantity", _INT), ("discount", FRACTION), ("loaded_at", _TS),
    ),
    "sales_orders": _schema(
        ("order_id", _LONG), ("customer_id", _STR), ("employee_id", _LONG),
        ("order_date", _DATE), ("required_date", _DATE), ("shipped_date", _DATE),
        ("ship_via", _LONG), ("freight", MONEY), ("ship_name", _STR), ("ship_address", _STR),
        ("ship_city", _STR), ("ship_region", _STR), ("ship_postal_code", _STR),
        ("ship_country", _STR), ("loaded_at", _TS),
    ),
    "customer_accounts": _schema(
        ("customer_id", _STR), ("company_name", _STR), ("contact_name", _STR),
        ("contact_title", _STR), ("address", _STR), ("city", _STR), ("region", _STR),
        ("postal_code", _STR), ("country", _STR), ("phone", _STR), ("fax", _STR),
        ("updated_at", _TS),
    ),
    "product_catalog": _schema(
        ("product_id", _LONG), ("product_name", _STR), ("supplier_id", _LONG),
        ("category_id", _LONG), ("quantity_per_unit", _STR), ("unit_price", MONEY),
        ("units_in_stock", _INT), ("units_on_order", _INT), ("reorder_level", _INT),
        ("discontinued", _INT),
    ),
    "product_suppliers": _schema(
        ("supplier_id", _LONG), ("company_name", _STR), ("contact_name", _STR),
        ("contact_title", _STR), ("address", _STR), ("city", _STR), ("region", _STR),
        ("postal_code", _STR), ("country", _STR), ("phone", _STR), ("fax", _STR),
        ("home_page", _STR),
    ),
    "product_categories": _schema(
        ("category_id", _LONG), ("category_name", _STR), ("description", _STR),
        ("picture", _BIN),
    ),
    "staff_members": _schema(
        ("employee_id", _LONG), ("last_name", _STR), ("first_name", _STR), ("title", _STR),
        ("title_of_courtesy", _STR), ("birth_date", _DATE), ("hire_date", _DATE),
        ("address", _STR), ("city", _STR), ("region", _STR), ("postal_code", _STR),
        ("country", _STR), ("home_phone", _STR), ("extension", _STR), ("photo", _BIN),
        ("notes", _STR), ("reports_to", _LONG), ("photo_path", _STR),
    ),
    "freight_carriers": _schema(
        ("shipper_id", _LONG), ("company_name", _STR), ("phone", _STR),
    ),
    "dump_lines": _schema(
        ("line_id", _LONG), ("file_name", _STR), ("line_no", _INT), ("line", _STR),
    ),
    "web_orders": _schema(
        ("web_order_id", _LONG), ("customer_id", _STR), ("order_date", _DATE), ("items", _INT),
        ("amount", MONEY),
    ),
}

# Declared NOT NULL columns of the order model, per table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_lines": ("order_id", "product_id", "unit_price", "quantity", "discount"),
    "sales_orders": ("order_id",),
    "customer_accounts": ("customer_id", "company_name"),
    "product_catalog": ("product_id", "product_name", "discontinued"),
    "product_categories": ("category_id", "category_name"),
    "staff_members": ("employee_id", "last_name", "first_name"),
    "product_suppliers": ("supplier_id", "company_name"),
    "freight_carriers": ("shipper_id", "company_name"),
}

# Declared varchar(n) limits, per table and column.
TEXT_LIMITS: dict[str, tuple[tuple[str, int], ...]] = {
    "customer_accounts": (
        ("company_name", 40), ("contact_name", 30), ("contact_title", 30), ("address", 60),
        ("city", 15), ("region", 15), ("postal_code", 10), ("country", 15), ("phone", 24),
        ("fax", 24),
    ),
    "sales_orders": (
        ("ship_name", 40), ("ship_address", 60), ("ship_city", 15), ("ship_region", 15),
        ("ship_postal_code", 10), ("ship_country", 15),
    ),
    "product_catalog": (("product_name", 40), ("quantity_per_unit", 20)),
}

# Primary keys, per table.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "order_lines": ("order_id", "product_id"),
    "sales_orders": ("order_id",),
    "customer_accounts": ("customer_id",),
    "product_catalog": ("product_id",),
    "product_categories": ("category_id",),
    "staff_members": ("employee_id",),
    "product_suppliers": ("supplier_id",),
    "freight_carriers": ("shipper_id",),
}

MODEL_TABLES = (
    "order_lines", "sales_orders", "customer_accounts", "product_catalog",
    "product_suppliers", "product_categories", "staff_members", "freight_carriers",
)


def typed_table(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give ``df`` the declared schema: declared column order and types, missing columns null."""
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty table with the declared schema of ``name``."""
    return spark.createDataFrame([], SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no schema inference from the files)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class RawTables:
    """The raw order tables exactly as delivered (repeats, versions and blanks included).

    Tables are read lazily, on first use, so a job only touches the files it needs. Build
    from a folder with ``RawTables.from_folder`` or from ready frames with ``from_frames``.
    """

    def __init__(self, loader):
        self._loader = loader
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, base_dir: str) -> "RawTables":
        return cls(lambda name: read_table(spark, base_dir, name))

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "RawTables":
        """Wrap given frames; missing tables are empty, every frame gets its declared schema."""
        spark = next(iter(frames.values())).sparkSession

        def load(name: str) -> DataFrame:
            if name in frames:
                return typed_table(frames[name], SCHEMAS[name])
            return empty_table(spark, name)

        return cls(load)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in MODEL_TABLES}

    order_lines = property(lambda self: self.table("order_lines"))
    sales_orders = property(lambda self: self.table("sales_orders"))
    customer_accounts = property(lambda self: self.table("customer_accounts"))
    product_catalog = property(lambda self: self.table("product_catalog"))
    product_suppliers = property(lambda self: self.table("product_suppliers"))
    product_categories = property(lambda self: self.table("product_categories"))
    staff_members = property(lambda self: self.table("staff_members"))
    freight_carriers = property(lambda self: self.table("freight_carriers"))
    dump_lines = property(lambda self: self.table("dump_lines"))
    web_orders = property(lambda self: self.table("web_orders"))


def read_raw_tables(spark: SparkSession, base_dir: str) -> RawTables:
    """The raw tables under ``base_dir``; each is read on first use."""
    return RawTables.from_folder(spark, base_dir)
