"""Load single-row ``INSERT INTO <table> VALUES (...);`` lines of database dump text.

A dump is read as text (one row per line, e.g. ``spark.read.text`` or a table of lines) and
turned into typed tables with Spark expressions only: a regular expression picks the table
name and the value list, a quote-aware split cuts the list into positional fields, and each
field is decoded by its declared type. Every line is checked in a fixed order and the first
failure is recorded as its reason:

1. ``field_count`` -- not exactly as many fields as the table has columns;
2. ``null``        -- unquoted ``NULL`` in a required column;
3. ``cast``        -- a value that does not convert (a quoted or non-numeric number, an
   out-of-range integer, an unquoted text value);
4. ``length``      -- text longer than its declared limit (characters, trailing blanks ignored).

Text literals are single-quoted with doubled quotes inside; unquoted ``NULL`` is null while
``'NULL'`` is text; backslashes are literal. Lines of other kinds (comments, DDL, other tables)
are ignored. The work is a narrow map over the lines, so it scales with the dump size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-line form of a single-row insert: table name, then the value list. Texts may hold any sign,
# also those that other programs take for line ends.
INSERT_LINE = r"(?s)^INSERT INTO (\S+) VALUES \((.*)\);\z"
# One field with the comma before it; commas inside literals do not end it, and a literal
# that is never closed takes the rest of the line. Possessive
# repeats keep no way back, so literals of any length are read without deep recursion.
FIELD = r"(?s),((?:[^',]++|'(?:[^']++|'')*+'|'.*+)*+)"
QUOTED = r"^'(?:[^']++|'')*+'\z"
INTEGER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


@dataclass(frozen=True)
class Field:
    """One positional column: name, kind ('long', 'int', 'money', 'fraction', 'text')."""

    name: str
    kind: str
    required: bool = False
    max_length: int | None = None
    rtrim: bool = False


# Column lists of the dumped tables, in declared (positional) order.
ORDER_DETAILS = (
    Field("order_id", "long", True), Field("product_id", "long", True),
    Field("unit_price", "money", True), Field("quantity", "int", True),
    Field("discount", "fraction", True),
)
CUSTOMERS = (
    Field("customer_id", "text", True, None, rtrim=True),
    Field("company_name", "text", True, 40), Field("contact_name", "text", False, 30),
    Field("city", "text", False, 15), Field("country", "text", False, 15),
    Field("phone", "text", False, 24),
)
SHIPPERS = (
    Field("shipper_id", "long", True), Field("company_name", "text", True, 40),
    Field("phone", "text", False, 24),
)
DUMP_TABLES = {
    "order_details": ORDER_DETAILS,
    "customers": CUSTOMERS,
    "shippers": SHIPPERS,
    "shippers_tmp": SHIPPERS,
}
_TYPES = {"long": "bigint", "int": "int", "money": "decimal(12,2)",
          "fraction": "decimal(3,2)", "text": "string"}


def insert_lines(dump_lines: DataFrame, tables) -> DataFrame:
    """Insert lines of the given tables with their raw fields split and trimmed."""
    t = F.regexp_extract("line", INSERT_LINE, 1)
    body = F.regexp_extract("line", INSERT_LINE, 2)
    return (
        dump_lines.filter(F.col("line").rlike(INSERT_LINE))
        .withColumn("table_name", t)
        .filter(F.col("table_name").isin(*tables))
        .withColumn("_fields", F.transform(
            F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(FIELD), F.lit(1)), lambda x: F.trim(x)))
    )


def _unquote(raw: Column) -> Column:
    inner = F.substring(raw, F.lit(2), F.char_length(raw) - F.lit(2))
    return F.replace(inner, F.lit("''"), F.lit("'"))


def _decode(raw: Column, f: Field) -> tuple[Column, Column]:
    """(value, converts) for one raw field; ``converts`` is false when the cast fails."""
    is_null = raw == F.lit("NULL")
    if f.kind == "text":
        ok = raw.rlike(QUOTED)
        value = _unquote(raw)
        if f.rtrim:
            value = F.rtrim(value)
        return F.when(ok, value), is_null | ok
    if f.kind in ("long", "int"):
        value = F.when(raw.rlike(INTEGER), raw.try_cast(_TYPES[f.kind]))
    else:
        wide = F.when(raw.rlike(NUMBER), raw.try_cast("decimal(38,10)"))
        value = F.round(wide, 2).try_cast(_TYPES[f.kind])
    return value, is_null | value.isNotNull()


def _checked(fields) -> tuple[list[Column], Column]:
    """The typed columns of an insert line with these ``fields``, and the reason it fails."""
    arr = F.col("_fields")
    decoded, null_ok, cast_ok, length_ok = [], [], [], []
    for i, f in enumerate(fields):
        raw = F.get(arr, i)
        value, converts = _decode(raw, f)
        decoded.append(value.alias(f.name))
        if f.required:
            null_ok.append(raw != F.lit("NULL"))
        cast_ok.append(converts)
        if f.max_length is not None:
            length_ok.append(
                value.isNull() | (F.char_length(F.rtrim(value)) <= F.lit(f.max_length))
            )

    def all_of(conds):
        out = F.lit(True)
        for c in conds:
            out = out & F.coalesce(c, F.lit(False))
        return out

    reason = (
        F.when(F.size(arr) != F.lit(len(fields)), F.lit("field_count"))
        .when(~all_of(null_ok), F.lit("null"))
        .when(~all_of(cast_ok), F.lit("cast"))
        .when(~all_of(length_ok), F.lit("length"))
    )
    return decoded, reason


SOURCE = ("line_id", "file_name", "line_no", "line", "table_name")


def parse_inserts(dump_lines: DataFrame, *tables: str) -> DataFrame:
    """Every insert line of ``tables``: where it stands, ``reason``, and its values.

    The values are in a column named as the table, typed; those of other tables are null. ``reason``
    is null for a line that loads. The text is read and split once for all tables.
    """
    reason, values = F.lit(None).cast("string"), []
    for t in tables:
        decoded, why = _checked(DUMP_TABLES[t])
        own = F.col("table_name") == t
        reason = F.when(own, why).otherwise(reason)
        values.append(F.when(own, F.struct(*decoded)).alias(t))
    return insert_lines(dump_lines, tables).select(*SOURCE, reason.alias("reason"), *values)


def parsed_rows(parsed: DataFrame, table: str) -> DataFrame:
    """The lines of one table among parsed ones, with its typed columns."""
    return parsed.filter(F.col("table_name") == table).select(*SOURCE, f"{table}.*", "reason")


def stored_inserts(dump_lines: DataFrame, out_root: str, *tables: str) -> DataFrame:
    """``parse_inserts``, stored as a new version of ``<out_root>/parsed_lines``."""
    from orderlens.sources.sinks import publish_table

    parsed = parse_inserts(dump_lines, *tables)
    return dump_lines.sparkSession.read.schema(parsed.schema).parquet(
        publish_table(parsed, out_root.rstrip("/"), "parsed_lines"))


def load_inserts(dump_lines: DataFrame, table: str) -> DataFrame:
    """The lines of ``table`` that load, typed; ``line_id`` names the source line."""
    return parsed_rows(parse_inserts(dump_lines, table), table).filter(
        F.col("reason").isNull()).select("line_id", *[f.name for f in DUMP_TABLES[table]])


def rejected_inserts(dump_lines: DataFrame, tables=tuple(DUMP_TABLES)) -> DataFrame:
    """Every insert line of ``tables`` that does not load, with its first failing check.

    The text is read and split once; each line is checked by the rules of its own table.
    """
    return parse_inserts(dump_lines, *tables).filter(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "table_name", "reason", "line")


def load_dump_table(
    dump_lines: DataFrame, table: str, out_root: str, key: list[str] | None = None,
    parsed: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Load one dumped table into ``<out_root>/<table>``, quarantining failing lines.

    First the typed rows are staged in ``<table>_staged`` and rejected lines kept, with their
    reason, in ``<table>_rejects``, each as a new version. Then the staged rows are appended to
    the table, if each ``key`` (when given) occurs once in them and the stored rows together.
    Otherwise nothing is appended and ``repeated`` lists the keys at fault. ``rows`` are the
    staged rows, ``appended`` tells whether they went in. ``parsed`` may hold lines that
    ``stored_inserts`` has read already.
    """
    from orderlens.sources.sinks import KeyCheckFailed, append_rows, publish_table

    spark, root = dump_lines.sparkSession, out_root.rstrip("/")
    if parsed is None:
        parsed = stored_inserts(dump_lines, root, table)
    parsed = parsed_rows(parsed, table)
    typed = parsed.filter(F.col("reason").isNull()).select(
        "line_id", *[f.name for f in DUMP_TABLES[table]])
    failed = parsed.filter(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "table_name", "reason", "line")
    staged = publish_table(typed, root, f"{table}_staged")
    rejects = publish_table(failed, root, f"{table}_rejects")
    rows = spark.read.parquet(staged)
    try:
        repeated, appended = append_rows(rows, f"{root}/{table}", key, table), True
    except KeyCheckFailed as refused:
        repeated, appended = refused.report, False
    return {"rows": rows, "rejects": spark.read.parquet(rejects), "repeated": repeated,
            "appended": appended}


def restore_tables(dump_lines: DataFrame, out_root: str, keys: dict[str, list[str]]) -> DataFrame:
    """Append to each stored table of ``keys`` the dumped rows whose key it does not hold yet.

    Of the valid lines that share a key, the first by file name, line number and line id counts.
    Every other line is kept in ``<table>_quarantine`` with the check it failed, or with
    ``repeated_key``. Returns each insert line's file, table and ``reason`` (null: it counts).
    A restore that stopped midway can be run again.
    """
    from orderlens.sources.sinks import append_new_keys, publish_table

    spark, root = dump_lines.sparkSession, out_root.rstrip("/")
    every, outcomes = stored_inserts(dump_lines, root, *keys), []
    for table, key in keys.items():
        parsed = parsed_rows(every, table)
        # A minimum per key combines before the shuffle, so a key on very many lines is no burden.
        first = parsed.filter(F.col("reason").isNull()).groupBy(*key).agg(
            F.min(F.struct("file_name", "line_no", "line_id")).alias("at")
        ).select("at.line_id", F.lit(True).alias("is_first"))
        reason = F.when(F.col("reason").isNull() & F.col("is_first").isNull(), F.lit("repeated_key"))
        marked = parsed.join(first, "line_id", "left").withColumn(
            "reason", F.coalesce("reason", reason)).drop("is_first")
        marked = spark.read.schema(marked.schema).parquet(
            publish_table(marked, root, f"{table}_outcomes"))
        append_new_keys(
            marked.filter(F.col("reason").isNull()).select(*[f.name for f in DUMP_TABLES[table]]),
            f"{root}/{table}", key)
        publish_table(
            marked.filter(F.col("reason").isNotNull()).select(
                "line_id", "file_name", "line_no", "table_name", "reason", "line"),
            root, f"{table}_quarantine")
        outcomes.append(marked.select("file_name", "table_name", "reason"))
    return reduce(DataFrame.unionByName, outcomes)
