"""Streaming ingest, upsert and running reports over arriving order files.

Progress and results live under one folder (``StreamPaths``) on shared storage:

* ``<root>/_progress/<stream>`` -- the checkpoint of each streaming query: offsets of the
  files already taken, commit log and state store. A restart with the same folder resumes
  exactly after the last committed micro-batch.
* ``<root>/<output>`` -- what the stream stores: an exactly-once Parquet table (file sink)
  or per-batch partial results.

Nothing here waits on a watermark: a line counts however late it or its order arrives, so the
rows already seen stay in the state store for the life of the stream. That store is RocksDB,
which keeps the state on executor disk instead of on the JVM heap.

Per-batch partial results are written to ``.../batch_id=<n>`` with overwrite, so a batch
that is run again after a failure (foreachBatch is at-least-once) replaces its own earlier
output instead of adding to it; readers then merge the partials.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.measures import (
    clean_customer_id, discount_amount, gross_amount, net_amount,
)
from orderlens.operators.absence import long_absences
from orderlens.operators.model import current_orders, latest_per_key
from orderlens.session import RECOMMENDED_CONF
from orderlens.sources.sinks import publish_table, read_published
from orderlens.sources.tables import SCHEMAS

CATCH_UP = {"availableNow": True}

_KPI_PARTIAL_SCHEMA = T.StructType([
    T.StructField("line_rows", T.LongType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("total_gross", T.DecimalType(38, 2)),
    T.StructField("total_net", T.DecimalType(38, 4)),
    T.StructField("total_discount", T.DecimalType(38, 4)),
    T.StructField("source", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

_ORDER_TOTAL_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_rows", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("net", T.DecimalType(38, 4)),
    T.StructField("batch_id", T.LongType()),
])

_ORDER_DATE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

_CUSTOMER_PARTIAL_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("last_order_date", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

_ALERT_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("last_order_date", T.DateType()),
    T.StructField("alert_date", T.DateType()),
    T.StructField("returned_on", T.DateType()),
    T.StructField("withdrawn", T.BooleanType()),
    T.StructField("batch_id", T.LongType()),
])


@dataclass(frozen=True)
class StreamPaths:
    """Where one set of streams keeps its progress and its results."""

    root: str

    def output(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def progress(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_progress/{name}"


def _path_status(spark: SparkSession, path: str) -> str:
    """'dir', 'file' or 'missing' for ``path`` on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return "missing"
    return "dir" if fs.getFileStatus(p).isDirectory() else "file"


def read_stream(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files of table ``name`` from ``source_dir`` with its declared schema.

    ``<source_dir>/<name>.parquet`` is either a landing folder that new files arrive in, or a
    single file (a table delivered whole), which is streamed as one batch. Files are taken in
    arrival (modification-time) order, ``files_per_batch`` at a time when given.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if _path_status(spark, path) == "file":
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
    return reader.parquet(path)


def _start(writer, paths: StreamPaths, name: str, trigger: dict | None) -> StreamingQuery:
    # State may outgrow the heap, also in a session that was set up elsewhere.
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql.streaming.stateStore."):
            SparkSession.active().conf.set(key, value)
    return (
        writer.option("checkpointLocation", paths.progress(name))
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


def _write_partial(df: DataFrame, folder: str, batch_id: int) -> None:
    """Store one batch's partial result; a re-run of the batch replaces it."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def _read_partials(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    if _path_status(spark, folder) != "dir":
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


# ------------------------------------------------------------------ order-line ingest


def ingest_order_lines(
    lines: DataFrame, paths: StreamPaths, trigger: dict | None = None,
) -> StreamingQuery:
    """Append each distinct order-line row once to the stored table ``order_lines``.

    The state store remembers every row already stored, so a replay arriving in any later
    batch is dropped; the file sink commits each batch's files exactly once through its
    metadata log, so a restart neither loses nor repeats rows.
    """
    writer = lines.dropDuplicates().writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", paths.output("order_lines"))
    return _start(writer, paths, "order_lines_ingest", trigger)


def read_ingested_lines(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The stored lines table (only committed batches are visible)."""
    if _path_status(spark, paths.output("order_lines")) != "dir":
        return spark.createDataFrame([], SCHEMAS["order_lines"])
    return spark.read.schema(SCHEMAS["order_lines"]).parquet(paths.output("order_lines"))


# ------------------------------------------------------------------ order upsert

_VERSION_SCHEMA = T.StructType([*SCHEMAS["sales_orders"], T.StructField("batch_id", T.LongType())])


def upsert_sales_orders(
    orders: DataFrame, paths: StreamPaths, trigger: dict | None = None,
) -> StreamingQuery:
    """Store the newest version of each order that a batch brings, under the batch's id.

    A batch costs as much as its own rows, however large the table has become.
    ``read_current_orders`` merges the stored versions to the greatest ``loaded_at`` per order,
    so an older version that arrives late never wins, and ``compact_current_orders`` keeps the
    number of batches to merge small.
    """
    folder = paths.output("order_versions")

    def add_versions(batch: DataFrame, batch_id: int) -> None:
        _write_partial(current_orders(batch), folder, batch_id)

    return _start(orders.writeStream.foreachBatch(add_versions), paths, "sales_orders_upsert", trigger)


def _merged_batches(
    spark: SparkSession, paths: StreamPaths, folder: str, table: str, schema: T.StructType,
    before: int | None = None,
) -> DataFrame:
    """The last compacted ``table`` with the batches stored in ``folder`` since.

    ``before`` leaves out that batch and later ones.
    """
    later = _read_partials(spark, paths.output(folder), schema)
    if before is not None:
        later = later.filter(F.col("batch_id") < before)
    compacted = read_published(spark, paths.root, table, schema)
    if compacted is None:
        return later
    # The newest batch in the table may be older than the newest one merged; merging a batch
    # again changes nothing.
    newest = compacted.agg(F.max("batch_id")).first()[0]
    if newest is not None:
        later = later.filter(F.col("batch_id") > newest)
    return compacted.unionByName(later)


def _merged_versions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The newest version of each order over every stored batch."""
    return current_orders(_merged_batches(
        spark, paths, "order_versions", "sales_orders_current", _VERSION_SCHEMA))


def compact_current_orders(spark: SparkSession, paths: StreamPaths) -> None:
    """Publish the merged orders as a new version of the table ``sales_orders_current``."""
    publish_table(_merged_versions(spark, paths), paths.root, "sales_orders_current")


def read_current_orders(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row per order after the last committed batch: its newest version."""
    return _merged_versions(spark, paths).select(*SCHEMAS["sales_orders"].fieldNames())


# ------------------------------------------------------------------ running KPI totals


def _line_measures(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("line_rows"),
        F.lit(None).cast("long").alias("order_count"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum(gross_amount()).cast("decimal(38,2)").alias("total_gross"),
        F.sum(net_amount()).cast("decimal(38,4)").alias("total_net"),
        F.sum(discount_amount()).cast("decimal(38,4)").alias("total_discount"),
    )


def kpi_totals_stream(
    lines: DataFrame, paths: StreamPaths, trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start the two streams behind the running company totals.

    One stream keeps the distinct line rows seen so far and adds each batch's new rows to
    the line, quantity and amount totals; the other keeps the distinct order ids and adds
    each batch's new ids to the order count. Both store one partial row per batch.
    """
    folder = paths.output("kpi_partials")

    def add_rows(batch: DataFrame, batch_id: int) -> None:
        _write_partial(_line_measures(batch), f"{folder}/source=rows", batch_id)

    def add_orders(batch: DataFrame, batch_id: int) -> None:
        partial = batch.agg(
            F.lit(None).cast("long").alias("line_rows"),
            F.count("order_id").cast("long").alias("order_count"),
        )
        _write_partial(partial, f"{folder}/source=orders", batch_id)

    rows = lines.dropDuplicates().writeStream.foreachBatch(add_rows)
    orders = lines.select("order_id").dropDuplicates().writeStream.foreachBatch(add_orders)
    return [
        _start(rows, paths, "kpi_rows", trigger),
        _start(orders, paths, "kpi_orders", trigger),
    ]


def _sum_kpis(partials: DataFrame) -> DataFrame:
    return partials.agg(
        F.coalesce(F.sum("line_rows"), F.lit(0)).cast("long").alias("line_rows"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("long").alias("order_count"),
        F.sum("total_quantity").cast("long").alias("total_quantity"),
        F.sum("total_gross").cast("decimal(38,2)").alias("total_gross"),
        F.sum("total_net").cast("decimal(38,4)").alias("total_net"),
        F.sum("total_discount").cast("decimal(38,4)").alias("total_discount"),
    )


def read_kpi_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The running totals after the last committed batch: one row."""
    return _sum_kpis(_read_partials(spark, paths.output("kpi_partials"), _KPI_PARTIAL_SCHEMA))


def read_kpi_totals_by_batch(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The totals as they stood after each batch (one row per batch id)."""
    partials = _read_partials(spark, paths.output("kpi_partials"), _KPI_PARTIAL_SCHEMA)
    per_batch = partials.groupBy("batch_id").agg(
        *[F.sum(c).alias(c) for c in _KPI_PARTIAL_SCHEMA.fieldNames()[:6]]
    )
    # One row per micro-batch: the running sum is over a handful of rows.
    upto = per_batch.withColumn("_all", F.lit(1))
    w = Window.partitionBy("_all").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    out = upto.select(
        "batch_id", *[F.sum(c).over(w).alias(c) for c in _KPI_PARTIAL_SCHEMA.fieldNames()[:6]]
    )
    return out.select(
        "batch_id",
        F.coalesce("line_rows", F.lit(0)).cast("long").alias("line_rows"),
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        F.col("total_quantity").cast("long"),
        F.col("total_gross").cast("decimal(38,2)"),
        F.col("total_net").cast("decimal(38,4)"),
        F.col("total_discount").cast("decimal(38,4)"),
    )


# ------------------------------------------------------------------ daily net sales


def daily_net_sales_stream(
    lines: DataFrame, orders: DataFrame, paths: StreamPaths, trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start the two streams behind the daily totals.

    One stores, per batch, what its new distinct lines add to each order; the other stores the
    date of the newest version of each order in the batch. Neither waits for the other: the
    reader brings an order's lines and its date together, so lines may come before their order,
    and move to another day when a newer version of the order names one.
    """
    totals, dates = paths.output("order_totals"), paths.output("order_dates")

    def add_totals(batch: DataFrame, batch_id: int) -> None:
        _write_partial(batch.groupBy("order_id").agg(
            F.count(F.lit(1)).cast("long").alias("line_rows"),
            F.sum("quantity").cast("long").alias("quantity"),
            F.sum(net_amount()).cast("decimal(38,4)").alias("net"),
        ), totals, batch_id)

    def add_dates(batch: DataFrame, batch_id: int) -> None:
        _write_partial(current_orders(batch), dates, batch_id)

    versions = orders.select("order_id", "order_date", "loaded_at")
    return [
        _start(lines.dropDuplicates().writeStream.foreachBatch(add_totals), paths,
               "daily_lines", trigger),
        _start(versions.writeStream.foreachBatch(add_dates), paths, "daily_orders", trigger),
    ]


def _daily_sums(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.sum("line_rows").cast("long").alias("line_rows"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("net").cast("decimal(38,4)").alias("net"),
    )


def read_daily_net_sales(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Per-day totals over every committed batch, by the date in each order's newest version."""
    totals = _read_partials(spark, paths.output("order_totals"), _ORDER_TOTAL_SCHEMA)
    versions = _read_partials(spark, paths.output("order_dates"), _ORDER_DATE_SCHEMA)
    dated = current_orders(versions).filter(F.col("order_date").isNotNull())
    per_order = _daily_sums(totals, "order_id")
    return _daily_sums(per_order.join(dated.select("order_id", "order_date"), "order_id"), "order_date")


# ------------------------------------------------------------------ customer last order


def customer_last_order_stream(
    orders: DataFrame, paths: StreamPaths, trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start the two streams behind each customer's order count and latest order date.

    Versions of one order may differ in whether they carry a date, so the two figures are
    kept apart: one stream holds the (customer, order) pairs already counted in state and
    stores, per batch, how many new pairs each customer gained; the other stores each
    batch's latest order date per customer. Readers add the counts and take the latest
    date; both partials are keyed by batch id, so re-delivered batches replace themselves.
    """
    folder = paths.output("customer_partials")
    known = (
        orders.withColumn("customer_id", clean_customer_id("customer_id"))
        .filter(F.col("customer_id").isNotNull())
    )

    def add_orders(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("customer_id").agg(
            F.count("order_id").cast("long").alias("order_count"),
            F.lit(None).cast("date").alias("last_order_date"),
        )
        _write_partial(partial, f"{folder}/source=orders", batch_id)

    def add_dates(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("customer_id").agg(
            F.lit(None).cast("long").alias("order_count"),
            F.max("order_date").alias("last_order_date"),
        )
        _write_partial(partial, f"{folder}/source=dates", batch_id)

    pairs = known.select("customer_id", "order_id").dropDuplicates()
    dates = known.select("customer_id", "order_date")
    return [
        _start(pairs.writeStream.foreachBatch(add_orders), paths, "customer_orders", trigger),
        _start(dates.writeStream.foreachBatch(add_dates), paths, "customer_dates", trigger),
    ]


def read_customer_last_order(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Per customer: distinct orders and latest order date over every committed batch."""
    partials = _read_partials(
        spark, paths.output("customer_partials"), _CUSTOMER_PARTIAL_SCHEMA
    )
    return partials.groupBy("customer_id").agg(
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("long").alias("order_count"),
        F.max("last_order_date").alias("last_order_date"),
    )


# ------------------------------------------------------------------ churn alerts

_ALERT_KEY = ["customer_id", "last_order_date"]


def _alert_paths(paths: StreamPaths) -> StreamPaths:
    return StreamPaths(paths.output("churn_alerts"))


def _known_alerts(
    spark: SparkSession, paths: StreamPaths, before: int | None = None,
) -> DataFrame:
    """The newest word on every alert ever raised, withdrawn ones included."""
    changes = _merged_batches(spark, paths, "changes", "alerts", _ALERT_SCHEMA, before)
    return latest_per_key(changes, _ALERT_KEY, "batch_id")


def churn_alerts_stream(
    orders: DataFrame, paths: StreamPaths, trigger: dict | None = None, months: int = 6,
    compact_every: int = 50,
) -> StreamingQuery:
    """Raise an alert once a customer has gone ``months`` calendar months without an order.

    The clock is the latest order date of any customer, so an alert does not wait for the
    customer's own next order. Each batch stores its order versions and then only what they
    change: alerts raised, alerts whose customer has returned (or whose return moved), and
    alerts withdrawn because a late or restated order fills the gap. A batch that runs again
    compares with the alerts before it and so replaces its changes with the same ones.

    A batch reads the order dates stored so far. Every ``compact_every`` batches these and
    the alerts are published as one table each, so that few batches are left to merge.
    """
    store = _alert_paths(paths)

    def add_changes(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id and batch_id % compact_every == 0:
            compact_current_orders(spark, store)
            publish_table(_known_alerts(spark, store, batch_id), store.root, "alerts")
        _write_partial(current_orders(batch), store.output("order_versions"), batch_id)
        now = long_absences(_merged_versions(spark, store), months).alias("now")
        old = _known_alerts(spark, store, batch_id).filter(~F.col("withdrawn")).alias("old")
        gone = F.col("now.customer_id").isNull()
        changed = gone | F.col("old.customer_id").isNull() | ~F.col("now.returned_on").eqNullSafe(
            F.col("old.returned_on"))
        same_alert = [F.col(f"now.{c}") == F.col(f"old.{c}") for c in _ALERT_KEY]
        changes = now.join(old, same_alert, "full").filter(changed).select(
            *[F.coalesce(f"now.{c}", f"old.{c}").alias(c) for c in [*_ALERT_KEY, "alert_date"]],
            F.col("now.returned_on").alias("returned_on"), gone.alias("withdrawn"))
        _write_partial(changes, store.output("changes"), batch_id)

    needed = orders.select("order_id", "customer_id", "order_date", "loaded_at")
    return _start(needed.writeStream.foreachBatch(add_changes), paths, "churn_alerts", trigger)


def read_churn_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The alerts that stand after the last committed batch."""
    alerts = _known_alerts(spark, _alert_paths(paths)).filter(~F.col("withdrawn"))
    return alerts.select(*_ALERT_KEY, "alert_date", "returned_on")


def read_churn_alert_changes(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """What each batch changed: alerts raised, returns noted and alerts withdrawn."""
    return _read_partials(spark, _alert_paths(paths).output("changes"), _ALERT_SCHEMA)
