"""Writing tables: whole-table replacement that readers never see half-written, and
appends that are refused when they would break a key.

A published table lives in a folder of versions, ``<root>/<name>/v-<time>-<id>/``. A version
becomes visible only once Spark's job commit has written its ``_SUCCESS`` marker, and readers
always pick the newest complete version, so a failed or running write never shows. Old
versions are left in place for the operator's retention policy to remove.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.model import latest_per_key
from orderlens.operators.quality import duplicate_keys


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _new_version(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish_table(df: DataFrame, root: str, name: str, partitions: int | None = None) -> str:
    """Write ``df`` as a new complete version of table ``name`` under ``root``; return its path."""
    path = _new_version(root, name)
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("errorifexists").parquet(path)
    return path


def publish_bucketed(df: DataFrame, root: str, name: str, key: str) -> str:
    """Publish like ``publish_table``, with the rows dealt into one file per shuffle partition by ``key``.

    The catalogue knows the version as ``bucketed_name(path)``. Read by that name, it is joined and
    grouped by ``key`` without a shuffle. Dropping the name leaves the files in place.
    """
    path = _new_version(root, name)
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").mode("errorifexists").bucketBy(buckets, key).option(
        "path", path).saveAsTable(bucketed_name(path))
    return path


def bucketed_name(path: str) -> str:
    """The catalogue's name of a version written by ``publish_bucketed``."""
    return "orderlens_" + "_".join(path.split("/")[-2:]).replace("-", "_")


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest complete version of ``name``, or None when there is none."""
    fs, folder = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(folder):
        return None
    versions = sorted(
        (s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()), reverse=True
    )
    for v in versions:
        if v.startswith("v-"):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                f"{root.rstrip('/')}/{name}/{v}/_SUCCESS"
            )
            if fs.exists(marker):
                return f"{root.rstrip('/')}/{name}/{v}"
    return None


def read_published(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame | None:
    """The newest complete version of ``name`` (None when never published)."""
    path = latest_version(spark, root, name)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def upsert_versions(
    batch: DataFrame, root: str, name: str, keys: list[str], version: str,
) -> DataFrame:
    """Merge rows into the published table ``name``, which keeps each key's latest ``version``.

    Applying the same rows again, or in other batches, gives the same table. A run that stops
    midway leaves the previous version of the table in place.
    """
    stored = read_published(batch.sparkSession, root, name, batch.schema)
    rows = batch if stored is None else stored.unionByName(batch)
    return batch.sparkSession.read.schema(batch.schema).parquet(
        publish_table(latest_per_key(rows, keys, version), root, name))


class KeyCheckFailed(Exception):
    """An append was refused because keys would repeat; ``report`` lists the repeats."""

    def __init__(self, report: DataFrame, repeated: int):
        super().__init__(f"{repeated} key values would repeat; nothing was appended")
        self.report = report
        self.repeated = repeated


def append_rows(
    df: DataFrame, path: str, keys: list[str] | None = None, table_name: str = "table",
) -> DataFrame:
    """Append ``df`` to the Parquet table at ``path``.

    With ``keys``, the new rows together with the rows already stored must hold each key
    value once (no null part); otherwise nothing is written and ``KeyCheckFailed`` carries
    the repeated keys. Returns the key report (empty when the append went through).
    """
    spark = df.sparkSession
    if keys:
        fs, p = _fs(spark, path)
        combined = df.select(*keys)
        if fs.exists(p):
            combined = combined.unionByName(spark.read.parquet(path).select(*keys))
        report = duplicate_keys(combined, table_name, [F.col(k) for k in keys]).cache()
        repeated = report.count()
        if repeated:
            raise KeyCheckFailed(report, repeated)
    else:
        report = df.sparkSession.createDataFrame([], "table_name string, key_text string, rows bigint")
    df.write.mode("append").parquet(path)
    return report


def append_new_keys(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows of ``df``, one per key, whose key the Parquet table at ``path`` lacks."""
    fs, p = _fs(df.sparkSession, path)
    if fs.exists(p):
        stored = df.sparkSession.read.schema(df.schema).parquet(path).select(*keys)
        df = df.join(stored, keys, "left_anti")
    df.write.mode("append").parquet(path)
