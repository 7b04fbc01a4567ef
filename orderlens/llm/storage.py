"""Cutting a plan's lineage at a table in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.session import new_work_dir


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps read the files instead of repeating the work, also after executors are lost.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
