"""Read the result of a query run in an external relational database as a distributed table.

The query runs in the database through Spark's JDBC source. Given a numeric or date
``partition_column`` of the query's result, the read is split into ``num_partitions``
ranges of that column, each fetched by its own task over its own connection, so a large
result arrives in parallel instead of through one connection and one task. Without one, the
result is read by a single task, which only suits small results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(
    url: str,
    query: str,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    properties: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``spark.read.format("jdbc")`` that run ``query`` in the database.

    A partitioned read wraps the query as a derived table, because Spark adds its range
    predicates to ``dbtable`` and does not allow them with the ``query`` option. Bounds only
    decide how the ranges are cut; rows outside them still land in the first or last range.
    """
    opts = {"url": url, "fetchsize": str(fetch_size), **(properties or {})}
    body = query.strip().rstrip(";")
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        opts.update({
            "dbtable": f"({body}) orderlens_q",
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions),
        })
    else:
        opts["query"] = body
    return opts


def column_bounds(
    spark: SparkSession, url: str, query: str, column: str,
    properties: dict[str, str] | None = None,
):
    """Smallest and largest ``column`` of the query's result, computed in the database."""
    body = query.strip().rstrip(";")
    bounds_query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM ({body}) orderlens_b"
    row = (
        spark.read.format("jdbc")
        .options(**jdbc_options(url, bounds_query, properties=properties))
        .load()
        .first()
    )
    return row[0], row[1]


def read_database_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    lower_bound=None,
    upper_bound=None,
    fetch_size: int = 10_000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The result of ``query`` in the database at ``url`` as a DataFrame.

    With ``partition_column`` and ``num_partitions`` and no bounds given, the bounds are
    first asked of the database (one small aggregate query).
    """
    if partition_column and num_partitions and (lower_bound is None or upper_bound is None):
        lo, hi = column_bounds(spark, url, query, partition_column, properties)
        lower_bound = lo if lower_bound is None else lower_bound
        upper_bound = hi if upper_bound is None else upper_bound
        if lower_bound is None:
            partition_column = None
    opts = jdbc_options(
        url, query, partition_column, lower_bound, upper_bound, num_partitions, fetch_size,
        properties,
    )
    return spark.read.format("jdbc").options(**opts).load()
