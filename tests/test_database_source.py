"""Options of the database reader: plain and range-partitioned reads."""

import pytest

from orderlens.sources.database import jdbc_options


def test_plain_read_passes_the_query():
    opts = jdbc_options("jdbc:postgresql://db/shop", "SELECT * FROM orders;", fetch_size=500)
    assert opts["query"] == "SELECT * FROM orders"
    assert opts["fetchsize"] == "500"
    assert "dbtable" not in opts and "partitionColumn" not in opts


def test_partitioned_read_wraps_the_query_and_sets_ranges():
    opts = jdbc_options(
        "jdbc:postgresql://db/shop", "SELECT order_id, freight FROM orders",
        partition_column="order_id", lower_bound=1, upper_bound=1000, num_partitions=16,
        properties={"user": "reader"},
    )
    assert opts["dbtable"] == "(SELECT order_id, freight FROM orders) orderlens_q"
    assert "query" not in opts
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == (
        "order_id", "1", "1000", "16"
    )
    assert opts["user"] == "reader"


def test_partitioned_read_needs_bounds():
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", "SELECT 1", partition_column="id", num_partitions=4)
