"""Web-archive records that say "not modified", resolved to the response they stand for.

A crawler that asks with a validator and gets status 304 archives a revisit record without a
body. ``resolve_revisits`` finds, for each such record, the latest earlier full response of the
same canonical URL, checks that the validators agree, and works out the headers that the page had
at the time of the revisit.

Records are sorted by URL and time over all tasks, so one URL's records may fill many tasks. Each
task finds the latest response among its own rows; what a task needs from the ones before it is a
single response, passed on through a table with one row per task.

Results, one row for every revisit record, repeated records included:

* ``resolved``: the response's validators match, or the revisit carries none.
* ``changed``: the latest earlier response has another entity tag or modification date.
* ``missing``: no earlier response; also when URL or time is null.

Records of the same URL and time are ordered with full responses first, then by record id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.expressions import bind
from orderlens.llm.storage import stored

# Header fields that a 304 response may carry to update the stored ones (RFC 9110, 15.4.5),
# and the modification date.
UPDATED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "vary",
                   "last-modified"]


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page.

    Drops scheme, user, leading "www.", default port, fragment and closing slash; puts the host
    in lower case and the query's parameters in order.
    """
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, pattern, 1)), r"^www\.|:(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(url, pattern, 2), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(url, pattern, 3), "&")), "&")
    return F.when(url.rlike(pattern), F.concat(
        host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    ).otherwise(F.trim(url))


def lower_names(headers: Column) -> Column:
    """A header map with lower-case names; of names that differ in case only, the last one."""
    return F.aggregate(
        F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
        F.create_map().cast("map<string,string>"),
        lambda found, entry: F.map_concat(
            F.map_filter(found, lambda name, _: name != F.lower(entry["key"])),
            F.create_map(F.lower(entry["key"]), entry["value"])))


def merged_headers(stored_headers: Column, update: Column) -> Column:
    """The stored headers with the permitted fields of ``update`` put in their place."""
    def merge(new: Column) -> Column:
        kept = F.map_filter(stored_headers, lambda name, _: ~F.map_contains_key(new, name))
        return F.map_concat(kept, new)

    return bind(F.map_filter(update, lambda name, _: name.isin(UPDATED_HEADERS)), merge)


def validators_agree(response: Column, revisit: Column) -> Column:
    """Entity tags decide where both records have one, else modification dates."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(F.get(F.map_values(F.map_filter(
            headers, lambda name, _: name == "etag")), F.lit(0)), r"^\s*W/", "")

    def date(headers: Column) -> Column:
        return F.get(F.map_values(F.map_filter(
            headers, lambda name, _: name == "last-modified")), F.lit(0))

    return F.coalesce(tag(response) == tag(revisit), date(response) == date(revisit), F.lit(True))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """(record_id, url_key, fetched_at, outcome, response_id, headers) of every revisit.

    ``records`` has record_id, url, fetched_at, status and headers (a map). Full responses have
    status 200, revisits 304; others are passed over. ``headers`` of a revisit that is not
    resolved are its own.
    """
    full = F.col("status") == 200
    rows = records.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "fetched_at",
        full.alias("full"), "headers")
    order = ["url_key", "fetched_at", F.desc("full"), "record_id"]
    ranged = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("headers", lower_names(F.col("headers")))
        .withColumn("task", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id()), "revisits")

    placed = F.col("url_key").isNotNull() & F.col("fetched_at").isNotNull()
    response = F.when(F.col("full") & placed, F.struct("record_id", "headers"))
    # The last URL of each task, and its latest response there, if any.
    ends = ranged.groupBy("task").agg(
        F.min_by("url_key", "place").alias("first_url"),
        F.max_by("url_key", "place").alias("last_url"),
        F.max(F.when(response.isNotNull(), F.struct("place", "url_key"))).alias("latest"))
    ends = ends.select(
        "task", "first_url",
        F.when(F.col("latest.url_key") == F.col("last_url"), F.col("latest")).alias("latest"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("latest", F.last("latest", ignorenulls=True).over(before)).where(
        F.col("latest.url_key") == F.col("first_url"))
    carried = carried.select("task", F.col("first_url").alias("carried_url"),
                             F.col("latest.place").alias("place"))
    carried = carried.join(ranged.select("place", response.alias("carried")), "place").drop("place")

    so_far = Window.partitionBy("task", "url_key").orderBy("place")
    found = ranged.withColumn("response", F.last(response, ignorenulls=True).over(so_far)).where(
        ~F.col("full")).join(carried, "task", "left")
    match = F.when(placed, F.coalesce(
        "response", F.when(F.col("carried_url") == F.col("url_key"), F.col("carried"))))
    found = found.withColumn("response", match)
    agree = validators_agree(F.col("response.headers"), F.col("headers"))
    outcome = F.when(F.col("response").isNull(), "missing").when(agree, "resolved").otherwise(
        "changed")
    return found.withColumn("outcome", outcome).select(
        "record_id", "url_key", "fetched_at", "outcome",
        F.when(F.col("outcome") == "resolved", F.col("response.record_id")).alias("response_id"),
        F.when(F.col("outcome") == "resolved",
               merged_headers(F.col("response.headers"), F.col("headers")))
        .otherwise(F.col("headers")).alias("headers"))
