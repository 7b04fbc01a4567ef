"""Streams over files arriving one at a time, stopped and restarted part-way, checked
against brute-force answers computed in Python from the same rows, and against the batch
jobs on the odd tables."""

import calendar
import datetime as dt
import os
import tempfile
import time
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlens import streaming as S
from orderlens.plans import continuous, jobs
from tests.support import norm_rows

D = Decimal
TS = dt.datetime

LINE_TYPES = pa.schema([
    ("order_id", pa.int64()), ("product_id", pa.int64()), ("unit_price", pa.decimal128(12, 2)),
    ("quantity", pa.int32()), ("discount", pa.decimal128(3, 2)), ("loaded_at", pa.timestamp("us", tz="UTC")),
])
ORDER_COLS = [
    "order_id", "customer_id", "employee_id", "order_date", "required_date", "shipped_date",
    "ship_via", "freight", "ship_name", "ship_address", "ship_city", "ship_region",
    "ship_postal_code", "ship_country", "loaded_at",
]
ORDER_TYPES = pa.schema([
    ("order_id", pa.int64()), ("customer_id", pa.string()), ("employee_id", pa.int64()),
    ("order_date", pa.date32()), ("required_date", pa.date32()), ("shipped_date", pa.date32()),
    ("ship_via", pa.int64()), ("freight", pa.decimal128(12, 2)), ("ship_name", pa.string()),
    ("ship_address", pa.string()), ("ship_city", pa.string()), ("ship_region", pa.string()),
    ("ship_postal_code", pa.string()), ("ship_country", pa.string()),
    ("loaded_at", pa.timestamp("us", tz="UTC")),
])


def line(o, p, price, q, disc, day):
    return (o, p, D(price), q, None if disc is None else D(disc), TS(2024, 1, day, 8))


def order(o, cust, odate, day, freight="1.00"):
    return (o, cust, 1, odate, None, None, 1, D(freight), "n", "addr", "city", None, None,
            "DE", TS(2024, 1, day, 9))


# Made-up arrivals. Lines: replays inside one file and across files, a product repeated on
# an order in two distinct rows, a null discount, lines before their order, a line whose
# order never arrives. Orders: an older version arriving after a newer one, trailing blanks
# and a null customer id, an exact repeat in a later file, a newer version that names another
# day, versions without a date before and after a dated one.
LINE_FILES = [
    [line(1, 10, "5.00", 2, "0.10", 1), line(1, 10, "5.00", 2, "0.10", 1), line(2, 11, "3.50", 1, "0", 1)],
    [line(1, 10, "5.00", 2, "0.10", 1), line(1, 10, "5.00", 3, "0.10", 2), line(3, 12, "9.99", 4, None, 2)],
    [line(4, 13, "1.25", 8, "0.25", 3), line(5, 14, "2.00", 1, "0.05", 3), line(2, 11, "3.50", 1, "0", 1)],
    [line(99, 15, "7.00", 1, "0", 4), line(6, 16, "4.00", 2, "0.20", 4)],
]
ORDER_FILES = [
    [order(1, "ALFKI", dt.date(2024, 1, 1), 5, "9.00"), order(2, "BONAP  ", dt.date(2024, 1, 3), 1)],
    [order(1, "ALFKI", dt.date(2024, 1, 1), 2, "4.00"), order(3, None, dt.date(2024, 1, 3), 2)],
    [order(4, "ALFKI", None, 3), order(2, "BONAP  ", dt.date(2024, 1, 3), 1)],
    [order(4, "ALFKI", dt.date(2024, 2, 1), 4), order(5, "CACTU", dt.date(2024, 1, 3), 4),
     order(6, "BONAP", dt.date(2024, 1, 9), 4), order(3, None, dt.date(2024, 1, 8), 6),
     order(5, "CACTU", None, 7)],
]


def land(folder, name, rows, schema, columns, index):
    """Write one arriving file, with a modification time after the previous ones."""
    path = os.path.join(folder, f"{name}.parquet")
    os.makedirs(path, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(columns, r)) for r in rows], schema=schema)
    target = os.path.join(path, f"part-{index:04d}.parquet")
    pq.write_table(table, target)
    stamp = 1_700_000_000 + index * 10
    os.utime(target, (stamp, stamp))


def land_files(folder, upto, start=0):
    for i in range(start, upto):
        land(folder, "order_lines", LINE_FILES[i], LINE_TYPES, LINE_TYPES.names, i)
        land(folder, "sales_orders", ORDER_FILES[i], ORDER_TYPES, ORDER_COLS, i)


def all_lines():
    return [r for f in LINE_FILES for r in f]


def all_orders():
    return [r for f in ORDER_FILES for r in f]


def expected_lines():
    return sorted(set(all_lines()), key=str)


def expected_current_orders():
    best = {}
    for r in all_orders():
        if r[0] not in best or r[-1] > best[r[0]][-1]:
            best[r[0]] = r
    return list(best.values())


def expected_kpis():
    rows = set(all_lines())
    gross = sum(p * q for _, _, p, q, _, _ in rows)
    net = sum(p * q * (1 - d) for _, _, p, q, d, _ in rows if d is not None)
    disc = sum(p * q * d for _, _, p, q, d, _ in rows if d is not None)
    return [(len(rows), len({r[0] for r in rows}), sum(r[3] for r in rows), gross, net, disc)]


def expected_daily():
    dates = {r[0]: r[3] for r in expected_current_orders() if r[3] is not None}
    out = {}
    for o, _, p, q, d, _ in set(all_lines()):
        if o in dates:
            n, qty, net = out.get(dates[o], (0, 0, None))
            if d is not None:
                net = (net or D(0)) + p * q * (1 - d)
            out[dates[o]] = (n + 1, qty + q, net)
    return [(k, *v) for k, v in out.items()]


def expected_customers():
    orders, last = {}, {}
    for r in all_orders():
        if r[1] is None:
            continue
        c = r[1].rstrip(" ")
        orders.setdefault(c, set()).add(r[0])
        if r[3] is not None and (c not in last or r[3] > last[c]):
            last[c] = r[3]
    return [(c, len(ids), last.get(c)) for c, ids in orders.items()]


RUNS = {
    "ingest": (continuous.run_order_lines_ingest, expected_lines),
    "upsert": (continuous.run_sales_orders_upsert, expected_current_orders),
    "kpis": (continuous.run_kpi_totals, expected_kpis),
    "daily": (continuous.run_daily_net_sales, expected_daily),
    "customers": (continuous.run_customer_last_order, expected_customers),
}


@pytest.mark.parametrize("name", sorted(RUNS))
def test_stream_restarted_midway_matches_brute_force(spark, name):
    run, expected = RUNS[name]
    work = tempfile.mkdtemp(prefix="orderlens-stream-test-")
    source, root = os.path.join(work, "source"), os.path.join(work, "out")
    land_files(source, 2)
    run(spark, source, root, files_per_batch=1).count()
    # Stop after two files; the rest arrive while the stream is down, then it restarts.
    land_files(source, 4, start=2)
    time.sleep(0.1)
    got = run(spark, source, root, files_per_batch=1)
    assert norm_rows(got.collect()) == norm_rows(expected())
    # A further restart with nothing new changes nothing.
    again = run(spark, source, root, files_per_batch=1)
    assert norm_rows(again.collect()) == norm_rows(expected())


def test_upsert_keeps_declared_columns(spark):
    work = tempfile.mkdtemp(prefix="orderlens-stream-test-")
    land_files(os.path.join(work, "source"), 4)
    got = continuous.run_sales_orders_upsert(spark, os.path.join(work, "source"), os.path.join(work, "out"))
    assert got.columns == ORDER_COLS


@pytest.mark.parametrize(
    "stream_job,batch_job",
    [
        (jobs.order_lines_stream_ingest, jobs.order_lines_dedupe),
        (jobs.sales_orders_stream_upsert, jobs.sales_orders_current),
    ],
)
def test_stream_jobs_equal_batch_jobs_on_odd_tables(spark, odd_dir, stream_job, batch_job):
    got = stream_job(spark, odd_dir)
    want = batch_job(spark, odd_dir)
    assert got.columns == want.columns
    assert norm_rows(got.collect()) == norm_rows(want.collect())


def expected_absences(files, today_months=6):
    """Brute force, day by day, over made-up arrivals: {(customer, last date): (alert, return)}."""
    best = {}
    for r in (r for f in files for r in f):
        if r[0] not in best or r[-1] > best[r[0]][-1]:
            best[r[0]] = r
    latest = max(r[3] for r in best.values() if r[3])
    days = {}
    for r in best.values():
        if r[1] is not None and r[3] is not None:
            days.setdefault(r[1].rstrip(" "), set()).add(r[3])

    def months_before(day):
        month = day.year * 12 + day.month - 1 - today_months
        last = calendar.monthrange(month // 12, month % 12 + 1)[1]
        return dt.date(month // 12, month % 12 + 1, min(day.day, last))

    out = {}
    for customer, ordered in days.items():
        for last in ordered:
            day = last
            while day <= latest and not last < months_before(day):
                day += dt.timedelta(days=1)
            after = [d for d in ordered if d > last]
            if day <= latest and not any(d <= day for d in after):
                out[customer, last] = (day, min(after, default=None))
    return out


def test_churn_alerts_are_raised_noted_and_withdrawn_across_restarts(spark):
    # Made-up orders: dates at month ends, a return, a late order that fills a gap, a newer
    # version that moves an order to another customer, and a batch that changes nothing.
    d = dt.date
    files = [
        [order(1, "ALFKI", d(2023, 2, 28), 1), order(2, "BONAP ", d(2023, 3, 30), 1),
         order(3, None, d(2023, 9, 1), 1), order(4, "CACTU", None, 1)],
        [order(5, "BONAP", d(2023, 12, 31), 2), order(6, "CACTU", d(2023, 8, 29), 2)],
        [order(7, "ALFKI", d(2023, 8, 31), 3), order(5, "BONAP", d(2023, 12, 31), 2)],
        [order(5, "CACTU", d(2024, 3, 1), 4)],
        [order(8, "CACTU", d(2024, 3, 1), 5)],
    ]
    source, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    paths = S.StreamPaths(root)
    for i, rows in enumerate(files):
        land(source, "sales_orders", rows, ORDER_TYPES, ORDER_COLS, i)
        stream = S.read_stream(spark, source, "sales_orders", 1)
        S.churn_alerts_stream(stream, paths, compact_every=2).awaitTermination()
        got = {(r[0], r[1]): (r[2], r[3]) for r in S.read_churn_alerts(spark, paths).collect()}
        assert got == expected_absences(files[:i + 1]), i
    changes = {(r.batch_id, r.customer_id, r.last_order_date, r.returned_on, r.withdrawn)
               for r in S.read_churn_alert_changes(spark, paths).collect()}
    assert (0, "ALFKI", d(2023, 2, 28), None, False) in changes
    assert (1, "BONAP", d(2023, 3, 30), d(2023, 12, 31), False) in changes
    assert (2, "ALFKI", d(2023, 2, 28), None, True) in changes
    assert (3, "BONAP", d(2023, 3, 30), None, False) in changes
    assert not [c for c in changes if c[0] == 4]
    assert len(changes) == S.read_churn_alert_changes(spark, paths).count()


def test_state_store_writes_without_counting_its_rows(spark):
    # Also in a session whose settings say otherwise.
    name = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    spark.conf.set(name, "true")
    source = tempfile.mkdtemp()
    land_files(source, 1)
    paths = S.StreamPaths(tempfile.mkdtemp())
    streams = S.kpi_totals_stream(S.read_stream(spark, source, "order_lines"), paths)
    for stream in streams:
        stream.awaitTermination()
        state = stream.lastProgress.stateOperators[0]
        assert (state.numRowsUpdated, state.numRowsTotal) == (2, 0)
