"""Dump-text loading agrees with a plain Python parser, line by line.

The Python parser below walks each line character by character (no regular-expression
split), decides the first failing check the same documented way, and is compared with the
Spark job on the odd-case dump and on hand-made lines covering quoting corner cases.
"""

import os
import tempfile
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from orderlens.plans import dumps
from orderlens.sources.dump import DUMP_TABLES, load_inserts
from tests.conftest import data_root

PREFIX = "INSERT INTO "


def split_fields(body):
    fields, cur, in_quote, i = [], [], False, 0
    while i < len(body):
        ch = body[i]
        if ch == "'":
            in_quote = not in_quote
            cur.append(ch)
        elif ch == "," and not in_quote:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return [f.strip(" ") for f in fields]


def is_quoted(raw):
    if len(raw) < 2 or raw[0] != "'" or raw[-1] != "'":
        return False
    inner = raw[1:-1]
    return inner.replace("''", "") .count("'") == 0


def decode(raw, field):
    """(value, converts)."""
    if raw == "NULL":
        return None, True
    if field.kind == "text":
        if not is_quoted(raw):
            return None, False
        v = raw[1:-1].replace("''", "'")
        return (v.rstrip(" ") if field.rtrim else v), True
    if field.kind in ("long", "int"):
        body = raw[1:] if raw[:1] in "+-" else raw
        if not body.isdigit() or not body.isascii():
            return None, False
        v = int(raw)
        limit = 2**63 if field.kind == "long" else 2**31
        return (v, True) if -limit <= v < limit else (None, False)
    if is_quoted(raw) or raw.lower() in ("nan", "inf", "infinity") or not raw:
        return None, False
    try:
        d = Decimal(raw)
    except InvalidOperation:
        return None, False
    d = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    digits = 10 if field.kind == "money" else 1
    return (d, True) if abs(d) < Decimal(10) ** digits else (None, False)


def parse_line(line):
    if not line.startswith(PREFIX) or not line.endswith(");"):
        return None
    rest = line[len(PREFIX):]
    name, sep, tail = rest.partition(" VALUES (")
    if not sep or " " in name or name not in DUMP_TABLES:
        return None
    fields = DUMP_TABLES[name]
    raw = split_fields(tail[:-2])
    if len(raw) != len(fields):
        return name, "field_count", None
    if any(f.required and r == "NULL" for f, r in zip(fields, raw)):
        return name, "null", None
    decoded = [decode(r, f) for f, r in zip(fields, raw)]
    if not all(ok for _, ok in decoded):
        return name, "cast", None
    values = [v for v, _ in decoded]
    for f, v in zip(fields, values):
        if f.max_length is not None and v is not None and len(v.rstrip(" ")) > f.max_length:
            return name, "length", None
    return name, None, values


# Hand-made dump lines (invented for the test) covering quoting and type corner cases.
MADE_UP_LINES = [
    "INSERT INTO customers VALUES ('AB   ', 'O''Brien, \"Ltd\"', 'NULL', '', 'Ísland', 'x\\y');",
    "INSERT INTO customers VALUES ('CD', NULL, 'a', 'b', 'c', 'd');",
    "INSERT INTO customers VALUES ('EF', 'Name', 'a', 'Saint-Aurélien-d', 'c', 'd');",
    "INSERT INTO customers VALUES ('GH', 'Name', 'a', 'Saint-Aurélien-', 'c', 'd');",
    "INSERT INTO customers VALUES ('IJ', 'Name', 'a', 'b', 'c', 'd', 'extra');",
    "INSERT INTO customers VALUES ('KL', 'Name', 12, 'b', 'c', 'd');",
    "INSERT INTO customers_archive VALUES ('MN', 'Name', 'a', 'b', 'c', 'd');",
    "INSERT INTO order_details VALUES (1, 2, 12.3400019, 5, 0.05);",
    "INSERT INTO order_details VALUES (1, 2, 12.345, 5, 0.255);",
    "INSERT INTO order_details VALUES (1, 2, '12.34', 5, 0.05);",
    "INSERT INTO order_details VALUES (1, 2, 12.34, 5, NULL);",
    "INSERT INTO order_details VALUES (1, 2, 12.34, 99999999999, 0);",
    "INSERT INTO order_details VALUES (1,2,3,4,0)  ;",
    "INSERT INTO order_details VALUES (  7 ,  8 , 1e1 , 3 , 0.1 );",
    "INSERT INTO shippers VALUES (1, 'Swift', NULL);",
    "INSERT INTO shippers_tmp VALUES (1, 'Swift', '(503) 555-0100');",
    "INSERT INTO shippers VALUES (x, 'Swift', NULL);",
    "-- INSERT INTO shippers VALUES (1, 'Swift', NULL);",
    "CREATE TABLE shippers (shipper_id smallint NOT NULL);",
    "",
]


def expected(lines):
    loads = {t: [] for t in DUMP_TABLES}
    rejects = []
    for line_id, line in lines:
        got = parse_line(line)
        if got is None:
            continue
        name, reason, values = got
        if reason:
            rejects.append((line_id, name, reason))
        else:
            loads[name].append((line_id, *values))
    return loads, rejects


def run(spark, lines):
    df = spark.createDataFrame(
        [(i, "made_up.sql", i, line) for i, line in lines],
        "line_id long, file_name string, line_no int, line string",
    )
    loads = {
        "order_details": load_inserts(df, "order_details").collect(),
        "customers": load_inserts(df, "customers").collect(),
    }
    sh = dumps.dump_shippers(df, tempfile.mkdtemp(prefix="dump-")).collect()
    loads["shippers"] = [(r[0], *r[2:]) for r in sh if r[1] == "shippers"]
    loads["shippers_tmp"] = [(r[0], *r[2:]) for r in sh if r[1] == "shippers_tmp"]
    rejects = [(r.line_id, r.table_name, r.reason) for r in dumps.dump_rejects(df).collect()]
    return {k: sorted(tuple(v) for v in rows) for k, rows in loads.items()}, sorted(rejects)


@pytest.mark.parametrize("source", ["made_up", "odd"])
def test_dump_loads_match_python_parser(spark, source):
    if source == "made_up":
        lines = list(enumerate(MADE_UP_LINES, start=1))
    else:
        t = pq.read_table(os.path.join(data_root(), "odd", "dump_lines.parquet")).to_pylist()
        lines = [(r["line_id"], r["line"]) for r in t]
    exp_loads, exp_rejects = expected(lines)
    got_loads, got_rejects = run(spark, lines)
    assert got_rejects == sorted(exp_rejects)
    for t in DUMP_TABLES:
        assert got_loads[t] == sorted(tuple(r) for r in exp_loads[t]), t


def test_quoting_rules(spark):
    lines = list(enumerate(MADE_UP_LINES, start=1))
    loads, rejects = run(spark, lines)
    first = loads["customers"][0]
    assert first[1:] == ("AB", "O'Brien, \"Ltd\"", "NULL", "", "Ísland", "x\\y")
    reasons = dict((i, r) for i, _, r in rejects)
    assert reasons[2] == "null" and reasons[3] == "length" and reasons[5] == "field_count"
    assert 4 not in reasons and reasons[6] == "cast"
    details = {r[0]: r for r in loads["order_details"]}
    assert str(details[8][3]) == "12.34" and str(details[9][3]) == "12.35"
    assert str(details[9][5]) == "0.26" and 13 not in details and 14 in details
    assert reasons[10] == "cast" and reasons[11] == "null" and reasons[12] == "cast"


def test_texts_may_hold_line_separators(spark, tmp_path):
    """Made-up lines whose texts hold signs that some programs take for line ends."""
    from orderlens.plans import dumps

    texts = [f"a{sign}b" for sign in ("\r", "\x85", " ", "\x0b", "\n")]
    lines = [f"INSERT INTO shippers VALUES ({i}, '{t}', NULL);" for i, t in enumerate(texts)]
    lines += [f"INSERT INTO customers VALUES ('C{i}', '{t}', NULL, 'a city with a long name', NULL, NULL);"
              for i, t in enumerate(texts)]
    lines += ["INSERT INTO shippers VALUES (9, 'open', NULL);\x85"]
    table = spark.createDataFrame(
        [(i, "f", i, line) for i, line in enumerate(lines)], "line_id long, file_name string, line_no int, line string")
    got = dumps.dump_shippers(table, str(tmp_path / "a")).collect()
    assert {r.shipper_id: r.company_name for r in got} == dict(enumerate(texts))
    assert {(r.line_id, r.reason) for r in dumps.dump_rejects(table).collect()} == {
        (i + 5, "length") for i in range(5)}
    restored = {r.table_name: r for r in dumps.dump_restore(table, str(tmp_path / "b")).collect()}
    assert restored["shippers"].loaded_rows == 5 and restored["customers"].rejected_rows == 5
