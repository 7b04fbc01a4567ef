"""Equal-count tiles against sorting in Python."""

import random

import pytest

from orderlens.operators.selection import ascending, descending, exact_tiles


def tiles_by_sorting(rows, key, k):
    rows = sorted(rows, key=key)
    size, rest = divmod(len(rows), k)
    sizes = [size + (i < rest) for i in range(k)]
    return dict(zip([r[0] for r in rows], [i + 1 for i, s in enumerate(sizes) for _ in range(s)]))


# A small sample makes the selection take several rounds.
@pytest.mark.parametrize("n, sample", [(0, 50), (1, 50), (3, 50), (4, 50), (203, 50), (9001, 50), (9001, 20_000)])
def test_tiles_match_sorting(spark, n, sample):
    rng = random.Random(n)
    rows = [(f"C{i:05}", rng.choice([None, *range(4)]) if i % 3 else 2, rng.choice([None, rng.gauss(0, 1)]))
            for i in rng.sample(range(10_000), n)]
    table = spark.createDataFrame(rows, "id string, few int, many double").repartition(4)
    got = exact_tiles(table, {"a": ascending("few"), "b": descending("many"), "c": descending("few")},
                      "id", 5, sample).collect()
    assert len(got) == n
    for name, key in (("a", lambda r: (r[1] is None, r[1] or 0, r[0])),
                      ("b", lambda r: (r[2] is not None, -(r[2] or 0), r[0])),
                      ("c", lambda r: (r[1] is not None, -(r[1] or 0), r[0]))):
        assert {r.id: r[name] for r in got} == tiles_by_sorting(rows, key, 5), name
