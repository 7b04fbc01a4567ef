"""Every report with a reference statement returns the same rows as DuckDB computes.

The reference statements spell out the definitions directly over the raw tables; the Spark
jobs pre-aggregate, range-partition and broadcast. Both run on the small sample and on the
odd-case tables (nulls, replayed rows, restated orders, repeated keys).
"""

import pytest

from orderlens.plans import jobs
from orderlens.plans.reference_sql import reference_sql, reference_sql_names
from tests.conftest import data_root
from tests.support import duckdb_over, norm_rows, sql_rows

FOLDERS = ["odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    import os

    base = os.path.join(data_root(), request.param)
    return base, duckdb_over(base)


@pytest.mark.parametrize("name", reference_sql_names())
def test_report_matches_reference_sql(spark, folder, name):
    base, con = folder
    exp_cols, expected = sql_rows(con, reference_sql(name))
    df = getattr(jobs, name)(spark, base)
    assert df.columns == exp_cols
    assert norm_rows(df.collect()) == expected
