"""Independent SQL statements of what each report returns, for checking the Spark plans.

Each ``sql/<report>.sql`` file is written in DuckDB's dialect against the raw tables
registered as views under their own names (``order_lines``, ``sales_orders``, ...). The
statements spell out the definitions directly (distinct lines, latest versions, plain joins
and window functions) without any of the Spark-side pre-aggregation, so a match is a real
cross-check of the distributed plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the reports that have a reference statement."""
    folder = resources.files("orderlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference statement of report ``name``."""
    return resources.files("orderlens.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")
