"""Line-level money measures, exact ratios and calendar helpers.

All money stays exact: prices are ``decimal(12,2)`` and discounts ``decimal(3,2)``, so the
products below are exact decimals and their sums do not depend on how rows are partitioned.
A null operand gives a null measure, and Spark's ``sum`` skips nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM = "decimal(38,2)"
NET_SUM = "decimal(38,4)"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def gross_amount(price="unit_price", qty="quantity") -> Column:
    """Line price times quantity: ``decimal(23,2)``."""
    return _c(price) * _c(qty)


def net_amount(price="unit_price", qty="quantity", discount="discount") -> Column:
    """Gross after the fractional discount: ``decimal(28,4)``."""
    return _c(price) * _c(qty) * (F.lit(1) - _c(discount))


def discount_amount(price="unit_price", qty="quantity", discount="discount") -> Column:
    """Money given away as discount: ``decimal(27,4)``."""
    return _c(price) * _c(qty) * _c(discount)


def margin_over_list(net: Column, list_price="list_price", qty="quantity") -> Column:
    """Net minus the value of the same units at catalogue list price.

    The catalogue has no cost column, so this is a margin over list, not a profit.
    """
    return net - _c(list_price) * _c(qty)


def percentage(part, total) -> Column:
    """Unrounded share on a 0-100 scale as a double; null when ``total`` is 0 or null."""
    return F.try_divide(_c(part).cast("double") * F.lit(100.0), _c(total).cast("double"))


def ratio_round_half_up(num, den, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, computed exactly.

    ``num`` is an exact decimal or integer; ``den`` a positive integer count. Spark's decimal
    division keeps only six decimals on wide inputs, so rounding its quotient would round
    twice. Instead the rounded value is ``floor((2|num|*10^scale + den) / (2*den))``, with
    the floor corrected by one exact multiplication, and the sign restored afterwards.
    A null or non-positive ``den`` gives null.
    """
    n = _c(num)
    d = _c(den).cast("decimal(20,0)")
    x = F.abs(n) * F.lit(2 * 10**scale) + d
    two_d = d * F.lit(2)
    q0 = F.floor(x / two_d)
    q = F.when(q0 * two_d > x, q0 - F.lit(1)).otherwise(q0)
    magnitude = (q / F.lit(10**scale)).cast(f"decimal(38,{scale})")
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, signed)


def month_name(d="order_date") -> Column:
    """English month name blank-padded on the right to nine characters ('May      ')."""
    return F.rpad(F.date_format(_c(d), "MMMM"), 9, " ")


def month_start(d="order_date") -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_c(d), "month")


def order_year(d="order_date") -> Column:
    return F.year(_c(d))


def days_between(end, start) -> Column:
    """Whole days from ``start`` to ``end``; negative when ``end`` is earlier."""
    return F.datediff(_c(end), _c(start))


def days_since(d, as_of: str | None = None) -> Column:
    """Days from ``d`` to ``as_of`` (a 'YYYY-MM-DD' date), or to today when not given."""
    ref = F.to_date(F.lit(as_of)) if as_of else F.current_date()
    return F.datediff(ref, _c(d))


def subtract_months(d, months: int = 6) -> Column:
    """Calendar subtraction; a day past the target month's end clamps to its last day."""
    return F.add_months(_c(d), -months)


def clean_customer_id(c="customer_id") -> Column:
    """Customer ids compare without trailing blanks (they are blank-padded codes)."""
    return F.rtrim(_c(c))
