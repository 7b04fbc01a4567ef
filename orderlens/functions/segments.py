"""Classification labels: value segment, discount behaviour, RFM segment and churn status.

The label texts are output values that users filter on, so they are kept exactly as the
reports have always printed them (the RFM labels are Turkish; glosses are in comments).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer value segments by total net spend.
HIGH_VALUE = "High Value Customers"
MEDIUM_VALUE = "Medium Value Customers"
LOW_VALUE = "Low Value Customers"

# Discount behaviour by total discount received.
DISCOUNT_HUNTER = "Discount Hunter"
OCCASIONAL_DISCOUNT = "Occasional Discount User"
NON_DISCOUNT = "Non-Discount User"

# RFM segment labels, in the order of the (recency, frequency) grid below.
HIBERNATING = "Uyuyanlar"  # hibernating
AT_RISK = "Risk Altında"  # at risk
CANT_LOSE = "Kaybedemeyiz"  # can't lose them
ABOUT_TO_SLEEP = "Uykuya Dalma Noktasında"  # about to sleep
NEED_ATTENTION = "Dikkat Gerektirenler"  # need attention
LOYAL = "Sadık Müşteriler"  # loyal customers
PROMISING = "Umut Verenler"  # promising
POTENTIAL_LOYALIST = "Potansiyel Sadıklar"  # potential loyalists
NEW_CUSTOMERS = "Yeni Müşteriler"  # new customers
CHAMPIONS = "Şampiyonlar"  # champions
OTHER = "Diğer"  # other (unreachable: the grid covers all 25 cells)

# (recency scores, frequency scores, label): the first matching cell wins.
RFM_GRID = (
    ((1, 2), (1, 2), HIBERNATING),
    ((1, 2), (3, 4), AT_RISK),
    ((1, 2), (5,), CANT_LOSE),
    ((3,), (1, 2), ABOUT_TO_SLEEP),
    ((3,), (3,), NEED_ATTENTION),
    ((3,), (4, 5), LOYAL),
    ((4,), (1,), PROMISING),
    ((4,), (2, 3), POTENTIAL_LOYALIST),
    ((4,), (4, 5), LOYAL),
    ((5,), (1,), NEW_CUSTOMERS),
    ((5,), (2, 3), POTENTIAL_LOYALIST),
    ((5,), (4, 5), CHAMPIONS),
)

CHURN = "Churn"
ACTIVE = "Active"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def value_segment(spent, high=10000, medium=(5000, 9999)) -> Column:
    """High at or above ``high``; Medium within ``medium`` (both ends inclusive); else Low.

    With the default bounds a spend strictly between 9999 and 10000 is Low; pass
    ``medium=(5000, 10000)`` to close that gap. Classify the unrounded spend.
    """
    s = _c(spent)
    return (
        F.when(s >= F.lit(high), F.lit(HIGH_VALUE))
        .when(s.between(F.lit(medium[0]), F.lit(medium[1])), F.lit(MEDIUM_VALUE))
        .otherwise(F.lit(LOW_VALUE))
    )


def discount_behavior(disc, bounds=(500, 1000)) -> Column:
    """Hunter above the upper bound; Occasional within bounds (inclusive); else Non-Discount."""
    s = _c(disc)
    return (
        F.when(s > F.lit(bounds[1]), F.lit(DISCOUNT_HUNTER))
        .when(s.between(F.lit(bounds[0]), F.lit(bounds[1])), F.lit(OCCASIONAL_DISCOUNT))
        .otherwise(F.lit(NON_DISCOUNT))
    )


def rfm_segment(r, f) -> Column:
    """Label a customer by recency and frequency scores; the monetary score is not used."""
    r, f = _c(r), _c(f)
    expr = None
    for r_vals, f_vals, label in RFM_GRID:
        cond = r.isin(*r_vals) & f.isin(*f_vals)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER))


def churn_status(last_order, latest, months: int = 6) -> Column:
    """Churn when the last order is strictly before ``latest`` minus ``months`` calendar months.

    A null last order date compares as unknown and falls through to Active.
    """
    return F.when(
        _c(last_order) < F.add_months(_c(latest), -months), F.lit(CHURN)
    ).otherwise(F.lit(ACTIVE))
