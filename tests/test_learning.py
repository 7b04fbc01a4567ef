"""Learned segments recover planted groups; churn scores are checked on held-out customers
and the history features against a brute-force count."""

import datetime as dt
import random
from decimal import Decimal

from orderlens.operators.model import Model
from orderlens.plans import learning
from orderlens.sources.tables import RawTables


def test_kmeans_recovers_planted_rfm_groups(spark):
    # Made-up customers in three well-separated groups: recent big spenders, lapsed
    # occasional buyers and a middle group; plus two rows with zero spend.
    rng = random.Random(3)
    rows, truth = [], {}
    groups = {"best": (5, 40, 50000.0), "mid": (90, 12, 8000.0), "lapsed": (600, 2, 300.0)}
    for g, (rec, freq, money) in groups.items():
        for i in range(60):
            cid = f"{g}-{i}"
            rows.append((cid, int(rec * rng.uniform(0.8, 1.2)), int(freq * rng.uniform(0.8, 1.2)),
                         Decimal(str(round(money * rng.uniform(0.8, 1.2), 2)))))
            truth[cid] = g
    df = spark.createDataFrame(rows, "customer_id string, recency int, frequency bigint, monetary decimal(20,4)")
    got = learning.cluster_rfm(df, k=3).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(truth[r.customer_id], set()).add((r.cluster, r.value_rank))
    assert all(len(v) == 1 for v in by_group.values())
    assert len({next(iter(v)) for v in by_group.values()}) == 3
    ranks = {g: next(iter(v))[1] for g, v in by_group.items()}
    assert ranks == {"best": 1, "mid": 2, "lapsed": 3}
    assert len(got) == len(rows)


def planted_model(spark, customers=240, seed=5):
    """Made-up order history: loyal customers order every ~20 days to the end; fading ones
    order every ~45 days and stop at a random point, most of them long before the end."""
    rng = random.Random(seed)
    start, end = dt.date(2022, 1, 1), dt.date(2024, 12, 31)
    orders, lines, accounts = [], [], []
    oid = 1
    for c in range(customers):
        cid = f"C{c:04d}"
        accounts.append((cid, f"Company {c}", dt.datetime(2021, 1, 1)))
        fading = c % 2 == 1
        stop = end - dt.timedelta(days=rng.randint(200, 700)) if fading else end
        day = start + dt.timedelta(days=rng.randint(0, 30))
        while day <= stop:
            orders.append((oid, cid, day, dt.datetime.combine(day, dt.time(12))))
            lines.append((oid, 1, Decimal("10.00"), rng.randint(1, 5), Decimal("0.00"),
                          dt.datetime.combine(day, dt.time(12))))
            oid += 1
            day += dt.timedelta(days=rng.randint(10, 30) if not fading else rng.randint(30, 60))
    raw = RawTables.from_frames({
        "sales_orders": spark.createDataFrame(orders, "order_id long, customer_id string, order_date date, loaded_at timestamp"),
        "order_lines": spark.createDataFrame(lines, "order_id long, product_id long, unit_price decimal(12,2), quantity int, discount decimal(3,2), loaded_at timestamp"),
        "customer_accounts": spark.createDataFrame(accounts, "customer_id string, company_name string, updated_at timestamp"),
    })
    return Model(raw), orders


def test_churn_scores_separate_held_out_customers(spark):
    model, _ = planted_model(spark)
    scores = learning.churn_propensity_scores(model).collect()
    assert len(scores) == 240
    auc = scores[0].holdout_auc
    assert auc is not None and auc > 0.9
    churn = [r.churn_probability for r in scores if r.customer_status == "Churn"]
    active = [r.churn_probability for r in scores if r.customer_status == "Active"]
    assert churn and active and sum(churn) / len(churn) > sum(active) / len(active)


def test_history_features_match_brute_force(spark):
    model, orders = planted_model(spark, customers=20)
    at = "2023-06-01"
    got = {r.customer_id: r for r in learning.history_features(learning._dated_orders(model), at).collect()}
    cut = dt.date(2023, 6, 1)
    quarter = dt.date(2023, 3, 1)
    for cid in {o[1] for o in orders}:
        past = sorted(o[2] for o in orders if o[1] == cid and o[2] < cut)
        if not past:
            assert cid not in got
            continue
        r = got[cid]
        assert r.frequency == len(past)
        assert r.recency == (cut - past[-1]).days
        assert r.tenure == (cut - past[0]).days
        assert r.orders_last_quarter == sum(1 for d in past if d >= quarter)
