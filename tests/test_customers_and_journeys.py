"""Customer and journey reports against plain Python versions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from builders import event, events_df, ts
from clickflow.operators import customers as K

DAY = dt.date(2024, 1, 10)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rfm_scores_share_ties(spark):
    rng = random.Random(2)
    users = [(f"u{k}", DAY, DAY - dt.timedelta(rng.randrange(9)) if k % 7 else None, rng.choice([1, 1, 1, 2, 5]), rng.choice([0.0, -2.5, 10.1, k / 4])) for k in range(200)]
    table = spark.createDataFrame(users, "user_pseudo_id string, last_session_date date, last_purchase_date date, frequency bigint, monetary double")
    scored = K.customer_rfm(table)
    bought = [u for u in users if u[2]]
    score = lambda at, mine: 1 + 5 * sum(u[at] < mine for u in bought) // len(bought)
    expected = {(u[0], u[2], (DAY - u[2]).days, u[3], u[4], *(score(at, u[at]) for at in (2, 3, 4))) for u in bought}
    assert {tuple(r) for r in scored.collect()} == expected
    assert "SinglePartition" not in "".join(line for line in plan(scored).splitlines() if "user_pseudo_id" in line)


@pytest.mark.parametrize("block", [200, 3])  # the second cuts most baskets into blocks
def test_pairs_of_large_baskets(spark, block):
    rng = random.Random(3)
    baskets = {f"e{k}": set(rng.sample("abcdefghijklmnopqrst", rng.choice([1, 2, 3, 9, 20]))) for k in range(30)}
    table = spark.createDataFrame([(e, p) for e, products in baskets.items() for p in products], "event_id string, product string")
    found = {(r.product_a, r.product_b): (r.baskets, r.baskets_a, r.baskets_b, pytest.approx(r.lift)) for r in K.products_bought_together(table, block).collect()}
    held, both = Counter(p for b in baskets.values() for p in b), Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    assert found == {(a, b): (n, held[a], held[b], n * len(baskets) / held[a] / held[b]) for (a, b), n in both.items()}


def test_a_user_who_pauses_counts_again(spark):
    days = {"a": ["20240101", "20240109", "20240131"], "b": ["20240102"], "c": ["20240131"], None: ["20240110"]}
    raw = events_df(spark, [event("page_view", ts(k), user=user, date=day) for user, own in days.items() for k, day in enumerate(own)])
    found = {(str(r.cohort_week), r.weeks_later): (r.cohort_users, r.active_users, r.retention_rate) for r in K.user_retention(K.user_weeks(raw)).collect()}
    first = {0: 2, 1: 1, 2: 0, 3: 0, 4: 1}
    assert found == {("2024-01-01", k): (2, n, n / 2) for k, n in first.items()} | {("2024-01-29", 0): (1, 1, 1.0)}
