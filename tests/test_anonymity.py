"""Anonymous customer groups against a plain recursive version."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from goldleaf.plans import anonymity, customers, sales


def expected(people, k):
    """people: (region, signup date, orders, revenue) of each customer."""
    regions = {}
    for person in people:
        regions.setdefault(person[0], []).append(person)
    by_size = sorted(regions, key=lambda r: (len(regions[r]), r is None, r or ""))
    pool = []
    if by_size and len(regions[by_size[0]]) < k:
        while by_size and (len(regions[by_size[0]]) < k or len(pool) < k):
            pool += regions[by_size.pop(0)]
    groups = [("*", pool)] if len(pool) >= k else []
    todo = groups + [(r, regions[r]) for r in by_size]
    while todo:
        region, group = todo.pop()
        for column in sorted((1, 2), key=lambda c: -len({p[c] for p in group})):
            median = sorted(p[column] for p in group)[(len(group) + 1) // 2 - 1]
            low, high = [p for p in group if p[column] <= median], [p for p in group if p[column] > median]
            if min(len(low), len(high)) >= k:
                todo += [(region, low), (region, high)]
                break
        else:
            yield (region, min(p[1] for p in group), max(p[1] for p in group), min(p[2] for p in group),
                   max(p[2] for p in group), len(group), round(float(sum(p[3] for p in group)), 2))


def rows(df):
    return sorted(((*tuple(r)[:-1], float(r.total_revenue)) for r in df.collect()), key=str)


@pytest.mark.parametrize("seed", range(4))
def test_made_up_customers(spark, seed):
    pick = random.Random(seed)
    people = [(pick.choices([None, "", "north", "south", "tiny"], [9, 2, 50, 30, 1])[0],
               dt.date(2024, 1, 1) + dt.timedelta(days=pick.randrange(1 + 400 * (seed % 2))), pick.choice([0, 0, 0, 1, 2, 9]), 5)
              for _ in range((0, 9, 60, 500)[seed])]
    df = spark.createDataFrame(people, "region string, signup_date date, total_orders long, total_revenue int")
    assert rows(anonymity.anonymous_groups(df)) == sorted(expected(people, 10), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_customers_are_counted_once(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    profiles = customers.current_profiles(spark, data_dir)
    gold = customers.customer_gold(profiles, sales.silver_of(spark, data_dir)).select("customer_id_hash", "total_orders", "total_revenue")
    people = profiles.select(customers.sha256_hex("customer_id").alias("customer_id_hash"), "region", "signup_date").join(gold, "customer_id_hash")
    want = expected([tuple(r) for r in people.select("region", "signup_date", "total_orders", "total_revenue").collect()], 10)
    assert rows(anonymity.anonymize_customers_job(spark, data_dir)) == sorted(want, key=str)
