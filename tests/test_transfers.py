"""Rules of a transfer plan, on stock levels made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from storepulse.operators.transfers import stock_transfers

DAY = dt.date(2026, 5, 1)


def test_plans_keep_to_the_rules(spark):
    pick = random.Random(12)
    stores = [(f"s{n:02}", pick.choice(["north", "south", "east"]), dt.date(2020, 1, 1), None) for n in range(30)]
    stores += [("none", None, DAY, None), ("later", "north", DAY + dt.timedelta(1), None), ("closed", "north", dt.date(2020, 1, 1), DAY - dt.timedelta(1)),
               ("last day", "north", DAY, DAY)]
    stock = [(s[0], f"p{p}", pick.randrange(-3, 40), pick.randrange(0, 13)) for s in stores for p in range(12) if pick.random() < 0.8]
    stock += [("s00", None, 500, 1), ("s00", "p99", 500, 1), ("s01", "p99", None, 5), ("s02", "p99", 0, None), ("s03", "p99", 0, -1), ("S04", "p99", 0, 9)]
    plan = stock_transfers(
        spark.createDataFrame(stock, "store_id string, product_id string, stock_on_hand int, reorder_level int"),
        spark.createDataFrame(stores, "store_id string, region string, opened_on date, closed_on date"),
        DAY,
    ).collect()
    region = {s[0]: s[1] for s in stores if s[0] not in ("none", "later", "closed")}
    need, spare, below = defaultdict(dict), defaultdict(dict), {}
    for store, product, units, level in stock:
        if store in region and product and units is not None and level is not None and level >= 0:
            side, amount = (need, 2 * level - units) if units <= level else (spare, units - 2 * level)
            below[store, product] = level - units
            if amount > 0:
                side[region[store], product][store] = amount
    sent, got, groups = Counter(), Counter(), defaultdict(list)
    for r in plan:
        assert r.units > 0 and region[r.from_store] == region[r.to_store] == r.region
        sent[r.from_store, r.product_id] += r.units
        got[r.to_store, r.product_id] += r.units
        groups[r.region, r.product_id].append(r)
    assert len({(r.product_id, r.from_store, r.to_store) for r in plan}) == len(plan) > 20
    for group in set(need) | set(spare):
        product, rows = group[1], groups[group]
        assert sum(r.units for r in rows) == min(sum(need[group].values()), sum(spare[group].values()))
        assert not rows or len(rows) < len({r.from_store for r in rows} | {r.to_store for r in rows})
        assert all(sent[store, product] <= amount for store, amount in spare[group].items())
        for store, amount in need[group].items():
            assert got[store, product] <= amount
            if got[store, product]:
                worse = [s for s in need[group] if below[s, product] > below[store, product]]
                assert all(got[s, product] == need[group][s] for s in worse)
    assert set(groups) <= set(need) & set(spare)
