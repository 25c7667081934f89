"""Causes of revenue drops against a plain loop over all days, on sales and stock made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from storepulse.operators.drop_causes import revenue_drop_causes

DAY = dt.date(2026, 4, 1)
CENT = Decimal("0.01")


def test_causes_equal_a_plain_loop(spark):
    pick = random.Random(3)
    stores, products = ["a", "b"], ["p", "q", "r", None]
    days = [DAY + dt.timedelta(days=n) for n in range(20)]
    pairs = {(s, p, d): Decimal(pick.randrange(-200, 5000)) / 1000 for s in stores for p in products for d in days if pick.random() < 0.4}
    pairs["a", "q", days[12]] = None  # sold, but every total is missing
    drops = [(s, d) for s in stores for d in days[7:] if pick.random() < 0.5] + [("c", days[9])]
    snaps = []
    for n in range(60):
        when = dt.datetime.combine(pick.choice(days), dt.time(pick.randrange(3)), dt.timezone.utc)
        snaps.append((pick.choice(stores), pick.choice(products), when.date(), when, f"e{n:02}", pick.choice(["OUT_OF_STOCK", "HEALTHY", None])))
    snaps.append(("a", "p", None, None, "undated", "OUT_OF_STOCK"))
    got = revenue_drop_causes(
        spark.createDataFrame(drops, "store_id string, event_date date"),
        spark.createDataFrame([(*k, v) for k, v in pairs.items()], "store_id string, product_id string, event_date date, _rev decimal(38,6)"),
        spark.createDataFrame(snaps, "store_id string, product_id string, event_date date, event_timestamp timestamp, event_id string, inventory_status string"),
    ).collect()

    expected = {}
    cents = lambda x: float(x.quantize(CENT, ROUND_HALF_UP))
    for store, day in drops:
        for product in products:
            sold = {d: v or Decimal(0) for (s, p, d), v in pairs.items() if (s, p) == (store, product) and 0 <= (day - d).days <= 7}
            if not sold:
                continue
            now = sold.get(day, Decimal(0))
            mean = (sum(sold.values()) - now) / 7
            seen = sorted((s[3], s[4], s[5]) for s in snaps if s[:2] == (store, product) and s[3])
            before = [s for s in seen if s[0].date() < day]
            out = any(s[2] == "OUT_OF_STOCK" for s in seen if s[0].date() == day) or bool(before) and before[-1][2] == "OUT_OF_STOCK"
            expected[store, day, product] = (cents(now), cents(mean), cents(mean - now), out)
    assert {(r.store_id, r.event_date, r.product_id): (r.revenue, r.prior_mean, r.shortfall, r.out_of_stock) for r in got} == expected
    assert len(got) == len(expected) > 20
