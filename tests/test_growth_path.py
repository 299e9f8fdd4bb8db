"""Yearly changes and growth since the base year against a plain-Python computation from the marts."""

import datetime as dt
import statistics
from collections import Counter

from pricechain.plans.build import PriceBuild
from tests.test_verdict_path import _add_months, _python_cpi


def test_yearly_changes_and_growth_match_a_plain_computation(spark, small_root):
    build = PriceBuild(spark, small_root)
    shares = [r for r in build.farmer_share_monthly.collect() if r.geo_level == "national"]
    unlike = build.change_only_monthly.collect()
    prices = ([(r.staple, r.month, r.farmgate_equivalent, r.retail_price, r.months_in_period, False) for r in shares]
              + [(r.staple, r.month, r.farm, r.store, 1, True) for r in unlike])
    latest = {}
    for staple, month, farm, store, months, _ in prices:
        latest[months] = max(latest.get(months, month), month)
    yearly = Counter()
    for staple, month, farm, store, months, _ in prices:
        if month != latest[months]:
            continue
        for s2, m2, f2, st2, _, _ in prices:
            if s2 == staple and m2 == _add_months(month, -12):
                yearly[(staple, month, round(farm / f2 - 1, 9), round(store / st2 - 1, 9))] += 1
    got = Counter((r.staple, r.month, round(r.farm_change, 9), round(r.store_change, 9))
                  for r in build.price_changes_yearly.collect())
    assert got == yearly

    now_end = max(r.month for r in shares)
    now_start = _add_months(now_end, -11)
    then = (dt.date(2018, 1, 1), dt.date(2018, 12, 1))
    cpi = _python_cpi(small_root, [r for r in build.catalog.collect() if r.kept and r.kind == "cpi"])["0 - ALL ITEMS"]
    cpi_change = (statistics.mean(v for m, v in cpi.items() if now_start <= m <= now_end)
                  / statistics.mean(v for m, v in cpi.items() if then[0] <= m <= then[1]) - 1)
    growth = {}
    for staple in {p[0] for p in prices}:
        rows = [p for p in prices if p[0] == staple]
        then_rows = [p for p in rows if then[0] <= p[1] <= then[1]]
        now_rows = [p for p in rows if now_start <= p[1] <= now_end]
        if not then_rows or not now_rows:
            continue
        farm = statistics.mean(p[2] for p in now_rows) / statistics.mean(p[2] for p in then_rows) - 1
        store = statistics.mean(p[3] for p in now_rows) / statistics.mean(p[3] for p in then_rows) - 1
        growth[staple] = (rows[0][5], round(farm, 9), round(store, 9), round(cpi_change, 9))
    got = {r.staple: (r.change_only, round(r.farm_change, 9), round(r.store_change, 9), round(r.cpi_change, 9))
           for r in build.growth_since_base.collect()}
    assert growth and got == growth
