"""Store-price splits on the real tables against a plain-Python computation from the share mart."""

import math
from collections import defaultdict

from pricechain.plans.build import PriceBuild


def test_splits_match_a_plain_computation(spark, data_dir):
    build = PriceBuild(spark, str(data_dir / "sf0.01"))
    latest = [r for r in build.farmer_share_monthly.collect() if r.is_latest and r.farmer_share is not None]
    split = {}
    for r in latest:
        farmer = 100 * r.farmer_share
        rest = max(100 - farmer, 0.0)
        traders = None if r.trader_cut is None else min(max(r.trader_cut / r.retail_price * 100, 0.0), rest)
        split[(r.geo_code, r.staple)] = (farmer, traders, None if traders is None else rest - traders)
    got = {(r.geo_code, r.staple): (r.farmer, r.traders, r.stores) for r in build.latest_split.collect()}
    assert set(got) == set(split)
    for key, values in split.items():
        assert all((a is None and b is None) or math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got[key], values))
    by_place = defaultdict(list)
    for (geo, _), (farmer, traders, stores) in split.items():
        if traders is not None:
            by_place[geo].append((farmer, traders, stores))
    rounded = {(r.geo_code, r.part): r.whole for r in build.rounded_split.collect()}
    for geo, parts in by_place.items():
        means = [sum(p[i] for p in parts) / len(parts) for i in range(3)]
        floors = [math.floor(m) for m in means]
        k = round(sum(means)) - sum(floors)  # Python rounds half to even
        order = sorted(range(3), key=lambda i: (-(means[i] - floors[i]), i))
        wholes = [floors[i] + (1 if i in order[:k] else 0) for i in range(3)]
        assert [rounded[(geo, p)] for p in ("farmer", "traders", "stores")] == wholes
