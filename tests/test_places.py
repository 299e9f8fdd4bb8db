"""Price spreads against a plain-Python computation."""

import datetime as dt
import math
import statistics

import pytest

from pricechain.operators import places
from pricechain.plans import jobs
from pricechain.plans.build import PriceBuild


def _expected(prices, locations):
    """(area, commodity, month) -> all figures. `prices`: (place, commodity, month, price); `locations`: (place, level, region)."""
    means = {}
    for place, commodity, month, price in prices:
        if place is not None:
            means.setdefault((place, commodity, month), []).append(price)
    means = {key: statistics.fmean(values) for key, values in means.items()}
    regions = {place for place, level, _ in locations if level == "region"}
    nation = next(place for place, level, _ in locations if level == "national")
    areas = {place: {nation, *({region} & regions)} for place, level, region in locations if level == "province"}
    groups = {}
    for (place, *item), price in means.items():
        for area in areas.get(place, ()):
            groups.setdefault((area, *item), {})[place] = price
    out = {}
    for (area, *item), found in groups.items():
        low, high = min(found.values()), max(found.values())
        at = [min(place for place, price in found.items() if abs(price - edge) <= 1e-9) for edge in (low, high)]
        figures = (statistics.fmean(found.values()), low, statistics.median(found.values()), high, means.get((area, *item)))
        out[area, *item] = (sum(area in own for own in areas.values()), len(found), *at, *figures)
    return out


def _got(rows):
    return {(r.geo_code, r.commodity, r.month): (r.provinces, r.priced, r.cheapest, r.dearest, r.mean_price, r.low, r.median, r.high, r.published_price) for r in rows}


def _same(left, right):
    """Whether all figures agree, prices to nine digits."""
    return left.keys() == right.keys() and all(
        a == b or None not in (a, b) and not isinstance(a, str) and math.isclose(a, b, rel_tol=1e-9) for key in left for a, b in zip(left[key], right[key], strict=True))


def test_spread_over_odd_places(spark):
    month = dt.date(2025, 1, 1)
    # Made-up places: one province has no region, one an unknown region, and one no price.
    locations = [("0", "national", None), ("1", "region", "1"), ("2", "region", "2"), ("11", "province", "1"), ("12", "province", "1"), ("13", "province", "1"),
                 ("21", "province", None), ("22", "province", "9")]
    prices = [("11", "Rice", month, 2.0), ("12", "Rice", month, 1.0), ("12", "Rice", month, 3.0), ("21", "Rice", month, 5.0), ("22", "Rice", month, 1.0),
              ("1", "Rice", month, 7.0), (None, "Rice", month, 99.0), ("2", "Rice", month, 4.0)]
    found = places.regional_price_spread(spark.createDataFrame(prices, "geo_code string, commodity string, month date, price double"),
                                         spark.createDataFrame(locations, "geo_code string, geo_level string, region_code string")).collect()
    assert _got(found) == _expected(prices, locations) == {
        ("1", "Rice", month): (3, 2, "11", "11", 2.0, 2.0, 2.0, 2.0, 7.0), ("0", "Rice", month): (5, 4, "22", "21", 2.5, 1.0, 2.0, 5.0, None)}


@pytest.mark.parametrize("folder", ["odd"])
def test_spread_matches_a_plain_computation(spark, data_dir, folder):
    build = PriceBuild(spark, str(data_dir / folder))
    prices = list(map(tuple, build.conform_retail.select("geo_code", "commodity", "month", "price").toLocalIterator()))
    locations = list(map(tuple, build.t.geolocations.select("geo_code", "geo_level", "region_code").collect()))
    assert _same(_got(jobs.regional_price_spread(spark, str(data_dir / folder)).collect()), _expected(prices, locations))
