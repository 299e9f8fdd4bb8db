"""The seasonal mart on the real tables against a plain-Python computation from the basket."""

import datetime as dt
import statistics
from collections import defaultdict

import pytest

from pricechain.plans.build import PriceBuild


def _add_months(month, n):
    index = month.year * 12 + month.month - 1 + n
    return dt.date(index // 12, index % 12 + 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_seasonal_baseline_matches_a_plain_computation(spark, data_dir, folder):
    build = PriceBuild(spark, str(data_dir / folder))
    rows = [r for r in build.basket_prices.collect() if r.geo_level == "national"]
    by_staple = defaultdict(list)
    for r in rows:
        by_staple[r.staple].append(r)
    expected = {}
    for staple, items in by_staple.items():
        latest = max(r.month for r in items)
        years = defaultdict(list)
        for r in items:
            years[r.month.year].append(r)
        ratios = defaultdict(list)
        for year, group in years.items():
            if year < latest.year and len(group) == 12:
                mean = statistics.mean(r.price for r in group)
                for r in group:
                    ratios[r.month.month].append(r.price / mean)
        trailing = [r.price for r in items if _add_months(latest, -12) <= r.month <= _add_months(latest, -1)]
        level = statistics.mean(trailing) if len(trailing) == 12 else None
        band = {m: sorted(v) for m, v in ratios.items() if len(v) >= 5}
        if not band:
            continue
        medians = {m: statistics.median(v) for m, v in band.items()}
        swing = max(medians.values()) - min(medians.values())
        recent = {r.month.month: (r.month, r.price) for r in items if _add_months(latest, -11) <= r.month <= latest}
        for m, values in band.items():
            usual = None if level is None else round(medians[m] * level, 6)
            expected[(staple, m)] = (len(values), round(values[1], 9), round(medians[m], 9), round(values[-2], 9),
                                     round(swing, 9), usual, latest, recent.get(m, (None, None))[0])
    got = {(r.staple, r.calendar_month): (r.years_used, round(r.ratio_low, 9), round(r.ratio_median, 9),
                                          round(r.ratio_high, 9), round(r.swing, 9),
                                          None if r.usual_median is None else round(r.usual_median, 6),
                                          r.latest_month, r.recent_month)
           for r in build.seasonal_baseline.collect()}
    assert got == expected
