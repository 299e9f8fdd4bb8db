"""Store moves some months after farm moves, against a plain computation."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from pricechain.operators.timeseries import store_price_lag
from pricechain.plans.build import PriceBuild


def _later(month, months):
    index = month.year * 12 + month.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


def _moves(rows):
    prices = {}
    for geo, staple, month, price in rows:
        if geo is not None:
            prices.setdefault((geo, staple, month), []).append(price)
    means = {key: statistics.fmean(found) for key, found in prices.items()}
    return {(*pair, month): price / means[*pair, _later(month, -1)] - 1 for (*pair, month), price in means.items() if means.get((*pair, _later(month, -1)))}


def _expected(farm, store):
    farm, store = _moves(farm), _moves(store)
    pairs = {}
    for (geo, staple, month), move in farm.items():
        for lag in range(7):
            if (geo, staple, _later(month, lag)) in store:
                pairs.setdefault((geo, staple, lag), []).append((move, store[geo, staple, _later(month, lag)]))
    return {key: (len(found), None if any(max(side) - min(side) <= 1e-12 for side in zip(*found)) else statistics.correlation(*zip(*found)))
            for key, found in pairs.items()}


def _found(result):
    return {(r.geo_code, r.staple, r.lag): (r.pairs, r.correlation) for r in result.collect()}


def _assert_equal(got, expected):
    assert got.keys() == expected.keys()
    for key, (pairs, correlation) in expected.items():
        assert got[key][0] == pairs and got[key][1] == (correlation if correlation is None else pytest.approx(correlation, abs=1e-6)), key


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lags_match_a_plain_computation(spark, data_dir, folder):
    build = PriceBuild(spark, str(data_dir / folder))
    farm = build.farm_equivalent_prices.where("months_in_period = 1").select("geo_code", "staple", "month", "farmgate_equivalent").collect()
    store = build.basket_prices.select("geo_code", "staple", "month", "price").collect()
    got = _found(build.store_price_lag)
    assert got
    _assert_equal(got, _expected(farm, store))
    doubled = build.farm_equivalent_prices.withColumn("farmgate_equivalent", 2 * F.col("farmgate_equivalent"))
    _assert_equal(_found(store_price_lag(doubled, build.basket_prices)), got)


def test_gaps_repeats_and_flat_prices(spark):
    # Made-up prices: stores follow two months later; a month is missing, one is repeated, one price is 0.
    farm_prices = [10, 12, 9, 9, 15, 11, 0, 8, 10, 13, 7, 9]
    months = [_later(dt.date(2020, 11, 1), number) for number in range(len(farm_prices))]
    farm = [("A", "rice", month, float(price)) for month, price in zip(months, farm_prices) if price != 15] + [("A", "rice", months[2], 11.0)]
    store = [("A", "rice", _later(month, 2), 3.0 * price + 1) for month, price in zip(months, farm_prices)]
    farm += [("A", "salt", month, 5.0) for month in months] + [(None, "rice", month, 5.0) for month in months]
    store += [("A", "salt", month, 5.0 + month.month) for month in months] + [(None, "rice", month, 7.0) for month in months]
    quarterly = [("A", "rice", months[0], 99.0, 3)]
    got = _found(store_price_lag(
        spark.createDataFrame([(*row, 1) for row in farm] + quarterly, "geo_code string, staple string, month date, farmgate_equivalent double, months_in_period int"),
        spark.createDataFrame(store, "geo_code string, staple string, month date, price double")))
    _assert_equal(got, _expected(farm, store))
    assert got["A", "rice", 2][1] > 0.9 and got["A", "salt", 0] == (11, None)
