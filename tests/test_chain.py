"""Farmer's share, moves and pass-through on hand-built panels."""

import datetime as dt

import pytest

from pricechain.operators import chain, quality

D = dt.date

FARM = "month date, geo_code string, staple string, farmgate_commodity string, months_in_period int, " \
       "farmgate_price double, farmgate_equivalent double, farmgate_released_at timestamp_ntz"
BASKET = "month date, geo_code string, geolocation string, geo_level string, staple string, category string, " \
         "unit string, price double, released_at timestamp_ntz"
WHOLE = "month date, geo_code string, staple string, wholesale_price double, wholesale_released_at timestamp_ntz"
T = dt.datetime(2025, 1, 1)


def _basket(spark, rows):
    return spark.createDataFrame([(m, g, "Place", "national", s, "Cat", "kg", p, T) for m, g, s, p in rows], BASKET)


def test_share_aligns_quarters_and_drops_incomplete_periods(spark):
    farm = spark.createDataFrame([
        (D(2020, 1, 1), "0", "Fish", "fish", 3, 30.0, 30.0, T),   # quarter with all three months
        (D(2020, 4, 1), "0", "Fish", "fish", 3, 30.0, 30.0, T),   # quarter missing May
        (D(2020, 1, 1), "0", "Rice", "paddy", 1, 10.0, 16.0, T),  # month with a repeated store row
        (D(2020, 2, 1), "0", "Rice", "paddy", 1, 10.0, 16.0, T),  # month without wholesale
    ], FARM)
    basket = _basket(spark, [(D(2020, 1, 1), "0", "Fish", 60.0), (D(2020, 2, 1), "0", "Fish", 63.0),
                             (D(2020, 3, 1), "0", "Fish", 66.0), (D(2020, 4, 1), "0", "Fish", 70.0),
                             (D(2020, 6, 1), "0", "Fish", 70.0),
                             (D(2020, 1, 1), "0", "Rice", 40.0), (D(2020, 1, 1), "0", "Rice", 40.0),
                             (D(2020, 2, 1), "0", "Rice", 40.0)])
    wholesale = spark.createDataFrame([(D(2020, m, 1), "0", "Fish", 45.0, T) for m in (1, 2, 3)], WHOLE)
    rows = {(r.staple, str(r.month)): r for r in chain.farmer_share_monthly(farm, basket, wholesale).collect()}
    assert set(rows) == {("Fish", "2020-01-01"), ("Rice", "2020-02-01")}
    fish = rows[("Fish", "2020-01-01")]
    assert fish.retail_price == pytest.approx(63.0)
    assert fish.farmer_share == pytest.approx(30.0 / 63.0)
    assert fish.trader_cut == pytest.approx(15.0) and fish.store_cut == pytest.approx(18.0)
    assert fish.trader_cut + fish.store_cut == pytest.approx(fish.peso_gap)
    rice = rows[("Rice", "2020-02-01")]
    assert rice.wholesale_price is None and rice.trader_cut is None and rice.is_latest
    assert fish.is_latest
    expected = quality.expected_farmer_share(farm, basket)
    assert quality.compare(chain.farmer_share_monthly(farm, basket, wholesale), expected,
                           ["month", "geo_code", "staple"],
                           ["farmgate_equivalent", "retail_price", "farmer_share"]).count() == 0


def test_moves_match_by_calendar_month_and_pass_through_is_a_ratio_of_sums(spark):
    real = spark.createDataFrame([
        ("A", D(2019, 1, 1), 100.0, 200.0), ("A", D(2020, 1, 1), 130.0, 220.0),
        ("A", D(2019, 3, 1), 100.0, 200.0), ("A", D(2020, 2, 1), 50.0, 150.0),   # no pair: 11 months apart
        ("A", D(2021, 1, 1), 100.0, 210.0),
    ], "staple string, month date, farm double, store double")
    moves = {str(r.month): r for r in chain.price_moves(real).collect()}
    assert set(moves) == {"2020-01-01", "2021-01-01"}
    assert moves["2020-01-01"].direction == "up" and moves["2020-01-01"].farm_move == 30.0
    assert moves["2021-01-01"].direction == "down"
    pt = chain.pass_through(chain.price_moves(real)).collect()[0]
    assert (pt.up_months, pt.down_months) == (1, 1)
    assert pt.up_pass_through == pytest.approx(20.0 / 30.0)
    assert pt.down_pass_through == pytest.approx(-10.0 / -30.0)


def test_threshold_is_strict(spark):
    real = spark.createDataFrame([("A", D(2019, 1, 1), 100.0, 1.0), ("A", D(2020, 1, 1), 115.0, 1.0)],
                                 "staple string, month date, farm double, store double")
    assert chain.price_moves(real, threshold=0.15).collect()[0].direction is None
