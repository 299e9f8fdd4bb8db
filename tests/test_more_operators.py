"""Release revisions, exclusion rules, seasonal bands and basket lags on hand-built rows."""

import datetime as dt
import statistics

import pytest

from pricechain.operators import conform, revisions, seasonal

D = dt.date


def test_release_revisions(spark):
    staged = spark.createDataFrame([
        ("T", 1, "A", "x", D(2020, 1, 1), 1.0), ("T", 2, "A", "x", D(2020, 1, 1), 1.0),     # same: no row
        ("T", 1, "A", "x", D(2020, 2, 1), 2.0), ("T", 2, "A", "x", D(2020, 2, 1), 1.5),     # revised
        ("T", 1, "A", "x", D(2020, 3, 1), 3.0),                                             # added (new key)
        ("T", 1, "A", "x", D(2020, 4, 1), 4.0), ("T", 2, "A", "x", D(2020, 4, 1), None),    # added (filled)
        ("T", 1, "A", "x", D(2020, 5, 1), None), ("T", 2, "A", "x", D(2020, 5, 1), 5.0),    # blanked
        ("T", 2, "A", "x", D(2020, 6, 1), 6.0),                                             # blanked (gone)
        ("T", 1, "A", "x", D(2020, 7, 1), 7.0), ("T", 1, "A", "x", D(2020, 7, 1), 7.0),     # duplicate
        ("T", 2, "A", "x", D(2020, 7, 1), 7.0),
        ("T", 1, "A", "x", D(2020, 8, 1), None),                                            # null only: no row
    ], "table_id string, snapshot_rank int, geolocation string, commodity string, month date, price double")
    got = {str(r.month): (r.change, r.previous_price, r.latest_price)
           for r in revisions.release_revisions(staged).collect()}
    assert got == {
        "2020-02-01": ("revised", 1.5, 2.0), "2020-03-01": ("added", None, 3.0),
        "2020-04-01": ("added", None, 4.0), "2020-05-01": ("blanked", 5.0, None),
        "2020-06-01": ("blanked", 6.0, None), "2020-07-01": ("duplicate", None, None),
    }


def test_exclusions_by_month_and_for_all_months(spark):
    rows = spark.createDataFrame([
        (D(2020, 1, 1), "G1", "Corn", 1.0), (D(2020, 2, 1), "G1", "Corn", 2.0),
        (D(2020, 1, 1), "G2", "Corn", 3.0), (D(2020, 1, 1), "G1", "Rice", 4.0),
    ], "month date, geo_code string, staple string, farmgate_price double")
    rules = spark.createDataFrame([("G1", "Corn", D(2020, 2, 1), "survey error"), ("G2", "Corn", None, "units")],
                                  "geo_code string, staple string, month date, reason string")
    kept = sorted((r.geo_code, r.staple, str(r.month)) for r in conform.apply_exclusions(rows, rules).collect())
    assert kept == [("G1", "Corn", "2020-01-01"), ("G1", "Rice", "2020-01-01")]
    audit = sorted((r.geo_code, str(r.rule_month), r.reason) for r in conform.exclusion_audit(rows, rules).collect())
    assert audit == [("G1", "2020-02-01", "survey error"), ("G2", "None", "units")]


def test_seasonal_band_against_brute_force(spark):
    import random
    rng = random.Random(7)
    index_rows = [("A", y, m, 1.0, rng.uniform(0.8, 1.2)) for y in range(2012, 2019) for m in range(1, 13)]
    index_rows += [("B", y, 1, 1.0, 1.0 + 0.01 * y) for y in range(2012, 2016)]   # only 4 years: dropped
    index = spark.createDataFrame(index_rows, "staple string, year int, calendar_month int, price double, ratio double")
    band = {(r.staple, r.calendar_month): r for r in seasonal.seasonal_band(index).collect()}
    assert ("B", 1) not in band
    medians = []
    for m in range(1, 13):
        values = sorted(r[4] for r in index_rows if r[0] == "A" and r[2] == m)
        row = band[("A", m)]
        assert row.years_used == len(values) == 7
        assert (row.ratio_low, row.ratio_high) == (values[1], values[-2])
        assert row.ratio_median == pytest.approx(statistics.median(values))
        medians.append(statistics.median(values))
    assert band[("A", 1)].swing == pytest.approx(max(medians) - min(medians))
    approx = {(r.staple, r.calendar_month): r for r in seasonal.approx_seasonal_band(index).collect()}
    for m in range(1, 13):
        values = sorted(r[4] for r in index_rows if r[0] == "A" and r[2] == m)
        assert values[0] <= approx[("A", m)].ratio_low <= values[2]
        assert values[2] <= approx[("A", m)].ratio_median <= values[4]
        assert values[-3] <= approx[("A", m)].ratio_high <= values[-1]


def test_basket_lags_are_calendar_exact(spark):
    conformed = spark.createDataFrame([
        (D(2020, 1, 1), "G", "Place", "region", "Grp", "RICE", 10.0, None),
        (D(2020, 3, 1), "G", "Place", "region", "Grp", "RICE", 12.0, None),
        (D(2021, 1, 1), "G", "Place", "region", "Grp", "RICE", 11.0, None),
        (D(2021, 1, 1), "N", "Nation", "national", "Grp", "RICE", 10.0, None),
        (D(2021, 2, 1), None, None, "region", "Grp", "RICE", 5.0, None),
    ], "month date, geo_code string, geolocation string, geo_level string, commodity_group string, "
       "commodity string, price double, released_at timestamp_ntz")
    staples = spark.createDataFrame([("Rice", "Cereal", "kg", "RICE")], "staple string, category string, "
                                                                        "unit string, commodity string")
    geos = spark.createDataFrame([("G", "Place", "region", "N"), ("N", "Nation", "national", None)],
                                 "geo_code string, geolocation string, geo_level string, region_code string")
    rows = {(r.geo_code, str(r.month)): r for r in conform.basket_prices(conformed, staples, geos).collect()}
    march = rows[("G", "2020-03-01")]
    assert march.price_month_ago is None and march.change_month is None
    jan = rows[("G", "2021-01-01")]
    assert jan.price_year_ago == 10.0 and jan.change_year == pytest.approx(0.1)
    assert jan.national_price == 10.0 and jan.vs_national == pytest.approx(0.1) and jan.region_code == "N"
    assert rows[(None, "2021-02-01")].price_month_ago is None
