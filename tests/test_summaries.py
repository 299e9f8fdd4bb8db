"""Hand-worked cases of the split, rounding, basket and headline summaries."""

import datetime as dt

import pytest

from pricechain.operators import seasonal, summaries, timeseries

D = dt.date

SHARE_SCHEMA = ("month date, geo_code string, staple string, months_in_period int, farmgate_equivalent double, "
                "retail_price double, wholesale_price double, farmer_share double, trader_cut double, "
                "store_cut double, peso_gap double, is_latest boolean, geo_level string, unit string")


def share(month, staple, farm, retail, wholesale, latest=True, geo="000000000", months=1, unit="kg"):
    trader = None if wholesale is None else wholesale - farm
    store = None if wholesale is None else retail - wholesale
    return (month, geo, staple, months, farm, retail, wholesale, farm / retail, trader, store, retail - farm,
            latest, "national" if geo == "000000000" else "region", unit)


def test_latest_split_cases(spark):
    shares = spark.createDataFrame([
        share(D(2025, 1, 1), "Rice", 39.02, 107.82, 65.33),
        share(D(2025, 1, 1), "Onion", 50.0, 40.0, 45.0),
        share(D(2025, 1, 1), "Corn", 20.0, 50.0, None),
        share(D(2024, 1, 1), "Rice", 10.0, 100.0, 20.0, latest=False),
    ], SHARE_SCHEMA)
    rows = {r.staple: r for r in summaries.latest_split(shares).collect()}
    assert round(rows["Rice"].farmer, 2) == 36.19
    assert round(rows["Rice"].traders, 2) == 24.40
    assert round(rows["Rice"].stores, 2) == 39.41
    assert (rows["Onion"].farmer, rows["Onion"].rest, rows["Onion"].traders, rows["Onion"].stores) == (125.0, 0.0, 0.0, 0.0)
    assert rows["Corn"].traders is None and rows["Corn"].stores is None
    assert [rows[s].rank for s in ("Rice", "Corn", "Onion")] == [1, 2, 3]


def test_typical_split_of_two_items(spark):
    shares = spark.createDataFrame([
        share(D(2025, 1, 1), "Rice", 39.02, 107.82, 65.33),
        share(D(2025, 1, 1), "Milled", 20.84 / 0.63, 50.10, 45.0),
    ], SHARE_SCHEMA)
    typical = summaries.typical_split(summaries.latest_split(shares)).collect()[0]
    assert (round(typical.farmer, 2), round(typical.traders, 2), round(typical.stores, 2), typical.items) == \
        (51.11, 24.10, 24.79, 2)


@pytest.mark.parametrize("parts, expected", [((33.4, 33.3, 33.3), [34, 33, 33]),
                                             ((44.5, 22.6, 32.9), None)])
def test_largest_remainder(spark, parts, expected):
    typical = spark.createDataFrame([("g", *parts, 3)], "geo_code string, farmer double, traders double, "
                                                         "stores double, items long")
    rows = summaries.rounded_split(typical).collect()
    wholes = [r.whole for r in sorted(rows, key=lambda r: ("farmer", "traders", "stores").index(r.part))]
    assert sum(wholes) == round(sum(parts))
    if expected:
        assert wholes == expected


def test_median_parts_skip_nulls(spark):
    verdicts = spark.createDataFrame([(v, v, v, v) for v in (-2.5, 15.0, 20.0, None)],
                                     "trader_part_then double, trader_part_now double, store_part_then double, "
                                     "store_part_now double")
    assert summaries.median_parts(verdicts).collect()[0].trader_part_then == 15.0


def test_growth_lead_rounds_whole_percents(spark):
    growth = spark.createDataFrame([("A", 0.404, 0.402), ("B", 0.10, 0.30), ("C", 0.10, 0.20)],
                                   "staple string, farm_change double, store_change double")
    rows = {r.staple: r for r in summaries.growth_lead(growth).collect()}
    assert rows["A"].outran is False
    assert [rows[s].rank for s in ("B", "C", "A")] == [1, 2, 3]


def test_move_asymmetry_needs_months_both_ways(spark):
    verdicts = spark.createDataFrame([("A", 5, 1.0, 0, None), ("B", 6, 1.2, 6, 0.5), ("C", 7, 0.8, 9, 0.9)],
                                     "staple string, up_months long, up_pass_through double, down_months long, "
                                     "down_pass_through double")
    rows = {r.staple: r for r in summaries.move_asymmetry(verdicts).collect()}
    assert set(rows) == {"B", "C"}
    assert rows["B"].up == 12.0 and rows["B"].slower_down == 1
    assert rows["C"].median_down == pytest.approx(7.0)


def test_basket_receipt_rounds_parts(spark):
    shares = spark.createDataFrame([share(D(2025, 6, 1), "Milled rice", 82.68, 82.68 + 5.28 + 21.60,
                                          82.68 + 5.28)], SHARE_SCHEMA)
    choices = summaries.basket_choices(shares)
    receipts = {(r.basket, r.line): r for r in summaries.basket_receipts(shares, choices).collect()}
    line = receipts[("default", "Rice, 1 kg")]
    assert (line.farmer, line.traders, line.stores, line.pay) == (83, 5, 22, 110)
    total = receipts[("default", "Total")]
    assert total.pay == 110 and total.month is None
    assert total.month_spend == pytest.approx((5 + 22) * 52 / 12)
    assert ("Milled rice", "Rice, 1 kg") in receipts


def test_basket_choices_order(spark):
    shares = spark.createDataFrame([
        share(D(2025, 6, 1), "Zucchini", 1.0, 3.0, 2.0), share(D(2025, 6, 1), "Apple", 1.0, 3.0, 2.0, unit="pc"),
        share(D(2025, 6, 1), "Milkfish", 1.0, 3.0, 2.0), share(D(2025, 6, 1), "Beet", 1.0, 3.0, None)],
        SHARE_SCHEMA)
    rows = [(r.position, r.staple, r.line) for r in summaries.basket_choices(shares).orderBy("position").collect()]
    assert rows[:5] == [(1, "Milled rice", "Rice, 1 kg"), (2, "Milkfish", "Milkfish, 1 kg"),
                        (3, "Tomato", "Tomato, 1 kg"), (4, "Red onion", "Red onion, 1/2 kg"), (5, "Chicken egg", "Eggs, 12")]
    assert rows[5:] == [(6, "Apple", "Apple, 1 piece"), (7, "Zucchini", "Zucchini, 1 kg")]


def test_newest_move(spark):
    def rows(pairs):
        out = []
        for staple, before, now, months in pairs:
            out.append(share(D(2025, 5, 1), staple, before, 1.0, None, months=months))
            out.append(share(D(2025, 6, 1), staple, now, 1.0, None, months=months))
        return spark.createDataFrame(out, SHARE_SCHEMA)

    moved = summaries.newest_move(rows([("A", 0.40, 0.35, 1), ("B", 0.20, 0.28, 1), ("Q", 0.10, 0.90, 3)])).collect()
    assert [(r.staple, r.before, r.now) for r in moved] == [("B", 20, 28)]
    assert summaries.newest_move(rows([("A", 0.401, 0.398, 1)])).collect() == []


def test_rebase_series(spark):
    shares = spark.createDataFrame([
        share(D(2018, 1, 1), "A", 100.0, 200.0, None), share(D(2018, 2, 1), "A", 120.0, 200.0, None),
        share(D(2019, 1, 1), "A", 132.0, 200.0, None)], SHARE_SCHEMA)
    rows = {(r.line, str(r.month)): r for r in timeseries.rebase_series(shares).collect()}
    assert rows[("farm", "2019-01-01")].change == pytest.approx(0.2)
    assert ("wholesale", "2019-01-01") not in rows


def test_season_reading_examples(spark):
    schema = ("staple string, calendar_month int, years_used long, ratio_low double, ratio_median double, "
              "ratio_high double, swing double, price_level double, usual_low double, usual_median double, "
              "usual_high double, latest_month date, recent_month date, recent_price double, unit string")

    def baseline(price, swing):
        return spark.createDataFrame([
            ("A", 6, 5, 0.9, 1.0, 1.1, swing, 100.0, 105.0, 115.0, 125.0, D(2025, 6, 1), D(2025, 6, 1), price, "kg"),
            ("A", 7, 5, 0.9, 0.95, 1.1, swing, 100.0, 95.0, 100.0, 110.0, D(2025, 6, 1), D(2024, 7, 1), 99.0, "kg"),
        ], schema)

    assert seasonal.season_reading(baseline(140.0, 0.3)).collect()[0].reading == "higher"
    row = seasonal.season_reading(baseline(125.3, 0.3)).collect()[0]
    assert (row.reading, row.cheapest, row.dearest, row.seasonal) == ("usual", 7, 6, True)
    flat = seasonal.season_reading(baseline(140.0, 0.02)).collect()[0]
    assert (flat.seasonal, flat.reading, flat.cheapest) == (False, None, None)
