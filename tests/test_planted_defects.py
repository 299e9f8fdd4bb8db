"""Each data check reports the defect planted for it, and nothing else."""

import datetime as dt

from pricechain.operators import quality

D = dt.date


def test_unmapped_labels_of_every_kind(spark):
    retail = spark.createDataFrame([("R1", "ABRA", 1), ("R1", "Atlantis", 1), ("R1", "Gone since", 2), ("R1", None, 1)],
                                   "table_id string, geolocation string, snapshot_rank int")
    staged = "table_id string, geo_label string, commodity string, snapshot_rank int"
    farm = spark.createDataFrame([("F1", "Abra", "Corn", 1), ("F1", "Farm nowhere", "Corn", 1), ("F1", "Abra", "Garlic", 2)], staged)
    wholesale = spark.createDataFrame([("W1", "Abra", "Corn", 1), ("W1", "Market nowhere", "Corn", 1)], staged)
    places = spark.createDataFrame([("01", "Abra", None), ("02", "Apayao", "01"), ("03", "Bicol", "99")],
                                   "geo_code string, geolocation string, region_code string")
    labels = spark.createDataFrame([("Abra", "01")], "label string, geo_code string")
    farm_items = spark.createDataFrame([("F1", "Corn"), ("F1", "Garlic")], "table_id string, farmgate_commodity string")
    wholesale_items = spark.createDataFrame([("W1", "Corn"), ("W1", "Ginger"), ("W1", None)], "table_id string, wholesale_commodity string")
    found = quality.check_unmapped_labels(retail, farm, wholesale, places, labels, farm_items, wholesale_items)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("retail_geolocation", "R1", "Atlantis"), ("farmgate_label", "F1", "Farm nowhere"), ("wholesale_label", "W1", "Market nowhere"),
        ("farmgate_commodity", "F1", "Garlic"), ("wholesale_commodity", "W1", "Ginger"), ("region_code", None, "99")], key=str)


def test_expected_tables_and_commodities(spark):
    tables = spark.createDataFrame([("R1", "retail"), ("R2", "retail"), ("F1", "farmgate"), ("W1", "wholesale"), ("C1", "cpi")],
                                   "table_id string, kind string")
    staged = "table_id string, commodity string, snapshot_rank int"
    retail = spark.createDataFrame([("R1", "Rice", 1), ("R2", "Rice", 2)], staged)
    farm, wholesale = (spark.createDataFrame([(table, "Corn", 1)], staged) for table in ("F1", "W1"))
    farm_items = spark.createDataFrame([("F1", "Corn"), ("F1", "Garlic")], "table_id string, farmgate_commodity string")
    found = quality.check_expected_present(tables, retail, farm, wholesale, farm.limit(0), farm_items)
    assert sorted(map(tuple, found.collect())) == [("cpi_table", "C1", "C1"), ("farmgate_commodity", "F1", "Garlic"), ("retail_table", "R2", "R2")]


def test_basket_misses_an_item_in_a_covered_month(spark):
    covered = spark.createDataFrame([("national", D(2025, 1, 1)), ("national", D(2025, 2, 1)), ("region", D(2025, 3, 1))], "geo_level string, month date")
    staples = spark.createDataFrame([("Rice",), ("Fish",)], "staple string")
    basket = spark.createDataFrame([("national", D(2025, 1, 1), "Rice"), ("national", D(2025, 1, 1), "Fish"), ("national", D(2025, 2, 1), "Rice"),
                                    ("region", D(2025, 2, 1), "Fish")], "geo_level string, month date, staple string")
    assert [tuple(r) for r in quality.check_basket_complete(covered, staples, basket).collect()] == [(D(2025, 2, 1), "Fish")]


def test_prices_and_gaps_above_zero_and_shares_up_to_one(spark):
    prices = spark.createDataFrame([("RICE", "01", D(2025, 1, 1), p) for p in (0.0, -1.0, 0.01, None)],
                                   "commodity string, geo_code string, month date, price double")
    verdicts = spark.createDataFrame([("A", 0.0), ("B", 2.0), ("C", None)], "staple string, middle_then double")
    found = quality.check_positive_prices(prices, verdicts).collect()
    assert sorted((r.kind, r.staple or r.commodity, r.value) for r in found) == [("middle_then", "A", 0.0), ("price", "RICE", -1.0), ("price", "RICE", 0.0)]
    shares = spark.createDataFrame([(D(2025, 1, 1), "01", "A", s) for s in (0.0, 0.5, 1.0, 1.01, None)],
                                   "month date, geo_code string, staple string, farmer_share double")
    assert sorted(r.farmer_share for r in quality.check_share_above_one(shares).collect()) == [0.0, 1.01]


def test_seasonal_years_and_bands(spark):
    ratios = [("sound", 2024, 1.0)] * 12 + [("short", 2024, 1.0)] * 11 + [("high", 2024, 1.1)] * 12
    index = spark.createDataFrame(ratios, "staple string, year int, ratio double")
    baseline = spark.createDataFrame([
        ("sound", 1, 5, 0.9, 1.0, 1.1), ("crossed", 1, 5, 1.0, 0.9, 1.1), ("empty", 1, 5, None, 1.0, 1.1), ("twice", 2, 5, 0.9, 1.0, 1.1),
        ("twice", 2, 5, 0.9, 1.0, 1.1), ("thin", 3, 4, 0.9, 1.0, 1.1), ("thirteen", 13, 5, 0.9, 1.0, 1.1),
        *(("many", m % 12 + 1, 5, 0.9, 1.0, 1.1) for m in range(13)),
    ], "staple string, calendar_month int, years_used long, ratio_low double, ratio_median double, ratio_high double")
    found = {(r.staple, r.problem) for r in quality.check_seasonal(index, baseline).collect()}
    assert found == {("short", "year"), ("high", "year"), ("crossed", "order"), ("empty", "order"), ("twice", "duplicate"),
                     ("thin", "range"), ("thirteen", "range"), ("many", "duplicate"), ("many", "months")}
