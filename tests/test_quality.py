"""Each generic check finds a planted defect and passes on clean rows."""

import datetime as dt

from pricechain.operators import quality

D = dt.date


def test_unique_and_not_null(spark):
    df = spark.createDataFrame([("a", 1, D(2020, 1, 1)), ("a", 1, D(2020, 1, 1)), ("b", None, D(2020, 1, 1))],
                               "k string, v int, m date")
    dup = quality.check_unique(df, ["k", "v", "m"], "t").collect()
    assert [(r.key, r.n) for r in dup] == [("a|1|2020-01-01", 2)]
    nulls = quality.check_not_null(df, ["k", "v"], "t").collect()
    assert [(r.column, r.nulls) for r in nulls] == [("v", 1)]
    assert quality.check_unique(df.dropDuplicates(), ["k", "v", "m"], "t").count() == 0


def test_accepted_values_and_missing(spark):
    geo = spark.createDataFrame([("national",), ("Region",), (None,)], "geo_level string")
    bad = quality.check_accepted_values(geo, "geo_level", quality.GEO_LEVELS, "geolocations").collect()
    assert [(r.value, r.n) for r in bad] == [("Region", 1)]
    expected = spark.createDataFrame([("T1",), ("T2",)], "table_id string")
    present = spark.createDataFrame([("T1",), (None,)], "table_id string")
    assert [r.table_id for r in quality.check_missing(expected, present, ["table_id"]).collect()] == ["T2"]


def test_compare_reports_sides_and_columns(spark):
    a = spark.createDataFrame([("x", 1.0), ("y", 2.0), ("z", None)], "k string, v double")
    e = spark.createDataFrame([("x", 1.0 + 1e-12), ("y", 2.5), ("w", 1.0), ("z", 3.0)], "k string, v double")
    rows = sorted((r.k, r.side, r.column) for r in quality.compare(a, e, ["k"], ["v"]).collect())
    assert rows == [("w", "mart", None), ("y", None, "v"), ("z", None, "v")]


def test_cpi_groups(spark):
    cpi = spark.createDataFrame([
        ("0 - ALL ITEMS", D(2020, 1, 1), "CALYRA"), ("0 - ALL ITEMS", D(2020, 1, 1), "CALYRA"),
        ("07 - TRANSPORT", D(2020, 1, 1), "ELSEWHERE"), ("99 - OTHER", D(2020, 1, 1), "CALYRA"),
        ("04.5 - ELECTRICITY, GAS AND OTHER FUELS", D(2020, 1, 1), "CALYRA"),
    ], "commodity string, month date, geolocation string")
    got = sorted((r.commodity, r.problem) for r in quality.check_cpi_groups(cpi).collect())
    assert got == [("0 - ALL ITEMS", "repeated month"), ("07 - TRANSPORT", "place"),
                   ("07.2.2.1 - DIESEL (ND)", "missing"), ("99 - OTHER", "unexpected")]


def test_price_jumps_use_row_order(spark):
    conformed = spark.createDataFrame([
        ("national", "RICE", D(2020, 1, 1), 10.0), ("national", "RICE", D(2020, 3, 1), 25.0),
        ("national", "RICE", D(2020, 4, 1), 20.0), ("region", "RICE", D(2020, 5, 1), 1.0),
    ], "geo_level string, commodity string, month date, price double")
    jumps = quality.check_price_jumps(conformed).collect()
    assert [(str(r.month), r.previous_price) for r in jumps] == [("2020-03-01", 10.0)]


def test_freshness(spark):
    conformed = spark.createDataFrame([("national", D(2026, 8, 1))], "geo_level string, month date")
    assert quality.check_freshness(conformed, D(2026, 11, 20)).count() == 0
    assert quality.check_freshness(conformed, D(2026, 12, 1)).count() == 1


def test_gate_blocks_only_on_errors(spark):
    empty = spark.createDataFrame([], "x int")
    one = spark.createDataFrame([(1,)], "x int")
    gate = {r.check: r for r in quality.quality_gate({"check_price_jumps": one, "check_unique_keys": empty}).collect()}
    assert gate["check_price_jumps"].failed and gate["check_price_jumps"].severity == "warn"
    assert gate["publish"].violations == 0 and not gate["publish"].failed
    gate = {r.check: r for r in quality.quality_gate({"check_unique_keys": one}).collect()}
    assert gate["publish"].failed


def test_spot_values_tolerances_and_repeats(spark):
    conformed = spark.createDataFrame([("G", "RICE", D(2020, 1, 1), 10.004), ("G", "CORN", D(2020, 1, 1), 5.0)],
                                      "geo_code string, commodity string, month date, price double")
    farm = spark.createDataFrame([("F1", 1, "calyra", "Corn", D(2020, 1, 1), 7.0)],
                                 "table_id string, snapshot_rank int, geo_label string, commodity string, "
                                 "month date, price double")
    whole = spark.createDataFrame([], "table_id string, snapshot_rank int, geo_label string, commodity string, "
                                      "month date, price double")
    cpi = spark.createDataFrame([("0 - ALL ITEMS", D(2020, 1, 1), "C1", 100.0)],
                                "commodity string, month date, table_id string, cpi double")
    labels = spark.createDataFrame([("calyra", "N")], "label string, geo_code string")
    geos = spark.createDataFrame([("N", "national")], "geo_code string, geo_level string")
    spots = spark.createDataFrame([
        ("retail", None, "G", "RICE", D(2020, 1, 1), 10.0),        # within 0.005: fine
        ("retail", None, "G", "CORN", D(2020, 1, 1), 5.1),         # differs: reported
        ("retail", None, "G", "CORN", D(2020, 1, 1), 5.1),         # repeated: reported again
        ("farmgate", "F1", "N", "Corn", D(2020, 1, 1), 7.0),       # matches through the crosswalk
        ("farmgate", "F2", "N", "Corn", D(2020, 1, 1), 7.0),       # other table: absent
        ("cpi", "C1", "N", "0 - ALL ITEMS", D(2020, 1, 1), 100.0000001),  # over 1e-9: reported
    ], "source string, table_id string, geo_code string, commodity string, month date, price double")
    got = sorted((r.source, r.table_id, r.commodity, r.actual)
                 for r in quality.check_spot_values(spots, conformed, farm, whole, cpi, labels, geos).collect())
    assert got == [("cpi", "C1", "0 - ALL ITEMS", 100.0), ("farmgate", "F2", "Corn", None),
                   ("retail", None, "CORN", 5.0), ("retail", None, "CORN", 5.0)]


def test_split_adds_up_finds_planted_errors(spark):
    shares = spark.createDataFrame([
        (D(2020, 1, 1), "G", "Rice", 1, 10.0, 20.0, 40.0, 10.0, 20.0, 30.0),   # consistent
        (D(2020, 2, 1), "G", "Rice", 1, 10.0, 21.0, 40.0, 11.0, 19.0, 30.0),   # wholesale differs
        (D(2020, 3, 1), "G", "Rice", 1, 10.0, 20.0, 40.0, 10.0, 25.0, 30.0),   # cuts do not sum
    ], "month date, geo_code string, staple string, months_in_period int, farmgate_equivalent double, "
       "wholesale_price double, retail_price double, trader_cut double, store_cut double, peso_gap double")
    wholesale = spark.createDataFrame([(D(2020, m, 1), "G", "Rice", 20.0) for m in (1, 2, 3)],
                                      "month date, geo_code string, staple string, wholesale_price double")
    got = sorted((str(r.month), r.problem) for r in quality.check_split_adds_up(shares, wholesale).collect())
    assert got == [("2020-02-01", "wholesale"), ("2020-03-01", "sum")]
