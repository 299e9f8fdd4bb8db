"""Recomputations, broken links, revision history and raw cells, on small rows made up for the tests."""

import datetime as dt
import tempfile

from pricechain.operators import proofs, quality, revisions
from pricechain.sources import landing, releases
from pricechain.sources.bodies import raw_cells
from pricechain.sources.tables import Tables
from pricechain.streaming.landing import run_landing_stream

D = dt.date


def test_verdict_recomputation_finds_a_wrong_verdict(spark):
    shares = spark.createDataFrame([
        ("national", item, month, 10.0, store) for item in ("rice", "egg")
        for month, store in ((D(2018, 1, 1), 20.0), (D(2018, 2, 1), 20.0), (D(2020, 5, 1), 25.0), (D(2020, 6, 1), 25.0))
    ], "geo_level string, staple string, month date, farmgate_equivalent double, retail_price double")
    index = spark.createDataFrame([("0 - ALL ITEMS", D(2018, 1, 1), 100.0), ("0 - ALL ITEMS", D(2020, 6, 1), 110.0)],
                                  "commodity string, month date, cpi double")
    verdicts = spark.createDataFrame([("rice", 0.5, 0.1, "suspicious"), ("egg", 0.5, 0.1, "cleared"), ("salt", 0.1, 0.1, "cleared")],
                                     "staple string, middle_change double, cpi_change double, verdict string")
    # 110 / 100 - 1 is 0.1 up to rounding, the gap grew from 10 to 15.
    rows = {r.staple: r for r in proofs.verdict_recomputation(shares, index, verdicts).collect()}
    assert {k: r.agrees for k, r in rows.items()} == {"rice": True, "egg": False, "salt": False}
    assert rows["egg"].verdict == "suspicious" and rows["salt"].verdict is None


def test_basket_change_recomputation_counts_disagreements(spark):
    conformed = spark.createDataFrame([
        ("1", "RICE", D(2019, 1, 1), 10.0), ("1", "RICE", D(2020, 1, 1), 12.0), ("1", "RICE", D(2020, 1, 1), 12.0),
        ("2", "RICE", D(2019, 1, 1), 10.0), ("2", "RICE", D(2020, 1, 1), 15.0),
        ("3", "RICE", D(2019, 1, 1), 10.0), ("3", "RICE", D(2019, 1, 1), 11.0), ("3", "RICE", D(2020, 1, 1), 15.0),
        ("1", "EGG", D(2019, 1, 1), 5.0), ("1", "EGG", D(2020, 1, 1), 6.0),
    ], "geo_code string, commodity string, month date, price double")
    staples = spark.createDataFrame([("RICE", "rice"), ("EGG", "egg")], "commodity string, staple string")
    basket = spark.createDataFrame([
        ("1", "rice", D(2020, 1, 1), 0.2), ("1", "rice", D(2020, 1, 1), 0.2), ("2", "rice", D(2020, 1, 1), 0.4),
        ("3", "rice", D(2020, 1, 1), 0.5), (None, "rice", D(2020, 1, 1), 0.9), ("1", "egg", D(2020, 1, 1), None),
    ], "geo_code string, staple string, month date, change_year double")
    rows = {r.staple: (r.compared, r.missing, r.differing, r.agrees) for r in proofs.basket_change_recomputation(conformed, staples, basket).collect()}
    assert rows == {"rice": (2, 0, 1, False), "egg": (1, 1, 0, False)}


def test_orphan_references_names_each_broken_link(spark):
    def table(columns, *rows):
        return spark.createDataFrame(list(rows), ", ".join(f"{c} string" for c in columns.split()))

    found = proofs.orphan_references(
        table("staple commodity", ("rice", "RICE"), ("egg", "Egg")), table("staple table_id", ("rice", "F1"), ("corn", "W1")),
        table("staple table_id", ("rice", "W1"), ("egg", "W1")), table("staple table_id", ("rice", "F1")),
        table("staple geo_code", ("rice", "1"), (None, "2")), table("label geo_code", ("north", "1"), ("south", "9")),
        table("geo_code", ("1",), ("2",)), table("table_id kind", ("F1", "farmgate"), ("W1", "wholesale"), ("R1", "retail")),
        table("commodity", ("RICE",), ("EGG",)), table("table_id", ("R1",), ("R2",), ("R2",)))
    assert sorted(map(tuple, found.collect())) == [
        ("exclusions.geo_code", "2"), ("farm_items.staple", "corn"), ("farm_items.table_id", "W1"), ("geo_labels.geo_code", "9"),
        ("stage_retail.table_id", "R2"), ("staples.commodity", "Egg"), ("wholesale_items.staple", "egg")]


def test_index_rebased_growth_takes_out_the_index(spark):
    growth = spark.createDataFrame([("rice", False, D(2020, 1, 1), D(2020, 12, 1), 0.32, 0.1)],
                                   "staple string, change_only boolean, now_start date, now_end date, farm_change double, store_change double")
    index = spark.createDataFrame([("0 - ALL ITEMS", D(2018, 1, 1), 100.0), ("0 - ALL ITEMS", D(2020, 3, 1), 110.0), ("07 - TRANSPORT", D(2020, 3, 1), 110.0)],
                                  "commodity string, month date, cpi double")
    rows = {r.yardstick: r for r in proofs.index_rebased_growth(growth, index).collect()}
    assert len(rows) == 4 and rows["07 - TRANSPORT"].index_change is None and rows["07.2.2.1 - DIESEL (ND)"].real_farm_change is None
    everything = rows["0 - ALL ITEMS"]
    assert abs(everything.real_farm_change - 0.2) < 1e-9 and abs(everything.real_store_change) < 1e-9


def test_revision_history_keeps_runs_of_equal_prices(spark):
    days = {5: dt.datetime(2020, 1, 1), 4: dt.datetime(2020, 2, 1), 3: dt.datetime(2020, 3, 1), 2: dt.datetime(2020, 4, 1), 1: dt.datetime(2020, 5, 1)}
    prices = {5: [1.0], 4: [1.0, 1.0], 3: [2.0, None], 2: [1.0], 1: [3.0]}
    staged = spark.createDataFrame([("T", "1", "RICE", D(2019, 1, 1), rank, days[rank], price) for rank, all_of in prices.items() for price in all_of],
                                   "table_id string, geo_code string, commodity string, month date, snapshot_rank int, released_at timestamp_ntz, price double")
    catalog = spark.createDataFrame([("T", rank, day) for rank, day in days.items()], "table_id string, snapshot_rank int, released_at timestamp_ntz")
    rows = revisions.price_revision_history([staged], catalog).orderBy("revision").collect()
    assert [(r.revision, r.price, r.valid_from, r.valid_to, r.releases) for r in rows] == [
        (0, 1.0, days[5], days[3], 2), (1, 1.0, days[2], days[1], 1), (2, 3.0, days[1], None, 1)]


def test_raw_cells_can_be_queried_by_name(spark):
    body = '"Commodity","Geolocation","2018 January","2018 Annual"\r\n"RICE, ""WELL"" MILLED","..Doña Ana",128.67,1/\r\n"RICE","....Abra",..,\r\n'
    landed = spark.createDataFrame([("T", "20200101T000000", bytearray(body.encode("latin-1")))], "table_id string, updated string, content binary")
    raw_cells(landed).createOrReplaceTempView("raw_under_test")
    rows = spark.sql("select geolocation, commodity, period, value, price from raw_under_test order by geolocation desc, period desc").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("..Doña Ana", 'RICE, "WELL" MILLED', "2018 January", "128.67", 128.67), ("..Doña Ana", 'RICE, "WELL" MILLED', "2018 Annual", "1/", None),
        ("....Abra", "RICE", "2018 January", None, None), ("....Abra", "RICE", "2018 Annual", None, None)], key=str)


def test_repeated_equal_keys_raise_no_false_alarm(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None)], "k string, v double")
    assert quality.compare(df, df, ["k"], ["v"]).count() == 0
    other = spark.createDataFrame([("a", 1.0), ("a", 2.5), ("b", None)], "k string, v double")
    assert [(r.k, r.column) for r in quality.compare(df, other, ["k"], ["v"]).collect()] == [("a", "v")]


def test_a_payload_that_arrives_before_its_listing_row_lands_later(spark, small_root):
    work = tempfile.mkdtemp(prefix="run-pending-")
    t = Tables(spark, small_root)
    all_of = releases.landed_releases(t.table_listing, t.release_payloads, t.source_tables)
    table = all_of.first()["table_id"]
    before = t.table_listing.where(~t.table_listing["id"].startswith(table))
    source = f"{small_root}/release_payloads*.parquet"
    run_landing_stream(spark, source, before, t.source_tables, f"{work}/lake", f"{work}/ckpt")
    assert landing.read_landed(spark, f"{work}/lake").where(f"table_id = '{table}'").count() == 0
    run_landing_stream(spark, source, t.table_listing, t.source_tables, f"{work}/lake", f"{work}/ckpt")
    stored = landing.read_landed(spark, f"{work}/lake").select(*all_of.columns)
    assert stored.exceptAll(all_of).count() == 0 and all_of.exceptAll(stored).count() == 0
