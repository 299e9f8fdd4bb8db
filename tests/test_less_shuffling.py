"""What moves between tasks: prices once, and only those that a result needs."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from pricechain.operators import diff, history, quality, revisions, staging, timeseries
from pricechain.plans.build import PriceBuild
from pricechain.sources import bodies
from pricechain.sources.models import ModelStore
from pricechain.sources.panels import ReleasePanels

SERIES = "geo_code string, staple string, month date"


def _shuffles(df):
    return re.findall(r"Exchange (hashpartitioning\(.*)", df._jdf.queryExecution().executedPlan().toString())


def _drops_other_places_first(df):
    return re.search(r"Join LeftSemi, \(geo_code#\d+ = geo_code#\d+\), rightHint=\(strategy=broadcast\)", df._jdf.queryExecution().optimizedPlan().toString())


def test_readers_of_basket_prices_store_and_compare_nothing(spark, small_root, monkeypatch):
    stored, materialize = set(), ModelStore.materialize
    monkeypatch.setattr(ModelStore, "materialize", lambda self, name, build: stored.add(name) or materialize(self, name, build))
    found = PriceBuild(spark, small_root).check_basket_complete
    assert stored <= {"catalog", "conform_retail"}
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_growth_stores_no_prices_that_only_some_models_read(spark, small_root, monkeypatch):
    stored, materialize = set(), ModelStore.materialize
    monkeypatch.setattr(ModelStore, "materialize", lambda self, name, build: stored.add(name) or materialize(self, name, build))
    assert PriceBuild(spark, small_root).index_rebased_growth.columns
    assert "growth_since_base" in stored and "conform_retail" not in stored


def test_growth_is_checked_with_the_newest_releases_alone(spark, small_root, tmp_path):
    root = tmp_path / "a source of its own"
    root.symlink_to(small_root)
    build = PriceBuild(spark, str(root))
    assert build.reconcile_growth.columns
    parsed = ReleasePanels(spark, str(root)).listed("retail").join(build.catalog, ["payload_id"])
    assert {row.snapshot_rank for row in parsed.collect()} == {1}


def test_bodies_stay_where_they_are_when_all_cells_are_read(spark, small_root):
    cells = PriceBuild(spark, small_root).raw_cells
    assert re.search(r"Join Inner, \(payload_id#\d+L = payload_id#\d+L\), rightHint=\(strategy=broadcast\)", cells._jdf.queryExecution().optimizedPlan().toString())


def test_cells_of_a_line_are_stored_together(spark, tmp_path):
    # A made-up release: two places and two months.
    text = '"Geolocation","Commodity","2018 January","2018 February"\r\n"PLACE","ITEM",1.00,..\n"..OTHER","ITEM",,3.5\n'
    kept = spark.createDataFrame([(1, "T", "20200101T000000", 1, dt.datetime(2020, 1, 1), "retail", text)], "payload_id long, table_id string, updated string, snapshot_rank int, released_at timestamp_ntz, kind string, text string"), len(text)
    lines = staging.retail_lines(kept)
    january, february = dt.date(2018, 1, 1), dt.date(2018, 2, 1)
    assert sorted((row.geolocation, [tuple(cell) for cell in row.cells]) for row in lines.collect()) == [
        ("OTHER", [(january, None), (february, 3.5)]), ("PLACE", [(january, 1.0), (february, None)])]
    assert sorted((row.geolocation, row.month, row.price or 0) for row in staging.long_cells(lines).collect()) == [
        ("OTHER", january, 0), ("OTHER", february, 3.5), ("PLACE", january, 1.0), ("PLACE", february, 0)]


def test_repeated_months_are_looked_for_in_doubtful_series_only(spark):
    months = [dt.date(1950 + n // 12, n % 12 + 1, 1) for n in range(600)]
    rows = [("long", month) for month in months] + [("sound", month) for month in months[:200]] + [(None, months[0]), (None, months[0]), ("empty", None), ("empty", None)]
    prices = spark.createDataFrame(rows, "staple string, month date")
    doubtful = quality.doubtful_series(prices, ["staple"])
    assert {row.staple for row in doubtful.collect()} == {"long", None, "empty"}
    found = quality.check_unique(quality.of_series(prices, doubtful), ["staple", "month"], "t")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, quality.check_unique(prices, ["staple", "month"], "t").collect())) != []


def test_comparisons_of_basket_prices_share_a_shuffle(spark, small_root):
    by = [keys for keys in _shuffles(PriceBuild(spark, small_root).basket_prices) if "staple" in keys]
    assert len(by) == 1


def test_periods_are_aligned_with_prices_of_their_places_only(spark):
    periods = spark.createDataFrame([("A", "rice", dt.date(2020, 1, 1), 1)], f"{SERIES}, months_in_period int")
    prices = spark.createDataFrame([(place, "rice", dt.date(2020, 1, 1), 5.0, 1) for place in "AB"], f"{SERIES}, price double, released int")
    aligned = timeseries.align_periods(periods, prices, ["geo_code", "staple"], "price", "released")
    assert [(row.geo_code, row.price) for row in aligned.collect()] == [("A", 5.0)]
    assert _drops_other_places_first(aligned)


def test_lineage_looks_at_prices_of_published_places_only(spark):
    month = dt.date(2020, 1, 1)
    shares = spark.createDataFrame([("A", "rice", month, 1, None)], f"{SERIES}, months_in_period int, wholesale_price double")
    prices = spark.createDataFrame([("A", "rice", month, 7), ("B", "rice", month, 8)], f"{SERIES}, payload_id bigint")
    lineage = history.release_lineage(shares, prices, prices, prices)
    assert [(row.farm_payload_id, row.store_payload_ids, row.wholesale_payload_id) for row in lineage.collect()] == [(7, [7], None)]
    assert _drops_other_places_first(lineage)


def test_price_history_moves_prices_once(spark):
    staged = spark.createDataFrame([("T", "1", "RICE", dt.date(2020, 1, 1), 1, dt.datetime(2020, 2, 1), 5.0)], "table_id string, geo_code string, commodity string, month date, snapshot_rank int, released_at timestamp_ntz, price double")
    releases = spark.createDataFrame([], "table_id string, snapshot_rank int, released_at timestamp_ntz")
    runs = revisions.price_revision_history([staged], releases, 3)
    assert len([keys for keys in _shuffles(runs) if "commodity" in keys]) == 1


def test_lags_move_each_series_once(spark):
    farm = spark.createDataFrame([("A", "rice", dt.date(2020, 1, 1), 2.0, 1)], f"{SERIES}, farmgate_equivalent double, months_in_period int")
    store = spark.createDataFrame([("A", "rice", dt.date(2020, 1, 1), 2.0)], f"{SERIES}, price double")
    assert len([keys for keys in _shuffles(timeseries.store_price_lag(farm, store)) if "staple" in keys]) == 1


def test_versions_are_compared_by_rows_that_moved_before_they_were_listed(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 3.0)], "staple string, price double")
    changes = diff.table_changes(rows, rows.where("price != 2"), ["staple"])
    shuffles = _shuffles(changes)
    assert len(shuffles) == 2 and all("REPARTITION_BY_COL" in keys for keys in shuffles)
    assert [tuple(row) for row in changes.collect()] == [("a", "changed", ["price"])]


def test_small_bodies_stay_whole_and_large_ones_are_spread(spark):
    # Made-up bodies: nine small ones and a large one.
    text = '"Geolocation","Commodity","2018 January"\n' + '"PLACE","ITEM",1.00\n' * 500
    rows = spark.range(10).select(F.col("id").alias("payload_id"), F.lit("T").alias("table_id"), F.lit(1).alias("snapshot_rank"), F.lit(None).alias("released_at"),
                                  F.lit("retail").alias("kind"), F.when(F.col("id") < 9, F.lit(text)).otherwise(F.lit(text * 4)).alias("text"))
    lines = bodies.body_lines(rows, 8, task_bytes=len(text))
    tasks = {row.payload_id: row.tasks for row in lines.select("payload_id", F.spark_partition_id().alias("task")).groupBy("payload_id").agg(F.count_distinct("task").alias("tasks")).collect()}
    assert tasks == {**dict.fromkeys(range(9), 1), 9: 4}


@pytest.mark.parametrize("line", ['"A ""B"", C","D",1.0,,..,', "1,2,", '"A",1,"B, C"', 'A"B,1', '5",1'])
def test_first_cells_of_a_line(spark, line):
    # Made-up lines, with quotes in odd places.
    first, cells = spark.createDataFrame([(line,)], "line string").selectExpr(bodies.first_cells_sql("line"), bodies.split_cells_sql("line")).first()
    assert first == cells[:len(first)] != []


@pytest.mark.parametrize("line, cells", [
    ('"A ""B"", C","D",1.0,,..,', ['A "B", C', "D", "1.0", "", "..", ""]),
    ("1,2,", ["1", "2", ""]), ("", [""]), ('"A",1,"B, C"', ["A", "1", "B, C"]), ('A"B,1', ['A"B', "1"]), ('5",1', ['5"', "1"]),
])
def test_cells_of_a_line(spark, line, cells):
    # Made-up lines, with quotes in odd places.
    assert spark.createDataFrame([(line,)], "line string").selectExpr(bodies.split_cells_sql("line")).first()[0] == cells
