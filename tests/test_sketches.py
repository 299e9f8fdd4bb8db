"""Quantiles from merged sketches against exact ones."""

import datetime as dt
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from pricechain.operators.sketches import RANK_ERROR, SPREAD, merged_spread, monthly_sketches
from pricechain.plans import jobs
from pricechain.plans.build import PriceBuild
from pricechain.sources import panels


def _close(row, values, error=RANK_ERROR):
    """Whether each quantile's rank among the sorted values is as asked for; equal values share a range of ranks."""
    n = len(values)
    slack = error + 1 / n
    return row.prices == n and all(
        bisect_left(values, row[name]) / n - slack <= rank <= bisect_right(values, row[name]) / n + slack for name, rank in SPREAD.items())


def test_merged_sketches_keep_the_stated_rank_error(spark):
    # Made-up prices: 300,000 of them, in 60 months of very unlike sizes, half of them whole numbers that repeat.
    price = F.when(F.col("id") % 2 == 0, F.round(F.exp(5 * F.rand(1)))).otherwise(F.exp(5 * F.rand(2)))
    panel = spark.range(300_000, numPartitions=8).select(
        F.lit("t").alias("table_id"), F.lit("u").alias("updated"), F.lit("Rice").alias("commodity"), F.lit("province").alias("geo_level"),
        F.add_months(F.lit(dt.date(2020, 1, 1)), F.sqrt(F.col("id") % 3600).cast("int")).alias("month"), price.alias("price")).cache()
    found = merged_spread(monthly_sketches(panel), ["commodity"]).collect()
    assert len(found) == 1 and _close(found[0], sorted(row.price for row in panel.select("price").collect()))


def test_few_prices_are_exact_and_odd_rows_do_not_count(spark):
    month = dt.date(2025, 1, 1)
    rows = [("t", "u", "Rice", month, "province", float(price)) for price in range(1, 12)]
    rows += [("t", "u", "Rice", month, "province", None), ("t", "u", "Rice", None, "province", 99.0), ("t", "u", "Rice", month, "national", 99.0)]
    panel = spark.createDataFrame(rows, "table_id string, updated string, commodity string, month date, geo_level string, price double")
    assert [(row.prices, row.median) for row in merged_spread(monthly_sketches(panel), ["commodity"]).collect()] == [(11, 6.0)]
    assert merged_spread(monthly_sketches(panel.limit(0)), ["commodity"]).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_yearly_spread_matches_all_prices(spark, data_dir, folder, monkeypatch):
    root = str(data_dir / folder)
    exact = {}
    cells = PriceBuild(spark, root).stage_retail.where("snapshot_rank = 1 and geo_level = 'province' and price is not null")
    for commodity, year, price in cells.select("commodity", F.year("month"), "price").toLocalIterator():
        exact.setdefault((commodity, year), []).append(price)
    found = {(row.commodity, row.year): row for row in jobs.yearly_price_spread(spark, root).collect()}
    assert found.keys() == exact.keys() and exact
    assert all(_close(found[key], sorted(values)) for key, values in exact.items())
    # A second call reads the stored sketches.
    monkeypatch.setattr(panels.sketches, "monthly_sketches", None)
    assert jobs.yearly_price_spread(spark, root).count() == len(exact)
