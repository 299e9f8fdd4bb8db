"""Checks that share one pass over the staged retail panel."""

import datetime as dt

from pricechain.operators import quality


def test_counts_tell_what_the_panel_does(spark):
    month = dt.date(2025, 1, 1)
    # Made-up cells with nulls in every column and an unknown level.
    rows = [("t", 1, "A", "province", "Rice", month, month, 1.0), ("t", 1, "A", "province", None, month, None, None), ("t", 2, "A", "province", "Rice", month, month, 1.0),
            ("t", 2, "A", "province", "Corn", month, month, 2.0), ("t", 2, "B", "town", "Corn", None, month, 2.0), ("t", 2, "B", "town", "Rice", month, month, None),
            (None, 1, None, None, "Rice", month, month, 1.0)]
    panel = spark.createDataFrame(rows, "table_id string, snapshot_rank int, geolocation string, geo_level string, commodity string, month date, released_at date, price double")
    counts, none = quality.retail_counts(panel), spark.createDataFrame([], "geo_level string, unit string, geo_code string")
    shares = spark.createDataFrame([], ", ".join(f"{c} string" for c in ("month", "geo_code", "staple", "farmgate_price", "retail_price", "farmer_share")))
    required = set(map(tuple, quality.check_required_fields(counts, none, shares).collect()))
    assert required == set(map(tuple, quality.check_not_null(panel, quality.RETAIL_REQUIRED, "stage_retail").collect())) and len(required) == 5
    assert list(map(tuple, quality.check_accepted(none, none, counts).collect())) == [("stage_retail", "geo_level", "town", 2)]
    assert list(map(tuple, quality.check_fill_drop(counts).collect())) == [("t", 1, 3)]
    assert quality.check_required_fields(quality.retail_counts(panel.limit(0)), none, shares).isEmpty()
