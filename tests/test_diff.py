"""Changes between two versions of a table, and what the newest release day changes."""

import datetime as dt

import pytest

from pricechain.operators import diff
from pricechain.plans import jobs
from pricechain.plans.build import PriceBuild

D = dt.date


@pytest.mark.parametrize("by", [None, "month"])
def test_changes_of_every_kind(spark, by):
    schema = "month date, staple string, price double, name string, released_at date"
    # Made-up rows: the same, changed by next to nothing, changed, blanked, repeated, gone and new.
    before = [(D(2025, 1, 1), "same", 1.0, "a", D(2025, 2, 1)), (D(2025, 2, 1), "close", 1.0, None, None), (D(2025, 2, 1), "price", 1.0, "a", None),
              (D(2025, 3, 1), "blank", 1.0, "a", None), (D(2025, 3, 1), "twice", 1.0, "a", None), (D(2025, 3, 1), "twice", 2.0, "b", None), (D(2025, 4, 1), "gone", 1.0, "a", None)]
    after = [(D(2025, 1, 1), "same", 1.0, "a", D(2025, 3, 1)), (D(2025, 2, 1), "close", 1.0 + 1e-12, None, None), (D(2025, 2, 1), "price", 1.1, "a", None),
             (D(2025, 3, 1), "blank", None, None, None), (D(2025, 3, 1), "twice", 3.0, "b", None), (D(2025, 3, 1), "twice", 1.0, "a", None), (D(2025, 5, 1), "new", 1.0, "a", None)]
    old, new = (spark.createDataFrame(rows, schema) for rows in (before, after))
    assert sorted(map(tuple, diff.table_changes(old, new, ["month", "staple"], by).collect())) == [
        ("2025-02-01|price", "changed", ["price"]), ("2025-03-01|blank", "changed", ["name", "price"]), ("2025-03-01|twice", "changed", ["price"]),
        ("2025-04-01|gone", "removed", []), ("2025-05-01|new", "added", [])]
    assert sorted(diff.unlike_ranges(old, new, "month")) == [D(2025, month, 1) for month in (2, 3, 4, 5)]


def test_the_newest_day_changes_the_marts(spark, small_root):
    rows = jobs.publication_diff(spark, small_root).collect()
    assert len(rows) == len({(row.mart, row.key) for row in rows})
    days = sorted({row.released_at.date() for row in PriceBuild(spark, small_root).catalog.collect()})
    stood = {day: {} for day in days[-2:]}
    for row in jobs.verdict_history(spark, small_root).collect():
        if row.as_of in stood:
            stood[row.as_of][row.staple] = row.verdict
    before, after = stood.values()
    verdicts = {row.key for row in rows if row.mart == "build_food_verdicts" and "verdict" in row.columns}
    assert verdicts == {item for item in before.keys() & after.keys() if before[item] != after[item]}
    gone = {(row.key, row.change) for row in rows if row.mart == "build_food_verdicts" and row.change != "changed"}
    assert gone == {(item, "added") for item in after.keys() - before} | {(item, "removed") for item in before.keys() - after}

    old = {(r.month, r.geo_code, r.staple) for r in PriceBuild(spark, small_root, before=days[-1]).farmer_share_monthly.collect()}
    new = {(r.month, r.geo_code, r.staple) for r in PriceBuild(spark, small_root).farmer_share_monthly.collect()}
    moved = {tuple(row.key.split("|")): row.change for row in rows if row.mart == "build_farmer_share_monthly" and row.change != "changed"}
    assert moved == {(str(month), *rest): "added" for month, *rest in new - old} | {(str(month), *rest): "removed" for month, *rest in old - new}
