"""Declared rules, squeezed farmers and proposed exclusions; and recomputations that find what was changed."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from pricechain.operators import quality, review
from pricechain.plans import jobs
from pricechain.plans.build import PriceBuild


def _year_before(month):
    return month.replace(year=month.year - 1)


def _later(month, months):
    index = month.year * 12 + month.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


def test_each_broken_rule_is_found_once(spark):
    # Made-up rows with one defect of each kind, and values that only look like one.
    verdicts = spark.createDataFrame([("Rice", 0.1, "cleared"), ("Rice", None, "Cleared"), (None, 0.1, None), (None, 0.2, "suspicious"), ("rice", 0.1, "cleared")],
                                     "staple string, cpi_change double, verdict string")
    claims = spark.createDataFrame([("suspect", "ruling", ""), ("context", "rumour", None), ("", None, "x"), ("", "charge", "x")], "role string, stage string, source_url string")
    found = review.broken_rules({"build_food_verdicts": verdicts, "claims": claims}).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("build_food_verdicts", "staple", "unique", "Rice", 2), ("build_food_verdicts", "staple", "not_null", None, 2),
        ("build_food_verdicts", "cpi_change", "not_null", None, 1), ("build_food_verdicts", "verdict", "accepted", "Cleared", 1),
        ("claims", "stage", "accepted", "rumour", 1), ("claims", "source_url", "not_null", None, 1), ("claims", "role", "accepted", "", 2)], key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_episodes_and_exclusions_match_a_plain_computation(spark, data_dir, folder):
    root = str(data_dir / folder)
    build = PriceBuild(spark, root)
    prices, length = {}, {}
    for row in build.farmer_share_monthly.collect():
        prices.setdefault((row.geo_code, row.staple), {}).setdefault(row.month, []).append((row.farmgate_equivalent, row.retail_price))
        length[row.geo_code, row.staple, row.month] = row.months_in_period
    expected = set()
    for pair, months in prices.items():
        means = {month: tuple(map(statistics.fmean, zip(*rows, strict=True))) for month, rows in months.items()}
        squeezed = [month for month in sorted(means) if _year_before(month) in means
                    and means[month][0] < means[_year_before(month)][0] - 1e-9 and means[month][1] >= means[_year_before(month)][1] - 1e-9]
        runs = []
        for month in squeezed:
            if runs and _later(runs[-1][-1], length[*pair, runs[-1][-1]]) == month:
                runs[-1].append(month)
            else:
                runs.append([month])
        for run in runs:
            farm = statistics.fmean(means[month][0] for month in run) / statistics.fmean(means[_year_before(month)][0] for month in run) - 1
            expected.add((*pair, run[0], run[-1], len(run), round(farm, 9), run[-1] == max(means)))
    got = jobs.squeeze_episodes(spark, root).collect()
    assert {(r.geo_code, r.staple, r.first_month, r.last_month, r.periods, round(r.farm_change, 9), r.ongoing) for r in got} == expected
    assert len(got) == len(expected) and all(r.farm_change < 0 for r in got)

    reviewed = {(r.geo_code, r.staple): r for r in jobs.exclusion_review(spark, root).collect()}
    rules = {}
    for row in build.t.exclusions.collect():
        rules.setdefault((row.geo_code, row.staple), set()).add(row.month)
    assert set(reviewed) >= set(prices) | set(rules)
    for pair, row in reviewed.items():
        assert (row.excluded, row.excluded_months) == (None in rules.get(pair, ()), len(rules.get(pair, set()) - {None}))
        if pair not in rules:
            shares = [share for rows in prices[pair].values() for share in rows]
            above = sum(farm >= store - 1e-9 for farm, store in shares)
            assert (row.periods, row.at_or_above, row.proposed) == (len(shares), above, 2 * above > len(shares))


def test_recomputations_find_a_changed_value(spark, small_root):
    build = PriceBuild(spark, small_root)

    def altered(df, item, column):
        return df.withColumn(column, F.when(F.col("staple") == item, F.col(column) + 1).otherwise(F.col(column)))

    item = build.food_verdicts.where("up_months > 0").first().staple
    moves = quality.expected_pass_through(build.farmer_share_monthly, build.stage_cpi)
    found = quality.reconcile_pass_through(altered(build.food_verdicts, item, "up_months"), moves)
    assert {(r.staple, r.column) for r in found.collect()} == {(item, "up_months")}
    growth = quality.expected_growth(build.farmer_share_monthly, build.change_only_monthly, build.stage_cpi)
    assert {r.staple for r in quality.reconcile_growth(altered(build.growth_since_base, item, "store_then"), growth).collect()} == {item}
    item = build.price_changes_yearly.first().staple
    changes = quality.expected_price_changes(build.farmer_share_monthly, build.change_only_monthly)
    assert {r.staple for r in quality.reconcile_price_changes(altered(build.price_changes_yearly, item, "farm_year_ago"), changes).collect()} == {item}
