"""The whole build over the smallest tables and the odd tables: checks that recompute agree."""

import pytest

from pricechain.plans.build import PriceBuild


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recomputations_agree(spark, data_dir, folder):
    build = PriceBuild(spark, str(data_dir / folder))
    for name in ("reconcile_farmer_share", "reconcile_pass_through", "reconcile_growth",
                 "reconcile_price_changes", "check_split_adds_up", "check_seasonal"):
        assert build.check(name).count() == 0, name


def test_cuts_add_up_and_latest_is_per_series(spark, small_root):
    shares = PriceBuild(spark, small_root).farmer_share_monthly
    bad = shares.filter("wholesale_price IS NOT NULL AND abs(trader_cut + store_cut - peso_gap) > 1e-9")
    assert bad.count() == 0
    latest = shares.groupBy("geo_code", "staple").agg({"is_latest": "max"}).filter("`max(is_latest)` = false")
    assert latest.count() == 0


def test_marts_have_no_python_in_their_plans(spark, small_root):
    build = PriceBuild(spark, small_root, materialize="none")
    for df in (build.farmer_share_monthly, build.stage_retail):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
