"""Proofs of published figures: each is computed a second way and set beside the published one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricechain.functions.values import change, month_index
from pricechain.operators.chain import ALL_ITEMS, DIESEL, FUELS, TRANSPORT, VERDICT_MARGIN, attach, national
from pricechain.operators.quality import TOLERANCE, tolerance_differs

BASE_YEAR = 2018


def verdict_recomputation(shares: DataFrame, index: DataFrame, verdicts: DataFrame, margin: float = VERDICT_MARGIN) -> DataFrame:
    """Each item's gap growth, inflation and verdict from national prices, beside the verdict mart.

    Months are counted back from the latest one, and the gap is the store price
    minus the farm price, so the mart's windows and gap column play no part.
    """
    rows = national(shares).select("staple", "month", (F.col("retail_price") - F.col("farmgate_equivalent")).alias("gap"))
    latest = rows.agg(F.max("month").alias("latest"))
    then = F.year("month") == BASE_YEAR
    now = (month_index(F.col("latest")) - month_index(F.col("month"))).between(0, 11)

    def growth(value: str, last: Column) -> Column:
        return change(F.avg(F.when(last, F.col(value))), F.avg(F.when(then, F.col(value))))

    gaps = (attach(rows, latest).groupBy("staple")
            .agg(growth("gap", now & ~then).alias("middle_change"), F.count_if(then).alias("n_then"), F.count_if(now & ~then).alias("n_now"))
            .where("n_then > 0 and n_now > 0"))
    inflation = attach(index.where(F.col("commodity") == ALL_ITEMS), latest).agg(growth("cpi", now).alias("cpi_change"))
    grew = F.coalesce(F.col("middle_change") > F.col("cpi_change") + margin, F.lit(False))
    ours = attach(gaps, inflation).select("staple", "middle_change", "cpi_change", F.when(grew, "suspicious").otherwise("cleared").alias("verdict"))
    mart = verdicts.select("staple", *(F.col(name).alias(f"mart_{name}") for name in ("middle_change", "cpi_change", "verdict")))
    differs = (tolerance_differs(F.col("middle_change"), F.col("mart_middle_change"), TOLERANCE)
               | tolerance_differs(F.col("cpi_change"), F.col("mart_cpi_change"), TOLERANCE))
    return ours.join(mart, "staple", "full").withColumn("agrees", F.coalesce((F.col("verdict") == F.col("mart_verdict")) & ~differs, F.lit(False)))


def basket_change_recomputation(conformed: DataFrame, staples: DataFrame, basket: DataFrame) -> DataFrame:
    """Per item, how many yearly changes of the basket agree with those from a join of the store prices to themselves.

    Places without a code are left out, and so are months where a place has
    unlike prices for one item, as they have no one change.
    """
    key = ["geo_code", "staple", "month"]
    prices = (conformed.where("geo_code is not null").join(staples.select("commodity", "staple").distinct(), "commodity")
              .groupBy(*key).agg(F.min("price").alias("price"), (F.min("price") != F.max("price")).alias("unlike")))
    earlier = prices.select("geo_code", "staple", F.add_months("month", 12).alias("month"),
                            F.col("price").alias("before"), F.col("unlike").alias("unlike_before"))
    expected = prices.join(earlier, key, "left").select(
        *key, F.when(F.col("price") != 0, change(F.col("price"), F.col("before"))).alias("expected"),
        (F.col("unlike") | F.coalesce("unlike_before", F.lit(False))).alias("unlike"))
    found = basket.where("geo_code is not null").groupBy(*key).agg(F.min("change_year").alias("low"), F.max("change_year").alias("high"))
    both = expected.join(found, key, "full").where(~F.coalesce("unlike", F.lit(False)) & F.coalesce("expected", "low").isNotNull())
    one_side = F.col("expected").isNull() | F.col("low").isNull()
    apart = F.greatest(F.abs(F.col("low") - F.col("expected")), F.abs(F.col("high") - F.col("expected"))) > TOLERANCE
    return (both.groupBy("staple").agg(F.count("*").alias("compared"), F.count_if(one_side).alias("missing"), F.count_if(~one_side & apart).alias("differing"))
            .withColumn("agrees", (F.col("missing") == 0) & (F.col("differing") == 0)))


def orphan_references(staples: DataFrame, farm_items: DataFrame, wholesale_items: DataFrame, change_only_items: DataFrame,
                      exclusions: DataFrame, geo_labels: DataFrame, geolocations: DataFrame, source_tables: DataFrame,
                      conformed: DataFrame, staged_retail: DataFrame) -> DataFrame:
    """Values of hand-kept tables (and retail table ids) that the table they point to lacks: such rows drop out of the marts unseen."""

    def tables(kind: str) -> DataFrame:
        return source_tables.where(F.col("kind") == kind).select("table_id")

    links = {
        "staples.commodity": (staples, conformed.select("commodity")),
        "farm_items.staple": (farm_items, staples.select("staple")),
        "change_only_items.staple": (change_only_items, staples.select("staple")),
        "wholesale_items.staple": (wholesale_items, farm_items.select("staple")),
        "exclusions.staple": (exclusions, farm_items.select("staple")),
        "geo_labels.geo_code": (geo_labels, geolocations.select("geo_code")),
        "exclusions.geo_code": (exclusions, geo_labels.select("geo_code")),
        "farm_items.table_id": (farm_items, tables("farmgate")),
        "change_only_items.table_id": (change_only_items, tables("farmgate")),
        "wholesale_items.table_id": (wholesale_items, tables("wholesale")),
        "stage_retail.table_id": (staged_retail, tables("retail")),
    }
    rows = None
    for link, (checked, target) in links.items():
        column = link.split(".")[1]
        for df, known in ((checked.select(column), False), (target, True)):
            part = df.toDF("value").select(F.lit(link).alias("link"), "value", F.lit(known).alias("known"))
            rows = part if rows is None else rows.unionAll(part)
    # One grouping answers all links; equal values meet before they are shuffled.
    return rows.where("value is not null").groupBy("link", "value").agg(F.bool_or("known").alias("known")).where("not known").drop("known")


def index_rebased_growth(growth: DataFrame, index: DataFrame) -> DataFrame:
    """Growth of each item's farm and store price since the base year, less that of each price-index group."""
    windows = growth.select("now_start", "now_end").distinct()  # one row: all items share the window
    in_now = F.col("month").between(F.col("now_start"), F.col("now_end"))
    indexes = index.join(windows, how="cross").groupBy(F.col("commodity").alias("yardstick"), "now_start", "now_end").agg(
        change(F.avg(F.when(in_now, F.col("cpi"))), F.avg(F.when(F.year("month") == BASE_YEAR, F.col("cpi")))).alias("index_change"))
    groups = F.explode(F.array(*map(F.lit, (ALL_ITEMS, DIESEL, TRANSPORT, FUELS))))
    rows = growth.withColumn("yardstick", groups).join(indexes, ["yardstick", "now_start", "now_end"], "left")

    def real(name: str) -> Column:
        return change(1 + F.col(name), 1 + F.col("index_change")).alias(f"real_{name}")

    return rows.select("staple", "yardstick", "change_only", "index_change", "farm_change", "store_change", real("farm_change"), real("store_change"))
