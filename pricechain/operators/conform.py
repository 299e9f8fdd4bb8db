"""Conforming: staged prices mapped to place codes, items and the basket.

Joins here are to hand-kept reference tables (places, crosswalks, items).
Spark picks the join strategy from table statistics: the reference tables are
small and get broadcast, but nothing assumes so, and a growing item list falls
back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricechain.functions.values import change, month_index

NATIONAL = "national"


def conform_retail(staged_retail: DataFrame, geolocations: DataFrame, source_tables: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Latest non-null retail prices with place code, canonical name and commodity group.

    Both joins are left joins on case-insensitive labels, so an unknown place
    or unregistered table keeps its row (with nulls) for the checks to catch.
    `carry` names more columns of the staged panel to keep.
    """
    places = geolocations.select(
        F.lower("geolocation").alias("_label"), "geo_code",
        F.col("geolocation").alias("canonical_geolocation"))
    groups = source_tables.select("table_id", "commodity_group")
    latest = (staged_retail.filter((F.col("snapshot_rank") == 1) & F.col("price").isNotNull())
              .withColumn("_label", F.lower("geolocation")))
    return (latest.join(places, "_label", "left").join(groups, "table_id", "left")
            .select("month", "geo_code", F.col("canonical_geolocation").alias("geolocation"), "geo_level",
                    "commodity_group", "commodity", "price", "released_at", *carry))


def basket_prices(conformed: DataFrame, staples: DataFrame, geolocations: DataFrame) -> DataFrame:
    """Store prices of basket items with month-ago, year-ago and national comparisons.

    The earlier prices are looked up by calendar month, not by row: a range
    frame over a month index partitioned by (place, item) picks the price
    exactly 1 and 12 months back, null across a gap.  The national price of the
    same item and month comes from a window over (item, month).  Both windows
    share one shuffle, by item: an item has a price for each place and month at
    most, so its rows are few however many items there are.
    """
    items = staples.select(F.col("commodity"), "staple", "category", "unit")
    regions = geolocations.select("geo_code", "region_code")
    rows = (conformed.join(items, "commodity")
            .join(regions, "geo_code", "left")
            .withColumn("_m", month_index(F.col("month"))))
    # Places without a code have no earlier prices; each month of theirs is a series of its own.
    uncoded = F.when(F.col("geo_code").isNull(), F.xxhash64("geolocation", "month"))
    same_month = Window.partitionBy("staple").orderBy("_m").rangeBetween(0, 0)
    rows = rows.withColumn("national_price", F.first(F.when(F.col("geo_level") == NATIONAL, F.col("price")), ignorenulls=True).over(same_month))
    series = Window.partitionBy("geo_code", "staple", uncoded).orderBy("_m")
    month_ago = F.first("price", ignorenulls=True).over(series.rangeBetween(-1, -1))
    year_ago = F.first("price", ignorenulls=True).over(series.rangeBetween(-12, -12))
    has_code = F.col("geo_code").isNotNull()
    out = rows.select(
        "month", "geo_code", "geolocation", "geo_level", "region_code", "staple", "category", "unit",
        "price", "released_at",
        F.when(has_code, month_ago).alias("price_month_ago"),
        F.when(has_code, year_ago).alias("price_year_ago"),
        "national_price",
    )
    return out.select(
        "*",
        _change_or_null(F.col("price"), F.col("price_month_ago")).alias("change_month"),
        _change_or_null(F.col("price"), F.col("price_year_ago")).alias("change_year"),
        _change_or_null(F.col("price"), F.col("national_price")).alias("vs_national"),
    )


def _change_or_null(now, before):
    """now / before - 1, null when either side is null or zero."""
    return F.when(now != 0, change(now, before))


def _latest_positive(staged: DataFrame) -> DataFrame:
    return staged.filter((F.col("snapshot_rank") == 1) & (F.col("price") > 0))


def farm_item_prices(staged_farmgate: DataFrame, farm_items: DataFrame, geo_labels: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Latest positive farm-gate prices mapped to items and place codes, before exclusions.

    0 means no sales and is dropped.  A commodity feeding two items, or two
    labels naming one place, give one row per match.  `farmgate_equivalent`
    converts the farm price into retail units with the item's yield.
    """
    items = farm_items.select("table_id", F.col("farmgate_commodity").alias("commodity"),
                              "staple", "farmgate_commodity", "retail_yield")
    labels = geo_labels.select(F.col("label").alias("geo_label"), "geo_code")
    return (_latest_positive(staged_farmgate)
            .join(items, ["table_id", "commodity"])
            .join(labels, "geo_label")
            .select("month", "geo_code", "staple", "farmgate_commodity", "months_in_period",
                    F.col("price").alias("farmgate_price"),
                    (F.col("price") / F.col("retail_yield")).alias("farmgate_equivalent"),
                    F.col("released_at").alias("farmgate_released_at"), *carry))


def _rule_applies(rows: DataFrame, rules: DataFrame):
    return ((rows["geo_code"] == rules["_rule_geo"]) & (rows["staple"] == rules["_rule_staple"])
            & (rules["rule_month"].isNull() | (rules["rule_month"] == rows["month"])))


def _rules(exclusions: DataFrame) -> DataFrame:
    return exclusions.select(F.col("geo_code").alias("_rule_geo"), F.col("staple").alias("_rule_staple"),
                             F.col("month").alias("rule_month"), "reason")


def apply_exclusions(rows: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop (place, item) rows a rule removes: in one month, or in every month when the rule's month is null.

    An anti join on the equi keys (place, item) with the month test as a residual condition.
    """
    rules = _rules(exclusions)
    return rows.join(rules, _rule_applies(rows, rules), "left_anti")


def exclusion_audit(rows: DataFrame, exclusions: DataFrame) -> DataFrame:
    """The rows exclusion rules remove, one per (row, matching rule), with the rule's reason."""
    rules = _rules(exclusions)
    return (rows.join(rules, _rule_applies(rows, rules))
            .select("month", "geo_code", "staple", "farmgate_price", "rule_month", "reason"))


def farm_equivalent_prices(staged_farmgate: DataFrame, farm_items: DataFrame, geo_labels: DataFrame,
                           exclusions: DataFrame) -> DataFrame:
    """Farm-gate prices in retail units per item and place, exclusions removed."""
    return apply_exclusions(farm_item_prices(staged_farmgate, farm_items, geo_labels), exclusions)


def wholesale_item_prices(staged_wholesale: DataFrame, wholesale_items: DataFrame, geo_labels: DataFrame,
                          carry: tuple[str, ...] = ()) -> DataFrame:
    """Latest positive wholesale prices mapped to items and place codes."""
    items = wholesale_items.select("table_id", F.col("wholesale_commodity").alias("commodity"), "staple")
    labels = geo_labels.select(F.col("label").alias("geo_label"), "geo_code")
    return (_latest_positive(staged_wholesale)
            .join(items, ["table_id", "commodity"])
            .join(labels, "geo_label")
            .select("month", "geo_code", "staple", F.col("price").alias("wholesale_price"),
                    F.col("released_at").alias("wholesale_released_at"), *carry))
