"""Summaries over the marts: splits of the store price, baskets, headline figures.

These are the figures a reader sees first.  They are plain aggregates and
windows over the published marts; rankings across a whole table use
`global_rank`, and one-row figures are global aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricechain.functions.values import round_even, whole
from pricechain.operators.chain import attach
from pricechain.operators.ranking import global_rank

#: Place code of the nation.
NATIONAL_CODE = "000000000"

#: The default shopping basket: (item, receipt line, quantity), in display order.
DEFAULT_BASKET = (
    ("Milled rice", "Rice, 1 kg", 1.0),
    ("Milkfish", "Milkfish, 1 kg", 1.0),
    ("Tomato", "Tomato, 1 kg", 1.0),
    ("Red onion", "Red onion, 1/2 kg", 0.5),
    ("Chicken egg", "Eggs, 12", 12.0),
)

#: Default episode of the headline trough: item, place and inclusive month range.
TROUGH_STAPLE = "Red onion"
TROUGH_GEO = NATIONAL_CODE
TROUGH_START = dt.date(2025, 1, 1)
TROUGH_END = dt.date(2025, 12, 1)

#: Items need this many up and down months for the move asymmetry.
MIN_MOVE_MONTHS = 6

#: Weeks per month used to turn a weekly basket into a monthly figure.
WEEKS_PER_MONTH = 52 / 12

SPLIT_PARTS = ("farmer", "traders", "stores")


def latest_split(shares: DataFrame) -> DataFrame:
    """Each item's latest split of 100 store-price units into farmer, traders and stores, per place.

    The farmer's part may exceed 100; the rest is then 0.  The traders' part
    is clipped to [0, rest] and the stores take what remains; both are null
    without a wholesale price.
    """
    rows = shares.filter(F.col("is_latest") & F.col("farmer_share").isNotNull())
    farmer = F.col("farmer_share") * 100
    rest = F.greatest(F.lit(100.0) - farmer, F.lit(0.0))
    raw_traders = F.col("trader_cut") / F.col("retail_price") * 100
    traders = F.when(F.col("trader_cut").isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(raw_traders, F.lit(0.0)), rest))
    order = Window.partitionBy("geo_code").orderBy("farmer_share", "staple")
    out = rows.select("geo_code", "staple", "month", farmer.alias("farmer"), rest.alias("rest"),
                      traders.alias("traders"), F.row_number().over(order).alias("rank"))
    return out.select("geo_code", "staple", "month", "farmer", "rest", "traders",
                      (F.col("rest") - F.col("traders")).alias("stores"), "rank")


def typical_split(split: DataFrame) -> DataFrame:
    """Mean farmer, traders and stores parts per place over items that have all three."""
    return (split.filter(F.col("traders").isNotNull())
            .groupBy("geo_code")
            .agg(F.avg("farmer").alias("farmer"), F.avg("traders").alias("traders"),
                 F.avg("stores").alias("stores"), F.count("*").alias("items")))


def largest_remainder(long: DataFrame, keys: list[str], order: str, value: str, name: str = "whole") -> DataFrame:
    """Round parts to integers that add up to the rounded total.

    Each part is floored; then 1 is added to the k parts with the largest
    fractional remainder, k = round(total) - sum(floors), half to even; equal
    remainders go to the earlier part (`order`).
    """
    group = Window.partitionBy(*keys)
    floor = F.floor(F.col(value))
    with_floor = long.withColumn("_floor", floor).withColumn("_rem", F.col(value) - floor)
    k = round_even(F.sum(value).over(group), 0) - F.sum("_floor").over(group)
    pos = F.row_number().over(group.orderBy(F.col("_rem").desc(), F.col(order)))
    rounded = with_floor.withColumn(name, (F.col("_floor") + F.when(pos <= k, 1).otherwise(0)).cast("bigint"))
    return rounded.drop("_floor", "_rem")


def _parts_long(df: DataFrame, keys: list[str], parts: tuple[str, ...]) -> DataFrame:
    stacked = F.explode(F.array(*[
        F.struct(F.lit(p).alias("part"), F.lit(i).alias("_order"), F.col(p).cast("double").alias("value"))
        for i, p in enumerate(parts)]))
    return df.select(*keys, stacked.alias("_p")).select(*keys, "_p.part", "_p._order", "_p.value")


def rounded_split(typical: DataFrame) -> DataFrame:
    """The typical split of each place in whole units that add up to the rounded total."""
    long = _parts_long(typical, ["geo_code"], SPLIT_PARTS)
    return largest_remainder(long, ["geo_code"], "_order", "value").select("geo_code", "part", "value", "whole")


def median_parts(verdicts: DataFrame) -> DataFrame:
    """The typical item's traders' and stores' parts, then and now: exact medians, nulls skipped."""
    cols = ("trader_part_then", "trader_part_now", "store_part_then", "store_part_now")
    return verdicts.agg(*[F.median(c).alias(c) for c in cols])


def price_lines(shares: DataFrame) -> DataFrame:
    """Farm, wholesale and store price as long (month, line, price) rows; null prices dropped."""
    lines = F.explode(F.array(
        F.struct(F.lit("farm").alias("line"), F.col("farmgate_equivalent").alias("price")),
        F.struct(F.lit("wholesale").alias("line"), F.col("wholesale_price").alias("price")),
        F.struct(F.lit("store").alias("line"), F.col("retail_price").alias("price"))))
    return (shares.select("geo_code", "staple", "month", lines.alias("_l"))
            .select("geo_code", "staple", "month", "_l.line", "_l.price")
            .filter(F.col("price").isNotNull()))


def episode_trough(shares: DataFrame, staple: str = TROUGH_STAPLE, geo_code: str = TROUGH_GEO,
                   start: dt.date = TROUGH_START, end: dt.date = TROUGH_END) -> DataFrame:
    """The month an item's farm price bottomed in a date range, and the rounded prices then.

    One row, or none when the range holds no rows; ties go to the earliest month.
    """
    rows = shares.filter((F.col("staple") == staple) & (F.col("geo_code") == geo_code)
                         & F.col("month").between(F.lit(start), F.lit(end)))
    low = rows.groupBy("staple").agg(F.min_by(
        F.struct("month", "farmgate_equivalent", "retail_price", "farmer_share"),
        F.struct("farmgate_equivalent", "month")).alias("_t"))
    farm, store = whole(F.col("_t.farmgate_equivalent")), whole(F.col("_t.retail_price"))
    return low.select("staple", F.col("_t.month").alias("month"), farm.alias("farm"), store.alias("store"),
                      whole(F.col("_t.farmer_share") * 100).alias("farmer"), (store - farm).alias("gap"))


def growth_lead(growth: DataFrame) -> DataFrame:
    """Items ranked by how far store growth led farm growth; `outran` compares whole percents."""
    lead = F.col("store_change") - F.col("farm_change")
    rows = growth.select("staple", "farm_change", "store_change", lead.alias("lead"),
                         (whole(F.col("store_change") * 100) > whole(F.col("farm_change") * 100)).alias("outran"))
    return global_rank(rows, [F.col("lead").desc_nulls_last(), F.col("staple")]).select(
        "staple", "farm_change", "store_change", "lead", "outran", "rank")


def move_asymmetry(verdicts: DataFrame, min_months: int = MIN_MOVE_MONTHS) -> DataFrame:
    """Store move per 10 units of farm move, up and down, for items with enough months both ways."""
    rows = verdicts.filter((F.col("up_months") >= min_months) & (F.col("down_months") >= min_months)).select(
        "staple", (F.col("up_pass_through") * 10).alias("up"), (F.col("down_pass_through") * 10).alias("down"),
        "up_months", "down_months")
    summary = rows.agg(F.median("up").alias("median_up"), F.median("down").alias("median_down"),
                       F.count_if(F.col("down") < F.col("up")).alias("slower_down"))
    return attach(rows, summary)


def _latest_national_with_wholesale(shares: DataFrame) -> DataFrame:
    return shares.filter(F.col("is_latest") & (F.col("geo_code") == NATIONAL_CODE)
                         & F.col("wholesale_price").isNotNull())


def default_basket(spark: SparkSession, basket=DEFAULT_BASKET) -> DataFrame:
    rows = [(i + 1, staple, line, float(q)) for i, (staple, line, q) in enumerate(basket)]
    return spark.createDataFrame(rows, "position int, staple string, line string, quantity double")


def basket_choices(shares: DataFrame, basket=DEFAULT_BASKET) -> DataFrame:
    """The default basket first, then every other fully split item, A to Z, at quantity 1."""
    spark = shares.sparkSession
    default = default_basket(spark, basket)
    others = (_latest_national_with_wholesale(shares)
              .groupBy("staple").agg(F.first("unit", ignorenulls=True).alias("unit"))
              .join(default.select("staple"), "staple", "left_anti"))
    line = F.concat(F.col("staple"), F.when(F.col("unit") == "pc", F.lit(", 1 piece")).otherwise(F.lit(", 1 kg")))
    ranked = global_rank(others.select("staple", line.alias("line"), F.lit(1.0).alias("quantity")),
                         [F.col("staple")], name="_pos")
    more = ranked.select((F.col("_pos") + len(basket)).cast("int").alias("position"), "staple", "line", "quantity")
    return default.unionByName(more)


RECEIPT_COLUMNS = ["basket", "line", "month", "months", "pay", "farmer", "traders", "stores", "month_spend"]


def basket_receipts(shares: DataFrame, choices: DataFrame, default_size: int = len(DEFAULT_BASKET)) -> DataFrame:
    """A receipt per basket: pay and the farmer's, traders' and stores' parts in whole units, plus a total.

    Baskets: `default` holds the first positions of the choices, and every
    choice is also a one-line basket named by its item.  Parts use the
    unclipped cuts times the quantity, rounded by largest remainder.
    """
    default_lines = choices.filter(F.col("position") <= default_size).withColumn("basket", F.lit("default"))
    single = choices.withColumn("basket", F.col("staple"))
    lines = default_lines.unionByName(single).select("basket", "position", "staple", "line", "quantity")
    latest = _latest_national_with_wholesale(shares).select(
        "staple", "month", F.col("months_in_period").alias("months"),
        "farmgate_equivalent", "trader_cut", "store_cut")
    priced = lines.join(latest, "staple").select(
        "basket", "position", "line", "month", "months",
        (F.col("farmgate_equivalent") * F.col("quantity")).alias("farmer"),
        (F.col("trader_cut") * F.col("quantity")).alias("traders"),
        (F.col("store_cut") * F.col("quantity")).alias("stores"))
    keys = ["basket", "position", "line", "month", "months"]
    long = largest_remainder(_parts_long(priced, keys, SPLIT_PARTS), keys, "_order", "value")
    wide = long.groupBy(*keys).agg(*[F.sum(F.when(F.col("part") == p, F.col("whole"))).alias(p)
                                     for p in SPLIT_PARTS])
    per_line = wide.select("basket", "line", "month", "months",
                           (F.col("farmer") + F.col("traders") + F.col("stores")).alias("pay"),
                           "farmer", "traders", "stores", F.lit(None).cast("double").alias("month_spend"))
    totals = per_line.groupBy("basket").agg(*[F.sum(c).alias(c) for c in ("pay", "farmer", "traders", "stores")])
    total_rows = totals.select(
        "basket", F.lit("Total").alias("line"), F.lit(None).cast("date").alias("month"),
        F.lit(None).cast("int").alias("months"), "pay", "farmer", "traders", "stores",
        ((F.col("traders") + F.col("stores")) * F.lit(WEEKS_PER_MONTH)).alias("month_spend"))
    return per_line.unionByName(total_rows).select(
        "basket", "line", "month", F.col("months").cast("int").alias("months"),
        *[F.col(c).cast("bigint").alias(c) for c in ("pay", "farmer", "traders", "stores")], "month_spend")


def basket_periods(receipts: DataFrame) -> DataFrame:
    """Per basket: its most common price period (ties to the latest) and the lines priced in another."""
    lines = receipts.filter(F.col("line") != "Total")
    counts = lines.groupBy("basket", "month", "months").count()
    pick = Window.partitionBy("basket").orderBy(F.col("count").desc(), F.col("month").desc_nulls_last(),
                                                F.col("months").desc_nulls_last())
    main = (counts.withColumn("_r", F.row_number().over(pick)).filter(F.col("_r") == 1)
            .select("basket", F.col("month").alias("main_month"), F.col("months").alias("main_months")))
    same = F.col("month").eqNullSafe(F.col("main_month")) & F.col("months").eqNullSafe(F.col("main_months"))
    odd = (lines.join(main, "basket").filter(~same)
           .select("basket", "line", "month", "months"))
    return (main.join(odd, "basket", "left")
            .select("basket", "main_month", F.col("main_months").cast("int").alias("main_months"), "line",
                    "month", F.col("months").cast("int").alias("months")))


def newest_move(shares: DataFrame) -> DataFrame:
    """The national farmer's share that moved most, in whole points, from the month before to the newest."""
    rows = shares.filter((F.col("geo_code") == NATIONAL_CODE) & (F.col("months_in_period") == 1)
                         & F.col("farmer_share").isNotNull())
    anchor = rows.agg(F.max("month").alias("_now")).withColumn("_before", F.add_months("_now", -1))
    both = attach(rows, anchor).filter((F.col("month") == F.col("_now")) | (F.col("month") == F.col("_before")))
    per_item = both.groupBy("staple").agg(
        F.max("_now").alias("month"), F.max("_before").alias("previous"),
        F.first(F.when(F.col("month") == F.col("_now"), F.col("farmer_share")), ignorenulls=True).alias("_s_now"),
        F.first(F.when(F.col("month") == F.col("_before"), F.col("farmer_share")), ignorenulls=True).alias("_s_before"))
    moved = per_item.select("staple", "month", "previous",
                            whole(F.col("_s_now") * 100).alias("now"),
                            whole(F.col("_s_before") * 100).alias("before")).filter(
        F.col("now").isNotNull() & F.col("before").isNotNull() & (F.col("now") != F.col("before")))
    top = moved.agg(F.min_by(F.struct("staple", "month", "previous", "now", "before"),
                             F.struct((-F.abs(F.col("now") - F.col("before"))).alias("d"), F.col("staple"))).alias("_t"))
    return top.filter(F.col("_t").isNotNull()).select("_t.staple", "_t.month", "_t.previous", "_t.now", "_t.before")


def share_vs_typical(split: DataFrame, rounded: DataFrame) -> DataFrame:
    """Each item's rounded farmer part against its place's typical rounded farmer part."""
    typical = rounded.filter(F.col("part") == "farmer").select("geo_code", F.col("whole").alias("typical"))
    rows = split.join(typical, "geo_code").select("geo_code", "staple", whole(F.col("farmer")).alias("item"),
                                                  "typical")
    comparison = (F.when(F.col("item") > F.col("typical"), F.lit("more"))
                  .when(F.col("item") < F.col("typical"), F.lit("less")).otherwise(F.lit("equal")))
    return rows.withColumn("comparison", comparison)


def headline_summary(trough: DataFrame, rounded: DataFrame, medians: DataFrame, asymmetry: DataFrame,
                     split: DataFrame, lead: DataFrame) -> DataFrame:
    """One row of headline figures, each from its own one-row aggregate."""
    t = trough.agg(F.first("month").alias("trough_month"), F.first("farm").alias("trough_farm"),
                   F.first("store").alias("trough_store"), F.first("farmer").alias("trough_farmer"))
    farmer = rounded.filter((F.col("geo_code") == NATIONAL_CODE) & (F.col("part") == "farmer")).agg(
        F.first("whole").alias("farmer"))
    traders = medians.select(whole(F.col("trader_part_then")).alias("traders_then"),
                             whole(F.col("trader_part_now")).alias("traders_now"))
    drop = asymmetry.agg(whole(F.first("median_down")).alias("drop_save"))
    national = split.filter(F.col("geo_code") == NATIONAL_CODE).agg(
        F.count_if(F.col("farmer") < 50).alias("under_half"), F.count("*").alias("shared"))
    grown = lead.agg(F.count_if(F.col("outran")).alias("outran"), F.count("*").alias("foods"))
    out = attach(attach(attach(attach(attach(t, farmer), traders), drop), national), grown)
    return out.select("trough_month", "trough_farm", "trough_store", "trough_farmer", "farmer", "traders_then",
                      "traders_now", "drop_save", "under_half", "shared", "outran", "foods")


CLAIM_COLUMNS = ["staple", "role", "suspect", "claim", "stage", "status", "source_name", "source_url",
                 "source_date", "checked", "fine_php"]


def claims_for_items(staples: DataFrame, claims: DataFrame) -> DataFrame:
    """Claims about each basket item or its whole category, newest first; a claim matching both counts once."""
    keys = staples.select(F.col("staple").alias("item"),
                          F.explode(F.array_distinct(F.array("staple", "category"))).alias("_key"))
    joined = keys.join(claims, keys["_key"] == claims["staple"])
    order = Window.partitionBy("item").orderBy(F.col("source_date").desc_nulls_last(), F.col("claim"))
    return joined.select("item", *CLAIM_COLUMNS, F.row_number().over(order).alias("rank"))


def fines_total(claims: DataFrame) -> DataFrame:
    """Per claimed item or category: total fines on suspects, the latest date and the count."""
    fined = claims.filter((F.col("role") == "suspect") & F.col("fine_php").isNotNull())
    return fined.groupBy("staple").agg(F.sum("fine_php").alias("total"), F.max("source_date").alias("latest"),
                                       F.count("*").alias("fines"))


def release_watermark(shares: DataFrame) -> DataFrame:
    """Latest data month and latest release time over the three price sources."""
    newest = F.greatest("farmgate_released_at", "retail_released_at", "wholesale_released_at")
    return shares.agg(F.max("month").alias("latest_month"), F.max(newest).alias("latest_release"))


