"""Price-chain measures: the producer's share, the middle's cut, and their growth.

All measures are computed for every item and place at once.  National views
select `geo_level = 'national'` rows of the share panel.  Panel-wide anchors
such as the latest national month are one-row aggregates, attached to the
rows by a broadcast join, or computed once per build and passed as dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricechain.functions.values import change, ratio
from pricechain.operators.timeseries import (
    align_periods, base_window, deflate, flag_latest, in_window, latest_anchor,
)

NATIONAL = "national"

#: Price-index groups, as the office labels them.
ALL_ITEMS = "0 - ALL ITEMS"
DIESEL = "07.2.2.1 - DIESEL (ND)"
TRANSPORT = "07 - TRANSPORT"
FUELS = "04.5 - ELECTRICITY, GAS AND OTHER FUELS"

#: Margin over inflation above which a growing gap is `suspicious`.
VERDICT_MARGIN = 0.05

#: A real farm move counts as `up` or `down` when strictly beyond this change.
MOVE_THRESHOLD = 0.15

SHARE_COLUMNS = [
    "month", "geo_code", "geolocation", "geo_level", "staple", "category", "unit", "months_in_period",
    "farmgate_commodity", "farmgate_price", "farmgate_equivalent", "retail_price", "farmer_share",
    "peso_gap", "wholesale_price", "trader_cut", "store_cut", "farmgate_released_at",
    "retail_released_at", "wholesale_released_at", "is_latest",
]


def attach(df: DataFrame, one_row: DataFrame | dict) -> DataFrame:
    """Attach the columns of a one-row anchor to every row.

    The anchor is either a one-row aggregate DataFrame (joined by broadcast:
    one row can never multiply the data) or a dict of values already
    computed, which become literals.
    """
    if isinstance(one_row, dict):
        return df.withColumns(_literals(one_row))
    return df.join(F.broadcast(one_row), how="cross")


def _literals(values: dict) -> dict:
    # Anchors are dates; an empty panel gives null dates, still typed as dates.
    return {name: F.lit(value) if value is not None else F.lit(None).cast("date")
            for name, value in values.items()}


def window_values(shares: DataFrame, base_year: int | None = None) -> dict:
    """The analysis windows as plain dates, computed with one small aggregate."""
    row = windows(shares, base_year).first()
    return row.asDict() if row is not None else {}


def farmer_share_monthly(farm: DataFrame, basket: DataFrame, wholesale: DataFrame) -> DataFrame:
    """Farm versus store price per (month, place, item), with the traders' and stores' cuts.

    Store and wholesale prices are averaged over each farm period (a quarter
    uses its three months) and kept only when every month is there exactly
    once; a farm row without a store price drops out, one without a wholesale
    price keeps null cuts.  Shares above 1 are kept.
    """
    keys = ["geo_code", "staple"]
    period = [*keys, "month", "months_in_period"]
    periods = farm.select(*period)
    store = align_periods(periods, basket, keys, value="price", released="released_at",
                          carry=["geolocation", "geo_level", "category", "unit"], prefix="retail_")
    middle = align_periods(periods, wholesale, keys, value="wholesale_price",
                           released="wholesale_released_at")
    joined = farm.join(store, period).join(middle, period, "left")
    fe, retail, whole = F.col("farmgate_equivalent"), F.col("retail_price"), F.col("wholesale_price")
    measured = joined.select(
        "*",
        ratio(fe, retail).alias("farmer_share"),
        (retail - fe).alias("peso_gap"),
        (whole - fe).alias("trader_cut"),
        (retail - whole).alias("store_cut"),
    )
    return flag_latest(measured, keys).select(*SHARE_COLUMNS)


def national(shares: DataFrame) -> DataFrame:
    return shares.filter(F.col("geo_level") == NATIONAL)


def change_only_monthly(staged_farmgate: DataFrame, change_only_items: DataFrame, basket: DataFrame) -> DataFrame:
    """National monthly farm and store prices of unlike products (live animal, meat cut).

    Comparable only in percent: no yield and no exclusions apply.
    """
    farm = staged_farmgate.filter((F.col("snapshot_rank") == 1) & (F.col("geo_level") == NATIONAL)
                                  & (F.col("price") > 0))
    items = change_only_items.select("table_id", F.col("farmgate_commodity").alias("commodity"),
                                     "staple", "farm_measure", "farm_name", "store_name")
    store = basket.filter(F.col("geo_level") == NATIONAL).select("staple", "month", F.col("price").alias("store"))
    return (farm.join(items, ["table_id", "commodity"]).join(store, ["staple", "month"])
            .select("month", "staple", F.col("price").alias("farm"), "store",
                    "farm_measure", "farm_name", "store_name"))


def windows(shares: DataFrame, base_year: int | None = None) -> DataFrame:
    """One row: the base-year window and the trailing 12 months to the latest national month."""
    then_start, then_end = base_window() if base_year is None else base_window(base_year)
    return latest_anchor(national(shares)).select(
        F.lit(then_start).alias("then_start"), F.lit(then_end).alias("then_end"), "now_start", "now_end")


def index_changes(index: DataFrame, window: DataFrame | dict) -> DataFrame:
    """Index means over both windows for all items, and the change of each yardstick group.

    One row always; a group without rows gives nulls.
    """
    rows = attach(index.select("commodity", "month", "cpi"), window)
    month = F.col("month")

    def mean(group: str, start: str, end: str):
        return F.avg(F.when((F.col("commodity") == group) & in_window(month, F.col(start), F.col(end)),
                            F.col("cpi")))

    means = rows.agg(
        mean(ALL_ITEMS, "then_start", "then_end").alias("cpi_then"),
        mean(ALL_ITEMS, "now_start", "now_end").alias("cpi_now"),
        *[(change(mean(g, "now_start", "now_end"), mean(g, "then_start", "then_end"))).alias(name)
          for name, g in (("diesel_change", DIESEL), ("transport_change", TRANSPORT), ("fuel_change", FUELS))],
    )
    anchored = means.withColumns(_literals(window)) if isinstance(window, dict) else attach(window, means)
    return anchored.select(
        "now_start", "now_end", "cpi_then", "cpi_now",
        change(F.col("cpi_now"), F.col("cpi_then")).alias("cpi_change"),
        "diesel_change", "transport_change", "fuel_change")


def cpi_changes(shares: DataFrame, index: DataFrame) -> DataFrame:
    return index_changes(index, windows(shares))


def real_prices(shares: DataFrame, index: DataFrame) -> DataFrame:
    """National monthly farm and store prices deflated by the all-items index."""
    monthly = national(shares).filter(F.col("months_in_period") == 1).select(
        "staple", "month", "farmgate_equivalent", "retail_price")
    return deflate(monthly, index, {"farm": "farmgate_equivalent", "store": "retail_price"}, ALL_ITEMS)


def price_moves(real: DataFrame, threshold: float = MOVE_THRESHOLD) -> DataFrame:
    """Year-on-year real farm and store moves, matched by calendar month, tagged up or down."""
    earlier = real.select("staple", F.add_months("month", 12).alias("month"),
                          F.col("farm").alias("_farm"), F.col("store").alias("_store"))
    pairs = real.join(earlier, ["staple", "month"])
    farm_change = change(F.col("farm"), F.col("_farm"))
    return pairs.select(
        "staple", "month",
        (F.col("farm") - F.col("_farm")).alias("farm_move"),
        (F.col("store") - F.col("_store")).alias("store_move"),
        farm_change.alias("farm_change"),
        F.when(farm_change > threshold, F.lit("up")).when(farm_change < -threshold, F.lit("down")).alias("direction"),
    )


def pass_through(moves: DataFrame) -> DataFrame:
    """Per item and direction: month count and sum(store move) / sum(farm move) over all history."""
    tagged = moves.filter(F.col("direction").isNotNull())

    def part(direction: str):
        is_dir = F.col("direction") == direction
        return (F.count_if(is_dir).alias(f"{direction}_months"),
                ratio(F.sum(F.when(is_dir, F.col("store_move"))),
                      F.sum(F.when(is_dir, F.col("farm_move")))).alias(f"{direction}_pass_through"))

    up_months, up_pt = part("up")
    down_months, down_pt = part("down")
    return tagged.groupBy("staple").agg(up_months, up_pt, down_months, down_pt)


def _then_now(rows: DataFrame, window: DataFrame, exclusive: bool) -> DataFrame:
    month = F.col("month")
    is_then = in_window(month, F.col("then_start"), F.col("then_end"))
    is_now = in_window(month, F.col("now_start"), F.col("now_end"))
    if exclusive:
        is_now = ~is_then & is_now
    return attach(rows, window).withColumn("_then", is_then).withColumn("_now", is_now)


def _parts(flag: str, suffix: str):
    rows = F.col(flag)
    out = []
    for cut, name in (("trader_cut", "trader_part"), ("store_cut", "store_part")):
        has = rows & F.col(cut).isNotNull()
        out.append((ratio(F.sum(F.when(has, F.col(cut))), F.sum(F.when(has, F.col("retail_price")))) * 100)
                   .alias(f"{name}_{suffix}"))
    return out


def margin_parts(shares: DataFrame, window: DataFrame | dict | None = None) -> DataFrame:
    """Traders' and stores' part of the store price per item, in the base year and the trailing 12 months.

    sum(cut) / sum(store price) * 100, both sums over the periods that have the cut.
    """
    window = windows(shares) if window is None else window
    rows = _then_now(national(shares), window, exclusive=True).filter(F.col("_then") | F.col("_now"))
    then_trader, then_store = _parts("_then", "then")
    now_trader, now_store = _parts("_now", "now")
    return rows.groupBy("staple").agg(then_trader, now_trader, then_store, now_store)


VERDICT_COLUMNS = [
    "staple", "category", "unit", "then_start", "then_end", "now_start", "now_end", "then_months",
    "now_months", "farm_then", "farm_now", "store_then", "store_now", "middle_then", "middle_now",
    "trader_part_then", "trader_part_now", "store_part_then", "store_part_now", "farm_change",
    "store_change", "middle_change", "cpi_then", "cpi_now", "cpi_change", "diesel_change",
    "transport_change", "fuel_change", "up_months", "up_pass_through", "down_months",
    "down_pass_through", "verdict",
]


def food_verdicts(shares: DataFrame, index: DataFrame, margin: float = VERDICT_MARGIN,
                  threshold: float = MOVE_THRESHOLD, window: DataFrame | dict | None = None,
                  moves: DataFrame | None = None) -> DataFrame:
    """Per item: did the farm-to-store gap grow faster than inflation since the base year?

    National rows; a row belongs to the base-year window or else to the
    trailing window, never both.  An item needs a row in each window.
    """
    window = windows(shares) if window is None else window
    rows = _then_now(national(shares), window, exclusive=True)
    then, now = F.col("_then"), F.col("_now")

    def mean(flag, col):
        return F.avg(F.when(flag, F.col(col)))

    means = rows.groupBy("staple").agg(
        F.first("category", ignorenulls=True).alias("category"),
        F.first("unit", ignorenulls=True).alias("unit"),
        F.count_if(then).alias("then_months"), F.count_if(now).alias("now_months"),
        mean(then, "farmgate_equivalent").alias("farm_then"), mean(now, "farmgate_equivalent").alias("farm_now"),
        mean(then, "retail_price").alias("store_then"), mean(now, "retail_price").alias("store_now"),
        mean(then, "peso_gap").alias("middle_then"), mean(now, "peso_gap").alias("middle_now"),
    ).filter((F.col("then_months") > 0) & (F.col("now_months") > 0))
    parts = margin_parts(shares, window)
    moves = pass_through(price_moves(real_prices(shares, index), threshold)) if moves is None else moves
    cpi = index_changes(index, window).drop("now_start", "now_end")
    out = attach(attach(means.join(parts, "staple", "left").join(moves, "staple", "left"), window), cpi)
    middle_change = change(F.col("middle_now"), F.col("middle_then"))
    suspicious = middle_change > F.col("cpi_change") + F.lit(margin)
    return out.select(
        "*",
        change(F.col("farm_now"), F.col("farm_then")).alias("farm_change"),
        change(F.col("store_now"), F.col("store_then")).alias("store_change"),
        middle_change.alias("middle_change"),
        F.when(F.coalesce(suspicious, F.lit(False)), F.lit("suspicious")).otherwise(F.lit("cleared")).alias("verdict"),
    ).withColumn("up_months", F.coalesce("up_months", F.lit(0)).cast("bigint")) \
     .withColumn("down_months", F.coalesce("down_months", F.lit(0)).cast("bigint")) \
     .select(*VERDICT_COLUMNS)


def _yearly_prices(shares: DataFrame, change_only: DataFrame) -> DataFrame:
    none = F.lit(None).cast("string")
    share_rows = national(shares).select(
        "staple", "month", F.col("farmgate_equivalent").alias("farm"), F.col("retail_price").alias("store"),
        "months_in_period", none.alias("farm_measure"), none.alias("farm_name"), none.alias("store_name"))
    unlike = change_only.select("staple", "month", "farm", "store", F.lit(1).alias("months_in_period"),
                                "farm_measure", "farm_name", "store_name")
    return share_rows.unionByName(unlike)


YEARLY_COLUMNS = [
    "staple", "month", "month_year_ago", "farm_year_ago", "farm_now", "store_year_ago", "store_now",
    "farm_change", "store_change", "months_in_period", "farm_measure", "farm_name", "store_name",
]


def price_changes_yearly(shares: DataFrame, change_only: DataFrame) -> DataFrame:
    """Farm and store change against a year earlier at the latest period of each frequency.

    The latest month is taken per period length over all items; an item
    without both that period and the one 12 months earlier drops out.
    """
    prices = _yearly_prices(shares, change_only)
    latest = prices.groupBy("months_in_period").agg(F.max("month").alias("month"))
    now = prices.join(F.broadcast(latest), ["months_in_period", "month"])
    earlier = prices.select("staple", F.add_months("month", 12).alias("month"),
                            F.col("month").alias("month_year_ago"),
                            F.col("farm").alias("farm_year_ago"), F.col("store").alias("store_year_ago"))
    pairs = now.join(earlier, ["staple", "month"])
    return pairs.select(
        "staple", "month", "month_year_ago", "farm_year_ago", F.col("farm").alias("farm_now"),
        "store_year_ago", F.col("store").alias("store_now"),
        change(F.col("farm"), F.col("farm_year_ago")).alias("farm_change"),
        change(F.col("store"), F.col("store_year_ago")).alias("store_change"),
        F.col("months_in_period").cast("int").alias("months_in_period"),
        "farm_measure", "farm_name", "store_name")


GROWTH_COLUMNS = [
    "staple", "change_only", "now_start", "now_end", "farm_then", "farm_now", "store_then",
    "store_now", "farm_change", "store_change", "cpi_change",
]


def growth_since_base(shares: DataFrame, change_only: DataFrame, index: DataFrame,
                      window: DataFrame | dict | None = None) -> DataFrame:
    """Farm and store growth from the base year to the trailing 12 months, beside index growth.

    Covers share items and change-only items; the windows come from the
    national share rows only, and a month in both windows counts in both.
    """
    window = windows(shares) if window is None else window
    share_rows = national(shares).select("staple", "month", F.col("farmgate_equivalent").alias("farm"),
                                         F.col("retail_price").alias("store"), F.lit(False).alias("change_only"))
    unlike = change_only.select("staple", "month", "farm", "store", F.lit(True).alias("change_only"))
    rows = _then_now(share_rows.unionByName(unlike), window, exclusive=False)

    def mean(flag, col):
        return F.avg(F.when(F.col(flag), F.col(col)))

    means = rows.groupBy("staple").agg(
        F.first("change_only").alias("change_only"),
        mean("_then", "farm").alias("farm_then"), mean("_now", "farm").alias("farm_now"),
        mean("_then", "store").alias("store_then"), mean("_now", "store").alias("store_now"),
    ).filter(F.col("farm_then").isNotNull() & F.col("farm_now").isNotNull()
             & F.col("store_then").isNotNull() & F.col("store_now").isNotNull())
    cpi = index_changes(index, window).select("cpi_change")
    return attach(attach(means, window), cpi).select(
        "staple", "change_only", "now_start", "now_end", "farm_then", "farm_now", "store_then", "store_now",
        change(F.col("farm_now"), F.col("farm_then")).alias("farm_change"),
        change(F.col("store_now"), F.col("store_then")).alias("store_change"),
        "cpi_change")
