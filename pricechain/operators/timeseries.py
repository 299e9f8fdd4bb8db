"""Time comparisons over mixed-frequency series.

`month` is always a period's first day; `months_in_period` is its length (1
for a month, 3 for a quarter).  Comparisons are by calendar month, never by
row order, and every window is partitioned by series keys.  Panel-wide
anchors (the latest month) are one-row aggregates joined back by broadcast,
not unpartitioned windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricechain.functions.values import change, month_index

#: Base year of all "then" windows.
BASE_YEAR = 2018

#: Length of the trailing "now" window, months, including the latest month.
TRAILING_MONTHS = 12


def base_window(base_year: int = BASE_YEAR) -> tuple[dt.date, dt.date]:
    return dt.date(base_year, 1, 1), dt.date(base_year, 12, 1)


def at_places_of(prices: DataFrame, others: DataFrame) -> DataFrame:
    """The rows of `prices` whose `geo_code` `others` has too. A country's places are few, so no row moves for it."""
    return prices.join(F.broadcast(others.select("geo_code").distinct()), "geo_code", "left_semi")


def align_periods(periods: DataFrame, monthly: DataFrame, keys: list[str], value: str,
                  released: str, carry: list[str] | None = None, prefix: str = "") -> DataFrame:
    """Mean monthly value and newest release time over each period `[month, month + length)`.

    `periods` holds distinct (keys, month, months_in_period); each is expanded
    into its months with `sequence`, equi-joined to the monthly rows on
    (keys, month) and aggregated back.  A period is kept only when exactly
    `months_in_period` monthly rows match, so a missing or repeated month drops it.
    Quarters are never spread over months. Monthly rows of places without any
    period are dropped before they move.
    """
    carry = carry or []
    monthly = at_places_of(monthly, periods)
    needed = periods.select(*keys, "month", "months_in_period").distinct()
    expanded = needed.withColumn(
        "_m", F.explode(F.sequence(F.col("month"),
                                   F.add_months(F.col("month"), F.col("months_in_period") - 1),
                                   F.expr("INTERVAL 1 MONTH"))))
    months = monthly.select(*keys, F.col("month").alias("_m"), F.col(value).alias("_v"),
                            F.col(released).alias("_r"), *carry)
    joined = expanded.join(months, [*keys, "_m"])
    return (joined.groupBy(*keys, "month", "months_in_period")
            .agg(F.count("*").alias("_n"), F.avg("_v").alias(f"{prefix}{value}"),
                 F.max("_r").alias(f"{prefix}{released}"),
                 *[F.first(c, ignorenulls=True).alias(c) for c in carry])
            .filter(F.col("_n") == F.col("months_in_period"))
            .drop("_n"))


def flag_latest(df: DataFrame, keys: list[str], month: str = "month", name: str = "is_latest") -> DataFrame:
    """Mark each series' own latest period."""
    latest = F.max(month).over(Window.partitionBy(*keys))
    return df.withColumn(name, F.col(month) == latest)


def latest_anchor(df: DataFrame, month: str = "month", name: str = "now_end") -> DataFrame:
    """One row: the latest month of a panel and the start of the trailing window."""
    return (df.agg(F.max(month).alias(name))
            .withColumn("now_start", F.add_months(F.col(name), -(TRAILING_MONTHS - 1))))


def in_window(month: Column, start: Column, end: Column) -> Column:
    return (month >= start) & (month <= end)


def deflate(df: DataFrame, index: DataFrame, values: dict[str, str], group: str = "0 - ALL ITEMS") -> DataFrame:
    """Divide values by the index of the same month, times 100; months without an index drop out."""
    cpi = index.filter(F.col("commodity") == group).select("month", "cpi")
    joined = df.join(cpi, "month")
    return joined.select(*[c for c in df.columns if c not in values.values()],
                         *[(F.col(src) / F.col("cpi") * 100).alias(dst) for dst, src in values.items()])


def rebase_series(shares: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Each item's national farm, wholesale and store price as a change from its own base-year mean.

    Long form (staple, month, line, value, change); the base of a line is the
    mean of its non-null values in the base year.
    """
    nat = shares.filter(F.col("geo_level") == "national")
    lines = F.explode(F.array(
        F.struct(F.lit("farm").alias("line"), F.col("farmgate_equivalent").alias("value")),
        F.struct(F.lit("wholesale").alias("line"), F.col("wholesale_price").alias("value")),
        F.struct(F.lit("store").alias("line"), F.col("retail_price").alias("value"))))
    long = (nat.select("staple", "month", lines.alias("_l"))
            .select("staple", "month", "_l.line", "_l.value")
            .filter(F.col("value").isNotNull()))
    base = F.avg(F.when(F.year("month") == base_year, F.col("value"))).over(Window.partitionBy("staple", "line"))
    rebased = long.withColumn("_base", base)
    return rebased.select("staple", "month", "line", "value",
                          (F.try_divide(F.col("value"), F.nullif(F.col("_base"), F.lit(0.0))) - 1).alias("change"))


#: The delays, in months, at which store prices are compared with farm prices.
LAGS = range(7)

#: Moves that differ by less are equal, and don't tell how two prices go together.
SAME_MOVE = 1e-12


def _move(side: str, order) -> Column:
    """The change of a series' price from the calendar month before; missing where that month has no price, or one of 0."""
    follows = F.add_months(F.lag("month").over(order), 1) == F.col("month")
    return F.when(follows, change(F.col(side), F.lag(side).over(order)))


def store_price_lag(farm: DataFrame, store: DataFrame) -> DataFrame:
    """How closely store prices follow farm prices after 0 to 6 months, for every place and item.

    A farm move is paired with the store move `lag` months later; `correlation`
    is over all such pairs. It is missing where one side never varies. Repeated
    rows of a month count as one with their mean price. Quarterly farm prices,
    and rows without a place, are left out. Both sides of a series meet in one
    shuffle, and all that follows is done where they are.
    """
    series = ["geo_code", "staple"]
    none = F.lit(None).cast("double")
    farm = farm.where("months_in_period = 1 and geo_code is not null").select(*series, "month", F.col("farmgate_equivalent").alias("farm"), none.alias("store"))
    store = at_places_of(store.where("geo_code is not null"), farm).select(*series, "month", none.alias("farm"), F.col("price").alias("store"))
    months = farm.unionByName(store).repartition(*series).groupBy(*series, "month").agg(F.avg("farm").alias("farm"), F.avg("store").alias("store"))
    order = Window.partitionBy(*series).orderBy("month")
    moves = months.select(*series, month_index(F.col("month")).alias("_m"), _move("farm", order).alias("farm"), _move("store", order).alias("store"))
    by_month = Window.partitionBy(*series).orderBy("_m")
    later = F.array(*[F.struct(F.lit(lag).alias("lag"), F.first("store").over(by_month.rangeBetween(lag, lag)).alias("store")) for lag in LAGS])
    pairs = moves.withColumn("_later", later).where("farm is not null").select(*series, "farm", F.inline("_later")).where("store is not null")
    varies = [F.max(side) - F.min(side) > SAME_MOVE for side in ("farm", "store")]
    # `corr` fails where a side is flat, since it divides before the result is looked at.
    correlation = F.try_divide(F.covar_pop("farm", "store"), F.stddev_pop("farm") * F.stddev_pop("store"))
    return pairs.groupBy(*series, "lag").agg(
        F.count("*").alias("pairs"), F.when(varies[0] & varies[1], correlation).alias("correlation"))
