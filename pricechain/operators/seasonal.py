"""Seasonality: is this month's price usual for the season?

All windows are partitioned by item (and calendar month or year within it),
so one item's national series sits in one task: about twelve rows a year.
The exact band sorts each (item, calendar month) group, one value per year;
the approximate band uses mergeable quantile sketches in a hash aggregate
instead, for very many items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricechain.functions.values import ratio, round_even

NATIONAL = "national"

#: Years an (item, calendar month) needs before its band is published.
MIN_YEARS = 5

#: An item whose median seasonal ratios span less than this is not seasonal.
MIN_SWING = 0.05

#: Prices from this level up are shown in whole units, below it with 2 decimals.
WHOLE_UNITS_FROM = 20


def _national(basket: DataFrame) -> DataFrame:
    return basket.filter(F.col("geo_level") == NATIONAL)


def seasonal_index(basket: DataFrame) -> DataFrame:
    """National store price over its own year's mean, for complete years before the item's latest year."""
    rows = _national(basket).select("staple", "month", "price", F.year("month").alias("year"))
    latest_year = F.year(F.max("month").over(Window.partitionBy("staple")))
    per_year = Window.partitionBy("staple", "year")
    scored = rows.select("*", latest_year.alias("_latest_year"),
                         F.count("*").over(per_year).alias("_n"),
                         F.avg("price").over(per_year).alias("_mean"))
    used = scored.filter((F.col("year") < F.col("_latest_year")) & (F.col("_n") == 12))
    return used.select("staple", F.col("year").cast("int").alias("year"),
                       F.month("month").cast("int").alias("calendar_month"), "price",
                       ratio(F.col("price"), F.col("_mean")).alias("ratio"))


def _with_swing(band: DataFrame) -> DataFrame:
    per_item = Window.partitionBy("staple")
    swing = F.max("ratio_median").over(per_item) - F.min("ratio_median").over(per_item)
    return band.withColumn("swing", swing)


BAND_COLUMNS = ["staple", "calendar_month", "years_used", "ratio_low", "ratio_median", "ratio_high", "swing"]


def seasonal_band(index: DataFrame, min_years: int = MIN_YEARS) -> DataFrame:
    """Per item and calendar month: low and high after dropping one year at each end, exact median of all years."""
    group = Window.partitionBy("staple", "calendar_month")
    ranked = index.select("staple", "calendar_month", "ratio",
                          F.row_number().over(group.orderBy("ratio")).alias("_rank"),
                          F.count("*").over(group).alias("_n"))
    band = (ranked.groupBy("staple", "calendar_month")
            .agg(F.count("*").alias("years_used"),
                 F.min(F.when(F.col("_rank") == 2, F.col("ratio"))).alias("ratio_low"),
                 F.median("ratio").alias("ratio_median"),
                 F.max(F.when(F.col("_rank") == F.col("_n") - 1, F.col("ratio"))).alias("ratio_high"))
            .filter(F.col("years_used") >= min_years))
    return _with_swing(band).select(*BAND_COLUMNS)


def approx_seasonal_band(index: DataFrame, min_years: int = MIN_YEARS) -> DataFrame:
    """Seasonal band in one aggregate, without a window over the ratios.

    A group has one ratio a year, so its sorted ratios fit one short array.
    """
    sorted_ratios = (index.groupBy("staple", "calendar_month")
                     .agg(F.count("*").alias("years_used"), F.sort_array(F.collect_list("ratio")).alias("_r"))
                     .filter(F.col("years_used") >= min_years))

    def at(place: Column) -> Column:
        return F.get("_r", place.cast("int"))

    n = F.size("_r")
    band = sorted_ratios.select("staple", "calendar_month", "years_used", at(F.lit(1)).alias("ratio_low"),
                                ((at(F.floor((n - 1) / 2)) + at(F.floor(n / 2))) / 2).alias("ratio_median"), at(n - 2).alias("ratio_high"))
    return _with_swing(band).select(*BAND_COLUMNS)


def trailing_level(basket: DataFrame) -> DataFrame:
    """Each item's level: the mean national price of the 12 months before its latest month, if all 12 exist."""
    rows = _national(basket).select("staple", "month", "price")
    latest = F.max("month").over(Window.partitionBy("staple"))
    rows = rows.withColumn("_latest", latest)
    in_range = ((F.col("month") >= F.add_months("_latest", -12))
                & (F.col("month") <= F.add_months("_latest", -1)) & F.col("price").isNotNull())
    agg = rows.groupBy("staple").agg(F.max("_latest").alias("latest_month"),
                                     F.count_if(in_range).alias("_n"),
                                     F.avg(F.when(in_range, F.col("price"))).alias("_level"))
    return agg.select("staple", "latest_month",
                      F.when(F.col("_n") == 12, F.col("_level")).alias("price_level"))


BASELINE_COLUMNS = [
    "staple", "calendar_month", "years_used", "ratio_low", "ratio_median", "ratio_high", "swing",
    "price_level", "usual_low", "usual_median", "usual_high", "latest_month", "recent_month",
    "recent_price", "unit",
]


def seasonal_baseline(band: DataFrame, level: DataFrame, basket: DataFrame) -> DataFrame:
    """The usual price band per item and calendar month beside this year's price of that month."""
    nat = _national(basket)
    recent = (nat.select("staple", "month", "price")
              .join(level.select("staple", "latest_month"), "staple")
              .filter((F.col("month") >= F.add_months("latest_month", -11)) & (F.col("month") <= F.col("latest_month")))
              .groupBy("staple", F.month("month").cast("int").alias("calendar_month"))
              .agg(F.max("month").alias("recent_month"), F.first("price", ignorenulls=True).alias("recent_price")))
    units = basket.groupBy("staple").agg(F.first("unit", ignorenulls=True).alias("unit"))
    out = (band.join(level, "staple")
           .join(recent, ["staple", "calendar_month"], "left")
           .join(units, "staple", "left"))
    level_col = F.col("price_level")
    return out.select(
        "staple", "calendar_month", "years_used", "ratio_low", "ratio_median", "ratio_high", "swing",
        "price_level",
        (F.col("ratio_low") * level_col).alias("usual_low"),
        (F.col("ratio_median") * level_col).alias("usual_median"),
        (F.col("ratio_high") * level_col).alias("usual_high"),
        "latest_month", "recent_month", "recent_price", "unit",
    ).select(*BASELINE_COLUMNS)


def usual_year(baseline: DataFrame) -> DataFrame:
    """Each item's last twelve months with the usual band, oldest first, with a short month label."""
    rows = baseline.filter(F.col("usual_low").isNotNull())
    order = Window.partitionBy("staple").orderBy(F.col("recent_month").asc_nulls_last(), F.col("calendar_month"))
    return rows.select(
        "staple", "calendar_month", "recent_month",
        F.date_format("recent_month", "MMM").alias("label"),
        "usual_low", "usual_median", "usual_high", "recent_price",
        F.row_number().over(order).alias("position"))


def shown(value: Column) -> Column:
    """A price as displayed: whole units from 20 up, else two decimals (half to even)."""
    return F.when(value >= WHOLE_UNITS_FROM, round_even(value, 0)).otherwise(round_even(value, 2))


def season_reading(baseline: DataFrame, min_swing: float = MIN_SWING) -> DataFrame:
    """Per item: seasonal or not, usually cheapest and dearest month, and the latest price against the band."""
    is_latest_row = F.col("recent_month") == F.col("latest_month")
    reading_row = is_latest_row & F.col("usual_low").isNotNull()
    price, low, high = shown(F.col("recent_price")), shown(F.col("usual_low")), shown(F.col("usual_high"))
    verdict = F.when(price > high, F.lit("higher")).when(price < low, F.lit("lower")).otherwise(F.lit("usual"))
    agg = baseline.groupBy("staple").agg(
        F.max("swing").alias("_swing"),
        F.min_by("calendar_month", F.struct("ratio_median", "calendar_month")).alias("_cheapest"),
        F.min_by("calendar_month", F.struct((-F.col("ratio_median")).alias("r"), "calendar_month")).alias("_dearest"),
        F.max("latest_month").alias("latest_month"),
        F.first(F.when(reading_row, verdict), ignorenulls=True).alias("_reading"),
    )
    seasonal = F.col("_swing") >= min_swing
    return agg.select(
        "staple", seasonal.alias("seasonal"),
        F.when(seasonal, F.col("_cheapest")).cast("int").alias("cheapest"),
        F.when(seasonal, F.col("_dearest")).cast("int").alias("dearest"),
        "latest_month",
        F.when(seasonal, F.col("_reading")).alias("reading"))
