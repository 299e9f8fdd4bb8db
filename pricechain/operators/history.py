"""Where published shares come from, and how verdicts stood on earlier days.

Both follow prices back to their releases. A share is an average over prices of
up to three kinds, so the payloads they were read from travel with them through
the same joins. A verdict of an earlier day rests on the releases that were the
newest of their tables then: each release is valid from its day until the next
one of its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricechain.functions.values import change
from pricechain.operators.chain import ALL_ITEMS, NATIONAL, VERDICT_MARGIN
from pricechain.operators.timeseries import TRAILING_MONTHS, align_periods, at_places_of, base_window, in_window


def _months(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))


def release_lineage(shares: DataFrame, farm: DataFrame, store: DataFrame, wholesale: DataFrame) -> DataFrame:
    """The payloads that the prices of each share were read from: one farm and one wholesale payload, and all of the store prices averaged.

    `farm`, `store` and `wholesale` are prices of (month, geo_code, staple), each
    with the `payload_id` it was read from. Repeated shares count once.
    """
    series = ["geo_code", "staple"]
    rows = shares.groupBy("month", *series).agg(F.max("months_in_period").alias("months"), F.max("wholesale_price").isNotNull().alias("has_wholesale"))
    months = rows.select("month", *series, _months(F.col("month"), F.add_months("month", F.col("months") - 1)).alias("_m"))

    def payloads(prices: DataFrame, name: str) -> DataFrame:
        known = at_places_of(prices, shares).select(*series, F.col("month").alias("_m"), "payload_id").distinct()
        return months.join(known, [*series, "_m"]).groupBy("month", *series).agg(F.array_sort(F.collect_set("payload_id")).alias(name))

    # A farm price covers its whole period, so only the period's first month has one.
    read = farm.groupBy("month", *series).agg(F.min("payload_id").alias("farm_payload_id"))
    key = ["month", *series]
    return rows.join(read, key).join(payloads(store, "store_payload_ids"), key).join(payloads(wholesale, "_wholesale"), key, "left").select(
        *key, "farm_payload_id", "store_payload_ids", F.when(F.col("has_wholesale"), F.get("_wholesale", F.lit(0))).alias("wholesale_payload_id"))


def valid_releases(releases: DataFrame) -> DataFrame:
    """The release of each table that counts from a day on: table_id, day, updated. Of several on one day it is the last."""
    return releases.groupBy("table_id", F.to_date("released_at").alias("day")).agg(F.max("updated").alias("updated"))


def as_of(days: DataFrame, valid: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """What was valid on each of `days` (keys, day): the `values` of the latest row of `valid` (keys, day, values) up to that day.

    One pass over both in the order of their days; no pair of days is compared.
    """
    asked = days.select(*keys, "day", F.lit(True).alias("_asked"), *[F.lit(None).cast(valid.schema[name].dataType).alias(name) for name in values])
    given = valid.select(*keys, "day", F.lit(False).alias("_asked"), *values)
    so_far = Window.partitionBy(*keys).orderBy("day", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last(F.when(~F.col("_asked"), F.struct(*values)), ignorenulls=True).over(so_far)
    return asked.unionByName(given).withColumn("_last", last).where("_asked and _last is not null").select(*keys, "day", "_last.*")


def verdict_history(releases: DataFrame, farm: DataFrame, store: DataFrame, index: DataFrame, margin: float = VERDICT_MARGIN) -> DataFrame:
    """Each item's verdict after every release day, from the releases that were out by then: as_of, staple, now_end, middle_change, cpi_change, verdict.

    `releases` has table_id, updated, released_at and kind of all releases. The
    others hold the prices of every release, with its table_id and updated: farm
    prices in retail units, store prices of basket items, and the price index.

    An item's prices change only on days when one of its own tables was released,
    so they are put together once for each such day. The windows move with the
    latest month of all items, so averages are then taken for each release day.
    """
    days = releases.select(F.to_date("released_at").alias("day")).distinct()
    valid = valid_releases(releases)
    national = store.where(F.col("geo_level") == NATIONAL)

    # Which release of each of its tables an item's prices came from, on every day one of them changed.
    tables = farm.select("staple", "table_id").unionByName(national.select("staple", "table_id")).distinct()
    given = tables.join(valid, "table_id")
    turns = given.select("staple", "day").distinct()
    state = as_of(tables.join(turns, "staple"), given, ["staple", "table_id"], ["updated"])

    release = ["staple", "table_id", "updated"]
    farm_then = farm.join(state, release).select("day", "geo_code", "staple", "month", "months_in_period", "farmgate_equivalent")
    store_then = national.join(state, release).select("day", "geo_code", "staple", "month", "price", "updated")
    keys = ["day", "geo_code", "staple"]
    aligned = align_periods(farm_then.select(*keys, "month", "months_in_period"), store_then, keys, value="price", released="updated")
    gaps = farm_then.join(aligned, [*keys, "month", "months_in_period"]).select(
        "staple", F.col("day").alias("since"), "month", (F.col("price") - F.col("farmgate_equivalent")).alias("gap"))

    then_start, then_end = (F.lit(day) for day in base_window())
    then = in_window(F.col("month"), then_start, then_end)
    bases = gaps.groupBy("staple", "since").agg(F.avg(F.when(then, F.col("gap"))).alias("middle_then"), F.count_if(then).alias("then_months"), F.max("month").alias("latest"))

    # All items on all days, each as of its last change; the windows end with the latest month of any of them.
    items = bases.select("staple").distinct().join(turns, "staple").select("staple", "day").distinct()
    changed = items.join(bases.withColumnRenamed("since", "day"), ["staple", "day"], "left").withColumn("since", F.col("day"))
    held = as_of(items.select("staple").distinct().crossJoin(F.broadcast(days)), changed, ["staple"], ["since", "middle_then", "then_months", "latest"])
    ends = held.groupBy("day").agg(F.max("latest").alias("now_end")).where("now_end is not null")
    held = held.join(ends, "day").withColumn("now_start", F.add_months("now_end", 1 - TRAILING_MONTHS))

    windows = held.select("staple", "since", "now_start", "now_end").distinct()
    now = (windows.withColumn("month", _months(F.col("now_start"), F.col("now_end"))).where(~then).join(gaps, ["staple", "since", "month"])
           .groupBy("staple", "since", "now_end").agg(F.avg("gap").alias("middle_now")))

    indexes = index.select("table_id").distinct()
    index_then = as_of(indexes.crossJoin(F.broadcast(days)), valid.join(indexes, "table_id"), ["table_id"], ["updated"])
    cpi = index.where(F.col("commodity") == ALL_ITEMS).join(index_then, ["table_id", "updated"]).join(ends, "day")
    recent = in_window(F.col("month"), F.add_months("now_end", 1 - TRAILING_MONTHS), F.col("now_end"))
    inflation = cpi.groupBy("day").agg(change(F.avg(F.when(recent, F.col("cpi"))), F.avg(F.when(then, F.col("cpi")))).alias("cpi_change"))

    grown = held.where("then_months > 0").join(now, ["staple", "since", "now_end"]).join(inflation, "day", "left").withColumn(
        "middle_change", change(F.col("middle_now"), F.col("middle_then")))
    suspicious = F.coalesce(F.col("middle_change") > F.col("cpi_change") + F.lit(margin), F.lit(False))
    return grown.select(F.col("day").alias("as_of"), "staple", "now_end", "middle_change", "cpi_change",
                        F.when(suspicious, "suspicious").otherwise("cleared").alias("verdict"))
