"""Data-quality checks: each returns its violating rows; empty means pass.

The generic checks (unique keys, required fields, accepted values, orphans,
expected members, grid holes, ranges, tolerances) are small relational
patterns: group-and-count, anti joins and full outer joins.  The named checks
apply them to the staged and modelled tables, and the reconciliations
recompute a mart by a second route and compare.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricechain.functions.values import change, month_index, ratio
from pricechain.operators import chain
from pricechain.operators.chain import attach, national
from pricechain.operators.timeseries import at_places_of

#: Severity of each check; checks not listed are errors.
WARN_CHECKS = ("check_share_above_one", "check_price_jumps", "check_freshness")

#: Place levels and units a reference table may hold.
GEO_LEVELS = ("national", "region", "province")
UNITS = ("kg", "pc")

#: The price-index groups the office publishes, and where.
INDEX_GROUPS = (chain.ALL_ITEMS, chain.FUELS, chain.TRANSPORT, chain.DIESEL)
INDEX_PLACE = "CALYRA"

#: A retail table's newest release needs this share of the previous one's filled cells.
FILL_FLOOR = 0.9

#: A national price over this factor of the previous row (or under its inverse) is a jump.
JUMP_FACTOR = 2.0

#: The latest national month may lag the current month by at most this many months.
STALE_MONTHS = 3

#: Tolerances: recomputations, and hand-read retail and farm-gate values (two decimals).
TOLERANCE = 1e-9
SPOT_TOLERANCE = {"retail": 0.005, "farmgate": 0.005, "wholesale": 1e-9, "cpi": 1e-9}


# -- generic checks ---------------------------------------------------------

def key_string(cols: Iterable[str]) -> Column:
    """Key values joined by '|', nulls written as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def check_unique(df: DataFrame, keys: list[str], model: str) -> DataFrame:
    """Key values that occur more than once, with their count."""
    return (df.groupBy(*keys).agg(F.count("*").alias("n")).filter(F.col("n") > 1)
            .select(F.lit(model).alias("model"), key_string(keys).alias("key"), "n"))


def doubtful_series(df: DataFrame, series: list[str]) -> DataFrame:
    """The series that may hold a month twice; every other one surely doesn't.

    Each series marks its months in a set of bits. With as many bits as rows no
    month is repeated, so a series moves as one short row, not month by month.
    """
    words = range(8)
    place = F.pmod(month_index(F.col("month")), F.lit(64 * len(words)))
    bit = F.expr("shiftleft(1L, _place % 64)")
    marks = [F.bit_or(F.when(F.floor(F.col("_place") / 64) == word, bit)).alias(f"_{word}") for word in words]
    marked = df.withColumn("_place", place.cast("int")).groupBy(*series).agg(F.count("*").alias("_rows"), *marks)
    months = sum((F.coalesce(F.bit_count(f"_{word}"), F.lit(0)) for word in words), F.lit(0))
    return marked.where(months < F.col("_rows")).select(*series)


def of_series(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of `df` whose series `wanted` has; nulls match nulls."""
    same = [df[c].eqNullSafe(wanted[c]) for c in wanted.columns]
    return df.join(wanted, reduce(Column.__and__, same), "left_semi")


def check_not_null(df: DataFrame, cols: list[str], model: str) -> DataFrame:
    """Columns with nulls, one row each with the number of such rows (a single pass)."""
    return _null_counts(df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]), cols, model)


def _null_counts(counts: DataFrame, cols: list[str], model: str) -> DataFrame:
    """One row for each column that has nulls, from a row with the number of nulls of each."""
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in cols]))
    return (counts.select(stacked.alias("_c"))
            .select(F.lit(model).alias("model"), "_c.column", "_c.nulls")
            .filter(F.col("nulls") > 0))


def check_accepted_values(df: DataFrame, col: str, values: Iterable[str], model: str, weight: str | None = None) -> DataFrame:
    """Non-null values outside an allowed set (exact, case-sensitive), with counts. A row may stand for several: `weight` has their number."""
    bad = df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
    return bad.groupBy(F.col(col).cast("string").alias("value")).agg((F.sum(weight) if weight else F.count("*")).alias("n")).select(
        F.lit(model).alias("model"), F.lit(col).alias("column"), "value", "n")


def check_missing(expected: DataFrame, present: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `expected` whose keys are absent from `present` (anti join on non-null keys)."""
    have = present.select(*keys).filter(F.col(keys[0]).isNotNull()).distinct()
    return expected.join(have, keys, "left_anti")


def tolerance_differs(actual: Column, expected: Column, tol: float) -> Column:
    """True when values differ by more than `tol`, or exactly one is null."""
    both = actual.isNotNull() & expected.isNotNull()
    return F.when(both, F.abs(actual - expected) > tol).otherwise(~actual.eqNullSafe(expected))


def compare(actual: DataFrame, expected: DataFrame, keys: list[str], values: list[str],
            tol: float = TOLERANCE) -> DataFrame:
    """Full comparison of two computations on `keys`.

    Rows: one per key missing from a side (`side` names the side lacking it,
    `column` null), and one per value column differing beyond `tol`
    null-safely (`side` null). Rows that repeat a key are compared by their
    smallest and largest values.
    """
    def per_key(df: DataFrame, mark: str) -> DataFrame:
        ends = [end(v).alias(f"_{mark}_{name}_{v}") for v in values for name, end in (("low", F.min), ("high", F.max))]
        return df.groupBy(*keys).agg(*ends, F.lit(True).alias(f"_in_{mark}"))

    a, e = per_key(actual, "a"), per_key(expected, "e")
    joined = a.join(e, keys, "full")
    def problem(side: Column, column: Column) -> Column:
        return F.struct(side.cast("string").alias("side"), column.cast("string").alias("column"))

    missing = F.when(F.col("_in_a").isNull(), F.lit("mart")).when(F.col("_in_e").isNull(), F.lit("expected"))
    differing = F.array_compact(F.array(*[
        F.when(tolerance_differs(F.col(f"_a_low_{v}"), F.col(f"_e_low_{v}"), tol)
               | tolerance_differs(F.col(f"_a_high_{v}"), F.col(f"_e_high_{v}"), tol), problem(F.lit(None), F.lit(v))) for v in values]))
    return joined.select(*keys, F.inline(F.when(missing.isNotNull(), F.array(problem(missing, F.lit(None)))).otherwise(differing)))


# -- named checks -----------------------------------------------------------

RETAIL_REQUIRED = ["table_id", "geolocation", "commodity", "month", "released_at"]


def retail_counts(stage_retail: DataFrame) -> DataFrame:
    """What most checks ask of the staged retail panel, from one pass over it.

    One row per release and place, with its number of cells, of filled cells,
    and of nulls in each required column (`no_<column>`).
    """
    return stage_retail.groupBy("table_id", "snapshot_rank", "geolocation", "geo_level").agg(
        F.count("*").alias("cells"), F.count("price").alias("filled"), *[F.count_if(F.col(c).isNull()).alias(f"no_{c}") for c in RETAIL_REQUIRED])


def check_unique_keys(stage_retail: DataFrame, basket: DataFrame, shares: DataFrame) -> DataFrame:
    return (check_unique(stage_retail, ["table_id", "snapshot_rank", "geolocation", "commodity", "month"],
                         "stage_retail")
            .unionByName(check_unique(basket, ["geo_code", "staple", "month"], "basket_prices"))
            .unionByName(check_unique(shares, ["month", "geo_code", "staple"], "farmer_share")))


def check_required_fields(retail: DataFrame, conformed: DataFrame, shares: DataFrame) -> DataFrame:
    """Required columns with nulls. `retail` is what `retail_counts` gives."""
    return (_null_counts(retail.agg(*[F.sum(f"no_{c}").alias(c) for c in RETAIL_REQUIRED]), RETAIL_REQUIRED, "stage_retail")
            .unionByName(check_not_null(conformed, ["geo_code"], "conform_retail"))
            .unionByName(check_not_null(shares, ["month", "geo_code", "staple", "farmgate_price", "retail_price",
                                                 "farmer_share"], "build_farmer_share_monthly")))


def check_accepted(geolocations: DataFrame, staples: DataFrame, retail: DataFrame) -> DataFrame:
    """Place levels and units outside their allowed sets. `retail` is what `retail_counts` gives."""
    return (check_accepted_values(geolocations, "geo_level", GEO_LEVELS, "geolocations")
            .unionByName(check_accepted_values(staples, "unit", UNITS, "staples"))
            .unionByName(check_accepted_values(retail, "geo_level", GEO_LEVELS, "stage_retail", "cells")))


def _latest(df: DataFrame) -> DataFrame:
    return df.filter(F.col("snapshot_rank") == 1)


def _violations(df: DataFrame, kind: str, table_id: Column, value: Column) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), table_id.cast("string").alias("table_id"),
                     value.cast("string").alias("value"))


def check_unmapped_labels(stage_retail: DataFrame, stage_farmgate: DataFrame, stage_wholesale: DataFrame,
                          geolocations: DataFrame, geo_labels: DataFrame, farm_items: DataFrame,
                          wholesale_items: DataFrame) -> DataFrame:
    """Labels and codes in price data or reference tables that cannot be resolved."""
    places = geolocations.select(F.lower("geolocation").alias("_l"))
    retail = (_latest(stage_retail).filter(F.col("geolocation").isNotNull())
              .select("table_id", "geolocation", F.lower("geolocation").alias("_l")).distinct())
    unknown_places = _violations(retail.join(places, "_l", "left_anti"), "retail_geolocation",
                                 F.col("table_id"), F.col("geolocation"))
    labels = geo_labels.select(F.col("label").alias("geo_label"))

    def unlabelled(staged, kind):
        rows = _latest(staged).filter(F.col("geo_label").isNotNull()).select("table_id", "geo_label").distinct()
        return _violations(rows.join(labels, "geo_label", "left_anti"), kind, F.col("table_id"), F.col("geo_label"))

    def unstaged(items, col, staged, kind):
        wanted = items.filter(F.col(col).isNotNull()).select("table_id", F.col(col).alias("commodity")).distinct()
        have = _latest(staged).select("table_id", "commodity")
        return _violations(check_missing(wanted, have, ["table_id", "commodity"]), kind, F.col("table_id"),
                           F.col("commodity"))

    codes = geolocations.select(F.col("geo_code").alias("region_code"))
    regions = geolocations.filter(F.col("region_code").isNotNull()).select("region_code").distinct()
    orphan_regions = _violations(regions.join(codes, "region_code", "left_anti"), "region_code",
                                 F.lit(None), F.col("region_code"))
    return (unknown_places
            .unionByName(unlabelled(stage_farmgate, "farmgate_label"))
            .unionByName(unlabelled(stage_wholesale, "wholesale_label"))
            .unionByName(unstaged(farm_items, "farmgate_commodity", stage_farmgate, "farmgate_commodity"))
            .unionByName(unstaged(wholesale_items, "wholesale_commodity", stage_wholesale, "wholesale_commodity"))
            .unionByName(orphan_regions)
            .distinct())


def check_expected_present(source_tables: DataFrame, stage_retail: DataFrame, stage_farmgate: DataFrame,
                           stage_wholesale: DataFrame, stage_cpi: DataFrame, farm_items: DataFrame) -> DataFrame:
    """Registered tables and mapped farm commodities missing from the latest releases."""
    out = None
    for kind, staged in (("retail", _latest(stage_retail)), ("farmgate", _latest(stage_farmgate)),
                         ("wholesale", _latest(stage_wholesale)), ("cpi", stage_cpi)):
        registered = source_tables.filter(F.col("kind") == kind).select("table_id").distinct()
        missing = _violations(check_missing(registered, staged, ["table_id"]), f"{kind}_table",
                              F.col("table_id"), F.col("table_id"))
        out = missing if out is None else out.unionByName(missing)
    wanted = farm_items.select("table_id", F.col("farmgate_commodity").alias("commodity")).distinct()
    commodities = _violations(check_missing(wanted, _latest(stage_farmgate), ["table_id", "commodity"]),
                              "farmgate_commodity", F.col("table_id"), F.col("commodity"))
    return out.unionByName(commodities)


def check_geography_complete(source_tables: DataFrame, geolocations: DataFrame, stage_retail: DataFrame) -> DataFrame:
    """Places missing from a registered retail table's latest release (an empty cell counts as present).

    The expected grid is registered retail tables times places: both are
    reference tables, so the grid is bounded by their sizes, not by the data.
    """
    tables = source_tables.filter(F.col("kind") == "retail").select("table_id").distinct()
    places = geolocations.select("geo_code", "geolocation", F.lower("geolocation").alias("_l"))
    grid = tables.crossJoin(places)
    present = _latest(stage_retail).select("table_id", F.lower("geolocation").alias("_l")).distinct()
    return grid.join(present, ["table_id", "_l"], "left_anti").select("table_id", "geo_code", "geolocation")


def check_basket_complete(conformed: DataFrame, staples: DataFrame, basket: DataFrame) -> DataFrame:
    """Basket items without a national store price in a month the national retail data covers.

    The grid is covered months times basket items: bounded by the calendar and the item list.
    """
    months = conformed.filter(F.col("geo_level") == "national").select("month").distinct()
    items = staples.select("staple").distinct()
    grid = months.crossJoin(items)
    have = basket.filter(F.col("geo_level") == "national").select("month", "staple")
    return check_missing(grid, have, ["month", "staple"]).select("month", "staple")


def check_cpi_groups(stage_cpi: DataFrame, groups: Iterable[str] = INDEX_GROUPS, place: str = INDEX_PLACE) -> DataFrame:
    """Index groups missing or unexpected, rows at the wrong place, and repeated months."""
    spark = stage_cpi.sparkSession
    groups = list(groups)
    per_group = stage_cpi.groupBy("geolocation", "commodity").agg(
        F.count("*").alias("_n"), F.count_distinct("month").alias("_months"))
    expected = spark.createDataFrame([(g,) for g in groups], "commodity string")
    missing = expected.join(per_group.select("commodity"), "commodity", "left_anti").select(
        "commodity", F.lit(None).cast("string").alias("geolocation"), F.lit("missing").alias("problem"))
    problems = F.array(
        F.when(~F.col("commodity").isin(*groups) | F.col("commodity").isNull(), F.lit("unexpected")),
        F.when(~F.col("geolocation").eqNullSafe(F.lit(place)), F.lit("place")),
        F.when(F.col("_n") > F.col("_months"), F.lit("repeated month")))
    found = (per_group.select("commodity", "geolocation", F.explode(problems).alias("problem"))
             .filter(F.col("problem").isNotNull()))
    return missing.unionByName(found)


def check_positive_prices(conformed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Non-positive latest retail prices, and items whose base-year gap is not positive."""
    prices = conformed.filter(F.col("price") <= 0).select(
        F.lit("price").alias("kind"), F.lit(None).cast("string").alias("staple"), "commodity", "geo_code",
        "month", F.col("price").alias("value"))
    gaps = verdicts.filter(F.col("middle_then") <= 0).select(
        F.lit("middle_then").alias("kind"), "staple", F.lit(None).cast("string").alias("commodity"),
        F.lit(None).cast("string").alias("geo_code"), F.lit(None).cast("date").alias("month"),
        F.col("middle_then").alias("value"))
    return prices.unionByName(gaps)


def check_share_above_one(shares: DataFrame) -> DataFrame:
    """Warn: farmer's shares outside (0, 1], which suggest unlike units."""
    return shares.filter((F.col("farmer_share") <= 0) | (F.col("farmer_share") > 1)).select(
        "month", "geo_code", "staple", "farmer_share")


def check_fill_drop(retail: DataFrame, floor: float = FILL_FLOOR) -> DataFrame:
    """Retail tables whose newest release has under `floor` of the previous release's filled cells. `retail` is what `retail_counts` gives."""
    counts = retail.groupBy("table_id").agg(*[
        F.sum(F.when(F.col("snapshot_rank") == rank, F.col("filled")).otherwise(0)).alias(name) for rank, name in ((1, "latest"), (2, "previous"))])
    return counts.filter((F.col("previous") > 0) & (F.col("latest") < F.lit(floor) * F.col("previous")))


def check_price_jumps(conformed: DataFrame, factor: float = JUMP_FACTOR) -> DataFrame:
    """Warn: national prices over `factor` times or under 1/`factor` of the previous row of the commodity."""
    rows = conformed.filter(F.col("geo_level") == "national").select("commodity", "month", "price")
    order = Window.partitionBy("commodity").orderBy("month", "price")
    with_prev = rows.withColumn("previous_price", F.lag("price").over(order))
    jump = (F.col("price") > F.lit(factor) * F.col("previous_price")) | (F.col("price") < F.col("previous_price") / factor)
    return with_prev.filter(jump).select("commodity", "month", "price", "previous_price")


def check_freshness(conformed: DataFrame, as_of: dt.date | None = None, months: int = STALE_MONTHS) -> DataFrame:
    """Warn when the latest national month is more than `months` before the current month's start."""
    as_of_col = F.lit(as_of) if as_of is not None else F.current_date()
    latest = conformed.filter(F.col("geo_level") == "national").agg(F.max("month").alias("latest_month"))
    return latest.select("latest_month", as_of_col.alias("as_of")).filter(
        F.col("latest_month") < F.add_months(F.trunc("as_of", "MM"), -months))


def check_spot_values(spots: DataFrame, conformed: DataFrame, stage_farmgate: DataFrame,
                      stage_wholesale: DataFrame, stage_cpi: DataFrame, geo_labels: DataFrame,
                      geolocations: DataFrame) -> DataFrame:
    """Hand-read values that the staged data lacks or contradicts.

    Repeated spot rows are grouped with their multiplicity, checked once, and
    reported as many times as they occur.
    """
    spot_cols = ["source", "table_id", "geo_code", "commodity", "month", "price"]
    spot = spots.groupBy(*spot_cols).agg(F.count("*").alias("_times"))
    labels = geo_labels.select(F.col("label").alias("geo_label"), "geo_code")
    national_codes = geolocations.filter(F.col("geo_level") == "national").select("geo_code")
    retail = conformed.select(F.lit("retail").alias("source"), F.lit(None).cast("string").alias("_tid"),
                              "geo_code", "commodity", "month", F.col("price").alias("_v"))
    farm = (_latest(stage_farmgate).join(labels, "geo_label")
            .select(F.lit("farmgate").alias("source"), F.col("table_id").alias("_tid"), "geo_code",
                    "commodity", "month", F.col("price").alias("_v")))
    whole = (_latest(stage_wholesale).join(labels, "geo_label")
             .select(F.lit("wholesale").alias("source"), F.col("table_id").alias("_tid"), "geo_code",
                     "commodity", "month", F.col("price").alias("_v")))
    cpi = (stage_cpi.crossJoin(F.broadcast(national_codes))
           .select(F.lit("cpi").alias("source"), F.col("table_id").alias("_tid"), "geo_code", "commodity",
                   "month", F.col("cpi").alias("_v")))
    values = retail.unionByName(farm).unionByName(whole).unionByName(cpi).filter(F.col("_v").isNotNull())
    # The few spot rows pick their cells out of the panels first.
    asked = ["source", "geo_code", "commodity", "month"]
    values = values.join(spots.select(*asked).distinct(), asked, "left_semi")
    joined = spot.join(values.withColumnRenamed("source", "_src").withColumnRenamed("geo_code", "_geo")
                       .withColumnRenamed("commodity", "_com").withColumnRenamed("month", "_mon"),
                       (spot["source"] == F.col("_src")) & (spot["geo_code"] == F.col("_geo"))
                       & (spot["commodity"] == F.col("_com")) & (spot["month"] == F.col("_mon"))
                       & (spot["table_id"].isNull() | (spot["table_id"] == F.col("_tid"))), "left")
    tol = F.coalesce(*[F.when(F.col("source") == s, F.lit(t)) for s, t in SPOT_TOLERANCE.items()], F.lit(TOLERANCE))
    closest = joined.groupBy(*spot_cols, "_times").agg(
        F.min_by("_v", F.abs(F.col("_v") - F.col("price"))).alias("actual"))
    bad = closest.filter(F.col("actual").isNull() | (F.abs(F.col("actual") - F.col("price")) > tol))
    return (bad.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_times").cast("int"))))
            .select("source", "table_id", "geo_code", "commodity", "month", F.col("price").alias("expected"),
                    "actual"))


# -- recomputations ----------------------------------------------------------

def staged_farm(stage_farmgate: DataFrame, farm_items: DataFrame, geo_labels: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Farm prices in retail units straight from the staged panel; excluded places and months are marked, then dropped."""
    rows = (stage_farmgate.where("snapshot_rank = 1 and price > 0").alias("f")
            .join(farm_items.alias("i"), F.expr("f.table_id = i.table_id and f.commodity = i.farmgate_commodity"))
            .join(geo_labels.alias("l"), F.expr("f.geo_label = l.label"))
            .selectExpr("f.month", "l.geo_code", "i.staple", "f.months_in_period", "f.price / i.retail_yield as farmgate_equivalent"))
    rules = exclusions.groupBy("geo_code", "staple").agg(
        F.bool_or(F.col("month").isNull()).alias("always"), F.collect_set("month").alias("in_months"))
    out = F.coalesce(F.col("always") | F.array_contains("in_months", F.col("month")), F.lit(False))
    return rows.join(rules, ["geo_code", "staple"], "left").where(~out).drop("always", "in_months")


def staged_store(stage_retail: DataFrame, staples: DataFrame, geolocations: DataFrame) -> DataFrame:
    """Store prices of basket items straight from the staged panel."""
    return (stage_retail.where("snapshot_rank = 1 and price is not null").alias("r")
            .join(staples.alias("s"), F.expr("r.commodity = s.commodity"))
            .join(geolocations.alias("g"), F.expr("lower(r.geolocation) = lower(g.geolocation)"))
            .selectExpr("r.month", "g.geo_code", "s.staple", "r.price"))


def expected_farmer_share(farm: DataFrame, basket: DataFrame) -> DataFrame:
    """The farmer's share recomputed from the retail side.

    Each retail row is assigned to every farm period that contains it (a range
    frame of the period lengths in use), instead of expanding the farm periods
    into months as the mart does; the period keeps only with exactly its
    length of retail rows.
    """
    keys = ["geo_code", "staple"]
    lengths = farm.select("months_in_period").distinct()
    # Only series that have farm rows can form a share: drop the rest before expanding.
    retail = (at_places_of(basket, farm)
              .join(farm.select(*keys).distinct(), keys, "left_semi")
              .select(*keys, F.col("month").alias("_rm"), "price"))
    # Each retail month belongs to the periods starting 0 .. length-1 months before it.
    starts = attach(retail, F.broadcast(lengths)).withColumn(
        "_back", F.explode(F.sequence(F.lit(0), F.col("months_in_period") - 1)))
    assigned = starts.select(*keys, "months_in_period", F.add_months("_rm", -F.col("_back")).alias("month"), "price")
    store = assigned.groupBy(*keys, "month", "months_in_period").agg(
        F.count("*").alias("_n"), F.avg("price").alias("retail_price")).filter(
        F.col("_n") == F.col("months_in_period"))
    rows = farm.join(store, [*keys, "month", "months_in_period"])
    return rows.select("month", "geo_code", "staple", "farmgate_equivalent", "retail_price",
                       ratio(F.col("farmgate_equivalent"), F.col("retail_price")).alias("farmer_share"))


def reconcile_farmer_share(shares: DataFrame, farm: DataFrame, basket: DataFrame) -> DataFrame:
    expected = expected_farmer_share(farm, basket)
    keys = ["month", "geo_code", "staple"]
    return compare(shares, expected, keys, ["farmgate_equivalent", "retail_price", "farmer_share"])


def expected_pass_through(shares: DataFrame, index: DataFrame, threshold: float = chain.MOVE_THRESHOLD) -> DataFrame:
    """Pass-through recomputed with a 12-month range frame instead of the mart's self join."""
    cpi = index.filter(F.col("commodity") == chain.ALL_ITEMS).select("month", "cpi")
    real = (national(shares).filter(F.col("months_in_period") == 1).join(cpi, "month")
            .select("staple", "month", (F.col("farmgate_equivalent") / F.col("cpi") * 100).alias("farm"),
                    (F.col("retail_price") / F.col("cpi") * 100).alias("store")))
    idx = F.year("month") * 12 + F.month("month")
    year_back = Window.partitionBy("staple").orderBy(idx).rangeBetween(-12, -12)
    moved = real.select("staple", "farm", "store", F.first("farm").over(year_back).alias("_f0"),
                        F.first("store").over(year_back).alias("_s0")).filter(F.col("_f0").isNotNull())
    farm_change = change(F.col("farm"), F.col("_f0"))
    direction = F.when(farm_change > threshold, "up").when(farm_change < -threshold, "down")
    tagged = moved.select("staple", (F.col("farm") - F.col("_f0")).alias("fm"),
                          (F.col("store") - F.col("_s0")).alias("sm"), direction.alias("d"))

    def months(d):
        return F.sum(F.when(F.col("d") == d, 1).otherwise(0)).cast("bigint")

    def passed(d):
        return ratio(F.sum(F.when(F.col("d") == d, F.col("sm"))), F.sum(F.when(F.col("d") == d, F.col("fm"))))

    return tagged.filter(F.col("d").isNotNull()).groupBy("staple").agg(
        months("up").alias("up_months"), passed("up").alias("up_pass_through"),
        months("down").alias("down_months"), passed("down").alias("down_pass_through"))


def reconcile_pass_through(verdicts: DataFrame, expected: DataFrame) -> DataFrame:
    """Items whose up/down month counts or pass-through differ between the verdicts and a recomputation."""
    cols = ["up_months", "down_months", "up_pass_through", "down_pass_through"]
    a = verdicts.select("staple", *[F.col(c).alias(f"_a_{c}") for c in cols])
    e = expected.select("staple", *[F.col(c).alias(f"_e_{c}") for c in cols])
    joined = a.join(e, "staple", "full")

    def side(prefix, c):
        v = F.col(f"{prefix}{c}")
        return F.coalesce(v, F.lit(0)).cast("double") if c.endswith("months") else v

    diffs = F.explode(F.array(*[F.when(tolerance_differs(side("_a_", c), side("_e_", c), TOLERANCE), F.lit(c))
                                for c in cols]))
    return joined.select("staple", diffs.alias("column")).filter(F.col("column").isNotNull())


def expected_growth(shares: DataFrame, change_only: DataFrame, index: DataFrame,
                    window: DataFrame | dict | None = None) -> DataFrame:
    """Growth since the base year recomputed per source with a join to per-window means."""
    window = chain.windows(shares) if window is None else window
    share_rows = national(shares).select("staple", "month", F.col("farmgate_equivalent").alias("farm"),
                                         F.col("retail_price").alias("store"))
    unlike = change_only.select("staple", "month", "farm", "store")
    rows = attach(share_rows.unionByName(unlike), window)

    def in_range(start, end):
        return (F.col("month") >= F.col(start)) & (F.col("month") <= F.col(end))

    def window_means(start, end, suffix):
        picked = rows.filter(in_range(start, end))
        return picked.groupBy("staple").agg(F.avg("farm").alias(f"farm_{suffix}"),
                                            F.avg("store").alias(f"store_{suffix}"))

    then = window_means("then_start", "then_end", "then")
    now = window_means("now_start", "now_end", "now")
    cpi = attach(index.filter(F.col("commodity") == chain.ALL_ITEMS), window)
    cpi_change = cpi.agg(change(F.avg(F.when(in_range("now_start", "now_end"), F.col("cpi"))),
                                F.avg(F.when(in_range("then_start", "then_end"), F.col("cpi")))).alias("cpi_change"))
    both = then.join(now, "staple").filter(F.col("farm_then").isNotNull() & F.col("store_then").isNotNull()
                                           & F.col("farm_now").isNotNull() & F.col("store_now").isNotNull())
    return attach(both, cpi_change).select(
        "staple", "farm_then", "farm_now", "store_then", "store_now",
        change(F.col("farm_now"), F.col("farm_then")).alias("farm_change"),
        change(F.col("store_now"), F.col("store_then")).alias("store_change"), "cpi_change")


GROWTH_VALUES = ["farm_then", "farm_now", "store_then", "store_now", "farm_change", "store_change", "cpi_change"]


def reconcile_growth(growth: DataFrame, expected: DataFrame) -> DataFrame:
    return compare(growth, expected, ["staple"], GROWTH_VALUES)


def expected_price_changes(shares: DataFrame, change_only: DataFrame) -> DataFrame:
    """Yearly changes recomputed with a 12-month range frame instead of the mart's self join."""
    like = shares.filter("geo_level = 'national'").selectExpr("staple", "month", "months_in_period", "farmgate_equivalent AS farm", "retail_price AS store")
    prices = like.union(change_only.selectExpr("staple", "month", "1", "farm", "store"))
    latest = prices.groupBy("months_in_period").agg(F.max("month").alias("_latest"))
    idx = F.year("month") * 12 + F.month("month")
    back = Window.partitionBy("staple").orderBy(idx).rangeBetween(-12, -12)
    with_back = prices.select("staple", "month", "months_in_period", "farm", "store",
                              F.first("farm").over(back).alias("farm_year_ago"),
                              F.first("store").over(back).alias("store_year_ago"),
                              F.count("*").over(back).alias("_had"))
    now = with_back.join(F.broadcast(latest), "months_in_period").filter(
        (F.col("month") == F.col("_latest")) & (F.col("_had") > 0))
    return now.select("staple", "month", F.col("farm").alias("farm_now"), "farm_year_ago",
                      F.col("store").alias("store_now"), "store_year_ago",
                      change(F.col("farm"), F.col("farm_year_ago")).alias("farm_change"),
                      change(F.col("store"), F.col("store_year_ago")).alias("store_change"))


CHANGE_VALUES = ["farm_now", "farm_year_ago", "store_now", "store_year_ago", "farm_change", "store_change"]


def reconcile_price_changes(yearly: DataFrame, expected: DataFrame) -> DataFrame:
    return compare(yearly, expected, ["staple", "month"], CHANGE_VALUES)


def check_split_adds_up(shares: DataFrame, wholesale: DataFrame) -> DataFrame:
    """Share rows whose wholesale price, trader's cut or cut sum disagree with a recomputation.

    The expected wholesale price of a period comes from forward range frames
    over each wholesale series (one per period length in use), not from the
    mart's period expansion.
    """
    keys = ["geo_code", "staple"]
    idx = F.year("month") * 12 + F.month("month")
    series = Window.partitionBy(*keys).orderBy(idx)
    expected = wholesale.select(*keys, "month", F.lit(1).alias("months_in_period"), F.lit(None).cast("double").alias("_expected")).limit(0)
    for length in [row[0] for row in shares.select("months_in_period").distinct().collect() if row[0]]:
        frame = series.rangeBetween(0, length - 1)
        part = wholesale.select(*keys, "month", F.lit(length).alias("months_in_period"),
                                F.avg("wholesale_price").over(frame).alias("_expected"),
                                F.count("*").over(frame).alias("_n"))
        part = part.filter(F.col("_n") == length).drop("_n")
        expected = expected.unionByName(part)
    # A wholesale month repeated within a release would be averaged twice; keep one value per period.
    expected = expected.groupBy(*keys, "month", "months_in_period").agg(F.first("_expected").alias("_expected"))
    rows = shares.filter(F.col("wholesale_price").isNotNull()).join(
        expected, [*keys, "month", "months_in_period"], "left")
    problems = F.array(
        F.when(tolerance_differs(F.col("wholesale_price"), F.col("_expected"), TOLERANCE), F.lit("wholesale")),
        F.when(tolerance_differs(F.col("trader_cut"), F.col("wholesale_price") - F.col("farmgate_equivalent"),
                                 TOLERANCE), F.lit("trader_cut")),
        F.when(tolerance_differs(F.col("trader_cut") + F.col("store_cut"), F.col("peso_gap"), TOLERANCE), F.lit("sum")))
    return (rows.select("month", "geo_code", "staple", F.explode(problems).alias("problem"))
            .filter(F.col("problem").isNotNull()).distinct())


def check_seasonal(index: DataFrame, baseline: DataFrame, min_years: int = 5) -> DataFrame:
    """Seasonal years not 12 months or not averaging 1; bands disordered, duplicated, too many or thin."""
    none_int = F.lit(None).cast("int")
    years = (index.groupBy("staple", "year").agg(F.count("*").alias("_n"), F.avg("ratio").alias("_mean"))
             .filter((F.col("_n") != 12) | (F.abs(F.col("_mean") - 1) > TOLERANCE))
             .select("staple", "year", none_int.alias("calendar_month"), F.lit("year").alias("problem")))
    order = baseline.filter(~F.coalesce((F.col("ratio_low") <= F.col("ratio_median"))
                                        & (F.col("ratio_median") <= F.col("ratio_high")), F.lit(False))).select(
        "staple", none_int.alias("year"), "calendar_month", F.lit("order").alias("problem"))
    dup = (baseline.groupBy("staple", "calendar_month").count().filter(F.col("count") > 1)
           .select("staple", none_int.alias("year"), "calendar_month", F.lit("duplicate").alias("problem")))
    months = (baseline.groupBy("staple").count().filter(F.col("count") > 12)
              .select("staple", none_int.alias("year"), none_int.alias("calendar_month"), F.lit("months").alias("problem")))
    rng = baseline.filter(~F.col("calendar_month").between(1, 12) | (F.col("years_used") < min_years)).select(
        "staple", none_int.alias("year"), "calendar_month", F.lit("range").alias("problem"))
    return years.unionByName(order).unionByName(dup).unionByName(months).unionByName(rng)


def quality_gate(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per check with its violation count, severity and failure, then the `publish` decision.

    All counts are computed in one Spark job (a union of one-row counts), so
    checks that share models share their scans and shuffles.
    """
    rows = None
    for place, (name, df) in enumerate(checks.items()):
        severity = "warn" if name in WARN_CHECKS else "error"
        one = df.agg(F.count("*").alias("violations")).select(
            F.lit(place).alias("place"), F.lit(name).alias("check"), F.col("violations").cast("bigint").alias("violations"),
            F.lit(severity).alias("severity"), (F.col("violations") > 0).alias("failed"))
        rows = one if rows is None else rows.unionByName(one)
    # One row per check fits in an array, which the decision is read from without counting anything twice.
    every = rows.agg(F.array_sort(F.collect_list(F.struct(*rows.columns))).alias("checks"))
    errors = F.size(F.filter("checks", lambda row: (row["severity"] == "error") & row["failed"]))
    publish = F.struct(F.lit(len(checks)).alias("place"), F.lit("publish").alias("check"), errors.cast("bigint").alias("violations"),
                       F.lit(None).cast("string").alias("severity"), (errors > 0).alias("failed"))
    return every.select(F.inline(F.concat("checks", F.array(publish)))).drop("place")
