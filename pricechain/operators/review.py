"""Reviews of the price data and the hand-kept tables: declared rules, squeezed farmers, and which pairs to exclude."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricechain.functions.values import change
from pricechain.operators.timeseries import align_periods

#: Prices that differ by less are equal.
CLOSE = 1e-9

UNIQUE, NOT_NULL, ACCEPTED = "unique", "not_null", "accepted"


class Rule(NamedTuple):
    """What holds for a column of a model; `allowed` lists the accepted values."""

    model: str
    column: str
    rule: str
    allowed: tuple[str, ...] = ()


#: The rules that marts and hand-kept tables are kept by.
RULES = [
    *(Rule(model, "staple", UNIQUE) for model in ("build_food_verdicts", "build_growth_since_base", "build_price_changes_yearly",
                                                  "staples", "farm_items", "wholesale_items", "change_only_items")),
    Rule("staples", "commodity", UNIQUE),
    Rule("geo_labels", "label", UNIQUE),
    *(Rule(model, "staple", NOT_NULL) for model in ("build_food_verdicts", "build_growth_since_base", "build_price_changes_yearly")),
    Rule("build_food_verdicts", "cpi_change", NOT_NULL),
    *(Rule(model, column, NOT_NULL) for model in ("build_growth_since_base", "build_price_changes_yearly") for column in ("farm_change", "store_change")),
    Rule("build_change_only_monthly", "farm", NOT_NULL),
    Rule("build_change_only_monthly", "store", NOT_NULL),
    Rule("conform_retail", "commodity_group", NOT_NULL),
    Rule("claims", "source_url", NOT_NULL),
    Rule("build_food_verdicts", "verdict", ACCEPTED, ("suspicious", "cleared")),
    Rule("claims", "role", ACCEPTED, ("suspect", "context")),
    Rule("claims", "stage", ACCEPTED, ("ruling", "charge", "finding", "allegation", "research")),
]


def broken_rules(models: dict[str, DataFrame], rules: Iterable[Rule] = tuple(RULES)) -> DataFrame:
    """The values that break a rule, with the number of rows that hold them: model, column, rule, value, n.

    Each model is read once, whatever number of rules it has. Of a row only the
    values that may break a rule go on, and those are counted before they move.
    A missing value breaks `not_null` alone, and an empty one isn't missing.
    """

    def suspect(rule: Rule) -> Column:
        value = F.col(rule.column)
        may_break = {UNIQUE: value.isNotNull(), NOT_NULL: value.isNull(), ACCEPTED: value.isNotNull() & ~value.isin(*rule.allowed)}[rule.rule]
        return F.when(may_break, F.struct(F.lit(rule.column).alias("column"), F.lit(rule.rule).alias("rule"), value.cast("string").alias("value")))

    parts = []
    for model, rows in models.items():
        own = [suspect(rule) for rule in rules if rule.model == model]
        found = rows.select(F.explode(F.array_compact(F.array(*own))).alias("found")).select(F.lit(model).alias("model"), "found.*")
        parts.append(found.groupBy("model", "column", "rule", "value").agg(F.count("*").alias("n")))
    return reduce(DataFrame.unionByName, parts).where((F.col("rule") != UNIQUE) | (F.col("n") > 1))


def squeeze_episodes(shares: DataFrame) -> DataFrame:
    """Spells in which farmers got less than a year earlier while stores didn't charge less, for every place and item.

    A spell is a longest run of such periods without a gap. Repeated rows of a
    period count as one with their mean prices. Changes compare the means over
    the spell with those of the same periods a year earlier. `ongoing`: the spell
    reaches the latest period of its place and item.
    """
    series = ["geo_code", "staple"]
    periods = shares.groupBy(*series, "month").agg(F.avg("farmgate_equivalent").alias("farm"), F.avg("retail_price").alias("store"),
                                                  F.max("months_in_period").alias("length"))
    latest = periods.groupBy(*series).agg(F.max("month").alias("latest"))
    before = periods.select(*series, F.add_months("month", 12).alias("month"), F.col("farm").alias("farm_before"), F.col("store").alias("store_before"))
    squeezed = periods.join(before, [*series, "month"]).where(
        (F.col("farm") < F.col("farm_before") - CLOSE) & (F.col("store") >= F.col("store_before") - CLOSE))
    order = Window.partitionBy(*series).orderBy("month")
    goes_on = F.lag(F.expr("add_months(month, length)")).over(order) == F.col("month")
    numbered = squeezed.withColumn("_starts", F.when(goes_on, 0).otherwise(1)).withColumn("episode", F.sum("_starts").over(order))
    return numbered.groupBy(*series, "episode").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").alias("periods"),
        change(F.avg("farm"), F.avg("farm_before")).alias("farm_change"), change(F.avg("store"), F.avg("store_before")).alias("store_change"),
    ).join(latest, series).select(*series, "first_month", "last_month", "periods", "farm_change", "store_change", (F.col("last_month") == F.col("latest")).alias("ongoing"))


def exclusion_review(farm: DataFrame, basket: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Which places and items to leave out of the shares, beside what is left out now.

    A farm price at or above the store price suggests that the two are in unlike
    units; a pair with more such periods than others is proposed. `farm` has the
    prices before any exclusion, so a proposal doesn't depend on the present ones.
    """
    pair = ["geo_code", "staple"]
    period = [*pair, "month", "months_in_period"]
    store = align_periods(farm.select(*period), basket, pair, value="price", released="released_at")
    above = F.col("farmgate_equivalent") >= F.col("price") - CLOSE
    compared = farm.join(store, period).groupBy(*pair).agg(F.count("*").alias("periods"), F.count_if(above).alias("at_or_above"))
    now = exclusions.groupBy(*pair).agg(F.max(F.col("month").isNull()).alias("excluded"), F.count_distinct("month").alias("excluded_months"))
    return compared.join(now, pair, "full").fillna(0, ["periods", "at_or_above", "excluded_months"]).fillna(False, ["excluded"]).select(
        *pair, "periods", "at_or_above", (2 * F.col("at_or_above") > F.col("periods")).alias("proposed"), "excluded", "excluded_months")
