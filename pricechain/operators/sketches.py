"""Quantiles of very many prices, from sketches that can be merged.

An exact quantile needs all prices of its group in order. A KLL sketch keeps a
few hundred of them, and sketches of parts merge into one of the whole. So each
release is sketched once, month by month, and any longer period is answered
from the sketches alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Prices that a sketch keeps at its top level. Groups of fewer prices are exact.
SKETCH_SIZE = 800

#: A quantile's true rank is this close to the one asked for: about three times what 99 in 100 quantiles keep to.
RANK_ERROR = 0.01

#: The quantiles of a price spread, by column.
SPREAD = {"p10": 0.1, "p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9}


def monthly_sketches(panel: DataFrame) -> DataFrame:
    """One sketch of each commodity's province prices per release and month. Empty cells don't count."""
    prices = panel.where("geo_level = 'province' and price is not null and month is not null")
    return prices.groupBy("table_id", "updated", "commodity", "month").agg(
        F.count("*").alias("prices"), F.kll_sketch_agg_double("price", F.lit(SKETCH_SIZE)).alias("sketch"))


def merged_spread(sketches: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """The number of prices and their quantiles per group of `by`, from sketches that cover it."""
    merged = sketches.groupBy(*by).agg(F.sum("prices").alias("prices"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("_sketch"))
    return merged.withColumns({name: F.kll_sketch_get_quantile_double("_sketch", F.lit(rank)) for name, rank in SPREAD.items()}).drop("_sketch")
