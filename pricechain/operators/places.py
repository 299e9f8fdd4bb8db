"""Comparisons between places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Prices that differ by less are equal.
CLOSE = 1e-9


def provinces_of_areas(geolocations: DataFrame) -> DataFrame:
    """Each region and the nation with its provinces: area, place. The nation has all of them, also those whose region is missing or unknown."""
    provinces = geolocations.where("geo_level = 'province'").select(F.col("geo_code").alias("place"), F.col("region_code").alias("area"))
    regions = geolocations.where("geo_level = 'region'").select(F.col("geo_code").alias("area"))
    # There is one nation, so this adds one row for each province.
    nation = geolocations.where("geo_level = 'national'").select(F.col("geo_code").alias("area"))
    return provinces.join(regions, "area").select("area", "place").unionByName(provinces.select("place").crossJoin(nation).select("area", "place"))


def regional_price_spread(conformed: DataFrame, geolocations: DataFrame) -> DataFrame:
    """How each commodity's store price spreads over the provinces of every region and the nation, month by month.

    A province's price is the mean of its rows. `cheapest` and `dearest` are the
    provinces at `low` and `high`; of several, the one with the smallest code.
    `published_price` is the area's own price. A group never holds more than one
    price for each province of the country.
    """
    item = ["commodity", "month"]
    prices = conformed.where("geo_code is not null").groupBy("geo_code", *item).agg(F.avg("price").alias("price"))
    areas = provinces_of_areas(geolocations)
    known = areas.groupBy("area").agg(F.count("*").alias("provinces"))
    spread = prices.withColumnRenamed("geo_code", "place").join(areas, "place").groupBy("area", *item).agg(
        F.count("*").alias("priced"), F.avg("price").alias("mean_price"), F.min("price").alias("low"), F.median("price").alias("median"),
        F.max("price").alias("high"), F.collect_list(F.struct("place", "price")).alias("places"))

    def first_at(edge: str) -> Column:
        return F.array_min(F.transform(F.filter("places", lambda p: F.abs(p["price"] - F.col(edge)) <= CLOSE), lambda p: p["place"]))

    published = prices.select(F.col("geo_code").alias("area"), *item, F.col("price").alias("published_price"))
    return spread.join(known, "area").join(published, ["area", *item], "left").select(
        F.col("area").alias("geo_code"), *item, "provinces", "priced", "mean_price", "low", "median", "high",
        first_at("low").alias("cheapest"), first_at("high").alias("dearest"), "published_price")
