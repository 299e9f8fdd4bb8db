"""Access to the job's input tables, stored as one Parquet dataset each."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

#: Raw inputs: the office's table listing and every downloaded response body.
RAW_TABLES = ("table_listing", "release_payloads")

#: Hand-kept reference tables.
REFERENCE_TABLES = (
    "source_tables", "geolocations", "geo_labels", "staples", "farm_items",
    "wholesale_items", "change_only_items", "exclusions", "spot_checks", "claims",
)


class Tables:
    """Lazily opened input tables under one root folder.

    Each attribute is a DataFrame over `<root>/<name>.parquet`; nothing is read
    until an action runs, so column pruning and filters reach the scans.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @cached_property
    def table_listing(self) -> DataFrame:
        return self.read("table_listing")

    @cached_property
    def release_payloads(self) -> DataFrame:
        return self.read("release_payloads")

    @cached_property
    def source_tables(self) -> DataFrame:
        return self.read("source_tables")

    @cached_property
    def geolocations(self) -> DataFrame:
        return self.read("geolocations")

    @cached_property
    def geo_labels(self) -> DataFrame:
        return self.read("geo_labels")

    @cached_property
    def staples(self) -> DataFrame:
        return self.read("staples")

    @cached_property
    def farm_items(self) -> DataFrame:
        return self.read("farm_items")

    @cached_property
    def wholesale_items(self) -> DataFrame:
        return self.read("wholesale_items")

    @cached_property
    def change_only_items(self) -> DataFrame:
        return self.read("change_only_items")

    @cached_property
    def exclusions(self) -> DataFrame:
        return self.read("exclusions")

    @cached_property
    def spot_checks(self) -> DataFrame:
        return self.read("spot_checks")

    @cached_property
    def claims(self) -> DataFrame:
        return self.read("claims")
