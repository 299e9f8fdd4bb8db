"""Judged and parsed releases, kept for good: each body is read once to accept it, and parsed once.

Releases never change once they are out, so their cells are stored in a lasting
table, in one folder per table and release. As in a body, the cells of a place and
commodity share a row, which is far less to sort, write and read than a row for
each; they become rows of their own when they are read. A new release adds its own folder; a
build then reads the releases it wants, and parses only bodies that nobody has
asked for before.

A parse writes its cells first and then lists its releases. Whatever a stopped
run left behind is in no list, and nobody reads it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricechain.functions import labels, values
from pricechain.operators import sketches, staging
from pricechain.session import checkpoint_dir
from pricechain.sources import bodies, releases
from pricechain.sources.models import table_exists
from pricechain.sources.releases import DEFAULT_LAYOUT, RELEASE_TIME_FORMAT, validate_payloads

#: Per kind: how a body is parsed, and the columns its lines are stored with.
PANELS: dict[str, tuple[Callable[..., DataFrame], str]] = {
    "retail": (staging.retail_lines, "geolocation string, commodity string, geo_level string, cells array<struct<month: date, price: double>>"),
    "farmgate": (staging.farmgate_lines, "geolocation string, geo_label string, geo_level string, commodity string, cells array<struct<month: date, months_in_period: int, price: double>>"),
    "wholesale": (staging.wholesale_lines, "geolocation string, geo_label string, geo_level string, commodity string, cells array<struct<month: date, price: double>>"),
    "cpi": (staging.cpi_lines, "commodity string, geolocation string, cells array<struct<month: date, cpi: double>>"),
}
SKETCH_COLUMNS = "commodity string, month date, prices bigint, sketch binary"
RELEASE = ["payload_id", "table_id", "updated", "n_bytes"]
DOWNLOAD = ["payload_id", "table_id", "updated", "fetched_at"]
JUDGED_SCHEMA = "payload_id bigint, table_id string, updated string, fetched_at timestamp_ntz, expected_layout string, accepted boolean, n_bytes bigint"
JUDGED = [field.split()[0] for field in JUDGED_SCHEMA.split(", ")]


def _parser_version() -> str:
    """Changes with the code that parses or sketches bodies, and with no other."""
    source = b"".join(Path(module.__file__).read_bytes() for module in (bodies, labels, releases, sketches, staging, values))
    return hashlib.sha1(source).hexdigest()[:8]


class ReleasePanels:
    """The stored cells of the releases in one place: an input folder or a lake."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        name = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:20]
        self.folder = f"{checkpoint_dir(spark).rstrip('/')}/panels/{name}-{_parser_version()}"

    def judged(self, payloads: DataFrame, source_tables: DataFrame) -> DataFrame:
        """What `validate_payloads` says about each download. Only downloads that are new, or whose table has another layout now, are read."""
        path = f"{self.folder}/judged"
        known = self._judged(path)
        layouts = source_tables.select("table_id", "layout")
        present = payloads.select(*DOWNLOAD).join(layouts, "table_id", "left").withColumn("expected_layout", F.coalesce("layout", F.lit(DEFAULT_LAYOUT))).drop("layout")
        key = [*DOWNLOAD, "expected_layout"]
        new = [row[0] for row in present.join(known, key, "left_anti").select("payload_id").collect()]
        if new:
            validate_payloads(payloads.where(F.col("payload_id").isin(new)), source_tables).select(*JUDGED).write.mode("append").parquet(path)
            known = self._judged(path)
        return present.join(known, key)

    def _judged(self, path: str) -> DataFrame:
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], JUDGED_SCHEMA)
        # Two runs may have judged the same download at the same time.
        return self.spark.read.schema(JUDGED_SCHEMA).parquet(path).dropDuplicates([*DOWNLOAD, "expected_layout"])

    def listed(self, kind: str) -> DataFrame:
        """The releases whose cells are stored, with the parse (`batch`) to read them from."""
        path = f"{self.folder}/{kind}/releases"
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], "payload_id bigint, table_id string, updated string, n_bytes bigint, batch string")
        # Two runs may have parsed the same release at the same time.
        return self.spark.read.parquet(path).groupBy(*RELEASE).agg(F.min("batch").alias("batch"))

    def read(self, kind: str, wanted: DataFrame, payloads: DataFrame) -> DataFrame:
        """All cells of `wanted` (rows of the release catalog), with the catalog's columns; what isn't stored yet is parsed first."""
        parse, columns = PANELS[kind]

        def cells(missing: DataFrame) -> DataFrame:
            parsed = parse(bodies.kept_bodies(payloads, missing.withColumn("kept", F.lit(True)), (kind,)))
            return parsed.withColumn("updated", F.date_format("released_at", RELEASE_TIME_FORMAT)).drop("snapshot_rank", "released_at")

        return self._stored(kind, columns, wanted, cells).selectExpr("*", "inline(cells)").drop("cells")

    def price_sketches(self, wanted: DataFrame, payloads: DataFrame) -> DataFrame:
        """A quantile sketch of each commodity's province prices, per month of each wanted retail release. Releases are sketched once."""
        return self._stored("retail-sketches", SKETCH_COLUMNS, wanted, lambda missing: sketches.monthly_sketches(self.read("retail", missing, payloads)).hint("rebalance", "table_id", "updated"))

    def _stored(self, kind: str, columns: str, wanted: DataFrame, make: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The stored rows of the wanted releases. `make` gives those of the releases that aren't stored yet, with table_id and updated, each release in few partitions: every one is a file."""
        cells = f"{self.folder}/{kind}/cells"
        missing = wanted.join(self.listed(kind), RELEASE, "left_anti")
        if not missing.isEmpty():
            batch = uuid.uuid4().hex
            make(missing).write.partitionBy("table_id", "updated").parquet(f"{cells}/batch={batch}")
            missing.select(*RELEASE, F.lit(batch).alias("batch")).coalesce(1).write.mode("append").parquet(f"{self.folder}/{kind}/releases")
        if not table_exists(self.spark, f"{cells}/batch=*/table_id=*/updated=*"):
            stored = self.spark.createDataFrame([], f"{columns}, batch string, table_id string, updated string")
        else:
            stored = self.spark.read.schema(f"{columns}, batch string, table_id string, updated string").parquet(cells)
        return stored.join(wanted.join(self.listed(kind), RELEASE), ["batch", "table_id", "updated"]).drop("batch")
