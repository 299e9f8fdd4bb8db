"""Published marts: sorted Parquet tables, published together behind a manifest.

Layout under a lake root:

- `<lake>/marts/v=<version>/<mart>/`  one Parquet table per mart, globally
  sorted by the mart's reading order (range partitioning, then a sort within
  partitions, so the write stays parallel);
- `<lake>/marts/manifest/`             append-only: one row per published
  version.  It is written last, so readers that follow the newest manifest
  row never see a half-written version, and a build whose gate fails leaves
  the last good version in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricechain.sources.models import table_exists

#: Reading order of each mart: (SQL expression, descending).
MART_ORDER: dict[str, list[tuple[str, bool]]] = {
    "farmer_share_monthly": [("month", False), ("geo_code", False), ("staple", False)],
    "food_verdicts": [("middle_change", True), ("staple", False)],
    "price_changes_yearly": [("farm_change - store_change", False), ("staple", False)],
    "growth_since_2018": [("store_change - farm_change", True), ("staple", False)],
    "change_only_monthly": [("staple", False), ("month", False)],
    "seasonal_baseline": [("staple", False), ("calendar_month", False)],
}

#: SQL view name of each mart, and of the landed raw snapshots.
VIEW_NAMES = {
    "farmer_share_monthly": "shares",
    "food_verdicts": "verdicts",
    "price_changes_yearly": "changes",
    "change_only_monthly": "change_only",
    "growth_since_2018": "growth",
    "seasonal_baseline": "seasonal",
}


def marts_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/marts"


def manifest_path(lake: str) -> str:
    return f"{marts_root(lake)}/manifest"


def sort_columns(order: list[tuple[str, bool]]) -> list[Column]:
    return [F.expr(e).desc_nulls_last() if desc else F.expr(e).asc_nulls_last() for e, desc in order]


def write_mart(df: DataFrame, path: str, order: list[tuple[str, bool]]) -> None:
    """Write one mart in its reading order."""
    df.orderBy(*sort_columns(order)).write.mode("errorifexists").parquet(path)


def current_version(spark: SparkSession, lake: str) -> dict | None:
    """The newest published version (`version`, `published_at`), or None."""
    if not table_exists(spark, manifest_path(lake)):
        return None
    row = (spark.read.parquet(manifest_path(lake))
           .orderBy(F.col("published_at").desc(), F.col("version").desc()).first())
    return row.asDict() if row else None


def read_mart(spark: SparkSession, lake: str, name: str) -> DataFrame | None:
    """A mart of the newest published version, or None before the first publication."""
    version = current_version(spark, lake)
    if version is None:
        return None
    return spark.read.parquet(f"{marts_root(lake)}/v={version['version']}/{name}")


def publish_if_valid(spark: SparkSession, marts: dict[str, DataFrame], gate: DataFrame, lake: str) -> dict:
    """Publish all marts as a new version only if no error-level check failed.

    The gate is one small row per check; it is evaluated once.  Warnings never
    block.  On success the marts and the gate are written under a new version
    folder, then one manifest row is appended.
    """
    gate_rows = gate.collect()
    blocked = any(r["check"] == "publish" and r["failed"] for r in gate_rows)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    version = f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    outcome = {"version": None if blocked else version, "published": not blocked,
               "failed_checks": [r["check"] for r in gate_rows if r["failed"] and r["severity"] == "error"],
               "gate": gate_rows}
    if blocked:
        return outcome
    folder = f"{marts_root(lake)}/v={version}"
    for name, df in marts.items():
        write_mart(df, f"{folder}/{name}", MART_ORDER[name])
    spark.createDataFrame(gate_rows, gate.schema).write.parquet(f"{folder}/_checks")
    manifest = spark.createDataFrame([(version, now)], "version string, published_at timestamp_ntz")
    manifest.write.mode("append").parquet(manifest_path(lake))
    return outcome


def mart_staleness(spark: SparkSession, lake: str, newest_release: DataFrame, force: bool = False) -> DataFrame:
    """Per mart: rebuild if missing, older than the newest landed release, or forced.

    `newest_release` is a one-row frame with column `newest_release` (the
    latest landing time); with no landed release nothing is stale.
    """
    version = current_version(spark, lake)
    built_at = version["published_at"] if version else None
    present = set()
    if version:
        present = {name for name in MART_ORDER
                   if table_exists(spark, f"{marts_root(lake)}/v={version['version']}/{name}")}
    rows = [(name, name in present, built_at) for name in MART_ORDER]
    marts = spark.createDataFrame(rows, "mart string, present boolean, built_at timestamp_ntz")
    joined = marts.join(F.broadcast(newest_release), how="cross")
    newest = F.col("newest_release")
    reason = (F.when(newest.isNull(), F.lit(None).cast("string"))
              .when(F.lit(force), F.lit("forced"))
              .when(~F.col("present"), F.lit("missing"))
              .when(F.col("built_at") < newest, F.lit("older")))
    return joined.select("mart", "built_at", "newest_release", reason.isNotNull().alias("stale"),
                         reason.alias("reason"))


def register_lake_views(spark: SparkSession, raw: DataFrame, marts: dict[str, DataFrame]) -> list[str]:
    """Register the landed raw snapshots and the marts as temporary SQL views for ad-hoc queries."""
    raw.createOrReplaceTempView("raw")
    names = ["raw"]
    for mart, df in marts.items():
        view = VIEW_NAMES[mart]
        df.createOrReplaceTempView(view)
        names.append(view)
    return names
