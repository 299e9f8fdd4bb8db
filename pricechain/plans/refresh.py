"""The daily refresh: land new releases, rebuild stale marts, check, publish.

1. land every listed release with an accepted body that is not stored yet
   (idempotent; rejected bodies are quarantined);
2. decide per mart whether to rebuild (missing, older than the newest landed
   release, or forced); if nothing is stale, stop;
3. build all models once, run every check of the build in one Spark job;
4. publish the six marts together only if no error-level check failed; a
   failed gate leaves the last good version readable.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricechain.plans.build import PriceBuild
from pricechain.session import checkpoint_dir
from pricechain.sources import landing, marts, releases
from pricechain.sources.models import files_version
from pricechain.sources.tables import Tables
from pricechain.streaming.landing import run_landing_stream


def newest_landed(spark: SparkSession, lake: str, tables: Tables) -> DataFrame:
    """One row: the latest landing time of the landed store (or of what would be landed)."""
    stored = landing.read_landed(spark, lake, with_content=True)
    if stored is not None:
        return stored.agg(F.max("landed_at").alias("newest_release"))
    source = releases.landed_releases(tables.table_listing, tables.release_payloads, tables.source_tables)
    return source.agg(F.max("fetched_at").alias("newest_release"))


def refresh_and_publish(spark: SparkSession, root: str, lake: str, force: bool = False,
                        as_of: dt.date | None = None) -> dict:
    """Run the daily refresh over the input tables under `root` into the lake at `lake`."""
    tables = Tables(spark, root)
    landed = landing.land_releases(spark, root, lake)
    staleness = marts.mart_staleness(spark, lake, newest_landed(spark, lake, tables), force).collect()
    stale = [r["mart"] for r in staleness if r["stale"]]
    outcome = {"landed": landed, "stale": stale, "published": False, "version": None, "failed_checks": [],
               "gate": None}
    if not stale:
        return outcome
    build = PriceBuild(spark, root, tables=tables, as_of=as_of, lake=lake)
    for kind in ("retail", "farmgate", "wholesale"):
        # Checks compare the two newest releases, so both are parsed in one pass over the bodies.
        build.panel(kind)
    outcome.update(marts.publish_if_valid(spark, build.marts(), build.quality_gate, lake))
    return outcome


def default_lake(spark: SparkSession, root: str) -> str:
    """The lasting lake of the named jobs: in the checkpoint folder, named by the input folder's path alone."""
    return f"{checkpoint_dir(spark).rstrip('/')}/lakes/{hashlib.sha1(root.rstrip('/').encode('utf-8')).hexdigest()[:20]}"


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Land new releases in the default lake, quarantine rejected payloads, and read the landed store back."""
    lake = default_lake(spark, root)
    landing.land_releases(spark, root, lake)
    stored = landing.read_landed(spark, lake)
    return spark.createDataFrame([], releases_schema()) if stored is None else stored


GATE_SCHEMA = "check string, violations bigint, severity string, failed boolean"


def refresh_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the refresh into the default lake; report the quality gate of this run.

    One row per check with the published version (null when the gate blocked
    publication).  When nothing was stale, the gate of the published version
    is read back from the lake.
    """
    lake = default_lake(spark, root)
    outcome = refresh_and_publish(spark, root, lake)
    if outcome["gate"] is not None:
        # The gate is one row per check, already computed by the run.
        gate = spark.createDataFrame([tuple(r) for r in outcome["gate"]], GATE_SCHEMA)
        return gate.withColumn("version", F.lit(outcome["version"]).cast("string")).withColumn(
            "published", F.lit(outcome["published"]))
    version = marts.current_version(spark, lake)
    if version is not None:
        checks = spark.read.parquet(f"{marts.marts_root(lake)}/v={version['version']}/_checks")
        return checks.withColumn("version", F.lit(version["version"])).withColumn("published", F.lit(True))
    return PriceBuild(spark, root).quality_gate.withColumn("version", F.lit(None).cast("string")).withColumn(
        "published", F.lit(False))


def staleness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per mart of the default lake: stale or not, and why."""
    lake = default_lake(spark, root)
    return marts.mart_staleness(spark, lake, newest_landed(spark, lake, Tables(spark, root)))


def lake_views(spark: SparkSession, root: str) -> DataFrame:
    """Register `raw` and the mart views over this build; return each view's row count.

    `raw` has the cells of the landed store of the default lake when it exists,
    else those of the releases the landing job would store.
    """
    lake = default_lake(spark, root)
    raw = PriceBuild(spark, root, lake=lake).raw_cells
    build = PriceBuild(spark, root)
    published = {name: marts.read_mart(spark, lake, name) for name in marts.MART_ORDER}
    models = {name: df if df is not None else build.marts()[name] for name, df in published.items()}
    names = marts.register_lake_views(spark, raw, models)
    counts = " UNION ALL ".join(f"SELECT '{n}' AS view, count(*) AS n_rows FROM {n}" for n in names)
    return spark.sql(counts)


def stream_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Land the payload table through the incremental stream into the default lake and read the store back.

    The stream's checkpoint lies beside the lake. A stream knows its files by
    path alone, so each state of the files has a checkpoint of its own: a later
    call reads nothing again while they are the same, and all of them once they
    have changed. Landing adds only what is not stored yet.
    """
    lake = default_lake(spark, root)
    tables = Tables(spark, root)
    source = f"{root.rstrip('/')}/release_payloads*.parquet"
    run_landing_stream(spark, source, tables.table_listing, tables.source_tables, lake,
                       f"{lake}/stream/{files_version(spark, source)}")
    stored = landing.read_landed(spark, lake)
    if stored is None:
        return spark.createDataFrame([], releases_schema())
    return stored


def releases_schema() -> str:
    return ("table_id string, updated string, released_at timestamp_ntz, path string, payload_id bigint, "
            "fetched_at timestamp_ntz, n_bytes bigint")
