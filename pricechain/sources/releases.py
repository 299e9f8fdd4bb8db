"""Releases: which downloaded bodies are sound, which releases are landed, and
which ones the models read.

A release is one re-publication of a whole table, identified by
`(table_id, updated)`, where `updated` is the office's release time written
`YYYYMMDDTHHMMSS`.  Only metadata and a short byte prefix of each body are
touched here; body parsing lives in `pricechain.sources.bodies`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Folder of the office's retail price tables; a listed table there counts as
#: retail even when no registry row names it.
RETAIL_FOLDER = "DB/2M/RP2018"

#: The first two header fields of each table layout, as published.
LAYOUT_FIELDS = {
    "geo_commodity": ("Geolocation", "Commodity"),
    "geo_type": ("Geolocation", "Type"),
    "commodity_geo": ("Commodity", "Geolocation"),
    "geo_species": ("Geolocation", "Species"),
    "geo_description": ("Geolocation", "Commodity Description"),
}

#: Layout assumed for a table that no registry row names.
DEFAULT_LAYOUT = "geo_commodity"

#: Snapshots the models read per table, newest first; the price index reads one.
KEEP_SNAPSHOTS = 2
KEEP_INDEX_SNAPSHOTS = 1

RELEASE_TIME_FORMAT = "yyyyMMdd'T'HHmmss"


def header_prefix(fields: tuple[str, str]) -> bytes:
    """Bytes a sound body of a layout starts with: both fields quoted, then a comma."""
    return (",".join(f'"{name}"' for name in fields) + ",").encode("latin-1")


def layout_prefix(layout: Column) -> Column:
    """Expected header bytes for a layout name (null for an unknown layout)."""
    expr = None
    for name, fields in LAYOUT_FIELDS.items():
        value = F.lit(bytearray(header_prefix(fields)))
        expr = F.when(layout == name, value) if expr is None else expr.when(layout == name, value)
    return expr


def release_time(updated: Column) -> Column:
    return F.to_timestamp_ntz(updated, F.lit(RELEASE_TIME_FORMAT))


def landed_path(table_id: Column, updated: Column) -> Column:
    """Where a landed release is stored, relative to the lake root."""
    return F.concat(F.lit("raw/table="), table_id, F.lit("/updated="), updated, F.lit(".csv"))


def validate_payloads(payloads: DataFrame, source_tables: DataFrame) -> DataFrame:
    """Accept or reject every downloaded body by its table's expected header bytes.

    A body is accepted when it starts with exactly the header bytes of its
    table's layout (compared as bytes, case-sensitive).  A rejected body is an
    `html` error page when, after leading white space, it starts with `<`;
    otherwise it has the wrong `layout`.
    """
    registry = source_tables.select("table_id", "layout")
    with_layout = payloads.join(registry, "table_id", "left")
    expected = F.coalesce(F.col("layout"), F.lit(DEFAULT_LAYOUT))
    prefix = layout_prefix(expected)
    head = F.substring(F.col("content"), 1, F.length(prefix))
    accepted = F.coalesce(head == prefix, F.lit(False))
    # Only rejected bodies are decoded, and only to look for a leading '<'.
    is_html = F.decode(F.col("content"), "ISO-8859-1").rlike(r"^\s*<")
    return with_layout.select(
        "payload_id", "table_id", "updated",
        expected.alias("expected_layout"),
        accepted.alias("accepted"),
        F.when(accepted, F.lit(None).cast("string"))
        .when(is_html, F.lit("html"))
        .otherwise(F.lit("layout")).alias("reason"),
        F.length("content").cast("bigint").alias("n_bytes"),
        "folder", "fetched_at",
    )


def listed_releases(listing: DataFrame, source_tables: DataFrame, latest_poll_only: bool = False) -> DataFrame:
    """Table releases the office's listing offers, one row per (folder, table, release).

    Sub-folder entries are skipped; retail-folder tables always count, other
    folders only for registered tables.  With `latest_poll_only` each listed
    (folder, id) contributes only the entries of its latest poll.
    """
    tables = listing.filter((F.col("type") == "t") & F.col("updated").isNotNull())
    if latest_poll_only:
        per_entry = Window.partitionBy("folder", "id")
        tables = (tables.withColumn("_last_poll", F.max("polled_at").over(per_entry))
                  .filter(F.col("polled_at") == F.col("_last_poll")))
    tables = tables.select(
        "folder",
        F.regexp_replace("id", r"\.px$", "").alias("table_id"),
        F.regexp_replace("updated", "[-:]", "").alias("updated"),
    )
    registry = source_tables.select("table_id", "kind")
    return (tables.join(registry, "table_id", "left")
            .filter((F.col("folder") == RETAIL_FOLDER) | F.col("kind").isNotNull())
            .select("folder", "table_id", "updated",
                    F.coalesce("kind", F.lit("retail")).alias("kind"))
            .distinct())


def accepted_payloads(payloads: DataFrame, source_tables: DataFrame) -> DataFrame:
    """Payload metadata of accepted bodies; the body itself is not carried."""
    return (validate_payloads(payloads, source_tables)
            .filter("accepted")
            .select("payload_id", "table_id", "updated", "fetched_at", "n_bytes"))


def landed_releases(listing: DataFrame, payloads: DataFrame, source_tables: DataFrame, judged: DataFrame | None = None) -> DataFrame:
    """One row per listed release with an accepted body: what the landing job stores.

    Of several accepted downloads of one release the earliest fetched wins,
    then the smallest payload id.  The choice is a hash aggregate on the
    release key (partial aggregation map-side), not a sort of the bodies.
    `judged` holds what `validate_payloads` found, if that is known already.
    """
    releases = listed_releases(listing, source_tables).select("table_id", "updated").distinct()
    accepted = accepted_payloads(payloads, source_tables) if judged is None else judged.where("accepted")
    winners = (accepted.join(releases, ["table_id", "updated"], "left_semi")
               .groupBy("table_id", "updated")
               .agg(F.min(F.struct("fetched_at", "payload_id", "n_bytes")).alias("w")))
    return winners.select(
        "table_id", "updated",
        release_time(F.col("updated")).alias("released_at"),
        landed_path(F.col("table_id"), F.col("updated")).alias("path"),
        F.col("w.payload_id").alias("payload_id"),
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.n_bytes").alias("n_bytes"),
    )


def new_releases(listing: DataFrame, payloads: DataFrame, source_tables: DataFrame) -> DataFrame:
    """The download plan: releases the latest listing offers without an accepted body yet."""
    offered = listed_releases(listing, source_tables, latest_poll_only=True)
    have = accepted_payloads(payloads, source_tables).select("table_id", "updated")
    return offered.join(have, ["table_id", "updated"], "left_anti").select(
        "folder", "table_id", "updated", "kind")


def snapshot_catalog(landed: DataFrame, source_tables: DataFrame) -> DataFrame:
    """Landed releases with kind, recency rank per table and whether models read them.

    The rank is computed on the catalog (one row per release), never on cells.
    Keeps `payload_id` so readers can fetch exactly the kept bodies.
    """
    registry = source_tables.select("table_id", "kind")
    newest_first = Window.partitionBy("table_id").orderBy(F.col("updated").desc())
    kind = F.coalesce(F.col("kind"), F.lit("retail"))
    rank = F.rank().over(newest_first)
    return (landed.join(registry, "table_id", "left")
            .select("table_id", "updated", "released_at", kind.alias("kind"),
                    rank.cast("int").alias("snapshot_rank"), "payload_id", "n_bytes")
            .withColumn("kept", F.col("snapshot_rank") <= F.when(
                F.col("kind") == "cpi", KEEP_INDEX_SNAPSHOTS).otherwise(KEEP_SNAPSHOTS)))


def require_snapshots(catalog: DataFrame) -> DataFrame:
    """An empty landed store is an error, not an empty result."""
    if catalog.isEmpty():
        raise ValueError("no landed snapshots: the landed store is empty")
    return catalog
