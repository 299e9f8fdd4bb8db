"""The landed store: every accepted release body, stored once, byte for byte.

Layout under a lake root:

- `<lake>/landed/`      Parquet, one row per landed release: table_id, updated,
                         released_at, path, payload_id, fetched_at, n_bytes,
                         the body `content` unchanged, and landed_at, when it
                         was stored (UTC);
- `<lake>/quarantine/`  Parquet, one row per rejected payload with its reason;
- `<lake>/pending/`     Parquet, accepted payloads whose release no listing row
                         named when they arrived in the stream.

Landing is append-only and idempotent: a batch adds only releases (and
rejected payloads) not already stored, so a rerun or a replayed batch adds
nothing.  Each append is one Spark write job, committed atomically, so a
stopped run leaves either its whole batch or nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricechain.sources import releases
from pricechain.sources.models import table_exists

LANDED_COLUMNS = ["table_id", "updated", "released_at", "path", "payload_id", "fetched_at", "n_bytes"]
QUARANTINE_COLUMNS = ["payload_id", "table_id", "updated", "expected_layout", "reason", "fetched_at", "n_bytes"]


def landed_path(lake: str) -> str:
    return f"{lake.rstrip('/')}/landed"


def quarantine_path(lake: str) -> str:
    return f"{lake.rstrip('/')}/quarantine"


def pending_path(lake: str) -> str:
    return f"{lake.rstrip('/')}/pending"


def read_landed(spark: SparkSession, lake: str, with_content: bool = False) -> DataFrame | None:
    """The landed store, or None when nothing was landed yet."""
    path = landed_path(lake)
    if not table_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    return df if with_content else df.select(*LANDED_COLUMNS)


def _not_stored(df: DataFrame, spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    if not table_exists(spark, path):
        return df
    stored = spark.read.parquet(path).select(*keys)
    return df.join(stored, keys, "left_anti")


def land_batch(spark: SparkSession, payloads: DataFrame, listing: DataFrame, source_tables: DataFrame,
               lake: str) -> dict:
    """Land the accepted, listed, not yet stored releases of `payloads`; quarantine rejected payloads.

    Among several accepted payloads of one release the earliest fetched wins
    (then the smallest id).  Returns the numbers of rows appended.
    """
    winners = releases.landed_releases(listing, payloads, source_tables)
    # Release metadata only (one small row per release) is cached and counted;
    # bodies go from the payload scan straight into the store's write.
    new = _not_stored(winners, spark, landed_path(lake), ["table_id", "updated"]).cache()
    rejected = (releases.validate_payloads(payloads, source_tables)
                .filter(~F.col("accepted")).select(*QUARANTINE_COLUMNS))
    rejected = _not_stored(rejected, spark, quarantine_path(lake), ["payload_id"]).cache()
    landed, quarantined = new.count(), rejected.count()
    if landed:
        bodies = payloads.select("payload_id", "content")
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        (new.join(bodies, "payload_id").select(*LANDED_COLUMNS, "content", F.lit(now).cast("timestamp_ntz").alias("landed_at"))
         .write.mode("append").parquet(landed_path(lake)))
    if quarantined:
        rejected.write.mode("append").parquet(quarantine_path(lake))
    new.unpersist()
    rejected.unpersist()
    return {"landed": landed, "quarantined": quarantined}


def listed_by_now(spark: SparkSession, listing: DataFrame, source_tables: DataFrame, lake: str) -> DataFrame | None:
    """Waiting payloads whose release is listed by now and not stored yet, or None.

    They are found by their names alone; of those that have been landed since,
    or still wait, no body is read.
    """
    path = pending_path(lake)
    if not table_exists(spark, path):
        return None
    listed = releases.listed_releases(listing, source_tables).select("table_id", "updated")
    names = spark.read.parquet(path).select("payload_id", "table_id", "updated").join(listed, ["table_id", "updated"], "left_semi")
    ids = [row.payload_id for row in _not_stored(names, spark, landed_path(lake), ["table_id", "updated"]).select("payload_id").collect()]
    return spark.read.parquet(path).where(F.col("payload_id").isin(ids)) if ids else None


def land_arrivals(spark: SparkSession, arrivals: DataFrame, listing: DataFrame, source_tables: DataFrame, lake: str) -> dict:
    """Land payloads that are seen only once, together with earlier ones that waited for their listing row."""
    path = pending_path(lake)
    ready = listed_by_now(spark, listing, source_tables, lake)
    # A repeated batch may hold payloads that already wait.
    together = arrivals if ready is None else arrivals.unionByName(ready.join(arrivals.select("payload_id"), "payload_id", "left_anti"))
    outcome = land_batch(spark, together, listing, source_tables, lake)
    listed = releases.listed_releases(listing, source_tables).select("table_id", "updated")
    accepted = releases.accepted_payloads(arrivals, source_tables).join(listed, ["table_id", "updated"], "left_anti").select("payload_id")
    early = _not_stored(arrivals.join(accepted, "payload_id", "left_semi"), spark, path, ["payload_id"])
    if not early.isEmpty():
        early.write.mode("append").parquet(path)
    return outcome


def settle_pending(spark: SparkSession, listing: DataFrame, source_tables: DataFrame, lake: str) -> dict:
    """Land waiting payloads whose release is listed by now."""
    ready = listed_by_now(spark, listing, source_tables, lake)
    return {"landed": 0, "quarantined": 0} if ready is None else land_batch(spark, ready, listing, source_tables, lake)


def land_releases(spark: SparkSession, root: str, lake: str) -> dict:
    """Batch landing over the whole payload table under `root`."""
    tables = [spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
              for name in ("release_payloads", "table_listing", "source_tables")]
    return land_batch(spark, tables[0], tables[1], tables[2], lake)
