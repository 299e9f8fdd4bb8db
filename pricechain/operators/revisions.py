"""What a new release changed against the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_KEY = ["table_id", "geolocation", "commodity", "month"]


def release_revisions(*staged: DataFrame) -> DataFrame:
    """Cells the newest release of each table changed, added or blanked against the previous release.

    Cells are keyed by (table, place, commodity, month) across the two kept
    releases.  A key is reported when its prices differ null-safely: `added`
    (only in the newest release, or filled where it was empty), `blanked`
    (the reverse, including keys only in the previous release) or `revised`.
    A key repeated within one release is reported as `duplicate` without prices.
    One hash aggregate on the cell key; no join between the releases.
    """
    cells = None
    for df in staged:
        part = df.filter(F.col("snapshot_rank").isin(1, 2)).select(*CELL_KEY, "snapshot_rank", "price")
        cells = part if cells is None else cells.unionByName(part)
    latest, previous = F.col("snapshot_rank") == 1, F.col("snapshot_rank") == 2
    per_key = cells.groupBy(*CELL_KEY).agg(
        F.count_if(latest).alias("_n1"), F.count_if(previous).alias("_n2"),
        F.first(F.when(latest, F.col("price")), ignorenulls=True).alias("latest_price"),
        F.first(F.when(previous, F.col("price")), ignorenulls=True).alias("previous_price"))
    duplicate = (F.col("_n1") > 1) | (F.col("_n2") > 1)
    p1, p2 = F.col("latest_price"), F.col("previous_price")
    differs = ~p1.eqNullSafe(p2)
    added = (F.col("_n2") == 0) | (p2.isNull() & p1.isNotNull())
    blanked = (F.col("_n1") == 0) | (p1.isNull() & p2.isNotNull())
    change = (F.when(duplicate, F.lit("duplicate")).when(added, F.lit("added"))
              .when(blanked, F.lit("blanked")).otherwise(F.lit("revised")))
    rows = per_key.filter(duplicate | differs)
    none = F.lit(None).cast("double")
    return rows.select(*CELL_KEY,
                       F.when(duplicate, none).otherwise(p2).alias("previous_price"),
                       F.when(duplicate, none).otherwise(p1).alias("latest_price"),
                       change.alias("change"))


def price_revision_history(staged: list[DataFrame], releases: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every price a cell (table, place code, commodity, month) has held, with the releases between which it stood.

    `staged` holds panels over all releases, with a `geo_code`; `releases` has
    table_id, snapshot_rank (1 is the newest) and released_at of each. A cell with
    no price, or with unlike prices in one release, is missing there: that ends
    the run of its price. A run nothing has followed yet has no `valid_to`.

    The prices move once, all those of a series (a cell's key without its month)
    to the same one of `partitions`, and stay there. Neighbours in a release
    stay neighbours, so they take little room on their way.
    """
    cell = ["table_id", "geo_code", "commodity", "month"]
    panels = None
    for df in staged:
        part = df.where("geo_code is not null").select(*cell, "snapshot_rank", "released_at", "price")
        panels = part if panels is None else panels.unionByName(part)
    series = ["table_id", "geo_code", "commodity"]
    panels = panels.repartition(partitions, *series) if partitions else panels.repartition(*series)
    prices = (panels.groupBy(*cell, "snapshot_rank", "released_at")
              .agg(F.min("price").alias("price"), F.max("price").alias("_high"), F.count_if(F.col("price").isNull()).alias("_gaps"))
              .where("price = _high and _gaps = 0"))
    order = Window.partitionBy(*cell).orderBy(F.desc("snapshot_rank"))
    goes_on = (F.lag("snapshot_rank").over(order) == F.col("snapshot_rank") + 1) & (F.lag("price").over(order) == F.col("price"))
    starts = prices.withColumn("_starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    numbered = starts.withColumn("revision", (F.sum("_starts").over(order) - 1).cast("int"))
    runs = numbered.groupBy(*cell, "revision").agg(
        F.first("price").alias("price"), F.min("released_at").alias("valid_from"), F.count("*").alias("releases"),
        (F.min("snapshot_rank") - 1).alias("snapshot_rank"))
    after = releases.select("table_id", "snapshot_rank", F.col("released_at").alias("valid_to"))
    return runs.join(after, ["table_id", "snapshot_rank"], "left").select(*cell, "revision", "price", "valid_from", "valid_to", "releases")
