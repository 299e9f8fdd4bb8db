"""Snapshots kept as files: `<raw root>/table=<id>/updated=<YYYYMMDDTHHMMSS>.csv`.

The same catalog and body reader as for the payload table, over a folder of
release files.  The listing uses Spark's binary-file source without its
`content` column, so only file metadata is read; table and release are parsed
from the path (partition inference would turn `table=0012` into 12).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricechain.sources.releases import KEEP_INDEX_SNAPSHOTS, KEEP_SNAPSHOTS, release_time

_PATH_PATTERN = r"table=([^/]+)/updated=(\d{8}T\d{6})\.csv$"


def _files(spark: SparkSession, raw_root: str) -> DataFrame:
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", "true")
            .load(raw_root))


def file_catalog(spark: SparkSession, raw_root: str, source_tables: DataFrame) -> DataFrame:
    """Release files with kind, recency rank per table and whether the models read them.

    A table in no registry counts as retail; no files at all is an error.
    Columns as `snapshot_catalog`, with `path` in place of `payload_id`.
    """
    listed = _files(spark, raw_root).select(
        "path", F.col("length").alias("n_bytes"),
        F.regexp_extract("path", _PATH_PATTERN, 1).alias("table_id"),
        F.regexp_extract("path", _PATH_PATTERN, 2).alias("updated"),
    ).filter(F.col("table_id") != "")
    registry = source_tables.select("table_id", "kind")
    newest_first = Window.partitionBy("table_id").orderBy(F.col("updated").desc())
    catalog = (listed.join(registry, "table_id", "left")
               .select("table_id", "updated", release_time(F.col("updated")).alias("released_at"),
                       F.coalesce("kind", F.lit("retail")).alias("kind"),
                       F.rank().over(newest_first).cast("int").alias("snapshot_rank"), "path", "n_bytes"))
    catalog = catalog.withColumn("kept", F.col("snapshot_rank") <= F.when(
        F.col("kind") == "cpi", KEEP_INDEX_SNAPSHOTS).otherwise(KEEP_SNAPSHOTS))
    if catalog.isEmpty():
        raise ValueError(f"no release files under {raw_root}")
    return catalog


def file_bodies(spark: SparkSession, catalog: DataFrame, kinds: tuple[str, ...]) -> tuple[DataFrame, int]:
    """Kept release files of the given kinds, decoded to text, and their total size.

    Same shape as `bodies.kept_bodies`; the file path stands in for the payload id.
    """
    kept = (catalog.filter(F.col("kept") & F.col("kind").isin(*kinds))
            .select("path", "table_id", "updated", "snapshot_rank", "released_at", "kind", "n_bytes"))
    listed = kept.select("path", "n_bytes").collect()
    paths = [row.path for row in listed]
    total = sum(row.n_bytes or 0 for row in listed)
    if not paths:
        empty = "payload_id string, table_id string, updated string, snapshot_rank int, " \
                "released_at timestamp_ntz, kind string, text string"
        return spark.createDataFrame([], empty), 0
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    text = files.join(kept.drop("n_bytes"), "path").select(
        F.col("path").alias("payload_id"), "table_id", "updated", "snapshot_rank", "released_at", "kind",
        F.decode("content", "ISO-8859-1").alias("text"))
    return text, total


def read_reference_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A hand-kept reference table kept as CSV: typed by `schema`, blanks null, codes as text.

    With an explicit schema nothing is inferred, so place codes keep their
    leading zeros.
    """
    return (spark.read.schema(schema).option("header", "true").option("encoding", "UTF-8")
            .option("nullValue", "").option("emptyValue", None).csv(path))
