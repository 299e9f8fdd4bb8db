"""Incremental landing: the landing job over the payload table read as a stream.

Each micro-batch of newly arrived payloads goes through the same idempotent
landing as the batch job. Accepted payloads that no listing row names yet wait
in the store, and every run looks at them again. Progress is kept in the
stream's checkpoint, and because landing only appends releases not yet stored,
a batch that is replayed after a stop (its offsets not yet committed) adds
nothing: the landed store is exactly-once across restarts.
`trigger(availableNow=True)` processes everything that has arrived and stops,
which suits a daily run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricechain.sources.landing import land_arrivals, settle_pending


def start_landing_stream(spark: SparkSession, payload_source: str, listing: DataFrame, source_tables: DataFrame,
                         lake: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start landing payload files that appear under `payload_source` (Parquet, append-only)."""
    schema = spark.read.parquet(payload_source).schema
    # A file source watches a folder or a glob; new files are new payloads.
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(payload_source)

    def land(batch: DataFrame, batch_id: int) -> None:
        land_arrivals(batch.sparkSession, batch, listing, source_tables, lake)

    return (stream.writeStream
            .foreachBatch(land)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def run_landing_stream(spark: SparkSession, payload_source: str, listing: DataFrame, source_tables: DataFrame,
                       lake: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Land everything available now and return when the stream has caught up."""
    query = start_landing_stream(spark, payload_source, listing, source_tables, lake, checkpoint,
                                 max_files_per_trigger)
    query.awaitTermination()
    # A run without new payloads has no batch, yet the listing may have caught up.
    settle_pending(spark, listing, source_tables, lake)
