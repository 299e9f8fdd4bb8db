"""Intermediate tables in the cluster's shared folder, and small Arrow helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pricechain.session import checkpoint_dir


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet in the shared folder and read it back.

    The result has no lineage, so a lost executor repeats none of the work
    before it, and several readers share one computation.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | StructType) -> DataFrame:
    """Apply a function to every Arrow batch of `df`, independent of the others. Any column of the result may hold nulls."""
    if isinstance(schema, StructType):
        schema = StructType([StructField(field.name, field.dataType) for field in schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = function(batch)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)


MOST_BROADCAST = 2_000_000


def small_side(df: DataFrame) -> DataFrame:
    """Has a table of numbers sent to every executor where its counted rows are few enough, and joined by sorting otherwise."""
    return F.broadcast(df) if df.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST else df.hint("merge")
