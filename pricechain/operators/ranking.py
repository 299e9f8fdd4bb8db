"""Distributed global ranking.

`row_number()` over a window without `partitionBy` moves every row into one
task.  `global_rank` instead range-partitions the rows by the sort order,
numbers them inside each partition, and adds the sizes of the partitions
before it: the ranks are the same, and the work stays spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position by `order` over the whole DataFrame.

    `order` should be a total order (end it with a unique key) so positions
    are deterministic.  The range exchange has an explicit partition count,
    so adaptive execution keeps its partitions as they are and the partition
    index is stable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_id"), _LOCAL_BITS)
    local = F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # Persisted so the sizes and the rows read the very same numbering.
    numbered = numbered.withColumn("_part", part).withColumn("_local", local).persist()
    sizes = numbered.groupBy("_part").agg(F.count("*").alias("_size"))
    # At most `n` rows, one per partition: the running total is over partitions, not data.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = numbered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int")).drop(
        "_id", "_part", "_local", "_offset")
