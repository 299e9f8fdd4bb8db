"""All pairs inside groups of any size, block by block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1024


def block_pairs(members: DataFrame, group: list[str], member: str, size: int = BLOCK) -> DataFrame:
    """Deals the rows of each group into blocks of about `size`, and has every two blocks meet.

    Adds `block`, `low` and `high`: grouped by `group`, low and high, each task
    holds two blocks at most (low = high: one), whatever the size of the group.
    Groups of one row have nothing to compare and are left out.
    """
    sizes = members.groupBy(*group).agg(F.count("*").alias("n")).where("n > 1")
    dealt = members.join(sizes, group).withColumn("blocks", F.ceil(F.col("n") / size)).withColumn(
        "block", F.pmod(F.xxhash64(member), F.col("blocks")))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        *members.columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
