"""Balanced shards by way of fixed virtual slots.

A record's hash puts it into one of some thousand slots, for good. A small table
says which shard holds each slot. Only that table is edited when shards are added
or have grown unequal, so that few records move; each edit is a new version, and
a reader of an old one still finds every record.

Bytes are added up per slot, so what is weighed and dealt out never has more rows
than there are slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricechain.llm.store import fresh_folder, written
from pricechain.sources.models import table_exists

SLOTS = 4096
#: How far a shard may be above its fair share before slots leave it, in percent.
TOLERANCE = 1


def _text() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def virtual_slot(slots: int = SLOTS) -> Column:
    """The slot of a document. Those without an id, or with a common one, are told apart by their texts."""
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.crc32(_text())), F.lit(slots)).cast("int")


def sized(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """What the sharding needs of each document: doc_id, size (bytes of the text and one for its end), text_crc32, virtual_slot."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(_text()) + 1).cast("long").alias("size"),
                            F.crc32(_text()).alias("text_crc32"), virtual_slot(slots).alias("virtual_slot"))


def slot_sizes(rows: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes and rows of every slot, empty ones too: virtual_slot, bytes, rows."""
    found = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    every = rows.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(found, "virtual_slot", "left").fillna(0, ["bytes", "rows"])


def slot_map(sizes: DataFrame, shards: int, before: DataFrame | None = None) -> DataFrame:
    """Which shard holds each slot: virtual_slot, shard, bytes, rows, offset.

    Slots stay in the shard that the map `before` gives them, as long as it isn't
    above its fair share. The others go, largest first, each to the shard that
    holds least. `offset` counts the rows in a shard's earlier slots.
    """
    fair = F.sum("bytes").over(Window.partitionBy()) / shards * (1 + TOLERANCE / 100)
    old = sizes.select(F.lit(None).cast("int").alias("shard"), "virtual_slot") if before is None else before.select("shard", "virtual_slot")
    known = sizes.join(old.where(F.col("shard") < shards), "virtual_slot", "left")
    largest = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot").rowsBetween(Window.unboundedPreceding, 0)
    stays = known.withColumn("fair", fair).withColumn("shard", F.when(F.sum("bytes").over(largest) <= F.col("fair"), F.col("shard"))).drop("fair")
    loads = [F.coalesce(F.sum(F.when(F.col("shard") == shard, F.col("bytes"))), F.lit(0)).alias(str(shard)) for shard in range(shards)]
    moving = F.struct((-F.col("bytes")).alias("less"), "virtual_slot")
    listed = stays.agg(F.array(*loads).alias("loads"), F.sort_array(F.collect_list(F.when(F.col("shard").isNull(), moving))).alias("moving"))
    dealt = listed.select(F.explode(F.expr("""
        aggregate(moving, named_struct('loads', loads, 'placed', cast(array() as array<struct<virtual_slot:int,shard:int>>)), (done, slot) -> named_struct(
            'loads', transform(done.loads, (load, i) -> if(i = array_position(done.loads, array_min(done.loads)) - 1, load - slot.less, load)),
            'placed', concat(done.placed, array(named_struct('virtual_slot', slot.virtual_slot,
                                                             'shard', cast(array_position(done.loads, array_min(done.loads)) - 1 as int)))))).placed
    """)).alias("placed")).select("placed.virtual_slot", F.col("placed.shard").alias("new_shard"))
    placed = stays.join(dealt, "virtual_slot", "left").withColumn("shard", F.coalesce("shard", "new_shard")).drop("new_shard")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("virtual_slot", "shard", "bytes", "rows", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))


def save_map(slots: DataFrame, folder: str) -> int:
    """Writes a slot map as the next version in `folder`, and returns its number. Earlier versions stay."""
    version = 1
    while table_exists(slots.sparkSession, f"{folder}/version={version}"):
        version += 1
    slots.coalesce(1).write.parquet(f"{folder}/version={version}")
    return version


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """A version of the slot map."""
    return spark.read.parquet(f"{folder}/version={version}")


def assign(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Adds to sized rows their shard and slot, their place in it, counted from 0.

    Places follow the virtual slots, so a task orders the rows of one of them
    only. The map has one row per virtual slot, and so can be sent to all tasks.
    """
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return rows.withColumn("place", place).join(F.broadcast(slots.select("virtual_slot", "shard", "offset")), "virtual_slot").withColumn(
        "slot", F.col("offset") + F.col("place")).drop("offset", "place")


def write_shards(documents: DataFrame, slots: DataFrame, path: str) -> None:
    """Writes the documents to `path`, each shard to a folder of its own (shard=0, shard=1, ...); a column called `shard` is replaced."""
    shards = F.broadcast(slots.select(F.col("virtual_slot").alias("_virtual_slot"), "shard"))
    named = documents.drop("shard").withColumn("_virtual_slot", virtual_slot(slots.count()))
    named.join(shards, "_virtual_slot").drop("_virtual_slot").write.partitionBy("shard").parquet(path)


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Deals all documents to shards of nearly equal bytes: doc_id, size, text_crc32, virtual_slot, shard, slot.

    Takes `doc_id` and `text`; a missing text has no bytes. There is one row per
    input row, also for missing and repeated ids. An empty table gives no rows.
    """
    rows = written(sized(documents), "sized")
    folder = fresh_folder(documents.sparkSession, "slot-map")
    version = save_map(slot_map(slot_sizes(rows), shards), folder)
    return assign(rows, load_map(documents.sparkSession, folder, version))
