"""Assign rows to shards by jump consistent hashing, in DataFrame expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgrid.llm.tables import read_table, saved

#: A key makes ln(shards) jumps on average; more than this many have a probability below 1e-40 for any count.
MAX_JUMPS = 128
#: Each shard is numbered in so many separate parts, so no task has to hold a whole shard.
PARTS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of a key by jump consistent hashing: growing from n to n + 1 shards moves rows only into the new one.

    A key starts in shard 0 and jumps ahead to floor((shard + 1) / u), with u drawn from the key and the shard it
    is in, until it would leave the range. A null key is a key like any other.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        draw = (F.shiftrightunsigned(F.xxhash64(F.coalesce(state["key"], F.lit(0)), at), 11) + 1) / F.lit(2.0**53)
        ahead = F.least(F.floor((at + 1) / draw), F.lit(shards).cast("long"))
        return F.when(at < shards, F.struct(state["key"].alias("key"), at.alias("shard"), ahead.alias("next"))).otherwise(state)

    start = F.struct(F.xxhash64(key).alias("key"), F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state["shard"].cast("int"))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and slot of every row, decided by the key and the number of shards alone.

    Returns key, size (UTF-8 bytes of the text plus 1; a null text has none), text_crc32, shard, slot (0, 1, ...
    without gaps in each shard) and grown_shard (the shard if there were one more). Rows with equal keys share a
    shard; slots follow a hash of the key, then key and text checksum. Other columns are left out.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = saved(
        docs.select(
            F.col(key),
            (F.octet_length(body) + 1).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            jump_shard(F.col(key), shards).alias("shard"),
            jump_shard(F.col(key), shards + 1).alias("grown_shard"),
            F.pmod(F.xxhash64(F.lit("part"), F.col(key), F.crc32(body.cast("binary"))), F.lit(PARTS)).cast("int").alias("_part"),
        )
    )
    parts = rows.groupBy("shard", "_part").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("shard", "_part").orderBy(key, "text_crc32")
    return rows.join(parts, ["shard", "_part"]).select(
        key,
        "size",
        "text_crc32",
        "shard",
        (F.col("_before") + F.row_number().over(within) - 1).alias("slot"),
        "grown_shard",
    )


def documents_in_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards by their id, and where each would lie with a seventeenth."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
