"""Reading corpus tables and keeping intermediate tables where every executor can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.sources.tables import shared_work_dir

SPACES = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write a frame to a fresh folder of the cluster's shared checkpoint directory and read it back.

    This cuts the lineage, so a lost executor costs no recomputation, and tells Spark the real size, by which
    it decides whether the frame may be broadcast.
    """
    path = shared_work_dir(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """Words of a text, split at spaces and 0x09-0x0D, as an array; null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words of a text, as a long, without building an array of kept words."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACES)
    outer = (F.element_at(parts, 1) == "").cast("int") + (F.element_at(parts, -1) == "").cast("int")
    return F.greatest(F.size(parts) - outer, F.lit(0)).cast("long")


def join_small(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner", most: int = 1_000_000) -> DataFrame:
    """Join with a saved frame of short rows: broadcast if it has at most so many, by a shuffle of both if more."""
    small = right.limit(most + 1).count() <= most
    return left.join(F.broadcast(right) if small else right, on, how)
