"""Mix sources to target weights by capped water-filling and take documents in seeded whole and partial rounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgrid.llm.tables import read_table, saved, word_count

#: Documents of a source are put in order in so many separate parts, so no task has to hold a whole source.
PARTS = 4096


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add target to a frame of sources with columns size and weight (above 0).

    Together the sources get share times all sizes. By weight, but none more than max_epochs times its size: what a
    full source cannot take is dealt to the others by weight, again and again. Sources fill up in the order of cap
    by weight, so one ordered pass finds which ones are full and at which level the rest stand.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    ahead = Window.orderBy("_fill", "_cap").rowsBetween(Window.unboundedPreceding, -1)
    behind = Window.orderBy("_fill", "_cap").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.lit(float(share)) * F.col("_total") - F.coalesce(F.sum("_cap").over(ahead), F.lit(0.0))) / F.sum("weight").over(behind)
    return (
        sources.withColumn("_cap", cap)
        .withColumn("_fill", F.col("_cap") / F.col("weight"))
        .withColumn("_total", F.sum("size").over(everything))
        .withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_fill") > F.col("_level"), F.col("_level"))).over(everything))
        .withColumn("target", F.when(F.col("_level").isNull(), F.col("_cap")).otherwise(F.least("_cap", F.col("_level") * F.col("weight"))))
        .drop("_cap", "_fill", "_total", "_level")
    )


def mix_sources(
    docs: DataFrame, size: Column, weights: Sequence[float], share: float, max_epochs: float, seed: int = 0,
    key: str = "doc_id", source: str = "source",
) -> DataFrame:
    """Decide how much of every document a mix takes.

    Sources in code point order, null last, get the weights in turn, which repeat. Returns the columns of docs with
    size, source_size, target (of the source) and taken: whole rounds through the source for every document, then
    one more through documents in seeded order until the target is met, which may end inside a document. The taken
    sizes of a source add up to its rounded target. Sizes of 0 take 0. Runs over equal rows agree.
    Columns of the new names are replaced.
    """
    new = ["size", "source_size", "target", "taken"]
    order = F.xxhash64(F.lit(seed), F.col(key))
    name = F.when(F.col(source).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source)))
    own = F.struct(*[c for c in docs.columns if c not in new])
    rows = docs.select(own.alias("_doc"), F.col(key).alias("_key"), size.cast("long").alias("size"), name.alias("_source"), order.alias("_order"))
    rows = saved(rows.withColumn("_part", F.shiftrightunsigned("_order", 64 - 12).cast("int")))
    parts = saved(rows.groupBy("_source", "_part").agg(F.sum("size").alias("_size")))
    by_name = Window.orderBy(F.col("_source") == "", "_source")
    sources = parts.groupBy("_source").agg(F.sum("_size").alias("size"))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    sources = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    sources = water_fill(sources, share, max_epochs)
    goal = F.round("target").cast("long")
    rounds = F.when(F.col("size") > 0, F.floor(goal / F.col("size"))).otherwise(F.lit(0)).cast("long")
    sources = sources.select(
        "_source", F.col("size").alias("source_size"), "target", rounds.alias("_rounds"),
        (goal - rounds * F.col("size")).alias("_rest"),
    )
    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    parts = saved(parts.join(sources, "_source"))
    within = Window.partitionBy("_source", "_part").orderBy("_order", "_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    more = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_rest") - reached))
    # The parts grow with the number of sources, so they aren't broadcast. Rows meet them where the window needs them anyway.
    return (
        rows.join(parts.hint("shuffle_hash"), ["_source", "_part"])
        .withColumn("taken", (F.col("_rounds") * F.col("size") + more).cast("long"))
        .select("_doc.*", *new)
    )


def documents_in_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed at 150 % of their words, with weights 5, 2 and 1 in turn and two rounds at most."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mix_sources(docs, F.col("words"), (5, 2, 1), share=1.5, max_epochs=2)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")
