"""From raw documents to token ids: each stage takes all that the one before it kept.

STAGES names the stages in order; every function takes (spark, docs, tables_dir) and returns a DataFrame, all but the
last with the columns of documents, further ones among them, whatever their names. run applies them to the documents
table. Stages take empty tables, repeated rows and nulls in any column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.llm.bpe import default_vocabulary, encode_and_decode
from tripgrid.llm.mixing import mix_sources
from tripgrid.llm.near_duplicates import near_duplicates
from tripgrid.llm.quality_model import score, train
from tripgrid.llm.quality_rules import judge_documents
from tripgrid.llm.tables import read_table, saved, word_count

#: Documents that score lower are rejected: likelier bad than good.
LEAST_SCORE = 0.5
#: Columns that stages read.
USED = ["doc_id", "text", "lang", "source"]
WEIGHTS, SHARE, MAX_EPOCHS = (5, 2, 1), 1.5, 2


def _aside(docs: DataFrame) -> DataFrame:
    """Documents with all columns that no stage needs in one, where the names that a stage adds can't meet them."""
    return docs.select(*USED, F.struct(F.lit(None).alias("_none"), *[c for c in docs.columns if c not in USED]).alias("_others"))


def _like(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Documents from _aside with the columns that docs has."""
    return found.select(*[F.col(c) if c in USED else F.col("_others")[c].alias(c) for c in docs.columns])


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the base rules, as empty texts do, or a cutoff learned from the labels."""
    return _like(docs, judge_documents(_aside(docs), read_table(spark, tables_dir, "labels")).where("kept"))


def keep_by_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for bad ones. Without labels all stay."""
    weights = train(docs, read_table(spark, tables_dir, "labels"))
    return _like(docs, score(_aside(docs), weights).where(F.col("score") >= LEAST_SCORE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles. Texts without words all stay."""
    return _like(docs, near_duplicates(_aside(docs)).where("first"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights.

    The document in which a source's target ends counts once more if at least half of it is taken. Texts without words
    add nothing to any source and go.
    """
    mixed = mix_sources(_aside(docs), word_count(F.col("text")), WEIGHTS, SHARE, MAX_EPOCHS)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return _like(docs, mixed.withColumn("taken", F.explode(F.array_repeat(F.lit(1), times))))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document instead of its text, and the text that they decode to. Null texts have no ids."""
    return encode_and_decode(docs, default_vocabulary())


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_model),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written and read again before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
