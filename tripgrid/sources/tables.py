"""The week-partitioned trip table and its quarantine.

The table is a Parquet folder partitioned by ``week_year``. Rejected lines are
kept beside the trips in one reserved partition, ``week_year=__rejected__``,
with their raw text and reason in the ``quarantine`` column. Keeping both in
one folder lets a single exactly-once streaming sink write them together;
a second reserved partition, ``week_year=__files__``, logs each loaded file.
``scan_trips`` prunes both partitions and the extra column away, so readers of
the table see trips only.

Batch writes and streaming writes must not share a folder: readers of a
streaming sink trust its ``_spark_metadata`` log and would miss batch files,
so batch writers refuse such a folder.
"""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.operators.enrich import REASON, parse_lines
from tripgrid.schema import RAW_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA, conform_trips, crs_of, tag_crs
from tripgrid.sources.csv import FILE_TYPE

REJECTED_PARTITION = "__rejected__"
FILES_PARTITION = "__files__"
RESERVED = "__"
QUARANTINE = "quarantine"

# Where a quarantined line came from and why it was rejected. For a logged file, line_no is the number of its data lines
# and the reason names the columns that it lacks.
QUARANTINE_TYPE = T.StructType(
    [
        T.StructField("source", T.StringType(), True),
        T.StructField("file_id", T.LongType(), True),
        T.StructField("line_no", T.LongType(), True),
        *[T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS],
        T.StructField(REASON, T.StringType(), True),
    ]
)

STORED_SCHEMA = T.StructType(
    [f for f in TRIP_SCHEMA.fields if f.name != "week_year"]
    + [T.StructField(QUARANTINE, QUARANTINE_TYPE, True), T.StructField("week_year", T.StringType(), True)]
)

STREAM_LOG_DIR = "_spark_metadata"


def hadoop_path(spark: SparkSession, path: str):
    """A path and the file system that holds it."""
    p = _path_class(spark.sparkContext)(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


@lru_cache(maxsize=1)
def _path_class(context: SparkContext):
    """Hadoop's class of paths, looked up once a session, as each step of its name is a call to the JVM."""
    return context._jvm.org.apache.hadoop.fs.Path


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def checkpoint_base(spark: SparkSession) -> str:
    """The cluster's shared checkpoint directory, as the session names it.

    Only a local-mode session without one gets a private temporary folder,
    as in tests; on a cluster a missing setting is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        base = tempfile.mkdtemp(prefix="tripgrid-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def shared_work_dir(spark: SparkSession) -> str:
    """A fresh folder under the cluster's shared checkpoint directory."""
    return f"{checkpoint_base(spark).rstrip('/')}/tripgrid-{uuid.uuid4().hex}"


def to_stored(valid: DataFrame) -> DataFrame:
    """Enriched trips in stored form: the table columns and a null quarantine."""
    return conform_trips(valid).select(
        *[F.col(c) for c in TRIP_COLUMNS if c != "week_year"],
        F.lit(None).cast(QUARANTINE_TYPE).alias(QUARANTINE),
        F.col("week_year"),
    )


def stored_rows(raw: DataFrame, source: Column | None = None) -> DataFrame:
    """Raw lines to stored rows in one pass: a trip, or a quarantined line.

    A valid line becomes the nine table columns with a null ``quarantine``;
    an invalid one keeps its raw text, origin (``source``, ``file_id`` and
    ``line_no`` when present) and reason in ``quarantine`` and lands in the
    reserved partition. Rows with a ``file`` (see ``file_lines``) log a whole
    file instead. Used by batch and streaming ingest alike.
    """
    for c in RAW_COLUMNS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))

    def opt(name: str, dtype: str) -> Column:
        return F.col(name).cast(dtype) if name in raw.columns else F.lit(None).cast(dtype)

    file = F.col("file") if "file" in raw.columns else F.lit(None).cast(FILE_TYPE)
    staged = raw.select(
        *RAW_COLUMNS,
        file.alias("_file"),
        F.struct(
            (source if source is not None else F.lit(None).cast("string")).alias("source"),
            opt("file_id", "long").alias("file_id"),
            opt("line_no", "long").alias("line_no"),
            *[F.col(c).alias(c) for c in RAW_COLUMNS],
        ).alias("_raw"),
    )
    parsed = parse_lines(staged)
    whole = F.col("_file").isNotNull()
    ok = F.col(REASON).isNull() & ~whole
    line = F.struct(F.col("_raw.*"), F.when(whole, F.col("_file.lacks")).otherwise(F.col(REASON)).alias(REASON))
    return parsed.select(
        *[F.when(ok, F.col(f.name)).alias(f.name) for f in TRIP_SCHEMA.fields if f.name != "week_year"],
        F.when(~ok, line.withField("line_no", F.coalesce("_file.data_lines", "_raw.line_no"))).alias(QUARANTINE),
        F.when(ok, F.col("week_year")).when(whole, FILES_PARTITION).otherwise(REJECTED_PARTITION).alias("week_year"),
    )


def _refuse_stream_folder(spark: SparkSession, path: str) -> None:
    if path_exists(spark, f"{path.rstrip('/')}/{STREAM_LOG_DIR}"):
        raise ValueError(f"{path} is owned by a streaming writer; append through the stream instead")


def write_weekly_partitions(df: DataFrame, path: str) -> None:
    """Append stored rows to the folder, one partition per ``week_year``.

    ``df`` holds enriched trips (optionally already in stored form with a
    quarantine). Rows are rebalanced on the week so each week is written by
    few tasks while AQE still splits a week that holds most rows, and sorted
    by week and region so row groups can be skipped on region filters.
    """
    spark = df.sparkSession
    _refuse_stream_folder(spark, path)
    stored = df if QUARANTINE in df.columns else to_stored(df)
    (
        tag_crs(stored)
        .hint("rebalance", "week_year")
        .sortWithinPartitions("week_year", "region")
        .write.mode("append")
        .partitionBy("week_year")
        .parquet(path)
    )


def create_trips_table(spark: SparkSession, path: str, name: str | None = None) -> None:
    """Create the empty week-partitioned table at ``path``; safe to repeat.

    With ``name`` (``db.table``), the namespace and a catalog table over the
    folder are created too, if absent. That table has the nine trip columns,
    tagged with their reference system, and knows week partitions only, so SQL
    on the name never sees a rejected line.
    """
    p, fs = hadoop_path(spark, path)
    fs.mkdirs(p)
    if not name:
        return
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    if not spark.catalog.tableExists(name):
        # Only the writer takes column tags along, and only to an empty folder.
        empty = tag_crs(spark.createDataFrame([], TRIP_SCHEMA))
        empty.write.partitionBy("week_year").option("path", shared_work_dir(spark)).saveAsTable(name)
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        _register_weeks(spark, path, name)


def _register_weeks(spark: SparkSession, path: str, name: str) -> None:
    """Make every stored week, but no reserved partition, a partition of the named table."""
    pattern, fs = hadoop_path(spark, f"{path.rstrip('/')}/week_year=*")
    weeks = {f.getPath().getName().split("=", 1)[1] for f in fs.globStatus(pattern) or []}
    weeks = {w for w in weeks if not w.startswith(RESERVED)}
    if weeks:
        parts = " ".join(f"PARTITION (week_year='{w}')" for w in sorted(weeks))
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {parts}")
        spark.catalog.refreshTable(name)


def append_trips(df: DataFrame, path: str, name: str | None = None) -> None:
    """Append a batch to an existing table, keeping every duplicate.

    Columns are matched by name (``conform_trips``), never by position. With a
    catalog ``name`` new weeks become visible through it after the write.
    """
    write_weekly_partitions(df, path)
    if name:
        _register_weeks(df.sparkSession, path, name)


def describe_trips(spark: SparkSession, name: str) -> DataFrame:
    """Columns of a named trip table: place from 1, reference system, and rows with a value."""
    table = spark.table(name)
    srids = dict(crs_of(table))
    filled = table.agg(*[F.count(c).alias(c) for c in table.columns])
    columns = [
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.lit(srids.get(c)).cast("int").alias("srid"), F.col(c).alias("filled_rows"))
        for i, c in enumerate(table.columns, 1)
    ]
    return filled.select(F.inline(F.array(*columns)))


def scan_trips(spark: SparkSession, path: str) -> DataFrame:
    """The stored trips with the nine declared columns; quarantine hidden.

    Reading with the declared schema skips inference; the partition filter
    prunes the reserved partitions before any file is opened.
    """
    stored = spark.read.schema(STORED_SCHEMA).parquet(path)
    return tag_crs(stored.where(~F.col("week_year").startswith(RESERVED)).select(*TRIP_COLUMNS))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined lines of the table: source, file_id, line_no, raw text, reason."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(path)
    return stored.where(F.col("week_year") == F.lit(REJECTED_PARTITION)).select(f"{QUARANTINE}.*")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The log of loaded files: ``source``, ``file_id``, ``data_lines`` and ``lacks``, the required columns missing, if any."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(path).where(F.col("week_year") == F.lit(FILES_PARTITION))
    return stored.select(f"{QUARANTINE}.source", f"{QUARANTINE}.file_id", F.col(f"{QUARANTINE}.line_no").alias("data_lines"), F.col(f"{QUARANTINE}.{REASON}").alias("lacks"))


def file_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """What became of each loaded file, by ``source`` and ``file_id``.

    ``outcome`` is ``loaded``, or ``missing_columns`` (named in ``lacks``) for
    a file of which no line was used. ``data_lines`` is the sum of
    ``loaded_lines`` and ``rejected_lines``.
    """
    key = ["source", "file_id"]
    bad = read_quarantine(spark, path).groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.count(F.lit(1)).alias("_bad"))
    files = read_files(spark, path)
    same = files["source"].eqNullSafe(F.col("_source")) & files["file_id"].eqNullSafe(F.col("_file_id"))
    loaded = F.when(F.col("lacks").isNull(), F.col("data_lines") - F.coalesce("_bad", F.lit(0))).otherwise(F.lit(0)).cast("long")
    return files.join(bad, same, "left").select(
        *key,
        F.when(F.col("lacks").isNull(), "loaded").otherwise("missing_columns").alias("outcome"),
        "lacks",
        "data_lines",
        loaded.alias("loaded_lines"),
        (F.col("data_lines") - loaded).alias("rejected_lines"),
    )


def partition_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Rows per stored week partition (``week_year``, ``trips``)."""
    return scan_trips(spark, path).groupBy("week_year").agg(F.count(F.lit(1)).alias("trips"))
