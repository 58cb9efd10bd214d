"""Live trip views kept up to date while trip lines stream in.

Running counts live in Spark's state store, keyed by region, week or
similar-trip group, and survive restarts through the checkpoint. No
watermark is set and no week is ever closed, so late files always add to
their old weeks.

Totals per region, week or file are streaming aggregations in complete mode,
as they have few rows. ``run_to_snapshots`` writes every trigger's result to
its own ``batch=<id>`` folder (rewriting a replayed batch in place, so a
restart never duplicates rows), and ``latest_snapshot`` reads the newest one.

Weekly averages rest on counts of similar-trip groups, which grow with the
trips. ``run_weekly_averages`` keeps them in a table instead of the state
store: a trigger merges its lines into the weeks they fall into and averages
these weeks anew. All other weeks are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripgrid.operators.enrich import enrich_trips
from tripgrid.operators.groups import weekly_avg_all_region_weeks
from tripgrid.sources.counts import count_trips
from tripgrid.sources.weeks import WeekTable
from tripgrid.streaming.ingest import MAX_FILE_AGE, trigger_limit

AVERAGES_SCHEMA = (
    T.StructType().add("region", "string").add("week_year", "string").add("groups", "long").add("count_trips", "long").add("weekly_avg", "double")
)


def read_line_stream(spark: SparkSession, inbox: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Raw trip lines streamed from Parquet drop files, oldest first.

    A trigger takes waiting files up to a size (see ``trigger_limit``), since its cost hardly depends on their number.
    """
    return (
        spark.readStream.schema(schema)
        .options(**trigger_limit(files_per_trigger))
        .option("maxFileAge", MAX_FILE_AGE)
        .option("latestFirst", False)
        .parquet(inbox)
    )


def stream_region_activity(lines: DataFrame) -> DataFrame:
    """Running trips and latest trip time per region text (null region is one row)."""
    return enrich_trips(lines).groupBy("region").agg(
        F.count(F.lit(1)).alias("trips_count"), F.max("trip_datetime").alias("latest_trip_date")
    )


def stream_weekly_totals(lines: DataFrame) -> DataFrame:
    """Running trips per week key."""
    return enrich_trips(lines).groupBy("week_year").agg(F.count(F.lit(1)).alias("trips"))


def averages_table(spark: SparkSession, path: str) -> WeekTable:
    """The stored weekly averages under ``path``, empty at first."""
    return WeekTable(spark, path, AVERAGES_SCHEMA)


def run_weekly_averages(
    lines: DataFrame, counts: WeekTable, averages: WeekTable, checkpoint: str, available_now: bool = True, poll_seconds: int = 1
) -> StreamingQuery:
    """Keep the weekly average of every region and week in step with a stream of raw lines.

    ``counts`` (see ``group_counts``) is the stream's state and belongs to its ``checkpoint``, as ``averages`` does.
    Both take the number of the batch, so a batch that a restart repeats counts once.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        change = batch_id + 1
        weeks = count_trips(counts, enrich_trips(batch), change)
        if weeks:
            averages.replace(weekly_avg_all_region_weeks(counts.read(weeks)), change)

    return _started(lines.writeStream.foreachBatch(merge), checkpoint, available_now, poll_seconds)


def current_week_averages(counts: WeekTable, averages: WeekTable) -> DataFrame:
    """Weekly average per region for the week of the latest trip seen, in any region or none."""
    return averages.read(counts.weeks()[-1:])


def _started(writer: DataStreamWriter, checkpoint: str, available_now: bool, poll_seconds: int) -> StreamingQuery:
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{poll_seconds} seconds"}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def run_to_snapshots(
    view: DataFrame, snapshot_dir: str, checkpoint: str, available_now: bool = True, poll_seconds: int = 1
) -> StreamingQuery:
    """Run a streaming aggregation, writing each trigger's full result."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{snapshot_dir.rstrip('/')}/batch={batch_id}")

    return _started(view.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now, poll_seconds)


def latest_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The result published by the newest trigger."""
    all_batches = spark.read.parquet(snapshot_dir)
    newest = all_batches.select(F.max("batch")).scalar()
    return all_batches.where(F.col("batch") == newest).drop("batch")
