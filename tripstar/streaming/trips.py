"""Structured Streaming jobs over raw trip files arriving in a folder.

All of them read new files with the declared raw schema, process them in
micro-batches and keep their progress in a checkpoint folder, so a stopped job
resumes where it left off without losing or repeating rows:

* cleaned trips go to a Parquet file sink, whose commit log makes every
  micro-batch appear exactly once;
* running aggregates (hourly demand, daily anomaly counts) keep their totals
  in the state store and write the whole result, one row per hour or date, to
  each micro-batch's own folder. Readers take the newest folder; a run deletes
  the older ones it has written. A replayed batch rewrites only its own folder.
  No watermark is set, so late trips are added to their own hour or date
  however late they arrive.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripstar.functions.expressions import duration_minutes, flag, ntz, round2, to_measure
from tripstar.operators.arrival import late_arrivals, with_arrival_order
from tripstar.operators.clean import DEFAULT_END, DEFAULT_START, PICKUP, clean_trips
from tripstar.schemas import RAW_TRIP_SCHEMA
from tripstar.session import remove_folder
from tripstar.sources.trips import normalize_missing

BATCH_COLUMN = "batch_id"
KEPT_RESULTS = 3


def raw_trip_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    arrival: bool = False,
) -> DataFrame:
    """Raw trips arriving as Parquet files in ``source_dir``, NaN as NULL."""
    reader = spark.readStream.schema(RAW_TRIP_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(source_dir)
    if arrival:
        df = with_arrival_order(df)
    return normalize_missing(df)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_clean_trips(
    raw: DataFrame, output_dir: str, checkpoint_dir: str, start=DEFAULT_START, end=DEFAULT_END, trigger=None
) -> StreamingQuery:
    """Clean each micro-batch and append it to a Parquet folder, exactly once.

    Cleaning is row-local, so the streaming plan is the batch plan: no state.
    """
    writer = (
        clean_trips(raw, start, end)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_dir)
    )
    return _start(writer, trigger)


def whole_results(output_dir: str):
    """A foreachBatch writer for complete results: one file in a folder per micro-batch.

    The last ``KEPT_RESULTS`` of a run stay, so that a reader can finish with the
    folder it has opened.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{output_dir}/{BATCH_COLUMN}={batch_id}"
        batch.repartition(1).write.mode("overwrite").parquet(path)
        written.append(path)
        while len(written) > KEPT_RESULTS:
            remove_folder(batch.sparkSession, written.pop(0))

    return write


def newest_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """The result as of the newest micro-batch."""
    results = spark.read.parquet(output_dir)
    newest = results.agg(F.max(BATCH_COLUMN)).first()[0]
    return results.where(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)


def stream_hourly_demand(
    raw: DataFrame, output_dir: str, checkpoint_dir: str, start=DEFAULT_START, end=DEFAULT_END, trigger=None
) -> StreamingQuery:
    """Running valid trips and exact revenue per pickup hour, updated as trips arrive."""
    valid = clean_trips(raw, start, end).where(~F.col("is_negative_transaction"))
    hourly = valid.groupBy(F.window(PICKUP, "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(to_measure("total_amount")).alias("revenue"),
    )
    rows = hourly.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips", "revenue"
    )
    writer = (
        rows.writeStream.outputMode("complete")
        .foreachBatch(whole_results(output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, trigger)


def hourly_demand_result(spark: SparkSession, output_dir: str) -> DataFrame:
    latest = newest_result(spark, output_dir)
    return latest.select("window_start", "window_end", "trips", round2(F.col("revenue")).alias("revenue"))


def stream_anomaly_monitor(raw: DataFrame, output_dir: str, checkpoint_dir: str, trigger=None) -> StreamingQuery:
    """Running counts of anomalous raw rows per pickup date, before cleaning."""
    pickup = F.col(PICKUP)
    daily = (
        raw.where(pickup.isNotNull())
        .groupBy(F.to_date(pickup).alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(flag(F.col("fare_amount") < 0)).alias("fare_negative"),
            F.count_if(flag(F.col("trip_distance") == 0)).alias("distance_zero"),
            F.count_if(flag(duration_minutes(PICKUP, "tpep_dropoff_datetime") <= 0)).alias("duration_not_positive"),
        )
    )
    writer = (
        daily.writeStream.outputMode("complete")
        .foreachBatch(whole_results(output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, trigger)


def anomaly_monitor_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return newest_result(spark, output_dir)


def _prior_frontier(spark: SparkSession, progress_dir: str, batch_id: int) -> _dt.datetime | None:
    """Latest pickup delivered by micro-batches before ``batch_id``, as the one before it stored it."""
    if batch_id == 0:
        return None
    return spark.read.parquet(f"{progress_dir}/{BATCH_COLUMN}={batch_id - 1}").first()[0]


def stream_late_trip_audit(
    raw_with_arrival: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    allowed_lateness_minutes: float = 0.0,
    start=DEFAULT_START,
    end=DEFAULT_END,
    trigger=None,
) -> StreamingQuery:
    """Record valid trips that arrive after their pickup hour was closed.

    ``raw_with_arrival`` is ``raw_trip_stream(..., arrival=True)``. Each
    micro-batch finds its late trips against the frontier of all earlier
    batches (each stores it in one progress row for the next) and its own arrival
    order, then writes them and its progress row to that batch's folders.

    Spark orders files between micro-batches by their time alone. Where files share a time,
    let one micro-batch take them all, so that their names decide as they do within a batch.
    """
    valid = clean_trips(raw_with_arrival, start, end).where(~F.col("is_negative_transaction"))
    late_dir = f"{output_dir}/late"
    progress_dir = f"{output_dir}/progress"

    def audit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = _prior_frontier(spark, progress_dir, batch_id)
        late = late_arrivals(batch, prior, allowed_lateness_minutes)
        late.write.mode("overwrite").parquet(f"{late_dir}/{BATCH_COLUMN}={batch_id}")
        latest = F.greatest(F.max(PICKUP), ntz(prior) if prior else F.lit(None).cast("timestamp_ntz"))
        batch.agg(latest.alias("max_pickup")).write.mode("overwrite").parquet(f"{progress_dir}/{BATCH_COLUMN}={batch_id}")

    writer = valid.writeStream.foreachBatch(audit).option("checkpointLocation", checkpoint_dir)
    return _start(writer, trigger)


def late_trip_audit_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/late")
