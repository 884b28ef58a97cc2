"""Watching the trip feed for refunds: does each one reverse a charge delivered earlier?

Every refund is reported with the micro-batch it arrives in. What later batches need to know
of earlier ones is how many charges of a trip are still open, which each batch adds to a
table by pickup date:

    <output>/refunds/batch_id=<n>/                  the batch's refunds and their outcome
    <output>/charges/batch_id=<n>/pickup_date=<d>/  charges added less charges reversed, per trip

A batch reads the charges of earlier batches only, and writes only its own folders. One that
runs again after a stop therefore gives the same rows, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripstar.functions.expressions import nan_to_null
from tripstar.operators.arrival import with_arrival_order
from tripstar.plans.joins import sized_broadcast

# A refund fits a charge if all of these are equal.
TRIP = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare"]
# Monthly files differ in their integer types; these hold the values of both.
FEED_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "PULocationID bigint, DOLocationID bigint, fare_amount double"
)
CHARGES_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "PULocationID bigint, DOLocationID bigint, fare double, open bigint, batch_id bigint, pickup_date date"
)


def charge_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Charges (step 1) and refunds (step -1) arriving as raw trip files, with their place in the feed.

    Trips with a zero or missing fare are left out.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fare = nan_to_null("fare_amount")
    return (
        with_arrival_order(reader.parquet(source_dir)).where(fare != 0)
        .withColumns({"fare": F.abs(fare), "step": F.signum(fare).cast("int")})
        .select(*TRIP, "step", "_file", "_row")
    )


def refund_outcomes(arrived: DataFrame, earlier: DataFrame) -> DataFrame:
    """The refunds of ``arrived`` with ``charge_found``: whether each reverses an open charge.

    ``earlier`` has the charges added and reversed before (``open``), in any number of rows per
    trip. Of a trip's refunds, one finds no charge exactly when it takes the number of open
    charges to a new low below zero. Files are taken by name and rows in file order.
    """
    refunds = arrived.where("step < 0")
    trips = sized_broadcast(refunds.select(TRIP).distinct())
    before = (
        earlier.join(trips, TRIP, "left_semi").groupBy(TRIP)
        .agg(F.sum("open").cast("int").alias("step")).withColumns({"_file": F.lit(""), "_row": F.lit(-1).cast("bigint")})
    )
    charges = arrived.where("step > 0").join(trips, TRIP, "left_semi")
    so_far = Window.partitionBy(TRIP).orderBy("_file", "_row")
    earlier_rows = so_far.rowsBetween(Window.unboundedPreceding, -1)
    complete = F.forall(F.array(*[F.col(c).isNotNull() for c in TRIP]), lambda known: known)
    return (
        charges.unionByName(refunds).unionByName(before)
        .withColumn("_open", F.sum("step").over(so_far))
        .withColumn("_low", F.least(F.lit(0), F.coalesce(F.min("_open").over(earlier_rows), F.lit(0))))
        .where("step < 0 AND _row >= 0")
        .select(*TRIP, (complete & (F.col("_open") >= F.col("_low"))).alias("charge_found"))
    )


def stream_refund_watch(arrivals: DataFrame, output_dir: str, checkpoint_dir: str, trigger=None) -> StreamingQuery:
    """Report every refund in ``arrivals`` (see :func:`charge_stream`) as it arrives.

    The result does not depend on how the feed is cut into micro-batches or on restarts.
    """
    refunds_dir, charges_dir = f"{output_dir}/refunds", f"{output_dir}/charges"

    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id:
            earlier = spark.read.schema(CHARGES_SCHEMA).parquet(charges_dir).where(F.col("batch_id") < batch_id)
        else:
            earlier = spark.createDataFrame([], CHARGES_SCHEMA)
        reported = f"{refunds_dir}/batch_id={batch_id}"
        refund_outcomes(batch, earlier).write.mode("overwrite").parquet(reported)
        reversed_charges = spark.read.parquet(reported).where("charge_found").select(*TRIP, F.lit(-1).alias("open"))
        (
            batch.where("step > 0").select(*TRIP, F.lit(1).alias("open")).unionByName(reversed_charges)
            .groupBy(TRIP).agg(F.sum("open").alias("open")).where("open != 0")
            .withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
            # One file per date where dates are small, several where they are not.
            .hint("rebalance", F.col("pickup_date"))
            .write.mode("overwrite").partitionBy("pickup_date").parquet(f"{charges_dir}/batch_id={batch_id}")
        )

    writer = arrivals.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def refund_watch_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """All refunds reported so far."""
    return spark.read.parquet(f"{output_dir}/refunds").select(*TRIP, "charge_found")
