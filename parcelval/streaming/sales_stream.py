"""Recorded sales as a stream: deduplicated ingest, monthly drift statistics, scoring.

Sales arrive as Parquet files in a landing folder and are read with the
declared schema. A sale is identified by (parcelid, transactiondate,
logerror), a null label matching a null; exact copies and re-deliveries
collapse, late rows are never dropped (no watermark closes a month early).

Aggregating streams run in update mode and publish each micro-batch's
changed keys into a table partitioned by batch id; re-running a batch after
a failure replaces only that batch's partition, so the table is exactly once.
The current value of a key is its row from the largest batch id. The
checkpoint folder records progress, so a stopped query resumes where it
left off. Scoring appends each batch's new sales to such a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelval.functions.rounding import round_score
from parcelval.schema import SALES_SCHEMA

SALE_KEY = ["parcelid", "transactiondate", "logerror"]
OUTLIER_BOUND = 0.4
# Most bytes of files in a micro-batch. Every batch opens and commits all state, so many small files share one.
BATCH_BYTES = 64 << 20


def read_sales_stream(spark: SparkSession, landing: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Sales files of ``landing`` as a stream, oldest file first, with the declared schema."""
    return (spark.readStream.schema(SALES_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
            .parquet(landing))


def _publish(table: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table))
    return write


def _run(stream: DataFrame, checkpoint: str, mode: str, publish: Callable[[DataFrame, int], None]) -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_rows(spark: SparkSession, table: str, key: list[str]) -> DataFrame:
    """Current rows of a published table: per key, the row of the largest batch id."""
    published = spark.read.parquet(table)
    values = [c for c in published.columns if c not in key and c != "batch_id"]
    latest = published.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def ingest_sales(spark: SparkSession, landing: str, table: str, checkpoint: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Run (or resume) the deduplicating ingest over every file now in ``landing``."""
    sales = read_sales_stream(spark, landing, batch_bytes)
    distinct = sales.groupBy(*SALE_KEY).agg(F.min("recorded_at").alias("first_recorded_at"),
                                            F.count(F.lit(1)).alias("copies"))
    _run(distinct, checkpoint, "update", _publish(table))


def sales_table(spark: SparkSession, table: str) -> DataFrame:
    """The deduplicated sales: one row per distinct sale with its first arrival and copy count."""
    return latest_rows(spark, table, SALE_KEY).select(
        "parcelid", "logerror", "transactiondate", "first_recorded_at", "copies")


def monthly_drift(spark: SparkSession, landing: str, table: str, checkpoint: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Run (or resume) the running statistics of distinct sales per transaction year and month."""
    sales = read_sales_stream(spark, landing, batch_bytes).dropDuplicates(SALE_KEY)
    label = F.col("logerror")
    stats = sales.groupBy(F.year("transactiondate").cast("int").alias("year"),
                          F.month("transactiondate").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(label).alias("labelled"),
        F.avg(label).alias("mean_logerror"),
        F.avg(F.abs(label)).alias("mean_abs_logerror"),
        F.count(F.when(F.abs(label) > OUTLIER_BOUND, F.lit(1))).alias("outliers"))
    _run(stats, checkpoint, "update", _publish(table))


def drift_table(spark: SparkSession, table: str) -> DataFrame:
    return latest_rows(spark, table, ["year", "month"]).select(
        "year", "month", "sales", "labelled", "mean_logerror", "mean_abs_logerror", "outliers")


def score_sales(spark: SparkSession, landing: str, snapshots: DataFrame, model: PipelineModel, table: str,
                checkpoint: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Run (or resume) scoring of each distinct arriving sale.

    A batch's new sales are known as a whole before they are joined, so only
    the snapshot rows of sold parcels are shuffled.
    """
    from parcelval.plans.model_jobs import training_rows

    def publish(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.persist()
        scored = model.transform(training_rows(arrived, snapshots))
        prediction = round_score(F.col("prediction"), 4)
        _publish(table)(scored.select("parcelid", "transactiondate", "logerror", prediction.alias("prediction"),
                                      F.abs(prediction - F.col("logerror")).alias("abs_error")), batch_id)
        arrived.unpersist()

    _run(read_sales_stream(spark, landing, batch_bytes).dropDuplicates(SALE_KEY), checkpoint, "append", publish)


def scored_table(spark: SparkSession, table: str) -> DataFrame:
    """The scores of all distinct sales that have arrived."""
    return spark.read.parquet(table).drop("batch_id")
