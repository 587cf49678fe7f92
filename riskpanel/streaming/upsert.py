"""The current panel maintained from deliveries read as a stream.

Deliveries arrive in any order, restate keys and come late.  Each
micro-batch appends its distinct deliveries, one row per
(object_id, timeperiod, ingested_at), to an append-only delivery log
partitioned by period; the current panel is the latest delivery per key
in that log, with the number of distinct deliveries seen.

Exactly once: the stream's checkpoint records which files each batch
read, and a batch that is replayed after a stop appends rows that are
already in the log.  Because the current table counts distinct delivery
instants and picks the latest one, such copies change nothing, so the
result equals a batch run over the whole table, whatever the arrival order
or the number of restarts.  No late row is dropped: there is no watermark,
and a late delivery lands in its own period's partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.periods import is_valid_period
from riskpanel.functions.rowwise import nan_to_null

KEYS = ["object_id", "timeperiod"]

# Values carried from the latest delivery into the streamed current panel.
STREAM_VALUES = ["total_tender_awarded_value", "population_affected_total"]


def deliveries_of(batch: DataFrame, values: Sequence[str]) -> DataFrame:
    """Distinct valid deliveries of a batch, NaN read as null."""
    valid = batch.filter(is_valid_period(F.col("timeperiod")))
    rows = valid.select(*KEYS, "ingested_at", *[nan_to_null(c).alias(c) for c in values])
    return rows.dropDuplicates([*KEYS, "ingested_at"])


def current_from_deliveries(log: DataFrame, values: Sequence[str]) -> DataFrame:
    """Latest delivery per key and the count of distinct delivery instants."""
    agg = log.groupBy(*KEYS).agg(
        F.max("ingested_at").alias("ingested_at"),
        F.count_distinct("ingested_at").alias("deliveries"),
        F.max_by(F.struct(*values), F.col("ingested_at")).alias("_v"),
    )
    return agg.select(*KEYS, "ingested_at", F.col("deliveries").cast("long").alias("deliveries"), *[F.col(f"_v.{c}").alias(c) for c in values])


def run_upsert_stream(
    spark: SparkSession,
    source: str,
    log_dir: str,
    checkpoint_dir: str,
    values: Sequence[str] = STREAM_VALUES,
    files_per_batch: int | None = None,
) -> None:
    """Processes every delivery file available at ``source`` into the delivery log, then stops.

    ``source`` is a folder of delivery files, or one file, whose folder is
    then watched for files of that name.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, name = _folder_and_name(spark, source)
    if name:
        reader = reader.option("pathGlobFilter", name)
    stream = reader.parquet(folder)

    def append(batch: DataFrame, batch_id: int) -> None:
        deliveries_of(batch, values).write.mode("append").partitionBy("timeperiod").parquet(log_dir)

    query = (
        stream.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _folder_and_name(spark: SparkSession, source: str) -> tuple[str, str | None]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return source, None
    return path.getParent().toString(), path.getName()


def streamed_current_panel(spark: SparkSession, log_dir: str, values: Sequence[str] = STREAM_VALUES) -> DataFrame:
    return current_from_deliveries(spark.read.parquet(log_dir), values)
