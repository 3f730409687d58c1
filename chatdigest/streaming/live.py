"""Live daily request counts with a watermark for late events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import prepare


def usage_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    prepare(spark)
    reader = spark.readStream.schema(schemas.USAGE_DOC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def daily_counts_stream(usage: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Running request counts per UTC day of ingested_at.

    Events later than ``lateness`` behind the newest event seen are dropped and
    days older than the watermark leave the state, which keeps it bounded.
    """
    return (usage.select("ingested_at")
            .withWatermark("ingested_at", lateness)
            .groupBy(F.window("ingested_at", "1 day"))
            .agg(F.count(F.lit(1)).alias("requests")))


def keep_daily_counts(counts: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Maintain a (day, requests) table from the stream's updated rows.

    Runs in update mode, so each micro-batch carries only the days whose
    counts changed; they replace the partitions of those days.  A batch that is
    replayed after a failure writes the same counts again.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(F.to_date(F.col("window.start")).alias("day"), "requests")
        (changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
         .parquet(table_path))

    return run_stream_update(counts, process, checkpoint, trigger)


def run_stream_update(stream: DataFrame, process, checkpoint: str, trigger: dict | None = None):
    """Like ``runner.run_stream`` but in update output mode (for aggregations)."""
    if not checkpoint:
        raise ValueError("a checkpoint path is required for every streaming query")
    query = (stream.writeStream.outputMode("update").foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query
