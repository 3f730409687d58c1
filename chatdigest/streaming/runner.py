"""Starting, finishing and resuming streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def run_stream(stream: DataFrame, process_batch: Callable[[DataFrame, int], None], checkpoint: str,
               trigger: dict | None = None, name: str | None = None, wait: bool = True):
    """Run ``process_batch`` on every micro-batch of ``stream``.

    ``checkpoint`` is required: it records progress, so a restart on the same
    path resumes after the last committed batch and re-emits nothing.  The
    default trigger processes everything available and stops (``availableNow``);
    pass for example ``{"processingTime": "30 seconds"}`` to keep running.
    """
    if not checkpoint:
        raise ValueError("a checkpoint path is required for every streaming query")
    writer = (stream.writeStream.foreachBatch(process_batch)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    if wait:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
    return query


def batch_path(root: str, batch_id: int) -> str:
    """Folder owned by one micro-batch; rewriting it makes retries idempotent."""
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def earlier_batches(spark: SparkSession, root: str, schema, batch_id: int, latest: bool = False) -> DataFrame:
    """What the micro-batches before ``batch_id`` wrote below ``root``, or only the last of them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
    found = sorted(n for n in names if n.startswith("batch=") and int(n.removeprefix("batch=")) < batch_id)
    if not found:
        return spark.createDataFrame([], schema)
    frame = spark.read.schema(schema).option("recursiveFileLookup", "true")
    return frame.parquet(*[f"{root}/{name}" for name in (found[-1:] if latest else found)])


def stream_resume(stream: DataFrame, process_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None, wait: bool = True):
    """Restart a stopped streaming job on its checkpoint.

    Batches committed in the checkpoint are not processed again; only data
    that arrived since is.  Fails when the checkpoint records no progress, so
    a mistyped path cannot silently reprocess everything from the start.
    """
    spark = stream.sparkSession
    jvm = spark.sparkContext._jvm
    offsets = jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/offsets")
    fs = offsets.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(offsets):
        raise FileNotFoundError(f"no streaming progress recorded under {checkpoint}")
    return run_stream(stream, process_batch, checkpoint, trigger, wait=wait)
