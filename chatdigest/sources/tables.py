"""Readers for the tables the jobs consume, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import prepare


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_stream_path(folder: str, name: str) -> str:
    """Path for streaming table ``name`` of a folder with Spark's file source.

    The file source watches a folder or a glob, not a bare file, so a
    single-file table is named by a glob that matches exactly that file.
    """
    return f"{folder.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one known table with its declared schema (never inferred)."""
    prepare(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def scan_messages(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Chat history fetches; ``columns`` narrows the read to what a job needs."""
    df = read_table(spark, folder, "chat_messages")
    return df.select(*columns) if columns else df


def scan_usage_store(spark: SparkSession, paths) -> DataFrame:
    """Usage documents from one or more stores, read as one table.

    Paths may be globs (``/stores/metrics*`` reads every matching store).
    Each path is either a single Parquet table or a store written by
    ``sinks.write_usage_store`` (partitioned by ``ingest_date``); filters on
    ``ingest_date`` prune the partitions of the latter.
    """
    prepare(spark)
    if isinstance(paths, str):
        paths = [paths]
    names = schemas.USAGE_DOC.fieldNames()
    # Each store is a table of its own, with its own partition folders.
    frames = [spark.read.schema(schemas.USAGE_DOC).parquet(p).select(*names)
              for path in paths for p in matching_paths(spark, path)]
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob, in order; the pattern itself when it holds no wildcard or matches nothing."""
    if not any(c in pattern for c in "*?[{"):
        return [pattern]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or []) or [pattern]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def passed_over_files(spark: SparkSession, path: str, depth: int = 4) -> list[str]:
    """Files with content that Spark's readers skip because of their names: those that start with ``_`` or ``.``.

    Looks at the folder and ``depth`` levels below it.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status for level in range(depth + 1) for status in files.globStatus(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}{'/*' * level}/[_.]*")) or []]
    return sorted(status.getPath().toString() for status in found if status.isFile() and status.getLen() > 0)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column of the store at ``path``, from its folders' names alone.

    The column's folders lie in the store or one level below, in its batches.
    """
    folders = [p for depth in ("", "/*") for p in matching_paths(spark, f"{path.rstrip('/')}{depth}/{column}=*")]
    return sorted({p.rsplit(f"{column}=", 1)[1] for p in folders} - {"*"})


def usage_docs(spark: SparkSession, folder: str) -> DataFrame:
    return scan_usage_store(spark, table_path(folder, "usage_docs"))


def request_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "request_lines")


def scan_request_log(spark: SparkSession, path: str, source_root: str | None = None) -> DataFrame:
    """Lines of request log files (JSON Lines) as (source_path, line_no, line).

    Files may be of any size: Spark reads them in splits, and a line's 1-based
    number is its place in its split plus the lines of the file's earlier
    splits.  ``source_root``, when given, replaces the folder prefix in
    ``source_path`` (for example the path the bots wrote to).
    """
    from ..operators.history import number_in_buckets

    prepare(spark)
    lines = spark.read.text(path, lineSep="\n").select(
        _source_path(path, source_root).alias("source_path"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"))
    counts = lines.groupBy("source_path", "split").agg(F.count(F.lit(1)).alias("bucket_count"))
    placed = lines.withColumn("place", F.monotonically_increasing_id())  # rises within a split
    return (number_in_buckets(placed, ["source_path"], ["split"], ["place"], counts, "line_no")
            .select("source_path", "line_no", "line"))


def _source_path(root: str, source_root: str | None):
    """The path of the file a row comes from, with another folder prefix if one is given."""
    path = F.col("_metadata.file_path")
    if source_root is None:
        return path
    known = root.startswith(("file:", "s3", "hdfs", "gs:", "abfs"))
    prefix = root.rstrip("/") if known else "file:" + root.rstrip("/")
    return F.concat(F.lit(source_root.rstrip("/")), F.regexp_replace(path, r"^(\Q" + prefix + r"\E|\Q"
                    + prefix.replace("file:/", "file:///", 1) + r"\E)", ""))


def lines_of_files(files: DataFrame, root: str, source_root: str | None) -> DataFrame:
    """Split whole-file text rows into numbered lines."""
    # A trailing newline ends the last line; it does not start another one.
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return (files
            .select(_source_path(root, source_root).alias("source_path"), body.alias("body"))
            .select("source_path", F.posexplode(F.split(F.col("body"), "\n")).alias("pos", "line"))
            .select("source_path", (F.col("pos") + 1).cast("long").alias("line_no"), "line"))


def channel_directory(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "channel_directory")


def model_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_responses")
