"""Tables that take merges: Parquet folders partitioned by a hash bucket of their key.

A merge reads and replaces only the buckets that its updates fall into, with
Spark's dynamic partition overwrite; all other files stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, new_run_dir
from .tables import path_exists

BUCKETS = 32


def read_buckets(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, without its bucket column; empty when nothing was merged yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def merge_into(path: str, updates: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame],
               buckets: int = BUCKETS) -> DataFrame:
    """Merge ``updates`` into the table at ``path`` and return the table.

    ``merge`` gets the rows of the touched buckets and the updates in one frame
    and gives one row per key.  It must give the same again when the updates are
    merged twice, so that a merge that failed can be repeated.  ``buckets`` must
    stay the same for a table; choose so many that rewriting one is cheap.
    The merged rows are written to the shared folder first and stay there,
    should the driver be lost while Spark puts them in place.
    """
    spark = updates.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    stored_schema = f"{', '.join(f'{name} {kind}' for name, kind in updates.dtypes)}, bucket int"
    touched = [row[0] for row in updates.select(bucket).distinct().collect()]  # at most one per bucket
    current = read_buckets(spark, path, stored_schema).where(F.col("bucket").isin(touched)).drop("bucket")
    merged = materialize(merge(current.unionByName(updates)).withColumn("bucket", bucket), new_run_dir(spark, "merge"))
    (merged.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))
    return read_buckets(spark, path, stored_schema).drop("bucket")
