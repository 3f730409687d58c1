"""Connected components of a link table, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatdigest.session import materialize


def component_labels(links: DataFrame, path: str) -> DataFrame:
    """(node, component) for every node of ``links (a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then every node links its smaller
    neighbours to its smallest one.  What remains are stars around the smallest
    nodes.  Each round is written below ``path``, which bounds the plan and lets
    a lost executor's work be redone from shared storage.
    """
    current = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct(), f"{path}/round-0")
    state, round_no = None, 0
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b")).distinct()
        state, round_no = seen, round_no + 1
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(large.distinct(), f"{path}/round-{round_no}-large")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = materialize(least.select("a", F.col("m").alias("b")).union(small).distinct(),
                              f"{path}/round-{round_no}")
