"""Removal of lines that many documents share, such as menus, notices and licence headers.

Documents are taken in batches, newest ids first.  The lines seen so far are
kept as runs: tables of line hashes, bucketed and sorted by hash.  A batch is
merged against every run, and the lines that none of them has form the next
run, with the document that keeps each.  Runs lie on levels; when a level is
full, its runs are compacted into one run of the next level, so a batch meets
few runs however many came before, and none of them is shuffled again.
"""

from __future__ import annotations

import string
import uuid
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatdigest.session import materialize, new_run_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
MIN_LENGTH = 20
MIN_DOCUMENTS = 3
BATCHES = 4
RUNS_PER_LEVEL = 3
#: Lines that make up more than this share of all repeated ones are spread over several tasks; fewer than 10,000 can.
HOT_SHARE = 1e-4
HASH = ["h1", "h2"]


def line_hashes(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """128 bits of every line's key, null where the key is short.

    A key is the line without white space at its ends and with A-Z in lower case.
    """

    def hashed(line: Column) -> Column:
        key = F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)
        return F.transform(F.array(key), lambda k: F.when(F.char_length(k) >= min_length, F.struct(
            F.xxhash64(k).alias("h1"), F.xxhash64(F.lit(1), k).alias("h2"))))[0]

    return F.transform(F.split(text, "\n"), hashed)


class LineRuns:
    """Line hashes seen so far, as sorted runs on levels.

    ``path`` is a folder of shared storage.  The runs are external tables of
    the session's catalog, because Spark merges bucketed tables without
    shuffling them; ``close`` takes them off the catalog and leaves their files.
    """

    def __init__(self, spark: SparkSession, path: str, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark, self.path, self.runs_per_level = spark, path, runs_per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.written = 0
        self.name = f"line_runs_{uuid.uuid4().hex[:12]}"

    def runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose hash is in no run."""
        return reduce(lambda left, run: left.join(self.spark.table(run).select(*HASH).hint("merge"), HASH, "left_anti"),
                      self.runs(), lines)

    def add(self, lines: DataFrame) -> None:
        """Add the unseen ones among ``lines``, which has one row for each hash, as a run."""
        self.levels[0].append(self._write(self.unseen(lines)))
        for level, runs in enumerate(self.levels):
            if len(runs) < self.runs_per_level:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(reduce(DataFrame.union, map(self.spark.table, runs))))
            self._forget(runs)
            self.levels[level] = []

    def _write(self, rows: DataFrame) -> str:
        self.written += 1
        table = f"{self.name}_{self.written}"
        (rows.repartition(self.buckets, *HASH).write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
         .option("path", f"{self.path}/run-{self.written}").saveAsTable(table))
        return table

    def _forget(self, runs: list[str]) -> None:
        for run in runs:
            self.spark.sql(f"DROP TABLE {run}")

    def close(self) -> None:
        self._forget(self.runs())
        self.levels = [[]]


def _arrivals(rows: DataFrame, min_documents: int, batches: int) -> DataFrame:
    """(h1, h2, batch, keeper, documents): the largest id of every batch that has a line found in enough documents.

    Lower batches hold larger ids; rows without an id are in the last one.
    """
    steps = [1 - i / batches for i in range(1, batches)]
    bounds = rows.agg(F.percentile_approx("id", steps)).first()[0] if steps else None
    batch = F.lit(batches - 1)
    for number, bound in reversed(list(enumerate(bounds or []))):
        batch = F.when(F.col("id") > bound, number).otherwise(batch)
    # A document counts once however often it has a line.
    found = rows.select("id", batch.alias("batch"), F.explode(F.array_distinct("hashes")).alias("hash"))
    found = (found.where("hash IS NOT NULL").groupBy("hash.h1", "hash.h2", "batch")
             .agg(F.max("id").alias("keeper"), F.count("*").alias("documents")))
    of_line = Window.partitionBy(*HASH)  # one row per batch
    return found.withColumn("documents", F.sum("documents").over(of_line)).where(F.col("documents") >= min_documents)


def _lost_lines(rows: DataFrame, keepers: DataFrame) -> DataFrame:
    """(id, digest, lost): positions of the lines that each text loses to another document."""
    limit = HOT_SHARE * (keepers.agg(F.sum("documents")).first()[0] or 0)
    parts = F.ceil(F.col("documents") / limit).cast("int")
    hot = keepers.where(F.col("documents") > limit).select(*HASH, parts.alias("parts"))  # fewer than 1 / HOT_SHARE
    spread = keepers.withColumn("part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
    lines = rows.select("id", "digest", F.posexplode("hashes").alias("line", "hash")).where("hash IS NOT NULL")
    part = F.coalesce(F.pmod(F.xxhash64("id", "digest"), F.col("parts")).cast("int"), F.lit(0))
    return (lines.select("id", "digest", "line", "hash.h1", "hash.h2").join(F.broadcast(hot), HASH, "left")
            .withColumn("part", part).join(spread, [*HASH, "part"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
            .groupBy("id", "digest").agg(F.collect_set("line").alias("lost")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH,
                        min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """``docs`` without repeated lines, with n_lines (before) and n_dropped; input columns of these names are replaced.

    A line whose key (see ``line_hashes``) has ``min_length`` characters and
    stands in ``min_documents`` rows stays only where the id is the largest that
    has it.  Ids are numbers.  Rows that share an id keep their lines together;
    a missing id counts as smaller than all others.  A null text counts as one
    empty line.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "lines")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # The digest tells texts apart that share an id.
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"),
                       line_hashes(text, min_length).alias("hashes"))
    arrivals = _arrivals(rows, min_documents, batches)
    arrivals.write.partitionBy("batch").parquet(f"{run_dir}/arrivals")
    arrivals = spark.read.schema(arrivals.schema).parquet(f"{run_dir}/arrivals")
    runs = LineRuns(spark, f"{run_dir}/runs")
    for batch in range(batches):
        runs.add(arrivals.where(F.col("batch") == batch).drop("batch"))
    keepers = materialize(reduce(DataFrame.union, map(spark.table, runs.runs())), f"{run_dir}/keepers")
    runs.close()

    made = ["n_lines", "n_dropped"]
    docs = docs.drop(*made)
    plain = [f"c{i}" for i in range(len(docs.columns))]
    own_id, own_text = (F.col(plain[docs.columns.index(c)]) for c in (id_col, text_col))
    text = F.coalesce(own_text.cast("string"), F.lit(""))
    lost = _lost_lines(rows, keepers)
    joined = docs.toDF(*plain).join(lost, own_id.eqNullSafe(lost["id"]) & (F.xxhash64(text) == lost["digest"]), "left")

    def without_lost(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "lost")
        return F.array_join(F.transform(stay, lambda i: lines[i]), "\n")

    # The array of one array gives the lines a name, so that a text is split once and not for every line.
    kept = F.when(F.col("lost").isNull(), text).otherwise(F.transform(F.array(F.split(text, "\n")), without_lost)[0])
    columns = [kept if c == text_col else F.col(p) for c, p in zip(docs.columns, plain)]
    return joined.select(*(value.alias(c) for value, c in zip(columns, docs.columns)),
                         (F.char_length(text) - F.char_length(F.translate(text, "\n", "")) + 1).cast("long").alias("n_lines"),
                         F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of ``documents`` without the lines that newer documents have too."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_lines_sql() -> str:
    """DuckDB SQL of the same result, over a view ``documents``."""
    return (Path(__file__).parent / "repeated_lines.sql").read_text()
