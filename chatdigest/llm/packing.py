"""Packing of tokenized documents into training sequences of fixed length.

Documents longer than a sequence are cut into full sequences and a remainder.
The remaining pieces are packed over the histogram of their lengths: lengths
are placed longest first, each into the sequences that hold least so far.
Sequences with the same content pattern are handled as one pattern with a
count, so the work depends on the sequence length and not on the number of
documents.  Pieces find their place by their rank among pieces of equal length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatdigest.llm.columns import blocks, offsets, texts
from chatdigest.llm.tokens import word_encoder
from chatdigest.session import materialize, new_run_dir

SEQUENCE_TOKENS = 4096
END_ID = 2
RANK_BLOCK = 100_000


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID, tokenizer_dir: str | None = None) -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens): the pieces every document is cut into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_dir)
        for block in blocks(batches, "text"):
            ids, sizes = encoder.encode(texts(block, "text"), end_id)
            at = offsets(sizes)
            n_pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), n_pieces)
            start = (np.arange(len(row)) - offsets(n_pieces)[row]) * capacity
            length = np.minimum(capacity, sizes[row] - start)
            first = at[row] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(first.tolist(), (first + length).tolist())]
            yield pa.record_batch([block.column("id").take(pa.array(row)), pa.array(start), pa.array(length),
                                   pa.array(crc, pa.int64()), pa.array(sizes[row])],
                                  names=["id", "start", "length", "ids_crc32", "doc_tokens"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, "id long, start long, length long, ids_crc32 long, doc_tokens long")


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go: (length, first_rank, count, first_sequence, offset).

    Piece number ``first_rank + i`` of this length lies in sequence
    ``first_sequence + i`` from ``offset`` on, for i below ``count``.
    """
    patterns: list[tuple[int, int, int]] = []  # tokens held, first sequence, count; least held on top
    plan, n_sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if patterns and patterns[0][0] + length <= capacity:
                held, first, count = heapq.heappop(patterns)
                if count > left:
                    heapq.heappush(patterns, (held, first + left, count - left))
                    count = left
            else:
                held, first, count = 0, n_sequences, left
                n_sequences += left
            plan.append((length, rank, count, first, held))
            if held + length < capacity:
                heapq.heappush(patterns, (held + length, first, count))
            rank, left = rank + count, left - count
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset; needs columns id, start and length (1 to ``capacity``).

    ``pieces`` must read the same rows each time, as a written table does.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    n_blocks = 256 + sum(histogram.values()) // RANK_BLOCK
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("id", "start"), F.lit(n_blocks)).cast("int"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = (dealt.groupBy("length", "block").count()
             .select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")))
    within = Window.partitionBy("length", "block").orderBy("id", "start")
    ranked = (dealt.withColumn("within", F.row_number().over(within) - 1).join(bases, ["length", "block"])
              .withColumn("rank", F.col("base") + F.col("within")).drop("block", "base", "within"))
    plan = np.array(packing_plan(histogram, capacity) or np.zeros((0, 5)), np.int64)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    plan_start = plan[:, 0] << 48 | plan[:, 1]
    kept = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = np.searchsorted(plan_start, length << 48 | rank, "right") - 1
            yield pa.record_batch([*(batch.column(c) for c in kept),
                                   pa.array(plan[row, 3] + rank - plan[row, 1]), pa.array(plan[row, 4])],
                                  names=[*kept, "sequence_id", "offset"])

    schema = ", ".join([*(f"{c} {t}" for c, t in pieces.dtypes), "sequence_id long", "offset long"])
    return ranked.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Per piece of a document its place: id_col, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Every document has at least its end token, so a null or empty text gives one
    piece of length 1.  Rows with equal ids are packed like any others.
    """
    run_dir = new_run_dir(docs.sparkSession, "packing")
    pieces = materialize(token_pieces(docs, id_col, text_col, capacity, tokenizer_dir=tokenizer_dir), run_dir)
    return pack(pieces, capacity).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table packed into sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
