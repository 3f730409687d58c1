"""Token ids stored as wavelet matrices.

A wavelet matrix keeps one bit-plane per bit of the ids, highest bit first.
Each plane holds that bit of every id in the order the planes above have
sorted them: ids with a zero first, ids with a one after them.  With running
counts of ones, the planes answer which id stands at a position, how often an
id occurs before a position, and where its k-th occurrence is, without
unpacking the shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatdigest.llm.columns import blocks, offsets, texts
from chatdigest.llm.tokens import word_encoder
from chatdigest.session import new_run_dir

END_ID = 2
SHARD_TOKENS = 1 << 20
COUNT_EVERY = 512


class WaveletMatrix:
    """``n`` unsigned ids below 2**32 as packed bit-planes."""

    def __init__(self, n: int, planes: np.ndarray):
        self.n, self.planes = n, planes
        step = COUNT_EVERY // 8
        ones = np.bitwise_count(planes).astype(np.int64)
        padded = np.pad(ones, ((0, 0), (0, -ones.shape[1] % step)))
        blocks_ = padded.reshape(len(planes), -1, step).sum(2)
        self.counts = np.concatenate([np.zeros((len(planes), 1), np.int64), np.cumsum(blocks_, 1)], 1)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        ids = ids.astype(np.uint16 if not len(ids) or int(ids.max()) < 1 << 16 else np.uint32)
        height = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        planes = []
        for bit in reversed(range(height)):
            one = ids & ids.dtype.type(1 << bit) != 0
            planes.append(np.packbits(one, bitorder="little"))
            ids = np.concatenate([ids[~one], ids[one]])
        return cls(len(ids), np.stack(planes))

    def to_bytes(self) -> bytes:
        return np.array([self.n, len(self.planes)], np.int64).tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        n, height = np.frombuffer(data, np.int64, 2).tolist()
        return cls(n, np.frombuffer(data, np.uint8, offset=16).reshape(height, -1))

    def _ones(self, plane: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block = i // COUNT_EVERY
        rest = self.planes[plane, block * COUNT_EVERY // 8:-(-i // 8)]
        extra = int(np.bitwise_count(rest).sum())
        if i % 8:
            extra -= (int(rest[-1]) >> i % 8).bit_count()
        return int(self.counts[plane, block]) + extra

    def _zeros(self, plane: int) -> int:
        return self.n - int(self.counts[plane, -1])

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for p in range(len(self.planes)):
            one = int(self.planes[p, i // 8]) >> i % 8 & 1
            before = self._ones(p, i)
            i = self._zeros(p) + before if one else i - before
            value = value << 1 | one
        return value

    def _range(self, value: int, i: int) -> tuple[int, int]:
        """Where occurrences of ``value`` start below the last plane, and where those before ``i`` end."""
        low, high = 0, i
        for p in range(len(self.planes)):
            a, b = self._ones(p, low), self._ones(p, high)
            if value >> len(self.planes) - 1 - p & 1:
                low, high = self._zeros(p) + a, self._zeros(p) + b
            else:
                low, high = low - a, high - b
        return low, high

    def count(self, value: int, i: int | None = None) -> int:
        """How often ``value`` occurs before position ``i`` (default: anywhere)."""
        if value >> len(self.planes):
            return 0
        low, high = self._range(value, self.n if i is None else i)
        return high - low

    def locate(self, value: int, k: int) -> int:
        """The position of occurrence number ``k`` of ``value``, from 0."""
        if not 0 <= k < self.count(value):
            raise IndexError(k)
        i = self._range(value, 0)[0] + k
        for p in reversed(range(len(self.planes))):
            one = value >> len(self.planes) - 1 - p & 1
            i = self._select(p, one, i - self._zeros(p) if one else i)
        return i

    def _select(self, plane: int, bit: int, k: int) -> int:
        counts = self.counts[plane]
        if not bit:
            counts = np.arange(len(counts)) * COUNT_EVERY - counts
        block = int(np.searchsorted(counts, k, "right")) - 1
        begin = block * COUNT_EVERY
        bits = np.unpackbits(self.planes[plane, begin // 8:(begin + COUNT_EVERY) // 8], bitorder="little")
        return begin + int(np.flatnonzero(bits == bit)[k - int(counts[block])])

    def decode(self) -> np.ndarray:
        """All ids, rebuilt from the lowest plane up."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, plane in enumerate(self.planes[::-1]):
            one = np.unpackbits(plane, count=self.n, bitorder="little").view(bool)
            zeros = self.n - int(np.count_nonzero(one))
            above = np.empty_like(ids)
            above[~one] = ids[:zeros]
            above[one] = ids[zeros:] | ids.dtype.type(1 << bit)
            ids = above
        return ids.astype(np.uint32)


SHARD = "first_id long, n_tokens long, ids array<long>, lengths array<long>, matrix binary"


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID,
                 shard_tokens: int = SHARD_TOKENS, tokenizer_dir: str | None = None) -> None:
    """Tokenize ``docs`` in ascending id order into compressed files of about ``shard_tokens`` ids each.

    Every document ends with ``end_id``; none is split over two files.  A null
    id sorts first, rows with equal ids in any order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held = word_encoder(tokenizer_dir), []

        def shard() -> pa.RecordBatch:
            names, sizes, ids = zip(*held)
            names, all_ids = pa.concat_arrays(names), np.concatenate(ids)
            return pa.record_batch(
                [names[:1], pa.array([len(all_ids)]), pa.array([names.to_pylist()], pa.list_(pa.int64())),
                 pa.array([np.concatenate(sizes)], pa.list_(pa.int64())),
                 pa.array([WaveletMatrix.build(all_ids).to_bytes()], pa.binary())],
                names=["first_id", "n_tokens", "ids", "lengths", "matrix"])

        for block in blocks(batches, "text", 2 << 20):
            ids, sizes = encoder.encode(texts(block, "text"), end_id)
            held.append((block.column("id"), sizes, ids.astype(np.uint16) if int(ids.max()) < 1 << 16 else ids))
            if sum(len(h[2]) for h in held) >= shard_tokens:
                yield shard()
                held.clear()
        if held:
            yield shard()

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    (narrow.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, SHARD)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every stored document; ``start`` counts the ids of all before it."""
    shards = spark.read.parquet(path)
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "last_id").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: the only global order needed is that of the files.
    starts = (shards.select("first_id", "n_tokens", F.element_at("ids", -1).alias("last_id"),
                            F.col("_metadata.file_path").alias("file"))
              .select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = batch.slice(i, 1)
                ids = WaveletMatrix.from_bytes(shard.column("matrix")[0].as_py()).decode()
                sizes = shard.column("lengths").flatten().to_numpy()
                at = offsets(sizes).tolist()
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])]
                yield pa.record_batch([shard.column("ids").flatten(), pa.array(at[:-1], pa.int64()), pa.array(sizes),
                                       pa.array(crc, pa.int64()), pa.array([shard.column("file")[0].as_py()] * len(crc))],
                                      names=["id", "within", "n_tokens", "ids_crc32", "file"])

    rows = (shards.select("ids", "lengths", "matrix", F.col("_metadata.file_path").alias("file"))
            .mapInArrow(run, "id long, within long, n_tokens long, ids_crc32 long, file string"))
    return rows.join(starts, "file").select(
        "id", (F.col("shard_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table written as wavelet shards, and what the files hold of each document."""
    path = new_run_dir(spark, "wavelet")
    write_shards(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_shards(spark, path).withColumnRenamed("id", "doc_id")
