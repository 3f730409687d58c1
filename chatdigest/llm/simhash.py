"""Near-duplicate documents by SimHash.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints
that differ in few bits are linked, and linked documents form one component.

Linking uses an inverted index over byte positions.  Two fingerprints that
differ in at most ``d`` bits differ in at most ``d`` of their eight bytes, so
they share at least ``8 - d`` bytes at equal positions.  The index lists
fingerprints under the values of three positions at a time, for a choice of
triples that any four shared positions must contain.  Within a list the shared
positional bytes of a pair are tallied, pairs below the guaranteed minimum are
dropped, and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdigest.llm.columns import blocks
from chatdigest.llm.components import component_labels
from chatdigest.session import materialize, new_run_dir

SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_DISTANCE = 4
LIST_BLOCK = 50_000


def text_fingerprint(text: bytes, shingle: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """The 64-bit SimHash of one UTF-8 text; 0 when it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
    last = ends[shingle - 1:] or ends[-1:]
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, last)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(id, bits): the fingerprint of every document as a signed 64-bit value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found = [text_fingerprint(t or b"", shingle) for t in block.column("text").cast(pa.binary()).to_pylist()]
            yield pa.record_batch([block.column("id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                                  names=["id", "bits"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, "id long, bits long")


def position_triples() -> list[tuple[int, int, int]]:
    """Triples of byte positions such that any four positions contain one of them.

    The positions fall into three rings; a triple lies in one ring, or has two
    positions in a ring and one in the next.
    """
    ring = {p: p % 3 for p in range(8)}

    def listed(triple: tuple[int, ...]) -> bool:
        count = [sum(ring[p] == r for p in triple) for r in range(3)]
        return 3 in count or any(count[r] == 2 and count[(r + 1) % 3] == 1 for r in range(3))

    return [t for t in combinations(range(8), 3) if listed(t)]


def _near(a: np.ndarray, b: np.ndarray, max_distance: int) -> np.ndarray:
    """Whether fingerprints share the guaranteed bytes and differ in few enough bits."""
    differ = a ^ b
    shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
    near = shared >= 8 - max_distance
    near[near] = np.bitwise_count(differ[near]) <= max_distance
    return near


def _spanning_links(bits: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect whatever is near within one list, without all of its pairs.

    Grows one component at a time and compares only with fingerprints that no
    component has taken yet, so a dense group costs little more than one pass.
    """
    rest = np.arange(len(bits))
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = _near(bits[rest], bits[one], max_distance)
            if near.any():
                yield one, rest[near]
                queue.extend(rest[near])
                rest = rest[~near]


SMALL_LIST = 16


def _list_links(keys: np.ndarray, bits: np.ndarray, nodes: np.ndarray,
                max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the lists of one key-sorted run."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat(sizes <= SMALL_LIST, sizes)
    left, right = [], []
    for step in range(1, min(SMALL_LIST, int(sizes.max()))):
        i = np.flatnonzero(small[:-step] & (keys[:-step] == keys[step:]))
        i = i[_near(bits[i], bits[i + step], max_distance)] if len(i) else i
        left.append(nodes[i])
        right.append(nodes[i + step])
    for a, n in zip(starts[sizes > SMALL_LIST], sizes[sizes > SMALL_LIST]):
        own = nodes[a:a + n]
        for one, others in _spanning_links(bits[a:a + n], max_distance):
            left.append(np.full(len(others), own[one]))
            right.append(own[others])
    return np.concatenate([*left, np.zeros(0, np.int64)]), np.concatenate([*right, np.zeros(0, np.int64)])


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, list_block: int = LIST_BLOCK) -> DataFrame:
    """(a, b): links that connect all near fingerprints of ``prints (node, bits)``.

    ``bits`` must be distinct.  Lists of more than ``list_block`` fingerprints
    are cut into blocks, and every two blocks meet in a task of their own, so
    no task ever holds more than two blocks.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must lie between 0 and 4")

    def key(number: int, triple: tuple[int, int, int]):
        value = F.lit(number)
        for p in triple:
            value = value * 256 + F.shiftrightunsigned("bits", 8 * p).bitwiseAND(255)
        return value

    lists = prints.select("node", "bits", F.explode(F.array(
        *(key(i, t).cast("long") for i, t in enumerate(position_triples())))).alias("key"))
    long_lists = (lists.groupBy("key").count().where(F.col("count") > list_block)
                  .select("key", F.ceil(F.col("count") / list_block).cast("int").alias("n_blocks")))
    block = F.pmod(F.xxhash64("bits"), F.col("n_blocks")).cast("int")
    other = F.explode(F.when(F.col("n_blocks").isNull(), F.array(F.lit(0)))
                      .otherwise(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    dealt = (lists.join(long_lists, "key", "left").withColumn("block", F.coalesce(block, F.lit(0)))
             .select("node", "bits", "key", "block", other.alias("other"))
             .select("node", "bits", "key", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            a, b = _list_links(rows[0], rows[1].view(np.uint64), rows[2], max_distance)
            return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(np.stack([batch.column(c).to_numpy() for c in ("part", "bits", "node")]))
            if held[-1][0, -1] != held[0][0, 0]:
                rows = np.concatenate(held, axis=1)
                cut = np.searchsorted(rows[0], rows[0, -1])
                yield links(np.ascontiguousarray(rows[:, :cut]))
                held = [rows[:, cut:].copy()]
        if held:
            yield links(np.ascontiguousarray(np.concatenate(held, axis=1)))

    part = F.when(F.col("high") == 0, F.col("key")).otherwise(-F.abs(F.xxhash64("key", "low", "high")) - 1)
    return (dealt.select("node", "bits", part.alias("part")).repartition("part").sortWithinPartitions("part")
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(id_col, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits, ``component_id`` the smallest
    id that a document reaches over links.  Documents without words share the
    fingerprint zero.  A row whose id is null keeps a fingerprint and gets the
    component of equal texts; repeated rows are returned as often as they occur.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "simhash")
    prints = materialize(fingerprints(docs, id_col, text_col, shingle), f"{run_dir}/prints")
    nodes = materialize(prints.groupBy("bits").agg(F.min("id").alias("node")), f"{run_dir}/nodes")
    labels = component_labels(near_links(nodes.where("node is not null"), max_distance), f"{run_dir}/links")
    classes = (nodes.join(labels, "node", "left")
               .select("bits", F.coalesce("component", "node").alias("component_id")))
    return prints.join(classes, "bits").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicate_components(spark.read.parquet(f"{folder}/documents.parquet"))
