"""Document fingerprints after the I-Match method.

Terms that too many documents have say little about one of them, and terms that
hardly any other has are often noise.  Only distinct terms within a band of
document frequency count.  They are hashed once for each of several
randomised subsets of the lexicon: an edit changes the hashes of those subsets
that hold a changed term and leaves the others alone.  The share of equal
hashes tells how alike two documents are.

Document frequencies cover all documents.  They are kept for hashed terms in a
table of fixed size, where terms share counters.  The rare edge of the band lies
above what most counters hold, so at any size of the corpus it leaves out at
least nine of ten terms that only one document has.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from chatdigest.llm.columns import blocks, offsets, split_words, texts

TERM_BUCKETS = 1 << 20
SLICES = 64
FAN_IN = 1024
MIN_IDF = 3.0
#: Share of the terms found in one document only that the band must leave out.
RARE_SHARE = 0.9
#: (parts, subsets): the lexicon is dealt into so many parts, the first of which serve as subsets.
LEVELS = [(4, 4), (16, 16), (64, 32), (256, 64), (1024, 64)]
N_SUBSETS = sum(subsets for _, subsets in LEVELS)
DIGITS = 2


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, term hash) pairs, sorted."""
    ids, words, per_text = split_words(pc.utf8_lower(column))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(map(digest, words.cast(pa.binary()).to_pylist()), np.uint64, len(words))
    pairs = np.unique(np.repeat(np.arange(len(per_text)), per_text) * max(1, len(words)) + ids)
    return pairs // max(1, len(words)), hashes[pairs % max(1, len(words))]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(TERM_BUCKETS)).astype(np.int64)


@dataclass
class Lexicon:
    """Which buckets of terms lie in the chosen band."""

    in_band: np.ndarray

    def fingerprints(self, column: pa.Array) -> list[str]:
        """Hex digits of every text: ``DIGITS`` for each subset, zeros where it has no term.

        A text without any term in the band is hashed with all its terms.
        """
        text, terms = _terms(column)
        keep = self.in_band[_bucket(terms)]
        has_any = np.zeros(len(column), bool)
        has_any[text[keep]] = True
        keep |= ~has_any[text]
        text, terms = text[keep], terms[keep]
        mixed = (terms ^ terms >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        sums = np.zeros(len(column) * N_SUBSETS, np.uint64)
        first = 0
        for level, (parts, subsets) in enumerate(LEVELS):
            part = ((terms >> np.uint64(20 + 8 * level)) % np.uint64(parts)).astype(np.int64)
            own = part < subsets
            np.add.at(sums, text[own] * N_SUBSETS + first + part[own], mixed[own])
            first += subsets
        short = np.where(sums == 0, 0, 1 + sums % np.uint64(16 ** DIGITS - 1)).astype(np.uint8)
        digits = short.tobytes().hex()
        size = N_SUBSETS * DIGITS
        return [digits[i:i + size] for i in range(0, len(digits), size)]


def fit_lexicon(docs: DataFrame, text_col: str = "text", min_idf: float = MIN_IDF,
                rare_share: float = RARE_SHARE) -> Lexicon:
    """Count the documents of every term over all of ``docs`` and choose the band.

    Each task adds up its own counts; slices of them are summed in two steps, so
    no task gathers more than ``FAN_IN`` of them at once.
    """
    width = TERM_BUCKETS // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n_docs = np.zeros(TERM_BUCKETS, np.int64), 0
        for block in blocks(batches, "text"):
            counts += np.bincount(_bucket(_terms(texts(block, "text"))[1]), minlength=TERM_BUCKETS)
            n_docs += block.num_rows
        if n_docs:
            group = TaskContext.get().partitionId() // FAN_IN
            yield pa.record_batch([pa.array(range(SLICES), pa.int32()), pa.array([group] * SLICES, pa.int32()),
                                   pa.array([zlib.compress(c, 1) for c in counts.reshape(SLICES, width)], pa.binary()),
                                   pa.array([n_docs] * SLICES, pa.int64())],
                                  names=["slice", "part", "counts", "n_docs"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(width, np.int64)
        for counts in table.column("counts"):
            total += np.frombuffer(zlib.decompress(counts.as_py()), np.int64)
        return pa.table({"slice": table.column("slice")[:1], "part": table.column("part")[:1],
                         "counts": pa.array([zlib.compress(total, 1)], pa.binary()),
                         "n_docs": [pc.sum(table.column("n_docs")).as_py()]})

    schema = "slice int, part int, counts binary, n_docs long"
    summed = (docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, schema)
              .groupBy("slice", "part").applyInArrow(add, schema).groupBy("slice").applyInArrow(add, schema))
    rows = sorted(summed.collect())  # SLICES rows of fixed size
    if not rows:
        return Lexicon(np.ones(TERM_BUCKETS, bool))
    counts = np.concatenate([np.frombuffer(zlib.decompress(r["counts"]), np.int64) for r in rows])
    idf = np.log(rows[0]["n_docs"] / np.maximum(counts, 1))
    # A term of one document adds 1 to a counter that holds what any counter does.
    rare = 1 + np.quantile(counts, rare_share, method="higher")
    return Lexicon((idf >= min_idf) & (counts > rare))


def add_fingerprints(docs: DataFrame, lexicon: Lexicon, columns: dict[str, str]) -> DataFrame:
    """``docs`` with one more column per entry of ``columns`` (text column: new column).

    Equal texts get equal fingerprints; a null text counts as an empty one,
    whose fingerprint is all zeros.  Existing columns of the new names are replaced.
    """
    docs = docs.drop(*columns.values())
    plain = [f"c{i}" for i in range(len(docs.columns))]
    sources = [plain[docs.columns.index(c)] for c in columns]
    made = [f"f{i}" for i in range(len(columns))]
    rows = docs.toDF(*plain)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # TERM_BUCKETS flags

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, sources[0]):
            found = [pa.array(shared.value.fingerprints(texts(block, s)), pa.string()) for s in sources]
            yield pa.record_batch([*block.columns, *found], names=[*plain, *made])

    schema = ", ".join([*(f"{c} {t}" for c, t in rows.dtypes), *(f"{m} string" for m in made)])
    return rows.mapInArrow(run, schema).toDF(*docs.columns, *columns.values())


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike two fingerprints are, from 0 to 1 (equal).

    Coarse subsets tell near copies apart, fine ones still agree after large
    edits.  The level with the greatest share of equal hashes counts, less a
    little where few of its subsets hold any term.
    """
    x, y = (np.frombuffer(bytes.fromhex("".join(s)), np.uint8).reshape(len(s), N_SUBSETS) for s in (a, b))
    used, equal = (x > 0) | (y > 0), (x == y) & (x > 0)
    starts = offsets(np.array([subsets for _, subsets in LEVELS]))[:-1]
    shares = np.add.reduceat(equal, starts, axis=1, dtype=float) / (np.add.reduceat(used, starts, axis=1, dtype=int) + 2)
    return pd.Series(np.where((x == y).all(1), 1.0, shares.max(1)))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, fingerprint) of the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return add_fingerprints(docs, fit_lexicon(docs), {"text": "fingerprint"}).drop("text")
