"""Removal of passages that repeat across documents.

Every window of ``window`` consecutive words is hashed with a Rabin-Karp
polynomial.  A window whose hash also occurs in a document with a smaller id
is a repeat; overlapping repeats merge into maximal intervals of words, which
are removed.  All windows are judged on the input, not on what is left.

Each task first settles repeats among its own documents and then sends every
distinct hash once, with the smallest id that has it, to the bucket of the
hash range it falls in.  A passage shared by a third of all documents therefore
costs one entry per task, not one per copy.  Buckets answer with the
hashes that a smaller id elsewhere has, and the answers meet the texts in a join.
Where rows share an id or have none, a digest of the text (the salt) tells them
apart, and each different text asks for itself.
Hashes have 64 bits; the chance that a window is taken for a repeat by accident
is the number of windows divided by 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdigest.llm.columns import blocks, offsets, split_words, texts

WINDOW_WORDS = 13
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Text whose windows one bucket takes, and the least number of buckets.
BUCKET_BYTES, MIN_BUCKETS = 16 << 20, 64
LAST_ID = 2**63 - 1


def window_hashes(column: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the window starting at each word, and the number of words of each text.

    The hashes of all texts lie one after the other; those that start fewer
    than ``window`` words before the end of their text mean nothing.
    """
    ids, distinct, per_text = split_words(column)
    digest = xxhash.xxh64_intdigest
    coded = np.fromiter(map(digest, distinct.cast(pa.binary()).to_pylist()), np.uint64, len(distinct))
    words = np.concatenate([coded[ids], np.zeros(window, np.uint64)])
    hashes = np.zeros(len(ids), np.uint64)
    for i in range(window):
        hashes *= BASE
        hashes += words[i:i + len(ids)]
    return hashes, per_text


def _complete(per_text: np.ndarray, window: int) -> np.ndarray:
    """Which words start a complete window of their text."""
    at = offsets(per_text)
    left = np.repeat(at[1:], per_text) - np.arange(at[-1])
    return left >= window


def _pack(hashes: np.ndarray, owners: np.ndarray, salts: np.ndarray) -> bytes:
    """Sorted hashes as differences of six or eight bytes, owners in as few bytes as they need, any salts in full."""
    steps = np.diff(hashes, prepend=np.uint64(0))
    first, steps[0] = steps[0], 0
    width = 6 if int(steps.max()) < 1 << 48 else 8
    low = int(owners.min())
    shift = owners.view(np.uint64) - np.int64(low).view(np.uint64)
    size = next(s for s in (1, 2, 4, 8) if int(shift.max()) < 1 << 8 * s)
    head = np.array([len(hashes), int(first) >> 1, int(first) & 1, width, low, size], np.int64)
    return b"".join((head.tobytes(), steps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
                     shift.astype(f"u{size}").tobytes(), salts.tobytes() if salts.any() else b""))


def _hashes(data: bytes) -> np.ndarray:
    """The sorted hashes of one message."""
    n, half, odd, width = np.frombuffer(data, np.int64, 4).tolist()
    steps = np.zeros((n, 8), np.uint8)
    steps[:, :width] = np.frombuffer(data, np.uint8, n * width, 48).reshape(n, width)
    steps = steps.view(np.uint64).ravel()
    steps[0] = 2 * half + odd
    return np.cumsum(steps, out=steps)


def _senders(data: bytes, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owners and salts of the hashes at some places of one message."""
    n, _, _, width, low, size = np.frombuffer(data, np.int64, 6).tolist()
    owners = np.frombuffer(data, f"u{size}", n, 48 + n * width)[at].astype(np.uint64) + np.int64(low).view(np.uint64)
    end = 48 + n * (width + size)
    salts = np.frombuffer(data, np.int64, n, end)[at] if len(data) > end else np.zeros(len(at), np.int64)
    return owners.view(np.int64), salts


def _shared(sent: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes that the messages hold more than once, in order, with their owners and salts.

    Most hashes come once; their owners and salts are never unpacked.
    """
    at = offsets(np.array([np.frombuffer(w, np.int64, 1)[0] for w in sent]))
    hashes = np.empty(at[-1], np.uint64)
    for a, b, w in zip(at, at[1:], sent):
        hashes[a:b] = _hashes(w)
    ranked = np.sort(hashes)
    ranked = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    parts = []
    for a, b, w in zip(at, at[1:], sent):
        own = hashes[a:b]
        place = np.searchsorted(ranked, own)
        again = np.flatnonzero(ranked[np.minimum(place, len(ranked) - 1)] == own) if len(ranked) else place[:0]
        parts.append((own[again], *_senders(w, again)))
    hashes, owners, salts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(hashes)
    return hashes[order], owners[order], salts[order]


MESSAGE = "bucket int, windows binary, owner long, salt long, starts binary"
ANSWER = "owner long, salt long, hashes binary, starts binary"


def _announce(n_buckets: int, window: int):
    edges = np.array([(i << 64) // n_buckets for i in range(1, n_buckets)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            hashes, per_text = window_hashes(texts(block, "text"), window)
            owner, salt = (block.column(c).to_numpy() for c in ("owner", "salt"))
            # Texts by rank of owner and salt; of equal ones the first speaks for all.
            by_rank = np.lexsort((salt, owner))
            other = np.append(True, (np.diff(owner[by_rank]) != 0) | (np.diff(salt[by_rank]) != 0))
            speaks = np.zeros(len(owner), bool)
            speaks[by_rank[other]] = True
            rank = np.zeros(len(owner), np.int32)
            rank[by_rank] = np.arange(len(owner))
            whole = np.flatnonzero(_complete(per_text, window) & np.repeat(speaks, per_text))
            if not len(whole):
                continue
            ranks = np.repeat(rank, per_text)
            order = whole[np.lexsort((ranks[whole], hashes[whole]))]
            ranked, asks = hashes[order], by_rank[ranks[order]]
            new = np.append(True, ranked[1:] != ranked[:-1])
            later = owner[asks] > owner[asks[new]][np.cumsum(new) - 1]
            sent = ~later & (new | np.append(True, asks[1:] != asks[:-1]))
            again = np.sort(order[later])
            ranked, asks = ranked[sent], asks[sent]
            cuts = np.concatenate([[0], np.searchsorted(ranked, edges), [len(ranked)]])
            full = np.flatnonzero(np.diff(cuts))
            yield pa.record_batch(
                [pa.array(full.astype(np.int32)),
                 pa.array([_pack(ranked[a:b], owner[asks[a:b]], salt[asks[a:b]])
                           for a, b in zip(cuts[full], cuts[full + 1])], pa.binary()),
                 pa.nulls(len(full), pa.int64()), pa.nulls(len(full), pa.int64()), pa.nulls(len(full), pa.binary())],
                names=["bucket", "windows", "owner", "salt", "starts"])
            if len(again):
                at = offsets(per_text)
                text = np.searchsorted(at, again, "right") - 1
                cuts = np.flatnonzero(np.diff(text, prepend=-1, append=-1))
                rows = text[cuts[:-1]]
                yield pa.record_batch(
                    [pa.array((-1 - (owner[rows] ^ salt[rows]) % n_buckets).astype(np.int32)),
                     pa.nulls(len(rows), pa.binary()), pa.array(owner[rows]), pa.array(salt[rows]),
                     pa.array([(again[a:b] - at[t]).astype(np.int32).tobytes()
                               for a, b, t in zip(cuts, cuts[1:], rows)], pa.binary())],
                    names=["bucket", "windows", "owner", "salt", "starts"])

    return run


def _told(known: pa.Table) -> pa.Table:
    """Repeats that tasks found themselves, once for each text however many tasks have a copy of it."""
    found: dict[tuple[int, int], list[bytes]] = {}
    for owner, salt, starts in zip(*(known.column(c).to_pylist() for c in ("owner", "salt", "starts"))):
        found.setdefault((owner, salt), []).append(starts)
    merged = [s[0] if len(s) == 1 else np.unique(np.frombuffer(b"".join(s), np.int32)).tobytes()
              for s in found.values()]
    return pa.table({
        "owner": pa.array([o for o, _ in found], pa.int64()), "salt": pa.array([s for _, s in found], pa.int64()),
        "hashes": pa.nulls(len(found), pa.binary()), "starts": pa.array(merged, pa.binary())})


def _answer(table: pa.Table) -> pa.Table:
    """What one bucket tells the owners of hashes that a smaller id has too."""
    sent = [w for w in table.column("windows").to_pylist() if w is not None]
    if not sent:
        return _told(table)
    hashes, owners, salts = _shared(sent)
    new = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
    later = owners > np.minimum.reduceat(owners, np.flatnonzero(new))[np.cumsum(new) - 1]
    hashes, owners, salts = hashes[later], owners[later], salts[later]
    order = np.lexsort((hashes, salts, owners))
    hashes, owners, salts = hashes[order], owners[order], salts[order]
    other = np.append(True, (owners[1:] != owners[:-1]) | (salts[1:] != salts[:-1]))[:len(owners)]
    once = other | np.append(True, hashes[1:] != hashes[:-1])[:len(owners)]
    hashes, owners, salts, other = hashes[once], owners[once], salts[once], other[once]
    cuts = np.append(np.flatnonzero(other), len(owners))
    return pa.table({"owner": pa.array(owners[other]), "salt": pa.array(salts[other]), "hashes": pa.array(
        [hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
        "starts": pa.nulls(len(cuts) - 1, pa.binary())})


def _cover(hashes: np.ndarray, found: list[bytes], starts: list[bytes], window: int) -> np.ndarray:
    """Which words of one text lie in a repeated window."""
    n = len(hashes)
    begin = np.zeros(n, bool)
    for s in starts:
        begin[np.frombuffer(s, np.int32)] = True
    if found and n >= window:
        begin[:n - window + 1] |= np.isin(hashes[:n - window + 1], np.frombuffer(b"".join(found), np.uint64))
    edge = np.zeros(n + window, np.int32)
    edge[:n] += begin
    edge[window:] -= begin
    return np.cumsum(edge[:n]) > 0


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW_WORDS, normalize: bool = False) -> DataFrame:
    """``docs`` without the words that lie in windows repeated from a smaller id.

    Returns every row with all its columns, the text replaced by its kept words
    joined by one space, and three more columns: ``n_words``, ``n_removed`` and
    ``removed``, the maximal intervals (first_word, n_words).  Input columns of
    these names are replaced.  Texts that lose nothing stay as they are unless
    ``normalize`` asks for single spaces everywhere.  A null text has no words
    and stays null, or becomes empty with ``normalize``; a null id counts as the
    largest; rows with equal ids do not repeat each other.
    """
    made = ["n_words", "n_removed", "removed"]
    docs = docs.drop(*made)
    narrow = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("owner"),
                         F.col(text_col).cast("string").alias("text"))
    most, total = (narrow.groupBy("owner").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("size"))
                   .agg(F.max("n"), F.sum("size")).first())
    n_buckets = max(MIN_BUCKETS, (total or 0) // BUCKET_BYTES)

    def salt(text: str) -> Column:
        return (F.xxhash64(text) if (most or 0) > 1 else F.lit(0).cast("long")).alias("salt")

    answers = (narrow.select("owner", salt("text"), "text").mapInArrow(_announce(n_buckets, window), MESSAGE)
               .groupBy("bucket").applyInArrow(_answer, ANSWER).groupBy("owner", "salt")
               .agg(F.collect_list("hashes").alias("hashes"), F.collect_list("starts").alias("starts")))

    plain = [f"c{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text_col)
    rows = docs.toDF(*plain)
    rows = rows.withColumn(plain[at], F.col(plain[at]).cast("string"))
    key = F.coalesce(F.col(plain[docs.columns.index(id_col)]).cast("long"), F.lit(LAST_ID)).alias("owner")
    joined = rows.select("*", key, salt(plain[at])).join(answers, ["owner", "salt"], "left").drop("owner", "salt")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, plain[at]):
            column = texts(block, plain[at])
            hit = np.flatnonzero(block.column("starts").is_valid().to_numpy(zero_copy_only=False))
            hashes, per_text = window_hashes(column.take(pa.array(hit)), window)
            begin = dict(zip(hit.tolist(), offsets(per_text).tolist()))
            sizes = dict(zip(hit.tolist(), per_text.tolist()))
            found, starts = block.column("hashes"), block.column("starts")
            out, n_words, n_removed, spans = [], [], [], []
            for i, text in enumerate(block.column(plain[at]).cast(pa.binary()).to_pylist()):
                words = (text or b"").split()
                cut = []
                if i in begin:
                    own = hashes[begin[i]:begin[i] + sizes[i]]
                    covered = _cover(own, found[i].as_py(), starts[i].as_py(), window)
                    edges = np.flatnonzero(np.diff(covered, prepend=False, append=False)).tolist()
                    cut = list(zip(edges[::2], edges[1::2]))
                n_words.append(len(words))
                n_removed.append(sum(b - a for a, b in cut))
                spans.append([{"first_word": a, "n_words": b - a} for a, b in cut])
                for a, b in reversed(cut):
                    del words[a:b]
                out.append(b" ".join(words) if cut or normalize else text)
            kept = [pa.array(out, pa.binary()).cast(pa.string()) if j == at else block.column(c)
                    for j, c in enumerate(plain)]
            yield pa.record_batch([*kept, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(
                spans, pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())])))],
                names=[*plain, *made])

    schema = ", ".join([*(f"{c} {t}" for c, t in rows.dtypes), "n_words long", "n_removed long",
                        "removed array<struct<first_word: long, n_words: long>>"])
    return joined.mapInArrow(run, schema).toDF(*docs.columns, *made)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its words, those removed as repeats, and a digest of the kept ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, normalize=True).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
