"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cut a text's bytes into tokens.  Where a token of one and a
token of the other end at the same byte, both sequences can be cut, so these
ends split the text into the smallest groups of tokens that cover the same
bytes.  How often two token ids end together over a whole corpus tells which
ids of one vocabulary stand for which of the other, for example to carry
embeddings or token probabilities from one model to another.
"""

from __future__ import annotations

import functools
import gc
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from chatdigest.llm.columns import SPACES, blocks, gather, give_back, offsets, split_sections, texts
from chatdigest.session import materialize, new_run_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SPACE_MARK = "▁"
SECTIONS_AT_ONCE = 4096
#: Sections that the tokenizers get as one text, since each call costs time of its own.
RUN_SECTIONS = 64
BLOCK_BYTES = 2 << 20
BROADCAST_PAIRS = 1 << 19
ROWS_AT_ONCE = 500


def byte_values() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 letters stand for themselves, the other bytes in order for
    the letters from U+0100 on.
    """
    letters = pre_tokenizers.ByteLevel.alphabet()
    plain = {c: ord(c) for c in letters if ord(c) < 256}
    others = [b for b in range(256) if b not in plain.values()]
    return plain | dict(zip(sorted(set(letters) - set(plain)), others))


class Aligner:
    """Aligns a byte-level BPE vocabulary (A) with a piece vocabulary (B).

    Texts are cut before white space, which cuts no token, and every distinct
    section of a column is aligned once.  A text with unusual white space forms
    one section.
    """

    def __init__(self, byte_path: str, piece_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives every task its own core
        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=piece_path)
        value = byte_values()
        self.bytes_a = {i: bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
                        for token, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i).replace(SPACE_MARK, " ") for i in range(self.b.vocab_size())]
        if any(space in piece.lstrip(" ") for piece in pieces for space in SPACES):
            raise ValueError("a piece of the vocabulary goes on after white space inside it")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.encode() for i, p in enumerate(pieces)]
        self.sizes_a = np.array([len(self.bytes_a.get(i, b"")) for i in range(max(self.bytes_a) + 1)])
        self.sizes_b = np.array(list(map(len, self.bytes_b)))
        self.space = self.b.piece_to_id(SPACE_MARK)
        self.n_ids = max(len(self.sizes_a), len(self.sizes_b))
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.n_ids)])

    def _gives_back(self, ids_a: Iterable[int], ids_b: Iterable[int], text: str) -> bool:
        """Whether the bytes of both token sequences are those of the text."""
        return (b"".join(map(self.bytes_a.__getitem__, ids_a)) == text.encode()
                == b"".join(map(self.bytes_b.__getitem__, ids_b)))

    def _encode(self, sections: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both vocabularies for each section; none for one that they do not give back."""
        ids_a = [e.ids for e in self.a.encode_batch_fast(sections, add_special_tokens=False)]
        # The library puts a space first: it stands for the section's own, or goes again.
        ids_b = [(ids if section[:1] == " " else ids[1:]) or [self.space][:len(section)] for section, ids in zip(
            sections, self.b.encode([s.removeprefix(" ") for s in sections], num_threads=1))]
        if not self._gives_back(chain.from_iterable(ids_a), chain.from_iterable(ids_b), "".join(sections)):
            for i, section in enumerate(sections):
                if not self._gives_back(ids_a[i], ids_b[i], section):
                    ids_a[i], ids_b[i] = [], []
        return ids_a, ids_b

    def _encode_runs(self, sections: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both vocabularies for all sections one after the other, and the bytes of each section, 0 without ids.

        Sections are encoded in runs.  A run ends after a section that does not
        end visibly, because its white space and the next one's would meet.
        """
        runs, start = [], 0
        for end, section in enumerate(sections, 1):
            last = section[-1:]
            if end - start == RUN_SECTIONS or end == len(sections) or last in SPACES or not last.isprintable():
                runs.append(sections[start:end])
                start = end
        ids_a, ids_b = self._encode(list(map("".join, runs)))
        sizes = []
        for i, run in enumerate(runs):
            sizes += [len(section.encode()) for section in run]
            if not ids_a[i]:  # only some of its sections may be at fault
                one_a, one_b = self._encode(run)
                sizes[-len(run):] = [size if ids else 0 for size, ids in zip(sizes[-len(run):], one_a)]
                ids_a[i], ids_b[i] = list(chain.from_iterable(one_a)), list(chain.from_iterable(one_b))
        return (*(np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b)), np.array(sizes, np.int64))

    def _align(self, sections: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, np.ndarray]:
        """(tokens of A, tokens of B, groups, groups as text) of each section, and all sections' linked id pairs.

        The sections are aligned as one text, since tokens of both end where a
        section does.  Every group's text ends with a semicolon.
        """
        parts = [self._encode_runs(sections[at:at + SECTIONS_AT_ONCE])  # encodings take many times their sections' space
                 for at in range(0, len(sections), SECTIONS_AT_ONCE)]
        a, b, sizes = map(np.concatenate, zip(*parts)) if parts else np.zeros((3, 0), np.int64)
        ends_a, ends_b, ends = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b]), offsets(sizes)
        # No token is empty, so exactly the last tokens of a group end together.
        last_a, last_b = np.isin(ends_a, ends_b), np.isin(ends_b, ends_a)
        links = a[last_a] << 32 | b[last_b]
        # A group's tokens of A come before its tokens of B.
        tokens = np.empty(len(a) + len(b), np.int64)
        before_b, before_a = offsets(last_a)[:-1], offsets(last_b)[:-1]  # groups that end before each token
        tokens[np.arange(len(a)) + np.append(0, np.flatnonzero(last_b) + 1)[before_b]] = a + self.n_ids * last_a
        tokens[np.arange(len(b)) + (np.flatnonzero(last_a) + 1)[before_a]] = b + 2 * self.n_ids * last_b
        to_a, to_b, to_groups = (np.searchsorted(e, ends, "right") for e in (ends_a, ends_b, ends_a[last_a]))
        written = pc.binary_join(pa.ListArray.from_arrays(
            pa.array((to_a + to_b).astype(np.int32)), self.written.take(pa.array(tokens))), "")
        return np.diff(to_a), np.diff(to_b), np.diff(to_groups), written, links

    def align(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, np.ndarray]:
        """(tokens of A, tokens of B, groups, groups as text) of whole texts, each after one space, and all texts' links.

        An empty text, and one whose tokens' bytes differ from it, has no tokens.
        """
        section, distinct, per_text = split_sections(pc.binary_join_element_wise(" ", column, ""))
        at = offsets(per_text)
        n_a, n_b, n_groups, written, links = self._align(distinct)
        lost = np.add.reduceat(n_groups[section] == 0, at[:-1], dtype=np.int64) if len(section) else at[:-1]
        keep = (lost == 0) & (pc.binary_length(column).to_numpy(zero_copy_only=False) > 0)
        section = section[np.repeat(keep, per_text)]
        at = offsets(per_text * keep)
        groups = pc.ascii_rtrim(pc.binary_join(pa.ListArray.from_arrays(
            pa.array(at.astype(np.int32)), written.take(pa.array(section))), ""), ";")
        linked = gather(links, offsets(n_groups)[section], n_groups[section])
        return (*(np.diff(offsets(n[section])[at]) for n in (n_a, n_b, n_groups)), groups, linked)


@functools.cache
def aligner(folder: str | None = None) -> Aligner:
    """The aligner of this process; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Aligner(os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY))


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer_dir: str | None = None) -> DataFrame:
    """(id_col, n_a, n_b, n_groups, groups, links) of every row; other columns don't matter.

    ``groups`` lists the token ids of A and B that cover the same bytes, as in
    ``a1,a2|b1;a3|b2,b3``.  ``links`` holds, for every pair of tokens that end
    together, A's id times 2^32 plus B's.  A null or empty text has no tokens,
    nor has one that a tokenizer does not give back byte by byte.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(tokenizer_dir).align
        gc.disable()  # it would go through all ids again and again, and there are no cycles
        for block in blocks(batches, "text", BLOCK_BYTES):  # the groups take several times the text's space
            n_a, n_b, n_groups, groups, links = align(texts(block, "text"))
            links = pa.ListArray.from_arrays(pa.array(offsets(n_groups).astype(np.int32)), pa.array(links))
            yield pa.record_batch(
                [block.column("id"), pa.array(n_a), pa.array(n_b), pa.array(n_groups), groups, links],
                names=["id", "n_a", "n_b", "n_groups", "groups", "links"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"id {kind}, n_a long, n_b long, n_groups long, groups string, links array<long>"
                             ).toDF(id_col, "n_a", "n_b", "n_groups", "groups", "links")


def count_links(aligned: DataFrame) -> DataFrame:
    """(link, n, best): how often each id pair is linked, and whether no pair with the same id of B is more often."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    of_b = Window.partitionBy(F.col("link").bitwiseAND(F.lit((1 << 32) - 1)))  # at most one row per id of A
    return counts.withColumn("best", F.col("n") == F.max("n").over(of_b))


def rate_links(aligned: DataFrame, counts: DataFrame, row_col: str,
               broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """(row_col, n_best, count_sum) for rows numbered by ``row_col``: links with the best count, and the sum of counts.

    The ``broadcast_pairs`` most frequent id pairs, which make up nearly all
    links, are looked up where the rows are; links of rarer pairs are joined
    with the counts.
    """
    top = counts.orderBy(F.desc("n"), "link").limit(broadcast_pairs).toPandas().sort_values("link")
    shared = aligned.sparkSession.sparkContext.broadcast(
        (top["link"].to_numpy(np.int64), top["n"].to_numpy(np.int64), top["best"].to_numpy(bool)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = shared.value
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            column = batch.column("links")
            links, at = column.flatten().to_numpy(), offsets(np.diff(column.offsets.to_numpy()))
            place = np.minimum(np.searchsorted(keys, links), max(len(keys) - 1, 0))
            known = keys[place] == links if len(keys) else np.zeros(len(links), bool)
            place = place[known]
            before = offsets(known)[at]
            rare = pa.ListArray.from_arrays(pa.array((at - before).astype(np.int32)), pa.array(links[~known]))
            yield pa.record_batch(
                [batch.column("row"), pa.array(np.diff(offsets(best[place])[before])),
                 pa.array(np.diff(offsets(n[place])[before])), rare], names=["row", "n_best", "count_sum", "rare"])
            give_back()

    rated = aligned.select(F.col(row_col).alias("row"), "links").mapInArrow(
        run, "row long, n_best long, count_sum long, rare array<long>")
    rated = materialize(rated, new_run_dir(aligned.sparkSession, "rated-links"))
    rest = (rated.select("row", F.explode("rare").alias("link")).join(counts, "link")
            .select("row", F.col("best").cast("long").alias("n_best"), F.col("n").alias("count_sum")))
    return (rated.select("row", "n_best", "count_sum").unionByName(rest).groupBy("row")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
            .withColumnRenamed("row", row_col))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the two vocabularies align over every text of ``documents``."""
    run_dir = new_run_dir(spark, "alignment")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    # Tokenizing costs most, so its result is written; the row numbers then stay the same too.
    aligned = materialize(align_tokens(docs).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups",
        digest.alias("groups_sha256"), "links"), f"{run_dir}/aligned")
    rates = rate_links(aligned, materialize(count_links(aligned), f"{run_dir}/counts"), "row")
    return aligned.join(rates, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "n_best", "count_sum",
        "groups_sha256")
