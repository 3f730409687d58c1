"""Byte-level BPE as a transducer, and streaming decoding.

Merging by rank gives every text one token sequence, and a sequence is that one
exactly when each pair of neighbours is what merging makes of the pair alone.
The encoder therefore reads bytes left to right and keeps every token that may
be under way together with the tokens before it.  Readings that the bytes
contradict drop out, and a token is emitted as soon as all remaining
readings agree on it, at most one longest token later.  Each set of readings is
a state; states and their transitions are worked out when a text first needs
them and then looked up.
"""

from __future__ import annotations

import base64
import codecs
import functools
import gc
import marshal
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdigest.llm.columns import Recent, blocks, gather, offsets, split_sections, texts

RANKS = "byte_bpe_50k.tiktoken"
#: The split pattern published with the rank file: each match is encoded on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_STATES = 250_000
CACHED_PARTS = 60_000
CACHED_SECTIONS = 80_000
BLOCK_BYTES = 2 << 20
LONGEST_CACHED = 64
START = -1
NEVER = 1 << 31


class MergeTransducer:
    """Encodes byte strings to token ids, one byte at a time.

    A state is a tuple of readings (tokens, partial): the tokens since the last
    emitted one, which stands first, and the bytes of the token under way.
    States are kept serialized, which takes a fraction of the memory.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.prefixes = {t[:i] for t in ranks for i in range(1, len(t))}
        self.pairs: dict[int, bool] = {}
        self.edges: dict[tuple[int, int], tuple[tuple[bytes, int], ...]] = {}
        self._reset()

    def _reset(self) -> None:
        first = self._packed((((START,), b""),))
        self.states = [first]
        self.numbers = {first: 0}
        #: By state and byte: the next state, with the tokens emitted on the way if there are any.
        self.moves: dict[int, int | tuple[int, ...]] = {}
        self.lasts: dict[int, tuple[int, ...]] = {}
        self.pairs.clear()

    @staticmethod
    def _packed(readings: tuple) -> bytes:
        return marshal.dumps(readings, 2)  # this version writes equal readings alike

    def _merged(self, data: bytes, below: int) -> list[bytes]:
        """Tokens of a short string by merging the best-ranked neighbours, with ranks under ``below``, until none merge."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int, side: int) -> tuple[tuple[bytes, int], ...]:
        """What stands at a token's start (side 0) or end (-1) while it is merged, each with the rank that replaces it."""
        known = self.edges.get((token, side))
        if known is None:
            data = self.tokens[token]
            inner = ()
            if len(data) > 1:
                *below, (piece, _) = self._edge(self.ranks[self._merged(data, token)[side]], side)
                inner = *below, (piece, token)
            known = self.edges[token, side] = *inner, (data, NEVER)
        return known

    def _follows(self, left: int, right: int) -> bool:
        """Whether merging leaves both tokens as they are when they stand side by side.

        It does unless, at some moment, the piece at the end of the left one and
        the piece at the start of the right one merge before either merges with
        its other neighbour.  Of equal ranks the leftmost merges first.
        """
        if left == START:
            return True
        known = self.pairs.get(left << 32 | right)
        if known is None:
            ends, starts = iter(self._edge(left, -1)), iter(self._edge(right, 0))
            (end, end_until), (start, start_until) = next(ends), next(starts)
            while True:
                across = self.ranks.get(end + start, NEVER)
                known = across == NEVER or across >= end_until or across > start_until
                if not known or end_until == start_until == NEVER:
                    break
                if end_until <= start_until:
                    end, end_until = next(ends)
                else:
                    start, start_until = next(starts)
            self.pairs[left << 32 | right] = known
        return known

    def _move(self, state: int, byte: int) -> int | tuple[int, ...]:
        """Work out where a state goes on a byte, and the tokens that this settles."""
        readings, ended, byte_read = [], None, bytes((byte,))
        for tokens, partial in marshal.loads(self.states[state]):
            partial += byte_read
            if partial in self.prefixes:
                readings.append((tokens, partial))
            if ended is None:
                token = self.ranks.get(partial)
                if token is not None and self._follows(tokens[-1], token):
                    ended = (*tokens, token), b""
        readings.append(ended)
        agreed = readings[0][0]
        for tokens, _ in readings:
            while tokens[:len(agreed)] != agreed:
                agreed = agreed[:-1]
        keep = len(agreed) - 1
        if keep:
            readings = [(tokens[keep:], partial) for tokens, partial in readings]
        if min([len(tokens) for tokens, _ in readings]) > 1:  # the emitted token no longer matters
            readings = [((START, *tokens[1:]), partial) for tokens, partial in readings]
        after = self._packed(tuple(readings))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        move = self.moves[state << 8 | byte] = (number, *agreed[1:]) if keep else number
        return move

    def stream(self, data: Iterable[int]) -> Iterator[int]:
        """Token ids of a byte stream, each as soon as it is settled."""
        if len(self.states) > MAX_STATES:
            self._reset()
        state, moves = 0, self.moves
        for byte in data:
            state = moves.get(state << 8 | byte) or self._move(state, byte)
            if state.__class__ is tuple:
                state, *emitted = state
                yield from emitted
        yield from self._last(state)

    def _last(self, state: int) -> tuple[int, ...]:
        """Tokens still to be emitted when the bytes end in a state."""
        known = self.lasts.get(state)
        if known is None:
            known = self.lasts[state] = next(t[1:] for t, partial in marshal.loads(self.states[state]) if not partial)
        return known

    def encode(self, data: bytes) -> array:
        """Token ids of a short byte string, as ``stream`` gives them."""
        if len(self.states) > MAX_STATES:
            self._reset()
        state, get, ids = 0, self.moves.get, array("i")
        for byte in data:
            move = get(state << 8 | byte) or self._move(state, byte)
            if move.__class__ is tuple:
                state = move[0]
                ids.extend(move[1:])
            else:
                state = move
        ids.extend(self._last(state))
        return ids


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteEncoder:
    """Encodes texts with one rank file and remembers what it encoded last.

    Texts are cut before white space, where the split pattern always ends a
    match, and each distinct section is encoded once.
    """

    def __init__(self, path: str):
        self.transducer = MergeTransducer(read_ranks(path))
        self.find = regex.compile(PATTERN).findall
        self.parts, self.sections = Recent(CACHED_PARTS), Recent(CACHED_SECTIONS)

    def _section(self, text: str) -> bytes:
        """Token ids of a text as bytes; each match of the split pattern is encoded separately."""
        known, coded = self.parts, []
        for part in self.find(text):
            ids = known.get(part)
            if ids is None:
                ids = self.transducer.encode(part.encode()).tobytes()
                if len(part) <= LONGEST_CACHED:
                    known.put(part, ids)
            coded.append(ids)
        return b"".join(coded)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after the other, and ids per text."""
        section, distinct, per_text = split_sections(column)
        repeated = np.bincount(section, minlength=len(distinct)) > 1
        known, coded = self.sections, []
        for text, again in zip(distinct, repeated.tolist()):
            ids = known.get(text)
            if ids is None:
                ids = self._section(text)
                if again and len(text) <= LONGEST_CACHED:  # one-off sections would only drive out the others
                    known.put(text, ids)
            coded.append(ids)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        ids = gather(np.frombuffer(b"".join(coded), np.int32), offsets(sizes)[section], sizes[section])
        return ids, np.diff(offsets(sizes[section])[offsets(per_text)])


class ByteDecoder:
    """Decodes token ids with one rank file."""

    def __init__(self, path: str):
        tokens = sorted(read_ranks(path).items(), key=lambda item: item[1])
        self.sizes = np.zeros(tokens[-1][1] + 1, np.int64)
        self.sizes[[rank for _, rank in tokens]] = [len(token) for token, _ in tokens]
        self.starts, self.bytes = offsets(self.sizes), np.frombuffer(b"".join(t for t, _ in tokens), np.uint8)

    def decode(self, ids: np.ndarray, chunk: int = 1 << 16) -> Iterator[str]:
        """Text of token ids, chunk by chunk.

        The UTF-8 decoder keeps its state between chunks, so a character whose
        bytes lie in different tokens or chunks appears once it is complete.
        Bytes that are no UTF-8 become U+FFFD.
        """
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        for i in range(0, len(ids), chunk):
            some = ids[i:i + chunk]
            yield utf8.decode(gather(self.bytes, self.starts[some], self.sizes[some]).tobytes())
        yield utf8.decode(b"", final=True)


def _ranks_path(folder: str | None) -> str:
    """The rank file in ``folder``, by default the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


@functools.cache
def byte_encoder(folder: str | None = None) -> ByteEncoder:
    """The encoder of this process."""
    return ByteEncoder(_ranks_path(folder))


@functools.cache
def byte_decoder(folder: str | None = None) -> ByteDecoder:
    """The decoder of this process."""
    return ByteDecoder(_ranks_path(folder))


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     tokenizer_dir: str | None = None) -> DataFrame:
    """(id_col, ids): the token ids of every text; none for a null or empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer_dir)
        gc.disable()  # it would go through all states again and again, and there are no cycles
        for block in blocks(batches, "text", BLOCK_BYTES):
            ids, per_text = encoder.encode(texts(block, "text"))
            at = pa.array(offsets(per_text).astype(np.int32))
            yield pa.record_batch([block.column("id"), pa.ListArray.from_arrays(at, pa.array(ids))],
                                  names=["id", "ids"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(run, f"id {narrow.schema['id'].dataType.simpleString()}, ids array<int>").toDF(
        id_col, "ids")


def decode_documents(encoded: DataFrame, ids_col: str = "ids", tokenizer_dir: str | None = None) -> DataFrame:
    """``encoded`` with one more column, ``decoded``: the text of its token ids (null: empty)."""
    encoded = encoded.drop("decoded")
    plain = [f"c{i}" for i in range(len(encoded.columns))]
    at = plain[encoded.columns.index(ids_col)]
    rows = encoded.toDF(*plain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = byte_decoder(tokenizer_dir)
        for batch in batches:
            out = ["".join(decoder.decode(ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)))
                   for ids in batch.column(at)]
            yield pa.record_batch([*batch.columns, pa.array(out, pa.string())], names=[*plain, "decoded"])

    schema = ", ".join([*(f"{c} {t}" for c, t in rows.dtypes), "decoded string"])
    return rows.mapInArrow(run, schema).toDF(*encoded.columns, "decoded")


def round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table encoded and decoded again, with digests of ids and texts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return decode_documents(encode_documents(docs)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
