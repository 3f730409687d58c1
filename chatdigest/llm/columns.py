"""Helpers for handling text columns as Arrow and NumPy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8 << 20
SPACES = " \t\n"
CUT = "\x01"
#: Other characters that a tokenizer may take for white space, and the mark for cuts.
OTHER_SPACES = r"[\x01\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200b}\x{2028}-\x{202f}\x{205f}\x{3000}\x{feff}]"


def give_back() -> None:
    """Return memory that Arrow has freed to the system.

    Arrow keeps it for later use, but a Python worker outlives its task, and
    other workers and the executor itself need the space.
    """
    pa.default_memory_pool().release_unused()


def blocks(batches: Iterator[pa.RecordBatch], text_col: str,
           max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text.

    A single longer text forms a block of its own; no text is split.  What a
    block took is given back before the next one.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        block_of = np.cumsum(sizes.astype(np.int64)) // max_bytes
        starts = np.flatnonzero(np.diff(block_of, prepend=-1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)
            give_back()


def texts(batch: pa.RecordBatch, text_col: str) -> pa.Array:
    """The text column with nulls as empty strings."""
    return pc.fill_null(batch.column(text_col).cast(pa.string()), "")


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Start of every run, and the total, for runs of the given lengths."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``values[start:start + length]``."""
    at = offsets(lengths)
    return values[np.arange(at[-1]) + np.repeat(starts - at[:-1], lengths)]


def split_words(column: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words of each text between white space: (word number, distinct words, words per text).

    White space is space and U+0009 to U+000D.
    """
    spaced = column
    for space in "\t\n\x0b\x0c\r":
        spaced = pc.replace_substring(spaced, space, " ")
    parts = pc.split_pattern(spaced, " ")
    coded = parts.flatten().dictionary_encode()
    ids = coded.indices.to_numpy(zero_copy_only=False)
    full = ids != pc.index(coded.dictionary, "").as_py()
    ends = np.cumsum(full)
    bounds = offsets(pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    per_text = np.diff(np.concatenate([[0], ends])[bounds])
    return ids[full], coded.dictionary, per_text


def split_sections(column: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Texts cut before white space that follows a visible character: (section number, distinct sections, sections per text).

    Nothing is dropped: a text is its sections one after the other.  A text with
    unusual white space is one section.  An empty text has one empty section.
    """
    odd = pc.match_substring_regex(column, OTHER_SPACES)
    cut = column
    for space in SPACES:
        cut = pc.replace_substring(cut, space, CUT + space)
    cut = pc.replace_substring_regex(cut, f"(^|[{SPACES}]){CUT}", r"\1")
    parts = pc.split_pattern(pc.if_else(odd, "", cut), CUT)
    coded = parts.flatten().dictionary_encode()
    whole = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
    per_text = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    section = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    section[offsets(per_text)[whole]] = len(coded.dictionary) + np.arange(len(whole))
    return section, coded.dictionary.to_pylist() + column.take(pa.array(whole)).to_pylist(), per_text


class Recent:
    """Remembers what was put or found last: at least ``size`` values once there are as many, at most twice that."""

    def __init__(self, size: int):
        self.size, self.new, self.old = size, {}, {}

    def get(self, key: str):
        value = self.new.get(key)
        if value is None:
            value = self.old.get(key)
            if value is not None:
                self.put(key, value)
        return value

    def put(self, key: str, value) -> None:
        if len(self.new) >= self.size:
            self.new, self.old = {}, self.new
        self.new[key] = value
