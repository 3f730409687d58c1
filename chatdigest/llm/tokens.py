"""Token ids of texts from a word-level BPE vocabulary file.

The vocabulary drops white space, lower-cases and never joins a letter with
the ASCII punctuation after it, so a text can be cut there and each distinct
piece encoded once.  The ids are those the ``tokenizers`` library gives the
whole text.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chatdigest.llm.columns import gather, offsets, split_words

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 400_000
#: An ASCII letter and the punctuation after it; an apostrophe may start a suffix such as 's.
LETTER_THEN_MARK = r"([a-z])([!-&(-/:-@\[-`{-~])"


class WordEncoder:
    """Encodes columns of text and remembers up to ``CACHED_WORDS`` words."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():  # nothing to normalize or to split
            return np.array([t.id for t in self.tokenizer.model.tokenize(word)], np.uint32).tobytes()
        return self._whole(word)

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, each closed by ``end_id``, and ids per text."""
        marked = np.zeros(len(column), bool)
        for token in self.special:  # such a token is one id wherever it stands, so these texts stay whole
            marked |= pc.match_substring(column, token).to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(marked), "", column) if marked.any() else column
        words, distinct, per_text = split_words(
            pc.replace_substring_regex(pc.ascii_lower(plain), LETTER_THEN_MARK, r"\1 \2"))
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known, coded = self.known, []
        for word in distinct.to_pylist():
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._word(word)
            coded.append(ids)
        coded.append(np.uint32(end_id).tobytes())
        at = offsets(per_text)
        units = np.insert(words.astype(np.int64), at[1:], len(distinct))
        if marked.any():
            whole = np.flatnonzero(marked)
            units = np.insert(units, at[whole] + whole, len(coded) + np.arange(len(whole)))
            coded += [self._whole(column[int(i)].as_py()) for i in whole]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        values = np.frombuffer(b"".join(coded), np.uint32)
        lengths = sizes[units]
        bounds = offsets(per_text + 1 + marked)
        return gather(values, offsets(sizes)[units], lengths), np.diff(offsets(lengths)[bounds])


@functools.cache
def word_encoder(folder: str | None = None) -> WordEncoder:
    """The encoder of this process; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return WordEncoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
