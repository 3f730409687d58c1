"""Language identification of whole and mixed-language texts.

Every word is scored for every language by its character n-grams.  The script
of its letters, found by Unicode ranges, first narrows the languages that come
into question.  A Viterbi pass over the words of a text then picks the sequence
of languages with the best total score, where each switch costs a penalty, so
single odd words don't break up a passage but real changes of language do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdigest.llm.columns import blocks, offsets, split_words, texts
from chatdigest.llm.sampling import fit_in_task, fold, labelled_sample

#: First code point of ranges in ascending order, with the script of their letters; each ends where the next begins.
SCRIPTS = [
    (0x0041, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "indic"), (0x0E00, "thai"),
    (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "burmese"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "ethiopic"), (0x1780, "khmer"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "none"),
    (0x3040, "kana"), (0x3130, "hangul"), (0x3190, "none"), (0x3400, "han"), (0xA000, "none"), (0xAC00, "hangul"),
    (0xD800, "none"), (0xF900, "han"), (0xFB00, "none"), (0x20000, "han"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS} - {"none"})
RANGE_STARTS = np.array([0, *(start for start, _ in SCRIPTS)])
RANGE_SCRIPTS = np.array([-1, *(SCRIPT_NAMES.index(n) if n != "none" else -1 for _, n in SCRIPTS)], np.int8)

UNKNOWN = "und"
GRAM_BUCKETS = 1 << 16
PER_LANGUAGE = 1000
WORDS_AT_ONCE = 20_000
SWITCH_PENALTY = 12.0
OUT_OF_SCRIPT = -50.0
MIN_SHARE = 0.01


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of lower-cased words, each after one space; start of each word; is it a letter."""
    joined = " " + " ".join(pc.utf8_lower(words).to_pylist()) + " "
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.flatnonzero(points == 32)[:-1]
    used = np.unique(points)
    alpha = used[[chr(c).isalpha() for c in used.tolist()]]
    return points, starts, np.isin(points, alpha)


def _grams(points: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket of the two and the three characters that start at each position, spaces included."""
    a, b, c = points[:-1].astype(np.uint64), points[1:].astype(np.uint64), np.append(points[2:], 32).astype(np.uint64)
    for value in (a << np.uint64(21) | b, a << np.uint64(42) | b << np.uint64(21) | c | np.uint64(1 << 63)):
        yield (value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)


def count_letters(column: pa.Array, label: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Weight of each n-gram bucket, and letters of each script, for every language of ``names``."""
    counts = np.zeros((2, GRAM_BUCKETS, len(names)))
    scripts = np.zeros((len(SCRIPT_NAMES), len(names)))
    for k, name in enumerate(names):
        ids, distinct, _ = split_words(column.filter(pa.array(label == name)))
        if not len(ids):
            continue
        times = np.sqrt(np.bincount(ids, minlength=len(distinct)))  # frequent words count less than in proportion
        points, starts, alpha = _letters(distinct)
        word = np.searchsorted(starts, np.arange(len(points) - 1), "right") - 1
        for kind, bucket in enumerate(_grams(points)):
            counts[kind, :, k] = np.bincount(bucket, times[word], GRAM_BUCKETS)
        script = RANGE_SCRIPTS[np.searchsorted(RANGE_STARTS, points[alpha], "right") - 1]
        scripts[:, k] = np.bincount(script[script >= 0], minlength=len(SCRIPT_NAMES))
    return counts, scripts


@dataclass
class LanguageModel:
    """``scores``: log-likelihood of each n-gram bucket per language, less their mean."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray

    @classmethod
    def fit(cls, column: pa.Array, languages: list[str]) -> LanguageModel:
        """Count n-grams and scripts per language over sample texts; without any, ``und`` is the only language."""
        names = sorted(set(languages)) or [UNKNOWN]
        return cls.of_counts(names, *count_letters(column, np.array(languages), names))

    @classmethod
    def of_counts(cls, names: list[str], counts: np.ndarray, scripts: np.ndarray) -> LanguageModel:
        """The model for what ``count_letters`` found, or for the sum of several such results."""
        scores = np.log((counts + 0.5) / (counts + 0.5).sum(1, keepdims=True))
        scores -= scores.mean(2, keepdims=True)
        return cls(names, scores.astype(np.float32), scripts > MIN_SHARE * scripts.sum(0))

    def word_scores(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Score of each word per language, and its number of letters; words without letters score 0."""
        total, n_letters = np.zeros((len(words), len(self.languages)), np.float32), np.zeros(len(words), np.int64)
        for at in range(0, len(words), WORDS_AT_ONCE):  # n-gram scores take many times the space of the words
            end = at + WORDS_AT_ONCE
            total[at:end], n_letters[at:end] = self._some_word_scores(words[at:end])
        return total, n_letters

    def _some_word_scores(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        points, starts, alpha = _letters(words)
        total = sum(np.add.reduceat(table[bucket], starts, axis=0)
                    for table, bucket in zip(self.scores, _grams(points)))
        n_letters = np.add.reduceat(alpha[:-1].astype(np.int64), starts)
        # Languages stay in question that write most of the word's letters in their scripts.
        word = np.repeat(np.arange(len(words)), np.diff(np.append(starts, len(points) - 1)))
        script = RANGE_SCRIPTS[np.searchsorted(RANGE_STARTS, points[:-1], "right") - 1]
        known = alpha[:-1] & (script >= 0)
        written = np.bincount(word[known] * len(SCRIPT_NAMES) + script[known], minlength=len(words) * len(SCRIPT_NAMES))
        written = written.reshape(len(words), -1) @ self.scripts.astype(np.int64)
        allowed = written == written.max(1, keepdims=True)
        total = np.where(allowed, total, total + OUT_OF_SCRIPT)
        total[n_letters == 0] = 0
        return total, n_letters

    def label_words(self, scores: np.ndarray, ids: np.ndarray, per_text: np.ndarray,
                    penalty: float = SWITCH_PENALTY) -> np.ndarray:
        """The best language of every word, by a Viterbi pass over all texts in step."""
        order = np.argsort(-per_text, kind="stable")
        sizes, first = per_text[order], offsets(per_text)[order]
        active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")
        came_from = np.zeros((len(ids), len(self.languages)), np.int16)
        rows, own = np.arange(len(order)), np.arange(len(self.languages), dtype=np.int16)
        best = np.zeros((len(order), len(self.languages)), np.float32)
        for step, n in enumerate(active.tolist()):
            at, before = first[:n] + step, best[:n]
            top = before.argmax(1)
            switched = before[rows[:n], top][:, None] - penalty
            stay = before >= switched
            came_from[at] = np.where(stay, own, top[:, None])
            best[:n] = np.where(stay, before, switched) + scores[ids[at]]
        labels = np.zeros(len(ids), np.int64)
        last = best.argmax(1)
        for step in range(len(active) - 1, -1, -1):
            n = active[step]
            at = first[:n] + step
            labels[at] = last[:n]
            last[:n] = came_from[at, last[:n]]
        return labels

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, pa.Array]:
        """Language and score of each text, and its spans (lang, first_word, n_words).

        The language is the one with most letters and the score its share of
        them; a text without letters is ``und`` with score 0.
        """
        ids, distinct, per_text = split_words(column)
        scores, n_letters = self.word_scores(distinct)
        labels = self.label_words(scores, ids, per_text)
        text = np.repeat(np.arange(len(per_text)), per_text)
        width = len(self.languages)
        letters = np.bincount(text * width + labels, n_letters[ids], len(per_text) * width).reshape(-1, width)
        total = letters.sum(1)
        top = letters.argmax(1)
        names = [self.languages[t] if n else UNKNOWN for t, n in zip(top, total)]
        begins = np.flatnonzero(np.diff(text * width + labels, prepend=-1))
        at = offsets(per_text)
        spans = pa.StructArray.from_arrays(
            [pa.array(self.languages).take(pa.array(labels[begins])), pa.array(begins - at[text[begins]]),
             pa.array(np.diff(np.append(begins, len(ids))))], names=["lang", "first_word", "n_words"])
        cuts = np.searchsorted(begins, at).astype(np.int32)
        return names, letters.max(1) / np.maximum(total, 1), pa.ListArray.from_arrays(pa.array(cuts), spans)


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit on up to ``per_language`` documents of every non-null value of ``lang_col``."""
    sample = labelled_sample(docs, docs.select(id_col, F.col(lang_col).cast("string").alias("label")), per_language, id_col, text_col)
    return fit_in_task(sample, lambda column, languages: LanguageModel.fit(column, languages.to_pylist()))


def fit_all_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on all documents with a text and a value of ``lang_col``, which has few distinct ones."""
    known = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    names = sorted(r["lang"] for r in known.select("lang").distinct().collect()) or [UNKNOWN]
    size = 2 * GRAM_BUCKETS * len(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + len(SCRIPT_NAMES) * len(names))
        for block in blocks(batches, "text"):
            label = np.array(block.column("lang").to_pylist())
            total += np.concatenate([c.ravel() for c in count_letters(texts(block, "text"), label, names)])
        place = np.flatnonzero(total)
        yield pa.record_batch([pa.array(place), pa.array(total[place])], names=["place", "weight"])

    found = known.mapInArrow(run, "place long, weight double").groupBy("place").agg(F.sum("weight").alias("weight")).toArrow()
    total = np.zeros(size + len(SCRIPT_NAMES) * len(names))
    total[found["place"].to_numpy()] = found["weight"].to_numpy()
    return LanguageModel.of_counts(names, total[:size].reshape(2, GRAM_BUCKETS, -1), total[size:].reshape(-1, len(names)))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, lang_score and lang_spans; input columns of these names are replaced.

    A null text has no letters and gets ``und``, as does an empty one.
    """
    made = ["lang_pred", "lang_score", "lang_spans"]
    docs = docs.drop(*made)
    plain = [f"c{i}" for i in range(len(docs.columns))]
    at = plain[docs.columns.index(text_col)]
    rows = docs.toDF(*plain)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one table per language, whatever the input's size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, at):
            names, score, spans = shared.value.predict(texts(block, at))
            yield pa.record_batch([*block.columns, pa.array(names, pa.string()), pa.array(score), spans],
                                  names=[*plain, *made])

    schema = ", ".join([*(f"{c} {t}" for c, t in rows.dtypes), "lang_pred string", "lang_score double",
                        "lang_spans array<struct<lang: string, first_word: long, n_words: long>>"])
    return rows.mapInArrow(run, schema).toDF(*docs.columns, *made)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text of ``documents``, learned from four of five folds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_languages(docs.where(fold("doc_id", 5) != 0))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        "lang_spans")
