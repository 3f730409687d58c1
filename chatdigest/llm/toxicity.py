"""Toxicity scores from a convolutional text classifier.

A word's vector is the sum of learned vectors for hashes of the whole word and
of its first letters, so inflected and new forms share what their stem has
taught.  Filters one, two and three words wide slide over the text, the
strongest response of each filter is kept, and a logistic output turns the
responses into a score.  Scores are calibrated by language, as told from the
text itself: the best threshold of every language becomes the same score.

All labelled documents count: tasks train on their own share of them, and after
every turn the mean of their parameters is where the next turn starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdigest.llm.columns import blocks, offsets, split_words, texts
from chatdigest.llm.language import LanguageModel, fit_all_languages
from chatdigest.llm.sampling import fold
from chatdigest.llm.training import Adam, FixedScore, sigmoid
from chatdigest.session import materialize, new_run_dir

THRESHOLD = 0.3
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 4
PREFIXES = (3, 4, 5)
MIN_TEXTS = 5
EPOCHS = 4
TURNS = 2
BATCH = 64
CALIBRATION_FOLDS = 5
SCORE_STEPS = 100
VOCABULARY = 1 << 17
TEXTS_PER_TASK = 4000
MIN_PER_LANGUAGE = 20
BLOCK_BYTES = 4 << 20


def word_hashes(words: pa.Array) -> np.ndarray:
    """Hashes of each word's letters and of its first three, four and five; 0 where it has no more."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL]+", "")
    points = np.frombuffer("".join(letters.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = pc.utf8_length(letters).to_numpy(zero_copy_only=False).astype(np.int64)
    start = offsets(sizes)[:-1]
    out = np.zeros((len(sizes), 1 + len(PREFIXES)), np.uint64)
    for i in range(int(sizes.max(initial=0))):
        more = np.flatnonzero(sizes > i)
        out[more, 0] = (out[more, 0] + points[start[more] + i] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if i + 1 in PREFIXES:
            longer = np.flatnonzero(sizes > i + 1)
            out[longer, 1 + PREFIXES.index(i + 1)] = out[longer, 0] ^ np.uint64(i + 1)
    return out


def _sequence(ids: np.ndarray, per_text: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers with padding after every text, and the start of each text."""
    at = offsets(per_text)
    gap = max(WIDTHS)
    return (np.insert(ids.astype(np.int64), np.repeat(at[1:], gap), pad),
            at[:-1] + gap * np.arange(len(per_text)))


@dataclass
class ToxicityModel:
    """``keys``: sorted hashes with a learned vector each; any other word part has the zero vector."""

    keys: np.ndarray
    params: dict[str, np.ndarray]
    languages: LanguageModel
    shifts: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Vector number of every hash; the last one is the zero vector."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, len(self.keys))

    def logits(self, rows: np.ndarray, ids: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        """Raw score of every text."""
        vectors = np.vstack([self.params["vectors"][rows].sum(1), np.zeros((1, DIMENSIONS), np.float32)])
        sequence, starts = _sequence(ids, per_text, len(rows))
        # Even a text without words is followed by padding, so that no run is empty.
        ends = np.append(starts[1:], len(sequence))
        total = np.full(len(per_text), self.params["bias"][0])
        for width in WIDTHS:
            n = len(sequence) - width + 1
            response = np.zeros((n, FILTERS), np.float32)
            for j in range(width):
                response += (vectors @ self.params[f"filter{width}"][j])[sequence[j:j + n]]
            # A text's run stops before the windows that reach into the next text.
            edges = np.stack([starts, ends - width + 1], 1).ravel()[:-1]
            strongest = np.maximum.reduceat(response, edges, axis=0)[::2] + self.params[f"offset{width}"]
            total += np.maximum(strongest, 0) @ self.params[f"output{width}"]
        return total

    def text_languages(self, words: pa.Array, ids: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        """Number of the language whose n-grams fit each text best."""
        scores, _ = self.languages.word_scores(words)
        text = np.repeat(np.arange(len(per_text)), per_text)
        return np.stack([np.bincount(text, s[ids], len(per_text)) for s in scores.T]).argmax(0)

    def raw_scores(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Raw score and language number of every text."""
        ids, words, per_text = split_words(column)
        return self.logits(self.rows(word_hashes(words)), ids, per_text), self.text_languages(words, ids, per_text)

    def predict(self, column: pa.Array) -> np.ndarray:
        """Score of every text, from 0 to 1."""
        raw, spoken = self.raw_scores(column)
        return sigmoid(raw - self.shifts[spoken])


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """The distinct numbers in order; none may be negative."""
    ordered = np.sort(numbers, axis=None)
    return ordered[np.diff(ordered, prepend=-1) > 0]


def part_counts(column: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all word parts, sorted, and how many toxic and other texts have each."""
    ids, words, per_text = split_words(column)
    keys, number = np.unique(word_hashes(words), return_inverse=True)
    number, n_words = number.reshape(len(words), -1), max(1, len(words))
    pairs = _distinct(np.repeat(np.arange(len(per_text)), per_text) * n_words + ids)
    pairs = _distinct((pairs // n_words * len(keys))[:, None] + number[pairs % n_words])
    text, part = pairs // max(1, len(keys)), pairs % max(1, len(keys))
    bad, good = (np.bincount(part[toxic[text] == kind], minlength=len(keys)) for kind in (True, False))
    return keys[keys != 0], bad[keys != 0], good[keys != 0]


def start_model(keys: np.ndarray, bad: np.ndarray, good: np.ndarray, n_bad: int, n_good: int,
                languages: LanguageModel, rng: np.random.Generator) -> ToxicityModel:
    """A model whose vectors say how much more often toxic texts have each word part (log-odds)."""
    odds = np.log((bad + 1) / (n_bad + 2)) - np.log((good + 1) / (n_good + 2))
    if not len(keys):
        keys, odds = np.array([2**64 - 1], np.uint64), np.zeros(1)
    params = {"vectors": rng.normal(0, 0.05, (len(keys) + 1, DIMENSIONS)), "bias": np.array([-2.0])}
    params["vectors"][:-1, 0] = odds / 4
    params["vectors"][-1] = 0
    for width in WIDTHS:
        params[f"filter{width}"] = rng.normal(0, 0.1, (width, DIMENSIONS, FILTERS))
        params[f"filter{width}"][0, 0] = 1
        params[f"offset{width}"] = np.full(FILTERS, -0.5)
        params[f"output{width}"] = np.full(FILTERS, 0.1)
    return ToxicityModel(keys, {k: v.astype(np.float32) for k, v in params.items()}, languages)


def descend(model: ToxicityModel, adam: Adam, column: pa.Array, toxic: np.ndarray, rng: np.random.Generator,
            epochs: int = 1) -> None:
    """Gradient descent over some texts; changes the model's parameters in place."""
    ids, words, per_text = split_words(column)
    hashes, at, params = word_hashes(words), offsets(per_text), model.params
    rows = np.vstack([model.rows(hashes), np.full((1, hashes.shape[1]), len(model.keys))])
    vectors = params["vectors"]
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(per_text)), max(1, len(per_text) // BATCH)):
            wide = np.concatenate([params[f"filter{w}"] for w in WIDTHS]).transpose(0, 2, 1).reshape(-1, DIMENSIONS)
            strongest = {w: np.empty((len(batch), FILTERS), np.float32) for w in WIDTHS}
            windows = {w: np.empty((len(batch), FILTERS, w), np.int64) for w in WIDTHS}
            for i, t in enumerate(batch):
                sequence = np.append(ids[at[t]:at[t + 1]], [len(hashes)] * max(WIDTHS))
                x = sum(vectors[part] for part in rows[sequence].T)
                answers = (wide @ x.T).reshape(-1, FILTERS, len(sequence))
                first = 0
                for width in WIDTHS:
                    n = len(sequence) - width + 1
                    response = sum(answers[first + j, :, j:j + n] for j in range(width))
                    best = response.argmax(1)
                    strongest[width][i] = response[np.arange(FILTERS), best]
                    windows[width][i] = sequence[best[:, None] + np.arange(width)]
                    first += width
            values = {w: strongest[w] + params[f"offset{w}"] for w in WIDTHS}
            total = params["bias"][0] + sum(np.maximum(values[w], 0) @ params[f"output{w}"] for w in WIDTHS)
            error = (sigmoid(total) - toxic[batch]) / max(1, len(batch))
            grads, steps = {"bias": error.sum(keepdims=True)}, []
            for width, value in values.items():
                grads[f"output{width}"] = error @ np.maximum(value, 0)
                back = error[:, None] * params[f"output{width}"] * (value > 0)
                grads[f"offset{width}"] = back.sum(0)
                parts = rows[windows[width]]
                grads[f"filter{width}"] = np.einsum("tf,tfjd->jdf", back, vectors[parts].sum(3))
                active = back != 0
                step = np.einsum("tf,jdf->tfjd", back, params[f"filter{width}"])[active]
                steps.append((parts[active], -0.5 * step[:, :, None]))
            for parts, step in steps:
                np.add.at(vectors, parts, step.astype(np.float32))
            vectors[-1] = 0
            adam.step(grads)


def optimizer(model: ToxicityModel) -> Adam:
    """Updates all parameters but the word parts' vectors."""
    return Adam({k: v for k, v in model.params.items() if k != "vectors"}, 0.01)


def language_shifts(scores: pd.DataFrame, n_languages: int) -> np.ndarray:
    """Per language the shift that moves its best raw threshold to ``THRESHOLD``.

    ``scores`` has a row for every group of texts with about the same raw score:
    language (number), low and high (scores), toxic and n (texts).
    """
    scores = scores.sort_values("high", ascending=False)

    def best(own: pd.DataFrame) -> float:
        hits = own["toxic"].cumsum().to_numpy()
        cut = int((2 * hits / (own["n"].cumsum().to_numpy() + hits[-1])).argmax())
        return float(np.mean([own["low"].iloc[cut], *own["high"].iloc[cut + 1:cut + 2]]))

    usual = best(scores) if 0 < scores["toxic"].sum() < scores["n"].sum() else 0.0
    cuts = []
    for k in range(n_languages):
        own = scores[scores["language"] == k]
        enough = min(own["toxic"].sum(), (own["n"] - own["toxic"]).sum()) >= MIN_PER_LANGUAGE
        cuts.append(best(own) if enough else usual)
    return np.array(cuts) - np.log(THRESHOLD / (1 - THRESHOLD))


def fit_toxicity(column: pa.Array, toxic: np.ndarray, languages: LanguageModel, seed: int = 0) -> ToxicityModel:
    """Train on texts held in memory; the last fifth only sets the threshold of each language."""
    n_train = len(column) - len(column) // CALIBRATION_FOLDS
    rng = np.random.default_rng(seed)
    keys, bad, good = part_counts(column[:n_train], toxic[:n_train])
    keep = bad + good >= MIN_TEXTS
    n_bad = int(toxic[:n_train].sum())
    model = start_model(keys[keep], bad[keep], good[keep], n_bad, n_train - n_bad, languages, rng)
    descend(model, optimizer(model), column[:n_train], toxic[:n_train], rng, EPOCHS)
    raw, spoken = model.raw_scores(column[n_train:])
    scores = pd.DataFrame({"language": spoken, "low": raw, "high": raw, "toxic": toxic[n_train:].astype(int), "n": 1})
    model.shifts = language_shifts(scores, len(languages.languages))
    return model


def choose_parts(rows: DataFrame, n_bad: int, n_good: int, most: int = VOCABULARY) -> pa.Table:
    """(part, bad, good): word parts of ``rows (text, toxic)`` and how many toxic and other texts have them.

    All texts are counted.  If more than about ``most`` parts are in enough
    texts, those stay whose log-odds differ most surely from 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            keys, bad, good = part_counts(texts(block, "text"), block.column("toxic").to_numpy(zero_copy_only=False))
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(bad), pa.array(good)],
                                  names=["part", "bad", "good"])

    odds = F.log((F.col("bad") + 1) / (n_bad + 2)) - F.log((F.col("good") + 1) / (n_good + 2))
    counts = (rows.select("text", "toxic").mapInArrow(run, "part long, bad long, good long").groupBy("part")
              .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where(F.col("bad") + F.col("good") >= MIN_TEXTS)
              .withColumn("sure", F.abs(odds) / F.sqrt(1 / (F.col("bad") + 1) + 1 / (F.col("good") + 1))))
    counts = materialize(counts, new_run_dir(rows.sparkSession, "word-parts"))
    n = counts.count()
    if n > most:
        counts = counts.where(F.col("sure") > counts.approxQuantile("sure", [1 - most / n], 0.001)[0])
    return counts.select("part", "bad", "good").toArrow()


def _packed(params: dict[str, np.ndarray]) -> np.ndarray:
    """All parameters in rows as wide as a vector, the vectors first."""
    flat = np.concatenate([p.ravel() for p in params.values()])
    return np.pad(flat, (0, -len(flat) % DIMENSIONS)).reshape(-1, DIMENSIONS)


def descend_everywhere(rows: DataFrame, model: ToxicityModel, shards: int, seed: int) -> None:
    """One of ``TURNS`` turns of gradient descent over all of ``rows (text, toxic)``.

    Every task starts from the same model and goes through its own texts.  Each
    parameter becomes the mean over the tasks that changed it, weighted by texts.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)  # at most about VOCABULARY vectors
    columns = [f"v{i}" for i in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = shared.value
        own = ToxicityModel(before.keys, {k: v.copy() for k, v in before.params.items()}, before.languages)
        adam, rng, n = optimizer(own), np.random.default_rng(seed), 0
        for block in blocks(batches, "text", BLOCK_BYTES):
            descend(own, adam, texts(block, "text"), block.column("toxic").to_numpy(zero_copy_only=False), rng,
                    EPOCHS // TURNS)
            n += block.num_rows
        after = _packed(own.params)
        changed = np.flatnonzero((after != _packed(before.params)).any(1))
        yield pa.record_batch([pa.array(changed), pa.array(np.full(len(changed), n)),
                               *(pa.array(v) for v in after[changed].astype(float).T)], names=["row", "n", *columns])

    means = (rows.select("text", "toxic").coalesce(shards)
             .mapInArrow(run, ", ".join(["row long, n long", *(f"{c} double" for c in columns)])).groupBy("row")
             .agg(*((F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in columns)).toArrow())
    packed = _packed(model.params)
    packed[means["row"].to_numpy()] = np.stack([means[c].to_numpy() for c in columns], 1)
    at = offsets(np.array([p.size for p in model.params.values()]))
    model.params = {k: packed.ravel()[a:b].reshape(p.shape).copy()
                    for (k, p), a, b in zip(model.params.items(), at, at[1:])}


def calibrate(rows: DataFrame, model: ToxicityModel) -> None:
    """Set the threshold of each language by all of ``rows (text, toxic)``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            raw, spoken = shared.value.raw_scores(texts(block, "text"))
            yield pa.record_batch([pa.array(spoken), pa.array(raw.astype(float)), block.column("toxic")],
                                  names=["language", "raw", "toxic"])

    # Scores beyond 40 are as good as certain, so there is a fixed number of groups.
    group = F.floor(F.greatest(F.lit(-40), F.least(F.lit(40), "raw")) * SCORE_STEPS)
    scores = (rows.select("text", "toxic").mapInArrow(run, "language long, raw double, toxic boolean")
              .groupBy("language", group.alias("group"))
              .agg(F.min("raw").alias("low"), F.max("raw").alias("high"), F.count_if("toxic").alias("toxic"),
                   F.count("*").alias("n")))
    model.shifts = language_shifts(scores.toArrow().to_pandas(), len(model.languages.languages))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          texts_per_task: int = TEXTS_PER_TASK, seed: int = 0) -> ToxicityModel | FixedScore:
    """Fit on all documents with a value (0, 1) in the column toxic of ``labels``.

    A fifth of them only sets the threshold of each language.  ``docs`` also
    needs the column lang, from which texts' languages are learned.  Without
    examples of both values every text counts as clean, with score 0.
    """
    spark = docs.sparkSession
    known = labels.select(id_col, F.col("toxic").cast("int").alias("label")).where("label in (0, 1)").distinct()
    rows = docs.select(id_col, F.col(text_col).cast("string").alias("text")).where(F.col("text").isNotNull())
    # Labels grow with the documents, so they are not for every task to hold.
    rows = materialize(rows.join(known.hint("merge"), id_col).select(
        (F.pmod(F.xxhash64(id_col), F.lit(CALIBRATION_FOLDS)) == 0).alias("calibrates"), "text",
        (F.col("label") == 1).alias("toxic")), new_run_dir(spark, "toxicity"))
    n = {(r["calibrates"], r["toxic"]): r["count"] for r in rows.groupBy("calibrates", "toxic").count().collect()}
    if len({toxic for _, toxic in n}) < 2:
        return FixedScore(0.0)
    learn = rows.where(~F.col("calibrates"))
    n_bad, n_good = n.get((False, True), 0), n.get((False, False), 0)
    parts = choose_parts(learn, n_bad, n_good)
    keys = parts["part"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    model = start_model(keys[order], parts["bad"].to_numpy()[order], parts["good"].to_numpy()[order], n_bad, n_good,
                        fit_all_languages(docs, text_col), np.random.default_rng(seed))
    for turn in range(TURNS):
        descend_everywhere(learn, model, max(1, (n_bad + n_good) // texts_per_task), seed + turn)
    calibrate(rows.where("calibrates"), model)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with toxicity, from 0 to 1; an input column of that name is replaced.

    A null text scores as an empty one.
    """
    docs = docs.drop("toxicity")
    plain = [f"c{i}" for i in range(len(docs.columns))]
    at = plain[docs.columns.index(text_col)]
    rows = docs.toDF(*plain)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most about VOCABULARY vectors

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, at, BLOCK_BYTES):
            yield pa.record_batch([*block.columns, pa.array(shared.value.predict(texts(block, at)), pa.float64())],
                                  names=[*plain, "toxicity"])

    schema = ", ".join([*(f"{c} {t}" for c, t in rows.dtypes), "toxicity double"])
    return rows.mapInArrow(run, schema).toDF(*docs.columns, "toxicity")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from three of four folds of ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    learn = fold("doc_id", 4) != 2
    model = train(docs.where(learn), spark.read.parquet(f"{folder}/labels.parquet").where(learn))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (~learn).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
