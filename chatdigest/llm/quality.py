"""Text quality from a convolutional network over bytes.

Texts are read as overlapping chunks that together cover them whole.  Learned
filters four bytes wide slide over each chunk, the strongest response of every
filter is kept, and a logistic output says how much the chunk looks like
low-quality text.  The worst chunk decides a text's probability.  Bytes that
only repeat what stands shortly before them are first replaced by a byte that
UTF-8 never uses, so that filters see repetition too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdigest.llm.columns import blocks, offsets, texts
from chatdigest.llm.sampling import fit_in_task, fold, labelled_sample
from chatdigest.llm.training import Adam, FixedScore, sigmoid

PER_LABEL = 1500
THRESHOLD = 0.7
WIDTH = 4
FILTERS = 16
HALF_CHUNK = 512
EPOCHS = 6
BATCH = 32
REPEATED = 0xFF
#: Distances at which repetition is looked for; their divisors cover all periods up to 21 bytes, and many longer ones.
DISTANCES = (11, 13, 14, 15, 16, 17, 18, 19, 20, 21, 24)
GRAM = 8
GAP = max(DISTANCES) + GRAM


def coded_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts with gaps of zeros after each, start of each text, and its length."""
    data = column.cast(pa.binary()).to_pylist()
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    joined = np.frombuffer((b"\0" * GAP).join([*data, b""]), np.uint8).copy()
    grams = np.ndarray(len(joined) - GRAM + 1, "<u8", joined.tobytes(), strides=(1,))
    again = np.zeros(len(joined), bool)
    for distance in DISTANCES:
        again[distance:len(grams)] |= grams[distance:] == grams[:-distance]
    again &= joined != 0
    joined[again] = REPEATED
    return joined, offsets(sizes + GAP)[:-1], sizes


@dataclass
class QualityModel:
    """``filters``: response of each filter to each byte at each of its positions."""

    params: dict[str, np.ndarray]

    def halves(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest filter responses of every half chunk, and half chunks per text (at least one)."""
        filters = self.params["filters"]
        pairs = [(a[:, None] + b[None, :]).reshape(-1, FILTERS) for a, b in (filters[:2], filters[2:])]
        pair = data[:-1].astype(np.int64) << 8 | data[1:]
        n_halves = np.maximum(1, -(-sizes // HALF_CHUNK))
        text = np.repeat(np.arange(len(sizes)), n_halves)
        begin = starts[text] + HALF_CHUNK * (np.arange(len(text)) - offsets(n_halves)[text])
        stop = np.minimum(begin + HALF_CHUNK, starts[text] + np.maximum(sizes[text], 1))
        response = pairs[0].take(pair[:-2], axis=0)
        response += pairs[1].take(pair[2:], axis=0)
        edges = np.stack([begin, stop], 1).ravel()
        return np.maximum.reduceat(response, edges, axis=0)[::2], n_halves

    def chunks(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logit of every chunk (a half and the next one of the same text), and chunks per text."""
        strongest, n_halves = self.halves(data, starts, sizes)
        last = np.zeros(len(strongest), bool)
        last[np.cumsum(n_halves) - 1] = True
        joined = strongest.copy()
        joined[~last] = np.maximum(strongest[~last], strongest[np.flatnonzero(~last) + 1])
        return np.maximum(joined + self.params["offset"], 0) @ self.params["output"] + self.params["bias"], n_halves

    def predict(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is of good quality."""
        logits, per_text = self.chunks(*coded_bytes(column))
        return sigmoid(-np.maximum.reduceat(logits, offsets(per_text)[:-1]))


def fit_quality(column: pa.Array, good: np.ndarray, seed: int = 0) -> QualityModel:
    """Train on sample texts; each text teaches through its worst chunk."""
    rng = np.random.default_rng(seed)
    model = QualityModel({
        "filters": rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        "offset": np.zeros(FILTERS, np.float32), "bias": np.array([-1.0], np.float32),
        "output": rng.uniform(-0.5, 1, FILTERS).astype(np.float32)})
    params, adam = model.params, Adam(model.params, 0.02)
    data, starts, sizes = coded_bytes(column)
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(sizes)), max(1, len(sizes) // BATCH)):
            spans = [(starts[t], starts[t] + sizes[t] + GAP) for t in batch]
            some = np.concatenate([data[a:b] for a, b in spans])
            begin = offsets(sizes[batch] + GAP)[:-1]
            logits, per_text = model.chunks(some, begin, sizes[batch])
            at = offsets(per_text)
            grads = {k: np.zeros_like(v) for k, v in params.items()}
            for i, t in enumerate(batch):
                worst = int(logits[at[i]:at[i + 1]].argmax())
                low = begin[i] + worst * HALF_CHUNK
                high = min(low + 2 * HALF_CHUNK, begin[i] + max(1, sizes[t]))
                own = some[low:high + WIDTH - 1]
                n = high - low
                response = sum(params["filters"][j][own[j:j + n]] for j in range(WIDTH))
                best = response.argmax(0)
                value = response[best, np.arange(FILTERS)] + params["offset"]
                kept = np.maximum(value, 0)
                error = (sigmoid(kept @ params["output"] + params["bias"][0]) - (not good[t])) / len(batch)
                grads["bias"] += error
                grads["output"] += error * kept
                back = error * params["output"] * (value > 0)
                grads["offset"] += back
                for j in range(WIDTH):
                    grads["filters"][j, own[best + j], np.arange(FILTERS)] += back
            adam.step(grads)
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          per_label: int = PER_LABEL) -> QualityModel | FixedScore:
    """Fit on up to ``per_label`` documents with each value (0, 1) of the column quality of ``labels``.

    Without examples of both values every text counts as good, with score 1.
    """
    known = labels.select(id_col, F.col("quality").cast("int").alias("label")).where("label in (0, 1)")
    sample = labelled_sample(docs, known, per_label, id_col, text_col)

    def fit(column: pa.Array, good: pa.Array) -> QualityModel | FixedScore:
        return fit_quality(column, good.to_numpy() == 1) if len(good.unique()) == 2 else FixedScore(1.0)

    return fit_in_task(sample, fit)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with quality, from 0 to 1; an input column of that name is replaced.

    A null text scores as an empty one.
    """
    docs = docs.drop("quality")
    plain = [f"c{i}" for i in range(len(docs.columns))]
    at = plain[docs.columns.index(text_col)]
    rows = docs.toDF(*plain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, at, 1 << 20):
            yield pa.record_batch([*block.columns, pa.array(model.predict(texts(block, at)), pa.float64())],
                                  names=[*plain, "quality"])

    schema = ", ".join([*(f"{c} {t}" for c, t in rows.dtypes), "quality double"])
    return rows.mapInArrow(run, schema).toDF(*docs.columns, "quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text of ``documents``, learned from three of four folds of ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    learn = fold("doc_id", 4) != 2
    model = train(docs.where(learn), spark.read.parquet(f"{folder}/labels.parquet").where(learn))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (~learn).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"))
