"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


SPARE = 4


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(place, text, label) of up to ``per_label`` documents of every label, chosen by a hash of the id.

    ``labels`` has the id column and ``label``, of few distinct values.  Labels
    are counted first, so that only about ``SPARE`` times the wanted ids are
    ranked; only the chosen documents' texts are read on.
    """
    labels = labels.select(id_col, "label").dropna()
    share = labels.groupBy("label").agg((F.lit(SPARE * per_label) / F.count("*")).alias("share"))
    some = labels.join(F.broadcast(share), "label").where(
        F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) <= F.col("share") * (1 << 30))
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64(id_col), id_col))
    chosen = (some.select(id_col, "label").distinct().withColumn("place", place)
              .where(F.col("place") <= per_label).drop("place"))
    return (docs.select(id_col, F.col(text_col).cast("string").alias("text")).where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), id_col)  # at most per_label ids for each label
            .select(F.xxhash64(id_col).alias("place"), "text", F.col("label")))


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Array, pa.Array], Any]) -> Any:
    """``fit(texts, labels)`` in one task over a bounded sample; only the model comes to the driver.

    ``fit`` also has to say what an empty sample gives.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        model = fit(*(pa.concat_arrays([pa.array([], kind), *(b.column(name) for b in held)])
                      for name, kind in (("text", pa.string()), ("label", label))))
        yield pa.record_batch([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    label = pa.int32() if dict(sample.dtypes)["label"] == "int" else pa.string()
    one = sample.repartition(1).sortWithinPartitions("place", "text").mapInArrow(run, "model binary")
    found = one.first()
    return pickle.loads(found["model"]) if found else fit(pa.array([], pa.string()), pa.array([], label))


def fold(id_col: str, n: int):
    """Remainder of the id's CRC-32 (as decimal text), which splits rows into n folds."""
    return F.crc32(F.col(id_col).cast("string")) % n
