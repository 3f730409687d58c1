"""Turns raw documents into packed training sequences.

Documents in no known language and toxic ones go, one of each group of near
copies stays, passages that repeat across documents are cut, and what is left
is tokenized and packed.  Every stage takes the session, the documents and the
folder of tables to learn from.  Its result is written and read again before
the next stage, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdigest.llm import language, packing, repeats, simhash, toxicity
from chatdigest.llm.sampling import fold
from chatdigest.session import materialize, new_run_dir

MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with letters, most of them in one language."""
    known = spark.read.parquet(f"{folder}/documents.parquet")
    model = language.fit_languages(known.where(fold("doc_id", 5) != 0))
    return language.identify(docs, model).where(
        (F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= MIN_LANGUAGE_SHARE)).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity lies below the operator's threshold."""
    learn = fold("doc_id", 4) != 2
    model = toxicity.train(spark.read.parquet(f"{folder}/documents.parquet").where(learn),
                           spark.read.parquet(f"{folder}/labels.parquet").where(learn))
    return toxicity.score_toxicity(docs, model).where(
        F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of near copies: one with the smallest id, or any if none has an id.

    Ids may be shared or missing, so rows are told apart by a hash of id and
    text; of rows that are equal in both, one stays.  The hash can be worked out
    again at any time, so no texts need to be stored for this stage.  Its 64
    bits meet by accident far more rarely than fingerprints come near each other.
    """
    key = "row_key" + "_" * max(map(len, docs.columns))  # longer than any column's name
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicate_components(keyed, key).select(key, "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key))
    kept = (groups.join(keyed.select(key, "doc_id").distinct(), key)
            .groupBy("component_id").agg(first.alias("first")).select(f"first.{key}"))
    return keyed.dropDuplicates([key]).join(kept, key, "left_semi").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that one with a smaller id has too."""
    return repeats.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    run_dir = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{run_dir}/{number}")
    return docs
