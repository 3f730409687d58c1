"""Corpus jobs on empty tables, without examples to learn from, and with clashing columns.  All texts are made up."""

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from chatdigest.llm import bpe, language, quality, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row_number string"
TEXTS = ["a clean text of some words", "another text that says little", None, "12 !"]


def tables(spark, path, documents, labels):
    rows = [(i, t, "en", "s", len(t or ""), f"row {i}") for i, t in enumerate(documents)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.mark.parametrize("documents, labels", [([], []), (TEXTS, []), (TEXTS, [(0, 1, 1), (1, 1, 1)])])
def test_classifiers_without_examples_of_both_labels(spark, tmp_path, documents, labels):
    folder = tables(spark, tmp_path, documents, labels)
    assert {r.predicted for r in toxicity.document_toxicity(spark, folder).collect()} == ({0} if documents else set())
    assert {r.predicted for r in quality.document_quality(spark, folder).collect()} == ({1} if documents else set())
    assert language.document_languages(spark, folder).count() == len(documents)


def test_pipeline_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [], [])).count() == 0


def test_near_copies_leave_other_columns_as_they_are(spark, tmp_path):
    folder = tables(spark, tmp_path, [TEXTS[0], TEXTS[0], TEXTS[1]], [])
    kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert sorted((r.doc_id, r.row_number) for r in kept.collect()) == [(0, "row 0"), (2, "row 2")]


def test_words_of_several_scripts_are_judged_by_all_letters():
    sample = ["今日は天気がいいですね。", "明日また会いましょう。", "the weather is nice today", "we meet again tomorrow"]
    model = language.LanguageModel.fit(pa.array(sample), ["ja", "ja", "en", "en"])
    assert model.predict(pa.array(["東京でCDを見ました。", "a CD of songs"]))[0] == ["ja", "en"]


def test_byte_ids_of_a_stream_are_those_of_the_whole():
    transducer = bpe.byte_encoder().transducer
    for text in ("streaming", " antidisestablishmentarianism", "naïve🎉", ""):
        assert list(transducer.stream(iter(text.encode()))) == list(transducer.encode(text.encode()))
    ids, sizes = bpe.byte_encoder().encode(pa.array(["", "a b"]))
    assert sizes.tolist() == [0, 2] and ids.dtype == np.int32
