"""Which rows stay when near copies are dropped.

All texts are made up for the tests.
"""

import random
from pathlib import Path

import corpus_pipeline
from chatdigest.session import checkpoint_root


def test_one_row_of_every_group_stays(spark):
    rng = random.Random(1)
    a, b, c, d, e = (" ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(60)) for _ in range(5))
    rows = [(5, a), (5, a), (3, a), (3, a), (None, a), (None, b), (None, b), (3, c), (7, d), (7, e), (2, e), (2, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(3, a), (None, b), (3, c), (7, d), (2, e)}
    assert kept.count() == 5


def test_texts_are_not_stored_again(spark, tmp_path):
    def stored():
        return sum(f.stat().st_size for f in Path(checkpoint_root(spark)).rglob("*") if f.is_file())

    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz   ", k=100_000)) for _ in range(20)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    before = stored()
    kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    assert sorted(kept.collect()) == list(enumerate(texts))
    assert stored() - before < sum(map(len, texts)) / 4
