"""Corpus operators against brute force, exact round trips and held-out rows.

All texts are made up for the tests.
"""

import base64
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chatdigest.llm import bpe, imatch, language, packing, quality, repeats, simhash, tokens, topk, toxicity, wavelet
from chatdigest.llm.columns import blocks
from chatdigest.llm.components import component_labels

ODD = [None, "", " \n\t ", "a", "It's o'clock!?", "naïve ÉCOLE é  wide", "日本語テキスト🎉", "x " * 3000,
       "<|endoftext|> stays one id", "don't!! (a)b,c;d \x00 \x1f e"]
SCHEMA = "doc_id long, text string, n_words string, fingerprint int, lang_pred string"


def docs(spark, texts, first=0):
    """Documents with extra columns whose names clash with those that operators add."""
    return spark.createDataFrame([(first + i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)


def words(rng, n, stems="abcdefgh"):
    return " ".join("".join(rng.choices(stems, k=4)) for _ in range(n))


def test_repeated_windows_match_brute_force(spark):
    rng = random.Random(1)
    shared = words(rng, 30)
    texts = [*ODD, shared, f"{words(rng, 9)} {shared} {words(rng, 5)}", shared, f"{shared} {shared}", words(rng, 12)]
    rows = repeats.remove_repeats(docs(spark, texts).union(docs(spark, [shared], 14))).collect()
    assert len(rows) == len(texts) + 1
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        own = (text or "").encode().split()
        gone = set()
        for j in range(len(own) - 12):
            if seen.setdefault(tuple(own[j:j + 13]), i) != i:
                gone.update(range(j, j + 13))
        expected[i] = len(own), len(gone)
    assert {r.doc_id: (r.n_words, r.n_removed) for r in rows if r.doc_id != 14} == {
        k: v for k, v in expected.items() if k != 14}
    assert repeats.remove_repeats(docs(spark, [])).count() == 0


@pytest.mark.parametrize("tasks", [1, 3])
def test_repeats_are_cut_from_the_text_that_has_them(spark, tasks):
    rng = random.Random(8)
    shared, other = words(rng, 30), words(rng, 20)
    rows = [(-1, other), (1, shared), (None, f"{words(rng, 40)} {shared}"), (None, words(rng, 90)), (None, "short"),
            (None, f"{shared} {words(rng, 3)}"), (7, f"{words(rng, 50)} {other}"), (7, words(rng, 80)), (7, "brief"),
            (7, f"{other} {shared}"), *[(None, f"{words(rng, 2)} {other}")] * 3]
    expected = []
    for i, text in rows:
        kept = text
        for first, passage in ((-1, other), (1, shared)):
            if i != first:
                kept = kept.replace(passage, "")
        expected.append((text, " ".join(kept.split())))
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("before", F.col("text"))
    found = repeats.remove_repeats(table.coalesce(1) if tasks == 1 else table.repartition(tasks, "text"))
    assert sorted((r.before, r.text) for r in found.collect()) == sorted(expected)


def test_buckets_unpack_owners_of_shared_windows_only():
    rng, n = np.random.default_rng(3), 100_000
    hashes = [np.sort(rng.integers(0, 2**63, n).astype(np.uint64)) for _ in range(5)]
    hashes[4][7] = hashes[1][7]
    hashes[4].sort()
    sent = [repeats._pack(h, np.full(n, i, np.int64), np.zeros(n, np.int64)) for i, h in enumerate(hashes)]
    table = pa.table({"windows": pa.array(sent, pa.binary())})
    tracemalloc.start()
    told = repeats._answer(table).to_pylist()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(row["owner"], row["hashes"]) for row in told] == [(4, hashes[1][7].tobytes())]
    assert most < 40 * 5 * n  # bytes


def test_blocks_give_back_their_memory():
    def resident():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    batches = (pa.record_batch([pa.array(["some words " * 100] * 20_000)], names=["text"]) for _ in range(3))
    before = resident()
    for block in blocks(batches, "text"):
        pc.split_pattern(block.column("text"), " ").flatten().dictionary_encode()
    assert resident() - before < 40 << 20


def test_near_copies_match_brute_force(spark):
    rng = random.Random(2)
    base = words(rng, 200)
    near = [base.replace(w, "edit", 1) for w in base.split()[:40]]
    texts = [*ODD, base, base, *near, *(words(rng, rng.randint(1, 60)) for _ in range(60))]
    rows = simhash.near_duplicate_components(docs(spark, texts)).collect()
    bits = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    label = {i: i for i in bits}
    for _ in bits:
        new = {i: min(label[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 4) for i in bits}
        if new == label:
            break
        label = new
    assert {r.doc_id: r.component_id for r in rows} == label
    assert simhash.near_duplicate_components(docs(spark, [])).count() == 0


def test_long_lists_are_cut_into_blocks_without_losing_links(spark):
    prints = spark.range(300).select(F.col("id").alias("node"), F.col("id").alias("bits"))
    links = simhash.near_links(prints, list_block=20)
    labels = component_labels(links, f"{spark.conf.get('spark.checkpoint.dir')}/blocks")
    assert labels.count() == 300 and labels.select("component").distinct().count() == 1


def test_word_ids_equal_the_library(spark):
    own = tokens.word_encoder()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    texts = [t or "" for t in ODD]
    ids, sizes = own.encode(pa.array(texts), 2)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [
        [*plain.encode(t, add_special_tokens=False).ids, 2] for t in texts]


def test_packing_keeps_every_token_once(spark):
    rows = packing.pack_documents(docs(spark, [*ODD, "word " * 9000]), capacity=512).toPandas()
    assert (rows.groupby("doc_id").length.sum() == rows.groupby("doc_id").doc_tokens.first()).all()
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.offset == rows.groupby("sequence_id").length.cumsum() - rows.length).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 512
    assert packing.pack_documents(docs(spark, [])).count() == 0


def test_wavelet_matrix_answers_like_the_array():
    ids = np.random.default_rng(0).integers(0, 70, 3000)
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(ids).to_bytes())
    assert (matrix.decode() == ids).all() and matrix.access(1234) == ids[1234]
    assert matrix.count(7, 1500) == (ids[:1500] == 7).sum() and matrix.count(500) == 0
    assert matrix.locate(9, 5) == np.flatnonzero(ids == 9)[5]


def test_stored_ids_come_back_in_order(spark, tmp_path):
    wavelet.write_shards(docs(spark, ODD), f"{tmp_path}/shards", shard_tokens=50)
    rows = sorted(wavelet.read_shards(spark, f"{tmp_path}/shards").collect())
    ids, sizes = tokens.word_encoder().encode(pa.array([t or "" for t in ODD]), 2)
    at = [0, *np.cumsum(sizes).tolist()]
    assert [tuple(r) for r in rows] == [(i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(at, at[1:]))]


def test_byte_ids_equal_the_library_and_decode_to_the_text(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode_documents(bpe.encode_documents(docs(spark, ODD))).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: plain.encode_ordinary(t or "") for i, t in enumerate(ODD)}
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in enumerate(ODD)}
    cut = bpe.byte_decoder().decode(np.array(plain.encode_ordinary("🎉é")), chunk=1)
    assert "".join(cut) == "🎉é"


def test_byte_ids_of_runs_and_ambiguous_letters_equal_the_library():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS))
    plain = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    words = ["".join(rng.choices("aehilnstr ", k=rng.randint(1, 30))) for _ in range(3000)]
    words += [c * n for c in "a =é日" for n in range(1, 70)]
    encode = bpe.MergeTransducer(ranks).encode
    assert [w for w in words if encode(w.encode()).tolist() != plain.encode_ordinary(w)] == []


def test_repeated_sections_keep_their_ids_when_remembered():
    column = pa.array(["one two, two one", "", "two, three two,"])
    encoder = bpe.ByteEncoder(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS))
    first, again = encoder.encode(column), encoder.encode(column)
    assert encoder.sections.get(" two,") is not None and encoder.sections.get(" three") is None
    assert first[0].tolist() == again[0].tolist() and first[1].tolist() == again[1].tolist()


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 0.3, (400, 8))
    x[7] = x[8] = x[9]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (950, [None] * 8), (1000, [float("nan")] * 8)]
    found = topk.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    x = np.floor(256 * x).astype(int)
    expected = set()
    for q in range(0, 400, 50):
        score = x @ x[q]
        order = [v for v in np.lexsort((np.arange(400), -score)) if v != q][:5]
        expected |= {(q, n + 1, v, score[v]) for n, v in enumerate(order)}
    assert {tuple(r) for r in found.collect()} == expected


def test_mixed_text_is_split_into_languages():
    rng = random.Random(4)
    sample = [words(rng, 50, "abcde") for _ in range(20)] + [words(rng, 50, "vwxyz") for _ in range(20)]
    model = language.LanguageModel.fit(pa.array(sample), ["aa"] * 20 + ["zz"] * 20)
    names, score, spans = model.predict(pa.array([f"{words(rng, 9, 'abcde')} {words(rng, 5, 'vwxyz')}", "", "12 !"]))
    assert names == ["aa", "und", "und"] and 0.5 < score[0] < 1
    assert [(s["lang"], s["first_word"], s["n_words"]) for s in spans[0].as_py()] == [("aa", 0, 9), ("zz", 9, 5)]


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_classifiers_tell_held_out_texts_apart(kind):
    rng = random.Random(5)
    texts, marked = [], np.arange(400) % 2 == 1
    for mark in marked:
        text = words(rng, 60).split()
        if mark and kind == "toxic":
            text[rng.randrange(60)] = rng.choice(["rudeword", "badword"]) + rng.choice(["", "s", "ish"])
        texts.append(" ".join(w + "!!" if mark and kind == "quality" else w for w in text))
    column = pa.array([*texts[300:], ""])
    if kind == "toxic":
        languages = language.LanguageModel.fit(pa.array(texts[:50]), ["aa"] * 50)
        score = toxicity.fit_toxicity(pa.array(texts[:300]), marked[:300], languages).predict(column)
        found = score >= toxicity.THRESHOLD
    else:
        score = quality.fit_quality(pa.array(texts[:300]), ~marked[:300]).predict(column)
        found = score < quality.THRESHOLD
    assert (found[:100] == marked[300:]).mean() > 0.95 and 0 <= score[-1] <= 1


def test_toxicity_is_learned_from_all_labelled_texts(spark):
    rng = random.Random(11)
    seldom = [f"rude{a}{b}" for a in "abcdefgh" for b in "stuvwxyz"]
    rows = [(i, "aa", int(i % 100 > 0), words(rng, 6)) for i in range(8000)]
    rows = [(*row, f"{text} {seldom[row[0] // 15 % len(seldom)] if row[0] < 15 * len(seldom) else 'badword'}")
            if row[2] else (*row, text) for *row, text in rows]
    table = spark.createDataFrame(rows, "doc_id long, lang string, toxic int, text string")
    model = toxicity.train(table.drop("toxic"), table.select("doc_id", "toxic"), texts_per_task=2000)
    # Each of these words is in at most 15 texts.
    assert np.isin(toxicity.word_hashes(pa.array(seldom))[:, 0], model.keys).all()
    found = model.predict(pa.array([r[3] for r in rows])) >= toxicity.THRESHOLD
    assert (found == [r[2] == 1 for r in rows]).mean() > 0.98


def test_word_parts_that_tell_most_stay(spark):
    texts = [f"{'badword' if i % 2 else 'kind'} w{'abcde'[i // 2 % 5] * 2}" for i in range(100)]
    table = spark.createDataFrame([(t, i % 2 == 1) for i, t in enumerate(texts)], "text string, toxic boolean")
    parts = toxicity.choose_parts(table, 50, 50, most=6).to_pydict()
    assert sorted(zip(parts["bad"], parts["good"])) == [(0, 50)] * 2 + [(50, 0)] * 4


def test_toxicity_of_a_text_does_not_depend_on_the_next_one():
    rng = random.Random(9)
    texts = [words(rng, 20) for _ in range(200)]
    marked = np.arange(200) % 2 == 1
    texts = [f"badword rudeword {t}" if mark else t for t, mark in zip(texts, marked)]
    languages = language.LanguageModel.fit(pa.array(texts[:50]), ["aa"] * 50)
    model = toxicity.fit_toxicity(pa.array(texts), marked, languages)
    # The last word of a window weighs as much as the first.
    for width in toxicity.WIDTHS[1:]:
        model.params[f"filter{width}"][-1] = model.params[f"filter{width}"][0]
    block = [*texts[:20], "", texts[1], "a", texts[1]]
    alone = [model.predict(pa.array([t]))[0] for t in block]
    assert model.predict(pa.array(block)) == pytest.approx(alone, rel=1e-4)


def test_fingerprints_agree_for_copies_and_edits(spark):
    rng = random.Random(6)
    texts = [words(rng, 200) for _ in range(30)]
    edited = " ".join([*texts[0].split()[:150], *texts[1].split()[:50]])
    table = docs(spark, [*ODD, *texts, texts[0], edited])
    rows = imatch.add_fingerprints(table, imatch.fit_lexicon(table), {"text": "fingerprint"}).toPandas()
    prints = rows.set_index("doc_id").fingerprint
    n = len(ODD)
    like = imatch.likeness.func(*(prints[[a, b, c]].reset_index(drop=True) for a, b, c in (
        (n, n, n), (n + 30, n + 31, n + 1))))
    assert like[0] == 1 and like[0] > like[1] > like[2]
    assert prints[0] == prints[1]


def test_words_of_one_document_stay_out_of_fingerprints(spark):
    rng = random.Random(10)
    stock = words(rng, 400).split()
    texts = [" ".join(rng.sample(stock, 12)) for _ in range(200)]
    texts += [f"{t} typo{i}" for i, t in enumerate(texts)]
    table = docs(spark, texts)
    rows = imatch.add_fingerprints(table, imatch.fit_lexicon(table), {"text": "fingerprint"}).toPandas()
    prints = rows.set_index("doc_id").fingerprint
    assert sum(prints[i] == prints[i + 200] for i in range(200)) >= 195


def test_every_stage_takes_odd_rows(spark, tmp_path):
    rng = random.Random(7)
    texts = [*ODD, *(words(rng, 80) for _ in range(30))]
    rows = [(i, t, "aa" if i % 3 else None, "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(12, 40)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns)
