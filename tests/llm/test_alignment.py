"""Token alignment against a plain search for equal byte ends.  All texts are made up for the tests."""

import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chatdigest.llm import alignment

LETTERS = " " * 8 + "aabés\n\t\r.;'日▁<|\x00　 🎉"


def plain_groups(text):
    """Groups of (ids of A, ids of B) found by comparing the decoded bytes after every token."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_VOCABULARY))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_VOCABULARY))
    value = alignment.byte_values()

    def size_a(i):
        return len(bytes(value[c] for c in first.id_to_token(i)))

    def size_b(i):
        return 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())

    ids_a, ids_b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
    if not text or "▁" in text:  # the mark for a space comes back as a space
        return []
    groups, a, b = [], [], []
    left_a, left_b, at_a, at_b = ids_a[:], ids_b[:], 0, 0
    while left_a or left_b:
        if at_a <= at_b and left_a:
            a.append(left_a.pop(0))
            at_a += size_a(a[-1])
        else:
            b.append(left_b.pop(0))
            at_b += size_b(b[-1])
        if at_a == at_b:
            groups.append((a, b))
            a, b = [], []
    return groups


@pytest.mark.parametrize("frequent", [1 << 19, 3, 0])
def test_groups_and_counts_match_a_plain_search(spark, tmp_path, frequent):
    rng = random.Random(1)
    texts = [None, "", " ", "a", "<|endoftext|> <s> <unk>", "It's naïve,\nisn't it?  yes", "same text", "same text",
             "x" * 5000, *("".join(rng.choices(LETTERS, k=rng.randint(1, 40))) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)],
                                 "row long, text string, n_a int, link string")
    aligned = alignment.align_tokens(docs, "row")
    aligned.write.parquet(f"{tmp_path}/aligned")
    aligned = spark.read.parquet(f"{tmp_path}/aligned")
    groups = {i: plain_groups(t or "") for i, t in enumerate(texts)}
    assert {r.row: r.groups for r in aligned.collect()} == {
        i: ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g) for i, g in groups.items()}
    counts = Counter((a[-1], b[-1]) for g in groups.values() for a, b in g)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rates = alignment.rate_links(aligned, alignment.count_links(aligned), "row", frequent)
    expected = {}
    for i, g in groups.items():
        n = [counts[a[-1], b[-1]] for a, b in g]
        expected[i] = sum(m == highest[b[-1]] for m, (_, b) in zip(n, g)), sum(n)
    assert {r.row: (r.n_best, r.count_sum) for r in rates.collect()} == expected


def test_sections_are_encoded_in_runs(monkeypatch):
    rng, encoded = random.Random(4), []
    text = " ".join("".join(rng.choices("abcdeé.", k=6)) for _ in range(2000))
    aligner = alignment.aligner()
    encode = aligner._encode
    monkeypatch.setattr(aligner, "_encode", lambda texts: encoded.extend(texts) or encode(texts))
    groups = aligner.align(pa.array([text, "a▁b c"]))[3].to_pylist()
    assert groups == [";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in plain_groups(text)), ""]
    assert len(encoded) < 2000 / 10


def test_query_takes_an_empty_table_and_repeated_rows(spark, tmp_path):
    for name, rows in (("none", []), ("some", [(1, "a b"), (1, "a b"), (None, "a b"), (None, None)])):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = alignment.aligned_documents(spark, f"{tmp_path}/{name}").collect()
        assert len(found) == len(rows)
    none = next(r for r in found if not r.n_a)
    assert (none.n_links, none.n_best, none.count_sum, none.groups_sha256) == (0, 0, 0, "")
    assert {r.count_sum for r in found if r.n_a} == {2 * 3}
