"""Token files, vector codes and hard negatives against brute force and round trips.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import heapq
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from siterank.llm import hard_negatives, token_files, vector_codes
from siterank.session import work_folder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
VECTORS = "vec_id long, embedding array<float>, label int, vector string"


def encode(text):
    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids


def read(df):
    rows = df.orderBy("start").collect()
    return [(r.id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]


def test_token_files_give_back_every_document_in_order(spark):
    pick = random.Random(4)
    letters = "ab'st .,!7\x1c\x85\xa0\u2003\u3000 \n\r\t\x0b\xe9\xbd\u4e2d"
    texts = ["".join(pick.choice(letters) for _ in range(50)) for _ in range(200)]
    texts += [None, "", " ", "word " * 70_000, "z" * 50_000, "twice", "twice"]
    ids = list(range(len(texts) - 2, 0, -1)) + [None, None]
    documents = spark.createDataFrame(
        [(i, text, "x", "y") for i, text in zip(ids, texts, strict=True)],
        "doc_id long, text string, ids string, part string").repartition(5)
    found = read(token_files.compressed_tokens(documents, TOKENIZER, work_folder(spark, "tokens")))
    expected = sorted(zip(ids, texts, strict=True), key=lambda row: row[0] or 0)
    assert [row[0] for row in found] == [row[0] for row in expected]
    assert [row[2] for row in found] == [encode(row[1]) + [0] for row in expected]
    sizes = [len(row[2]) for row in found]
    assert [row[1] for row in found] == [sum(sizes[:i]) for i in range(len(sizes))]


def test_tokenizer_is_given_each_word_once_and_many_in_a_row(monkeypatch):
    """The words are made up for this test."""
    given = []

    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, rows, **options):
            given.extend(rows)
            return self.tokenizer.encode_batch_fast(rows, **options)

    tokenizer = Tokenizer.from_file(TOKENIZER)
    monkeypatch.setattr("tokenizers.Tokenizer", type("Files", (), {"from_file": lambda path: Counted(tokenizer)}))
    texts = ["".join(f" wörd{i}, no{i % 7}" for i in range(k, k + 500)) for k in (0, 100, 200)]
    batches = [pa.record_batch({"id": [k], "text": [text]}) for k, text in enumerate(texts)]
    found = pa.Table.from_batches(token_files._encode(batches, TOKENIZER, 0, "<u4")).column("ids").to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [encode(text) + [0] for text in texts]
    words = [word for row in given for word in row.split()]
    assert sorted(words) == sorted({word for text in texts for word in text.split()})
    assert len(given) < len(words) / 20


def test_token_files_of_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert read(token_files.compressed_tokens(none, TOKENIZER, work_folder(spark, "tokens"))) == []


def test_code_lengths_are_the_best_within_the_limit():
    counts = np.array([random.Random(i).randrange(1, 9000) for i in range(300)])
    heap = [(int(n), 0) for n in counts]  # total bits of an unlimited Huffman code
    heapq.heapify(heap)
    total = 0
    while len(heap) > 1:
        merged = heapq.heappop(heap)[0] + heapq.heappop(heap)[0]
        total += merged
        heapq.heappush(heap, (merged, 0))
    assert int((token_files.code_lengths(counts, 18) * counts).sum()) == total
    steep = 2 ** np.arange(30)
    limited = token_files.code_lengths(steep, 6)
    assert limited.max() == 6 and (0.5 ** limited).sum() == 1
    assert (np.diff(limited) <= 0).all()
    with pytest.raises(ValueError):
        token_files.code_lengths(np.ones(9, int), 3)


def vectors(spark, n, size, seed=0, odd=True):
    values = np.random.default_rng(seed).normal(0, 0.3, (n, size)).astype(np.float32)
    values[n // 2:n // 2 + n // 5] = values[3]  # a large group of copies
    values[-9:] = np.round(values[-9:] * 4) / 4  # ties
    rows = [(i, row.tolist(), i * i % 4, "clash") for i, row in enumerate(values)]
    if odd:
        good = [0.5] * size
        rows += [(n, None, 1, ""), (n + 1, [None] + good[1:], 1, ""), (n + 2, [float("nan")] + good[1:], 1, ""),
                 (n + 3, [float("inf")] + good[1:], 1, ""), (n + 4, good[1:], 1, ""), (n + 5, [], 1, ""),
                 (None, good, 1, ""), (n + 6, [1e30] + good[1:], 1, "")]
    return values, spark.createDataFrame(rows, VECTORS).repartition(3)


def cluster(values, parts, entries, rounds, scale=4096):
    """Codes, errors and codebooks by comparing everything in each round."""
    whole = np.floor(values.astype(float) * scale).astype(np.int64)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts))).reshape(len(whole), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        far = ((whole[:, :, None] - books[None]) ** 2).sum(3)
        codes, errors = far.argmin(2), far.min(2).sum(1)
        if step < rounds:
            for part, entry in np.ndindex(books.shape[:2]):
                own = codes[:, part] == entry
                if own.any():
                    books[part, entry] = whole[own, part].sum(0) // own.sum()
    return codes, errors, books


@pytest.mark.parametrize("n, size, parts, entries, rounds",
                         [(900, 24, 4, 16, 6), (300, 7, 2, 5, 12), (6, 8, 8, 16, 2), (40, 3, 1, 1, 1)])
def test_vector_codes_equal_full_comparison(spark, n, size, parts, entries, rounds):
    values, rows = vectors(spark, n, size, seed=n)
    coded, books = vector_codes.compress_vectors(rows, parts=parts, entries=entries, rounds=rounds)
    found = coded.orderBy("id").collect()
    codes, errors, expected = cluster(values, parts, entries, rounds)
    assert np.array_equal(books, expected)
    assert [list(row.code) for row in found] == codes.tolist()
    assert [row.error for row in found] == errors.tolist()
    assert [row.label for row in found] == [i * i % 4 for i in range(n)]


def test_bounds_stay_safe_while_entries_move():
    make = np.random.default_rng(5)
    rows, entries = make.integers(-99, 99, (500, 3)), make.integers(-99, 99, (12, 3))
    far = ((rows[:, None] - entries) ** 2).sum(2)
    order = np.argsort(far, axis=1, kind="stable")
    code, near = order[:, 0], order[:, 1:4]
    bounds = np.sqrt(np.take_along_axis(far, order[:, 1:5], 1))
    for _ in range(9):
        step = make.integers(-6, 7, entries.shape)
        entries = entries + step
        code, own, near, bounds, _ = vector_codes.reassign(
            rows, entries, np.sqrt((step ** 2).sum(1)), code, near, bounds)
        far = ((rows[:, None] - entries) ** 2).sum(2)
        assert np.array_equal(code, far.argmin(1)) and np.array_equal(own, far.min(1))


def mine(values, labels, every, k=5, n=10):
    whole = np.floor(values.astype(float) * 256).astype(np.int64)
    found, ids = [], np.arange(len(whole))
    for anchor in range(0, len(whole), every):
        score = whole @ whole[anchor]
        order = np.lexsort((ids, -score))
        order = order[order != anchor]
        others = order[labels[order] != labels[anchor]]
        for positive in order[labels[order] == labels[anchor]][:k]:
            fits = (30 * score[positive] <= 100 * score[others]) & (100 * score[others] <= 90 * score[positive])
            found += [(anchor, int(positive), rank + 1, int(row), int(score[positive]), int(score[row]))
                      for rank, row in enumerate(others[fits][:n])]
    return found


@pytest.mark.parametrize("n, size, every, portion", [(700, 20, 10, 1 << 24), (400, 9, 2, 4000), (5, 3, 1, 99)])
def test_hard_negatives_equal_full_comparison(spark, monkeypatch, n, size, every, portion):
    monkeypatch.setattr(hard_negatives, "PORTION_BYTES", portion)
    values, rows = vectors(spark, n, size, seed=n)
    extra = spark.createDataFrame([(n + 9, [0.1] * size, None, "")], VECTORS)
    found = hard_negatives.hard_negatives(rows.unionByName(extra), f"id % {every} = 0").collect()
    labels = np.arange(n) ** 2 % 4
    assert sorted(map(tuple, found)) == sorted(mine(values, labels, every))


def test_vectors_of_an_empty_table(spark):
    none = spark.createDataFrame([], VECTORS)
    coded, books = vector_codes.compress_vectors(none)
    assert coded.collect() == [] and books.size == 0
    assert hard_negatives.hard_negatives(none, "id = 0").collect() == []


def test_bit_planes_and_subset_sums_give_inner_products():
    make = np.random.default_rng(1)
    rows, anchors = make.integers(-700, 700, (50, 13)), make.integers(-700, 700, (9, 13))
    found = hard_negatives.scores(hard_negatives.bit_planes(rows), hard_negatives.subset_sums(anchors))
    assert np.array_equal(found, rows @ anchors.T)
