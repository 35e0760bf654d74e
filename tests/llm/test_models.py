"""Grouping, search, scoring, languages and encoding against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from siterank.llm import languages, near_duplicates, neighbours, ngrams, repeats, sentencepiece
from siterank.llm.components import connected_components


def docs(spark, texts):
    return spark.createDataFrame(
        [(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, row string")


def prose(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


def test_components_of_a_chain_and_a_ring(spark):
    links = [(i, i + 1) for i in range(9)] + [(20, 21), (21, 22), (22, 20), (5, 5), (30, None)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {
        **dict.fromkeys(range(10), 0), 20: 20, 21: 20, 22: 20}


def test_near_duplicates_equal_all_pairs(spark):
    texts = [None, "", "one", "One", "one two three"]
    for seed in range(12):
        words = prose(seed, 15 * (seed + 1))
        texts.append(" ".join(words))
        for change in range(4):
            words = words.copy()
            for k in range(change * (seed + 1) // 2):
                words[(7 * k + seed) % len(words)] = f"new{seed}{k}"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else set(map(tuple, [words] * bool(words))))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    found = near_duplicates.near_duplicates(docs(spark, texts), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_truncated_copies_are_near_duplicates(spark):
    texts = []
    for i in range(20):
        words = [f"text{i}word{k}" for k in range(161 + 4 * i)]
        texts += [" ".join(words), " ".join(words[:-(-4 * (len(words) - 1) // 5) + 1])]
    found = near_duplicates.near_duplicates(docs(spark, texts), width=2).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(40)}


def test_family_blocks_equal_all_pairs():
    """Blocks hold made-up sets around one source, some larger than a sketch."""
    pick = np.random.default_rng(5)
    source = pick.integers(1, 2**63, 1500, dtype=np.uint64)
    sets = []
    for i in range(60):
        values = source[:100 if i % 2 else 1500].copy()
        changed = pick.choice(len(values), len(values) * (i % 15) // 100, replace=False)
        values[changed] = pick.integers(1, 2**63, len(changed), dtype=np.uint64)
        sets.append(np.unique(values))
    linked = [i < 6 for i in range(60)]
    table = near_duplicates.pa.table({
        "id": list(range(60)), "part": [0 if x else i for i, x in enumerate(linked)], "block": [i % 2 for i in range(60)],
        "fine": [x[:near_duplicates.FINE].tobytes() for x in sets]})
    found = near_duplicates._block_links(table, 80).to_pylist()
    links = {(a, b) for a in range(0, 60, 2) for b in range(1, 60, 2)
             if not (linked[a] and linked[b])
             and 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))}
    assert {(r["a"], r["b"]) for r in found if r["sure"]} == links
    same = near_duplicates._block_links(table.set_column(2, "block", [[0] * 60]), 80).to_pylist()
    pairs = {(r["a"], r["b"]): r["sure"] for r in same}
    for a in range(60):
        for b in range(60):
            if a != b and not (linked[a] and linked[b]):
                similar = 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
                assert not similar or (a, b) in pairs
                assert similar or not pairs.get((a, b), False)


@pytest.mark.parametrize("common", [repeats.COMMON, 1])
def test_repeated_bytes_equal_a_window_count(spark, common):
    a, b = " ".join(prose(1, 120)), " ".join(prose(2, 90))
    texts = [a, a[:250] + "é" + b, b[50:260], "x" * 450, None, "", a[100:299], "tail " + a[100:300], b + b]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 200] for t in raw for i in range(len(t) - 199))
    found = {r.doc_id: r for r in repeats.repeated_spans(docs(spark, texts), common=common).collect()}
    for i, text in enumerate(raw):
        gone = {k for p in range(len(text) - 199) if seen[text[p:p + 200]] > 1 for k in range(p, p + 200)}
        kept = bytes(c for k, c in enumerate(text) if k not in gone)
        assert (found[i].n_bytes, found[i].n_removed) == (len(text), len(gone)), i
        assert found[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert found[i].n_spans == sum(k - 1 not in gone for k in gone)


@pytest.mark.parametrize("frequent", [1_000_000, 3])
def test_word_scores_are_exact(spark, monkeypatch, frequent):
    monkeypatch.setattr(ngrams, "FREQUENT_WORDS", frequent)
    texts = ["A a b", "b\x0bc c", None, "a new word", ""] + [" ".join(prose(i, 50, 30)) for i in range(9)]
    split = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for i, t in enumerate(texts) if i != 3 for w in split(t))
    room = sum(counts.values()) + len(counts) + 1
    for r in ngrams.score_texts(docs(spark, texts), F.col("doc_id") != 3).collect():
        words = split(texts[r.doc_id])
        assert r.n_tokens == len(words) and r.n_known == sum(counts[w] > 0 for w in words)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / room) for w in words))
        assert r.score < 0


@pytest.mark.parametrize("frequent", [1_000_000, 3])
def test_scores_count_grams_seen_once(spark, monkeypatch, frequent):
    monkeypatch.setattr(ngrams, "FREQUENT_WORDS", frequent)
    known = " ".join(f"once{i}" for i in range(200))
    turned = " ".join(f"once{i}" for i in reversed(range(200)))
    new = " ".join(f"new{i}" for i in range(200))
    texts = [known, *[" ".join(prose(i, 50, 30)) for i in range(9)], known, turned, new]
    score = {r.doc_id: r.score for r in ngrams.score_texts(
        docs(spark, texts), F.col("doc_id") < 10).collect()}
    assert math.isclose(score[0], score[10])
    # Each pair's one sighting adds to a chance of 1000 * 2 / room; each word's doubles it.
    room = 200 + 9 * 50 + 10 + 200 + 30 + 1 + 1
    assert math.isclose(score[10] - score[11], 199 * math.log10(1 + room / 2000), rel_tol=0.1)
    assert math.isclose(score[11] - score[12], 200 * math.log10(2), rel_tol=0.1)


def test_filter_keeps_its_accuracy_in_every_size():
    """Random made-up grams, each seen ``i % 5 + 1`` times."""
    grams = np.unique(np.random.default_rng(2).integers(0, 2**40, 300_000, dtype=np.uint64))
    low = lambda x: np.ascontiguousarray(x.view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()
    for n in (1000, 10_000, 200_000):
        counts = np.arange(n) % 5 + 1
        segment = ngrams._segment(ngrams.pa.table({
            "shard": [0], "grams": [low(grams[:n])], "counts": [counts.astype(np.uint32).tobytes()]}))
        asked = ngrams.pa.table({"piece": [7, 8], "shard": [0, 0], "grams": [low(grams[:n]), low(grams[n:])]})
        known, absent = (np.frombuffer(r["levels"], np.uint8)
                         for r in ngrams._answers(asked, segment).to_pylist())
        right = np.log2(counts).astype(int) + 1
        assert (known >= right).all() and (known > right).mean() < 0.03
        assert (absent > 0).mean() < 0.03


def test_neighbours_reach_the_promised_recall(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 24))
    vectors[1] = vectors[2]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 24), (902, [math.nan] * 24), (903, [None] * 24), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0")).collect()
    hit = 0
    for i in range(0, 600, 20):
        far = np.sqrt(np.sum((vectors - vectors[i]) ** 2, 1))
        far[i] = np.inf
        own = sorted((r for r in found if r.query_id == i), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(math.isclose(r.score, far[r.vec_id]) for r in own)
        hit += len({r.vec_id for r in own} & set(np.argsort(far)[:10].tolist()))
    assert hit >= 0.9 * 300


def test_languages_on_held_out_texts(spark):
    sounds = {"aa": ["ka", "ro", "mi"], "bb": ["sch", "ung", "ein"], "cc": ["é", "oux", "ai"]}
    pick = random.Random(0)
    make = lambda lang, n: " ".join("".join(pick.choices(sounds[lang], k=3)) for _ in range(n))
    rows = [(lang, make(lang, pick.randrange(5, 90))) for lang in sounds for _ in range(120)]
    table = spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string")
    langs, weights = languages.learn_languages(table)
    tests = [(lang, make(lang, 60)) for lang in sounds for _ in range(30)] + [("und", None), ("und", "12 !")]
    found = languages.predict_languages(
        spark.createDataFrame(tests, "doc_id string, text string"), langs, weights).collect()
    assert sum(r.doc_id == r.lang_pred for r in found) >= 0.95 * len(tests)
    assert all(0 <= r.score <= 1 for r in found)
    assert all(r.lang_pred == "und" for r in found if r.doc_id == "und")


def test_encoding_equals_the_library_and_can_be_undone(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    pick = random.Random(3)
    texts = [None, "", " ", "  two  blanks ", "aaaa aaaaaaa", "naïve 日本 😀\n\ttab", "x" * 3000]
    texts += ["".join(pick.choices("abenorst  ,.é\n", k=pick.randrange(80))) for _ in range(200)]
    vocabulary = sentencepiece.load_vocabulary(path)
    table = docs(spark, texts)
    for r in sentencepiece.decode(sentencepiece.encode(table, vocabulary), vocabulary).collect():
        assert r.token_ids == library.encode(texts[r.doc_id] or "")
        assert r.decoded == (texts[r.doc_id] or "")
