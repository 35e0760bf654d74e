"""Texts that once stopped an operator or took it very long. All are made up."""

from __future__ import annotations

import time

import numpy as np

from siterank.llm import languages, secrets
from siterank.session import work_folder


def test_long_texts_that_begin_like_secrets_are_scanned_quickly(spark):
    texts = ["-----BEGIN " + "RSA " * 250_000, "eyJ" * 300_000, "-----BEGIN EC PRIVATE KEY-----",
             "x eyJ" + ".".join(["abcdefghijkl"] * 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    started = time.monotonic()
    found = secrets.scan_versions(docs, work_folder(spark, "ledger")).collect()
    assert time.monotonic() - started < 90
    assert {r.doc_id: [s.kind for s in r.spans] for r in found} == {
        0: [], 1: [], 2: ["private_key"], 3: ["web_token"]}


def test_number_signs_are_no_letters(spark):
    weights = languages.train(np.zeros((4, languages.WINDOW), np.uint8), np.array([0, 1, 0, 1]), 2, steps=2)
    docs = spark.createDataFrame(list(enumerate(["\xbd", "\xb2 \u2460 7_", "a", None, ""])),
                                 "doc_id long, text string")
    found = languages.predict_languages(docs, ["de", "en"], weights).collect()
    assert [r.lang_pred == "und" for r in sorted(found, key=lambda r: r.doc_id)] == [True, True, False, True, True]


def test_many_copies_of_one_text_can_be_learned_from(spark):
    same = spark.range(9000).selectExpr("'one and the same text' as text", "'en' as lang")
    langs, _ = languages.learn_languages(same, sample=50)
    assert langs == ["en"]
    assert languages.learn_languages(same, sample=0) == ([], {})
