"""Secrets, licences, benchmark passages and chats against small restatements.

All texts, keys and chat turns are made up for the tests.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from siterank.llm import chat, decontaminate, licenses, secrets
from siterank.session import work_folder

KEY = "AKIA" + "A1B2C3D4E5F6"


def docs(spark, *texts):
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string")


def test_secrets_have_code_point_spans_and_are_scanned_once(spark):
    texts = (f"é😀 token = 'abcdefgh1' {KEY}", None, "", "secret: short", "a" * 32 + " x " + "b" * 40,
             f"é😀 token = 'abcdefgh1' {KEY}", "x password=" + "c9" * 20)
    ledger = work_folder(spark, "test-ledger")
    found = {r.doc_id: [tuple(s) for s in r.spans]
             for r in secrets.scan_versions(docs(spark, *texts), ledger).collect()}
    assert [texts[0][a:b] for _, a, b in found[0]] == ["token = 'abcdefgh1", KEY]
    assert found[0] == found[5] and found[1] == found[2] == found[3] == []
    assert found[4] == [("hex", 0, 32), ("hex", 35, 75)]
    assert found[6] == [("assign", 2, 51), ("hex", 11, 51)]
    stored = spark.read.parquet(ledger).count()
    assert stored == 5  # one row per distinct text, null being empty
    secrets.scan_versions(docs(spark, *texts), ledger).count()
    assert spark.read.parquet(ledger).count() == stored
    changed = (secrets.Rule("hex", "[0-9a-f]{36,}", version=2),)
    again = secrets.scan_versions(docs(spark, *texts), ledger, rules=changed).where("doc_id = 4").first()
    assert [tuple(s) for s in again.spans] == [("hex", 35, 75)]


def test_redaction_merges_overlapping_spans(spark):
    found = secrets.scan_versions(docs(spark, "x password=" + "c9" * 20 + " y"),
                                  work_folder(spark, "test-ledger"))
    joined = found.join(docs(spark, "x password=" + "c9" * 20 + " y"), "doc_id")
    assert joined.select(secrets.redact(F.col("text"), F.col("spans"))).first()[0] == "x [redacted] y"


def test_licence_phrases(spark):
    texts = ("All Rights reserved. CC-BY cc by", None, "", "general public", "cc by cc by",
             "the General Public License, all rights reserved")
    rows = {r.doc_id: r for r in licenses.license_notices(docs(spark, *texts)).collect()}
    assert [rows[i].n_base for i in range(6)] == [3, 0, 0, 0, 2, 2]
    assert (rows[0].first_word, rows[0].last_word, rows[0].n_words) == (0, 5, 7)
    assert rows[5].base_labels == "gpl,reserved" and rows[1].first_word is None
    assert rows[1].score == 0 and rows[4].score == 1


def check_passages(spark, texts, items):
    """Compare with a search of every window of every item."""
    table = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in decontaminate.contamination(
        docs(spark, *texts), table).collect()}

    split = lambda t: re.findall(r"[a-z0-9]+", (t or "").lower())
    for i, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for name, entry in items:
            entry = split(entry)
            size = min(10, len(entry))
            for a in range(len(entry) - size + 1 if entry else 0):
                for b in range(len(words) - size + 1):
                    if words[b:b + size] == entry[a:a + size]:
                        hit |= set(range(b, b + size))
                        names.add(name or "")
        assert got[i] == (len(hit), sorted(names)), text


def test_benchmark_passages_match_a_window_search(spark):
    item = " ".join(f"w{i}" for i in range(30))
    texts = ("a b " + " ".join(f"W{i}" for i in range(5, 15)) + " c", "x " + " ".join(f"w{i}" for i in range(9)),
             None, "", "red Apple! pie", item + " " + item, "same " * 40)
    items = [("1", item), (None, "apple pie"), ("3", None), ("4", "same " * 12)]
    check_passages(spark, texts, items)


def test_items_that_share_passages_are_all_named(spark):
    pick = random.Random(5)
    words = lambda n: " ".join(pick.choices("abc", weights=[8, 1, 1], k=n))
    shared = words(14)
    items = [(str(i), f"{words(3)} {shared} {words(i)}") for i in range(6)] + [
        ("s1", "b a b"), ("s2", "b a b"), ("s3", "a"), ("s4", "c c")]
    check_passages(spark, [f"{words(20)} {shared} {words(20)}" for _ in range(12)] + ["b c b", "c"], items)


def test_events_fold_into_messages_that_can_be_read_back(spark):
    events = [
        (1, "a", 1, "message", "user", "He"), (1, "a", 2, "delta", "user", "llo </turn>\n<\\turn>"),
        (1, "b", 3, "message", "assistant", "bad"), (1, "b", 4, "regenerate", "assistant", None),
        (1, "b", 5, "delta", "assistant", "good <text>"), (1, "a", 9, "edit", "user", "Bye </turn>\n\\"),
        (2, "a", None, None, None, None),
    ]
    table = spark.createDataFrame(
        events, "conv_id long, message_id string, seq long, kind string, role string, text string")
    rows = {r.conv_id: r for r in chat.render(chat.final_messages(table)).select(
        "conv_id", chat.read_turns(chat.formatted(F.col("segments"))).alias("turns"),
        chat.trained_text(F.col("segments")).alias("loss")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [
        ("user", "Bye </turn>\n\\"), ("assistant", "good <text>")]
    assert rows[1].loss == "good <text>"
    assert [tuple(t) for t in rows[2].turns] == [("", "")] and rows[2].loss == ""


def test_empty_tables(spark):
    none = docs(spark, "x").limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    assert secrets.scan_versions(none, work_folder(spark, "test-ledger")).count() == 0
    assert licenses.license_notices(none).count() == 0
    assert decontaminate.contamination(docs(spark, "a b"), items).first().n_hit == 0
