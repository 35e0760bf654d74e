"""What each stage keeps and changes, whatever the ids. All texts are made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, blob string"


def documents(spark, rows):
    return spark.createDataFrame(
        [(i, text, lang, "web", len(text or ""), "f", "b") for i, text, lang in rows], SCHEMA).coalesce(1)


def kept(found):
    assert found.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    rows = found.collect()
    assert all((r.found, r.blob, r.source) == ("f", "b", "web") for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_one_of_each_group_stays_with_null_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(100))
    near, other = text + " tail", " ".join(f"v{i}" for i in range(100))
    rows = [(None, text), (7, near), (7, near), (3, text), (7, other), (None, None), (5, ""),
            (None, "alone in the world today"), (None, "alone in the world today")]
    found = corpus_pipeline.keep_one_of_each(spark, documents(spark, [(*r, "en") for r in rows]), "")
    assert kept(found) == sorted(
        [(3, text), (7, other), (None, None), (5, ""), (None, "alone in the world today")], key=str)


def test_texts_are_not_shuffled_to_keep_one_of_each(spark):
    found = corpus_pipeline.keep_one_of_each(
        spark, documents(spark, [(i, f"text number {i}", "en") for i in range(9)]), "")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan.split("BroadcastExchange")[0]


def test_rows_are_kept_by_number_across_partitions_and_blocks(spark):
    numbered = spark.range(0, 100_000, 1, 3).select(
        F.monotonically_increasing_id().alias(corpus_pipeline.ROW), "id")
    wanted = numbered.where("id % 7 = 3 or id in (0, 32768, 32769, 99999)")
    found = corpus_pipeline._only_rows(numbered, wanted.select(corpus_pipeline.ROW))
    ids = lambda df: sorted(r.id for r in df.collect())
    assert ids(found) == ids(wanted)


def test_only_texts_with_secrets_are_shuffled_to_redact_them(spark, monkeypatch):
    # The passwords are made up for the test.
    rows = [(1, "so password=abcdefgh12 it is"), (1, "a clean text"), (None, "token: zyxwvuts98"),
            (None, "token: zyxwvuts98"), (2, None), (3, "")]
    docs = documents(spark, [(*r, "en") for r in rows])
    joins = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(joins)
    spark.conf.set(joins, "-1")
    try:
        found = corpus_pipeline.redact_secrets(spark, docs, "")
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(joins, before)
    assert "SortMergeJoin" not in plan.split("BroadcastExchange")[0]
    expected = sorted([(1, "so [redacted] it is"), (1, "a clean text"), (None, "[redacted]"),
                       (None, "[redacted]"), (2, None), (3, "")], key=str)
    assert kept(found) == expected
    # With a single bit, texts without secrets meet the findings too.
    monkeypatch.setattr(corpus_pipeline, "SECRET_MARKS", 1)
    assert kept(corpus_pipeline.redact_secrets(spark, docs, "")) == expected


def test_only_texts_with_benchmark_passages_go(spark, tmp_path):
    passage = " ".join(f"q{i}" for i in range(12))
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"so {passage} end"), (1, "a clean text"), (None, passage), (None, "clean too"), (2, None)]
    found = corpus_pipeline.drop_benchmark_copies(
        spark, documents(spark, [(*r, "en") for r in rows]), str(tmp_path))
    assert kept(found) == sorted([(1, "a clean text"), (None, "clean too"), (2, None)], key=str)


def test_languages_are_corrected_and_completed(spark):
    english = [(i, f"the number {i} house stands by the river and the old mill", "en") for i in range(150)]
    greek = [(200 + i, f"το σπίτι {i} είναι δίπλα στο ποτάμι και τον μύλο", "el") for i in range(150)]
    odd = [(900, "the river and the old house by the mill", None), (901, "12 34 !", "en"), (902, None, "en"),
           (903, "το ποτάμι και το σπίτι είναι δίπλα στον μύλο", "en")]
    found = corpus_pipeline.keep_languages(spark, documents(spark, english + greek + odd), "")
    langs = {r.doc_id: r.lang for r in found.collect()}
    assert len(langs) == 302 and (langs[900], langs[903]) == ("en", "el")
    unlabelled = documents(spark, [(1, "a text", None), (2, None, None)])
    assert corpus_pipeline.keep_languages(spark, unlabelled, "").count() == 2


def test_only_texts_are_given_to_the_language_model_and_once(spark, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline.languages, "learn_languages", lambda docs: (["en"], {}))
    docs = spark.createDataFrame([(1, "a text", "en")], "doc_id long, text string, lang string")
    corpus_pipeline.keep_languages(spark, docs, "").explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"ArrowEvalPython \[predict\([^,\]]*text[^,\]]*\)#\d+\]", plan)) == 1
    assert "MapInArrow" not in plan
