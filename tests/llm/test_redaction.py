"""Secrets are cut from every row, whatever its id. All rows and secrets are made up."""

from __future__ import annotations

import corpus_pipeline


def test_rows_with_repeated_or_null_ids_lose_their_own_secrets(spark):
    rows = [(1, "token = abcdefgh12 end"), (1, "nothing to hide"), (1, "say password=hunter2hunter2"),
            (None, "api_key: 0123456789"), (None, None), (2, "token = abcdefgh12 end")]
    docs = spark.createDataFrame([(i, text, "en", "x", 0) for i, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.redact_secrets(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in found.collect()) == [
        (0, ""), (0, "[redacted]"), (1, "[redacted] end"), (1, "nothing to hide"), (1, "say [redacted]"),
        (2, "[redacted] end")]
