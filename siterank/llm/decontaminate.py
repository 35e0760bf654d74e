"""Benchmark passages inside training documents, found by winnowed fingerprints.

Winnowing keeps the smallest hash of every run of consecutive k-grams. Two
texts that share ``window`` consecutive words share all k-grams in them, and so
at least one kept hash: no shared passage of that length can be missed. Each
common hash is then extended word by word, so a hash collision adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.llm.words import ROW_KEY, aligned, with_row_key, word_count, words
from siterank.session import bounded

WINDOW = 10
GRAM = 5

# Benchmarks are curated lists. Larger ones are joined by a shuffle on the hash.
MAX_BROADCAST_FINGERPRINTS = 500_000


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once although ``body`` uses it often."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fingerprints(tokens: Column, window: int = WINDOW, gram: int = GRAM) -> Column:
    """Per word, the hash of the k-gram it begins if that is kept, else null.

    A k-gram is kept if it is the smallest of some window, ties included. K-grams
    cut off by the end of the text take part too; they only add to what is kept.
    """
    per_window = window - gram + 1
    hashes = F.transform(tokens, lambda word: F.xxhash64(word))
    ahead = lambda values, i, n: [F.get(values, i + j) for j in range(n)]
    grams = lambda hashes: F.transform(
        hashes, lambda _, i: F.xxhash64(*ahead(hashes, i, gram)))
    smallest = lambda grams: F.transform(
        grams, lambda _, i: F.least(*ahead(grams, i, per_window)))
    kept = lambda grams: _bind(smallest(grams), lambda smallest: F.transform(
        grams, lambda x, i: F.when(
            x == F.greatest(*ahead(smallest, i - per_window + 1, per_window)), x)))
    return _bind(_bind(hashes, grams), kept)


def _prints(tokens: DataFrame, keep: list[str], window: int, gram: int) -> DataFrame:
    """One row per kept k-gram: ``hash``, its place ``pos``, and the text's ``words``.

    The hashes are a column before they are exploded: only then does Spark
    compile the explode and the join after it into one loop, in which the words
    are read for matches alone and not copied for every row.
    """
    kept = fingerprints(F.col("words"), window, gram).alias("kept")
    return tokens.select(*keep, "words", kept).select(
        *keep, "words", F.posexplode_outer("kept").alias("pos", "hash")
    ).where(F.col("hash").isNotNull())


def _surroundings(pos: Column, window: int, gram: int) -> tuple[Column, Column]:
    """Words around the k-gram at ``pos`` that a window holding it can cover; how many lead it."""
    before = F.least(pos, F.lit(window - gram))
    return F.slice("words", pos - before + 1, before + window), before


def _matched_ranges(docs: DataFrame, items: DataFrame, window: int, gram: int) -> DataFrame:
    """Word ranges of documents that equal at least ``window`` words of items."""
    around, before = _surroundings(F.col("pos"), window, gram)
    item_prints = _prints(items, ["item_id"], window, gram).select(
        "item_id", "hash", around.alias("item_words"), before.alias("item_before"),
    ).groupBy("hash", "item_words", "item_before").agg(F.collect_set("item_id").alias("item_ids"))
    item_prints = bounded(item_prints, MAX_BROADCAST_FINGERPRINTS)
    hits = _prints(docs, ROW_KEY, window, gram).join(item_prints, "hash").select(
        *ROW_KEY, "item_ids", "pos", "item_words", "item_before",
        around.alias("doc_words"), before.alias("doc_before"),
    )
    # How far a common window may begin before the k-gram: each such pair of slices is compared.
    same = lambda back: (
        (back <= F.least("doc_before", "item_before"))
        & (F.slice("doc_words", F.col("doc_before") - back + 1, window)
           == F.slice("item_words", F.col("item_before") - back + 1, window))
        & (F.size("doc_words") - F.col("doc_before") + back >= window)
    )
    backs = F.filter(F.sequence(F.lit(0), F.lit(window - gram)), same)
    return hits.select(*ROW_KEY, "item_ids", "pos", F.explode_outer(backs).alias("back")).where(
        F.col("back").isNotNull()
    ).select(
        *ROW_KEY, "item_ids", (F.col("pos") - F.col("back")).alias("first"),
        (F.col("pos") - F.col("back") + window - 1).alias("last"),
    )


def _short_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Places of items too short for a fingerprint: looked up by their longest word."""
    longest = F.array_max(
        F.transform("words", lambda w, i: F.struct(F.length(w).alias("n"), (-i).alias("at")))
    )
    texts = items.groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
    postings = texts.withColumn("at", -longest["at"]).select(
        F.get("words", F.col("at")).alias("word"), F.col("at").alias("offset"),
        F.col("words").alias("phrase"), F.lit(0).alias("phrase_offset"),
        F.size("words").alias("n"), "item_ids",
    )
    return aligned(docs, bounded(postings, MAX_BROADCAST_FINGERPRINTS)).select(
        *ROW_KEY, "item_ids", F.col("start").alias("first"),
        (F.col("start") + F.col("n") - 1).alias("last"),
    )


def _covered(ranges: Column) -> Column:
    """How many words lie in any of the ranges ``first`` to ``last``."""
    added = lambda done, r: F.greatest(
        F.lit(0), r["last"] - F.greatest(r["first"], done["next"]) + 1)
    return F.aggregate(
        F.array_sort(ranges), F.struct(F.lit(0).alias("n"), F.lit(0).alias("next")),
        lambda done, r: F.struct((done["n"] + added(done, r)).alias("n"),
                                 F.greatest(done["next"], r["last"] + 1).alias("next")),
        lambda done: done["n"].cast("long"))


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW,
                  gram: int = GRAM) -> DataFrame:
    """Per document row, the words that stand in a passage shared with an item.

    A passage is ``window`` consecutive words of an item, or a whole item of
    fewer words. Returns the id, ``n_words``, ``n_hit`` (words inside any
    passage) and ``items`` (ids, sorted as strings, of the items found).

    Null texts are empty and match nothing; items without words are ignored;
    a null item id counts as an empty string; repeated rows are judged one by
    one; columns other than those named are not read.
    """
    keyed = with_row_key(docs, id_col, text_col).withColumn("words", words(F.col("text")))
    tokens = keyed.select(*ROW_KEY, "words")
    item_tokens = items.select(
        F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("item_id"),
        words(F.col(item_text_col)).alias("words"),
    ).distinct()
    ranges = _matched_ranges(tokens, item_tokens, window, gram)
    short = item_tokens.where(F.size("words").between(1, window - 1))
    if not short.isEmpty():
        ranges = ranges.unionByName(_short_items(tokens, short))
    found = ranges.groupBy(*ROW_KEY).agg(
        _covered(F.collect_set(F.struct("first", "last"))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("items"),
    )
    return keyed.select(F.col("id").alias(id_col), *ROW_KEY,
                        word_count(F.col("text")).alias("n_words")).join(
        found, ROW_KEY, "left"
    ).select(
        id_col, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
