"""A bigram language model whose counts live in a log-frequency Bloom filter.

A gram seen ``c`` times is stored with the levels 0 to log2(c), rounded down. To
read a count, levels are probed in order until one is missing. Counts are
summed in shards spread over the cluster; each shard makes its own segment of
the filter. Texts send their distinct grams to the shards and get the levels
back, so the filter grows with the training texts and no task holds more than
a segment. A word's probability after another is smoothed towards its overall one.

Beside the model's score stands an exact one that only uses word counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.llm.textbytes import mix, pieces, word_hashes
from siterank.session import work_folder

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)

# At most so many words have their exact counts sent to every task.
FREQUENT_WORDS = 1_000_000

# Bits per stored level and hash functions: about 1 % of absent levels seem present.
BITS_PER_ENTRY, PROBES = 10, 4

# Training tokens per shard; with more of them there are more shards, not larger ones.
SHARD_TOKENS = 2_000_000

# The overall probability of a word weighs as much as so many sightings of the
# word before it.
PRIOR = 1000


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and the texts' bounds in them."""
    words, at = word_hashes(data, bounds)
    found = np.insert(words, at[1:], END)
    return found, at + np.arange(len(at))


def bigrams(found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of each token together with the one before it in its text."""
    before = np.empty_like(found)
    before[1:] = found[:-1]
    before[at[:-1]] = START
    return mix(before * np.uint64(3) + mix(found))


def _shard(grams: np.ndarray, shards: int) -> np.ndarray:
    return ((grams >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [tokens(data, bounds)[0] for _, data, bounds in pieces(batch.column("text"))]
        if found:
            words, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _by_shard(grams: np.ndarray, shards: int) -> Iterator[tuple[int, slice, bytes]]:
    """Cut sorted grams into shards, which keep the low 40 bits: enough to tell theirs apart."""
    cuts = np.searchsorted(_shard(grams, shards), np.arange(shards + 1))
    low = np.ascontiguousarray(grams.view(np.uint8).reshape(-1, 8)[:, :5])
    for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if b > a:
            yield shard, slice(a, b), low[a:b].tobytes()


def _unpacked(grams: pa.ChunkedArray) -> np.ndarray:
    packed = np.frombuffer(b"".join(grams.to_pylist()), np.uint8).reshape(-1, 5)
    low = np.zeros((len(packed), 8), np.uint8)
    low[:, :5] = packed
    return low.view(np.uint64)[:, 0]


@dataclass
class Model:
    """What is sent to every task; its size is bounded by ``FREQUENT_WORDS``."""

    words: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    texts: int

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        """Exact counts of frequent words, -1 for others."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], -1)


def _stored_grams(found: np.ndarray, at: np.ndarray, model: Model) -> np.ndarray:
    """What the filter is for: bigrams, and words without an exact count."""
    words, place = np.unique(found, return_inverse=True)
    return np.concatenate([found[(model.word_counts(words) < 0)[place]], bigrams(found, at)])


def _packed_grams(batches: Iterator[pa.RecordBatch], shards: int,
                  shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """Counted grams of each batch, packed into one row per shard."""
    for batch in batches:
        found = [_stored_grams(*tokens(data, bounds), shared.value)
                 for _, data, bounds in pieces(batch.column("text"))]
        if not found:
            continue
        grams, counts = np.unique(np.concatenate(found), return_counts=True)
        counts = counts.astype(np.uint32)
        rows = [(shard, low, counts[part].tobytes()) for shard, part, low in _by_shard(grams, shards)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)],
            names=["shard", "grams", "counts"])


def _places(low: np.ndarray, level: np.ndarray | int, bits: int) -> Iterator[np.ndarray]:
    seed = mix(low + (np.uint64(1) << np.uint64(50)) * np.asarray(level, np.uint64))
    step = (seed >> np.uint64(32)) | np.uint64(1)
    for i in range(PROBES):
        yield (seed + step * np.uint64(i)) % np.uint64(bits)


def _segment(rows: pa.Table) -> pa.Table:
    """Sum one shard's counts and store them as levels in its part of the filter."""
    grams, place = np.unique(_unpacked(rows.column("grams")), return_inverse=True)
    counts = np.bincount(place, np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.uint32))
    top = np.log2(counts).astype(int)
    bits = int(max(BITS_PER_ENTRY * (top + 1).sum(), 64))
    filled = np.zeros(bits, bool)
    for level in range(top.max() + 1):
        for places in _places(grams[top >= level], level, bits):
            filled[places] = True
    return pa.table({"shard": rows.column("shard")[:1], "bits": pa.array([bits], pa.int64()),
                     "filter": pa.array([np.packbits(filled).tobytes()], pa.binary())})


def _text_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per piece of a few megabytes: its ids, joined texts (compressed) and text bounds."""
    for batch in batches:
        for first, data, bounds in pieces(batch.column("text")):
            ids = batch.column("id").slice(first, len(bounds) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 pa.array([pa.compress(data.tobytes(), "zstd", asbytes=True)]),
                 pa.array([bounds.astype(np.int64).tobytes()])], names=["ids", "texts", "bounds"])


def _piece_tokens(texts: pa.Scalar, bounds: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.frombuffer(bounds.as_buffer(), np.int64)
    data = pa.decompress(texts.as_buffer(), int(bounds[-1]), "zstd")
    return tokens(np.frombuffer(data, np.uint8), bounds)


def _questions(batches: Iterator[pa.RecordBatch], shards: int,
               shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """Distinct grams of each piece, packed into one row per shard."""
    for batch in batches:
        for piece, *stored in zip(*(batch.column(c) for c in ("piece", "texts", "bounds")), strict=True):
            grams = np.unique(_stored_grams(*_piece_tokens(*stored), shared.value))
            rows = [(piece.as_py(), shard, low) for shard, _, low in _by_shard(grams, shards)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.binary()), strict=True)],
                names=["piece", "shard", "grams"])


def _answers(asked: pa.Table, segment: pa.Table) -> pa.Table:
    """How many levels of each gram a shard holds: probe them in order until one is missing."""
    low = _unpacked(asked.column("grams"))
    levels = np.zeros(len(low), np.uint8)
    alive = np.arange(len(low) if segment.num_rows else 0)
    if len(alive):
        bits = segment.column("bits")[0].as_py()
        packed = np.frombuffer(segment.column("filter")[0].as_buffer(), np.uint8)
    level = 0
    while len(alive):
        present = np.ones(len(alive), bool)
        for places in _places(low[alive], level, bits):
            bit = (np.uint64(7) - (places & np.uint64(7))).astype(np.uint8)
            present &= (packed[places >> np.uint64(3)] >> bit) & 1 == 1
        alive = alive[present]
        level += 1
        levels[alive] = level
    ends = np.cumsum([len(x) // 5 for x in asked.column("grams").to_pylist()], dtype=np.int64)
    parts = [levels[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=False)]
    return pa.table({"piece": asked.column("piece"), "shard": asked.column("shard"),
                     "levels": pa.array(parts, pa.binary())})


def _score(piece: pa.Table, answers: pa.Table, model: Model) -> pa.Table:
    """Score the texts of one piece with the levels that the shards found for its grams."""
    room = model.total + model.distinct + 1
    found, at = _piece_tokens(piece.column("texts")[0], piece.column("bounds")[0])
    parts = answers.sort_by("shard").column("levels").to_pylist()
    levels = np.frombuffer(b"".join(parts), np.uint8).astype(float)
    # The middle of the counts that share a top level.
    middle = np.where(levels > 0, 1.5 * 2.0 ** (levels - 1) - 0.5, 0)
    grams = np.unique(_stored_grams(found, at, model))
    stored = lambda values: middle[np.searchsorted(grams, values)]
    words, place = np.unique(found, return_inverse=True)
    exact = model.word_counts(words)
    counts = exact[place]
    base = (np.maximum(counts, 0) + 1) / room
    estimates = exact.astype(float)
    estimates[exact < 0] = stored(words[exact < 0])
    estimates = estimates[place]
    single = (estimates + 1) / room
    before = np.concatenate([[0], estimates[:-1]])
    before[at[:-1]] = model.texts
    pair = np.minimum(stored(bigrams(found, at)), before)
    chance = (pair + PRIOR * single) / (before + PRIOR)
    sums = lambda values: np.add.reduceat(values, at[:-1])
    rare = np.flatnonzero(counts < 0)
    unknown = pa.LargeListArray.from_arrays(
        np.searchsorted(rare, at), pa.array(found[rare].view(np.int64))).cast(pa.list_(pa.int64()))
    return pa.table({
        "id": piece.column("ids")[0].values, "n_tokens": np.diff(at),
        "n_known": sums((counts > 0).astype(np.int64)), "base_score": sums(np.log10(base)),
        "score": sums(np.log10(chance)), "rare": unknown})


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Learn from the rows where ``training`` holds and score every row's text.

    Words are separated by white space, A-Z lower-cased; one end token follows.
    Returns the id, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 of add-one word probabilities, from
    exact counts) and ``score`` (log10 probability under the bigram model).

    Null texts are empty and hold just the end token. Without training rows
    every word is unknown. Repeated rows and null ids are scored like others;
    columns other than those named are not read.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "ngrams")
    store = lambda df, name: (df.write.parquet(f"{folder}/{name}"),
                              spark.read.parquet(f"{folder}/{name}"))[1]
    trained = docs.where(training).select(F.col(text_col).cast("string").alias("text"))
    counts = store(trained.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")), "words")
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("level")).agg(
        F.count("*").alias("words"), F.sum("n").alias("tokens")).orderBy(F.desc("level")).collect()
    least, sent = 2**64 - 1, 0
    for row in sizes:
        sent += row.words
        if sent > FREQUENT_WORDS:
            break
        least = 2**row.level
    frequent = counts.where(F.col("n") >= F.lit(float(least))).orderBy("word").toArrow()
    words = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    occurrences = frequent.column("n").to_numpy()
    total = sum(row.tokens for row in sizes)
    shards = max(trained.rdd.getNumPartitions(), total // SHARD_TOKENS, 1)
    shared = spark.sparkContext.broadcast(Model(
        words[order], occurrences[order], total, sum(row.words for row in sizes),
        int(occurrences[words == END].sum())))
    segments = store(
        trained.mapInArrow(partial(_packed_grams, shards=shards, shared=shared),
                           "shard int, grams binary, counts binary")
        .groupBy("shard").applyInArrow(_segment, "shard int, bits long, filter binary"), "segments")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    parts = store(texts.mapInArrow(
        _text_pieces, f"ids array<{kind}>, texts binary, bounds binary",
    ).withColumn("piece", F.monotonically_increasing_id()), "texts")
    answers = parts.select("piece", "texts", "bounds").mapInArrow(
        partial(_questions, shards=shards, shared=shared), "piece long, shard int, grams binary",
    ).groupBy("shard").cogroup(segments.groupBy("shard")).applyInArrow(
        _answers, "piece long, shard int, levels binary")
    scored = store(parts.groupBy("piece").cogroup(answers.groupBy("piece")).applyInArrow(
        lambda piece, found: _score(piece, found, shared.value),
        f"id {kind}, n_tokens long, n_known long, base_score double, score double, rare array<long>",
    ).withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(
        counts.where(F.col("n") < F.lit(float(least))), "word"
    ).groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("n"))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("n_known") + F.coalesce("n", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")
