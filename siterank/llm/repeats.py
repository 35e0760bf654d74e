"""Removal of byte strings that repeat anywhere in a corpus, by a sparse suffix array.

Of every stretch of ``length`` bytes, the position whose 32 bytes have the
smallest hash is an *anchor*. Equal stretches have equal anchors, so only places
whose anchor occurs again can repeat. Their surroundings are gathered by anchor
and sorted into a suffix array. A stack scan over its common-prefix lengths
visits every interval of suffixes that share a prefix. Within an interval, the
suffixes' left extensions are compared: where they differ ends the repeat, and
all members, not just neighbours, learn how far they repeat to both sides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.llm.textbytes import byte_codes, mix, part_hashes, pieces, powers, unshift
from siterank.session import work_folder

GRAM = 32

# Surroundings that one task sorts at once, about 400 bytes each.
SHARD_ROWS = 150_000

# An anchor found more often than this is told apart by longer strings around it,
# so that its places spread over many tasks. Each place then has this many of them.
COMMON = 50_000
WIDER = 4

# Rows compared at once.
CHUNK = 50_000


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_codes(data) * powers(len(data)), out=sums[1:])
    n = len(data) - GRAM + 1
    return mix((sums[GRAM:] - sums[:-GRAM]) * unshift(n))


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each run of ``size`` values, from running minima of fixed blocks."""
    n = len(values)
    padded = np.full(-(-n // size) * size + size, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[size - 1:n + size - 1])


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors in joined texts."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = _gram_hashes(data)
    for i in range(GRAM):  # strings that run into the next text
        crossing = bounds[1:] - 1 - i
        hashes[crossing[(crossing >= 0) & (crossing < len(hashes))]] = np.iinfo(np.uint64).max
    size = length - GRAM + 1
    smallest = _sliding_min(hashes, size)
    # An anchor is the smallest of some window that holds it: the largest of their minima.
    largest = ~_sliding_min(~np.concatenate([np.zeros(size - 1, np.uint64), smallest]), size)
    found = np.flatnonzero((hashes == largest[:len(hashes)]) & (hashes < np.iinfo(np.uint64).max))
    return found, hashes[found]


def _all_anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("row").to_numpy()
        for first, data, bounds in pieces(batch.column("text")):
            place, hashes = anchors(data, bounds, length)
            text = np.searchsorted(bounds, place, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(rows[first + text]),
                 pa.array((place - bounds[text]).astype(np.int32))], names=["anchor", "row", "at"])


def _windows(data: np.ndarray, at: np.ndarray, gram: int, length: int) -> np.ndarray:
    """For each position, all bytes of the ``length``-byte strings that hold the ``gram`` bytes there.

    Two numbers follow: how many of the bytes before and after the position are the text's own.
    """
    reach = length - gram
    padded = np.concatenate([np.zeros(reach, np.uint8), data, np.zeros(length, np.uint8)])
    own = np.stack([np.minimum(at, reach), np.minimum(len(data) - at, length)], axis=1).astype(np.int32)
    return np.concatenate([np.lib.stride_tricks.sliding_window_view(padded, reach + length)[at],
                           own.view(np.uint8)], axis=1)


def _wider(data: np.ndarray, at: np.ndarray, length: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Longer strings around common anchors, such that each ``length``-byte string holds one.

    Returns their size, positions and hashes.
    """
    step = -(-(length - GRAM + 1) // WIDER)
    gram = length - step + 1
    starts = (at[:, None] - step * np.arange(WIDER)).ravel()
    starts = np.unique(starts[(starts >= 0) & (starts + gram <= len(data))])
    return gram, starts, part_hashes(data, starts, starts + gram).view(np.int64)


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows, sorted by their bytes, and each row's number among them."""
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0], kind="stable")
    new = np.ones(len(rows), bool)
    for i in range(1, len(rows), CHUNK):
        own = order[i - 1:i + CHUNK]
        new[i:i + CHUNK] = (rows[own[1:]] != rows[own[:-1]]).any(axis=1)
    number = np.empty(len(rows), np.int64)
    number[order] = np.cumsum(new) - 1
    return rows[order[new]], number


def _surroundings(batches: Iterator[pa.RecordBatch], length: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Bytes around the given anchors, packed into one compressed row per shard of hashes.

    Equal surroundings within a batch are packed once.
    """
    packer = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        parts = {}
        for row, text, found in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "found")),
                                    strict=True):
            data = np.frombuffer(text, np.uint8)
            at, anchor = (np.array([f[c] for f in found], np.int64) for c in ("at", "anchor"))
            common = np.array([f["common"] for f in found], bool)
            places = [(GRAM, at[~common], anchor[~common])]
            if common.any():
                places.append(_wider(data, at[common], length))
            for gram, starts, hashes in places:
                if len(starts):
                    keys = hashes.astype(">i8").view(np.uint8).reshape(-1, 8)
                    parts.setdefault(gram, []).append((
                        np.stack([hashes, np.full(len(starts), row), starts], axis=1),
                        np.concatenate([keys, _windows(data, starts, gram, length)], axis=1)))
        for gram, own in parts.items():
            meta, around = (np.concatenate(x) for x in zip(*own, strict=True))
            shard = mix(meta[:, 0].view(np.uint64)) % np.uint64(shards)
            for s in np.unique(shard):
                mine = shard == s
                different, number = _distinct(around[mine])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(s)], pa.int32()), pa.array([gram], pa.int32()),
                     pa.array([np.column_stack([meta[mine, 1:], number]).tobytes()]),
                     pa.array([packer.compress(different.tobytes())])],
                    names=["shard", "gram", "meta", "around"])


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each pair of rows."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def _intervals(shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Stack scan: first and last suffix and common length of every interval.

    ``shared[i]`` is the common prefix of suffixes ``i - 1`` and ``i``.
    """
    stack = [(0, 0)]
    for i, length in enumerate([*shared[1:].tolist(), 0], start=1):
        first = i - 1
        while stack[-1][1] > length:
            first, depth = stack.pop()
            yield first, i, depth
        if length >= least and stack[-1][1] < length:
            stack.append((first, length))


def _repeated(rows: pa.Table) -> pa.Table:
    """How far each anchor's surroundings repeat elsewhere, as ranges of its text."""
    length, gram = (rows.column(c)[0].as_py() for c in ("length", "gram"))
    reach = length - gram
    width = 8 + reach + length + 8
    unpack = zstandard.ZstdDecompressor()
    blocks, metas, before = [], [], 0
    for meta, around in zip(rows.column("meta"), rows.column("around"), strict=True):
        meta = np.frombuffer(meta.as_py(), np.int64).reshape(-1, 3) + [0, 0, before]
        blocks.append(np.frombuffer(unpack.decompress(around.as_py()), np.uint8).reshape(-1, width))
        metas.append(meta)
        before += len(blocks[-1])
    meta, around = np.concatenate(metas), np.concatenate(blocks)
    del blocks, metas
    # Sorted by hash, then by what follows, then by what precedes.
    around, number = _distinct(np.concatenate(
        [around[:, :8], around[:, 8 + reach:-8], around[:, 8:8 + reach], around[:, -8:]], axis=1))
    kind = number[meta[:, 2]]
    behind, ahead = np.ascontiguousarray(around[:, -8:]).view(np.int32).astype(np.int64).T
    right = around[:, 8:8 + length]
    shared = np.zeros(len(around), np.int64)
    for i in range(1, len(around), CHUNK):
        j = min(i + CHUNK, len(around))
        same = np.minimum(np.minimum(_common(right[i:j], right[i - 1:j - 1]), ahead[i:j]), ahead[i - 1:j - 1])
        shared[i:j] = np.where((around[i:j, :8] == around[i - 1:j - 1, :8]).all(axis=1), same, 0)
    left = np.ascontiguousarray(around[:, 8 + length:-8][:, ::-1])
    del around, right
    left_rank = np.zeros(len(left), np.int64)
    if reach:
        left_rank[np.argsort(left.view(f"S{reach}")[:, 0], kind="stable")] = np.arange(len(left))
    # Surroundings that occur twice repeat as a whole.
    whole = (np.bincount(kind, minlength=len(left)) > 1) & (behind + ahead >= length)
    to_left, to_right = np.where(whole, behind, -1), np.where(whole, ahead, 0)
    for first, last, depth in _intervals(shared, gram):
        members = first + np.argsort(left_rank[first:last])
        same = np.minimum(_common(left[members[1:]], left[members[:-1]]) if reach else 0,
                          np.minimum(behind[members[1:]], behind[members[:-1]]))
        widest = np.zeros(len(members), np.int64)
        widest[1:] = same
        widest[:-1] = np.maximum(widest[:-1], same)
        long = widest + depth >= length
        if long.any():
            members, widest = members[long], widest[long]
            to_left[members] = np.maximum(to_left[members], widest)
            to_right[members] = np.maximum(to_right[members], depth)
    found = to_left[kind] >= 0
    meta, kind = meta[found], kind[found]
    return pa.table({"row": meta[:, 0], "start": meta[:, 1] - to_left[kind],
                     "end": meta[:, 1] + to_right[kind]})


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the ranges out of each text."""
    for batch in batches:
        out = []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(),
                                strict=True):
            kept, done, spans = [], 0, 0
            last = -1
            for r in sorted(ranges, key=lambda r: r["start"]):
                if r["start"] > last:
                    kept.append(text[done:r["start"]])
                    spans += 1
                done = last = max(last, r["end"])
            kept = b"".join([*kept, text[done:]])
            out.append((len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array(c) for c in zip(*out, strict=True))] if out else
            [batch.column("row"), pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.string())],
            names=["row", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 200, common: int = COMMON) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    Texts are UTF-8 bytes; a repeat may lie in the same text and overlap itself.
    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept_sha256``, the digest of what is left.

    Null texts are empty. Repeated rows repeat each other and lose all bytes if
    they are long enough. Columns other than those named are not read. Rows are
    told apart by a 64-bit hash of id and text. Anchors found more than ``common``
    times are spread over many tasks; the result is the same for any value.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "repeats")
    store = lambda df, name: (df.write.parquet(f"{folder}/{name}"),
                              spark.read.parquet(f"{folder}/{name}"))[1]
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text).alias("row"), text.alias("text"))
    places = rows.select("row", "text").mapInArrow(
        partial(_all_anchors, length=length), "anchor long, row long, at int")
    again = places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select(
        "anchor", (F.col("n") > common).alias("common"))
    wanted = places.join(again, "anchor").groupBy("row").agg(
        F.collect_set(F.struct("anchor", "at", "common")).alias("found"))
    texts = store(rows.select("row", "text").join(wanted, "row"), "texts")
    number = F.size("found") + (WIDER - 1) * F.size(F.filter("found", lambda f: f["common"]))
    shards = (texts.agg(F.sum(number)).first()[0] or 0) // SHARD_ROWS + 1
    ranges = texts.mapInArrow(
        partial(_surroundings, length=length, shards=shards), "shard int, gram int, meta binary, around binary"
    ).withColumn("length", F.lit(length)).groupBy("shard", "gram").applyInArrow(
        _repeated, "row long, start long, end long")
    cut = texts.dropDuplicates(["row"]).select("row", "text").join(
        ranges.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("ranges")), "row"
    ).mapInArrow(_without, "row long, n_removed long, n_spans long, kept_sha256 string")
    return rows.select("id", "row", F.octet_length("text").cast("long").alias("n_bytes"),
                       F.sha2("text", 256).alias("whole")).join(cut, "row", "left").select(
        F.col("id").alias(id_col), "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"))
