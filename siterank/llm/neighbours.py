"""Approximate nearest neighbours: inverted lists with an adaptive dimension scan.

Vectors are grouped into lists around centres. A query looks into its nearest
lists only. There, distances grow block by block over randomly rotated columns:
after each block a hypothesis test compares the partial distance with the
tenth-best so far, and candidates that will hardly come closer are given up.
What is left gets its exact distance on the original vectors.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors on the driver for finding centres; all vectors are indexed.
CENTRE_SAMPLE = 20_000
BLOCK = 16  # columns per step of the scan
CONFIDENCE = 2.5  # width of the test; larger gives up fewer candidates
CHUNK_ROWS = 4000  # a long list is spread over chunks of about so many vectors


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))[0]


def _centres(sample: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """Plain k-means; centres that lose all members stay where they were."""
    centres = sample[np.random.default_rng(3).choice(len(sample), min(n, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (np.sum(centres**2, 1) - 2 * sample @ centres.T).argmin(1)
        for k in np.unique(nearest):
            centres[k] = sample[nearest == k].mean(0)
    return centres


def _lists(batches, centres: np.ndarray, probes: int):
    """One row per vector and each of its ``probes`` nearest lists."""
    for batch in batches:
        vectors = np.array(batch.column("vector").to_pylist(), float).reshape(batch.num_rows, -1)
        if not batch.num_rows:
            continue
        far = np.sum(centres**2, 1) - 2 * vectors @ centres.T
        lists = np.argsort(far, axis=1, kind="stable")[:, :probes]
        rows = pa.array(np.repeat(np.arange(batch.num_rows), lists.shape[1]))
        yield pa.RecordBatch.from_arrays(
            [*(column.take(rows) for column in batch.columns), pa.array(lists.ravel(), pa.int32())],
            names=[*batch.schema.names, "list"])


def _scan(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest rows of one chunk for each query."""
    read = lambda table: np.array(table.column("vector").to_pylist(), float)
    out = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and rows.num_rows:
        ids, vectors = rows.column("id").to_numpy(), read(rows)
        turn = _rotation(vectors.shape[1])
        turned, size = vectors @ turn, vectors.shape[1]
        for query_id, query in zip(queries.column("id").to_pylist(), read(queries), strict=True):
            place = query @ turn
            alive = np.flatnonzero(ids != query_id)
            first = alive[:4 * k]
            known = np.sort(np.sum((turned[first] - place) ** 2, 1))
            limit = known[k - 1] if len(known) >= k else np.inf
            partial_sum = np.zeros(len(alive))
            for start in range(0, size, BLOCK):
                end = min(start + BLOCK, size)
                partial_sum += np.sum((turned[alive, start:end] - place[start:end]) ** 2, 1)
                slack = (1 + CONFIDENCE / np.sqrt(end)) ** 2 if end < size else 1 + 1e-9
                keep = partial_sum * size / end <= limit * slack + 1e-12
                alive, partial_sum = alive[keep], partial_sum[keep]
            exact = np.sqrt(np.sum((vectors[alive] - query) ** 2, 1))
            best = np.lexsort((ids[alive], exact))[:k]
            out["query_id"] += [query_id] * len(best)
            out["vec_id"] += ids[alive][best].tolist()
            out["score"] += exact[best].tolist()
    return pa.table({"query_id": pa.array(out["query_id"], pa.int64()),
                     "vec_id": pa.array(out["vec_id"], pa.int64()),
                     "score": pa.array(out["score"], pa.float64())})


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id",
            vector_col: str = "embedding", k: int = 10, probe_share: float = 0.8) -> DataFrame:
    """For each query, its ``k`` nearest vectors by Euclidean distance, itself left out.

    Both tables have an integer id and an array of numbers. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the distance in double
    precision; equal distances are ordered by id. ``probe_share`` is the share of
    lists that a query looks into; vectors without clusters need many.

    Null ids take no part, nor do vectors that are null, zero, hold a null, NaN or
    infinite component, or are shorter or longer than most. Repeated ids are
    searched like others. Without any usable vector the result is empty.
    """
    number = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = lambda df: df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where(F.col("id").isNotNull() & F.col("vector").isNotNull()
            & ~F.exists("vector", number) & F.exists("vector", lambda x: x != 0))
    rows, asked = usable(vectors), usable(queries)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(
        F.desc("count"), "size").limit(1).collect()
    empty = "query_id long, rank int, vec_id long, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], empty)
    size, n = sizes[0]["size"], sizes[0]["count"]
    rows, asked = rows.where(F.size("vector") == size), asked.where(F.size("vector") == size)
    share = int(1e6 * min(1.0, CENTRE_SAMPLE / n))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).select("vector").toArrow()
    sample = np.array(sample.column("vector").to_pylist(), float).reshape(-1, size)
    if not len(sample):
        sample = np.zeros((1, size))
    centres = _centres(sample, max(1, int(np.sqrt(n) / 4)))
    probes = max(1, round(probe_share * len(centres)))
    listed = rows.mapInArrow(partial(_lists, centres=centres, probes=1),
                             "id long, vector array<double>, list int")
    chunks = listed.groupBy("list").agg(F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("chunks"))
    placed = listed.join(F.broadcast(chunks), "list").select(
        "id", "vector", "list", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int").alias("chunk"))
    sent = asked.mapInArrow(partial(_lists, centres=centres, probes=probes),
                            "id long, vector array<double>, list int").join(
        F.broadcast(chunks), "list").select(
        "id", "vector", "list", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    found = sent.groupBy("list", "chunk").cogroup(placed.groupBy("list", "chunk")).applyInArrow(
        lambda a, b: _scan(a, b, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
