"""Hard negatives: for an anchor and a row of its label, the closest rows of other labels.

Scores are exact inner products of integer vectors, found by table look-up. Vectors are
stored as bit planes, eight components to a byte. For each anchor and group of eight
components a table holds the sum of every subset of the anchor's components, so one
byte of a plane gives the group's share at once; planes are then shifted and added.

Anchors are handled in portions of bounded size. A portion meets all stored blocks
twice: first to find the rows of its label with the highest scores, then to find the
other rows whose scores lie in the range that each of those allows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siterank.llm.vector_codes import usable_vectors
from siterank.session import work_folder

MAX_COMPONENT = 1 << 18  # after scaling; keeps scores below 2**50
BLOCK_ROWS = 4096  # a score and a place in the block share 64 bits
PORTION_BYTES = 1 << 24  # vectors of the anchors that are sent to all tasks at once
TABLE_ANCHORS = 64  # anchors whose tables are looked up together

_LOWEST = -(1 << 50)


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bits of integer vectors as (plane, group of eight, row); the last plane is the sign."""
    vectors = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % 8)))
    planes = int(np.abs(vectors).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((vectors >> plane & 1).astype(np.uint8), axis=1, bitorder="little").T
                     for plane in range(planes)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of all subsets of each eight components as (group, subset, anchor)."""
    groups = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).reshape(len(anchors), -1, 8)
    sums = np.zeros((groups.shape[1], 256, len(anchors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, None, :, bit].transpose(2, 1, 0)
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all rows with all anchors."""
    total = 0
    for number in reversed(range(len(planes))):
        shares = sum(sums[group].take(subsets, axis=0) for group, subsets in enumerate(planes[number]))
        total = -shares if number == len(planes) - 1 else 2 * total + shares
    return total


def _blocks(batches):
    for batch in batches:
        batch = batch.sort_by("id")
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(first, BLOCK_ROWS)
            vectors = rows.column("vector").flatten().to_numpy().reshape(rows.num_rows, -1)
            planes = bit_planes(vectors)
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [one(rows.column("id")), one(rows.column("label")), pa.array([len(planes)], pa.int32()),
                 pa.array([planes.tobytes()], pa.binary())], names=["ids", "labels", "planes", "bits"])


def _best_of_block(found: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
    """First ``k`` ids and scores of each anchor and range; excluded rows score below any range."""
    place = np.arange(len(ids))
    keys = np.sort(found.T * BLOCK_ROWS + (BLOCK_ROWS - 1 - place), axis=1)
    ends = np.stack([(keys < (top * BLOCK_ROWS + BLOCK_ROWS)[:, None]).sum(1) for top in high.T], 1)
    picked = ends[:, :, None] - 1 - np.arange(k)
    best = np.take_along_axis(keys[:, None, :], np.maximum(picked, 0), 2)
    best_scores = np.where((picked >= 0) & (best >= low[:, :, None] * BLOCK_ROWS),
                           best // BLOCK_ROWS, _LOWEST)
    return ids[BLOCK_ROWS - 1 - best % BLOCK_ROWS], best_scores


def _search(batches, anchors: pa.Table, same_label: bool, low: np.ndarray, high: np.ndarray, k: int):
    """For each anchor and range of scores, the first ``k`` rows of a task."""
    anchor_ids = anchors.column("id").to_numpy()
    vectors = np.array(anchors.column("vector").to_pylist(), np.int64)
    best_ids = np.zeros((*low.shape, k), np.int64)
    best = np.full(best_ids.shape, _LOWEST)
    for batch in batches:
        for row in range(batch.num_rows):
            ids = batch.column("ids")[row].values.to_numpy()
            labels = pd.factorize(np.array(anchors.column("label").to_pylist()
                                           + batch.column("labels")[row].values.to_pylist()))[0]
            own, labels = labels[:len(anchor_ids)], labels[len(anchor_ids):]
            planes = np.frombuffer(batch.column("bits")[row].as_py(), np.uint8).reshape(
                batch.column("planes")[row].as_py(), -1, len(ids))
            for first in range(0, len(anchor_ids), TABLE_ANCHORS):
                part = slice(first, first + TABLE_ANCHORS)
                found = scores(planes, subset_sums(vectors[part]))
                allowed = ((labels[:, None] == own[part]) == same_label) & (ids[:, None] != anchor_ids[part])
                new_ids, new = _best_of_block(np.where(allowed, found, _LOWEST - 1), ids, low[part],
                                              high[part], k)
                new_ids = np.concatenate([best_ids[part], new_ids], 2)
                new = np.concatenate([best[part], new], 2)
                order = np.lexsort((new_ids, -new), axis=2)[:, :, :k]
                best_ids[part] = np.take_along_axis(new_ids, order, 2)
                best[part] = np.take_along_axis(new, order, 2)
    anchor, interval, place = np.nonzero(best > _LOWEST)
    yield pa.RecordBatch.from_arrays(
        [pa.array(anchor, pa.int32()), pa.array(interval, pa.int32()),
         pa.array(best_ids[anchor, interval, place]), pa.array(best[anchor, interval, place])],
        names=["anchor", "interval", "id", "score"])


def _first_rows(blocks: DataFrame, k: int, **search) -> DataFrame:
    """The tasks' rows of :func:`_search` merged: ``anchor``, ``interval``, ``rank``, ``id``, ``score``."""
    order = Window.partitionBy("anchor", "interval").orderBy(F.desc("score"), "id")
    return blocks.mapInArrow(partial(_search, k=k, **search), "anchor int, interval int, id long, score long"
                             ).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: str, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor and each of its closest rows of the same label.

    Components become ``floor(scale * x)``; the score of a row is its inner product with
    the anchor. ``anchors`` is a condition on ``id``. The ``positives`` rows of the
    anchor's label with the highest scores are its positives. For each of them the
    ``negatives`` rows of other labels with the highest scores between ``low`` and ``high``
    percent of the positive's are returned: ``anchor_id``, ``positive_id``, ``rank`` (from
    1), ``negative_id``, ``positive_score`` and ``negative_score``. Equal scores are ordered
    by id; if there are fewer rows, all are taken.

    Rows with a null label take no part, nor do those that ``usable_vectors`` leaves out.
    Rows that share an id are compared each by itself, but never with an anchor of that
    id; as an anchor, the one with the smallest label and vector stands for them. Without
    anchors the result is empty.
    """
    spark = rows.sparkSession
    vectors = usable_vectors(rows.where(F.col(label_col).isNotNull()), id_col, label_col, vector_col,
                             scale, MAX_COMPONENT)
    label = vectors.schema["label"].dataType.simpleString()
    stored = work_folder(spark, "bit-planes")
    vectors.mapInArrow(_blocks, f"ids array<long>, labels array<{label}>, planes int, bits binary"
                       ).write.parquet(stored)
    blocks = spark.read.parquet(stored)
    asked = vectors.where(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "id", "row.*")
    size = asked.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    portions = -(-size["n"] * 8 * (size["width"] or 0) // PORTION_BYTES)
    out = work_folder(spark, "hard-negatives")
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")
    spark.createDataFrame([], schema).write.parquet(out)
    for portion in range(portions):
        mine = asked.where(F.pmod(F.xxhash64("id"), F.lit(portions)) == portion).orderBy("id").toArrow()
        every = np.full((mine.num_rows, 1), -_LOWEST - 1)
        near = _first_rows(blocks, positives, anchors=mine, same_label=True, low=-every, high=every).toArrow()
        anchor, place = near.column("anchor").to_numpy(), near.column("rank").to_numpy() - 1
        ids, best = np.zeros((2, mine.num_rows, positives), np.int64)
        ids[anchor, place], best[anchor, place] = near.column("id").to_numpy(), near.column("score").to_numpy()
        known = np.zeros(best.shape, bool)
        known[anchor, place] = True
        least = np.where(known, -(-low * best // 100), 0)
        most = np.where(known, high * best // 100, -1)
        pairs = spark.createDataFrame(pa.table({
            "anchor": anchor, "interval": pa.array(place, pa.int32()),
            "anchor_id": mine.column("id").to_numpy()[anchor], "positive_id": near.column("id"),
            "positive_score": near.column("score")}))
        found = _first_rows(blocks, negatives, anchors=mine, same_label=False, low=least, high=most)
        found.join(pairs, ["anchor", "interval"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)
