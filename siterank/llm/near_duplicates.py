"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

One hash function gives every shingle a number; a text's sketch is its ``k``
smallest. Sketches of similar sets agree over stretches, so the inverted lists
hold *runs* of values that follow each other: texts in one list are candidates.
The union of two sketches estimates their similarity, and what passes is
confirmed on the full sets.

Similar texts share several runs. If they share at least ``t``, one of these is
left when each text gives up its ``t - 1`` most common runs. That removes the
long lists that common lines and phrases would make, and loses no candidate.

Lists are never expanded into all pairs of similar texts. Texts with equal sets
are one class from the start. Then each class is compared with the most central
one that shares runs with it: copies that were edited in different places are
closer to their common source than to each other. Centres have centres too, and
all classes that hang together in this way are a *family*. What the links to centres
leave apart in a family is compared in blocks, which return links only. Pairs of
classes from different families are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siterank.llm.components import connected_components
from siterank.llm.textbytes import mix, pieces, powers, word_hashes
from siterank.session import work_folder

SKETCH = 128

# Sketches are stored as signed numbers; with this bit flipped they keep their order.
TOP_BIT = np.uint64(1 << 63)

# Sets of at most SMALL shingles use runs of 2 values, those of at least MEDIUM
# runs of 4. Of n shingles in either set at similarity 0.8, similar small sets
# share at least 0.6 n - 1 runs of 2 or 0.2 n - 3 runs of 4. Sketches of larger
# ones share about 50 runs of 4, and hardly ever fewer than SURE.
SMALL, MEDIUM, SURE = 26, 20, 6

# How far below the threshold an estimate may lie, over four standard deviations;
# exact comparison follows.
MARGIN = 0.15

# Classes whose similarity to their centre is about FAMILY or more belong to its
# family. Blocks hold up to BLOCK sets; sets of more than FINE shingles are
# estimated from as many, within FINE_MARGIN (over four standard deviations).
FAMILY = 50
BLOCK = 256
FINE, FINE_MARGIN = 1024, 0.06


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    hashes, at = word_hashes(data, bounds)
    weights = powers(width + 1)[1:]
    for first, last in zip(at[:-1], at[1:], strict=True):
        words = hashes[first:last]
        n = max(len(words) - width + 1, 1)
        if not len(words):
            yield words
        elif len(words) < width:
            yield mix(np.array([np.sum(words * weights[:len(words)], dtype=np.uint64)]))
        else:
            total = words[:n] * weights[0]
            for i in range(1, width):
                total = total + words[i:i + n] * weights[i]
            yield np.unique(mix(total))


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, data, bounds in pieces(batch.column("text")):
            for found in shingle_sets(data, bounds, width):
                signed = (found[:SKETCH] ^ TOP_BIT).view(np.int64)
                same = np.array([found.sum(dtype=np.uint64), mix(found + np.uint64(1)).sum(
                    dtype=np.uint64)]).tobytes()
                rows.append((len(found), same, signed))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([r[0] for r in rows], pa.int64()),
             pa.array([r[1] for r in rows], pa.binary()),
             pa.array([r[2] for r in rows], pa.list_(pa.int64()))],
            names=["id", "n_shingles", "same", "sketch"])


def _run_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per class and run of its sketch.

    ``spare`` is ten times the number of runs to give up plus the length of the runs.
    """
    for batch in batches:
        ids, sizes, keys, spare = [], [], [], []
        for row, n, sketch in zip(*(batch.column(c).to_pylist() for c in (
                "id", "n_shingles", "sketch")), strict=True):
            values = np.array(sketch, np.int64).view(np.uint64) ^ TOP_BIT
            for length in [2] * (n <= SMALL) + [4] * (n >= MEDIUM):
                places = max(len(values) - length + 1, 0)
                total = np.full(places, length, np.uint64)
                for i, power in enumerate(powers(length + 1)[1:]):
                    total += values[i:i + places] * power
                keys.append(mix(total).view(np.int64))
                ids.append(np.full(places, row))
                sizes.append(np.full(places, n))
                certain = 3 * n // 5 - 1 if length == 2 else min(n // 5 - 3, SURE)
                spare.append(np.full(places, 10 * max(certain - 1, 0) + length))
        if keys:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).astype(np.int64)) for x in (keys, ids, sizes, spare)],
                names=["key", "id", "n", "spare"])


def _similar(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose full sets are similar enough."""
    for batch in batches:
        sets = [[], []]
        for side, column in enumerate(("text_a", "text_b")):
            for _, data, bounds in pieces(batch.column(column)):
                sets[side] += shingle_sets(data, bounds, width)
        keep = []
        for a, b in zip(*sets, strict=True):
            common = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * common >= percent * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _fine_sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Replace the text by its ``FINE`` smallest shingle hashes, as bytes."""
    for batch in batches:
        found = [values[:FINE].tobytes() for _, data, bounds in pieces(batch.column("text"))
                 for values in shingle_sets(data, bounds, width)]
        yield batch.drop_columns(["text"]).append_column("fine", pa.array(found, pa.binary()))


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``a`` shares with each set of ``b``."""
    shared = np.intersect1d(np.concatenate(a), np.concatenate(b))
    total = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, len(shared), 10_000):
        part = shared[start:start + 10_000]
        holds = [np.array([np.isin(part, x, assume_unique=True) for x in side], np.float32)
                 for side in (a, b)]
        total += holds[0] @ holds[1].T
    return total


def _block_links(table: pa.Table, percent: int) -> pa.Table:
    """Similar pairs between two blocks of a family; ``sure`` if their full sets were compared.

    Pairs within one part, which links connect already, are left out.
    """
    ids, part = table.column("id").to_numpy(), table.column("part").to_numpy()
    block = table.column("block").to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table.column("fine").to_pylist()]
    one, other = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    common = _common([sets[i] for i in one], [sets[i] for i in other])
    # Sketches know their sets up to the largest value they hold.
    reach = np.array([x[-1] if len(x) == FINE else 2**64 - 1 for x in sets], np.uint64)
    known = np.minimum.outer(reach[one], reach[other])
    below = np.array([np.searchsorted(sets[i], row, "right") for i, row in zip(one, known, strict=True)])
    below = below + np.array(
        [np.searchsorted(sets[i], row, "right") for i, row in zip(other, known.T, strict=True)]).T
    sure = known == np.uint64(2**64 - 1)
    least = np.where(sure, percent, percent - 100 * FINE_MARGIN)
    similar = 100 * common.astype(float) >= least * (below - common)
    similar &= part[one][:, None] != part[other]
    x, y = np.nonzero(similar)
    return pa.table({"a": pa.array(ids[one][x], pa.int64()), "b": pa.array(ids[other][y], pa.int64()),
                     "sure": pa.array(sure[x, y], pa.bool_())})


def _family_pairs(families: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Similar pairs within families; ``families`` has ``id``, ``family`` and ``part``.

    Links connect the members of a part already. The largest part of a family meets
    only the other members, so a large family that is nearly connected costs little.
    """
    in_blocks = lambda size: F.ceil(size / BLOCK).cast("int")
    unfinished = families.groupBy("family", "part").agg(F.count("*").alias("size")).groupBy("family").agg(
        F.max_by("part", F.struct("size", "part")).alias("core"), F.max("size").alias("core_size"),
        F.sum("size").alias("size")).where("core_size < size").select(
        "family", "core", in_blocks(F.col("core_size")).alias("core_blocks"),
        in_blocks(F.col("size") - F.col("core_size")).alias("blocks"))
    in_core = F.col("part") == F.col("core")
    place = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    members = families.join(unfinished, "family").join(docs, "id").select(
        "id", "family", "part",
        F.when(in_core, F.col("blocks") + place("core_blocks")).otherwise(place("blocks")).alias("block"),
        F.when(in_core, F.col("blocks")).otherwise(F.col("blocks") + F.col("core_blocks")).alias("meets"),
        "text")
    sets = members.mapInArrow(
        partial(_fine_sketches, width=width),
        "id long, family long, part long, block int, meets int, fine binary")
    met = sets.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
    return met.groupBy("family", F.least("block", "with").alias("low"),
                       F.greatest("block", "with").alias("high")).applyInArrow(
        lambda table: _block_links(table, percent), "a long, b long, sure boolean")


def _estimated(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs with the similarity estimated from the union of both sketches."""
    side = lambda name: classes.select(F.col("id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    return joined.select("a", "b", (common / F.size(union)).alias("estimate")).where(
        F.col("estimate") >= percent / 100 - MARGIN)


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold."""
    side = lambda name: docs.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "text_a", "text_b").mapInArrow(
        partial(_similar, width=width, percent=percent), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of ``percent`` or more.

    Words are separated by white space and A-Z are lower-cased; a text of fewer
    than ``width`` words is a single shingle. Returns the id, ``n_shingles`` and
    ``component_id``, the smallest id that can be reached over similar pairs.

    Ids are integers. Null and empty texts have no shingles and stay alone.
    Rows with a null id are left out, as nothing can refer to them. Ids should be
    unique; rows that share one are each grouped by their own text. Other
    columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    folder = work_folder(spark, "near-duplicates")
    store = lambda df, name: (df.write.parquet(f"{folder}/{name}"),
                              spark.read.parquet(f"{folder}/{name}"))[1]

    sketches = store(texts.mapInArrow(
        partial(_sketches, width=width),
        "id long, n_shingles long, same binary, sketch array<long>"), "sketches")
    classes = store(sketches.where("n_shingles > 0").groupBy("same").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch")), "classes")
    runs = classes.select("id", "n_shingles", "sketch").mapInArrow(
        _run_keys, "key long, id long, n long, spare long")
    shared = runs.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    commonest = Window.partitionBy("id", "spare").orderBy(F.desc("size"), "key")
    central = F.sum("size").over(Window.partitionBy("id", "spare"))
    lists = store(runs.join(shared, "key").withColumn("place", F.row_number().over(commonest))
                  .withColumn("central", central).where(
        F.col("place") > F.floor(F.col("spare") / 10)).select("key", "id", "n", "central"), "lists")

    centres = lists.groupBy("key").agg(
        F.max_by("id", F.struct("central", -F.col("id"))).alias("centre"))
    nearest = lists.join(centres, "key").where("id <> centre").groupBy("id", "centre").count().groupBy(
        "id").agg(F.max_by("centre", F.struct("count", -F.col("centre"))).alias("b"))
    stars = store(_estimated(nearest.select(F.col("id").alias("a"), "b"), classes, FAMILY), "stars")
    linked = store(_confirmed(stars.where(F.col("estimate") >= percent / 100 - MARGIN),
                              texts, width, percent), "star-links")
    families = store(connected_components(stars).select(
        F.col("node").alias("id"), F.col("component").alias("family")).join(
        connected_components(linked).select(F.col("node").alias("id"), "component"), "id", "left").select(
        "id", "family", F.coalesce("component", "id").alias("part")), "families")
    near = store(_family_pairs(families, texts, width, percent), "family-pairs")
    linked = linked.unionByName(near.where("sure").select("a", "b")).unionByName(
        store(_confirmed(near.where("not sure"), texts, width, percent), "family-links"))
    groups = store(connected_components(linked), "groups")

    grouped = lists.join(groups.withColumnRenamed("node", "id"), "id", "left").join(
        families.select("id", "family"), "id", "left").select(
        "key", "id", "n", F.coalesce("component", "id").alias("group"),
        F.coalesce("family", "id").alias("family"))
    open_lists = grouped.groupBy("key").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.min("family").alias("one"),
        F.max("family").alias("other")).where("low < high and one < other").select("key")
    left = grouped.join(open_lists, "key")
    right = left.select("key", F.col("id").alias("b"), F.col("n").alias("n_b"),
                        F.col("group").alias("group_b"), F.col("family").alias("family_b"))
    rest = left.join(right, (left["key"] == right["key"]) & (F.col("id") > F.col("b"))
                     & (F.col("group") != F.col("group_b")) & (F.col("family") != F.col("family_b"))
                     & (100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b"))).select(
        F.col("id").alias("a"), "b").distinct()
    others = store(_confirmed(store(_estimated(rest, classes, percent), "other-pairs"),
                              texts, width, percent), "other-links")
    found = connected_components(linked.unionByName(others))

    members = sketches.select("id", "n_shingles", "same").join(
        classes.select("same", F.col("id").alias("node")), "same", "left")
    return members.join(found, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.coalesce("component", "node", "id").alias("component_id"))
