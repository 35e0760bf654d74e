"""Vectors compressed to one code per part, with codebooks refined in rounds.

Components become integers, so that every result is exact, and vectors are cut into
parts. Each round gives every part its nearest entry of that part's codebook and then
moves the entries to the mean of their parts. Most parts keep their entry, so few
distances are computed: for each part the next-closest entries are stored with lower
bounds of their distances, and one outer bound for all others. When entries move, the
bounds shrink by as much. Only where a bound no longer lies clearly above the distance
to the present entry are integer distances compared. How many entries a block stores
for a part adapts to how many the last round had to look at.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.session import work_folder

# Scaled components beyond this could overflow 64-bit sums of squares.
MAX_COMPONENT = 1 << 26
BLOCK_BYTES = 1 << 18
_SAFE = 1 + 1e-9  # wider than the rounding of square roots

_BLOCK = ("ids array<long>, labels array<{label}>, vectors binary, codes binary, errors binary, "
          "widths array<int>, near array<binary>, bounds array<binary>, sums binary")


def usable_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int,
                   limit: int = MAX_COMPONENT) -> DataFrame:
    """``id``, ``label`` and ``vector`` as floors of ``scale`` times each component.

    Left out are null ids, vectors that are null or empty, or hold a null, NaN or
    infinite component or one that exceeds ``limit`` after scaling, and vectors whose
    length is not the most frequent one (of equally frequent ones the shortest).
    """
    fits = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) * scale < limit), F.lit(False))
    whole = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    ).where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", fits))
    usual = whole.groupBy(F.size("vector").alias("size")).count().orderBy(
        F.desc("count"), "size").limit(1).collect()
    size = usual[0]["size"] if usual else 0
    return whole.where(F.size("vector") == size).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale)))


def _distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to its own row of ``entries`` (any number of them)."""
    return ((vectors[:, None, :] - entries) ** 2).sum(2)


def _first_bounds(vectors: np.ndarray, entries: np.ndarray, width: int):
    """Nearest entry, its distance, the next ones with their distances, and that of the rest."""
    far = _distances(vectors, entries[None])
    order = np.argsort(far, axis=1, kind="stable")
    far = np.take_along_axis(far, order, 1)
    roots = np.sqrt(np.pad(far.astype(float), ((0, 0), (0, 1)), constant_values=np.inf))
    return order[:, 0], far[:, 0], order[:, 1:width + 1], roots[:, 1:width + 2]


def reassign(vectors: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray,
             near: np.ndarray, bounds: np.ndarray):
    """Nearest entries after ``entries`` have moved by up to ``moved``.

    ``bounds`` has a lower bound for each entry in ``near`` and one for all others.
    Returns the new code, its squared distance, ``near`` and ``bounds``, and how many
    of the near entries had to be looked at.
    """
    width = near.shape[1]
    own = _distances(vectors, entries[code][:, None, :])[:, 0]
    reach = np.sqrt(own) * _SAFE + 1e-9
    bounds = np.concatenate([bounds[:, :-1] - moved[near], bounds[:, -1:] - moved.max()], 1)
    close = bounds <= reach[:, None]
    depth = np.where(close[:, :-1], np.arange(1, width + 1), 0).max(1, initial=0)
    code, near = code.copy(), near.copy()
    some = np.flatnonzero(close[:, :-1].any(1) & ~close[:, -1])
    if len(some):
        listed = np.concatenate([code[some, None], near[some]], 1)
        far = _distances(vectors[some], entries[listed])
        order = np.lexsort((listed, far))
        listed, far = np.take_along_axis(listed, order, 1), np.take_along_axis(far, order, 1)
        code[some], own[some], near[some] = listed[:, 0], far[:, 0], listed[:, 1:]
        bounds[some, :-1] = np.sqrt(far[:, 1:])
    every = np.flatnonzero(close[:, -1])
    if len(every):
        depth[every] = width + 1
        code[every], own[every], near[every], bounds[every] = _first_bounds(
            vectors[every], entries, width)
    return code, own, near, bounds, int(depth.max(initial=0))


def _new_blocks(batches, parts: int):
    """Pack rows into blocks without codes; vectors are padded to a multiple of ``parts``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
        vectors = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % parts)))
        rows = max(1, BLOCK_BYTES // vectors[0].nbytes)
        for first in range(0, len(vectors), rows):
            yield _block(batch.column("id")[first:first + rows], batch.column("label")[first:first + rows],
                         vectors[first:first + rows])


def _block(ids: pa.Array, labels: pa.Array, vectors: np.ndarray, codes=b"", errors=b"", widths=(),
           near=(), bounds=(), sums=b"") -> pa.RecordBatch:
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    binary = lambda value: pa.array([bytes(value)], pa.binary())
    return pa.RecordBatch.from_arrays(
        [one(ids), one(labels), binary(vectors.tobytes()), binary(codes), binary(errors),
         one(pa.array(widths, pa.int32())), one(pa.array(near, pa.binary())),
         one(pa.array(bounds, pa.binary())), binary(sums)],
        names=["ids", "labels", "vectors", "codes", "errors", "widths", "near", "bounds", "sums"])


def _round(batches, books: np.ndarray, moved: np.ndarray):
    """Assign every part of each block anew and add up the parts of each entry."""
    parts, entries, size = books.shape
    for batch in batches:
        for row in range(batch.num_rows):
            value = lambda name: batch.column(name)[row]
            ids, labels = value("ids").values, value("labels").values
            vectors = np.frombuffer(value("vectors").as_py(), np.int64).reshape(len(ids), parts, size)
            old = np.frombuffer(value("codes").as_py(), np.uint8).reshape(-1, parts)
            widths, codes, errors = [], np.empty((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
            near_out, bounds_out, sums = [], [], np.zeros((parts, entries, size + 1), np.int64)
            for part in range(parts):
                mine = vectors[:, part]
                if len(old):
                    width = value("widths")[part].as_py()
                    near = np.frombuffer(value("near")[part].as_py(), np.uint8).reshape(len(ids), width)
                    bounds = np.frombuffer(value("bounds")[part].as_py(), np.float32).reshape(
                        len(ids), width + 1)
                    code, own, near, bounds, depth = reassign(
                        mine, books[part], moved[part], old[:, part], near, bounds.astype(float))
                    keep = min(width, max(1, depth))
                    bounds = np.concatenate(
                        [bounds[:, :keep], bounds[:, keep:].min(1, keepdims=True)], 1)
                    near = near[:, :keep]
                else:
                    code, own, near, bounds = _first_bounds(mine, books[part], max(1, entries // 4))
                codes[:, part], errors = code, errors + own
                widths.append(near.shape[1])
                near_out.append(near.astype(np.uint8).tobytes())
                bounds_out.append(np.nextafter(bounds.astype(np.float32), np.float32(-np.inf)).tobytes())
                order = np.argsort(code, kind="stable")
                used, first = np.unique(code[order], return_index=True)
                sums[part, used, :size] = np.add.reduceat(mine[order], first)
                sums[part, used, size] = np.bincount(code, minlength=entries)[used]
            yield _block(ids, labels, vectors, codes.tobytes(), errors.tobytes(), widths, near_out,
                         bounds_out, sums.tobytes())


def _add_sums(batches):
    total = None
    for batch in batches:
        for sums in batch.column("sums"):
            part = np.frombuffer(sums.as_py(), np.int64)
            total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)],
                                         names=["place", "total"])


def _rows(batches):
    for batch in batches:
        for row in range(batch.num_rows):
            ids = batch.column("ids")[row].values
            codes = batch.column("codes")[row].as_py()
            size = len(codes) // len(ids)
            yield pa.RecordBatch.from_arrays(
                [ids, batch.column("labels")[row].values,
                 pa.array([codes[at:at + size] for at in range(0, len(codes), size)], pa.binary()),
                 pa.array(np.frombuffer(batch.column("errors")[row].as_py(), np.int64))],
                names=["id", "label", "code", "error"])


def compress_vectors(rows: DataFrame, id_col: str = "vec_id", label_col: str = "label",
                     vector_col: str = "embedding", parts: int = 8, entries: int = 16,
                     rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """``id``, ``label``, ``code`` (a byte per part) and ``error`` of vectors, and the codebooks.

    Components become ``floor(scale * x)``. Codebooks start as the parts of the vectors
    with the ``entries`` smallest ids (all, if there are fewer; of equal ids the smaller
    vector first). In each of the ``rounds`` every part takes its nearest entry, of
    equally near ones the first, and each used entry becomes the floor of its parts'
    mean. The parts are then assigned once more; ``error`` is the sum of their squared
    distances. The codebooks are an array of (part, entry, position).

    :func:`usable_vectors` says which rows take part; repeated ones count each time.
    Vectors whose length is no multiple of ``parts`` are padded with zeros. Without any
    usable vector the result is empty. At most 256 entries fit a byte.
    """
    if not 1 <= entries <= 256:
        raise ValueError(f"a codebook has 1 to 256 entries, not {entries}")
    spark = rows.sparkSession
    vectors = usable_vectors(rows, id_col, label_col, vector_col, scale)
    first = [row["vector"] for row in vectors.orderBy("id", "vector").limit(entries).collect()]
    size = len(first[0]) if first else 0
    books = np.array(first, np.int64).reshape(len(first), size)
    books = np.pad(books, ((0, 0), (0, -size % parts)))
    books = books.reshape(len(first), parts, books.shape[1] // parts).transpose(1, 0, 2)
    schema = _BLOCK.format(label=vectors.schema["label"].dataType.simpleString())
    blocks = vectors.mapInArrow(partial(_new_blocks, parts=parts), schema)
    moved = np.zeros(books.shape[:2])
    for step in range(rounds + 1):
        folder = work_folder(spark, f"vector-codes-{step}")
        blocks.mapInArrow(partial(_round, books=books, moved=moved), schema).write.parquet(folder)
        blocks = spark.read.schema(schema).parquet(folder)
        if step == rounds or not first:
            break
        totals = blocks.select("sums").mapInArrow(_add_sums, "place int, total long").groupBy(
            "place").agg(F.sum("total").alias("total")).orderBy("place").toArrow()
        sums = totals.column("total").to_numpy().reshape(*books.shape[:2], -1)
        count = sums[:, :, -1:]
        new = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)
        moved, books = np.sqrt(((new - books) ** 2).sum(2)) * _SAFE, new
    label = vectors.schema["label"].dataType.simpleString()
    return blocks.select("ids", "labels", "codes", "errors").mapInArrow(
        _rows, f"id long, label {label}, code binary, error long"), books
