"""Token ids of a corpus in compressed files, coded by how often each id occurs.

Texts are encoded by a tokenizer and their ids counted over the whole corpus. Each
id then gets a canonical Huffman code of limited length, so that the lengths alone
describe the code. Files hold independent blocks in the order of the document ids.
A block holds whole documents as one run of bits, with the bit offset of every
128th id: reading starts at all of these at once and looks each code up in a table.
"""

from __future__ import annotations

import os
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siterank.session import work_folder

MAX_BITS = 18  # longest code; the table for reading has 2**18 entries
BLOCK_IDS = 1 << 16  # a block ends with the document that reaches so many ids
STEP = 128  # ids between two stored bit offsets
KNOWN_BYTES = 20_000_000  # a task keeps the ids of words of so many bytes in all
PORTION_BYTES = 16_000_000  # whole texts of so many bytes are cut into words at once
WORDS_IN_A_ROW = 64  # encoded by one call, as each call costs more than a word

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _space_starts(data: np.ndarray) -> np.ndarray:
    """Whether white space begins at each byte; tokens always end before it.

    White space outside ASCII begins with the bytes C2 or E1 to E3. It may go on after any
    such character, so nothing begins there.
    """
    blank = _BLANK[data]
    starts = blank.copy()
    starts[1:] &= ~blank[:-1]
    starts[2:] &= data[:-2] != 0xC2
    starts[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return starts


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array in a row, and where each text begins and the last one ends."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _cut(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.Array.from_buffers(kind, len(bounds) - 1, [
        None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _token_bytes(tokenizer) -> np.ndarray:
    """How many bytes of text each id stands for; a byte-level token has a character for each."""
    sizes = {i: len(token) for token, i in tokenizer.get_vocab(with_added_tokens=False).items()}
    sizes |= {i: len(token.content.encode()) for i, token in tokenizer.get_added_tokens_decoder().items()}
    out = np.zeros(max(sizes) + 1, np.int64)
    out[list(sizes)] = list(sizes.values())
    return out


def _word_ids(words: pa.Array, tokenizer, token_bytes: np.ndarray, kind: str) -> pa.Array:
    """The ids of each word as bytes; many words are encoded in a row and told apart by length."""
    data, ends = _joined(words)
    first = ~_space_starts(data)[ends[:-1]]
    first[::WORDS_IN_A_ROW] = True
    rows = _cut(data, np.append(ends[:-1][first], len(data)), pa.string()).to_pylist()
    found = tokenizer.encode_batch_fast(rows, add_special_tokens=False)
    ids = np.fromiter(chain.from_iterable(row.ids for row in found), kind)
    token_ends = np.append(0, np.cumsum(token_bytes[ids]))
    bounds = np.minimum(np.searchsorted(token_ends, ends), len(ids))
    if token_ends[-1] != len(data) or (token_ends[bounds] != ends).any():
        raise ValueError("the tokenizer is not a byte-level one that splits before white space")
    return _cut(ids.view(np.uint8), bounds * ids.itemsize, pa.binary())


def _encode(batches, tokenizer_file: str, end_id: int, kind: str):
    """Ids of each text as bytes; white space always begins a token, so words stand alone."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    token_bytes = _token_bytes(tokenizer)
    # The empty word stands for the end of a text.
    start = pa.array([""]), pa.array([np.array([end_id], kind).tobytes()])
    known, ids = start
    for batch in batches:
        texts, low = pc.fill_null(batch.column("text").cast(pa.string()), ""), 0
        cuts = np.flatnonzero(np.diff(_joined(texts)[1][1:] // PORTION_BYTES)) + 1
        for high in [*cuts.tolist(), len(texts)]:
            data, bounds = _joined(texts[low:high])
            starts = _space_starts(data)
            starts[bounds[bounds < len(data)]] = True
            starts = np.flatnonzero(starts)
            words = _cut(data, np.append(starts, len(data)), pa.string()).dictionary_encode()
            place = pc.fill_null(pc.index_in(words.dictionary, known), -1).to_numpy().copy()
            new = words.dictionary.filter(pa.array(place < 0))
            if len(new):
                place[place < 0] = np.arange(len(known), len(known) + len(new))
                known = pa.concat_arrays([known, new])
                ids = pa.concat_arrays([ids, _word_ids(new, tokenizer, token_bytes, kind)])
            ends = np.searchsorted(starts, bounds[1:])
            used = np.insert(place[words.indices.to_numpy()], ends, 0)
            found, at = _joined(ids.take(pa.array(used)))
            ends = np.append(0, ends + np.arange(1, len(ends) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id")[low:high], _cut(found, at[ends], pa.binary())], names=["id", "ids"])
            low = high
            if _joined(known)[1][-1] > KNOWN_BYTES:
                known, ids = start


def encode_texts(documents: DataFrame, tokenizer_file: str, end_id: int = 0, kind: str = "<u4",
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``ids`` of every text: numbers of type ``kind`` as bytes, ``end_id`` last.

    ``<u4`` are little-endian unsigned 32-bit numbers, ``<u2`` 16-bit ones. The tokenizer
    must be a byte-level one that splits before white space. A null text is an empty one.
    Other columns are left out.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(partial(_encode, tokenizer_file=tokenizer_file, end_id=end_id, kind=kind),
                            f"id {id_type}, ids binary")


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of the best code for each count with at most ``max_bits``, by merging packages."""
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} different ids need more than {max_bits} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    weights = np.asarray(counts, np.int64)[order]
    packages, single = weights[:0], []
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        rising = np.argsort(items, kind="stable")
        single.append(rising < n)
        items = items[rising]
        packages = items[:len(items) // 2 * 2].reshape(-1, 2).sum(1)
    bits, taken = np.zeros(n, np.int64), 2 * n - 2
    for is_single in reversed(single):
        own = int(is_single[:taken].sum())
        bits[order[:own]] += 1
        taken = 2 * (taken - own)
    return bits


def _codes(ids: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Canonical codes, by length and then id: places in that order, and each one's code."""
    order = np.lexsort((ids, bits))
    sizes = np.uint64(1) << (MAX_BITS - bits[order]).astype(np.uint64)
    starts = np.cumsum(sizes) - sizes
    return order, starts >> (MAX_BITS - bits[order]).astype(np.uint64)


def _pack(ids: np.ndarray, codes: np.ndarray, bits: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` as 32-bit words, and the bit offset of every ``STEP``-th one."""
    sizes = bits[ids]
    ends = np.cumsum(sizes)
    at = ends - sizes
    value = codes[ids] << (64 - (at & 31) - sizes).astype(np.uint64)
    word = at >> 5
    words = np.zeros(int(ends[-1] + 31 >> 5) + 1, np.uint64)
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    words[word[first]] = np.bitwise_or.reduceat(value >> np.uint64(32), first)
    spilled = np.flatnonzero((at & 31) + sizes > 32)
    words[word[spilled] + 1] |= value[spilled] & np.uint64(0xFFFFFFFF)
    return words[:-1].astype(">u4").tobytes(), at[::STEP]


def _unpack(payload: bytes, offsets: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray]
            ) -> np.ndarray:
    """``n`` ids read from all stored offsets side by side."""
    words = np.frombuffer(payload + bytes(8 + STEP * MAX_BITS // 8), ">u4").astype(np.uint64)
    pairs = words[:-1] << np.uint64(32) | words[1:]
    symbols, lengths = table
    at, out = offsets.astype(np.int64), np.empty((len(offsets), STEP), np.uint32)
    for step in range(STEP):
        code = (pairs[at >> 5] << (at & 31).astype(np.uint64)) >> np.uint64(64 - MAX_BITS)
        out[:, step] = symbols[code]
        at += lengths[code]
    return out.reshape(-1)[:n]


def _count_ids(batches, kind: str):
    totals = np.zeros(0, np.int64)
    for batch in batches:
        counts = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind))
        if len(counts) > len(totals):
            totals = np.pad(totals, (0, len(counts) - len(totals)))
        totals[:len(counts)] += counts
    seen = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(totals[seen])],
                                     names=["token", "n"])


def _blocks(batches, kind: str, codes: np.ndarray, bits: np.ndarray):
    """Blocks of whole documents; ``start`` counts the ids before a block in its task."""
    start = 0
    for batch in batches:
        texts = batch.column("ids")
        sizes = np.array([len(ids.as_buffer()) for ids in texts], np.int64) // np.dtype(kind).itemsize
        before = np.cumsum(sizes) - sizes
        cuts = np.flatnonzero(np.diff(before // BLOCK_IDS, prepend=-1)).tolist() + [len(sizes)]
        for low, high in zip(cuts, cuts[1:]):
            ids = np.frombuffer(b"".join(texts[low:high].to_pylist()), kind)
            payload, offsets, base = [], [], 0
            for first in range(0, len(ids), BLOCK_IDS):
                part, at = _pack(ids[first:first + BLOCK_IDS], codes, bits)
                payload.append(part)
                offsets.append(at + base)
                base += 8 * len(part)
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("part")[:1], pa.array([start]), pa.array([len(ids)]),
                 one(batch.column("id")[low:high]), one(pa.array(sizes[low:high])),
                 one(pa.array(np.concatenate(offsets))), pa.array([b"".join(payload)])],
                names=["part", "start", "n", "ids", "sizes", "offsets", "payload"])
            start += len(ids)


def write_token_files(tokens: DataFrame, folder: str, kind: str = "<u4") -> None:
    """Write ``id`` and ``ids`` of documents below ``folder``, which must not exist yet.

    ``codes`` gets the code length of every token, ``blocks`` the documents in
    ascending order of their ids, nulls first; documents that share an id stand in
    the order of a hash of their tokens. Each document needs at least one token. The
    tokens are read three times, so pass a stored table.
    """
    spark = tokens.sparkSession
    counts = tokens.select("ids").mapInArrow(
        partial(_count_ids, kind=kind), "token long, n long").groupBy("token").agg(
        F.sum("n").alias("n")).orderBy("token").toArrow()  # at most the tokenizer's vocabulary
    ids = counts.column("token").to_numpy()
    lengths = code_lengths(counts.column("n").to_numpy())
    spark.createDataFrame(pa.table({"token": ids, "bits": lengths})).coalesce(1).write.parquet(
        f"{folder}/codes")
    codes, bits = np.zeros((2, int(ids.max(initial=-1)) + 1), np.int64)
    order, values = _codes(ids, lengths)
    codes[ids[order]], bits[ids] = values, lengths
    id_type = tokens.schema["id"].dataType.simpleString()
    ordered = tokens.select("id", "ids", F.xxhash64("ids").alias("tie")).repartitionByRange(
        "id", "tie").sortWithinPartitions("id", "tie")
    ordered.select("id", "ids", F.spark_partition_id().alias("part")).mapInArrow(
        partial(_blocks, kind=kind, codes=codes.astype(np.uint64), bits=bits),
        f"part int, start long, n long, ids array<{id_type}>, sizes array<long>, "
        "offsets array<long>, payload binary").write.parquet(f"{folder}/blocks")


def _documents(batches, table: tuple[np.ndarray, np.ndarray]):
    for batch in batches:
        for row in range(batch.num_rows):
            value = lambda name: batch.column(name)[row]
            sizes = value("sizes").values.to_numpy()
            ids = _unpack(value("payload").as_py(), value("offsets").values.to_numpy(),
                          value("n").as_py(), table)
            ends = np.cumsum(sizes)
            texts = [part.astype("<u4").tobytes() for part in np.split(ids, ends[:-1])]
            yield pa.RecordBatch.from_arrays(
                [value("ids").values, pa.array(value("start").as_py() + ends - sizes),
                 pa.array(texts, pa.binary())], names=["id", "start", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written by :func:`write_token_files`: ``id``, ``start`` and ``ids``.

    ``start`` is the number of tokens in all documents before this one.
    """
    rows = spark.read.parquet(f"{folder}/codes").toArrow()
    ids, bits = rows.column("token").to_numpy(), rows.column("bits").to_numpy()
    order, _ = _codes(ids, bits)
    repeats = 1 << (MAX_BITS - bits[order])
    symbols, lengths = np.zeros((2, 1 << MAX_BITS), np.int64)
    symbols[:repeats.sum()] = np.repeat(ids[order], repeats)
    lengths[:repeats.sum()] = np.repeat(bits[order], repeats)
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row per file written.
    parts = blocks.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before"))
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    return placed.select("start", "n", "ids", "sizes", "offsets", "payload").mapInArrow(
        partial(_documents, table=(symbols.astype(np.uint32), lengths)),
        f"id {id_type}, start long, ids binary")


def compressed_tokens(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode all texts, write their tokens below ``folder`` and read them back."""
    from tokenizers import Tokenizer

    spark = documents.sparkSession
    largest = max(end_id, Tokenizer.from_file(tokenizer_file).get_vocab_size())
    kind = "<u2" if largest < 1 << 16 else "<u4"
    stored = work_folder(spark, "token-ids")
    encode_texts(documents, tokenizer_file, end_id, kind).write.parquet(stored)
    write_token_files(spark.read.parquet(stored), folder, kind)
    return read_token_files(spark, folder)
