"""SentencePiece encoding and decoding of many texts at once, for BPE vocabularies.

The distinct words of a batch are joined into one text with a suffix array.
Every piece of the vocabulary is looked up there by binary search, which gives
all of its occurrences as edges from one character to another. Edges are sorted
by where they end in their word, and relaxed in that order: an edge extends the
encoding that reaches its start if byte-pair merging would keep both pieces
apart. Exactly one edge into each place passes, so the result equals merging.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
_word = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")

# Characters of distinct words that are indexed at once.
INDEX_CHARS = 500_000
PORTION_BYTES = 2_000_000  # texts that are encoded together


@dataclass
class Vocabulary:
    """Pieces and, per piece, how merging builds it; symbols stand for their place in ``texts``."""

    texts: np.ndarray  # pieces that can be produced, sorted
    ids: np.ndarray
    rank: np.ndarray  # order of merging; -1 for single characters
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray  # mergeable neighbours, as left * len(texts) + right, sorted
    pair_rank: np.ndarray
    byte_ids: np.ndarray
    outputs: list[bytes]  # what each id is decoded to


def _merge(text: str, ranks: dict[str, int]) -> list[str]:
    """Byte-pair merging of one short string."""
    parts = list(text)
    while len(parts) > 1:
        best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], 1 << 40))
        if parts[best] + parts[best + 1] not in ranks:
            break
        if len(parts) == 2:
            return parts
        parts[best:best + 2] = [parts[best] + parts[best + 1]]
    return parts


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece BPE model with byte fallback from ``path``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    names = [model.id_to_piece(i) for i in range(size)]
    plain = [i for i in range(size) if not special(i) and not model.is_byte(i)]
    if any(re.search(f"[^{BLANK}]{BLANK}", names[i]) for i in plain):
        raise ValueError("pieces that go on after a blank are not supported")
    order = sorted(plain, key=lambda i: (-model.get_score(i), i))
    ranks = {names[i]: rank for rank, i in enumerate(order)}
    halves = {names[i]: _merge(names[i], ranks) for i in plain}
    made = np.array(sorted(t for t, parts in halves.items() if len(parts) <= 2))
    place = {text: i for i, text in enumerate(made.tolist())}
    pairs = {place[t[:k]] * len(made) + place[t[k:]]: ranks[t] for t in place
             for k in range(1, len(t)) if t[:k] in place and t[k:] in place}
    keys = np.array(sorted(pairs), np.int64)
    ids = {names[i]: i for i in plain}
    outputs = [b"" if special(i) else bytes([int(names[i][1:-1], 16)]) if model.is_byte(i)
               else names[i].replace(BLANK, " ").encode() for i in range(size)]
    return Vocabulary(
        made, np.array([ids[t] for t in place]),
        np.array([ranks[t] if len(t) > 1 else -1 for t in place]),
        np.array([place[halves[t][0]] for t in place]),
        np.array([place[halves[t][-1]] for t in place]),
        keys, np.array([pairs[k] for k in keys.tolist()]),
        np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]), outputs)


def _stay_apart(first: np.ndarray, second: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Whether merging the joined text of two pieces ends in just these pieces.

    Merges are undone from the last one back. Before each of them, merging the two
    symbols at the border must not have been more urgent, or as urgent and further left.
    """
    v, size = vocabulary, len(vocabulary.texts)
    apart = np.ones(len(first), bool)
    a, b, rows = first.copy(), second.copy(), np.arange(len(first))
    limit = np.full(len(first), 1 << 40)
    while len(rows):
        key = a * size + b
        at = np.minimum(np.searchsorted(v.pairs, key), len(v.pairs) - 1)
        crossed = (v.pairs[at] == key) & (v.pair_rank[at] < limit)
        apart[rows[crossed]] = False
        go = ~crossed & ((v.rank[a] >= 0) | (v.rank[b] >= 0))
        a, b, rows = a[go], b[go], rows[go]
        undo_first = v.rank[a] > v.rank[b]
        # A merge as urgent as one on its right comes first, hence the 1.
        limit = np.where(undo_first, v.rank[a], v.rank[b] + 1)
        a, b = np.where(undo_first, v.right[a], a), np.where(undo_first, b, v.left[b])
    return apart


def _edges(chars: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Start and piece of every occurrence of a piece in ``chars``."""
    width = vocabulary.texts.dtype.itemsize // 4
    letters = np.unique(chars)  # 0, the separator, comes first
    few = len(letters) < 256
    kind, text, top = (np.uint8, f"S{width}", 255) if few else (np.uint32, f"U{width}", 0x10FFFF)
    padded = np.zeros(len(chars) + width, kind)
    padded[:len(chars)] = np.searchsorted(letters, chars)
    suffixes = np.ascontiguousarray(
        np.lib.stride_tricks.sliding_window_view(padded, width)[:len(chars)]).view(text)[:, 0]
    order = np.argsort(suffixes)
    ordered = suffixes[order]
    table = vocabulary.texts.view(np.uint32).reshape(-1, width)
    codes = np.minimum(np.searchsorted(letters, table), len(letters) - 1)
    present = np.flatnonzero((letters[codes] == table).all(axis=1))
    codes = codes[present].astype(kind)
    low = np.searchsorted(ordered, codes.view(text)[:, 0])
    codes[codes == 0] = top
    high = np.searchsorted(ordered, codes.view(text)[:, 0], side="right")
    counts = high - low
    found = np.repeat(np.arange(len(low)), counts)
    within = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
    return order[low[found] + within], present[found]


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and where each word's ids begin and end."""
    unknown, begin = len(vocabulary.texts), len(vocabulary.texts) + 1
    chars = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(word) for word in words])
    starts = np.cumsum(sizes + 1) - sizes - 1
    word_start = np.repeat(starts, sizes + 1)
    start, piece = _edges(chars, vocabulary)
    single = np.zeros(len(chars), bool)
    lengths = np.append(np.char.str_len(vocabulary.texts), 1)
    single[start[lengths[piece] == 1]] = True
    single[starts + sizes] = True
    lone = np.flatnonzero(~single)
    start, piece = np.append(start, lone), np.append(piece, np.full(len(lone), unknown))
    end = start + lengths[piece]
    depth = end - word_start[start]
    order = np.argsort(depth, kind="stable")
    start, piece, end = start[order], piece[order], end[order]
    steps = np.searchsorted(depth[order], np.arange(1, sizes.max(initial=0) + 2))
    last = np.full(len(chars) + 1, begin)  # the piece that the encoding up to here ends with
    for a, b in zip(steps[:-1], steps[1:], strict=True):
        before, now = last[start[a:b]], piece[a:b]
        before = np.where(start[a:b] == word_start[start[a:b]], begin, before)
        keys, at = np.unique(before * (begin + 1) + now, return_inverse=True)
        first, second = keys // (begin + 1), keys % (begin + 1)
        fits = np.ones(len(keys), bool)
        known = (first < unknown) & (second < unknown)
        fits[known] = _stay_apart(first[known], second[known], vocabulary)
        good = fits[at]
        last[end[a:b][good]] = now[good]
    on_path = np.zeros(len(chars) + 1, bool)
    place, origin = starts + sizes, starts
    while len(place):
        on_path[place] = True
        place = place - lengths[last[place]]
        more = place > origin
        place, origin = place[more], origin[more]
    ends = np.flatnonzero(on_path)
    found = last[ends]
    ids = np.append(vocabulary.ids, -1)[found]
    owner = np.searchsorted(starts, ends - 1, side="right") - 1
    if (ids < 0).any():  # characters without a piece become their bytes
        lost = ids < 0
        raw = [chr(chars[e - 1]).encode("utf-8", "surrogatepass") for e in ends[lost]]
        counts = np.ones(len(ids), np.int64)
        counts[lost] = [len(r) for r in raw]
        ids, owner = np.repeat(ids, counts), np.repeat(owner, counts)
        ids[ids < 0] = vocabulary.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
    return ids, np.searchsorted(owner, np.arange(len(words) + 1))


def _ragged(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places of the given ranges, one range after the other."""
    counts = ends - starts
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and the texts' bounds."""
    number: dict[str, int] = defaultdict(count().__next__)
    used, counts = [], []
    for text in texts:
        words = _word.findall(BLANK + text.replace(" ", BLANK)) if text else []
        used += map(number.__getitem__, words)
        counts.append(len(words))
    distinct, ids, bounds = list(number), [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    first = 0
    while first < len(distinct):
        last, size = first, 0
        while last < len(distinct) and size < INDEX_CHARS:
            size += len(distinct[last]) + 1
            last += 1
        found, at = encode_words(distinct[first:last], vocabulary)
        ids.append(found)
        bounds.append(at[1:] + bounds[-1][-1])
        first = last
    ids, bounds, used = np.concatenate(ids), np.concatenate(bounds), np.array(used, np.int64)
    tokens = ids[_ragged(bounds[used], bounds[used + 1])]
    ends = np.concatenate([[0], np.cumsum(bounds[used + 1] - bounds[used])])
    return tokens, ends[np.concatenate([[0], np.cumsum(counts)]).astype(int)]


def _encode(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rest = batch.select([name for name in batch.schema.names if name != "text"])
        texts = batch.column("text")
        ends = np.cumsum(pc.coalesce(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        # Whole texts, until a portion has its bytes.
        cuts = np.flatnonzero(np.diff(ends // PORTION_BYTES, prepend=0)).tolist()
        for low, high in zip([0, *cuts], [*cuts, len(texts)], strict=True):
            if low == high:
                continue
            tokens, bounds = encode_texts([text or "" for text in texts[low:high].to_pylist()], shared.value)
            encoded = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [*rest.slice(low, high - low).columns, encoded], names=[*rest.schema.names, "token_ids"])


def _decode(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    outputs = shared.value.outputs
    for batch in batches:
        column = batch.column("token_ids").fill_null([])
        ids, ends = column.flatten().to_numpy(), np.cumsum([0, *column.value_lengths().to_pylist()])
        texts = [b"".join(map(outputs.__getitem__, ids[a:b].tolist())).decode("utf-8", "replace")
                 for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([t.removeprefix(" ") for t in texts], pa.string())],
            names=[*batch.schema.names, "decoded"])


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Encode every text: the id and ``token_ids``.

    Null and empty texts have no tokens. Characters without a piece become the
    ids of their bytes. Repeated rows are encoded alike; columns other than
    those named are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _encode(batches, shared),
                           f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id") -> DataFrame:
    """Turn ``token_ids`` back into text, in ``decoded``; null ids give an empty text."""
    rows = encoded.select(F.col(id_col).alias("id"), "token_ids")
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        lambda batches: _decode(batches, shared),
        f"id {kind}, token_ids array<int>, decoded string").withColumnRenamed("id", id_col)
