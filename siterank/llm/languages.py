"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of bytes; the largest response of
each filter feeds a softmax over languages. The network is trained with numpy on
windows from a bounded sample of labelled texts. To label a text, all of its
windows are scored and their probabilities averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.llm.textbytes import pieces

WINDOW = 256
WIDTHS, FILTERS, CODE = (2, 3, 4), 16, 8

# Labelled texts used for training, per language, and how many languages at most
# (the most frequent ones) can be learned.
SAMPLE_PER_LANGUAGE, MAX_LANGUAGES = 2000, 200

UNKNOWN = "und"

Weights = dict[str, np.ndarray]


def _patches(codes: np.ndarray, width: int) -> np.ndarray:
    """Codes of ``width`` neighbouring bytes, side by side, for places where all filters fit."""
    places = codes.shape[1] - max(WIDTHS) + 1
    return np.concatenate([codes[:, i:places + i] for i in range(width)], axis=2)


def _features(windows: np.ndarray, weights: Weights) -> tuple[np.ndarray, list[np.ndarray]]:
    """Largest response of every filter, and where it was."""
    codes = weights["codes"][windows]
    pooled, places = [], []
    for width in WIDTHS:
        response = _patches(codes, width) @ weights[f"filters{width}"]
        place = response.argmax(axis=1)
        places.append(place)
        pooled.append(np.take_along_axis(response, place[:, None], axis=1)[:, 0])
    return np.maximum(np.concatenate(pooled, axis=1) + weights["bias"], 0), places


def probabilities(windows: np.ndarray, weights: Weights, block: int = 8) -> np.ndarray:
    """Softmax over languages for each window.

    One product per block of windows gives the responses of all filters, short
    ones padded to the longest. Blocks are small enough to stay in the cache.
    """
    longest = max(WIDTHS)
    filters = np.zeros((longest * CODE, FILTERS * len(WIDTHS)), np.float32)
    for k, width in enumerate(WIDTHS):
        filters[:width * CODE, k * FILTERS:(k + 1) * FILTERS] = weights[f"filters{width}"]
    n, size = windows.shape
    pooled = np.empty((n, filters.shape[1]), np.float32)
    codes = np.zeros((block * size + longest, CODE), np.float32)
    response = np.empty((block * size, filters.shape[1]), np.float32)
    patches = np.lib.stride_tricks.sliding_window_view(
        codes.reshape(-1), longest * CODE)[:block * size * CODE:CODE]
    for i in range(0, n, block):
        part = windows[i:i + block]
        codes[:part.size] = weights["codes"][part.reshape(-1)]
        np.dot(np.ascontiguousarray(patches), filters, out=response)
        pooled[i:i + block] = response.reshape(block, size, -1)[:len(part), :size - longest + 1].max(axis=1)
    logits = np.maximum(pooled + weights["bias"], 0) @ weights["out"] + weights["out_bias"]
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, n_labels: int, steps: int = 800,
          batch: int = 64, rate: float = 0.003, seed: int = 0) -> Weights:
    """Fit the network with Adam; the same input gives the same weights."""
    random = np.random.default_rng(seed)
    normal = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    n_features = FILTERS * len(WIDTHS)
    weights = {"codes": random.normal(0, 1, (256, CODE)).astype(np.float32),
               **{f"filters{w}": normal(w * CODE, FILTERS) for w in WIDTHS},
               "bias": np.zeros(n_features, np.float32),
               "out": normal(n_features, n_labels), "out_bias": np.zeros(n_labels, np.float32)}
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    step = 0
    while step < steps:
        order = random.permutation(len(windows))
        for first in range(0, len(order), batch):
            chosen = order[first:first + batch]
            x, rows = windows[chosen], np.arange(len(chosen))
            features, places = _features(x, weights)
            logits = features @ weights["out"] + weights["out_bias"]
            raised = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = raised / raised.sum(axis=1, keepdims=True)
            error[rows, labels[chosen]] -= 1
            error /= len(chosen)
            back = (error @ weights["out"].T) * (features > 0)
            slopes = {"out": features.T @ error, "out_bias": error.sum(axis=0),
                      "bias": back.sum(axis=0), "codes": np.zeros_like(weights["codes"])}
            for k, width in enumerate(WIDTHS):
                here = back[:, k * FILTERS:(k + 1) * FILTERS]
                used = x[rows[:, None, None], places[k][:, :, None] + np.arange(width)]
                patches = weights["codes"][used].reshape(len(x), FILTERS, -1)
                slopes[f"filters{width}"] = np.einsum("nfp,nf->pf", patches, here)
                to_codes = here[:, :, None] * weights[f"filters{width}"].T
                np.add.at(slopes["codes"], used, to_codes.reshape(*used.shape, CODE))
            step += 1
            for k, slope in slopes.items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope**2
                weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (
                    np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return {k: v.astype(np.float32) for k, v in weights.items()}


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    sample: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], Weights]:
    """Train on a sample of the rows that have a text and a language.

    The sample takes about ``sample`` texts per language by a hash of text and row,
    and one stretch of each, starting at a place that the text's hash picks. If it is
    empty, no language is learned.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(
        MAX_LANGUAGES).collect()
    if not sizes:
        return [], {}
    parts = 1_000_000
    wanted = F.create_map(*[F.lit(x) for row in sizes for x in (
        row.lang, int(parts * min(1.0, sample / row["count"])))])
    pick = F.xxhash64("text", F.monotonically_increasing_id())  # copies are picked one by one
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(1)))
    chosen = rows.where(F.pmod(pick, F.lit(parts)) < wanted[F.col("lang")]).select(
        "lang", F.substring("text", (start + 1).cast("int"), F.lit(WINDOW)).alias("text")).collect()
    if not chosen:
        return [], {}
    langs = sorted({row.lang for row in chosen})
    random = np.random.default_rng(0)
    windows = np.zeros((len(chosen), WINDOW), np.uint8)
    for i, row in enumerate(sorted(chosen)):
        data = np.frombuffer(row.text.encode(), np.uint8)[:WINDOW]
        if i % 4 == 0:  # short texts are part of the task
            data = data[:random.integers(12, WINDOW)]
        windows[i, :len(data)] = data
    labels = np.array([langs.index(row.lang) for row in sorted(chosen)])
    return langs, train(windows, labels, len(langs))


def _predict(arrays: Iterator[pa.Array], langs: list[str], weights: Weights) -> Iterator[pa.Array]:
    for texts in arrays:
        found, scores = [], []
        for first, data, bounds in pieces(texts):
            sizes = np.diff(bounds) - 1
            counts = np.maximum(-(-sizes // WINDOW), 1)
            at = np.concatenate([[0], np.cumsum(counts)])
            windows = np.zeros((at[-1], WINDOW), np.uint8)
            flat = windows.reshape(-1)
            for i, size in enumerate(sizes):
                flat[at[i] * WINDOW:at[i] * WINDOW + size] = data[bounds[i]:bounds[i] + size]
            filled = np.minimum(sizes.repeat(counts) - WINDOW * (
                np.arange(at[-1]) - at[:-1].repeat(counts)), WINDOW)
            chances = probabilities(windows, weights) * np.maximum(filled, 1)[:, None]
            total = np.add.reduceat(chances, at[:-1])
            total /= total.sum(axis=1, keepdims=True)
            found += [langs[k] for k in total.argmax(axis=1)]
            scores += total.max(axis=1).tolist()
        for i, text in enumerate(texts):
            if not any(map(str.isalpha, text.as_py() or "")):
                found[i], scores[i] = UNKNOWN, 0.0
        yield pa.StructArray.from_arrays(
            [pa.array(found, pa.string()), pa.array(np.minimum(scores, 1.0), pa.float64())],
            names=["lang_pred", "score"])


def language(text: Column, langs: list[str], weights: Weights) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of a text, as a struct.

    Null texts, texts without a letter, and all texts if no language was learned
    get ``und`` with score 0. Only the text leaves the JVM, and only the label returns.
    """
    if not langs:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _predict(texts, langs, weights)

    # Spark repeats a deterministic function for each use of its result.
    return F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()(text)


def predict_languages(docs: DataFrame, langs: list[str], weights: Weights,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Label every text: the id, ``lang_pred`` and ``score``, as :func:`language` finds them.

    Every row is judged by its text alone, so repeated rows agree; columns other than those
    named are not read.
    """
    found = language(F.col(text_col).cast("string"), langs, weights)
    return docs.select(F.col(id_col), found.alias("_found")).select(id_col, "_found.lang_pred", "_found.score")
