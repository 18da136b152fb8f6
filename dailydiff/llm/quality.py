"""Keep or reject texts by fixed rules and a gradient-boosted tree model.

Document statistics are computed over whole texts, many texts at a time.  A small model is
trained on labelled documents; its trees are flat numpy arrays, so scoring a batch is a few
array look-ups per tree.  Chosen features may only push the score one way.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailydiff.llm.common import PrefixHash, mix, slices, split_words, text_buffers, windows
from dailydiff.session import load_table

TRAINING_ROWS = 10_000  #: at most this many labelled documents, chosen by hash, train the model
LEAST_WORDS, MOST_REPEATED = 10, 20  #: words; percent of words in repeated windows
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Model features: -1 may only lower the score as it grows, 0 is free.
FEATURES = {
    "symbols_per_word": -1, "dup_line_share": -1, "repeated_share": -1, "capital_share": -1, "odd_marks_per_word": -1,
    "word_length": 0, "stops_per_word": 0, "words_per_line": 0, "digits_per_word": 0, "log_words": 0,
}

_is = lambda chars: np.isin(np.arange(256), list(chars))
_SYMBOL, _CAPITAL, _ODD = _is(b"#*$%&|<>"), _is(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _is(b"!?~^_=+{}[]@\\/")
_STOP, _DIGIT, _CONTINUES = _is(b".,;:"), _is(b"0123456789"), (np.arange(256) & 0xC0) == 0x80


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The :data:`COUNTS` and the :data:`FEATURES` of each text."""
    n = len(offsets) - 1
    hashed = PrefixHash(data)
    words = split_words(data, offsets, hashed)
    n_words = np.diff(words.first)

    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[data])])[offsets])

    inner = np.concatenate([[0], np.cumsum(_CONTINUES[data])])
    chars = (words.end - words.start) - (inner[words.end] - inner[words.start])
    word_chars = np.diff(np.concatenate([[0], np.cumsum(chars)])[words.first])

    breaks = np.flatnonzero(data == 10)
    begin = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    # A text that ends in a line feed has an empty last line, which begins where the next text does.
    text = np.sort(np.concatenate([np.arange(n), np.searchsorted(offsets, breaks, side="right") - 1]))
    finish = np.minimum(np.append(begin[1:], len(data)), offsets[text + 1])
    finish = np.where(np.append(text[1:] == text[:-1], False), finish - 1, finish)
    filled = np.searchsorted(words.start, finish) > np.searchsorted(words.start, begin)
    line, owner = hashed.of(begin[filled], finish[filled]), text[filled]
    key = line ^ mix(owner.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(key, return_index=True)
    n_dup_lines = np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n)

    runs, owner, at = windows(words)
    key = runs ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    cover = np.zeros(len(words.start) + 6, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + 5, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover)[: len(words.start)] > 0)])
    n_repeat = np.diff(covered[words.first])

    n_symbols = count(_SYMBOL)
    lines = np.maximum(np.bincount(text[filled], minlength=n), 1)
    per_word = np.maximum(n_words, 1)
    counts = np.stack([n_words, word_chars, n_symbols, n_dup_lines, n_repeat])
    features = np.stack([
        n_symbols / per_word, n_dup_lines / lines, n_repeat / per_word, count(_CAPITAL) / np.maximum(word_chars, 1),
        count(_ODD) / per_word, word_chars / per_word, count(_STOP) / per_word, n_words / lines,
        count(_DIGIT) / per_word, np.log1p(n_words)])
    return counts, features


class Trees(NamedTuple):
    """Complete trees of one depth, one row each; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray  #: of the leaves
    base: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Log odds of being good; ``features`` has one row per feature."""
        total, column = np.full(features.shape[1], self.base), np.arange(features.shape[1])
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(column), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (features[feature[node], column] > threshold[node])
            total += value[node - inner]
        return total


def fit_trees(features: np.ndarray, good: np.ndarray, signs: np.ndarray, n_trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 32, least: float = 1.0) -> Trees:
    """Boost trees on log loss.  A feature with sign -1 or 1 may only lower or raise the score as it grows.

    A split on such a feature must order its two values, and all values below each side stay
    on that side of their mean.
    """
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in features]
    binned = [np.searchsorted(e, x) for e, x in zip(edges, features)]
    share = np.clip(good.mean() if len(good) else 0.5, 1e-3, 1 - 1e-3)
    score = np.full(len(good), base := float(np.log(share / (1 - share))))
    inner = 2**depth - 1
    trees = []
    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = good - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        value, low, high = np.zeros(2 * inner + 1), np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(good), np.int64)
        value[0] = slope.sum() / (curve.sum() + 1)
        for i in range(inner):
            here = np.flatnonzero(node == i)
            best = (1e-6, None)
            g, h = slope[here].sum(), curve[here].sum()
            for f, sign in enumerate(signs):
                size = len(edges[f]) + 1
                left_g = np.cumsum(np.bincount(binned[f][here], slope[here], size))[:-1]
                left_h = np.cumsum(np.bincount(binned[f][here], curve[here], size))[:-1]
                left = np.clip(left_g / (left_h + 1), low[i], high[i])
                right = np.clip((g - left_g) / (h - left_h + 1), low[i], high[i])
                gain = left * (left_g - left * (left_h + 1) / 2) + right * (g - left_g - right * (h - left_h + 1) / 2) \
                    - value[i] * (g - value[i] * (h + 1) / 2)
                gain[(left_h < least) | (h - left_h < least) | (sign * (right - left) < 0)] = 0
                if len(gain) and gain.max() > best[0]:
                    at = int(gain.argmax())
                    best = (gain[at], (f, at, left[at], right[at], sign))
            a, b = 2 * i + 1, 2 * i + 2
            low[[a, b]], high[[a, b]], value[[a, b]] = low[i], high[i], value[i]
            if best[1] is None:
                node[here] = a
                continue
            f, at, value[a], value[b], sign = best[1]
            feature[i], threshold[i] = f, edges[f][at]
            node[here] = a + (binned[f][here] > at)
            middle = (value[a] + value[b]) / 2
            if sign > 0:
                high[a] = low[b] = middle
            elif sign < 0:
                low[a] = high[b] = middle
        leaves = rate * value[inner:]
        score += leaves[node - inner]
        trees.append((feature, threshold, leaves))
    return Trees(*map(np.array, zip(*trees)), base)


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the :data:`FEATURES` of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, features = text_statistics(*text_buffers(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, features)], ["doc_id", *FEATURES])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Train on at most ``rows`` of ``labels`` (``doc_id``, ``quality`` 1 for good and 0 for bad)."""
    chosen = labels.select("doc_id", "quality").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most `rows` rows
    table = statistics(texts).join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas()
    if table["quality"].nunique() < 2:
        # Nothing to tell apart: all that pass the fixed rules are good.
        return Trees(np.zeros((0, 0), np.int64), np.zeros((0, 0)), np.zeros((0, 1)), 1.0)
    return fit_trees(table[list(FEATURES)].to_numpy().T, table["quality"].to_numpy(float), np.array(list(FEATURES.values())))


def _failed(counts: np.ndarray) -> np.ndarray:
    return (counts[0] < LEAST_WORDS) | (100 * counts[4] > MOST_REPEATED * counts[0])


def judge_quality(docs: DataFrame, model: Trees, least_score: float = 0.0) -> DataFrame:
    """``doc_id``, the :data:`COUNTS`, ``base_failed``, ``kept`` and ``score`` of each row of ``docs``.

    Words are runs of characters other than ASCII white space.  A text fails the fixed rules
    with fewer than 10 words, or with over 20 % of its words in five-word windows that occur
    twice or more in it.  The others are kept if the model's log odds reach ``least_score``.
    A null text is empty and fails; repeated rows get equal results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, features = text_statistics(*text_buffers(batch["text"]))
            failed = _failed(counts)
            score = model.score(features)
            columns = [batch["doc_id"], *[pa.array(c.astype(np.int64)) for c in counts], pa.array(failed),
                       pa.array(~failed & (score >= least_score)), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "kept", "score"])

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, {counts}, base_failed boolean, kept boolean, score double")


def keep_good(docs: DataFrame, model: Trees, least_score: float = 0.0) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, features = text_statistics(*text_buffers(batch["text"]))
            yield batch.filter(pa.array(~_failed(counts) & (model.score(features) >= least_score)))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every row of ``documents`` by a model trained on ``labels``."""
    docs = load_table(spark, folder, "documents")
    return judge_quality(docs, fit_quality(docs, load_table(spark, folder, "labels")))
