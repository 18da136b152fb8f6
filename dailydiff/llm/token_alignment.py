"""Align the tokens of two vocabularies over the same texts.

Both vocabularies cut a text into bytes that join to the same whole, so each has a rising list of
places where its tokens end.  Places in both lists cut the text into groups, and every token of one
side is linked to every token of the other within its group.

The two lists are merged along their merge path: a binary search on evenly spaced diagonals says
how many ends of either list lie before each, which cuts the merge into pieces of equal work that
need nothing of each other.  Each piece finds its common ends; a group that goes on over the
edge of a piece is stitched by counting the common ends of the pieces before.
"""

from __future__ import annotations

import hashlib
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailydiff.llm.common import slices, stored
from dailydiff.llm.packing import byte_level_tokens, load_tokenizer, read_vocabulary
from dailydiff.session import load_table

PIECE = 1 << 14  #: ends of both lists in one piece of a merge
SLICE = 1 << 20  #: bytes of text that are aligned at once
#: Groups with more links than this are linked by distinct ids.
CROWDED = 1 << 12
#: Id pairs are sent to all tasks, at most this many at a time.
LOOKUP_ROWS = 2_000_000


def merge_path(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """How many items of two sorted arrays are among the first 0, ``piece``, 2 ``piece``, ... merged ones.

    Of equal items that of ``a`` comes first.  All diagonals are searched at once.
    """
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, piece), total)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        take = np.zeros(len(low), bool)
        take[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(open_ & take, middle + 1, low), np.where(open_ & ~take, middle, high)
    return low, diagonal - low


def align(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, int]:
    """The group of each token, given where the tokens of either side end; and the number of groups."""
    of_a, of_b, done = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64), 0
    cuts_a, cuts_b = merge_path(a, b, piece)
    for i, j, x, y in zip(cuts_a[:-1].tolist(), cuts_a[1:].tolist(), cuts_b[:-1].tolist(), cuts_b[1:].tolist()):
        # The last end before the piece may meet its equal only here.
        ends = b[x:y][np.isin(b[x:y], a[max(i - 1, 0) : j], assume_unique=True, kind="sort")]
        of_a[i:j] = done + np.searchsorted(ends, a[i:j])
        of_b[x:y] = done + np.searchsorted(ends, b[x:y])
        done += len(ends)
    return of_a, of_b, done


class _Vocabularies:
    """Encoders of both sides, and the length in bytes of each of their tokens."""

    def __init__(self, first: str, second: bytes):
        import sentencepiece

        self.first, self.second = load_tokenizer(first).encoding, sentencepiece.SentencePieceProcessor(model_proto=second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.size_b = np.array([len(p) for p in self.bytes_b], np.int64)
        tokens = byte_level_tokens(first)
        self.size_a = np.zeros(max(tokens.values()) + 1, np.int64)
        self.size_a[list(tokens.values())] = [len(t) for t in tokens]

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each text behind a space, on both sides; none for texts that the second vocabulary changes."""
        of_b = self.second.encode([text or "" for text in texts], num_threads=1)
        of_a = []
        for at, (text, ids) in enumerate(zip(texts, of_b)):
            if text and b"".join([self.bytes_b[i] for i in ids]) == b" " + text.encode():
                of_a.append(self.first.encode_ordinary(" " + text))
            else:
                of_a.append([])
                of_b[at] = []
        return of_a, of_b


def _digits(ids: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The decimal text of ``ids``, each followed by its mark, and the length of each."""
    rest = np.arange(int(ids.max(initial=0)) + 1)
    width = len(str(len(rest) - 1))
    table = np.zeros((len(rest), width + 1), np.uint8)
    for place in range(width - 1, -1, -1):
        table[:, place] = np.where((rest > 0) | (place == width - 1), rest % 10 + 48, 0)
        rest //= 10
    out = table[ids]
    out[:, width] = marks
    return out[out > 0], (table > 0).sum(axis=1)[ids] + 1


def group_texts(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, groups: int, first: np.ndarray) -> list[bytes]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``; ``first`` has each text's first group, and the end."""
    n_a, n_b = np.bincount(of_a, minlength=groups), np.bincount(of_b, minlength=groups)
    before_a, before_b = np.cumsum(n_a) - n_a, np.cumsum(n_b)
    place_a, place_b = np.arange(len(a)) + (before_b - n_b)[of_a], np.arange(len(b)) + (before_a + n_a)[of_b]
    ids, marks = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a, b
    ends = before_b + before_a + n_a
    marks[ends - 1], marks[ends - n_b - 1] = ord(";"), ord("|")
    text, size = _digits(ids, marks)
    at = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], ends])[first]]
    raw = text.tobytes()
    return [raw[x : max(x, y - 1)] for x, y in zip(at[:-1].tolist(), at[1:].tolist())]


def linked_pairs(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, groups: int, doc: np.ndarray, base: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of ids linked within one text, and how many links each has.

    ``doc`` tells the text of each group.  A pair is one number, ``text * 2^32 + a * base + b``.
    """
    n_a, n_b = np.bincount(of_a, minlength=groups), np.bincount(of_b, minlength=groups)
    start_b = np.cumsum(n_b) - n_b
    crowded = n_a * n_b > CROWDED
    plain = np.flatnonzero(~crowded[of_a])
    count = n_b[of_a[plain]]
    token = np.repeat(plain, count)
    at = np.arange(len(token)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(start_b[of_a[plain]], count)
    high = (doc[of_a] << 32) + a * base
    pairs, n = np.unique(high[token] + b[at], return_counts=True)
    if not crowded.any():
        return pairs, n
    found, links = [pairs], [n]
    start_a = np.cumsum(n_a) - n_a
    for g in np.flatnonzero(crowded).tolist():
        left, times_a = np.unique(high[start_a[g] : start_a[g] + n_a[g]], return_counts=True)
        right, times_b = np.unique(b[start_b[g] : start_b[g] + n_b[g]], return_counts=True)
        found.append((left[:, None] + right).ravel())
        links.append((times_a[:, None] * times_b).ravel())
    pairs, where = np.unique(np.concatenate(found), return_inverse=True)
    return pairs, np.bincount(where, np.concatenate(links)).astype(np.int64)


def align_texts(docs: DataFrame, first: str, second: bytes) -> DataFrame:
    """Tokens, groups and distinct linked pairs (``a``, ``b``, with ``n`` links) of each row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast((first, second))  # two vocabulary files, a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Vocabularies(*shared.value)
        base = len(words.size_b)
        if len(words.size_a) * base > 1 << 32:
            raise ValueError("the two vocabularies have too many pairs of ids")
        for batch in slices(batches, "text", SLICE):
            sides = words.encode(batch["text"].to_pylist())
            (a, n_a), (b, n_b) = ((np.fromiter(itertools.chain.from_iterable(s), np.int64), np.array([len(x) for x in s])) for s in sides)
            ends_a, ends_b = np.cumsum(words.size_a[a]), np.cumsum(words.size_b[b])
            of_a, of_b, groups = align(ends_a, ends_b)
            # Each text ends a group, so none holds tokens of two.
            cut = np.concatenate([[0], np.cumsum(n_a)])
            edge = np.concatenate([of_a, [groups]])[cut]
            doc = np.repeat(np.arange(len(n_a)), np.diff(edge))
            hashes = [hashlib.sha256(text).hexdigest() if text else "" for text in group_texts(a, b, of_a, of_b, groups, edge)]
            pairs, links = linked_pairs(a, b, of_a, of_b, groups, doc, base)
            lists = pa.array(np.searchsorted(pairs, np.arange(len(n_a) + 1) << 32), pa.int32())
            code = pairs & 0xFFFFFFFF
            of = lambda values: pa.ListArray.from_arrays(lists, pa.array(values.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_a), pa.array(n_b), pa.array(np.diff(edge)), pa.array(hashes),
                 of(code // base), of(code % base), of(links)], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "a", "b", "n"]
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, a array<int>, b array<int>, n array<int>")


def align_vocabularies(docs: DataFrame, first: str, second: bytes) -> DataFrame:
    """How well the tokens of two vocabularies correspond in each row of ``docs`` (``doc_id``, ``text``).

    ``first`` is the text of a byte-level ``tokenizers`` file, ``second`` a ``sentencepiece`` model, which puts
    a space before each text, so the first one gets it too.  Returns ``doc_id``, the tokens of either side
    ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256``
    (of ``a1,a2|b1;a3|b2,b3``).  A pair of ids counts once for every row that links it.  ``count_sum``
    adds up the counts of all links, and ``n_best`` is the number of links whose count is the highest
    that their first id has with any.

    Texts that are null or empty, or that the second vocabulary does not give back byte by byte, have
    no tokens: all figures are 0 and the digest is empty.  Repeated rows are each counted and reported.
    """
    texts = stored(align_texts(docs, first, second).withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    pair = F.shiftleft(F.col("link.a").cast("long"), 32) + F.col("link.b")
    links = texts.select("row", F.explode(F.arrays_zip("a", "b", "n")).alias("link")).select("row", pair.alias("pair"), F.col("link.n").alias("n"))
    counts = links.groupBy("pair").agg(F.count("*").alias("docs"))
    counts = stored(counts, "pair-counts")
    a = F.shiftright("pair", 32)
    highest = counts.groupBy(a.alias("a")).agg(F.max("docs").alias("most"))
    judged = stored(counts.withColumn("a", a).join(highest, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")), "judged-pairs")
    blocks = max(1, -(-judged.count() // LOOKUP_ROWS))
    sums = None
    for block in range(blocks):
        some = F.broadcast(judged if blocks == 1 else judged.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block))
        part = links.join(some, "pair").groupBy("row").agg(
            F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("docs")).alias("count_sum"))
        sums = part if sums is None else sums.unionByName(part)
    figures = ["n_links", "n_best", "count_sum"]
    if blocks > 1:
        sums = sums.groupBy("row").agg(*[F.sum(c).alias(c) for c in figures])
    return texts.drop("a", "b", "n").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in figures], "groups_sha256")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the byte-level and the piece vocabulary below ``TOKENIZER_DIR`` over all ``documents``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        second = file.read()
    return align_vocabularies(load_table(spark, folder, "documents"), read_vocabulary(), second)
