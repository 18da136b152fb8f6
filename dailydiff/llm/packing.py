"""Pack tokenised documents into training sequences that all hold the target mixture.

Each source is a queue of tokens, served a quantum at a time by deficit round-robin: a source
earns credit in proportion to its target share and is served when it has earned the middle
of its next quantum.  The turn of every quantum follows from the shares alone, so all tasks
know where their tokens go, and credit carries over from window to window and from partition
to partition without a sequential pass.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailydiff.llm.common import slices, stored, text_buffers
from dailydiff.session import load_table

SEQUENCE = 2048
QUANTUM = 256  #: a sequence holds eight turns
END_ID = 1  #: closes every document
#: How byte-level vocabularies cut text before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHED_WORDS = 600_000


def _byte_of() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _WordIds(dict):
    """Token ids, as bytes, of a word with the space before it; filled when first asked for.

    None for what is no word: the empty one, and one with white space at either end.
    """

    def __init__(self, encoding, dtype: str, added: dict[str, int]):
        super().__init__()
        self.added = {text: np.array([i], dtype).tobytes() for text, i in added.items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.encoding, self.dtype, self.kind = encoding, dtype, "H" if dtype == "<u2" else "I"

    def ids(self, text: str) -> bytes:
        return array(self.kind, self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        plain = word and not word[0].isspace() and not word[-1].isspace()
        out = self[word] = self.ids(" " + word) if plain else None
        return out


def byte_level_tokens(vocabulary: str) -> dict[bytes, int]:
    """The bytes and the id of each token of a byte-level ``tokenizers`` file, special ones left out."""
    model, byte_of = json.loads(vocabulary), _byte_of()
    special = {t["content"] for t in model.get("added_tokens", []) if t.get("special")}
    return {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}


def load_tokenizer(vocabulary: str) -> _WordIds:
    """An encoder for a byte-level BPE vocabulary, given as the JSON text of a ``tokenizers`` file."""
    import tiktoken

    ranks = byte_level_tokens(vocabulary)
    encoding = tiktoken.Encoding("byte_bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
    added = {t["content"]: t["id"] for t in json.loads(vocabulary).get("added_tokens", [])}
    return _WordIds(encoding, "<u2" if max([*ranks.values(), *added.values()]) < 1 << 16 else "<u4", added)


def encode(text: str, words: _WordIds) -> bytes:
    """Token ids of ``text``.

    No token spans a single space between two other characters, so such a text is encoded
    word by word; texts with other white space next to a space are encoded whole.  Where the text
    spells out an added token of the vocabulary, it is that token, and what stands before and
    after is encoded by itself.
    """
    if any(mark in text for mark in words.added):
        return b"".join([words.added.get(part) or encode(part, words) for part in words.marks.split(text) if part])
    first, *rest = text.split(" ")
    parts = [words[w] for w in rest]
    if not first or first[-1].isspace() or None in parts:
        return words.ids(text)
    return words.ids(first) + b"".join(parts)


def tokenise(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens`` and ``ids`` (little-endian unsigned integers) of each document."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)  # the vocabulary file, a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_tokenizer(shared.value)
        end = np.array([end_id], words.dtype).tobytes()
        for batch in slices(batches, "text"):
            ids = [encode(text or "", words) + end for text in batch["text"].to_pylist()]
            width = np.dtype(words.dtype).itemsize
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], pa.array([len(i) // width for i in ids], pa.int64()),
                 pa.array([width] * len(ids), pa.int32()), pa.array(ids, pa.binary())],
                ["doc_id", "source", "n_tokens", "width", "ids"])

    return docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, source string, n_tokens long, width int, ids binary")


def turns(source: int, quanta: np.ndarray, held: np.ndarray) -> np.ndarray:
    """The turn, counted over all sources, at which ``source`` is served each of its ``quanta``.

    ``held`` has the number of whole quanta of each source.  Quantum ``j`` of ``n`` is due at
    ``(2j + 1) / 2n`` of the way; its turn is the number of quanta due before, ties by source.
    """
    own = int(held[source])
    if own > 1 << 30:  # products need more than 64 bits
        quanta = quanta.astype(object)
    turn = quanta * 0
    for other, count in enumerate(held.tolist()):
        passed = (2 * quanta + 1) * count - (0 if other < source else 1)
        turn = turn + (passed // own + 1) // 2
    return turn.astype(np.int64)


def place_pieces(source: np.ndarray, start: np.ndarray, length: np.ndarray, held: np.ndarray, tails: np.ndarray,
                 total: int, size: int, quantum: int) -> np.ndarray:
    """Where the tokens of documents go, each from ``start`` on in the queue of its ``source``.

    Returns rows ``document, first token within it, length, sequence, offset``.  Whole quanta
    go to their turns; what is left of each source follows after all turns, from ``tails`` on.
    The last tokens, too few for a sequence, form sequences of falling powers of two, so no
    sequence needs padding.
    """
    first = start // quantum
    count = np.where(length > 0, (start + length - 1) // quantum - first + 1, 0)
    doc = np.repeat(np.arange(len(start)), count)
    cut = np.arange(len(doc)) - (np.cumsum(count) - count)[doc] + first[doc]
    begin = np.maximum(cut * quantum, start[doc])
    n = np.minimum((cut + 1) * quantum, (start + length)[doc]) - begin
    owner = source[doc]
    place, whole = tails[owner], cut < held[owner]
    for one in np.unique(owner[whole]).tolist():
        mine = whole & (owner == one)
        place[mine] = turns(one, cut[mine], held) * quantum
    place += begin - cut * quantum
    rows = np.stack([doc, begin - start[doc], n, place // size, place % size], axis=1)
    # Only what follows the whole quanta can cross into another sequence.
    simple = (place + n <= total // size * size) & (place % size + n <= size)
    more = []
    for (at_doc, at, left, _, _), to in zip(rows[~simple].tolist(), place[~simple].tolist()):
        while left:
            sequence, offset, room = _sequence(to, total, size)
            step = min(left, room)
            more.append((at_doc, at, step, sequence, offset))
            at, to, left = at + step, to + step, left - step
    rows = np.concatenate([rows[simple], np.array(more, np.int64).reshape(-1, 5)])
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    new = np.ones(len(rows), bool)  # neighbours in the same sequence are one piece
    new[1:] = ((rows[1:, [0, 3]] != rows[:-1, [0, 3]]).any(axis=1)
               | (rows[1:, 4] != rows[:-1, 4] + rows[:-1, 2]))
    out = rows[new]
    if len(out):
        out[:, 2] = np.add.reduceat(rows[:, 2], np.flatnonzero(new))
    return out


def _sequence(place: int, total: int, size: int) -> tuple[int, int, int]:
    """Sequence, offset and room left there of a place in the whole stream."""
    sequence, full = place // size, total // size
    if sequence < full:
        return sequence, place % size, size - place % size
    left, at = total % size, place - full * size
    while True:
        part = 1 << (left.bit_length() - 1)
        if at < part:
            return sequence, at, part - at
        sequence, at, left = sequence + 1, at - part, left - part


def pack(docs: DataFrame, vocabulary: str, size: int = SEQUENCE, quantum: int = QUANTUM, end_id: int = END_ID) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``source``, ``text``) into sequences of ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``, ``source`` and the
    piece's ``ids``.  The target mixture is that of all tokens, so every window holds each
    source's share to within one quantum and no token is left over.  A null or empty text is
    the end id alone, a null source the empty one; repeated rows are packed each.
    """
    if size % quantum:
        raise ValueError("size must be a multiple of quantum")
    spark = docs.sparkSession
    tokens = stored(tokenise(docs, vocabulary, end_id).withColumn("row", F.monotonically_increasing_id()), "pack-tokens")

    # Each document's place in its source's queue: a running sum over ranges, then within one.
    narrow = tokens.select("row", "source", "n_tokens", F.pmod(F.xxhash64("row"), F.lit(1024)).alias("range"))
    per_range = narrow.groupBy("source", "range").agg(F.sum("n_tokens").alias("tokens"))
    ranges = stored(per_range.withColumn("before", F.sum("tokens").over(
        Window.partitionBy("source").orderBy("range")) - F.col("tokens")), "pack-ranges")
    within = F.sum("n_tokens").over(Window.partitionBy("source", "range").orderBy("row")) - F.col("n_tokens")
    queued = (narrow.withColumn("within", within).join(ranges, ["source", "range"])
              .select("row", (F.col("before") + F.col("within")).alias("queued")))

    # One row per source.
    sources = {r["source"]: r["tokens"] for r in
               ranges.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy("source").collect()}
    number = {source: i for i, source in enumerate(sources)}
    sums = np.array(list(sources.values()), np.int64)
    held, rest = sums // quantum, sums % quantum
    tails, total = held.sum() * quantum + np.cumsum(rest) - rest, int(sums.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            source = np.array([number[x] for x in batch["source"].to_pylist()], np.int64)
            rows = place_pieces(source, np.asarray(batch["queued"]), np.asarray(batch["n_tokens"]), held, tails, total, size, quantum)
            data, first = text_buffers(batch["ids"])
            width = batch["width"][0].as_py()
            ids = data.view(f"<u{width}").astype("<u4")
            doc, at, length, sequence, offset = rows.T
            begin = first[doc] // width + at
            pieces = [ids[a:b].tobytes() for a, b in zip(begin.tolist(), (begin + length).tolist())]
            crc = pa.array([zlib.crc32(piece) for piece in pieces], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(doc)), pa.array(at), pa.array(length), crc, batch["n_tokens"].take(pa.array(doc)),
                 pa.array(sequence), pa.array(offset), batch["source"].take(pa.array(doc)), pa.array(pieces, pa.binary())], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source", "ids"]
    return tokens.join(queued, "row").drop("row").mapInArrow(
        run, ", ".join(f"{n} long" for n in names[:7]) + ", source string, ids binary")


def read_vocabulary(path: str | None = None) -> str:
    """The text of a ``tokenizers`` file; by default the byte-level one below ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all ``documents``; one row per piece, without its ids."""
    return pack(load_table(spark, folder, "documents"), read_vocabulary()).drop("ids", "source")
