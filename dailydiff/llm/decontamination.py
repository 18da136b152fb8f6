"""Find benchmark passages in training texts.

Every ten words in a row of a benchmark item are a window.  A set-similarity join finds the
windows that a document holds whole: the three-word shingles of each window are ordered by how
rare they are in the documents, and since all of them must be there, the rarest one alone is
looked up.  Its place in the window gives the only place where the window can stand; those that
would begin before the text or end after it fall out, and for the others the shingles that hold
the rest of the window must stand at their places too.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailydiff.llm.common import stored
from dailydiff.session import load_table

WINDOW = 10  #: words; an item of fewer is one window
SHINGLE = 3  #: words; a window of fewer is one shingle
#: The benchmark's side of a look-up is sent to all tasks, at most this many rows at a time.
LOOKUP_ROWS = 500_000

# All ASCII other than digits and letters parts words.
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case; a null has none."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, _BREAKS), "")


def _placed(table: DataFrame, size: int) -> DataFrame:
    """One row per ``size`` words in a row of each row's ``words``: their hash ``shingle`` and place ``at``.

    All other columns are kept, with the number of words as ``n_words``.  The words themselves are
    not: they would be copied into every row.
    """
    keys = [c for c in table.columns if c != "words"]
    n = F.size("words")
    runs = F.arrays_zip(*[F.slice("words", i + 1, n).alias(f"w{i}") for i in range(size)])
    each = table.withColumn("n_words", n).where(n >= size).select(*keys, "n_words", F.posexplode(runs).alias("at", "run"))
    return each.where(F.col("at") + size <= F.col("n_words")).select(
        *keys, "n_words", "at", F.xxhash64(F.lit(size), *[F.col("run")[f"w{i}"] for i in range(size)]).alias("shingle"))


def _in_blocks(table: DataFrame) -> Iterator[DataFrame]:
    """``table`` in blocks that are small enough to send to every task."""
    blocks = max(1, -(-table.count() // LOOKUP_ROWS))
    for block in range(blocks):
        yield F.broadcast(table if blocks == 1 else table.where(F.pmod(F.xxhash64("shingle"), F.lit(blocks)) == block))


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id`` (as text) and ``words`` of each window of ``items`` (``item_id``, ``text``)."""
    worded = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return worded.select("item_id", F.explode(F.transform(starts, lambda at: F.slice("words", at, window))).alias("words")).distinct()


def _union(tables: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, tables)


def find_windows(texts: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """Where the ``windows`` (``window_id``, ``words``: ``size`` or more) stand in ``texts`` (``words`` and key columns).

    Returns the key columns, ``window_id``, ``start`` (words from 0) and ``length``.
    """
    keys = [c for c in texts.columns if c != "words"]
    wanted = stored(_placed(windows, size), "window-shingles")
    known = stored(wanted.select("shingle").distinct(), "known-shingles")
    # One scan finds all that the benchmark shares with the texts; the rest works on these few rows.
    shared = stored(_union([_placed(texts, size).join(block, "shingle") for block in _in_blocks(known)]), "shared-shingles")
    counts = shared.groupBy("shingle").count()
    rarest = F.min_by(F.struct("shingle", "at", "n_words"), F.struct(F.coalesce("count", F.lit(0)), "shingle", "at"))
    prefixes = stored(wanted.join(counts, "shingle", "left").groupBy("window_id").agg(rarest.alias("rarest")).select(
        "window_id", "rarest.shingle", F.col("rarest.at").alias("before"), F.col("rarest.n_words").alias("length")), "window-prefixes")
    start = F.col("at") - F.col("before")
    possible = _union([
        shared.join(block, "shingle").where((start >= 0) & (start + F.col("length") <= F.col("n_words")))  # positional and length filter
        .select(*keys, "window_id", start.alias("start"), "length") for block in _in_blocks(prefixes)]).distinct()
    # These shingles hold every word of a window; all must stand at their place.
    needed = stored(wanted.where((F.col("at") % size == 0) | (F.col("at") == F.col("n_words") - size)).select("window_id", "shingle", F.col("at").alias("after")), "window-parts")
    parts = _union([possible.join(block, "window_id").withColumn("at", F.col("start") + F.col("after")) for block in _in_blocks(needed)])
    held = parts.join(shared.select(*keys, "at", "shingle"), [*keys, "at", "shingle"], "left_semi")
    return (held.groupBy(*keys, "window_id", "start", "length").count()
            .where(F.col("count") == F.ceil(F.col("length") / size)).drop("count"))


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """How much of each row of ``docs`` (``doc_id``, ``text``) stands in ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any window of an item), ``n_items``,
    ``items`` (ids of the items with a window there, as text, sorted) and ``contaminated``.
    Words are runs of digits, letters (A-Z lower-cased) and non-ASCII characters.  Null and empty
    texts have no words and no windows.  Repeated rows are each reported.  Items with equal
    windows are all named; an item without an id marks words but is not counted.
    """
    of_items = stored(benchmark_windows(items, window).withColumn("window_id", F.xxhash64("words")), "windows")
    windows = of_items.select("window_id", "words").distinct()
    key = ["id", "version"]  # neither is null
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(F.col("doc_id").isNull(), "text").alias("version"),
                        words_of(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(shingle))
    sizes = sorted(r[0] for r in windows.select(length).distinct().collect())  # at most `shingle` rows
    rows = texts.select("doc_id", *key, F.size("words").cast("long").alias("n_words"))
    if not sizes:
        nothing = F.array().cast("array<string>")
        return rows.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.lit(0).cast("long").alias("n_items"),
                           nothing.alias("items"), F.lit(False).alias("contaminated"))
    hits = stored(_union([find_windows(texts.drop("doc_id"), windows.where(length == size), size) for size in sizes]), "window-hits")
    # The words of a document that its windows cover: each window adds what lies beyond the ones before it.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))),
        F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("n")),
        lambda s, w: F.struct(F.greatest(s["reach"], w["end"]).alias("reach"),
                              (s["n"] + F.greatest(w["end"] - F.greatest(s["reach"], w["start"]), F.lit(0))).alias("n")))["n"]
    marked = hits.groupBy(*key).agg(covered.alias("n_hit"))
    named = (hits.select(*key, "window_id").distinct().join(of_items.select("window_id", "item_id"), "window_id")
             .groupBy(*key).agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    rows = rows.join(marked, key, "left").join(named, key, "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return rows.select("doc_id", "n_words", n_hit.cast("long").alias("n_hit"), F.size(items_found).cast("long").alias("n_items"),
                       items_found.alias("items"), (n_hit > 0).alias("contaminated"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ``benchmark`` in all ``documents``; the ids of their items as one digest."""
    found = decontaminate(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
