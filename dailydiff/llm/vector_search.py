"""Approximate nearest neighbours by inner product, with an inverted multi-index.

The two halves of each vector are quantised apart, so ``centroids`` squared cells come from
two small codebooks.  A query walks the cells in order of the summed closeness of their two
centroids, kept in a heap, until they hold enough vectors, and all of those are reranked by
the exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailydiff.llm.common import stored
from dailydiff.session import load_table

CENTROIDS = 8  #: per half
TRAINING_ROWS = 20_000  #: the codebooks are fitted on at most this many vectors, chosen by hash
#: Share of all vectors that a query reranks at least.  Unclustered vectors need this much for a recall of 0.9.
SHARE = 0.7
BLOCK_ROWS = 10_000  #: larger cells are split into blocks of about this size
QUERY_ROWS = 10_000  #: about as many queries meet a block at once


def usable(vector: Column) -> Column:
    """Not null, no null or non-finite component, and not all zeros."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_codebook(vectors: np.ndarray, centroids: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Lloyd's k-means; a centroid without vectors stays where it is."""
    distinct = np.unique(vectors, axis=0)
    centres = distinct[np.random.default_rng(seed).permutation(len(distinct))[:centroids]].astype(float)
    for _ in range(rounds):
        near = nearest(vectors, centres)
        for i in range(len(centres)):
            if (near == i).any():
                centres[i] = vectors[near == i].mean(axis=0)
    return centres


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def cells_in_order(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by falling sum of closeness, without sorting all pairs."""
    a, b = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
    heap, seen = [(-(left[a[0]] + right[b[0]]), 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (-(left[a[x]] + right[b[y]]), x, y))


def rerank(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` of one block for each query, by exact inner products in double precision."""
    out = []
    ids = rows["vec_id"].to_numpy()
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    for start in range(0, len(queries), 256):
        part = queries.iloc[start : start + 256]
        asked = np.stack(part["vector"].to_numpy()).astype(np.float64)
        scores = asked @ vectors.T
        for query, vector, row in zip(part["query_id"].to_numpy(), asked, scores):
            row[ids == query] = -np.inf
            least = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
            # The matrix product may round in another order, so ties are settled by one fixed sum.
            close = np.flatnonzero((row > -np.inf) & (row >= least - 1e-9 * max(1.0, abs(least)) if least > -np.inf else row > -np.inf))
            exact = (vectors[close] * vector).sum(axis=1)
            best = np.lexsort((ids[close], -exact))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[close][best], "score": exact[best]}))
    return pd.concat(out)


def search(vectors: DataFrame, queries: Column, k: int = 20, centroids: int = CENTROIDS, share: float = SHARE,
           training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The ``k`` nearest found for each row of ``vectors`` (``vec_id``, ``embedding``) where ``queries`` holds.

    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the smaller ``vec_id``.
    Every usable vector is indexed; rows whose id is the query's own are no candidates.
    Vectors that are null, zero, of another length than most, or hold null or non-finite
    components take no part.  Cells are always reranked whole; a query walks on until it has
    seen ``share`` of all vectors and more than ``k``.  Without usable vectors the result is
    empty.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").alias("vector")).where(
        usable(F.col("vector")) & F.col("vec_id").isNotNull())
    schema = "query_id long, rank int, vec_id long, score double"
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == sizes["n"])
    half = max(1, sizes["n"] // 2)
    sample = np.array([r["vector"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(training_rows)
                       .select("vector").toLocalIterator()], np.float64)
    books = [fit_codebook(sample[:, :half], centroids), fit_codebook(sample[:, half:], centroids)]
    width = len(books[1])

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = np.stack(frame["vector"].to_numpy()).astype(np.float64)
                yield frame.assign(cell=nearest(x[:, :half], books[0]) * width + nearest(x[:, half:], books[1]))

    kind = vectors.schema["embedding"].dataType.simpleString()
    index = stored(rows.mapInPandas(assign, f"vec_id long, vector {kind}, cell int"), "vector-cells")
    # One row per cell, at most the product of the codebook sizes.
    cells = index.groupBy("cell").agg(F.count("*").alias("n"), F.count_if(queries).alias("asked")).collect()
    held = {r["cell"]: r["n"] for r in cells}
    parts = max(1, -(-sum(r["asked"] for r in cells) // QUERY_ROWS))
    wanted = max(share * sum(held.values()), k + 1)
    blocks = {cell: -(-n // BLOCK_ROWS) for cell, n in held.items()}

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for query, vector in zip(frame["vec_id"], frame["vector"]):
                x, seen = np.asarray(vector, np.float64), 0
                for i, j in cells_in_order(books[0] @ x[:half], books[1] @ x[half:]):
                    cell = i * width + j
                    if cell in held:
                        out += [(query, vector, cell, block) for block in range(blocks[cell])]
                        seen += held[cell]
                        if seen >= wanted:
                            break
            yield pd.DataFrame(out, columns=["query_id", "vector", "cell", "block"])

    asked = index.where(queries).select("vec_id", "vector").mapInPandas(
        walk, f"query_id long, vector {kind}, cell int, block int").withColumn(
        "part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))
    per_cell = F.element_at(F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]), F.col("cell"))
    # Each block is there once for every part of the queries, so neither side of a group grows with the table.
    dealt = index.withColumn("block", F.pmod(F.xxhash64("vec_id"), per_cell).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def best(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        return rerank(queries.drop_duplicates("query_id"), rows, k)

    found = asked.groupBy("cell", "block", "part").cogroup(dealt.groupBy("cell", "block", "part")).applyInPandas(
        best, "query_id long, vec_id long, score double")
    nearest_first = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id")))
    # At most k rows from each block of the index.
    ranked = found.groupBy("query_id").agg(F.slice(nearest_first, 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of ``embeddings``."""
    return search(load_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
