"""Mine hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Anchors are scored in blocks.  A minimum spanning tree joins the anchors of a block, and they are
visited from its root on.  What a row scored at the parent anchor, plus and minus the length of
the tree's edge times the length of the row, bounds its score at the child.  Only rows whose
bounds reach into the wanted range are scored there; the others pass their bounds on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailydiff.llm.common import stored

SCALE = 256  #: vectors are rounded down to whole steps of 1/256, so scores are whole numbers
#: Most anchors and most rows, about, that are compared in one piece.
ANCHORS, ROWS = 2048, 2048
#: Longer vectors take no part: up to here whole-number scores are exact in double precision.
LONGEST = 2.0**26


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree: rows with parents first, the parent of each (-1: none) and the distance to it."""
    n = len(vectors)
    squares = (vectors**2).sum(axis=1)
    far, parent = np.full(n, np.inf), np.full(n, -1)
    order, distance, left = np.zeros(n, np.int64), np.zeros(n), np.ones(n, bool)
    at = 0
    for i in range(n):
        order[i], left[at] = at, False
        distance[at] = np.sqrt(far[at]) if i else 0.0
        here = np.maximum(squares + squares[at] - 2 * vectors @ vectors[at], 0)
        closer = left & (here < far)
        far[closer], parent[closer] = here[closer], at
        if i + 1 < n:
            at = int(np.argmin(np.where(left, far, np.inf)))
    return order, parent, distance


def bounded_scores(anchors: np.ndarray, rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
                   ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor the rows that ``wanted`` picks by their least and largest possible score, and their scores."""
    order, parent, distance = spanning_tree(anchors)
    size = np.sqrt((rows**2).sum(axis=1)) * (1 + 1e-9)
    children = np.bincount(parent[parent >= 0], minlength=len(anchors))
    bounds = {}
    for at in order.tolist():
        up = int(parent[at])
        if up < 0:
            low = high = rows @ anchors[at]
            chosen = np.flatnonzero(wanted(at, low, high))
            exact = low[chosen]
        else:
            reach = distance[at] * size + 1e-3
            low, high = bounds[up][0] - reach, bounds[up][1] + reach
            chosen = np.flatnonzero(wanted(at, low, high))
            exact = rows[chosen] @ anchors[at]
            low[chosen] = high[chosen] = exact
            children[up] -= 1
            if not children[up]:
                del bounds[up]
        if children[at]:
            bounds[at] = low, high
        yield at, chosen, exact


class _Side:
    """One side of a comparison: each ``vec_id`` once, the one with the smallest label and vector."""

    def __init__(self, table: pa.Table, scale: int):
        vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        vectors = np.floor(vectors.astype(np.float64).reshape(len(table), -1) * scale)
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.at = np.arange(len(ids))
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort((*vectors.T[::-1], labels, ids))
            self.at = order[np.concatenate([[True], ids[order][1:] != ids[order][:-1]])]
        self.ids, self.labels, self.vectors = ids[self.at], labels[self.at], vectors[self.at]


def _meet(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Bring every block of anchors together with every block of rows."""
    blocks, chunks = max(1, -(-counts[0] // ANCHORS)), max(1, -(-counts[1] // ROWS))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Both sides may come from one table, so one of them gets columns of its own.
    left = anchors.select([F.col(c).alias(c) for c in anchors.columns]).withColumn("block", part(blocks)).withColumn("chunk", every(chunks))
    right = rows.withColumn("chunk", part(chunks)).withColumn("block", every(blocks))
    return left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk")).applyInArrow(compare, schema)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95, scale: int = SCALE) -> DataFrame:
    """The best rows of another label for each anchor and each of its closest rows of the same label.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` tells which of its rows are anchors.
    A row's score is its inner product with the anchor, on vectors rounded down to whole steps of
    ``1/scale``.  An anchor's positives are the ``positives`` other rows of its label that score highest.
    For each of them the ``negatives`` highest rows of other labels are returned that score ``least`` to
    ``most`` percent of it: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Ties go to the smaller ``vec_id``.

    Rows take no part if id, label or vector is null, a component is null or not finite, the vector
    has another length than most, or it is so long that scores would not be exact.  Repeated
    rows of one ``vec_id`` count once, with the smallest label.
    """
    names = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), anchors.alias("asked")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(~bad, F.lit(False))
        & (scale * (length + F.sqrt(F.size("vector"))) < LONGEST))
    usual = rows.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"), F.count_if("asked").alias("asked")) \
        .orderBy(F.desc("rows"), "n").first()
    if usual is None or not usual["n"]:
        return vectors.sparkSession.createDataFrame([], names + ", rank int").select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    rows = rows.where(F.size("vector") == usual["n"])
    counts = usual["asked"], usual["rows"]
    asked, rows = rows.where("asked").drop("asked"), rows.drop("asked")

    def closest(left: pa.Table, right: pa.Table) -> pa.Table:
        """The best rows of the anchor's own label in one block."""
        out = [np.zeros((3, 0), np.int64)]
        if len(left) and len(right):
            a, b = _Side(left, scale), _Side(right, scale)

            def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                same = (b.labels == a.labels[at]) & (b.ids != a.ids[at])
                if same.sum() > positives:
                    same &= high >= np.partition(low[same], -positives)[-positives]
                return same

            for at, chosen, score in bounded_scores(a.vectors, b.vectors, wanted):
                best = np.lexsort((b.ids[chosen], -score))[:positives]
                out.append(np.stack([np.full(len(best), a.ids[at]), b.ids[chosen][best], score[best].astype(np.int64)]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(out, axis=1))))

    def first(table: DataFrame, keys: list[str], name: str, n: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{name}_score"), f"{name}_id")
        return table.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    found = _meet(asked, rows, counts, closest, "anchor_id long, positive_id long, positive_score long")
    chosen = stored(first(found, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("positives"), F.collect_list("positive_score").alias("scores")), "positives")

    def in_range(left: pa.Table, right: pa.Table) -> pa.Table:
        """For each positive the best rows of other labels in one block."""
        out = [np.zeros((5, 0), np.int64)]
        if len(left) and len(right):
            a, b = _Side(left, scale), _Side(right, scale)
            pairs = [(np.array(p), np.array(s)) for p, s in zip(*(left[c].take(pa.array(a.at)).to_pylist() for c in ("positives", "scores")))]

            def wanted(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                scores = pairs[at][1]
                inside = np.zeros(len(low), bool)
                for score in scores[scores >= 0].tolist():  # below zero the range is empty
                    inside |= (100 * high >= least * score) & (100 * low <= most * score)
                return inside & (b.labels != a.labels[at])

            for at, rows_at, score in bounded_scores(a.vectors, b.vectors, wanted):
                order = np.lexsort((b.ids[rows_at], -score))
                ids, score = b.ids[rows_at][order], score[order].astype(np.int64)
                for positive, limit in zip(*pairs[at]):
                    hits = np.flatnonzero((least * limit <= 100 * score) & (100 * score <= most * limit))[:negatives]
                    same = np.ones(len(hits), np.int64)
                    out.append(np.stack([same * a.ids[at], same * positive, ids[hits], same * limit, score[hits]]))
        columns = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
        return pa.table(dict(zip(columns, np.concatenate(out, axis=1))))

    mined = _meet(asked.join(chosen, "vec_id"), rows, counts, in_range, names)
    return first(mined, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
