"""Mix sources to target weights under one token budget.

The budget runs down a tree (domain, language, source).  At each node it is shared among
the children by weight; a child that holds less than its share gives the rest to its
siblings, and only what a whole subtree cannot supply goes back up to the siblings of its
parent.  Each leaf then supplies its documents in a seeded order, epoch after epoch.
All steps are Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailydiff.llm.common import stored
from dailydiff.session import load_table

LEVELS = ("domain", "lang", "source")
#: Weights of children under one parent; all others have weight 1.
WEIGHTS = {"domain": {"reference": 2.0, "web": 1.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}
#: Domain of each source; all others are "web".
DOMAINS = {f"src{i}": "reference" for i in range(1, 6)}
BUDGET_SHARE = 0.8  #: of all tokens of the input
TOKEN = r"[^\x20\x09-\x0D]+"


def _looked_up(column: str, values: Mapping[str, object], otherwise: object) -> Column:
    if not values:
        return F.lit(otherwise)
    table = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return F.coalesce(F.try_element_at(table, F.coalesce(F.col(column).cast("string"), F.lit(""))), F.lit(otherwise))


def _shared_out(nodes: DataFrame, parent: list[str], weight: Column) -> DataFrame:
    """Give each node (``supply``) its part of its parent's ``budget``.

    With the nodes in order of supply per weight, those that the common level would drain
    come first.  A node is drained if the budget covers all before it and this level for it
    and all after it; the others share what is left by weight.
    """
    order = Window.partitionBy(*parent).orderBy("level", "tie")
    before, all_ = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*parent)
    zero = F.lit(0.0)
    out = (nodes.withColumn("weight", weight).withColumn("level", F.col("supply") / F.col("weight"))
           .withColumn("passed", F.coalesce(F.sum("supply").over(before), zero))
           .withColumn("rest", F.sum("weight").over(all_) - F.coalesce(F.sum("weight").over(before), zero))
           .withColumn("drained", F.col("passed") + F.col("level") * F.col("rest") <= F.col("budget"))
           .withColumn("left", F.col("budget") - F.sum(F.when(F.col("drained"), F.col("supply")).otherwise(0.0)).over(all_))
           .withColumn("open", F.sum(F.when(F.col("drained"), 0.0).otherwise(F.col("weight"))).over(all_)))
    part = F.when(F.col("drained"), F.col("supply")).otherwise(F.col("weight") * F.col("left") / F.col("open"))
    return out.withColumn("budget", part).drop("weight", "level", "passed", "rest", "drained", "left", "open")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 budget: float, max_epochs: int) -> DataFrame:
    """Tokens to take from each leaf (``budget``); ``leaves`` has one row per leaf with its ``tokens``."""
    supply = leaves.withColumn("supply", F.col("tokens") * F.lit(float(max_epochs)))
    known = None
    for depth, level in enumerate(levels):
        parent, path = list(levels[:depth]), list(levels[: depth + 1])
        nodes = supply.groupBy(*path).agg(F.sum("supply").alias("supply"))
        if known is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            nodes = _joined(nodes, known, parent, "budget")
        known = _shared_out(nodes.withColumn("tie", F.col(level)), parent, _looked_up(level, weights.get(level, {}), 1.0))
        known = known.select(*path, "budget")
    return _joined(leaves, known, list(levels), "budget")


def _joined(left: DataFrame, right: DataFrame, keys: list[str], *columns: str, how: str = "inner") -> DataFrame:
    """Left rows with ``columns`` of the right row of equal keys, nulls being equal."""
    named = right.select(*[F.col(k).alias(f"_{k}") for k in keys], *columns)
    on = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(named, on, how).drop(*[f"_{k}" for k in keys])


def mix_sources(docs: DataFrame, weights: Mapping[str, Mapping[str, float]] = WEIGHTS, levels: Sequence[str] = LEVELS,
                budget_share: float = BUDGET_SHARE, max_epochs: int = 1, seed: int = 7) -> DataFrame:
    """Select rows of ``docs`` (``doc_id``, ``text`` and the ``levels``) to the target weights.

    Returns the columns of ``docs`` with ``n_tokens`` (words of the text) and ``epoch``.
    The budget is ``budget_share`` of all tokens; a leaf can supply each document up to
    ``max_epochs`` times.  A leaf gives whole epochs first, then the longest prefix of one
    more seeded order that stays within its budget.  Null levels are a value of their own.
    Null or empty texts hold no tokens; they go with the rows of their leaf.  Repeated rows
    are taken or left together.  The result for an empty table is empty.
    """
    leaf = list(levels)
    tokens = F.coalesce(F.regexp_count("text", F.lit(TOKEN)), F.lit(0)).cast("long")
    counted = stored(docs.select("doc_id", *leaf, tokens.alias("n_tokens")), "mix-tokens")
    leaves = stored(counted.groupBy(*leaf).agg(F.sum("n_tokens").alias("tokens")), "mix-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    whole = F.when(F.col("tokens") == 0, 1).otherwise(F.floor(F.col("budget") / F.col("tokens") + 1e-9)).cast("int")
    budgets = stored(
        leaf_budgets(leaves, levels, weights, budget_share * total, max_epochs)
        .withColumn("whole", whole).withColumn("more", F.col("budget") - F.col("whole") * F.col("tokens")), "mix-budgets")

    # Where the last, partial epoch ends: first the range of the seeded order, then the place in it.
    place = F.xxhash64(F.lit(seed), "whole", "doc_id")
    placed = _joined(counted, budgets, leaf, "whole", "more").select(
        *leaf, "more", "n_tokens", place.alias("place"), F.shiftright(place, 52).alias("range"))  # 4,096 ranges of a leaf
    ranges = placed.groupBy(*leaf, "range").agg(F.sum("n_tokens").alias("tokens"), F.first("more").alias("more"))
    running = F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("range"))
    last = stored(ranges.withColumn("upto", running).where("upto > more and upto - tokens <= more")
                  .select(*leaf, "range", (F.col("more") - F.col("upto") + F.col("tokens")).alias("rest")), "mix-ranges")
    within = _joined(placed.withColumnRenamed("range", "at"), last, leaf, "range", "rest").where("at = range")
    used = F.sum("n_tokens").over(Window.partitionBy(*leaf).orderBy("place"))
    ends = within.withColumn("used", used).where("used <= rest").groupBy(*leaf).agg(F.max("place").alias("end"))
    starts = last.select(*leaf, F.shiftleft(F.col("range").cast("long"), 52).alias("start"))
    cuts = _joined(budgets.select(*leaf, "whole"), starts, leaf, "start", how="left")
    cuts = _joined(cuts, ends, leaf, "end", how="left")
    # Without a place in the range, the prefix ends before the range begins; before the first one nothing is left.
    before = F.when(F.col("start") > F.lit(-(1 << 63)), F.try_subtract("start", F.lit(1)))
    cuts = stored(cuts.select(*leaf, "whole", F.coalesce("end", before).alias("end")), "mix-cuts")

    chosen = _joined(docs.withColumn("n_tokens", tokens), cuts.withColumnRenamed("whole", "_whole")
                     .withColumnRenamed("end", "_end"), leaf, "_whole", "_end")
    taken = F.xxhash64(F.lit(seed), F.col("_whole"), "doc_id") <= F.col("_end")
    copies = F.col("_whole") + F.when(taken, 1).otherwise(0)
    return (chosen.withColumn("_copies", copies).where("_copies > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))).drop("_whole", "_end", "_copies"))


def with_domain(docs: DataFrame, domains: Mapping[str, str] = DOMAINS) -> DataFrame:
    """Add the domain that each source belongs to."""
    return docs.withColumn("domain", _looked_up("source", domains, "web"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of ``documents`` that make up the mix, up to two epochs of each."""
    docs = with_domain(load_table(spark, folder, "documents").select("doc_id", "text", "lang", "source"))
    return mix_sources(docs, max_epochs=2).select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")
