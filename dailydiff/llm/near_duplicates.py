"""Group documents whose five-word shingles overlap by three quarters.

Each distinct shingle set gets a signature of 96 min-hashes, 16 bits each.  Signatures are cut
into 16 chunks of six; two signatures that differ in at most 31 places agree on some chunk but
for one place (pigeonhole), so every chunk is filed under its six variants that leave out one
place.  Documents filed together are compared on their full sets.  Two sets that overlap by
exactly three quarters miss each other in all chunks once in 200,000 times, sets that
overlap more less often.

Within a file not all pairs are compared: once documents are linked through others, their
own pair cannot change the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailydiff.llm.common import LOWER, PrefixHash, Words, mix, slices, split_words, stored, text_buffers, windows
from dailydiff.session import load_table

SHINGLE = 5
CHUNKS, PLACES = 16, 6
HASHES = CHUNKS * PLACES
#: Pairs whose signatures differ in more places are not compared: at an overlap of three
#: quarters 24 places differ on average, with a standard deviation of 4.2.
MOST_DIFFERENT = 45
PART_DOCUMENTS = 20_000  #: chunk keys of about this many documents are filed in one piece
BLOCK = 1 << 18  #: shingles on either side of a comparison in one task
_rng = np.random.default_rng(11)
_FACTORS = (_rng.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _rng.integers(0, 1 << 32, HASHES, np.uint32)[:, None]
_PLACE = _rng.integers(0, 1 << 62, (CHUNKS, PLACES), np.uint64) * np.uint64(2) + np.uint64(1)
_VARIANT = _rng.integers(0, 1 << 63, (CHUNKS, PLACES), np.uint64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    data = LOWER[data]
    words = split_words(data, offsets, PrefixHash(data))
    runs, _, _ = windows(words, SHINGLE)
    count = np.maximum(np.diff(words.first) - SHINGLE + 1, 0)
    ends = np.cumsum(count)
    out = []
    for i, n in enumerate(np.diff(words.first).tolist()):
        if n >= SHINGLE:
            out.append(np.unique(runs[ends[i] - count[i] : ends[i]]))
        elif n:
            short = words.hashes[words.first[i] : words.first[i + 1]]
            out.append(windows(Words(short, np.array([0, n]), short, short), n)[0] + np.uint64(n))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of the least value under each hash function."""
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    low = (shingles >> np.uint64(16)).astype(np.uint32)
    for start in range(0, len(low), 4096):
        np.minimum(least, (low[None, start : start + 4096] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least.astype(np.uint16)


def signed_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit fingerprint of the set (``high``, ``low``) and its ``signature``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(*text_buffers(batch["text"]))
            prints = [[int(mix(s).sum(dtype=np.uint64)), int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))] for s in sets]
            high, low = np.array(prints, np.uint64).view(np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(high), pa.array(low),
                 pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "high", "low", "signature"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, high long, low long, signature binary")


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """The 96 keys of each signature: each chunk without one of its places."""
    chunks = signatures.reshape(-1, CHUNKS, PLACES).astype(np.uint64) + np.uint64(1)
    parts = mix(chunks * _PLACE)
    return mix(parts.sum(axis=2, dtype=np.uint64)[:, :, None] - parts + _VARIANT).reshape(len(signatures), -1)


def _stars(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The least document of each key, and a link from it to each other document of that key."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    centre = docs[first][np.cumsum(first) - 1]
    other = centre != docs
    return keys[first], docs[first], centre[other], docs[other]


def filed_together(signed: DataFrame) -> DataFrame:
    """Links ``a < b`` between documents with a common chunk key: each to the least one there.

    Each batch keeps one document per key and sends only those on, so a key that very many
    documents share stays small.  Keys travel packed, one value per batch and partition.
    """
    parts = max(int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions")), signed.count() // PART_DOCUMENTS)

    def pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        both = np.unique(np.stack([a, b]), axis=1) if len(a) else np.zeros((2, 0), np.int64)
        return both[0], both[1]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "signature", 2_500 * 2 * HASHES):
            signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, HASHES)
            docs = np.repeat(np.asarray(batch["doc_id"]), HASHES)
            keys, least, a, b = _stars(chunk_keys(signatures).ravel(), docs)
            a, b = pairs(a, b)
            home, linked = (keys % np.uint64(parts)).astype(int), b % parts
            order, links = np.argsort(home, kind="stable"), np.argsort(linked, kind="stable")
            at, to = np.searchsorted(home[order], range(parts + 1)), np.searchsorted(linked[links], range(parts + 1))
            rows = [[x[o[c[i] : c[i + 1]]].tobytes() for i in range(parts)] for x, o, c in (
                (keys, order, at), (least, order, at), (a, links, to), (b, links, to))]
            yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), *[pa.array(r, pa.binary()) for r in rows]],
                                             ["part", "keys", "docs", "a", "b"])

    def meet(table: pa.Table) -> pa.Table:
        keys, docs, a, b = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (
            ("keys", np.uint64), ("docs", np.int64), ("a", np.int64), ("b", np.int64)))
        _, _, more_a, more_b = _stars(keys, docs)
        a, b = pairs(np.concatenate([a, more_a]), np.concatenate([b, more_b]))
        return pa.table({"a": a, "b": b})

    filed = signed.select("doc_id", "signature").mapInArrow(file, "part int, keys binary, docs binary, a binary, b binary")
    return filed.groupBy("part").applyInArrow(meet, "a long, b long").distinct()


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of both documents, as ``of_a`` and ``of_b``.

    Each side is looked up by itself, so few pairs never move the whole table.
    """
    left, right = (pairs.join(table.select(F.col("doc_id").alias(x), F.col(column).alias(f"of_{x}")), x)
                   .select("a", "b", f"of_{x}") for x in "ab")
    return left.join(right, ["a", "b"])


def alike(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs whose signatures differ in few enough places, with that number (``far``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, HASHES) for c in ("of_a", "of_b"))
            far = (left != right).sum(axis=1)
            near = pa.array(far <= MOST_DIFFERENT)
            yield pa.RecordBatch.from_arrays(
                [batch["a"].filter(near), batch["b"].filter(near), pa.array(far, pa.int32()).filter(near)], ["a", "b", "far"])

    return _with_both(pairs, signed, "signature").mapInArrow(run, "a long, b long, far int")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs with 100 * intersection >= percent * union on their full sets."""
    both = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - both
    return _with_both(pairs, sets, "shingles").where(100 * both >= percent * union).select("a", "b")


def _grouped(pairs: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The pairs of different groups, with the smaller and the larger group (``low``, ``high``)."""
    for side in "ab":
        if groups is None:
            pairs = pairs.withColumn(f"in_{side}", F.col(side))
        else:
            found = groups.select(F.col("doc_id").alias(side), "component")
            pairs = pairs.join(found, side, "left").withColumn(f"in_{side}", F.coalesce("component", side)).drop("component")
    return (pairs.where("in_a != in_b").withColumn("low", F.least("in_a", "in_b"))
            .withColumn("high", F.greatest("in_a", "in_b")).drop("in_a", "in_b"))


def merged(groups: DataFrame | None, links: DataFrame) -> DataFrame | None:
    """``groups`` (``doc_id``, ``component``: its least document) after joining those that ``links`` connect.

    Each group hangs itself below the least one it is linked to, every chain is shortened by
    pointer jumping, and the links that still connect two groups go into the next round.
    """
    while True:
        parents = stored(_grouped(links, groups).groupBy("high").agg(F.min("low").alias("low")), "parents")
        if parents.isEmpty():
            return groups
        moving = True
        while moving:
            up = parents.select(F.col("high").alias("low"), F.col("low").alias("top"))
            jumped = stored(parents.join(up, "low", "left").select(
                "high", F.coalesce("top", "low").alias("low"), F.col("top").isNotNull().alias("moved")), "parents")
            moving = not jumped.where("moved").isEmpty()
            parents = jumped.select("high", "low")
        new = parents.select(F.col("high").alias("doc_id"), F.col("low").alias("component"))
        if groups is not None:
            moved = groups.join(parents.withColumnRenamed("high", "component"), "component", "left").select(
                "doc_id", F.coalesce("low", "component").alias("component"))
            new = moved.unionByName(new.join(groups, "doc_id", "left_anti"))
        groups = stored(new, "groups")


def _compared(waiting: DataFrame, groups: DataFrame | None, sets: DataFrame, percent: int) -> DataFrame | None:
    """``groups`` after comparing all ``waiting`` pairs (``a``, ``b``, ``far``) that lie across groups.

    The closest pairs of each group come first; most of the others then lie within one group.
    """
    take = 1
    while True:
        turn = F.row_number().over(Window.partitionBy("high").orderBy("far", "a", "b"))
        waiting = stored(_grouped(waiting, groups).withColumn("turn", turn).drop("low", "high"), "waiting")
        if waiting.isEmpty():
            return groups
        chosen = stored(waiting.where(F.col("turn") <= take).select("a", "b"), "chosen")
        groups = merged(groups, stored(confirmed(chosen, sets, percent), "near-links"))
        waiting, take = waiting.where(F.col("turn") > take).drop("turn"), take * 16


def meeting_places(known: DataFrame) -> DataFrame:
    """Where documents with a common key meet: ``label``, ``doc_id``, ``component``, once each.

    ``known`` has ``key``, ``doc_id`` and ``component``.  Keys of the same documents lead to the same
    place: each takes the least group that its documents know of through any of their keys.
    """
    of_key = known.groupBy("key").agg(F.min("component").alias("least"))
    of_doc = known.join(of_key, "key").groupBy("doc_id").agg(F.min("least").alias("least"))
    label = known.join(of_doc, "doc_id").groupBy("key").agg(F.min("least").alias("label"))
    return known.join(label, "key").select("label", "doc_id", "component").distinct()


def _compare(table: pa.Table, percent: int) -> pa.Table:
    """Links between the groups that meet here, each group joined but once.

    Every document of the ``asking`` ones is compared on its full set with all others.
    """
    docs, groups, asking = (table[c].to_numpy() for c in ("doc_id", "component", "asking"))
    lists = table["shingles"].combine_chunks()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    values, ids = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    ends = np.cumsum(sizes)
    starts, held = ends - sizes, np.zeros(len(values), bool)
    _, group = np.unique(groups, return_inverse=True)
    links = []
    for i in np.flatnonzero(asking).tolist():
        other = (group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        if not other.any():
            continue
        mine = ids[starts[i] : ends[i]]
        held[mine] = True
        common = np.add.reduceat(held[ids], starts, dtype=np.int64)
        held[mine] = False
        linked = np.flatnonzero(other & (100 * common >= percent * (sizes + sizes[i] - common)))
        joined, first = np.unique(group[linked], return_index=True)
        links += [sorted((docs[i], docs[j])) for j in linked[first]]
        group[np.isin(group, joined)] = group[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def links_across(known: DataFrame, sets: DataFrame, percent: int, last: bool) -> tuple[DataFrame, bool]:
    """Links between different groups under a common key, and whether all were compared.

    At each meeting place the largest group is dealt into blocks and so are all other documents,
    by the size of their sets.  Each block of the others meets itself and each block of the largest
    group.  Two blocks of the others meet only in the ``last`` call: by then most have joined.
    """
    met = meeting_places(known).join(sets.select("doc_id", F.size("shingles").alias("size")), "doc_id")
    held = met.groupBy("label", "component").agg(F.sum("size").alias("size"))
    most = held.groupBy("label").agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.sum("size").alias("all"), F.max("size").alias("size"))
    blocks = lambda size: F.ceil(size / BLOCK).cast("int")
    places = stored(most.select("label", "largest", blocks(F.col("size")).alias("x_blocks"), blocks(F.col("all") - F.col("size")).alias("y_blocks")), "meeting-places")
    met = met.join(places, "label").withColumn("asking", F.col("component") != F.col("largest"))
    mine = lambda n: F.pmod(F.xxhash64("doc_id"), F.greatest(n, F.lit(1))).cast("int")
    every = lambda n: F.sequence(F.lit(0), n - 1)
    cell = lambda x, y: F.struct(x.cast("int").alias("x"), y.cast("int").alias("y"))
    own = mine(F.col("y_blocks"))
    of_largest = F.transform(every(F.col("y_blocks")), lambda y: cell(mine(F.col("x_blocks")), y))
    of_others = F.transform(every(F.col("x_blocks")), lambda x: cell(x, own))
    if last:  # blocks y < z of the others meet in the cell (-1 - y, z)
        of_others = F.concat(of_others, F.transform(F.filter(every(F.col("y_blocks")), lambda z: z != own),
                                                    lambda z: cell(-1 - F.least(own, z), F.greatest(own, z))))
    cells = met.select("label", "doc_id", "component", "asking", F.explode(F.when(F.col("asking"), of_others).otherwise(of_largest)).alias("cell"))
    found = cells.join(sets, "doc_id").groupBy("label", "cell").applyInArrow(lambda table: _compare(table, percent), "a long, b long")
    return found.distinct(), places.where("y_blocks > 1").isEmpty()


def link_documents(docs: DataFrame, signed: DataFrame, percent: int) -> DataFrame | None:
    """Groups (``doc_id``, ``component``) of the documents in ``signed`` that have a link; None without any.

    ``signed`` holds one document of each distinct set.  First each document is compared with
    the closest centre of its keys, then each group with more and more of the centres of other
    groups, until none is left.  Last, the documents of keys that still hold several groups meet,
    each with its full set, and only links that join two groups leave a task.
    """
    filed = stored(filed_together(signed), "filed-pairs")
    near = stored(alike(filed, signed), "near-pairs")
    # A document unlike the centres of its keys may still be like others there, so all that share a key stay.
    involved = stored(filed.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "involved")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(*text_buffers(batch["text"]))]
            lengths = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(sets)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], values], ["doc_id", "shingles"])

    texts = docs.select("doc_id", F.col("text").cast("string")).join(involved, "doc_id", "left_semi")
    sets = stored(texts.mapInArrow(run, "doc_id long, shingles array<long>"), "near-sets")

    groups = _compared(near, None, sets, percent)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, HASHES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.asarray(batch["doc_id"]), HASHES)), pa.array(chunk_keys(signatures).ravel().view(np.int64))],
                ["doc_id", "key"])

    keys = stored(signed.join(involved, "doc_id", "left_semi").select("doc_id", "signature").mapInArrow(keyed, "doc_id long, key long"), "chunk-keys")
    for last in (False, True):
        known = (keys.withColumn("component", F.col("doc_id")) if groups is None else
                 keys.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
        mixed = known.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
        known = stored(known.join(mixed.select("key"), "key"), "mixed-keys")
        if known.isEmpty():
            break
        found, all_compared = links_across(known, sets, percent, last)
        groups = merged(groups, stored(found, "near-links"))
        if all_compared:
            break
    return groups


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The group of near-duplicates that each document of ``docs`` (``doc_id``, ``text``) belongs to.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links) and ``kept`` (true for that document alone).  Words are runs of characters other
    than ASCII white space, A-Z lower-cased.  A text without words, or a null one, has no
    shingles and no links.  Rows without a ``doc_id`` are never linked and are kept.  Repeated
    rows count as one document.
    """
    signed = stored(signed_documents(docs), "signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    # Documents with equal sets are one from here on.
    distinct = stored(filled.groupBy("high", "low", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "distinct-sets")
    groups = link_documents(docs, distinct.select("doc_id", "signature"), percent)
    linked = distinct.withColumn("component", F.col("doc_id")) if groups is None else distinct.join(groups, "doc_id", "left")
    of_set = linked.select("high", "low", F.coalesce("component", "doc_id").alias("component"))
    found = signed.select("doc_id", "n_shingles", "high", "low").join(of_set, ["high", "low"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` without all but one document of each group, and one row of repeated ones.

    Rows without a ``doc_id`` all stay.
    """
    groups = stored(near_duplicates(docs.select("doc_id", "text"), percent).where(F.col("doc_id").isNotNull())
                    .groupBy("doc_id").agg(F.count("*").alias("n"), F.max("kept").alias("kept"))
                    .where("n > 1 or not kept"), "surplus")
    once = docs.join(groups.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    return once.unionByName(repeated.dropDuplicates(["doc_id"]))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all ``documents``."""
    return near_duplicates(load_table(spark, folder, "documents"))
