"""Snapshot files (``snapshots``): decoding, validation and flattening to readings.

A snapshot is one whole JSON document as bytes, in the feed's declared encoding::

    {"note": ..., <root_field>: {"yyyy-MM-dd": {<payload_field>: {code: total, ...}}, ...}}

Spark's JSON readers collapse repeated object keys (maps keep one entry, variants
reject the document), but the load rules need every occurrence: a repeated date
key means "the last one wins", a repeated code makes the file unusable, and the
date-key audit counts every occurrence.  So the only Python step is a tokenizer
that turns each body into a typed, order-preserving nested value (about a megabyte
of bodies at a time, spread over files); every rule, reason and flattening step after it is
a Spark SQL expression over that structure.
"""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailydiff.functions.values import parse_date_strict, readable_date

# The tokenizer runs in Python workers; ship it by value so executors need only
# pyarrow, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CODE = pa.struct([("code", pa.string()), ("kind", pa.string()), ("num", pa.int64())])
_DAY = pa.struct(
    [
        ("key", pa.string()),
        ("pos", pa.int32()),
        ("last", pa.bool_()),
        ("entry_kind", pa.string()),
        ("payload_kind", pa.string()),
        ("codes", pa.list_(_CODE)),
    ]
)
_OUT = pa.schema(
    [
        ("snapshot_id", pa.int64()),
        ("feed_id", pa.int64()),
        ("arrived_at", pa.timestamp("us", tz="UTC")),
        ("body_bytes", pa.int64()),
        ("body_hash", pa.string()),
        ("parsed", pa.bool_()),
        ("root_state", pa.string()),
        ("days", pa.list_(_DAY)),
    ]
)
TOKENS_DDL = (
    "snapshot_id bigint, feed_id bigint, arrived_at timestamp, body_bytes bigint, body_hash string, "
    "parsed boolean, root_state string, "
    "days array<struct<key:string, pos:int, last:boolean, entry_kind:string, payload_kind:string, "
    "codes:array<struct<code:string, kind:string, num:bigint>>>>"
)
_PASS = ["snapshot_id", "feed_id", "arrived_at", "body_bytes", "body_hash"]

_INT64_MAX = 2**63 - 1

# Bodies are tokenized in pieces of about this many bytes: as Python objects they take
# some fifty times their size.  A longer body is a piece of its own.
_PIECE_BYTES = 1 << 20


class _Obj(list):
    """A JSON object as its list of (key, value) pairs, repeated keys kept."""


def _kind(v) -> str:
    if isinstance(v, _Obj):
        return "object"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array"


def _code(code: str, v) -> dict:
    """One payload entry: kind 'int' for a non-negative whole number in BIGINT range."""
    if v is None:
        return {"code": code, "kind": "null", "num": None}
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return {"code": code, "kind": _kind(v), "num": None}
    if isinstance(v, float) and not v.is_integer():
        return {"code": code, "kind": "fraction", "num": None}
    n = int(v)
    if n < 0 or n > _INT64_MAX:
        return {"code": code, "kind": "out_of_range", "num": None}
    return {"code": code, "kind": "int", "num": n}


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _storable(pairs: list) -> _Obj:
    """An object whose keys can be written as UTF-8 (a lone surrogate cannot)."""
    for key, _ in pairs:
        key.encode()
    return _Obj(pairs)


def _tokenize(body: bytes, encoding: str, root: str, payload: str):
    """Parse one body into (parsed, root_state, days)."""
    try:
        text = body.decode("latin-1" if encoding.lower().replace("_", "-") in ("latin-1", "iso-8859-1", "latin1")
                           else "utf-8")
        doc = json.loads(text, object_pairs_hook=_storable if "\\u" in text else _Obj, parse_constant=_no_constant)
    except (UnicodeDecodeError, ValueError, RecursionError):
        return False, None, None
    if not isinstance(doc, _Obj):
        return False, None, None
    hits = [v for k, v in doc if k == root]
    if not hits:
        return True, "absent", None
    top = hits[-1]
    if top is None:
        return True, "null", None
    if not isinstance(top, _Obj):
        return True, "other", None
    last_pos = {k: i for i, (k, _) in enumerate(top)}
    days = []
    for i, (key, entry) in enumerate(top):
        entry_kind = _kind(entry)
        payload_kind, codes = None, None
        if isinstance(entry, _Obj):
            found = [v for k, v in entry if k == payload]
            if not found:
                payload_kind = "missing"
            else:
                p = found[-1]
                payload_kind = _kind(p)
                if isinstance(p, _Obj):
                    codes = [_code(c, v) for c, v in p]
        days.append(
            {
                "key": key,
                "pos": i,
                "last": last_pos[key] == i,
                "entry_kind": entry_kind,
                "payload_kind": payload_kind,
                "codes": codes,
            }
        )
    return True, "object", days


def _pieces(batches):
    """Cut batches between rows into pieces of about ``_PIECE_BYTES`` of bodies."""
    for batch in batches:
        start, held = 0, 0
        for i, size in enumerate(batch["body_bytes"].to_pylist()):
            if held and held + (size or 0) > _PIECE_BYTES:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        yield batch.slice(start)


def _tokenize_batches(batches):
    for piece in _pieces(batches):
        cols = piece.to_pydict()
        out = {k: cols[k] for k in _PASS}
        parsed_col, state_col, days_col = [], [], []
        for body, enc, root, payload in zip(cols["body"], cols["encoding"], cols["root_field"], cols["payload_field"]):
            parsed, state, days = _tokenize(body, enc, root, payload)
            parsed_col.append(parsed)
            state_col.append(state)
            days_col.append(days)
        out.update(parsed=parsed_col, root_state=state_col, days=days_col)
        yield pa.RecordBatch.from_pydict(out, schema=_OUT)


def tokenize_snapshots(snapshots: DataFrame, feeds: DataFrame) -> DataFrame:
    """Decode and tokenize every snapshot body with its feed's encoding and field names.

    Columns: snapshot_id, feed_id, arrived_at, body_bytes, body_hash, parsed,
    root_state, days (array of day-key occurrences in document order).

    The bodies are scanned once; size and hash are computed by Spark in the same
    pass and carried through the tokenizer.  When the input arrives in fewer
    partitions than the cluster has cores (one large row group, say), files are
    first spread round-robin so the tokenizer runs on every core.
    """
    meta = snapshots.join(
        F.broadcast(feeds.select("feed_id", "encoding", "root_field", "payload_field")), "feed_id"
    ).select(
        "snapshot_id",
        "feed_id",
        "arrived_at",
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        F.sha2("body", 256).alias("body_hash"),
        "body",
        "encoding",
        "root_field",
        "payload_field",
    )
    cores = snapshots.sparkSession.sparkContext.defaultParallelism
    if meta.rdd.getNumPartitions() < cores:
        meta = meta.repartition(cores)
    return meta.mapInArrow(_tokenize_batches, TOKENS_DDL)


def _any(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def with_verdict(tokens: DataFrame) -> DataFrame:
    """Add ``reason`` (first failing rule, null when usable) and ``usable``.

    Rules, in order: 'malformed' (not one complete JSON object in the declared
    encoding), 'bad_date_key' (a key under the root is not a real zero-padded
    yyyy-MM-dd date), 'bad_day_entry' (a day entry is not an object or lacks the
    payload field), 'repeated_code' (a code appears twice in one payload),
    'bad_value' (a payload value other than a non-negative whole number or null).
    Entry and payload rules apply to the occurrence that wins for each date key.
    """
    days = F.col("days")
    winners = F.filter(days, lambda d: d["last"])
    bad_key = _any(days, lambda d: ~F.coalesce(readable_date(d["key"]), F.lit(False)))
    bad_entry = _any(winners, lambda d: (d["entry_kind"] != "object") | (d["payload_kind"] == "missing"))
    repeated = _any(
        winners,
        lambda d: F.size(F.coalesce(d["codes"]["code"], F.array()))
        != F.size(F.array_distinct(F.coalesce(d["codes"]["code"], F.array()))),
    )
    bad_value = _any(
        winners,
        lambda d: _any(F.coalesce(d["codes"], F.array().cast("array<struct<code:string,kind:string,num:bigint>>")),
                       lambda c: ~c["kind"].isin("int", "null")),
    )
    reason = (
        F.when(~F.col("parsed"), F.lit("malformed"))
        .when(bad_key, F.lit("bad_date_key"))
        .when(bad_entry, F.lit("bad_day_entry"))
        .when(repeated, F.lit("repeated_code"))
        .when(bad_value, F.lit("bad_value"))
    )
    return tokens.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())


def decode_snapshot_bodies(verdict: DataFrame) -> DataFrame:
    """Per file: parsed, root_state, distinct day keys under the root, usable."""
    return verdict.select(
        "snapshot_id",
        "feed_id",
        "parsed",
        "root_state",
        F.when(F.col("root_state") == "object", F.size(F.array_distinct(F.col("days")["key"])).cast("bigint"))
        .alias("day_keys"),
        "usable",
    )


def quarantine_bad_snapshots(verdict: DataFrame) -> DataFrame:
    """Unusable files with the first reason they fail and their size in bytes."""
    return verdict.where(~F.col("usable")).select("snapshot_id", "feed_id", "reason", "body_bytes")


def snapshot_days(verdict: DataFrame) -> DataFrame:
    """One row per usable file and distinct day key (the winning occurrence).

    Columns: snapshot_id, feed_id, arrived_at, day, payload_kind, n_codes, codes.
    """
    return (
        verdict.where(F.col("usable") & (F.col("root_state") == "object"))
        .select("snapshot_id", "feed_id", "arrived_at", F.explode("days").alias("d"))
        .where(F.col("d.last"))
        .select(
            "snapshot_id",
            "feed_id",
            "arrived_at",
            parse_date_strict(F.col("d.key")).alias("day"),
            F.col("d.payload_kind").alias("payload_kind"),
            F.when(F.col("d.payload_kind") == "object", F.size("d.codes")).alias("n_codes"),
            F.col("d.codes").alias("codes"),
        )
    )


def explode_snapshot_days(verdict: DataFrame) -> DataFrame:
    """snapshot_id, feed_id, day, payload_kind, n_codes for every usable day entry."""
    return snapshot_days(verdict).select("snapshot_id", "feed_id", "day", "payload_kind", "n_codes")


def flatten_snapshot_payloads(verdict: DataFrame) -> DataFrame:
    """Long readings of usable files: snapshot_id, feed_id, day, series_code, total.

    One row per code of an object payload (total null for JSON null); an empty
    object gives one row with null code and total, so the day stays a batch day.
    Non-object payloads give no rows.
    """
    days = snapshot_days(verdict).where(F.col("payload_kind") == "object")
    return days.select(
        "snapshot_id",
        "feed_id",
        "arrived_at",
        "day",
        F.explode_outer("codes").alias("c"),
    ).select(
        "snapshot_id",
        "feed_id",
        "arrived_at",
        "day",
        F.col("c.code").alias("series_code"),
        F.col("c.num").alias("total"),
    )


def date_key_occurrences(verdict: DataFrame) -> DataFrame:
    """Every day-key occurrence under the root of files that parse: feed_id, key."""
    return verdict.where(F.col("parsed") & (F.col("root_state") == "object")).select(
        "feed_id", F.explode(F.col("days")["key"]).alias("key")
    )


def duplicate_snapshot_files(snapshots: DataFrame) -> DataFrame:
    """Groups of byte-identical files of a feed delivered two or more times."""
    s = snapshots.select(
        "snapshot_id", "feed_id", "arrived_at",
        F.sha2("body", 256).alias("h"), F.octet_length("body").cast("bigint").alias("body_bytes"),
    )
    return (
        s.groupBy("feed_id", "h", "body_bytes")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min_by("snapshot_id", F.struct("arrived_at", "snapshot_id")).alias("first_snapshot_id"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("copies") >= 2)
        .select("feed_id", "first_snapshot_id", "copies", "last_arrived_at", "body_bytes")
    )


def run_files(verdict: DataFrame) -> DataFrame:
    """feed_id, snapshot_id: each feed's newest usable file (greatest arrived_at, then id)."""
    return verdict.where("usable").groupBy("feed_id").agg(
        F.max_by("snapshot_id", F.struct("arrived_at", "snapshot_id")).alias("snapshot_id")
    )


def snapshot_latest_per_feed(feeds: DataFrame, verdict: DataFrame) -> DataFrame:
    """Per json feed: newest file, run file (newest usable), and whether the run file is stale."""
    newest = verdict.groupBy("feed_id").agg(
        F.max_by("snapshot_id", F.struct("arrived_at", "snapshot_id")).alias("newest_snapshot_id")
    )
    run = run_files(verdict).withColumnRenamed("snapshot_id", "run_snapshot_id")
    last_day = (
        snapshot_days(verdict).where(F.col("payload_kind") == "object")
        .groupBy("feed_id", "snapshot_id").agg(F.max("day").alias("last_day"))
    )
    best_usable = last_day.groupBy("feed_id").agg(F.max("last_day").alias("best_last_day"))
    run_last = last_day.withColumnRenamed("snapshot_id", "run_snapshot_id").withColumnRenamed("last_day", "run_last_day")
    jf = feeds.where(F.col("format") == "json").select("feed_id")
    return (
        jf.join(newest, "feed_id", "left")
        .join(run, "feed_id", "left")
        .join(run_last, ["feed_id", "run_snapshot_id"], "left")
        .join(best_usable, "feed_id", "left")
        .select(
            "feed_id",
            "newest_snapshot_id",
            "run_snapshot_id",
            F.coalesce(F.col("newest_snapshot_id") == F.col("run_snapshot_id"), F.lit(False)).alias("newest_usable"),
            "run_last_day",
            F.coalesce(
                F.col("best_last_day") > F.coalesce(F.col("run_last_day"), F.lit("0001-01-01").cast("date")),
                F.lit(False),
            ).alias("stale"),
        )
    )
