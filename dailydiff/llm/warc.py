"""Write web pages as WARC archives and read archives back.

Archives are plain text files, so Spark's text source can split large ones.  It cuts them at
every ``WARC/1.0`` line, also at such a line inside a payload.  Each piece therefore only
proposes a record and says where the next one must start; following these links from the
start of the file keeps the true records.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailydiff.llm.common import stored
from dailydiff.session import load_table, scratch_path

MAGIC = "WARC/1.0\r\n"
_END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32."""
    digest = F.sha1(payload)
    out = []
    for group in range(8):  # five hexadecimal digits are four base32 ones
        bits = F.conv(F.substring(digest, 5 * group + 1, 5), 16, 10).cast("int")
        out += [F.substr(F.lit(_BASE32), F.shiftright(bits, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1))
                for shift in (15, 10, 5, 0)]
    return F.concat(*out)


def _header(text: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(text, rf"(?dim)^{name}: *([^\r\n]*)", 1), F.lit(""))


def write_warc(pages: DataFrame, path: str, revisit_bytes: int = 0) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    smallest ``page_id`` is a ``response``; the others are ``revisit`` records that name it
    and hold no payload.  A null html is an empty payload and a null url an empty one.
    Every record is dated with the time of the write.  Repeated rows with the smallest id are each a response.  Rows without a ``page_id`` are
    responses and no revisit names them.
    """
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ").alias("url"),
                        payload.alias("payload"), F.octet_length(payload).cast("long").alias("size"),
                        sha1_base32(payload).alias("digest"))
    copies = (rows.where(F.col("size") >= revisit_bytes).groupBy("digest", "size")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(stored(copies, "warc-copies"), ["digest", "size"], "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(_END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.when(revisit, F.concat(F.lit(">\r\nWARC-Refers-To: <urn:page:"), "first",
                                 F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")))
        .otherwise(F.lit(">")),
        F.lit(f"\r\nWARC-Date: {now}\r\nWARC-Target-URI: "), "url", F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(_END), block)
    rows.select(record.alias("value")).write.option("lineSep", _END).text(path)


def true_records(pieces: pd.DataFrame) -> pd.DataFrame:
    """Tell which pieces of one file start a record, and to which record each piece belongs.

    ``pieces`` has the ``length`` of each piece without its magic line and the length a
    record starting there would have (``claimed``, null if it has no usable header).
    Pointer jumping: after n steps every record within 2^n records of the first is marked.
    """
    pieces = pieces.sort_values(["block", "row"], ignore_index=True)
    length = pieces["length"].to_numpy(np.int64)
    starts = np.cumsum(length + len(MAGIC)) - length - len(MAGIC) - len(MAGIC)  # of each piece's magic line
    end = starts[-1] + len(MAGIC) + length[-1]
    n = len(pieces)
    claimed = pieces["claimed"].fillna(-1).to_numpy(np.int64)
    following = np.where(claimed >= 0, starts + len(MAGIC) + claimed, -1)
    jump = np.searchsorted(starts, following)
    # Nothing follows a piece whose successor is no magic line; index n stands for the end.
    jump = np.where((jump < n) & (starts[np.minimum(jump, n - 1)] == following), jump, n)
    whole = (jump < n) | (following == end)
    whole[0] = False  # what stands before the first magic line
    jump = np.append(jump, n)
    reached = np.zeros(n + 1, bool)
    if n > 1 and starts[1] == 0:
        reached[1] = True
    for _ in range(max(1, n).bit_length()):
        reached[jump[reached]] = True
        jump = jump[jump]
    start = reached[:n] & whole
    if n > 1 and not (start & (following == end)).any():
        last = int(np.flatnonzero(start)[-1]) if start.any() else 1
        raise ValueError(f"{pieces['file'][0]} is no whole archive: what follows the record at byte {max(0, starts[last])} is not the next one")
    record = np.where(start, np.arange(n), 0)
    pieces["record"] = np.maximum.accumulate(record)
    pieces["n_pieces"] = np.bincount(pieces["record"], minlength=n)[pieces["record"]]
    return pieces[pieces["record"] > 0]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type, refers_to``.  Size and
    digest of a response are taken from the payload read, those of a revisit from its header.
    An archive that is cut short or damaged stops the job with its name and the place.
    """
    text = (spark.read.option("lineSep", MAGIC).text(path)
            .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
            .withColumn("row", F.monotonically_increasing_id()))
    head = F.substring_index("value", _END, 1)
    content = _header(head, "Content-Length").cast("long")
    parsed = lambda body: [
        _header(head, "WARC-Type").alias("record_type"),
        F.regexp_extract(head, r"(?dm)^WARC-Record-ID: <urn:page:(-?\d+)>", 1).alias("page_id"),
        F.regexp_extract(head, r"(?dm)^WARC-Refers-To: <urn:page:(-?\d+)>", 1).alias("refers_to"),
        F.regexp_extract(head, r"(?dm)^WARC-Target-URI: ([^\r\n]*)", 1).alias("url"),
        F.regexp_extract(head, r"(?dm)^WARC-Payload-Digest: sha1:(\w+)", 1).alias("named_digest"),
        _header(F.substring_index(body, _END, 1), "Content-Length").cast("long").alias("named_bytes"),
        F.octet_length(_payload(body)).cast("long").alias("bytes"), sha1_base32(_payload(body)).alias("digest")]
    body = F.substr("value", F.length(head) + len(_END) + 1, F.length("value"))
    pieces = text.select(
        "file", "block", "row", F.octet_length("value").alias("length"),
        (F.octet_length(head) + content + 2 * len(_END)).alias("claimed"), *parsed(body))
    schema = pieces.withColumns({"record": F.lit(0).cast("long"), "n_pieces": F.lit(0).cast("long")}).schema
    # An archive file is written by one task, so its pieces (without payloads) fit into one.
    found = stored(pieces.groupBy("file").applyInPandas(true_records, schema), "warc-records")

    # Records whose payload holds the magic line are put together again.
    parts = found.where("n_pieces > 1").select("file", "block", "row", "record")
    joined = (text.join(stored(parts, "warc-parts"), ["file", "block", "row"]).groupBy("file", "record")
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "row", "value"))),
                                            lambda p: p["value"]), MAGIC).alias("value"))
              .select(*parsed(body)))
    columns = joined.columns
    records = found.where("n_pieces = 1").select(*columns).unionByName(joined)
    response = F.col("record_type") == "response"
    return records.select(
        F.nullif("page_id", F.lit("")).cast("long").alias("page_id"), "url",
        F.when(response, F.col("bytes")).otherwise(F.col("named_bytes")).alias("payload_bytes"),
        F.when(response, F.col("digest")).otherwise(F.col("named_digest")).alias("payload_digest"),
        "record_type", F.nullif("refers_to", F.lit("")).cast("long").alias("refers_to"))


def _payload(body: Column) -> Column:
    """What follows the HTTP header, without the end of the record."""
    head = F.length(F.substring_index(body, _END, 1)) + len(_END)
    return F.substr(body, head + 1, F.length(body) - head - len(_END))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` as WARC and return what the archives hold, one row per page."""
    path = scratch_path(spark, "warc")
    write_warc(load_table(spark, folder, "pages"), path)
    return read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
