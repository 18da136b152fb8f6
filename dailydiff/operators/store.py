"""The two load targets, the ledger of received reports, kept readings and the run log below one folder.

All but the log are changed as a whole or not at all.

A write never touches files that are there.  It puts its rows into a folder of its own, cut into
partitions by month and feed bucket, and then adds one small file to ``versions`` that names, for
every partition, the folders holding its rows.  Readers follow the newest complete version.  A
write that stops at any point before leaves the old contents, and one that runs beside a reader
does not disturb it.

With its rows each write keeps the latest day and the highest batch number of every feed in every
partition, so a load finds its marks without reading a target.  For kept readings it notes their days.
"""

from __future__ import annotations

import contextlib
import json
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from dailydiff.functions.values import parse_date_strict, readable_date
from dailydiff.operators.sinks import (DOC_SCHEMA, LAST_REPORTS_SCHEMA, LEDGER_SCHEMA, READINGS_SCHEMA, RUNS_SCHEMA,
                                       WAREHOUSE_SCHEMA)
from dailydiff.session import is_written

DOCUMENTS, WAREHOUSE, LEDGER, LAST_REPORTS = "doc_store", "warehouse_rows", "report_ledger", "last_reports"
READINGS = "readings"
SCHEMAS = {DOCUMENTS: DOC_SCHEMA, WAREHOUSE: WAREHOUSE_SCHEMA, LEDGER: LEDGER_SCHEMA, LAST_REPORTS: LAST_REPORTS_SCHEMA,
           READINGS: READINGS_SCHEMA}
#: Feeds are dealt into this many buckets in a new store; a load rewrites whole months of a bucket.
BUCKETS = 4
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  #: how Spark names the partition of rows without a month
_SUMMARY = "feed_id long, partition string, latest date, unreadable string, copy_batch long, days array<date>, write string"


def _day(target: str) -> Column:
    """The day of a row; null without a readable one."""
    if target != DOCUMENTS:
        return F.col("date_for")
    return F.when(readable_date("date_for"), parse_date_strict("date_for"))


class TargetStore:
    """A document target, a warehouse target, a run log and quarantined input below one root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self._buckets = buckets
        self._staged: dict | None = None

    @property
    def runs_path(self) -> str:
        return f"{self.root}/load_runs"

    def quarantine_path(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    # -- versions

    def _path(self, *names: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *names]))
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _newest(self) -> dict:
        """The newest complete version: its ``number``, ``buckets`` and the write folders of each partition (``parts``)."""
        folder, files = self._path("versions")
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        numbers = sorted((int(n) for n in names if n.isdigit()), reverse=True)
        for number in numbers:
            stream = files.open(self._path("versions", str(number))[0])
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            with contextlib.suppress(json.JSONDecodeError):  # cut short by a stop while it was written
                return json.loads(text) | {"number": numbers[0]}
        return {"number": 0, "buckets": self._buckets, "parts": {}}

    @contextlib.contextmanager
    def together(self) -> Iterator[None]:
        """Writes inside take effect at its end, all at once; after an error none does."""
        if self._staged is not None:
            yield
            return
        self._staged = self._newest()
        before = json.dumps(self._staged["parts"])
        try:
            yield
            if json.dumps(self._staged["parts"]) != before:
                # Creating the file fails if another write has taken this number meanwhile.
                path, files = self._path("versions", str(self._staged["number"] + 1))
                stream = files.create(path, False)
                stream.write(bytearray(json.dumps(self._staged).encode()))
                stream.close()
        finally:
            self._staged = None

    def _version(self) -> dict:
        return self._staged or self._newest()

    def superseded(self) -> list[str]:
        """Write folders that no partition of the newest version uses; they can go once no reader needs them."""
        used = {f"{key.split('/')[0]}/write={write}" for key, writes in self._newest()["parts"].items() for write in writes}
        out = []
        for target in SCHEMAS:
            folder, files = self._path(target)
            names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
            out += [f"{self.root}/{target}/{n}" for n in names if n.startswith("write=") and f"{target}/{n}" not in used]
        return sorted(out)

    # -- reading

    def _read(self, target: str, partitions: set[str] | None = None) -> DataFrame:
        schema = StructType(list(SCHEMAS[target].fields)).add("write", "string").add("bucket", IntegerType()).add("month", "string")
        paths = [f"{self.root}/{target}/write={write}/{key.partition('/')[2]}"
                 for key, writes in self._version()["parts"].items() for write in writes
                 if key.startswith(f"{target}/") and (partitions is None or key.partition("/")[2] in partitions)]
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS[target])
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{target}").parquet(*paths).select(*SCHEMAS[target].names)

    def docs(self) -> DataFrame:
        return self._read(DOCUMENTS)

    def warehouse(self) -> DataFrame:
        return self._read(WAREHOUSE)

    def has_ledger(self) -> bool:
        """Whether received reports have been entered here."""
        return any(key.startswith(f"{LEDGER}/") for key in self._version()["parts"])

    def ledger(self) -> DataFrame:
        """What was received of each feed on each day (``date_for``)."""
        return self._read(LEDGER)

    def last_reports(self, days: DataFrame) -> DataFrame:
        """The last report of every series on the given days (feed_id, date_for); other months are not read."""
        return self._read(LAST_REPORTS, self._partitions(LAST_REPORTS, days)).join(days, ["feed_id", "date_for"], "left_semi")

    def reading_days(self) -> DataFrame:
        """The days (feed_id, date_for) with a kept reading."""
        return self._summary(READINGS).select("feed_id", F.explode("days").alias("date_for"))

    def readings(self, days: DataFrame | None = None) -> DataFrame:
        """The kept readings with their differences; with ``days`` (feed_id, date_for) theirs alone, and no other month is read."""
        if days is None:
            return self._read(READINGS)
        return self._read(READINGS, self._partitions(READINGS, days)).join(days, ["feed_id", "date_for"], "left_semi")

    def runs(self) -> DataFrame:
        """The log with one row per run: its final state where it has one."""
        log = self.spark.read.schema(RUNS_SCHEMA).parquet(self.runs_path)
        row = F.max_by(F.struct(*RUNS_SCHEMA.names), F.col("finished_at").isNotNull())
        return log.groupBy(F.col("run_id").alias("_run")).agg(row.alias("row")).select("row.*")

    def _summary(self, target: str) -> DataFrame:
        """What the live writes of a target noted: one row per feed, partition and write."""
        live = [(write, key.partition("/")[2]) for key, writes in self._version()["parts"].items()
                if key.startswith(f"{target}/") for write in writes]
        if not live:
            return self.spark.createDataFrame([], _SUMMARY)
        noted = self.spark.read.schema(_SUMMARY).option("basePath", f"{self.root}/summaries/{target}").parquet(
            *[f"{self.root}/summaries/{target}/write={write}" for write in sorted({w for w, _ in live})])
        # One row per partition and write since its last replacement.
        return noted.join(F.broadcast(self.spark.createDataFrame(live, "write string, partition string")), ["write", "partition"], "left_semi")

    def latest_days(self) -> DataFrame:
        """feed_id, target_kind, latest_loaded: the greatest day that each target holds of a feed."""
        out = []
        for target, kind in ((DOCUMENTS, "documents"), (WAREHOUSE, "warehouse")):
            known = self._summary(target).groupBy("feed_id").agg(F.max("latest").alias("latest"), F.min("unreadable").alias("unreadable"))
            day = F.when(F.col("unreadable").isNull(), F.col("latest")).otherwise(
                F.raise_error(F.concat(F.lit("unreadable date_for: "), F.col("unreadable"))).cast("date"))
            out.append(known.select("feed_id", F.lit(kind).alias("target_kind"), day.alias("latest_loaded")))
        return out[0].unionByName(out[1]).where(F.col("latest_loaded").isNotNull())

    def last_copy_batch(self) -> int:
        """The highest batch number in the warehouse target; 0 without any."""
        return self._summary(WAREHOUSE).agg(F.max("copy_batch")).first()[0] or 0

    # -- writing

    def _partitioned(self, target: str, rows: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64("feed_id"), F.lit(self._version()["buckets"])).cast("int")
        return rows.withColumn("bucket", bucket).withColumn("month", F.date_format(_day(target), "yyyy-MM"))

    def _partitions(self, target: str, rows: DataFrame) -> set[str]:
        """The partitions that rows with feed_id and date_for belong to: a few per month."""
        name = F.format_string("bucket=%d/month=%s", "bucket", F.coalesce("month", F.lit(_NO_MONTH)))
        return {r["name"] for r in self._partitioned(target, rows).select(name.alias("name")).distinct().collect()}

    def _write(self, target: str, rows: DataFrame, replaced: set[str] | None = frozenset()) -> None:
        """Write rows to a new folder, in place of those in the ``replaced`` partitions (None: all).

        Rows of a day keep the feed's column order where ``column_position`` gives it.
        """
        placed = [c for c in ("column_position",) if c in rows.columns]
        with self.together():
            write = uuid.uuid4().hex
            folder = f"{self.root}/{target}/write={write}"
            out = self._partitioned(target, rows.select(*SCHEMAS[target].names, *placed)).hint("rebalance", "bucket", "month")
            if placed:
                out = out.sortWithinPartitions("bucket", "month", "feed_id", "date_for", F.col("column_position").asc_nulls_last(), "column_name")
            out.drop(*placed).write.partitionBy("bucket", "month").parquet(folder)
            path, files = self._path(target, f"write={write}", "*", "*")
            made = [f.getPath() for f in files.globStatus(path) or []]
            partitions = sorted({f"{p.getParent().getName()}/{p.getName()}" for p in made})
            parts = self._staged["parts"]
            for key in [k for k in parts if k.startswith(f"{target}/") and (replaced is None or k.partition("/")[2] in replaced)]:
                del parts[key]
            if not partitions:
                return
            for partition in partitions:
                parts.setdefault(f"{target}/{partition}", []).append(write)
            batch = F.max("copy_batch") if target == WAREHOUSE else F.lit(None).cast("long")
            days = F.collect_set("date_for") if target == READINGS else F.lit(None).cast("array<date>")  # of one month
            month = F.coalesce("month", F.lit(_NO_MONTH))
            fresh = self.spark.read.schema(StructType(list(SCHEMAS[target].fields)).add("bucket", IntegerType()).add("month", "string")).parquet(folder)
            unreadable = F.when(_day(target).isNull(), F.col("date_for").cast("string"))
            fresh.groupBy("feed_id", F.format_string("bucket=%d/month=%s", "bucket", month).alias("partition")).agg(
                F.max(_day(target)).alias("latest"), F.min(unreadable).alias("unreadable"), batch.alias("copy_batch"),
                days.alias("days")).coalesce(1).write.parquet(
                f"{self.root}/summaries/{target}/write={write}")

    def _replace(self, target: str, new: DataFrame | None, marks: DataFrame | None = None) -> None:
        """Put ``new`` in place of the rows of its feeds and days and, with ``marks``, of all later than a feed's mark.

        Only partitions with such rows are read and written again.  Their names, a few per month,
        are all that reaches the driver.
        """
        with self.together():
            if new is None:
                new = self.spark.createDataFrame([], SCHEMAS[target])
            partitions = self._partitions(target, new.select("feed_id", "date_for"))
            if marks is not None:
                marks = marks.select("feed_id", F.coalesce("mark", F.lit("0001-01-01").cast("date")).alias("mark"))
                later = self._summary(target).join(marks, "feed_id").where(F.col("latest") > F.col("mark"))
                partitions |= {r["partition"] for r in later.select("partition").distinct().collect()}
            if not partitions:
                return
            kept = self._read(target, partitions)
            if marks is not None:
                day = _day(target)
                kept = kept.join(marks, "feed_id", "left").where(F.col("mark").isNull() | day.isNull() | (day <= F.col("mark"))).drop("mark")
            kept = kept.join(new.select("feed_id", "date_for").distinct(), ["feed_id", "date_for"], "left_anti")
            placed = [c for c in ("column_position",) if c in new.columns]
            self._write(target, kept.unionByName(new.select(*SCHEMAS[target].names, *placed), allowMissingColumns=True), partitions)

    def seed(self, doc_store: DataFrame | None = None, warehouse_rows: DataFrame | None = None,
             load_runs: DataFrame | None = None) -> "TargetStore":
        """Fill a new store with existing target contents and a run log."""
        with self.together():
            if doc_store is not None:
                self.overwrite_documents(doc_store)
            if warehouse_rows is not None:
                self.overwrite_warehouse(warehouse_rows)
        if load_runs is not None:
            load_runs.select(*RUNS_SCHEMA.names).write.parquet(self.runs_path)
        return self

    def upsert_documents(self, docs: DataFrame) -> None:
        """Replace every document of each (feed_id, date_for) in ``docs``; keep all others."""
        self._replace(DOCUMENTS, docs)

    def overwrite_documents(self, docs: DataFrame) -> None:
        """Replace the whole document target with ``docs``."""
        self._write(DOCUMENTS, docs, None)

    def overwrite_warehouse(self, rows: DataFrame) -> None:
        """Replace the whole warehouse target with ``rows``."""
        self._write(WAREHOUSE, rows, None)

    def append_documents(self, docs: DataFrame) -> None:
        self._write(DOCUMENTS, docs)

    def append_warehouse(self, rows: DataFrame) -> None:
        self._write(WAREHOUSE, rows)

    def replace_warehouse_days(self, rows: DataFrame) -> None:
        """Replace whole (feed, day) sets of warehouse rows with ``rows``."""
        self._replace(WAREHOUSE, rows)

    def enter_reports(self, ledger: DataFrame, last_reports: DataFrame) -> None:
        """Replace the days that ``ledger`` and ``last_reports`` have in both tables, at once."""
        with self.together():
            self._replace(LEDGER, ledger)
            self._replace(LAST_REPORTS, last_reports)

    def enter_readings(self, readings: DataFrame) -> None:
        """Replace the kept readings of the feeds and days that ``readings`` has."""
        self._replace(READINGS, readings)

    def replace_after_marks(self, kind: str, new: DataFrame | None, marks: DataFrame) -> None:
        """Make every target day after each feed's mark equal ``new`` exactly (None: no rows).

        ``kind`` is 'documents' or 'warehouse'; ``marks`` has feed_id and mark, null for all
        dated rows.  Days after a mark that ``new`` lacks are removed.
        """
        self._replace(DOCUMENTS if kind == "documents" else WAREHOUSE, new, marks)

    def append_runs(self, runs: DataFrame) -> None:
        runs.select(*RUNS_SCHEMA.names).write.mode("append").parquet(self.runs_path)

    def quarantine(self, name: str, rows: DataFrame, key: str) -> None:
        """Append rejected rows whose ``key`` is not set aside yet."""
        path = self.quarantine_path(name)
        if is_written(self.spark, path):
            rows = rows.join(self.spark.read.parquet(path).select(key).distinct(), key, "left_anti")
        rows.write.mode("append").parquet(path)
