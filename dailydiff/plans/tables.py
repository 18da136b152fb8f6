"""Access to the input tables of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dailydiff.session import load_table, materialize_small


class Tables:
    """Lazily opened Parquet tables ``<folder>/<name>.parquet``.

    Opening only reads footers; Catalyst prunes columns and pushes filters into
    each scan, so a job pays only for the columns it uses.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _t(self, name: str) -> DataFrame:
        return load_table(self.spark, self.folder, name)

    @cached_property
    def feeds(self) -> DataFrame:
        return self._t("feeds")

    @cached_property
    def series_map(self) -> DataFrame:
        return self._t("series_map")

    @cached_property
    def count_reports(self) -> DataFrame:
        return self._t("count_reports")

    @cached_property
    def snapshots(self) -> DataFrame:
        return self._t("snapshots")

    @cached_property
    def doc_store(self) -> DataFrame:
        return self._t("doc_store")

    @cached_property
    def warehouse_rows(self) -> DataFrame:
        return self._t("warehouse_rows")

    @cached_property
    def load_runs(self) -> DataFrame:
        return self._t("load_runs")

    @cached_property
    def legacy_wide(self) -> DataFrame:
        return self._t("legacy_wide")

    @cached_property
    def events(self) -> DataFrame:
        return self._t("events")

    @cached_property
    def snapshot_verdict(self) -> DataFrame:
        """Every snapshot tokenized and judged, computed once and checkpointed.

        Tokenizing is the one Python step of the library; the checkpoint keeps a job
        from repeating it for each use and cuts the lineage back to the raw bodies.
        """
        from dailydiff.sources import snapshots as snap

        return materialize_small(snap.with_verdict(snap.tokenize_snapshots(self.snapshots, self.feeds)))
