"""Access to the landed input tables of one installation.

All inputs are Parquet tables in one folder: the configuration snapshot
(``table_props``), the job's run requests, the end-of-day marker table, the landed
extract lines (``cdc_lines`` and ``batch_lines``) and the sources' control totals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLES = ("table_props", "run_requests", "eod_markers", "cdc_lines", "batch_lines",
          "control_totals")


@dataclass(frozen=True)
class Inputs:
    """Lazily read input tables below ``root`` (``<root>/<name>.parquet``), except those ``given``."""

    spark: SparkSession
    root: str
    given: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def table_props(self) -> DataFrame:
        return self.table("table_props")

    @property
    def run_requests(self) -> DataFrame:
        return self.table("run_requests")

    @property
    def eod_markers(self) -> DataFrame:
        return self.table("eod_markers")

    @property
    def cdc_lines(self) -> DataFrame:
        return self.table("cdc_lines")

    @property
    def batch_lines(self) -> DataFrame:
        return self.table("batch_lines")

    @property
    def control_totals(self) -> DataFrame:
        return self.table("control_totals")
