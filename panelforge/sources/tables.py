"""Access to the panel tables stored as Parquet under one root.

The tables are ``raw_observations``, ``api_responses``, ``local_rows``,
``ingest_runs``, ``indicator_catalog`` and ``country_catalog``; each lives at
``<root>/<name>.parquet``.  Reads are lazy, so Catalyst prunes columns and
pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW = "raw_observations"
RESPONSES = "api_responses"
SIDE_ROWS = "local_rows"
RUNS = "ingest_runs"
INDICATORS = "indicator_catalog"
COUNTRIES = "country_catalog"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class PanelTables:
    """Lazy handles on the panel tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def raw(self) -> DataFrame:
        return self._read(RAW)

    @property
    def responses(self) -> DataFrame:
        return self._read(RESPONSES)

    @property
    def side_rows(self) -> DataFrame:
        return self._read(SIDE_ROWS)

    @property
    def runs(self) -> DataFrame:
        return self._read(RUNS)

    @property
    def indicators(self) -> DataFrame:
        return self._read(INDICATORS)

    @property
    def countries(self) -> DataFrame:
        return self._read(COUNTRIES)
