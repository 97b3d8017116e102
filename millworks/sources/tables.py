"""Load the mill's raw extracts from a folder of Parquet tables (``<folder>/<name>.parquet``)."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class MillTables:
    """Lazy, cached-by-name access to the extracts in ``folder``.

    Reads are plain Parquet scans, so Catalyst prunes columns and pushes filters into them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
