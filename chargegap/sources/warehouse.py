"""A folder-based warehouse with three layers: raw, curated and analytics.

A table is a folder ``<root>/<layer>/<name>`` that keeps every version written: a Parquet
folder each, and in ``_versions`` an empty file whose name holds the version's number, label
and folder.  Readers use the version with the highest number.  That file is made last, so a
stopped write leaves the old version in force, and an earlier version can be restored.  One
writer at a time may replace a table.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import POPULATION_LOADED, REGISTRATION_LOADED, STATION_LOADED

LAYERS = ("raw", "curated", "analytics")

RAW_TABLES = {
    "station_loaded": STATION_LOADED,
    "registration_loaded": REGISTRATION_LOADED,
    "population_loaded": POPULATION_LOADED,
}


class Version(NamedTuple):
    number: int
    label: str  # what the writer names the content by, such as a snapshot's date
    folder: str


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def versions(self, layer: str, name: str) -> list[Version]:
        """All versions of a table, oldest first; a restored one counts again."""
        fs, folder = self._fs_path(self._table(layer, name) + "/_versions")
        if not fs.exists(folder):
            return []
        found = [st.getPath().getName().split("_") for st in fs.listStatus(folder)]
        return sorted(Version(int(number), label, data) for number, label, data in found)

    def current(self, layer: str, name: str) -> Version | None:
        versions = self.versions(layer, name)
        return versions[-1] if versions else None

    def exists(self, layer: str, name: str) -> bool:
        return self.current(layer, name) is not None

    def path(self, layer: str, name: str, version: Version | None = None) -> str:
        """The Parquet folder of a version; the current one by default."""
        version = version or self.current(layer, name)
        if version is None:
            raise FileNotFoundError(f"{layer}.{name} has not been written")
        return f"{self._table(layer, name)}/{version.folder}"

    def _switch(self, layer: str, name: str, label: str, folder: str) -> None:
        last = self.current(layer, name)
        number = last.number + 1 if last else 1
        fs, path = self._fs_path(f"{self._table(layer, name)}/_versions/{number:08d}_{label}_{folder}")
        fs.createNewFile(path)

    def create_layers(self) -> None:
        """Create the three layers and the empty raw tables when they are absent;
        existing tables are left as they are."""
        for layer in LAYERS:
            fs, p = self._fs_path(f"{self.root}/{layer}")
            fs.mkdirs(p)
        missing = [n for n in RAW_TABLES if not self.exists("raw", n)]
        with ThreadPoolExecutor(max_workers=max(1, len(missing))) as pool:
            list(pool.map(lambda n: self.replace(self.spark.createDataFrame([], RAW_TABLES[n]), "raw", n), missing))

    def read(self, layer: str, name: str, schema=None, version: Version | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is None and layer == "raw":
            schema = RAW_TABLES.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(layer, name, version))

    def replace(self, df: DataFrame, layer: str, name: str, label: str = "") -> DataFrame:
        """Write ``df`` as the new version of table ``name`` and return it read back, so that
        later steps start from a short plan.  ``label`` holds no underscore or slash."""
        folder = f"data-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._table(layer, name)}/{folder}")
        self._switch(layer, name, label, folder)
        return self.read(layer, name, schema=df.schema)

    def restore(self, layer: str, name: str, version: Version) -> DataFrame:
        """Put an earlier version in force again.  No data are copied."""
        self._switch(layer, name, version.label, version.folder)
        return self.read(layer, name)

    def replace_years(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace the years that ``df`` holds; rows of other years stay.  Rerunning the same
        batch gives the same table."""
        if self.exists(layer, name):
            old = self.read(layer, name).alias("old")
            years = df.select("year").distinct().alias("new")
            kept = old.join(years, F.col("old.year").eqNullSafe(F.col("new.year")), "left_anti")
            df = kept.select(*df.columns).unionByName(df)
        return self.replace(df, layer, name)
