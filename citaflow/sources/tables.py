"""Typed scans of the store tables and writers for job outputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from citaflow.session import prepare
from citaflow.sources import schemas


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location``: ``<name>.parquet`` (a file
    or folder), else a ``<name>`` folder.  Only local paths are probed;
    other file systems use ``<name>.parquet``."""
    single = os.path.join(location, f"{name}.parquet")
    if location.startswith(("/", "file:")) and not os.path.exists(single.replace("file:", "")):
        folder = os.path.join(location, name)
        if os.path.exists(folder.replace("file:", "")):
            return folder
    return single


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; column pruning and filter
    pushdown reach the Parquet reader because nothing here materialises."""
    prepare(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(location, name))


class Store:
    """Lazy mapping of table name to DataFrame for one data folder.

    Each table is scanned at most once per Store, so jobs that read the same
    table in several branches share one logical scan and Spark can reuse
    its exchange.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = root
        self._cache: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name)
        return self._cache[name]

    def __contains__(self, name: str) -> bool:
        return name in self._cache or path_exists(self.spark, table_path(self.location, name))

    def with_tables(self, **tables: DataFrame) -> "Store":
        """A copy where some tables are replaced, e.g. by a job's new state."""
        merged = dict(self._cache)
        merged.update(tables)
        return Store(self.spark, self.location, merged)


def read_tables(spark: SparkSession, location: str) -> Store:
    """All store tables of a folder, scanned lazily with explicit schemas."""
    return Store(spark, location)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write a job output as Parquet to a new folder; inputs are never
    overwritten, so every job run leaves its inputs readable."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_back(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a job output to a new folder and read it from there."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_tables(tables: dict[str, DataFrame], location: str,
                 partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Persist several outputs, one folder each, under ``location``."""
    partition_by = partition_by or {}
    return {name: write_table(df, os.path.join(location, name), partition_by.get(name))
            for name, df in tables.items()}
