"""Helpers shared by the streaming jobs: sources and versioned state folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from citaflow.session import prepare
from citaflow.sources.tables import path_exists


def table_stream(spark: SparkSession, location: str, name: str, schema: T.StructType,
                 max_files: int | None = None) -> DataFrame:
    """Stream a table's Parquet files: those of a ``<name>`` or
    ``<name>.parquet`` folder, or the single ``<name>.parquet`` file."""
    prepare(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    for folder in (os.path.join(location, name), os.path.join(location, f"{name}.parquet")):
        fs, hpath = _fs(spark, folder)
        if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
            return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def touch(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids whose state folder carries a commit marker, ascending."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit() and fs.exists(
                status.getPath().suffix("/_COMMITTED")):
            out.append(int(name[1:]))
    return sorted(out)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder; none if it doesn't exist."""
    fs, hpath = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
