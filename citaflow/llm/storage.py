"""Intermediate tables, stable row handling and task helpers of the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.session import work_dir

__all__ = ["clusters", "documents", "hashed_sample", "keep_documents", "store", "work_dir"]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))


def store(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table to the job's shared folder and read it back.

    The written table outlives lost executors, so later steps never repeat
    the work behind it.
    """
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_sample(df: DataFrame, column: str, count: int) -> DataFrame:
    """Rows with the ``count`` ids that a hash puts first, at most ``count`` of
    them.  Only ids are ordered, so few bytes meet whatever the table's size."""
    chosen = (df.select(column).where(F.col(column).isNotNull()).orderBy(F.xxhash64(column), column).limit(count)
              .distinct())
    return df.join(F.broadcast(chosen), column).limit(count)


def text_key(text) -> F.Column:
    """Tells apart texts of rows that share an id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` named by ``kept`` (``id``, ``key``), one row for each name.

    ``key`` is :func:`text_key` of the text.  Rows that repeat both are
    interchangeable; one of them stays.
    """
    names = kept.groupBy(F.col("id").alias("__id"), F.col("key").alias("__named")).agg(F.count("*").alias("__rows"))
    matched = docs.withColumn("__key", text_key(F.col("text"))).join(
        names, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__key") == F.col("__named")))
    once = matched.where("__rows = 1")
    if names.where("__rows > 1").isEmpty():
        return once.select(*docs.columns)
    again = matched.where("__rows > 1").dropDuplicates(["doc_id", "__key"])
    return once.unionByName(again).select(*docs.columns)


def clusters(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal ``keys`` from a partition sorted by them."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [table.column(k).to_numpy() for k in keys]
        starts = [0] + [int(i) + 1 for i in _changes(columns)] + [table.num_rows]
        for a, b in zip(starts, starts[1:]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
            last = key
    if held:
        yield pa.concat_tables(held)


def _changes(columns):
    changed = None
    for c in columns:
        step = c[1:] != c[:-1]
        changed = step if changed is None else changed | step
    return changed.nonzero()[0]
