"""Exact duplicates, with frequent texts settled before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.llm.storage import documents, keep_documents, store, text_key, work_dir

# Counters of a Misra-Gries summary.  No more digests than this can each hold
# more than one in so many of the rows, so the frequent ones fit a broadcast.
COUNTERS = 1000


def summarise(counts: dict, counters: int = COUNTERS) -> dict:
    """Cut counts down to ``counters`` entries the Misra-Gries way: the largest
    count that finds no place is taken off all.  Over merged summaries of n
    rows, a count falls short by n / (counters + 1) at most."""
    if len(counts) <= counters:
        return counts
    values = np.fromiter(counts.values(), np.int64, len(counts))
    cut = int(np.partition(values, -counters - 1)[-counters - 1])
    return {k: v - cut for k, v in counts.items() if v > cut}


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One summary of the digests of a partition."""
    counts: dict[bytes, int] = {}
    for batch in batches:
        found = pc.value_counts(batch.column("digest"))
        for digest, n in zip(found.field("values").to_pylist(), found.field("counts").to_pylist()):
            counts[digest] = counts.get(digest, 0) + n
        counts = summarise(counts)
    yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                          ["digest", "n"])


def normalised_digest(text) -> F.Column:
    """SHA-256 of a text with each run of ASCII white space as one blank."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " "), 256))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """The copy that stays for every document.

    ``docs`` needs ``doc_id`` and ``text``; null texts count as empty.  Texts
    are equal when they are identical with each run of ASCII white space
    replaced by one blank.  Returns one row per input row: ``id``, ``key``
    (tells apart rows that share an id), ``digest``, ``keep_id`` (smallest id
    with an equal text), ``group_size`` and ``kept``.  Rows without an id stay
    only where no equal text has one.  Rows that repeat both id and text can't
    be told apart and are marked alike.

    Digests that fill more than a thousandth of the rows are found by a
    Misra-Gries summary of each partition.  Their exact counts and kept rows,
    at most 1,001, are broadcast, so their many copies never meet in one task.
    All other digests are grouped by an ordinary shuffle.
    """
    folder = work_dir(docs.sparkSession, "exact-duplicates")
    rows = store(docs.select(F.col("doc_id").cast("long").alias("id"), text_key(F.col("text")).alias("key"),
                             normalised_digest(F.col("text")).alias("digest")), folder, "digests")
    total = rows.count()
    summaries = rows.select("digest").mapInArrow(_frequent, "digest binary, n long")
    frequent = summaries.groupBy("digest").agg(F.sum("n").alias("n")).where(
        (F.col("n") > 1) & (F.col("n") > total / (COUNTERS + 1))).select("digest")

    def winners(found: DataFrame) -> DataFrame:
        first = F.min(F.struct(F.col("id").isNull(), "id", "key"))
        return found.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size"))

    known = store(winners(rows.join(F.broadcast(frequent), "digest")), folder, "frequent")
    heavy = rows.join(F.broadcast(known), "digest")
    rest = rows.join(F.broadcast(known.select("digest")), "digest", "left_anti")
    settled = heavy.unionByName(rest.join(winners(rest), "digest"))
    return settled.select("id", "key", "digest", F.col("first.id").alias("keep_id"), "group_size",
                          (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("key") == F.col("first.key")))
                          .alias("kept"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text."""
    return keep_documents(docs, exact_duplicates(docs).where("kept").select("id", "key"))
