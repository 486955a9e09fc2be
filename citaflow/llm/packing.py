"""Packing of documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.llm.storage import clusters, documents, store, work_dir
from citaflow.llm.tokens import library_encoder, vocabulary_path

LENGTH = 2048
# Pieces packed together in one step.  Each group leaves a few part-filled
# sequences at most beyond what packing all at once would.
GROUP = 100_000


class OpenBins:
    """Open bins by remaining capacity, under a segment tree that tells which
    capacities have any."""

    def __init__(self, length: int):
        self.length = length
        self.leaves = 1 << length.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(length + 1)]

    def tightest(self, size: int) -> int | None:
        """The smallest remaining capacity of at least ``size``."""
        node = self.leaves + size
        if not self.any[node]:
            while node > 1 and (node & 1 or not self.any[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.leaves

    def _mark(self, capacity: int) -> None:
        node, found = self.leaves + capacity, bool(self.bins[capacity])
        while node and self.any[node] != found:
            self.any[node] = found
            node >>= 1
            found = node > 0 and (self.any[2 * node] or self.any[2 * node + 1])

    def put(self, number: int, capacity: int) -> None:
        self.bins[capacity].append(number)
        if len(self.bins[capacity]) == 1:
            self._mark(capacity)

    def take(self, capacity: int) -> int:
        number = self.bins[capacity].pop()
        if not self.bins[capacity]:
            self._mark(capacity)
        return number


def best_fit_decreasing(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size: the largest first, each into the open bin
    that it fills best."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    opened, count = OpenBins(length), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        capacity = opened.tightest(size)
        if capacity is None:
            number, capacity, count = count, length, count + 1
        else:
            number = opened.take(capacity)
        bins[i], offsets[i] = number, length - capacity
        if capacity > size:
            opened.put(number, capacity - size)
    return bins, offsets


def _pieces(vocabulary: str, length: int, end_id: int, with_ids: bool):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            if rows:
                columns = list(zip(*rows))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
    return run


def _pack(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in clusters(batches, ["group"]):
            bins, offsets = best_fit_decreasing(group.column("length").to_numpy(), length)
            # Sequences of groups have odd numbers, whole pieces even ones.
            numbers = ((group.column("group").to_numpy() << 20) + bins) * 2 + 1
            yield pa.record_batch([group.column("row").combine_chunks(), pa.array(numbers), pa.array(offsets)],
                                  ["row", "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, vocabulary: str, length: int = LENGTH, end_id: int = 0,
                   with_ids: bool = False) -> DataFrame:
    """Place all documents in sequences of at most ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``.  A document is its token ids and
    ``end_id``; null and empty texts are that one id.  Only longer documents
    are cut, into pieces of ``length`` and a last one that may be shorter.
    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of its
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` in the sequence, and with ``with_ids`` the ``ids`` themselves
    (little-endian 32-bit integers).  Rows that share an id are documents of
    their own.

    Whole pieces fill a sequence each.  The others are dealt at random into
    groups of a bounded size, so only row numbers and lengths are shuffled,
    and each group is packed by best fit decreasing.
    """
    folder = work_dir(docs.sparkSession, "packing")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cut = texts.mapInArrow(_pieces(vocabulary, length, end_id, with_ids), "doc_id long, piece int, start long, "
                           "length long, ids_crc32 long, ids binary")
    pieces = store(cut.withColumn("row", F.monotonically_increasing_id()), folder, "pieces")
    short = pieces.where(F.col("length") < length).select("row", "length")
    groups = max(1, -(-short.count() // GROUP))
    placed = (short.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
              .repartition(groups, "group").sortWithinPartitions("group", "row")
              .mapInArrow(_pack(length), "row long, sequence_id long, offset long"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"] + ["ids"] * with_ids
    whole = pieces.where(F.col("length") == length).withColumns({"sequence_id": F.col("row") * 2,
                                                                 "offset": F.lit(0).cast("long")})
    return pieces.join(placed, "row").select(*columns).unionByName(whole.select(*columns))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in sequences of 2,048 tokens."""
    return pack_documents(documents(spark, data_dir), vocabulary_path("word_bpe_49k.json", tokenizer_dir))
