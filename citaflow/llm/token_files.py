"""Token files: documents as separately compressed id arrays with an index.

A token store is a folder of three Parquet tables:

* ``blocks``: consecutive documents in id order.  ``payload`` joins their
  compressed frames; document k of a block takes bytes ``offsets[k]`` to
  ``offsets[k + 1]``.  ``first_id`` and ``last_id`` let a reader skip blocks.
* ``dictionary``: the zstandard dictionary all frames share, with its hash,
  which every block repeats.
* ``shards``: the number of ids before each shard of blocks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citaflow.llm.storage import documents, hashed_sample, work_dir
from citaflow.llm.tokens import library_encoder, vocabulary_path

# The dictionary is trained on so many documents of at most so many characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 1000, 20_000
DICTIONARY_BYTES = 64 * 1024
BLOCK_BYTES = 1 << 20
LEVEL = 3

BLOCKS = ("shard int, first_id long, last_id long, start long, doc_ids array<long>, n_tokens array<long>, "
          "offsets array<long>, payload binary, dictionary_hash string")


def serialise(ids: bytes) -> bytes:
    """Ids as 16-bit integers where all fit, else as 32-bit ones, after a byte
    that tells the width."""
    numbers = np.frombuffer(ids, "<u4")
    narrow = not len(numbers) or int(numbers.max()) < 1 << 16
    return b"\x02" + numbers.astype("<u2").tobytes() if narrow else b"\x04" + ids


def deserialise(data: bytes) -> bytes:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4").tobytes()


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for the samples; too few of them serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(content)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0) -> str:
    """Write the token ids of all documents to a new folder, in id order.

    ``docs`` needs ``doc_id`` and ``text``; ``end_id`` follows each document.
    Null and empty texts are documents of that one id.  Rows without an id
    come last.  Documents are encoded and compressed before they move, and no
    sort spans more than one shard.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    length = F.length("text")
    sample = (hashed_sample(texts, "doc_id", SAMPLE_DOCUMENTS).where((length > 0) & (length <= SAMPLE_CHARACTERS))
              .select("text").collect())
    end = np.array([end_id], "<u4").tobytes()
    encoder = library_encoder(vocabulary)
    content = train_dictionary([serialise(encoder(row.text) + end) for row in sample])
    spark.createDataFrame([(hashlib.sha256(content).hexdigest(), bytearray(content))],
                          "dictionary_hash string, content binary").write.parquet(os.path.join(folder, "dictionary"))

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = texts.approxQuantile("doc_id", [k / shards for k in range(1, shards)], 0.1 / shards)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(vocabulary)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(content))
        for batch in batches:
            ids = [encode(text) + end for text in batch.column("text").to_pylist()]
            where = [len(bounds) if i is None else int(np.searchsorted(bounds, i)) for i in
                     batch.column("doc_id").to_pylist()]
            yield pa.record_batch([pa.array(where, pa.int32()), batch.column("doc_id"),
                                   pa.array([len(i) // 4 for i in ids], pa.int64()),
                                   pa.array([compressor.compress(serialise(i)) for i in ids], pa.binary())],
                                  ["shard", "doc_id", "n_tokens", "frame"])

    frames = texts.mapInArrow(compress, "shard int, doc_id long, n_tokens long, frame binary")
    (frames.repartitionById(shards, "shard")
     .sortWithinPartitions("shard", F.col("doc_id").asc_nulls_last(), "n_tokens", "frame")
     .mapInArrow(_blocks(hashlib.sha256(content).hexdigest()), BLOCKS)
     .write.parquet(os.path.join(folder, "blocks")))

    blocks = spark.read.schema(BLOCKS).parquet(os.path.join(folder, "blocks"))
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x))
                                        .alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    sizes.select("shard", F.coalesce(before, F.lit(0)).cast("long").alias("ids_before")).write.parquet(
        os.path.join(folder, "shards"))
    return folder


def _blocks(dictionary_hash: str):
    """Joins the frames of a sorted shard into blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, rows, size = 0, [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "doc_id", "n_tokens", "frame"))):
                rows.append(row)
                size += len(row[3])
                if size >= BLOCK_BYTES:
                    yield block(rows, start)
                    start, rows, size = start + sum(r[2] for r in rows), [], 0
        if rows:
            yield block(rows, start)

    def block(rows: list[tuple], start: int) -> pa.RecordBatch:
        shard, ids, counts, frames = zip(*rows)
        named = [i for i in ids if i is not None]
        offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])]).tolist()
        return pa.RecordBatch.from_pylist([{
            "shard": shard[0], "first_id": min(named, default=None), "last_id": max(named, default=None),
            "start": start, "doc_ids": ids, "n_tokens": counts, "offsets": offsets, "payload": b"".join(frames),
            "dictionary_hash": dictionary_hash}], _SCHEMA)
    return run


_SCHEMA = pa.schema([("shard", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("start", pa.int64()),
                     ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
                     ("offsets", pa.list_(pa.int64())), ("payload", pa.binary()), ("dictionary_hash", pa.string())])


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a token store: ``doc_id``, ``start`` (ids of all documents
    before it) and ``ids`` (little-endian 32-bit integers).

    With ``doc_ids``, only blocks that may hold them are read, and only their
    frames are unpacked.
    """
    saved = spark.read.parquet(os.path.join(folder, "dictionary")).first()
    content, known = bytes(saved.content), saved.dictionary_hash
    blocks = spark.read.schema(BLOCKS).parquet(os.path.join(folder, "blocks"))
    if doc_ids is not None:
        held = F.lit(False)
        for i in doc_ids:
            held = held | F.lit(i).between(F.col("first_id"), F.col("last_id"))
        blocks = blocks.where(held)
    wanted = None if doc_ids is None else set(doc_ids)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=_dictionary(content))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != known:
                    raise ValueError(f"a block needs dictionary {row['dictionary_hash']}, the store holds {known}")
                start, found = row["ids_before"] + row["start"], []
                for i, n, a, b in zip(row["doc_ids"], row["n_tokens"], row["offsets"], row["offsets"][1:]):
                    if wanted is None or i in wanted:
                        found.append((i, start, deserialise(reader.decompress(row["payload"][a:b]))))
                    start += n
                if found:
                    ids, starts, tokens = zip(*found)
                    yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()),
                                           pa.array(tokens, pa.binary())], ["doc_id", "start", "ids"])

    shards = spark.read.schema("shard int, ids_before long").parquet(os.path.join(folder, "shards"))
    return blocks.join(shards, "shard").mapInArrow(unpack, "doc_id long, start long, ids binary")


def token_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents to token files and reports each from them."""
    folder = write_token_files(documents(spark, data_dir), work_dir(spark, "token-files"),
                               vocabulary_path("byte_bpe_50k.json", tokenizer_dir))
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
