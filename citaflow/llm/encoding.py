"""Token ids of documents by the merge automaton, and back to text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.llm.storage import documents
from citaflow.llm.tokens import automaton_encoder, vocabulary_path


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Each document's token ids and the text they decode to.

    ``docs`` needs ``doc_id`` and ``text``; ``vocabulary`` is the path of a
    byte-level BPE file.  Returns one row per input row: ``doc_id``, ``ids``
    (little-endian 32-bit integers) and ``decoded``.  Null texts count as
    empty and have no ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, automaton = automaton_encoder(vocabulary)
        for batch in batches:
            ids = [encode(text) for text in batch.column("text").to_pylist()]
            decoded = [automaton.decode(np.frombuffer(i, "<u4").tolist()) for i in ids]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                  ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids binary, decoded string")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    found = encode_and_decode(documents(spark, data_dir), vocabulary_path("byte_bpe_50k.json", tokenizer_dir))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
