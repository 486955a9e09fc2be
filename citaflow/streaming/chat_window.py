"""The assistant's chat memory kept current from a stream of chat rows.

State per session holds at most ``n`` rows (the highest ids seen) and
never expires; each micro-batch emits the new window of every touched
session.  Rows may arrive in any order and twice.  A session's rows in a
micro-batch arrive in Arrow chunks and are trimmed to ``n`` after each
chunk, so even a session with a large share of all messages needs only
``n`` rows of memory.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from citaflow.session import work_dir
from citaflow.sources import schemas
from citaflow.streaming.common import table_stream

STATE = T.StructType([T.StructField("ids", T.ArrayType(T.LongType())),
                      T.StructField("messages", T.ArrayType(T.StringType())),
                      T.StructField("created", T.ArrayType(T.LongType()))])
UPDATE = T.StructType([T.StructField("session_id", T.StringType()),
                       T.StructField("ids", T.ArrayType(T.LongType())),
                       T.StructField("messages", T.ArrayType(T.StringType())),
                       T.StructField("created", T.ArrayType(T.LongType()))])


def _keep_last(n: int):
    def update(key, batches, state):
        if state.exists:
            ids, messages, created = state.get
            rows = dict(zip(ids, zip(messages, created)))
        else:
            rows = {}
        for pdf in batches:
            for rid, msg, ts in zip(pdf["id"], pdf["message"], pdf["created_us"]):
                rows[int(rid)] = (msg, None if pd.isna(ts) else int(ts))
            if len(rows) > n:
                rows = {i: rows[i] for i in sorted(rows)[-n:]}
        kept = sorted(rows)[-n:]
        ids = kept
        messages = [rows[i][0] for i in kept]
        created = [rows[i][1] for i in kept]
        state.update((ids, messages, created))
        yield pd.DataFrame({"session_id": [key[0]], "ids": [ids], "messages": [messages],
                            "created": [created]})
    return update


def window_updates(chat_rows: DataFrame, n: int = 20) -> DataFrame:
    """Streaming frame of (session_id, ids, messages, created micros) updates."""
    rows = chat_rows.select("session_id", "id", "message",
                            F.unix_micros(F.col("created_at").cast("timestamp")).alias("created_us"))
    return rows.groupBy("session_id").applyInPandasWithState(
        _keep_last(n), UPDATE, STATE, "update", GroupStateTimeout.NoTimeout)


def as_window(updates: DataFrame) -> DataFrame:
    """Updates in the chat-window shape."""
    items = F.arrays_zip("ids", "messages", "created")
    return updates.select("session_id", F.transform(items, lambda x: F.struct(
        x["ids"].alias("id"), x["messages"].alias("message"),
        F.timestamp_micros(x["created"]).cast("timestamp_ntz").alias("created_at"))).alias("messages"),
        F.size("ids").cast("int").alias("message_count"))


def run(spark: SparkSession, data_dir: str, root: str, n: int = 20,
        max_files: int | None = None) -> str:
    """Consume all available chat rows, appending each batch's updates under
    ``root/updates/batch=<id>``; the checkpoint under ``root/checkpoint``
    lets a restart resume with its state."""
    source = table_stream(spark, data_dir, "chat_history", schemas.CHAT_HISTORY, max_files)
    updates_dir = os.path.join(root, "updates")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(updates_dir, f"batch={batch_id}"))

    query = (window_updates(source, n).writeStream.foreachBatch(sink)
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .outputMode("update").trigger(availableNow=True).start())
    query.awaitTermination()
    return updates_dir


def current_windows(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Latest emitted window per session across all batches."""
    updates = spark.read.parquet(updates_dir)
    latest = updates.groupBy("session_id").agg(
        F.max_by(F.struct("ids", "messages", "created"), "batch").alias("w")).select(
        "session_id", "w.*")
    return as_window(latest)


def stream_chat_window(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Chat windows after streaming the whole chat history."""
    root = work_dir(spark, "chat-window-stream")
    return current_windows(spark, run(spark, data_dir, root, n))
