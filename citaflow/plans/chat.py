"""Chat history jobs: the assistant's memory window and session summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citaflow.functions import payload as pl
from citaflow.sources.tables import read_table

CONFIRMATION_PREFIX = "Confirmación: Cita agendada para el"


def window_of(chat: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-id rows of every session, oldest first.

    ``row_number() <= n`` lets Spark run a partial per-partition top-n
    (WindowGroupLimit) before the shuffle, so a load-test session with a
    large share of all rows ships at most ``n`` rows per map task.
    """
    rank = F.row_number().over(Window.partitionBy("session_id").orderBy(F.col("id").desc()))
    recent = chat.select("session_id", "id", "message", "created_at", rank.alias("rk")).where(
        F.col("rk") <= n)
    return (recent.groupBy("session_id")
            .agg(F.array_sort(F.collect_list(F.struct("id", "message", "created_at"))).alias("messages"))
            .select("session_id", "messages", F.size("messages").cast("int").alias("message_count")))


def chat_window(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Every session's most recent ``n`` messages by id, oldest first."""
    return window_of(read_table(spark, data_dir, "chat_history"), n)


def session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: messages by speaker, first and last activity, confirmations."""
    chat = read_table(spark, data_dir, "chat_history")
    parsed = chat.select("session_id", "created_at", pl.whole_json(F.col("message")).alias("m"))
    text = F.coalesce(pl.field_text(F.col("m"), "text"), pl.field_text(F.col("m"), "content"))
    rows = parsed.select("session_id", "created_at", pl.field_text(F.col("m"), "type").alias("type"),
                         text.alias("text"))
    return rows.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("type") == "human", 1)).alias("human"),
        F.count(F.when(F.col("type") == "ai", 1)).alias("ai"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count(F.when((F.col("type") == "ai") & F.col("text").startswith(CONFIRMATION_PREFIX), 1))
        .alias("confirmations"))


# Reference SQL (DuckDB dialect) for the per-session summary.
SESSION_OUTCOMES_SQL = """
WITH m AS (
  SELECT session_id, created_at,
         CASE WHEN json_valid(message) THEN json_extract_string(message, '$.type') END AS type,
         CASE WHEN json_valid(message) THEN coalesce(json_extract_string(message, '$.text'),
                                                    json_extract_string(message, '$.content')) END AS text
  FROM chat_history)
SELECT session_id, count(*) AS messages,
       count(*) FILTER (WHERE type = 'human') AS human,
       count(*) FILTER (WHERE type = 'ai') AS ai,
       min(created_at) AS first_at, max(created_at) AS last_at,
       count(*) FILTER (WHERE type = 'ai' AND starts_with(text, 'Confirmación: Cita agendada para el'))
         AS confirmations
FROM m GROUP BY session_id
"""
