"""The raw booking-request log: reading, de-duplication and envelope decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.functions import payload as pl
from citaflow.session import parallelism, prepare
from citaflow.sources import schemas
from citaflow.sources.tables import table_path

API = "api"
CHAT = "chat"


def read_requests(spark: SparkSession, location: str) -> DataFrame:
    """The request log with its explicit schema."""
    prepare(spark)
    return spark.read.schema(schemas.BOOKING_REQUESTS).parquet(table_path(location, "booking_requests"))


def distinct_requests(log: DataFrame, channel: str | None = None) -> DataFrame:
    """One row per seq (delivery is at-least-once; copies are identical).

    The log is hash-partitioned on seq into the session's shuffle partition
    count, so the per-row decoding and validation that follow run with full
    parallelism, and the de-duplication reuses that partitioning.
    """
    rows = log if channel is None else log.where(F.col("channel") == channel)
    return (rows.repartition(parallelism(log.sparkSession), "seq")
            .dropDuplicates(["seq"]).select("seq", "received_at", "channel", "body"))


def decode_requests(requests: DataFrame) -> DataFrame:
    """Unwrap each request envelope into (seq, status, error, payload VARIANT).

    A string member ``body`` is parsed again; another ``body`` value (object
    or null) is the payload; without ``body`` the record itself is.  Broken
    JSON or a non-object payload is 'malformed'; a null, {}, [], '', false
    or 0 payload is 'empty'; everything else is 'ok'.
    """
    envelope = pl.whole_json(F.col("body"))
    inner = pl.field(envelope, "body")
    inner_text = F.when(pl.is_string(inner), F.try_variant_get(inner, "$", "string"))
    reparsed = pl.whole_json(inner_text)
    staged = requests.select(
        "seq", envelope.alias("_env"), inner.alias("_inner"), inner_text.alias("_text"),
        reparsed.alias("_reparsed"))
    payload = (F.when(F.col("_inner").isNull(), F.col("_env"))
               .when(F.col("_text").isNotNull(), F.col("_reparsed"))
               .otherwise(F.col("_inner")))
    broken = F.col("_env").isNull() | (F.col("_text").isNotNull() & F.col("_reparsed").isNull())
    with_payload = (staged.select("seq", payload.alias("payload"), broken.alias("_broken"))
                    .withColumn("_type", pl.vtype(F.col("payload"))))
    t = F.col("_type")
    p = F.col("payload")
    scalar = F.when(t == "STRING", F.try_variant_get(p, "$", "string") == "").when(
        t == "BOOLEAN", ~F.try_variant_get(p, "$", "boolean")).when(
        t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
        F.try_variant_get(p, "$", "double") == 0)
    empty = F.coalesce(
        (t == "VOID") | (t == "OBJECT<>")
        | (t.startswith("ARRAY") & (F.size(F.try_variant_get(p, "$", "array<variant>")) == 0))
        | scalar, F.lit(False))
    is_object = F.coalesce(t.startswith("OBJECT"), F.lit(False))
    status = (F.when(F.col("_broken"), "malformed").when(empty, "empty")
              .when(~is_object, "malformed").otherwise("ok"))
    judged = with_payload.withColumn("status", status)
    error = (F.when(F.col("status") == "malformed", "Malformed JSON")
             .when(F.col("status") == "empty", "No data provided"))
    return judged.select("seq", "status", error.alias("error"),
                         F.when(F.col("status") == "ok", F.col("payload")).alias("payload"))
