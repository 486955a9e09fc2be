"""Booking requests applied as they arrive, exactly once across restarts.

Patients are kept in buckets by name and phone, appointments in buckets by
patient.  A batch reads only the buckets of the people it names and writes
the rows it inserted or changed, so it costs what it touches, however large
the store has grown.  Folders under the stream's root:

* ``base/v<k>``: whole state after the first k batches; ``v0`` is the store;
* ``delta/v<i>``: what batch i changed;
* ``segment/v<k>``: the deltas since the last base or segment, folded
  together; only buckets that changed are written anew.

Each folder counts once its marker file is there.  A replayed batch finds
its marker and does nothing, or rewrites its uncommitted delta.  Seqs
already booked are skipped.

Requests count in seq order, whatever order they arrive in.  New ids follow
that order, so a request with an earlier seq than one already booked moves
the ids of all later ones: its batch books all requests so far anew from
the store, and commits the outcome as a new base.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citaflow.operators import intake
from citaflow.operators.keys import latest_per_key, max_ids
from citaflow.plans.booking import BOOKING_AS_OF, QUESTION_IDS, book_validated
from citaflow.session import work_dir
from citaflow.sources import requests as rq
from citaflow.sources import schemas
from citaflow.sources.tables import read_back, read_tables
from citaflow.streaming.common import committed_versions, exists, names, table_stream, touch

# Tables whose rows change, by what their buckets are hashed from.
BUCKETED = {"patient": ["first_name", "last_name", "phone_number_str"], "appointment": ["patient_id"]}
BUCKETS = 64
# Appointments of patients that the store doesn't have, but whose ids new
# patients may get.  Every batch reads them.
AHEAD = -1
# Tables that only grow.
ADDED = {"chat_history": schemas.TABLES["chat_history"],
         "evaluation_response": "appointment_id bigint, question_id bigint, response_text string",
         "results": "seq bigint, success boolean, patient_id bigint, appointment_id bigint, chat_history_id bigint, "
                    "evaluations_processed int, error string, error_code string",
         "rejected": "seq bigint, error string, error_code string"}
MARKS = "patient bigint, appointment bigint, chat_history bigint, seq bigint"


def bucket_of(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)).cast("int")


def _write_buckets(df: DataFrame, path: str, bucket: Column) -> None:
    df.withColumn("bucket", bucket).hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy(
        "bucket").parquet(path)


class BookingState:
    """The committed state of a stream: the newest base, segments after it,
    and deltas after those."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        base = committed_versions(spark, os.path.join(root, "base"))[-1]
        segments = [v for v in committed_versions(spark, os.path.join(root, "segment")) if v > base]
        covered = max([base, *segments])
        self.deltas = [v for v in committed_versions(spark, os.path.join(root, "delta")) if v >= covered]
        self.folded = [os.path.join(root, "base", f"v{base}"), *(os.path.join(root, "segment", f"v{v}") for v in segments)]
        self.changed = [os.path.join(root, "delta", f"v{v}") for v in self.deltas]
        last = os.path.join(root, "delta", f"v{(self.deltas or [covered - 1])[-1]}")
        self.marks = spark.read.schema(MARKS).parquet(
            os.path.join(last if self.deltas or covered else self.folded[0], "marks")).first()

    def _read(self, paths: list[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def buckets(self, name: str, wanted: set[int] | None = None) -> DataFrame:
        """Current rows of a table's ``wanted`` buckets, by default of all,
        with the batch that wrote them as ``_version``."""
        places: dict[str, str] = {}
        for folder in self.folded:
            places |= {b: os.path.join(folder, name, b) for b in names(self.spark, os.path.join(folder, name))}
        found = [*places.items(), *((b, os.path.join(folder, name, b)) for folder in self.changed
                                    for b in names(self.spark, os.path.join(folder, name)))]
        paths = [path for b, path in found if b.startswith("bucket=")
                 and (wanted is None or int(b.removeprefix("bucket=")) in wanted)]
        schema = T.StructType([*schemas.TABLES[name].fields, T.StructField("_version", T.LongType())])
        rows = self._read(paths, schema)
        latest = F.max_by(F.struct(*[c for c in rows.columns if c != "id"]), "_version").alias("_v")
        return rows.groupBy("id").agg(latest).select("id", "_v.*")

    def changed_buckets(self, name: str) -> set[int]:
        """Buckets with rows in a delta."""
        return {int(b.removeprefix("bucket=")) for folder in self.changed
                for b in names(self.spark, os.path.join(folder, name)) if b.startswith("bucket=")}

    def added(self, name: str, folders: list[str] | None = None) -> DataFrame:
        """Rows that the stream added to a table, with ``_version``."""
        folders = [*self.folded, *self.changed] if folders is None else folders
        schema = self.spark.createDataFrame([], ADDED[name]).schema
        return self._read([os.path.join(f, name) for f in folders if exists(self.spark, os.path.join(f, name))],
                          T.StructType([*schema.fields, T.StructField("_version", T.LongType())]))


def begin(spark: SparkSession, data_dir: str, root: str) -> None:
    """Put the store's patients and appointments in buckets, once a stream."""
    if committed_versions(spark, os.path.join(root, "base")):
        return
    db, folder = read_tables(spark, data_dir), os.path.join(root, "base", "v0")
    marks = max_ids({name: db[name] for name in ("patient", "appointment", "chat_history")})
    _write_whole(db["patient"], db["appointment"], folder, marks["patient"], -1)
    _write_marks(spark, folder, marks, None)
    touch(spark, os.path.join(folder, "_COMMITTED"))


def _write_whole(patient: DataFrame, appointment: DataFrame, folder: str, last_patient: int, version: int) -> None:
    written = F.lit(version).cast("long")
    _write_buckets(patient.withColumn("_version", written), os.path.join(folder, "patient"),
                   bucket_of(*BUCKETED["patient"]))
    _write_buckets(appointment.withColumn("_version", written), os.path.join(folder, "appointment"),
                   F.when(F.col("patient_id") > last_patient, AHEAD).otherwise(bucket_of("patient_id")))


def _write_marks(spark: SparkSession, folder: str, ids: dict[str, int], seq: int | None) -> None:
    """The largest ids and seq so far, which no batch looks up in the tables."""
    spark.createDataFrame([(ids["patient"], ids["appointment"], ids["chat_history"], seq)], MARKS).coalesce(
        1).write.mode("overwrite").parquet(os.path.join(folder, "marks"))


def current_state(spark: SparkSession, data_dir: str, root: str) -> dict[str, DataFrame]:
    """All tables and results after the committed batches."""
    begin(spark, data_dir, root)
    state = BookingState(spark, root)
    answers = state.added("evaluation_response")
    return {**{name: state.buckets(name).drop("_version") for name in BUCKETED},
            "chat_history": read_tables(spark, data_dir)["chat_history"].unionByName(
                state.added("chat_history").drop("_version")),
            "evaluation_response": latest_per_key(answers, ["appointment_id", "question_id"], ["response_text"],
                                                  "_version"),
            **{name: state.added(name).drop("_version") for name in ("results", "rejected")}}


def compact(spark: SparkSession, root: str) -> None:
    """Fold the deltas since the last fold together, so that reads stay short.
    Only buckets they changed are written anew; the deltas stay on disk."""
    state = BookingState(spark, root)
    if not state.deltas:
        return
    folder = os.path.join(root, "segment", f"v{state.deltas[-1] + 1}")
    for name, key in BUCKETED.items():
        _write_buckets(state.buckets(name, state.changed_buckets(name)), os.path.join(folder, name), bucket_of(*key))
    for name in ADDED:
        state.added(name, state.changed).write.mode("overwrite").parquet(os.path.join(folder, name))
    touch(spark, os.path.join(folder, "_COMMITTED"))


def _rebook(spark: SparkSession, data_dir: str, root: str, batch_id: int, as_of: datetime,
            question_ids: list[int]) -> None:
    """Book the requests of all batches up to ``batch_id`` in seq order and
    commit the resulting tables as a base."""
    versions = [*committed_versions(spark, os.path.join(root, "delta")), batch_id]
    requests = spark.read.parquet(*(os.path.join(root, "delta", f"v{v}", "requests") for v in versions))
    folder, db = os.path.join(root, "base", f"v{batch_id + 1}"), read_tables(spark, data_dir)
    out = book_validated(spark, db, intake.validate(rq.decode_requests(requests.dropDuplicates(["seq"]))), as_of,
                         question_ids, os.path.join(folder, f"attempt-{uuid.uuid4().hex[:12]}"),
                         outputs=("patient", "appointment", "chat_history_changes", "evaluation_response", "results",
                                  "rejected"))
    ids = max_ids({"patient": out["patient"], "appointment": out["appointment"],
                   "chat_history": db["chat_history"].select("id").union(out["chat_history_changes"].select("id"))})
    _write_whole(out["patient"], out["appointment"], folder, ids["patient"], batch_id)
    _write_added(out, folder, batch_id)
    _write_marks(spark, os.path.join(root, "delta", f"v{batch_id}"), ids, out["results"].agg(F.max("seq")).first()[0])
    touch(spark, os.path.join(folder, "_COMMITTED"))


def _write_added(out: dict[str, DataFrame], folder: str, batch_id: int) -> None:
    for name in ADDED:
        out.get(f"{name}_changes", out.get(name)).withColumn("_version", F.lit(batch_id).cast("long")).write.mode(
            "overwrite").parquet(os.path.join(folder, name))


def touched_rows(state: BookingState, validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Patients and appointments of the buckets that valid requests touch."""
    keys = validated.where("valid").select("first_name", "last_name", F.col("phone").alias("phone_number_str")).distinct()
    # At most one row a bucket comes back.
    wanted = {r[0] for r in keys.select(bucket_of(*keys.columns)).distinct().collect()}
    patients = state.buckets("patient", wanted).drop("_version")
    known = patients.join(keys, keys.columns, "left_semi").select(bucket_of("id")).distinct().collect()
    return patients, state.buckets("appointment", {AHEAD, *(r[0] for r in known)}).drop("_version")


def apply_batch(spark: SparkSession, data_dir: str, root: str, batch: DataFrame, batch_id: int,
                as_of: datetime, question_ids: list[int]) -> None:
    version = os.path.join(root, "delta", f"v{batch_id}")
    if exists(spark, os.path.join(version, "_COMMITTED")):
        return
    if exists(spark, os.path.join(root, "base", f"v{batch_id + 1}", "_COMMITTED")):
        touch(spark, os.path.join(version, "_COMMITTED"))
        return
    state, attempt = BookingState(spark, root), os.path.join(version, f"attempt-{uuid.uuid4().hex[:12]}")
    fresh = rq.distinct_requests(batch, rq.API)
    low, high = fresh.agg(F.min("seq"), F.max("seq")).first()
    booked = state.added("results").where(F.col("seq").between(low, high)).select("seq")
    fresh = read_back(fresh.join(booked, "seq", "left_anti"), os.path.join(attempt, "requests"))
    fresh.write.mode("overwrite").parquet(os.path.join(version, "requests"))
    first, last = fresh.agg(F.min("seq"), F.max("seq")).first()
    if None not in (first, state.marks.seq) and first < state.marks.seq:
        _rebook(spark, data_dir, root, batch_id, as_of, question_ids)
        touch(spark, os.path.join(version, "_COMMITTED"))
        return
    validated = read_back(intake.validate(rq.decode_requests(fresh)), os.path.join(attempt, "decoded"))
    patient, appointment = touched_rows(state, validated)
    ids = {name: state.marks[name] for name in ("patient", "appointment", "chat_history")}
    out = book_validated(spark, read_tables(spark, data_dir).with_tables(patient=patient, appointment=appointment),
                         validated, as_of, question_ids, attempt,
                         outputs=("results", "rejected", "evaluation_response", "patient_changes", "appointment_changes",
                                  "chat_history_changes"), last_ids=ids)
    for name, key in BUCKETED.items():
        _write_buckets(out[f"{name}_changes"].withColumn("_version", F.lit(batch_id).cast("long")),
                       os.path.join(version, name), bucket_of(*key))
    _write_added(out, version, batch_id)
    new = max_ids({name: out[f"{name}_changes"] for name in ids})
    _write_marks(spark, version, {name: max(ids[name], new[name]) for name in ids}, last or state.marks.seq)
    touch(spark, os.path.join(version, "_COMMITTED"))


def run(spark: SparkSession, data_dir: str, root: str, as_of: datetime = BOOKING_AS_OF,
        question_ids: list[int] | None = None, source_dir: str | None = None,
        max_files: int | None = None, compact_every: int = 20) -> str:
    """Consume all available request-log files into committed deltas under
    ``root``; every ``compact_every`` batches the deltas are folded together."""
    source = table_stream(spark, source_dir or data_dir, "booking_requests", schemas.BOOKING_REQUESTS,
                          max_files)
    ids = question_ids or QUESTION_IDS
    begin(spark, data_dir, root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, data_dir, root, batch, batch_id, as_of, ids)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(spark, root)

    query = (source.writeStream.foreachBatch(sink)
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return root


def stream_bookings(spark: SparkSession, data_dir: str, as_of: datetime = BOOKING_AS_OF) -> DataFrame:
    """Per-request results after streaming the whole request log."""
    root = run(spark, data_dir, work_dir(spark, "booking-stream"), as_of)
    return current_state(spark, data_dir, root)["results"]
