"""Streams equal their batch twins across batch sizes, restarts and replays."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from citaflow.plans import booking, chat
from citaflow.sources.requests import read_requests
from citaflow.sources.tables import read_table
from citaflow.streaming import bookings as stream_bookings
from citaflow.streaming import chat_window as stream_chat


def _split(df, folder, parts, key):
    """Write ``df`` as ``parts`` files in key order, returning the folder."""
    bounds = df.select(F.min(key), F.max(key)).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        lo = bounds[0] + i * step
        df.where((F.col(key) >= lo) & (F.col(key) < lo + step)).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_chat_window_stream_restart(spark, sf0001):
    root = tempfile.mkdtemp(prefix="chat-stream-")
    rows = read_table(spark, sf0001, "chat_history")
    source = os.path.join(root, "src", "chat_history")
    # Deliver part of the rows twice and out of order across files.
    doubled = rows.unionByName(rows.where(F.col("id") % 7 == 0))
    _split(doubled.orderBy(F.col("id").desc()), source, 3, "id")
    out = os.path.join(root, "out")
    stream_chat.run(spark, os.path.join(root, "src"), out, 20, max_files=1)
    _split(rows.where(F.col("id") % 5 == 0), source, 1, "id")
    updates = stream_chat.run(spark, os.path.join(root, "src"), out, 20, max_files=1)
    got = stream_chat.current_windows(spark, updates)
    want = chat.chat_window(spark, sf0001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_booking_stream_equals_batch(spark, sf0001):
    root = tempfile.mkdtemp(prefix="booking-stream-")
    log = read_requests(spark, sf0001)
    source = os.path.join(root, "src", "booking_requests")
    _split(log, source, 3, "seq")
    state = os.path.join(root, "state")
    stream_bookings.run(spark, sf0001, state, source_dir=os.path.join(root, "src"), max_files=1,
                        compact_every=2)
    # A restart that sees a replayed file books nothing twice.
    log.where(F.col("seq") < 20).coalesce(1).write.mode("append").parquet(source)
    stream_bookings.run(spark, sf0001, state, source_dir=os.path.join(root, "src"), max_files=1)
    final = stream_bookings.current_state(spark, sf0001, state)
    batch = booking.run_booking(spark, sf0001)
    for name in ("results", "patient", "appointment", "chat_history", "evaluation_response"):
        a, b = final[name].select(*batch[name].columns), batch[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def _same(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_booking_stream_in_any_order_after_a_crash(spark, sf0001, monkeypatch):
    """Later seqs arrive first, and the first attempt at a batch stops just
    before its commit; the tables still equal those of the batch."""
    root = tempfile.mkdtemp(prefix="booking-late-")
    log = read_requests(spark, sf0001)
    source = os.path.join(root, "src", "booking_requests.parquet")
    middle = log.agg(F.expr("percentile(seq, 0.5)")).first()[0]
    log.where(F.col("seq") > middle).coalesce(1).write.parquet(source)
    state, sources = os.path.join(root, "state"), os.path.join(root, "src")
    commit = stream_bookings.touch

    def crash(session, path):
        if "delta" in path:
            raise RuntimeError("stopped before the commit")
        commit(session, path)

    monkeypatch.setattr(stream_bookings, "touch", crash)
    with pytest.raises(Exception, match="stopped before the commit"):
        stream_bookings.run(spark, sf0001, state, source_dir=sources)
    monkeypatch.setattr(stream_bookings, "touch", commit)
    stream_bookings.run(spark, sf0001, state, source_dir=sources)
    log.where(F.col("seq") <= middle).coalesce(1).write.mode("append").parquet(source)
    stream_bookings.run(spark, sf0001, state, source_dir=sources)
    final, batch = stream_bookings.current_state(spark, sf0001, state), booking.run_booking(spark, sf0001)
    for name in ("results", "patient", "appointment", "chat_history", "evaluation_response"):
        assert _same(final[name], batch[name]), name


def test_booking_batch_reads_only_the_buckets_it_touches(spark, sf0001):
    root = tempfile.mkdtemp(prefix="booking-buckets-")
    stream_bookings.begin(spark, sf0001, root)
    appointments, patients = (read_table(spark, sf0001, name) for name in ("appointment", "patient"))
    person = patients.join(appointments.select(F.col("patient_id").alias("id")), "id").orderBy("id").first()
    request = spark.createDataFrame([(True, person.first_name, person.last_name, person.phone_number_str)],
                                    "valid boolean, first_name string, last_name string, phone string")
    near, booked = stream_bookings.touched_rows(stream_bookings.BookingState(spark, root), request)
    for rows, key, folder in ((near, F.col("id") == person.id, "patient"),
                              (booked, F.col("patient_id") == person.id, "appointment")):
        whole = (patients if folder == "patient" else appointments).where(key)
        assert _same(rows.where(key), whole) and whole.count()
        buckets = {part for path in rows.inputFiles() for part in path.split("/") if part.startswith("bucket=")}
        assert len(buckets - {"bucket=-1"}) == 1
