"""Operators checked against brute force: ids, overlap joins, substring
matching, chat windows, media URIs, ages."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from citaflow.operators.intervals import overlap_join
from citaflow.operators.keys import assign_ids
from citaflow.operators.text_search import find_pairs, find_terms
from citaflow.plans import chat, media
from citaflow.plans.patients import age_at


def test_assign_ids_dense_and_ordered(spark):
    seqs = random.Random(3).sample(range(1, 10 ** 7), 500)
    df = spark.createDataFrame([(s,) for s in seqs], "seq long")
    got = sorted((r.seq, r.id) for r in assign_ids(df, ["seq"], 100, bucket_width=1000).collect())
    assert [i for _, i in got] == list(range(101, 601))


def test_find_terms_matches_brute_force(spark):
    rng = random.Random(5)
    terms = sorted({"".join(rng.choice("abé1") for _ in range(rng.randrange(1, 6))) for _ in range(60)})
    texts = [(i, "x", "".join(rng.choice("abé1 ") for _ in range(rng.randrange(60)))) for i in range(80)]
    texts += [(80, "x", None), (81, "x", ""), (82, "x", "aé1b" * 20_000)]
    found = find_terms(spark.createDataFrame(texts, "a long, b string, text string"), ["a", "b"], "text",
                       spark.createDataFrame([(t,) for t in [*terms, *terms, "", None]], "t string"), automaton_terms=7)
    assert sorted(tuple(r) for r in found.collect()) == sorted(
        (a, b, t) for a, b, text in texts if text for t in terms if t in text)
    assert find_terms(found.where("false"), ["a"], "term", found.select("term")).count() == 0
    assert find_terms(found, ["a"], "term", found.where("false").select("term")).count() == 0


def test_find_pairs_matches_brute_force(spark):
    rng = random.Random(6)
    pairs = [(i, *("".join(rng.choices("abé1", k=rng.randrange(1, 5))) for _ in "xy")) for i in range(200)]
    pairs += [(200, "a", "a"), (200, "a", "a"), (201, "", "a"), (202, None, "a"), (203, "a", None), (204, "é" * 40, "b")]
    texts = [(i, "".join(rng.choice("abé1 ") for _ in range(rng.randrange(60)))) for i in range(80)]
    texts += [(80, None), (81, ""), (82, "aé1b" * 20_000), (83, "b" + "é" * 40), (None, "a")]
    texts, schema = spark.createDataFrame(texts, "a long, text string"), "id long, x string, y string"
    found = find_pairs(texts, ["a"], "text", spark.createDataFrame(pairs, schema), ["x", "y"]).select("a", "id")
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(
        repr((a, i)) for a, text in texts.collect() if text for i, x, y in pairs if x and y and x in text and y in text)
    assert find_pairs(texts, ["a"], "text", spark.createDataFrame([], schema), ["x", "y"]).count() == 0


def test_sparse_ids_never_meet_in_one_task(spark):
    """A million rows, each in a bucket of its own."""
    df = spark.range(0, 1_000_000, numPartitions=8).select((F.col("id") * 99_991 + 5).alias("seq"))
    numbered = assign_ids(df, ["seq"], 10)
    assert numbered.where("id <> (seq - 5) / 99991 + 11").count() == 0 and numbered.count() == 1_000_000


@pytest.mark.parametrize("part_rows", [100_000, 20])
def test_overlap_join_matches_brute_force(spark, part_rows):
    """Also with busy keys cut into parts, and with events that never end."""
    rng = random.Random(7)
    base = dt.datetime(2026, 1, 1)

    def iv(i):
        s = base + dt.timedelta(minutes=rng.randrange(0, 9000))
        return (i, rng.choice("ab"), s, s + dt.timedelta(minutes=rng.randrange(0, 400)))

    left = [iv(i) for i in range(150)] + [(200, "a", base, base + dt.timedelta(1)), (201, None, base, base)]
    right = [iv(i) for i in range(150)] + [(300, "a", base, dt.datetime(9999, 12, 31)), (301, "b", None, base),
                                           (302, "a", base + dt.timedelta(1), base + dt.timedelta(2))]
    ldf = spark.createDataFrame(left, "lid int, lk string, ls timestamp_ntz, le timestamp_ntz")
    rdf = spark.createDataFrame(right, "rid int, rk string, rs timestamp_ntz, re timestamp_ntz")
    got = sorted((r.lid, r.rid) for r in overlap_join(ldf, rdf, [("lk", "rk")], ("ls", "le"), ("rs", "re"),
                                                      part_rows).collect())
    want = sorted((a[0], b[0]) for a in left for b in right if a[1] and a[1] == b[1] and a[2] and b[2]
                  and a[2] < a[3] and b[2] < b[3] and a[2] < b[3] and b[2] < a[3])
    assert got == want


def test_chat_window_brute_force(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/chat_history.parquet").select("session_id", "id").collect()
    want = {}
    for r in rows:
        want.setdefault(r.session_id, []).append(r.id)
    want = {k: sorted(v)[-20:] for k, v in want.items()}
    got = {r.session_id: [m.id for m in r.messages] for r in chat.chat_window(spark, sf001).collect()}
    assert got == want


def test_media_uris_and_formats(spark):
    urls = ["https://b.s3.us-east-1.amazonaws.com/x/a.M4A?v=1", "https://s3.amazonaws.com/b/a.wav",
            "https://s3.us-east-1.amazonaws.com/b/a.mp3", "s3://b/a.opus", "", None]
    df = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)],
                               "page_id long, audio_url string, language_code string")
    m = media.canonical_uris(df)
    got = {r.page_id: (r.uri, r.rejected) for r in m.collect()}
    assert got[0] == ("s3://b/x/a.M4A", False) and got[1] == ("s3://b/a.wav", False)
    assert got[2] == (urls[2], False) and got[3] == ("s3://b/a.opus", False)
    assert got[4] == (None, True) and got[5] == (None, True)
    fmt = {r.page_id: r.format for r in media.plan_jobs(m).collect()}
    assert fmt == {0: "mp4", 1: "wav", 2: "mp3", 3: "ogg"}


def test_ages_on_leap_days(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2001, 2, 28)), (dt.date(2000, 2, 29), dt.date(2001, 2, 27)),
                                (dt.date(1990, 7, 2), dt.date(2026, 7, 1)), (dt.date(2027, 3, 1), dt.date(2026, 7, 1))],
                               "b date, a date")
    assert [r.age for r in df.select(age_at(F.col("b"), F.col("a")).alias("age")).collect()] == [1, 0, 35, -1]


def test_check_media_and_listing(spark, tmp_path):
    # A media store folder and manifest made up for the test.
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "a.ogg").write_bytes(b"x")
    listing = media.list_media_store(spark, str(tmp_path))
    present = listing.first().uri
    manifest = spark.createDataFrame([(1, present, False), (2, "file:/nowhere/x.ogg", False), (3, None, True)],
                                     "page_id long, uri string, rejected boolean")
    got = {r.page_id: r.missing for r in media.check_media(manifest, listing).collect()}
    assert got == {1: False, 2: True}


def test_flatten_transcripts(spark):
    # Transcription job results made up for the test.
    rows = [(1, '{"TranscriptionJobStatus": "COMPLETED", "LanguageCode": "es-US", "IdentifiedLanguageScore": 0.9}',
             '{"results": {"transcripts": [{"transcript": "hola"}]}}', None),
            (2, '{"TranscriptionJobStatus": "COMPLETED"}', '{"results": {"transcripts": [{"transcript": "hi"}]}}', "en-US"),
            (3, '{"TranscriptionJobStatus": "COMPLETED"}', '{"results": {"transcripts": []}}', None),
            (4, '{"TranscriptionJobStatus": "FAILED"}', None, None),
            (5, '{"TranscriptionJobStatus": "FAILED", "FailureReason": "bad media"}', None, None)]
    df = spark.createDataFrame(rows, "job_id long, job string, transcript string, requested_language string")
    got = {r.job_id: (r.transcript, r.language, r.confidence, r.failure_reason)
           for r in media.flatten_transcripts(df).collect()}
    assert got[1] == ("hola", "es-US", 0.9, None)
    assert got[2] == ("hi", "en-US", None, None)
    assert got[3] == (None, "auto-detected", None, None)
    assert got[4] == (None, None, None, "Unknown") and got[5][3] == "bad media"


def test_delete_rows_follows_key_rules(spark):
    from citaflow.operators.deletes import delete_rows
    from citaflow.sources.tables import read_tables
    from tests.store import T0, write_store
    # Store rows made up for the test.
    root = write_store(spark, {
        "clinic": [(1, "Uno", "+573001110000", "inactive", T0, T0), (2, "Dos", "+573002220000", "inactive", T0, T0)],
        "clinic_branch": [(10, "Sede", "+573001110000", 100, 1, T0, T0), (11, "Sede", "+573002220000", 100, 2, T0, T0)],
        "clinic_working_hours": [(20, 2, 1, "08:00:00", "17:00:00", T0, T0)],
        "doctor": [(30, "Luz", "Paz", 1, T0, T0)],
        "chat_history": [(40, "s", "{}", T0, T0), (41, "s", "{}", T0, T0)],
        "appointment": [(50, 40, 60, 30, 1, dt.datetime(2026, 2, 1, 9), "scheduled", "x", None, False, T0, T0)],
    })
    db = read_tables(spark, root)
    result, tables = delete_rows(db, "clinic", spark.createDataFrame([(1,), (2,)], "id long"))
    got = {r.root_id: (r.outcome, r.blocking, dict(r.rows_deleted)) for r in result.collect()}
    assert got[1][0] == "refused" and got[1][1] == 2
    assert got[2] == ("deleted", 0, {"clinic": 1, "clinic_branch": 1, "clinic_working_hours": 1})
    assert sorted(r.id for r in tables["clinic"].collect()) == [1]
    assert sorted(r.id for r in tables["clinic_branch"].collect()) == [10]
    result, tables = delete_rows(db, "chat_history", spark.createDataFrame([(40,)], "id long"))
    assert result.first().outcome == "deleted"
    assert tables["appointment"].count() == 0 and sorted(r.id for r in tables["chat_history"].collect()) == [41]


def test_fill_defaults_only_for_omitted_columns(spark):
    from citaflow.plans.quality import fill_defaults
    df = spark.createDataFrame([(1, "Ana", "Ruiz", "+573001", None)],
                               "id long, first_name string, last_name string, phone_number_str string, data_source string")
    row = fill_defaults(df, "patient", dt.datetime(2026, 7, 1)).first()
    assert row.data_source is None and row.birth_date is None and row.created_at == dt.datetime(2026, 7, 1)
    row = fill_defaults(df.drop("data_source"), "patient", dt.datetime(2026, 7, 1)).first()
    assert row.data_source == "ai_agent"


def test_clinic_briefs_cover_every_context_row(spark, sf0001):
    from citaflow.plans import context
    briefs = context.clinic_briefs(spark, sf0001)
    assert briefs.count() == context.clinic_context(spark, sf0001).count()
    assert briefs.where(F.col("brief").contains("Horario: ") & F.col("brief").contains("Sede: ")).count() == briefs.count()
