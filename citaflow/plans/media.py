"""Audio manifest jobs ahead of transcription, and flattening of job results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.sources.tables import read_table

# Media formats the transcription service accepts, by lower-cased file
# extension; m4a files are sent as mp4, anything else as ogg.
FORMATS = {"ogg": "ogg", "mp3": "mp3", "mp4": "mp4", "m4a": "mp4", "wav": "wav",
           "flac": "flac", "webm": "webm", "amr": "amr"}
DEFAULT_FORMAT = "ogg"
# Locales the service chooses from when the language is identified automatically.
AUTO_LANGUAGES = ["es-ES", "es-US", "en-US", "en-GB", "pt-BR", "fr-FR", "de-DE", "it-IT"]


def canonical_uris(manifest: DataFrame, url_col: str = "audio_url") -> DataFrame:
    """Add ``uri`` and ``rejected``: HTTPS object-store URLs become
    s3://bucket/key (bucket in the host, or first in the path on the global
    endpoint), query and fragment dropped, keys not decoded; other URLs are
    kept; empty or missing ones are rejected."""
    url = F.col(url_col)
    rest = F.regexp_extract(url, r"^https://(.*)$", 1)
    host = F.lower(F.regexp_extract(rest, r"^([^/?#]*)", 1))
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), r"^/+", "")
    object_url = url.startswith("https://") & (url.contains(".s3.") | url.contains("s3.amazonaws.com"))
    in_host = host.endswith(".s3.amazonaws.com") | host.contains(".s3.")
    global_endpoint = host.contains("s3.amazonaws.com")
    bucket = (F.when(in_host, F.substring_index(host, ".s3", 1))
              .when(global_endpoint, F.get(F.split(path, "/", 2), 0))
              .otherwise(F.substring_index(host, ".", 1)))
    key = F.when(~in_host & global_endpoint, F.coalesce(F.get(F.split(path, "/", 2), 1), F.lit(""))
                 ).otherwise(path)
    rejected = url.isNull() | (url == "")
    uri = (F.when(rejected, F.lit(None).cast("string"))
           .when(object_url, F.concat(F.lit("s3://"), bucket, F.lit("/"), key)).otherwise(url))
    return manifest.withColumns({"uri": uri, "rejected": rejected})


def pages_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audio manifest with one row per page: the page URL is the audio URL."""
    return read_table(spark, data_dir, "pages").select(
        "page_id", F.col("url").alias("audio_url"), F.lit(None).cast("string").alias("language_code"))


def canonical_media_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object-store URIs of the manifest's audio URLs, or a rejection."""
    return canonical_uris(pages_manifest(spark, data_dir)).select("page_id", "uri", "rejected")


def plan_jobs(manifest: DataFrame) -> DataFrame:
    """One transcription job per accepted manifest row: format from the
    extension, the given language or automatic identification."""
    ext = F.lower(F.substring_index(F.substring_index(F.col("uri"), ".", -1), "?", 1))
    formats = F.create_map(*[x for k, v in FORMATS.items() for x in (F.lit(k), F.lit(v))])
    given = F.col("language_code").isNotNull() & (F.col("language_code") != "")
    return manifest.where(~F.col("rejected")).select(
        "*", ext.alias("extension"),
        F.coalesce(F.try_element_at(formats, ext), F.lit(DEFAULT_FORMAT)).alias("format"),
        F.when(given, "given").otherwise("auto").alias("language_mode"),
        F.when(given, F.array(F.col("language_code")))
        .otherwise(F.array(*[F.lit(x) for x in AUTO_LANGUAGES])).alias("language_options"))


def plan_transcriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcription job plan per accepted manifest row."""
    return plan_jobs(canonical_uris(pages_manifest(spark, data_dir))).select(
        "page_id", "uri", "extension", "format", "language_mode")


def list_media_store(spark: SparkSession, root: str) -> DataFrame:
    """Objects present in a media store folder (path, size, modification
    time), listed by Spark without reading file contents."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select(F.col("path").alias("uri"), "length", "modificationTime"))


def check_media(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Mark accepted manifest rows whose object is not in the store listing."""
    present = listing.select("uri").distinct().withColumn("_present", F.lit(True))
    return (manifest.where(~F.col("rejected")).join(present, "uri", "left")
            .withColumn("missing", F.col("_present").isNull()).drop("_present"))


def media_store_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every voice message of the media log with an address, and whether its
    recording is in the media store.

    Keys are compared as they are written.  For an absent recording,
    ``similar_uri`` names an object whose key differs only in letter case or in
    percent encoding, so that a wrong address can be told from a lost file.
    """
    log = read_table(spark, data_dir, "media_log")
    manifest = canonical_uris(log.where("kind = 'message'").select("id", "audio_url"))
    listing = log.where("kind = 'object'").select(
        F.concat(F.lit("s3://"), "bucket", F.lit("/"), "object_key").alias("uri"))

    def form(uri: str) -> F.Column:
        plus = F.regexp_replace(uri, r"\+", "%2B")
        return F.lower(F.coalesce(F.try_url_decode(plus), uri))

    checked = check_media(manifest, listing).withColumn("form", form("uri"))
    similar = listing.groupBy(form("uri").alias("form")).agg(F.min("uri").alias("similar_uri"))
    return checked.join(similar, "form", "left").select(
        "id", "uri", "missing", F.when(F.col("missing"), F.col("similar_uri")).alias("similar_uri"))


# Transcription job results as stored: the job record and the transcript file.
JOB_SCHEMA = ("struct<TranscriptionJobName:string,TranscriptionJobStatus:string,"
              "LanguageCode:string,IdentifiedLanguageScore:double,FailureReason:string>")
TRANSCRIPT_SCHEMA = "struct<results:struct<transcripts:array<struct<transcript:string>>>>"


def flatten_transcripts(results: DataFrame) -> DataFrame:
    """From stored results (job_id, job JSON, transcript JSON, requested
    language): transcript text, language (detected, else requested, else
    'auto-detected') and confidence of completed jobs, or the failure
    reason ('Unknown' when absent) of failed ones."""
    job = F.from_json("job", JOB_SCHEMA)
    transcript = F.from_json("transcript", TRANSCRIPT_SCHEMA)
    parsed = results.select("job_id", "requested_language", job.alias("j"), transcript.alias("t"))
    status = F.col("j.TranscriptionJobStatus")
    completed = status == "COMPLETED"
    return parsed.select(
        "job_id", status.alias("status"),
        F.when(completed, F.get(F.col("t.results.transcripts"), 0)["transcript"]).alias("transcript"),
        F.when(completed, F.coalesce(F.col("j.LanguageCode"), F.col("requested_language"),
                                     F.lit("auto-detected"))).alias("language"),
        F.when(completed, F.col("j.IdentifiedLanguageScore")).alias("confidence"),
        F.when(status == "FAILED", F.coalesce(F.col("j.FailureReason"), F.lit("Unknown")))
        .alias("failure_reason"))
