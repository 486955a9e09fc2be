"""Language of documents from their text and from what surrounds it."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.llm.storage import documents, store, text_key, work_dir
from citaflow.llm.words import ALPHANUMERIC, SPACE, mix

# Documents of each declared language that the text model learns from, and the
# letter groups it takes from each, spread over the whole text.
SAMPLE_DOCUMENTS, SAMPLE_GROUPS = 1000, 20_000
BUCKETS = 1 << 15
# The text counts as so many independent letter groups at most, so that the
# other evidence still matters for a long text.
INDEPENDENT = 40
# Rows that a prior of the level above weighs as much as.
STRENGTH = 20.0
# Language of texts that no known language explains better than chance does.
UNKNOWN = "und"


@dataclass
class TextModel:
    """Log-likelihood of hashed letter groups in each language; the last row
    is chance."""

    languages: list[str]
    table: np.ndarray

    def evidence(self, text: str | None) -> np.ndarray:
        """Log-likelihood of a text in each language, tempered for length.
        Texts without letters or digits fit chance alone."""
        groups = letter_groups(text)
        if not len(groups):
            return np.append(np.full(len(self.languages) - 1, -50.0), 0.0)
        found = self.table[:, groups].mean(1) * min(len(groups), INDEPENDENT)
        return found - found.max()


def letter_groups(text: str | None) -> np.ndarray:
    """Buckets of all runs of three letters or word ends, whatever the case.
    Digits tell no language, and neither does what stands next to them."""
    if not text:
        return np.empty(0, np.int64)
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(ALPHANUMERIC) + b" ", np.uint8)
    filled = data != SPACE
    data = data[filled | np.append(True, filled[:-1])].astype(np.uint64)
    if len(data) < 3:
        return np.empty(0, np.int64)
    digit = (data >= ord("0")) & (data <= ord("9"))
    codes = ((data[:-2] << np.uint64(16)) | (data[1:-1] << np.uint64(8)) | data[2:])[
        ~(digit[:-2] | digit[1:-1] | digit[2:])]
    return (mix(codes) % np.uint64(BUCKETS)).astype(np.int64)


def _count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter groups of each declared language in a share of the sample."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for declared, text in zip(batch.column("declared").to_pylist(), batch.column("text").to_pylist()):
            groups = letter_groups(text)
            own = counts.setdefault(declared, np.zeros(BUCKETS, np.int64))
            own += np.bincount(groups[::len(groups) // SAMPLE_GROUPS + 1], minlength=BUCKETS)
    for declared, own in counts.items():
        buckets = np.flatnonzero(own)
        yield pa.record_batch([pa.array([declared] * len(buckets), pa.string()), pa.array(buckets),
                               pa.array(own[buckets])], ["declared", "bucket", "n"])


def learn_text_model(docs: DataFrame) -> TextModel:
    """Letter-group frequencies of each declared language.

    Each language has a sample of its own, so that a rare one is learnt too:
    a hash deals its documents into SAMPLE_DOCUMENTS slots, and the first of
    each slot is taken.  Only languages without any letters in their sample
    are not learnt.
    """
    hashed = docs.where(~F.col("declared").isin("", UNKNOWN) & (F.col("text") != "")).select(
        "declared", "text", F.xxhash64("doc_id", "text").alias("hash"))
    chosen = (hashed.groupBy("declared", F.pmod("hash", F.lit(SAMPLE_DOCUMENTS)).alias("slot"))
              .agg(F.min("hash").alias("hash")).drop("slot"))
    found = (hashed.join(F.broadcast(chosen), ["declared", "hash"]).select("declared", "text")
             .mapInArrow(_count_groups, "declared string, bucket long, n long")
             .groupBy("declared", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = found.column("declared").combine_chunks().dictionary_encode()
    languages = names.dictionary.to_pylist()
    counts = np.zeros((len(languages), BUCKETS))
    counts[names.indices.to_numpy(), found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    order = sorted(range(len(languages)), key=languages.__getitem__)
    table = np.log((counts[order] + 0.1) / (counts[order].sum(1, keepdims=True) + 0.1 * BUCKETS))
    return TextModel([*(languages[k] for k in order), UNKNOWN],
                     np.concatenate([table, np.full((1, BUCKETS), -np.log(BUCKETS))]))


def identify_languages(docs: DataFrame, model: TextModel | None = None) -> DataFrame:
    """Most probable language of every document.

    ``docs`` needs ``doc_id``, ``text``, ``declared`` (language its markup or
    record names), ``suffix`` (last part of its address) and ``host``; any of
    them may be null.  Returns one row per input row: ``id``, ``key`` (tells
    apart rows that share an id), ``language`` and ``probability``.

    The posterior multiplies three kinds of evidence: the likelihood of the
    text; how often texts of a language declare what this one declares; and
    the prior of the host, smoothed towards that of its suffix, which is
    smoothed towards that of all documents.  The last two come from counts of
    all documents by the language their text suggests.  Null and empty texts,
    and texts unlike any known language, are UNKNOWN.  Where the model has not
    learnt the declared language, its word stands for a text unlike the others.
    """
    model = model or learn_text_model(docs)
    folder = work_dir(docs.sparkSession, "languages")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [model.evidence(text) for text in texts]
            unlearnt = [declared != "" and declared not in model.languages and bool(text and text.strip())
                        for declared, text in zip(batch.column("declared").to_pylist(), texts)]
            yield pa.record_batch(
                [*(batch.column(c) for c in ("id", "key", "declared", "suffix", "host")),
                 pa.array([f.tolist() for f in found], pa.list_(pa.float64())),
                 pa.array([int(f.argmax()) for f in found], pa.int32()), pa.array(unlearnt, pa.bool_())],
                ["id", "key", "declared", "suffix", "host", "evidence", "likely", "unlearnt"])

    judged = store(docs.select(
        F.col("doc_id").cast("long").alias("id"), text_key(F.col("text")).alias("key"), "text",
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("declared", "suffix", "host"))).mapInArrow(
        judge, "id long, key long, declared string, suffix string, host string, evidence array<double>, likely int, "
               "unlearnt boolean"),
        folder, "judged")
    count = len(model.languages)
    counts = F.array(*(F.sum((F.col("likely") == k).cast("double")) for k in range(count)))

    def smoothed(own: str, above) -> F.Column:
        total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, above, lambda n, p: (n + STRENGTH * p) / (total + STRENGTH))

    by_host = judged.groupBy("suffix", "host").agg(counts.alias("host_counts"))
    summed = F.array(*(F.sum(F.col("host_counts")[k]) for k in range(count)))
    by_suffix = by_host.groupBy("suffix").agg(summed.alias("suffix_counts"))
    total = by_host.agg(summed.alias("n")).first().n
    if total[0] is None:
        total = [0.0] * count
    overall = F.array(*(F.lit((n + 1) / (sum(total) + count)) for n in total))
    # Written first: joined as a plain table, a host with very many documents can be split over tasks.
    priors = store(by_host.join(by_suffix, "suffix").select(
        "suffix", "host", smoothed("host_counts", smoothed("suffix_counts", overall)).alias("prior")),
        folder, "priors")
    # How likely a text of each language declares this: counts of a declaration over those of the language.
    declares = judged.where("declared <> ''").groupBy("declared").agg(counts.alias("n")).select(
        "declared", F.zip_with("n", F.array(*(F.lit(float(n)) for n in total)),
                               lambda n, t: (n + 0.5) / (t + 0.5 * count)).alias("declares"))
    silent = F.array(*(F.lit(1.0) for _ in range(count)))
    posterior = F.zip_with(F.zip_with("evidence", "prior", lambda e, p: e + F.log(p)),
                           F.coalesce("declares", silent), lambda e, d: e + F.log(d))
    best = F.array_max("posterior")
    weight = F.aggregate("posterior", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    names = F.array(*map(F.lit, model.languages))
    likeliest = F.element_at(names, F.array_position("posterior", best).cast("int"))
    return (judged.join(priors, ["suffix", "host"]).join(declares, "declared", "left")
            .select("id", "key", "declared", "unlearnt", posterior.alias("posterior"))
            .select("id", "key", F.when(F.col("unlearnt") & (likeliest == UNKNOWN), F.col("declared"))
                    .otherwise(likeliest).alias("language"), (1 / weight).alias("probability")))


def _described(docs: DataFrame) -> DataFrame:
    """Documents with the language their record declares and their source."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"),
                       F.col("source").alias("host"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, and whether it is one the corpus knows."""
    return identify_languages(_described(documents(spark, data_dir))).select(
        F.col("id").alias("doc_id"), "language", "probability", (F.col("language") != UNKNOWN).alias("kept"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page from its visible text, markup and address."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet"))
    visible = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>", " "), r"<[^>]*>", " ")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([A-Za-z]{2,3})", 1))
    return identify_languages(pages.select(
        F.col("page_id").alias("doc_id"), visible.alias("text"), F.nullif(declared, F.lit("")).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"), host.alias("host"))).select(
        F.col("id").alias("page_id"), "language", "probability")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without those that no language of the corpus explains.

    A corpus that no language can be learnt from stays whole.
    """
    model = learn_text_model(_described(docs))
    if model.languages == [UNKNOWN]:
        return docs
    unknown = (identify_languages(_described(docs), model).where(F.col("language") == UNKNOWN)
               .select(F.col("id").alias("__id"), F.col("key").alias("__key")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (text_key(F.col("text")) == F.col("__key"))
    return docs.join(unknown, same, "left_anti")
