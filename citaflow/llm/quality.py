"""Text quality by compression with dictionaries of good and bad text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.llm.storage import documents

# Labelled documents the classifier learns from.  Of longer texts it reads so
# many characters, in excerpts spread over the whole text.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS, EXCERPTS = 4000, 50_000, 25
# Each text's share of a dictionary is made of pieces of about this size.
DICTIONARY_BYTES, PIECE = 512 * 1024, 64
LEVEL = 3
# Texts are compressed in windows of so many bytes, so that a long text keeps
# leaning on the dictionary and not only on its own beginning.
WINDOW = 2000
HELD_OUT_FOLDS = 5
ACCEPTED = 0.3


@dataclass
class CompressionClassifier:
    """Scores texts by which dictionary compresses them better."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)
    prior: float = 0.5

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):
        return {**self.__dict__, "_compressors": None}

    def evidence(self, text: str | None) -> tuple[float, float]:
        """Two figures of a text: its compressed size with the bad dictionary
        less that with the good one, as a share of their sum; and the log of
        the better size as a share of the text, which tells empty repetition."""
        if self._compressors is None:
            self._compressors = [_compressor(d) for d in (self.good, self.bad)]
        data = text.encode("utf-8", "replace")
        windows = [data[i:i + WINDOW] for i in range(0, len(data), WINDOW)]
        good, bad = (sum(len(c.compress(w)) for w in windows) for c in self._compressors)
        return (bad - good) / (bad + good), float(np.log(min(good, bad) / len(data)))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Estimated probability that each text is good; for a null or empty
        text, the share of good ones in the sample."""
        scores = np.full(len(texts), self.prior)
        filled = [i for i, t in enumerate(texts) if t]
        x = np.array([(*self.evidence(texts[i]), 1.0) for i in filled], float).reshape(-1, 3)
        scores[filled] = 1 / (1 + np.exp(-np.clip(x @ np.array(self.weights), -30, 30)))
        return scores


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def _dictionary(texts: list[str]) -> bytes:
    """Equal shares of each text, so that none fills the dictionary alone,
    in pieces spread over the whole text."""
    if not texts:
        return b""
    share = max(64, DICTIONARY_BYTES // len(texts))
    return b"".join(_spread(t.encode("utf-8", "replace"), share) for t in texts)[:DICTIONARY_BYTES]


def _spread(data: bytes, share: int) -> bytes:
    """``share`` bytes of ``data`` in pieces from its beginning to its end."""
    if len(data) <= share:
        return data
    count = max(2, share // PIECE)
    size = share // count
    return b"".join(data[at:at + size] for at in np.linspace(0, len(data) - size, count).astype(int).tolist())


def fit(texts: list[str], labels: list[int]) -> CompressionClassifier:
    """Half of the sample fills the dictionaries, the other half calibrates."""
    half = len(texts) // 2
    parts = [[t for t, y in zip(texts[:half], labels) if y == wanted] for wanted in (1, 0)]
    model = CompressionClassifier(*map(_dictionary, parts))
    x = np.array([(*model.evidence(t), 1.0) for t in texts[half:]], float).reshape(-1, 3)
    model.weights = calibrate(x, np.array(labels[half:], float))
    model.prior = float(np.mean(labels)) if labels else 0.5
    return model


def calibrate(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, ...]:
    """Weights of a logistic curve, the last column of ``x`` being 1.  Newton
    steps with a weak pull to zero keep separable and one-sided samples finite."""
    scale = np.append(x[:, :-1].std(0), 1.0) if len(x) else np.ones(x.shape[1])
    scale[scale == 0] = 1.0
    design, weights = x / scale, np.zeros(x.shape[1])
    ridge = np.diag([0.5] * (x.shape[1] - 1) + [0.01])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        curvature = (design * (p * (1 - p))[:, None]).T @ design + ridge
        move = np.linalg.solve(curvature, design.T @ (y - p) - ridge @ weights)
        weights = weights + np.clip(move, -5, 5)
        if np.abs(move).max() < 1e-8:
            break
    return tuple((weights / scale).tolist())


def held_out(doc_id) -> F.Column:
    """Documents kept from the classifier's eyes, a fifth of all."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """Fit on at most SAMPLE_DOCUMENTS labelled documents outside the held-out
    fold, drawn by a hash of their id; rows with a null label or text are
    passed over."""
    doc_id = F.col("doc_id")
    sample = (labels.where(F.col("quality").isin(0, 1) & doc_id.isNotNull() & ~held_out(doc_id))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))
    size = SAMPLE_CHARACTERS // EXCERPTS
    gap = (F.length("text") - size) / (EXCERPTS - 1)
    excerpts = F.concat(*(F.substring("text", (gap * k).cast("int") + 1, F.lit(size)) for k in range(EXCERPTS)))
    rows = (docs.select("doc_id", "text").where(F.length("text") > 0).join(F.broadcast(sample), "doc_id")
            .withColumn("text", F.when(F.length("text") > SAMPLE_CHARACTERS, excerpts).otherwise(F.col("text")))
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").collect())
    return fit([r.text for r in rows], [r.quality for r in rows])


def score_quality(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ACCEPTED on) of
    every row.  Null and empty texts get the share of good documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(batch.column("text").to_pylist()), pa.float64())
            yield pa.record_batch([batch.column("doc_id"), scores], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    docs = documents(spark, data_dir)
    model = learn_quality(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    return score_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                             "predicted")
