"""Personal data in documents: patterns, joined by a skip-chain random field."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.llm.storage import documents, hashed_sample

KINDS = ["email", "ip", "card", "phone"]
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What may name a person: a run of digits with the signs between them, or a
# word with a digit, dot or @ inside.
CANDIDATE = re.compile(r"\+?\(?[0-9][0-9 ().-]*[0-9]|[A-Za-z0-9_%+-]+(?:[.@][A-Za-z0-9_%+-]+)+")

# Documents the field's potentials are learnt from, and the longest it takes.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 20_000, 50_000
# A token is added when the field is this sure that it has a kind.
SURE = 0.9
# Log-odds for no kind of a token that the patterns passed over.
PASSED_OVER = 0.7
# Messages have settled when none moves further than this in a pass.
SETTLED, CALMING = 5e-5, 0.998


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_patterns(text: str | None) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) whose form alone tells that they are personal."""
    if not text:
        return []
    found, before, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > before and LOCAL.match(text, start - 1):
            start -= 1
        end = DOMAIN.match(text, at + 1) if start < at else None
        if end:
            before = end.end()
            found.append((0, start, before))
        at = text.find("@", max(at + 1, before))
    for m in ADDRESS.finditer(text):
        if all(len(p) < 3 or (len(p) == 3 and p <= "255") for p in (q.lstrip("0") for q in m[0].split("."))):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def form(token: str) -> str:
    """The token's shape: runs of digits by length, letters as one sign."""
    return re.sub(r"[0-9]+", lambda m: f"{min(len(m[0]), 20)}#", re.sub(r"[A-Za-z_%]+", "a", token))[:40]


def identity(token: str) -> str:
    """What similar tokens share: the last seven to ten digits of a number
    however it is written, or the lower-cased word."""
    digits = "".join(filter(str.isdigit, token))
    return digits[-10:] if len(digits) >= 7 and not re.search("[A-Za-z]", token) else token.lower()


@dataclass
class SkipChainField:
    """Labels of a document's candidate tokens: none (0) or a kind (1 to 4).

    Each token has a potential for its form.  Neighbours share a potential,
    and so do similar tokens, however far apart (see :func:`edges`).  All are
    logarithms of frequencies in a sample that the patterns labelled.
    """

    forms: dict[str, list[float]] = field(default_factory=dict)
    near: list[list[float]] = field(default_factory=lambda: np.zeros((5, 5)).tolist())
    far: list[list[float]] = field(default_factory=lambda: np.zeros((5, 5)).tolist())

    def marginals(self, tokens: list[str], known: list[int]) -> np.ndarray:
        """Probability of each label of each token, by passing messages along
        all edges until they settle.  ``known`` labels (over 0) are fixed."""
        own = np.array([self.forms.get(form(t), [0.0] * 5) for t in tokens], float) + np.array([PASSED_OVER, 0, 0, 0, 0])
        for i, label in enumerate(known):
            if label:
                own[i] = np.where(np.arange(5) == label, 0.0, -np.inf)
        a, b, far = edges(tokens, known)
        if not len(a):
            return _normal(own)
        table = np.where(far[:, None, None], np.array(self.far), np.array(self.near))
        tables = np.concatenate([table, table.transpose(0, 2, 1)])
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
        messages = np.zeros((len(source), 5))
        step, settled = 0.5, False
        while not settled:
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + tables, axis=1)
            sent -= np.logaddexp.reduce(sent, axis=1)[:, None]
            moved = step * (sent - messages)
            settled = np.abs(moved).max() < SETTLED
            messages += moved
            # Messages that swing without end are moved less each time, until they rest.
            step *= CALMING
        belief = own.copy()
        np.add.at(belief, target, messages)
        return _normal(belief)

    def find(self, text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
        """Spans of the patterns, and those that the field adds."""
        base = find_patterns(text)
        if not base:
            return base, []
        spans, known = candidates(text, base)
        sure = self.marginals([text[a:b] for a, b in spans], known)
        added = [(int(p[1:].argmax()), a, b) for (a, b), label, p in zip(spans, known, sure)
                 if not label and 1 - p[0] >= SURE]
        taken = sorted((a, b) for _, a, b in base)
        starts = np.array([a for a, _ in taken])
        ends = np.maximum.accumulate([b for _, b in taken])
        free = [s for s in added if (i := int(np.searchsorted(starts, s[2]))) == 0 or ends[i - 1] <= s[1]]
        return base, free


def _normal(logs: np.ndarray) -> np.ndarray:
    return np.exp(logs - np.logaddexp.reduce(logs, axis=1)[:, None]) if len(logs) else logs


def candidates(text: str, base: list[tuple[int, int, int]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Candidate tokens in order, with the kind (from 1) of those found already."""
    spans = {(a, b): kind + 1 for kind, a, b in reversed(base)}
    for m in CANDIDATE.finditer(text):
        spans.setdefault(m.span(), 0)
    order = sorted(spans)
    return order, [spans[s] for s in order]


def edges(tokens: list[str], known: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of neighbours, and of similar tokens: each token without a known
    label with the first similar one that has a label, so that no distance
    weakens it; the others with the next of their sort."""
    pairs = [(i, i + 1, False) for i in range(len(tokens) - 1)]
    names = list(map(identity, tokens))
    labelled: dict[str, int] = {}
    for i, name in enumerate(names):
        if known[i]:
            labelled.setdefault(name, i)
    last: dict[str, int] = {}
    for i, name in enumerate(names):
        if name in labelled and not known[i]:
            pairs.append((labelled[name], i, True))
            continue
        if name in last:
            pairs.append((last[name], i, True))
        last[name] = i
    table = np.array(pairs, np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2].astype(bool)


def fit(texts: list[str]) -> SkipChainField:
    """Learn each potential by itself from the labels the patterns give.

    What a form tells for a kind, the patterns have said already, so a form
    only speaks against the kinds it never has, and a token that they passed
    over is more likely none.  Neighbours sway a token a little.  Only a
    similar token of a known kind can make the field sure; that similar tokens
    share a kind is assumed from the start, firmly enough to outweigh the rest.
    """
    forms: dict[str, np.ndarray] = {}
    near, far = np.full((5, 5), 1.0), np.full((5, 5), 0.1) + 10 * np.eye(5)
    for text in texts:
        base = find_patterns(text)
        spans, known = candidates(text, base)
        tokens = [text[a:b] for a, b in spans]
        for token, label in zip(tokens, known):
            forms.setdefault(form(token), np.full(5, 0.5))[label] += 1
        for i, j, similar in zip(*edges(tokens, known)):
            if not similar:
                near[known[i], known[j]] += 1
            elif known[i] and known[j]:
                far[known[i], known[j]] += 1
    far[0, 0] += far[1:, 1:].trace()
    share = near / near.sum()
    near_log = np.log(share / np.outer(share.sum(1), share.sum(0)))
    far_log = np.log(far / far.sum(1, keepdims=True))
    potentials = {}
    for name, counts in forms.items():
        against = np.clip(np.log(counts / counts[1:].max()), -0.5, 0.0)
        potentials[name] = [0.0, *against[1:].tolist()]
    return SkipChainField(potentials, np.clip(near_log, -0.25, 0.25).tolist(), far_log.tolist())


def learn_field(docs: DataFrame) -> SkipChainField:
    """Fit on those of SAMPLE_DOCUMENTS documents, drawn by a hash, that hold digits."""
    rows = (hashed_sample(docs.select("doc_id", "text"), "doc_id", SAMPLE_DOCUMENTS)
            .where(F.col("text").rlike("[0-9]") & (F.length("text") <= SAMPLE_CHARACTERS)).collect())
    return fit([r.text for r in rows])


def find_personal_data(docs: DataFrame, model: SkipChainField | None = None) -> DataFrame:
    """Personal data of every document.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``base`` (spans that the patterns find) and ``added`` (spans
    that resemble them elsewhere in the document), arrays of ``kind``,
    ``start`` and ``end`` in characters, ordered by KINDS and start.  Null
    and empty texts have none.
    """
    model = model or learn_field(docs)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [model.find(text) for text in batch.column("text").to_pylist()]
            base, added = ([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(found[part])]
                            for found in both] for part in (0, 1))
            yield pa.record_batch([batch.column("doc_id"), pa.array(base, span), pa.array(added, span)],
                                  ["doc_id", "base", "added"])

    spans = "array<struct<kind: string, start: long, end: long>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, f"doc_id long, base {spans}, added {spans}")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    def listed(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(spans, kind: str) -> F.Column:
        return F.filter(spans, lambda s: s["kind"] == kind)

    found = find_personal_data(documents(spark, data_dir))
    together = F.concat(*(F.sort_array(F.concat(of("base", k), of("added", k))) for k in KINDS))
    return found.select("doc_id", *(F.size(of("base", k)).cast("long").alias(f"n_{k}") for k in KINDS),
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed(together).alias("spans"))


def redact(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """The text with each span replaced by its kind; of overlapping spans the
    first names the whole stretch."""
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_personal_data(docs: DataFrame, model: SkipChainField | None = None) -> DataFrame:
    """``docs`` with personal data replaced by its kind in brackets, and
    ``n_chars``, where there is one, counted anew.  Every row stays."""
    model = model or learn_field(docs)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t, [s for part in model.find(t) for s in part]) for t in texts], dtype=object)

    cleaned = docs.withColumn("text", clean("text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)
