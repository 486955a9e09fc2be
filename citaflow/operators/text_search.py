"""Many search terms found in many texts."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citaflow.llm.words import mix
from citaflow.session import parallelism

# Terms of one automaton, about 100 MB.
AUTOMATON_TERMS = 200_000
# A filter of pairs has 32 bits for each, but at most 2^28 bits: 32 MB.
PAIR_BITS, MOST_BITS = 32, 28
# Bytes of text and number of pairs that a task compares at a time.
BLOCK = 1 << 22
BASE = 0x9E3779B97F4A7C15


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def _search(keys: list[str]):
    """The terms of each text of a group, whose terms come before its texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, automaton, ready = None, ahocorasick.Automaton(), False
        for batch in batches:
            rows, terms = [], []
            columns = [batch.column(c).to_pylist() for c in ("_terms", "_share", "_term", "_text")]
            for n, (number, share, term, text) in enumerate(zip(*columns)):
                if (number, share) != group:
                    group, automaton, ready = (number, share), ahocorasick.Automaton(), False
                if term is not None:
                    automaton.add_word(term, term)
                    continue
                if not ready:
                    automaton.make_automaton()
                    ready = True
                if len(automaton):
                    found = {term for _, term in automaton.iter(text)}
                    rows += [n] * len(found)
                    terms += found
            places = batch.select(keys).take(pa.array(rows, pa.int64()))
            yield pa.record_batch([*places.columns, pa.array(terms, pa.string())], [*keys, "term"])
    return run


def find_terms(texts: DataFrame, keys: list[str], text: str, terms: DataFrame,
               automaton_terms: int = AUTOMATON_TERMS) -> DataFrame:
    """Every term that stands anywhere in a text: ``keys`` and ``term``.

    ``terms`` has one column.  The distinct terms are dealt into automata of
    a bounded size.  An automaton finds all of its terms in one reading of a
    text, so a text is read once for each ``automaton_terms`` terms, however
    long it is and however many of them it holds.  Null texts and null or
    empty terms find nothing.
    """
    term = F.col(terms.columns[0])
    distinct = terms.select(term.alias("_term")).where(F.length(term) > 0).distinct()
    automata = max(1, -(-distinct.count() // automaton_terms))
    shares = max(1, parallelism(texts.sparkSession) // automata)
    wanted = distinct.select(F.pmod(F.xxhash64("_term"), F.lit(automata)).alias("_terms"),
                             F.explode(_numbers(shares)).alias("_share"), "_term")
    read = texts.where(F.col(text).isNotNull()).select(
        F.explode(_numbers(automata)).alias("_terms"),
        F.pmod(F.xxhash64(*keys), F.lit(shares)).alias("_share"), *keys, F.col(text).alias("_text"))
    rows = wanted.unionByName(read, allowMissingColumns=True)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.select(*keys).schema)
    return (rows.repartition(automata * shares, "_terms", "_share")
            .sortWithinPartitions("_terms", "_share", F.asc_nulls_last("_term"))
            .mapInArrow(_search(keys), f"{fields}, term string"))


class _Text:
    """The texts of a column in one run of bytes, with a hash of any part."""

    def __init__(self, column: pa.Array):
        _, offsets, data = column.cast(pa.string()).buffers()
        offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
        self.offsets = offsets - offsets[0]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
        powers, self.inverses = (np.concatenate([[np.uint64(1)], np.full(len(self.data), b, np.uint64)]).cumprod(
            dtype=np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64)))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(
            (self.data + np.uint64(1)) * powers[:-1], dtype=np.uint64)])
        # Where a character starts, or the run ends.
        self.whole = np.concatenate([self.data & 0xC0 != 0x80, [True]])

    def hashes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[starts + sizes] - self.sums[starts]) * self.inverses[starts])

    def part(self, start: int, size: int) -> str:
        return self.data[start:start + size].tobytes().decode("utf-8", "replace")


def _bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The word of a filter of 2^size bits that a hash belongs to, and its four bits there."""
    bits = np.zeros(len(hashes), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return (hashes >> np.uint64(70 - size)).astype(np.int64), bits


def _passes(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a filter holds; a few others pass as well."""
    places, bits = _bits(hashes, len(words).bit_length() + 5)
    return words[places] & bits == bits


def _both(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(BASE) + second)


def _pair_filter(pairs: DataFrame, beginnings: list[int], size: int) -> np.ndarray:
    """Bits of all pairs, of their terms and of the beginnings of these."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, whole = [], []
            for column, beginning in zip(batch.columns, beginnings):
                text = _Text(column)
                starts = text.offsets[:-1]
                whole.append(text.hashes(starts, np.diff(text.offsets)))
                found.append(text.hashes(starts, beginning))
            places, bits = _bits(np.unique(np.concatenate([*found, *whole, _both(*whole)])), size)
            yield pa.record_batch([pa.array(places), pa.array(bits.view(np.int64))], ["word", "bits"])

    told = pairs.mapInArrow(entries, "word long, bits long").groupBy("word").agg(
        F.expr("bit_or(bits)").alias("bits")).toArrow()
    words = np.zeros(1 << size - 6, np.int64)
    words[told.column("word").to_numpy()] = told.column("bits").to_numpy()
    return words.view(np.uint64)


def _terms_in(text: _Text, words: np.ndarray, beginning: int, sizes: list[int]) -> tuple[np.ndarray, ...]:
    """Rows, starts, sizes and hashes of the parts that may be terms, each once in a row, by row."""
    starts = np.flatnonzero(text.whole[:max(len(text.data) - beginning + 1, 0)])
    starts = starts[_passes(words, text.hashes(starts, beginning))]
    rows = np.searchsorted(text.offsets, starts, "right") - 1
    found = []
    for size in sizes:
        inside = np.flatnonzero(starts + size <= text.offsets[rows + 1])
        inside = inside[text.whole[starts[inside] + size]]
        hashes = text.hashes(starts[inside], size)
        held = _passes(words, hashes)
        inside = inside[held]
        found.append((rows[inside], starts[inside], np.full(len(inside), size), hashes[held]))
    rows, starts, lengths, hashes = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((hashes, rows))
    once = np.ones(len(order), bool)
    once[1:] = (np.diff(rows[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
    return tuple(c[order[once]] for c in (rows, starts, lengths, hashes))


def find_pairs(texts: DataFrame, keys: list[str], text: str, pairs: DataFrame, terms: list[str]) -> DataFrame:
    """Every row of ``pairs`` whose two ``terms`` both stand anywhere in a text.

    Returns ``keys`` and the columns of ``pairs``.  A text is read once, where
    it lies, however many pairs there are: a filter tells which of its parts
    may be a pair, and only these are joined with ``pairs``.  A term that many
    pairs share, such as a short number, thus finds only the pairs whose
    other term is there too.  Null texts and null or empty terms find nothing.
    """
    sought = pairs.where(" and ".join(f"length(`{t}`) > 0" for t in terms))
    told = sought.agg(F.count(F.lit(1)), *[F.collect_set(F.octet_length(t)) for t in terms]).first()
    sizes = [sorted(s) or [1] for s in told[1:]]
    beginnings = [s[0] for s in sizes]
    size = min(MOST_BITS, max(16, (PAIR_BITS * told[0]).bit_length()))
    shared = texts.sparkSession.sparkContext.broadcast(_pair_filter(sought.select(*terms), beginnings, size))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column("_text")).to_numpy(zero_copy_only=False))
            cuts = [0, *np.flatnonzero(np.diff(ends // BLOCK)) + 1, batch.num_rows]
            for low, high in zip(cuts, cuts[1:]):
                yield from compare(batch.slice(low, high - low))

    def compare(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        read = _Text(batch.column("_text"))
        first, second = (_terms_in(read, shared.value, b, s) for b, s in zip(beginnings, sizes))
        low, high = (np.searchsorted(second[0], first[0], side) for side in ("left", "right"))
        number = high - low
        for some in np.array_split(np.arange(len(number)), 1 + int(number.sum()) // BLOCK):
            n = number[some]
            one = np.repeat(some, n)
            other = np.arange(len(one)) + np.repeat(low[some] - np.cumsum(n) + n, n)
            held = _passes(shared.value, _both(first[3][one], second[3][other]))
            one, other = one[held], other[held]
            places = batch.select(keys).take(pa.array(first[0][one]))
            yield pa.record_batch([*places.columns, *(
                pa.array([read.part(a, n) for a, n in zip(t[1][at].tolist(), t[2][at].tolist())], pa.string())
                for t, at in ((first, one), (second, other)))], [*keys, *terms])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [
        *texts.select(*keys).schema, *pairs.select(*terms).schema])
    possible = texts.where(F.length(text) > 0).select(*keys, F.col(text).alias("_text")).mapInArrow(search, fields)
    return possible.join(sought.hint("merge"), terms)
