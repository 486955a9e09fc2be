"""Collocations: word sequences that stand together more often than their parts would by chance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citaflow.llm.storage import documents, store, work_dir
from citaflow.llm.words import SPACE, grams

LONGEST = 5
# Bytes of text and number of hashes that a task works on at a time.
BLOCK, HELD = 4 << 20, 4_000_000
# A filter has this many bits (as a power of two) whatever the corpus: 4 MB.
BITS = 25
# Lots of texts are kept for this many hashes (as a power of two), one byte each: 4 MB.
PLACES = 22
# Shares into which a language's phrases are dealt before the final ranking.
SHARES = 64

END = 0x0A
# A-Z lower-cased, tabs as blanks, and every character that ends a piece as a line feed.
CHARACTERS = bytes(END if b in b".,;:!?\n\x0b\x0c\r" else SPACE if b == 0x09 else b + 32 if 0x41 <= b <= 0x5A else b
                   for b in range(256))


class Words:
    """The words of a block of text: hashes, byte spans, piece numbers and the lots of their texts.

    ``begins`` and ``lots`` tell where each text begins and its lot.
    """

    def __init__(self, language: str, data: bytes, begins: np.ndarray, lots: np.ndarray):
        characters = np.frombuffer(data, np.uint8)
        inside = np.concatenate([[False], (characters != SPACE) & (characters != END), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.data, self.starts, self.ends = data, edges[::2], edges[1::2]
        self.pieces = np.searchsorted(np.flatnonzero(characters == END), self.starts)
        self.lots = lots[np.searchsorted(begins, self.starts, "right") - 1]
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(np.int32)
        distinct = pa.Array.from_buffers(pa.binary(), len(self.starts), [
            None, pa.py_buffer(offsets), pa.py_buffer(characters[inside[1:-1]])]).dictionary_encode()
        seed = xxhash.xxh3_64_intdigest(language)
        hashes = [xxhash.xxh3_64_intdigest(w, seed) for w in distinct.dictionary.to_pylist()]
        self.hashes = np.array(hashes, np.uint64)[distinct.indices.to_numpy()]

    def sequences(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each place on, and whether one piece holds them."""
        apart = max(len(self.pieces) - size + 1, 0)
        return grams(self.hashes, size), self.pieces[:apart] == self.pieces[size - 1:size - 1 + apart]

    def text(self, at: int, size: int) -> str:
        """The words from a place on, with single blanks."""
        return b" ".join(self.data[self.starts[at]:self.ends[at + size - 1]].split()).decode("utf-8", "replace")


def lot(text: bytes) -> int:
    """A number from 1 to 65 that a text draws by its content; each is half as likely as the one before."""
    return 65 - xxhash.xxh3_64_intdigest(text).bit_length()


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """Whole texts of ``lang`` and ``text`` in blocks of one language.

    Blocks end where a piece ends, so no sequence is cut; a piece longer than
    a block stays whole.
    """
    held: dict[str, list[bytes]] = defaultdict(list)
    size = 0

    def cut() -> Iterator[tuple[str, Words]]:
        for language, texts in held.items():
            data, at = b"\n".join(texts).translate(CHARACTERS), 0
            begins = np.cumsum([0] + [len(text) + 1 for text in texts[:-1]])
            lots = np.array([lot(text) for text in texts], np.int8)
            while at < len(data):
                end = data.rfind(b"\n", at, at + BLOCK) if len(data) - at > BLOCK else -1
                end = data.find(b"\n", at + BLOCK) if end < 0 < len(data) - at - BLOCK else end
                end = len(data) if end < 0 else end + 1
                yield language, Words(language, data[at:end], begins - at, lots)
                at = end
        held.clear()

    for batch in batches:
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            data = text.as_buffer()
            if data is not None and data.size:
                held[language].append(data.to_pybytes())
                size += data.size
                if size >= BLOCK:
                    yield from cut()
                    size = 0
    yield from cut()


def passes(filter_bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a filter holds; some others pass as well."""
    place = hashes >> np.uint64(64 - BITS)
    return (filter_bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _possible(words: Words, size: int, filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the sequences of ``size`` words, and which may be frequent:
    those of one piece whose two shorter parts may be."""
    hashes, possible = words.sequences(size)
    if size > 1:
        shorter, whole = words.sequences(size - 1)
        shorter = whole & passes(filters[size - 2], shorter)
        possible = possible & shorter[:-1] & shorter[1:] if len(hashes) else possible
    return hashes, possible


def frequent_sequences(docs: DataFrame, size: int, filters: list[np.ndarray], least: int) -> DataFrame:
    """The sequences of ``size`` words that occur ``least`` times or more in a language.

    Returns their 64-bit ``hash``, in which the language takes part, their
    occurrences ``n``, and the highest ``lot`` of a text that holds them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        number = 0

        def counted() -> pa.RecordBatch:
            hashes, lots = (np.concatenate(column) for column in zip(*held))
            held.clear()
            order = np.argsort(hashes)
            hashes, lots = hashes[order], lots[order]
            first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            n = np.diff(first, append=len(hashes))
            return pa.record_batch([pa.array(hashes[first].view(np.int64)), pa.array(n),
                                    pa.array(np.maximum.reduceat(lots, first))], ["hash", "n", "lot"])

        for _, words in blocks(batches):
            hashes, possible = _possible(words, size, shared.value)
            held.append((hashes[possible], words.lots[:len(hashes)][possible]))
            number += len(held[-1][0])
            if number >= HELD:
                yield counted()
                number = 0
        if number:
            yield counted()

    return docs.mapInArrow(count, "hash long, n long, lot byte").groupBy("hash").agg(
        F.sum("n").alias("n"), F.max("lot").alias("lot")).where(F.col("n") >= least)


def frequent_filter(frequent: DataFrame) -> np.ndarray:
    """Bits of the hashes of frequent sequences; none is missed."""
    place = f"shiftrightunsigned(hash, {64 - BITS})"
    bits = frequent.groupBy(F.expr(f"{place} div 64").alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({place} % 64 as int)))").alias("bits")).toArrow()
    found = np.zeros(1 << BITS - 6, np.int64)
    found[bits.column("word").to_numpy()] = bits.column("bits").to_numpy()
    return found.view(np.uint64)


def lowest_lots(frequent: DataFrame) -> np.ndarray:
    """For each place of a hash the lot from which on texts tell its frequent sequences."""
    lots = frequent.groupBy(F.expr(f"shiftrightunsigned(hash, {64 - PLACES})").alias("place")).agg(
        F.min("lot").alias("lot"))
    eight = lots.groupBy(F.expr("place div 8").alias("word")).agg(
        F.expr("bit_or(shiftleft(cast(lot as long), cast(place % 8 * 8 as int)))").alias("lots")).toArrow()
    found = np.zeros(1 << PLACES - 3, "<i8")
    found[eight.column("word").to_numpy()] = eight.column("lots").to_numpy()
    return found.view(np.int8)


def stripes(docs: DataFrame, filters: list[np.ndarray], lots: list[np.ndarray]) -> DataFrame:
    """The words that follow each sequence, where both together are frequent.

    A stripe belongs to a ``prefix`` of up to LONGEST - 1 words in a ``lang``.
    Its ``words`` are the ``next`` ones, each with the ``hash`` of the whole
    sequence.  Only texts with the highest lots tell a sequence, one or two of
    all that hold it, so stripes grow with the sequences and not with the
    tasks that meet them.  A few sequences that are not frequent come along.
    ``n`` of the empty prefix adds up to all words of the language.
    """
    shared = docs.sparkSession.sparkContext.broadcast((filters, lots))
    entry = pa.struct([("next", pa.string()), ("hash", pa.int64())])

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, lots = shared.value
        texts: dict[tuple[str, int], str] = {}
        totals: dict[str, int] = defaultdict(int)

        def told() -> pa.RecordBatch:
            found: dict[tuple[str, str], list[tuple[str, int]]] = {(language, ""): [] for language in totals}
            for (language, h), text in texts.items():
                prefix, _, word = text.rpartition(" ")
                found.setdefault((language, prefix), []).append((word, h))
            numbers = [0 if prefix else totals[language] for language, prefix in found]
            texts.clear()
            totals.clear()
            return pa.record_batch([pa.array([k[0] for k in found], pa.string()),
                                    pa.array([k[1] for k in found], pa.string()), pa.array(numbers, pa.int64()),
                                    pa.array(list(found.values()), pa.list_(entry))], ["lang", "prefix", "n", "words"])

        for language, words in blocks(batches):
            totals[language] += len(words.hashes)
            for size in range(1, LONGEST + 1):
                hashes, whole = words.sequences(size)
                places = np.flatnonzero(whole & passes(filters[size - 1], hashes))
                lowest = lots[size - 1][hashes[places] >> np.uint64(64 - PLACES)]
                places = places[words.lots[places] >= lowest]
                distinct, first = np.unique(hashes[places], return_index=True)
                for h, at in zip(distinct.view(np.int64).tolist(), places[first].tolist()):
                    if (language, h) not in texts:
                        texts[language, h] = words.text(at, size)
            if len(texts) >= HELD // 8:
                yield told()
        yield told()

    return docs.mapInArrow(tell, "lang string, prefix string, n long, words array<struct<next: string, hash: long>>")


def bound(parts: DataFrame) -> DataFrame:
    """``score``: floor(1000 a n / (l r)), exact also where products pass 64 bits."""
    wide = "cast({} as decimal(19, 0))".format
    return parts.withColumn("score", F.expr(f"(1000 * {wide('a')} * {wide('n')}) div ({wide('l')} * {wide('r')})"))


def collocations(docs: DataFrame, least: int = 100, top: int | None = 2000) -> DataFrame:
    """The most strongly bound phrases of two to five words of each language.

    ``docs`` needs ``lang`` (null: ``und``) and ``text``; null and empty texts
    have no words.  Words are A-Z lower-cased and never run over a mark or
    line end.  A phrase counts from ``least`` occurrences (``a``) on, unless a
    longer one holds all of them.  Cut into two parts that occur ``l`` and
    ``r`` times among ``n`` words, it scores floor(1000 a n / (l r)); its
    lowest-scoring cut counts.  Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` and ``score``, the first ``top`` of each language or
    all; ties go to the more frequent phrase, then to byte order.

    A part is as frequent as its phrase at least, so the corpus is read once
    for each length, and only sequences whose parts are frequent are counted,
    by their 64-bit hashes.  Then one or two texts tell the words of each
    frequent sequence.  What selects sequences and texts are filters of fixed
    size; where a very large corpus fills them, more are counted and told, with
    the same result.
    """
    folder = work_dir(docs.sparkSession, "collocations")
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    filters: list[np.ndarray] = []
    lots: list[np.ndarray] = []
    counts: list[DataFrame] = []
    for size in range(1, LONGEST + 1):
        counts.append(store(frequent_sequences(docs, size, filters, least), folder, f"counts_{size}"))
        filters.append(frequent_filter(counts[-1]))
        lots.append(lowest_lots(counts[-1]))
    told = store(stripes(docs, filters, lots), folder, "stripes")
    words = told.where("prefix = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    named = told.select("lang", "prefix", F.inline("words")).dropDuplicates(["hash"])
    phrases = store(named.join(reduce(DataFrame.unionAll, counts), "hash").select(
        "lang", "prefix", F.ltrim(F.concat_ws(" ", "prefix", "next")).alias("phrase"), F.col("n").alias("a")),
        folder, "phrases")

    several = phrases.where("prefix <> ''")
    longer = several.select("lang", "a", F.explode(F.array(
        "prefix", F.expr("substring(phrase, instr(phrase, ' ') + 1)"))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = several.join(longer, ["lang", "phrase"], "left").where("coalesce(longer, 0) < a").select(
        "lang", "phrase", "a")
    cuts = free.withColumn("k", F.explode(F.expr("sequence(1, size(split(phrase, ' ')) - 1)"))).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - size(split(phrase, ' ')))").alias("rest"))
    parts = (cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
             .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
             .join(words, "lang"))
    scored = bound(parts).groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.first("n").alias("n"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    best = [F.desc("score"), F.desc("a"), "phrase"]
    if top is not None:
        share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).where(
            F.col("rank") <= top)
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    return (ranked if top is None else ranked.where(F.col("rank") <= top)).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(documents(spark, data_dir))
