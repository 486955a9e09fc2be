"""Encoding with piece vocabularies that keeps the place of every piece in the source."""

from __future__ import annotations

import codecs
import functools
import heapq
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.llm.storage import documents
from citaflow.llm.tokens import Memory, vocabulary_path

# Stands for a blank in pieces.
MARK = "▁"
# A blank's run belongs to the word after it.
CHUNKS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
# Kinds of pieces in vocabulary files.
UNKNOWN, CONTROL, OWN, BYTE = 2, 3, 4, 6
# Bytes of text that leave a task at a time.
BLOCK = 4 << 20
# Pieces of longer chunks are merged from a heap.
SHORT = 64

codecs.register_error("one for each byte", lambda e: ("�" * (e.end - e.start), e.end))


def message(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield field, data[at:at + size]
            at += size


class CharacterMap:
    """A compiled map from strings to their normal form: a double-array trie
    of UTF-8 bytes, then the normal forms, each ended by a zero byte."""

    def __init__(self, data: bytes):
        size = struct.unpack_from("<I", data)[0] if data else 0
        self.units = np.frombuffer(data, "<u4", size // 4, 4).tolist() if size else []
        self.forms = data[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and normal form of the longest entry that ``text`` has at a place."""
        if not self.units:
            return None
        found, unit = None, self.units[0]
        place = self._below(0, unit)
        for end in range(at, len(text)):
            place ^= text[end]
            if place >= len(self.units):
                break
            unit = self.units[place]
            if unit & 0x800000FF != text[end]:
                break
            place = self._below(place, unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[place] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.forms[found[1]:self.forms.index(0, found[1])]

    @staticmethod
    def _below(place: int, unit: int) -> int:
        return place ^ (unit >> 10 << ((unit & 0x200) >> 6))


class PieceEncoder:
    """Encoder and decoder of a BPE vocabulary of pieces.

    A text is first brought to normal form: at each place the longest entry of
    the compiled character map is replaced.  Every byte of the result keeps the
    place in the source from which it came, so each piece has a source span.
    """

    def __init__(self, data: bytes):
        fields = list(message(data))
        pieces = [dict(message(v)) for f, v in fields if f == 1]
        trainer, normal = ({k: v for f, m in fields if f == part for k, v in message(m)} for part in (2, 3))
        self.map = CharacterMap(normal.get(2, b""))
        self.prefix, self.squeeze, self.escape = (bool(normal.get(k, 1)) for k in (3, 4, 5))
        names, kinds = [p[1].decode() for p in pieces], [p.get(3, 1) for p in pieces]
        if trainer.get(3, 1) != 2 or trainer.get(24) or OWN in kinds or not self.escape:
            raise ValueError("only BPE vocabularies with leading blanks and without pieces of their own are read")
        usual = [k not in (UNKNOWN, CONTROL, BYTE) for k in kinds]
        self.ids = {name: i for i, name in enumerate(names) if usual[i]}
        self.scores = {name: struct.unpack("<f", pieces[i].get(2, bytes(4)))[0] for name, i in self.ids.items()}
        self.leading = {i for name, i in self.ids.items() if name.startswith(MARK)}
        self.bytes = {int(name[3:5], 16): i for i, name in enumerate(names) if kinds[i] == BYTE}
        self.unknown = kinds.index(UNKNOWN)
        surface = trainer.get(44, " ⁇ ".encode())
        self.labels = [name.replace(MARK, " ").encode() if usual[i] else bytes([int(name[3:5], 16)])
                       if kinds[i] == BYTE else surface if kinds[i] == UNKNOWN else b"" for i, name in enumerate(names)]
        self.widths = np.array([len(name.encode()) if usual[i] else 1 for i, name in enumerate(names)])
        self.apart = not any(MARK in name.lstrip(MARK) for name in self.ids)
        self.chunks = Memory(lambda chunk: struct.pack(f"<{len(ids := self.encode_chunk(chunk))}I", *ids))

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """Normal form, and for each of its bytes and its end the byte of the source."""
        source = text.encode("utf-8", "replace")
        if self.map.units or self.squeeze:
            return self._mapped(source)
        if not source:
            return "", np.zeros(1, np.int32)
        plain = np.frombuffer(source, np.uint8)
        places = np.repeat(np.arange(len(plain) + 1, dtype=np.int32), np.append(np.where(plain == 0x20, 3, 1), 1))
        result = source.decode().replace(" ", MARK)
        if self.prefix:
            return MARK + result, np.concatenate([np.zeros(3, np.int32), places])
        return result, places

    def _mapped(self, source: bytes) -> tuple[str, np.ndarray]:
        parts: list[tuple[bytes, int]] = []
        at, blank = 0, self.squeeze
        while at < len(source):
            size, form = self.map.longest(source, at) or (0, b"")
            if not size:
                lead = source[at]
                size = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                form = source[at:at + size]
            if blank:
                form = form.lstrip(b" ")
            if form:
                parts.append((form, at))
                blank = self.squeeze and form.endswith(b" ")
            at += size
        end = at
        while self.squeeze and parts and parts[-1][0].endswith(b" "):
            form, end = parts.pop()
            if form.rstrip(b" "):
                parts.append((form.rstrip(b" "), end))
        if not parts:
            return "", np.zeros(1, np.int32)
        places = [parts[0][1]] * 3 if self.prefix else []
        for form, at in parts:
            places += [at] * (len(form) + 2 * form.count(b" "))
        result = b"".join(form for form, _ in parts).decode().replace(" ", MARK)
        return MARK * self.prefix + result, np.array(places + [end], np.int32)

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of a chunk: neighbours that form the best piece merge first, from the left."""
        symbols = self._merge(list(chunk)) if len(chunk) <= SHORT else self._merge_long(list(chunk))
        ids: list[int] = []
        for symbol in symbols:
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids += [self.bytes[b] for b in symbol.encode()] if self.bytes else [self.unknown]
        return ids

    def _merge(self, symbols: list[str]) -> list[str]:
        score, none = self.scores.get, float("-inf")
        pairs = [score(a + b, none) for a, b in zip(symbols, symbols[1:])]
        while pairs and (best := max(pairs)) > none:
            at = pairs.index(best)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = score(symbols[at - 1] + symbols[at], none)
            if at < len(pairs):
                pairs[at] = score(symbols[at] + symbols[at + 1], none)
        return symbols

    def _merge_long(self, symbols: list[str | None]) -> list[str]:
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        agenda: list[tuple[float, int, int, str]] = []

        def consider(left: int, right: int) -> None:
            if 0 <= left and right < len(symbols):
                merged = symbols[left] + symbols[right]
                if merged in self.scores:
                    heapq.heappush(agenda, (-self.scores[merged], left, right, merged))

        for left in range(len(symbols) - 1):
            consider(left, left + 1)
        while agenda:
            _, left, right, merged = heapq.heappop(agenda)
            if symbols[left] is None or symbols[right] is None or symbols[left] + symbols[right] != merged:
                continue
            symbols[left], symbols[right] = merged, None
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            consider(before[left], left)
            consider(left, after[left])
        return [s for s in symbols if s is not None]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids, and the source byte at which each begins, with the end of the last."""
        normal, places = self.normalise(text)
        chunks = CHUNKS.findall(normal) if self.apart else [normal] if normal else []
        ids = np.frombuffer(b"".join(map(self.chunks.__getitem__, chunks)), "<u4")
        widths = self.widths[ids]
        if not self.bytes and self.unknown in ids:
            return self._with_unknown(normal, places)
        return ids, places[np.concatenate([[0], np.cumsum(widths)])]

    def _with_unknown(self, normal: str, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Without pieces for bytes, unknown characters that follow each other are one piece."""
        ids, widths = [], []
        for chunk in CHUNKS.findall(normal) if self.apart else [normal]:
            for symbol in self._merge_long(list(chunk)):
                found = self.ids.get(symbol, self.unknown)
                if found == self.unknown and ids and ids[-1] == found:
                    widths[-1] += len(symbol.encode())
                else:
                    ids.append(found)
                    widths.append(len(symbol.encode()))
        return np.array(ids, "<u4"), places[np.concatenate([[0], np.cumsum(widths)])]

    def decode(self, ids: list[int]) -> str:
        """The text that pieces spell, without the blank put before it."""
        text = b"".join(map(self.labels.__getitem__, ids))
        first = next((i for i in ids if self.labels[i]), self.unknown)
        if (self.prefix or self.squeeze) and first in self.leading:
            text = text[1:]
        return text.decode("utf-8", "one for each byte")


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this process for a vocabulary file."""
    with open(path, "rb") as file:
        return PieceEncoder(file.read())


def encode_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Each document's pieces, where they stand, and the text they decode to.

    ``docs`` needs ``doc_id`` and ``text``; ``vocabulary`` is the path of a BPE
    model file of pieces.  Returns one row per input row: ``doc_id``, ``ids``,
    ``places`` (byte of the UTF-8 source at which each piece begins, and the
    end of the last) and ``decoded``.  Null texts count as empty and have no
    pieces.
    """
    names = ["doc_id", "ids", "places", "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary)

        def told(rows: list[tuple]) -> pa.RecordBatch:
            def lists(arrays: list[np.ndarray]) -> pa.Array:
                ends = np.cumsum([0] + [len(a) for a in arrays])
                return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays), pa.int32()))

            doc_ids, ids, places, decoded = zip(*rows)
            return pa.record_batch([pa.array(doc_ids, pa.int64()), lists(ids), lists(places),
                                    pa.array(decoded, pa.string())], names)

        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                ids, places = encoder.encode(text)
                rows.append((doc_id, ids.view(np.int32), places, encoder.decode(ids.tolist())))
                size += len(text)
                if size >= BLOCK:
                    yield told(rows)
                    rows, size = [], 0
            if rows:
                yield told(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, places array<int>, decoded string")


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    found = encode_pieces(documents(spark, data_dir), vocabulary_path("piece_bpe_32k.model", tokenizer_dir))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
