"""Fast encoding of whole texts with a public vocabulary.

Running text repeats its words, so each task encodes a word once and joins
the ids of the words it knows.  Words are cut only where the vocabulary's own
split cuts, so the ids are those of the whole text.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import regex
from tokenizers import Tokenizer

from citaflow.llm.bpe import PIECES, WHITE, TokenAutomaton, byte_characters

# Words and pieces are forgotten beyond this number, to bound a worker's memory.
HELD = 600_000
# Longer ones are not remembered.
LONGEST_HELD = 64

ENDS_WHITE = re.compile(rf"[{WHITE}]|.*[{WHITE}]\Z", re.DOTALL)
# The split of vocabularies that drop white space, after lower-casing.
BARE_PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE}\p{{L}}\p{{N}}]+")


class UnevenSpace(Exception):
    """A blank next to other white space, which belongs to no word alone."""


class Memory(dict):
    """Ids of known strings as little-endian 32-bit integers."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(text) <= LONGEST_HELD:
            if len(self) >= HELD:
                self.clear()
            self[text] = ids
        return ids


class TextEncoder:
    """Encodes whole texts; strings of added tokens in a text count as those
    tokens, and null counts as empty."""

    def __init__(self, path: str, encode: Callable[[str], Sequence[int]]):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in data["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        self.keeps_space = data["pre_tokenizer"]["type"] == "ByteLevel"
        self.pieces = Memory(lambda piece: struct.pack(f"<{len(ids := encode(piece))}I", *ids))
        self.words = Memory(self._spaced_word if self.keeps_space else self._bare_word)

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not any(t in text for t in self.added):
            return self._plain(text)
        return b"".join(self.added[part] if part in self.added else self._plain(part)
                        for part in self.added_pattern.split(text))

    def _plain(self, text: str) -> bytes:
        if not self.keeps_space:
            return b"".join(map(self.words.__getitem__, text.split(" ")))
        first, *rest = text.split(" ")
        try:
            if ENDS_WHITE.match(first) or not first:
                raise UnevenSpace
            return self._split(first) + b"".join(map(self.words.__getitem__, rest))
        except UnevenSpace:
            return self._split(text)

    def _split(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def _spaced_word(self, word: str) -> bytes:
        """A word that follows a single blank."""
        if not word or ENDS_WHITE.match(word):
            raise UnevenSpace
        return self._split(" " + word)

    def _bare_word(self, word: str) -> bytes:
        """A word of a vocabulary that composes, lower-cases and drops white
        space.  Where case depends on context, or Unicode tables of different
        age may differ, its encoder gets the whole word."""
        if not word.isascii() and any(unicodedata.category(c) == "Cn" for c in word):
            return self.pieces[word]
        lower = unicodedata.normalize("NFC", word).lower()
        if "ς" in lower or "̇" in lower or unicodedata.normalize("NFC", lower) != lower:
            return self.pieces[word]
        return b"".join(map(self.pieces.__getitem__, BARE_PIECES.findall(lower)))


@functools.lru_cache(maxsize=4)
def library_encoder(path: str) -> TextEncoder:
    """Encoder of this process whose words the tokenizers library encodes."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model, spelled = tokenizer.model, {b: c for c, b in byte_characters().items()}

    def encode(piece: str) -> list[int]:
        if piece.isascii():
            return [t.id for t in model.tokenize(piece.translate(spelled))]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return TextEncoder(path, encode)


@functools.lru_cache(maxsize=4)
def automaton_encoder(path: str) -> tuple[TextEncoder, TokenAutomaton]:
    """Encoder of this process whose words the merge automaton encodes."""
    automaton = TokenAutomaton.from_file(path)
    return TextEncoder(path, lambda piece: automaton.encode_piece(piece.encode("utf-8", "replace"))), automaton


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
