"""Byte-pair encoding as an automaton over tokens.

A text's encoding is a path of the automaton: a state stands for the token
just read, and an arc for a token that may follow it.  At first the arcs are
single bytes and any byte may follow any other.  Each merge, in order, adds a
gadget: the merged token leaves wherever its left part could be read and
leads to a fork of its right part's state, while the arc from left part to
right part goes.  After all merges exactly one path spells each word, and it
is the one that merging step by step would find.
"""

from __future__ import annotations

import json

import regex

# Characters that Unicode counts as white space.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# The split of byte-level vocabularies into words, numbers and signs.
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+"
                       rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# Arcs worked out so far are forgotten beyond this number, to bound memory.
ARCS_HELD = 2_000_000


def byte_characters() -> dict[str, int]:
    """The printable characters that stand for bytes in vocabulary files:
    printable Latin-1 stands for itself, other bytes follow from U+0100."""
    shown = {b for low, high in (("!", "~"), ("¡", "¬"), ("®", "ÿ")) for b in range(ord(low), ord(high) + 1)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenAutomaton:
    """Encoder and decoder compiled from the merges of a byte-level vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], added: dict[str, int]):
        spelled = byte_characters()
        self.labels: dict[int, bytes] = {i: bytes(spelled[c] for c in t) for t, i in vocabulary.items()
                                         if t not in added}
        self.labels.update({i: t.encode() for t, i in added.items()})
        self.tokens: dict[bytes, int] = {self.labels[vocabulary[c]]: vocabulary[c] for c in spelled}
        self.parts: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = dict.fromkeys(self.tokens.values(), -1)
        self.removed: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        for order, (left, right) in enumerate(merges):
            self._add_gadget(order, vocabulary[left], vocabulary[right], vocabulary[left + right])
        self.longest = max(map(len, self.tokens))

    @classmethod
    def from_file(cls, path: str) -> "TokenAutomaton":
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in data["model"]["merges"]]
        return cls(data["model"]["vocab"], merges, {t["content"]: t["id"] for t in data["added_tokens"]})

    def _add_gadget(self, order: int, left: int, right: int, merged: int) -> None:
        """One merge: a new token in place of the arc from left to right part.
        If that arc is gone already, no text can reach the new token."""
        reachable = left in self.born and right in self.born and self._connected(left, right, order)
        self.removed.setdefault((left, right), order)
        if reachable and merged not in self.born:
            self.parts[merged] = left, right
            self.born[merged] = order
            self.tokens[self.labels[merged]] = merged

    def _connected(self, state: int, token: int, before: float = float("inf")) -> bool:
        """Whether an arc for ``token`` leaves ``state`` before merge ``before``.

        The younger of the two was copied from an older arc when its gadget
        was added; follow the copies back until one was removed in time.  A
        merge of equal tokens pairs them from the left, so an arc into the
        merged token also goes with that same merge.
        """
        while True:
            if self.removed.get((state, token), before) < before:
                return False
            if self.born[state] > self.born[token]:
                before, state = self.born[state], self.parts[state][1]
            elif self.born[token] >= 0:
                before, token = self.born[token] + 1, self.parts[token][0]
            else:
                return True

    def follows(self, state: int, token: int) -> bool:
        """An entry of the transition table, worked out when first asked for."""
        if len(self.arcs) >= ARCS_HELD:
            self.arcs.clear()
        arc = self.arcs[state, token] = self._connected(state, token)
        return arc

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one pre-split word.

        Follow the longest token that may come next; where none does, step
        back and try a shorter one.  Every prefix has only one path, so a
        position that was left once never needs another visit.
        """
        tokens, arcs = self.tokens, self.arcs
        if piece in tokens:
            return [tokens[piece]]
        path: list[int] = []
        left: set[int] = set()
        at, end = 0, min(len(piece), self.longest)
        while at < len(piece):
            while end > at:
                token = tokens.get(piece[at:end])
                if token is not None and end not in left:
                    if not path:
                        break
                    arc = arcs.get((path[-1], token))
                    if arc or (arc is None and self.follows(path[-1], token)):
                        break
                end -= 1
            if end > at:
                path.append(token)
                at, end = end, min(len(piece), end + self.longest)
            else:
                left.add(at)
                end = at - 1
                at -= len(self.labels[path.pop()])
        return path

    def encode(self, text: str) -> list[int]:
        """Token ids of a text without added tokens."""
        return [i for piece in PIECES.findall(text) for i in self.encode_piece(piece.encode("utf-8", "replace"))]

    def decode(self, ids: list[int]) -> str:
        """The text that the arcs' labels spell."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")
