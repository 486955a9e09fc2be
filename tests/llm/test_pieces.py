"""Piece encoding compared with the sentencepiece library."""

import random

import numpy as np
import pytest
import sentencepiece

from citaflow.llm.pieces import PieceEncoder, encode_pieces, piece_encoder
from citaflow.llm.tokens import vocabulary_path

SCHEMA = "doc_id long, text string, ids string, places long"
ODD = ["", " ", "  two  blanks ", "▁mark ▁▁ in text", "a\tb\r\nc", "ﬁ ① é é ñandú", "🙂 日本語テキスト　全角", "\x00\x7f​﻿",
       "x" * 5000, " " * 40 + "indent" + " " * 17, "straße ÄÖÜ <unk> <s></s> <0x41>", "Ａ１㌀ ｶﾞ ½ …"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))


def texts():
    chance = random.Random(4)
    ranges = [(32, 127), (32, 127), (0xA0, 0x250), (0x300, 0x370), (0x3000, 0x3100), (0x2000, 0x2070), (0x1F600, 0x1F640)]
    for _ in range(400):
        yield "".join(chance.choice([" ", "the", "ing", chr(chance.randrange(*chance.choice(ranges)))])
                      for _ in range(chance.randrange(90)))


def test_ids_and_text_equal_the_library(library):
    encoder = piece_encoder(vocabulary_path("piece_bpe_32k.model"))
    for text in [*ODD, *texts()]:
        ids, places = encoder.encode(text)
        assert ids.tolist() == library.encode(text)
        assert encoder.decode(ids.tolist()) == library.decode(ids.tolist())
        assert len(places) == len(ids) + 1 and places[-1] == len(text.encode())
    chance = random.Random(1)
    for _ in range(300):
        ids = [chance.choice([0, 1, 2, chance.randrange(3, 259), chance.randrange(32000)]) for _ in range(9)]
        assert encoder.decode(ids) == library.decode(ids)


def test_spans_cover_the_source():
    encoder = piece_encoder(vocabulary_path("piece_bpe_32k.model"))
    text = "  Señor  Núñez, 日本\n"
    ids, places = encoder.encode(text)
    source = text.encode()
    spelled = [source[a:b] for a, b in zip(places, places[1:])]
    assert b"".join(spelled) == source
    assert [encoder.labels[i] for i in ids[1:]] == spelled[1:]


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf", "identity"])
def test_compiled_character_maps(rules):
    """Normal forms and their places under maps that the library compiled."""
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name=rules, add_dummy_prefix=True, escape_whitespaces=True,
                                                       remove_extra_whitespaces=True)
    encoder = PieceEncoder(with_rules(normaliser.serialized_model_proto()))
    for text in [*ODD, *texts()]:
        want, offsets = normaliser.normalize(text, with_offsets=True)
        normal, places = encoder.normalise(text)
        assert normal == want
        if not want:
            continue
        starts = np.cumsum([0] + [len(c.encode()) for c in want])
        characters = np.cumsum([0] + [len(c.encode()) for c in text])
        assert [int(places[s]) for s in starts] == [int(characters[o]) for o in offsets]


def with_rules(model):
    """A vocabulary of one unknown piece with the character map of ``model``."""
    piece = b"\x0a\x05<unk>\x18\x02"
    return bytes([0x0A, len(piece)]) + piece + b"\x12\x02\x18\x02" + model


def test_documents(spark, library):
    rows = [(i, t, "clash", 1) for i, t in enumerate(ODD)] + [(50, None, None, 1), (50, None, None, 1), (None, "no id", None, 1)]
    path = vocabulary_path("piece_bpe_32k.model")
    found = encode_pieces(spark.createDataFrame(rows, SCHEMA), path).collect()
    assert sorted((r.doc_id or -1, r.ids, r.decoded) for r in found) == sorted(
        (i or -1, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t, *_ in rows)
    assert encode_pieces(spark.createDataFrame([], SCHEMA), path).count() == 0
