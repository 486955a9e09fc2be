"""Corpus operators on small made-up documents, compared with direct computation."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from citaflow.llm import (encoding, exact_dedup, language, licenses, near_dedup, packing, personal_data, quality,
                          token_files, vector_search)
from citaflow.llm.bpe import TokenAutomaton
from citaflow.llm.components import connected_components
from citaflow.llm.storage import work_dir
from citaflow.llm.tokens import library_encoder, vocabulary_path
from citaflow.llm.words import shingle_set

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key string"
WORDS = [f"w{i}" for i in range(400)]
BASE = " ".join(WORDS[:200])


def rows(texts):
    return [(i, t, "en", "host", None if t is None else len(t), "extra", None) for i, t in texts]


# Made-up texts: nulls, blanks, copies, near copies, a repeated row and repeated ids.
ODD = rows([(1, BASE), (2, BASE.replace(" ", "  ")), (3, BASE.replace("w50 ", "other ")), (4, None), (5, ""),
            (6, " \n "), (7, "one"), (8, "one"), (9, "Completely different <|endoftext|>  words\n here"),
            (9, "Same id, other text"), (10, "x" * 70_000), (10, "x" * 70_000), (None, "no id"), (None, BASE),
            (11, " ".join(WORDS[200:] * 30)), (12, "é Ünïcode 🙂  ß\t\tend ")])


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def similar(a, b, percent):
    return 100 * len(a & b) >= percent * len(a | b) and bool(a and b)


def test_near_duplicates_match_brute_force(docs, nothing):
    sets = [set(shingle_set(r[1], 5).tolist()) for r in ODD]
    group = list(range(len(ODD)))
    for i in range(len(ODD)):
        for j in range(i):
            if similar(sets[i], sets[j], 80):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    want = defaultdict(list)
    for g, r in zip(group, ODD):
        want[g].append(r[0])
    expected = sorted((r[0] or -1, min((i for i in want[g] if i is not None), default=-1))
                      for g, r in zip(group, ODD))
    found = near_dedup.near_duplicates(docs).collect()
    assert sorted((r.id or -1, -1 if r.component_id is None else r.component_id) for r in found) == expected
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 1, 4, 5, 6, 7, 9, 9, 10, 11, 12]
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_large_group_of_near_copies_is_whole(spark):
    """Copies that differ from the first in a few words each, more than a block,
    and a chain whose end is only like its neighbour."""
    generator = np.random.default_rng(3)
    texts = [BASE]
    for k in range(400):
        words = BASE.split()
        for at in generator.integers(0, 200, generator.integers(1, 9)):
            words[at] = f"new{k}"
        texts.append(" ".join(words))
    data = rows(enumerate(texts))
    sets = [set(shingle_set(t, 3).tolist()) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if root[i] != root[j] and similar(sets[i], sets[j], 85):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    found = near_dedup.near_duplicates(spark.createDataFrame(data, SCHEMA), 3, 85).collect()
    assert {r.id: r.component_id for r in found} == dict(enumerate(root))


def test_sketches_estimate_similarity():
    a = np.arange(1000, dtype=np.uint64)
    same = near_dedup.similarity_sketch(a, 960) == near_dedup.similarity_sketch(a[200:], 960)
    assert abs(same.mean() - 0.8) < 0.06
    assert len(near_dedup.similarity_sketch(a[:1], 96)) == 96


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links, work_dir(spark, "chain")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_exact_duplicates(docs, nothing):
    groups = defaultdict(list)
    for r in ODD:
        groups[re.sub(r"[ \t-\r]+", " ", r[1] or "")].append(r[0])
    found = exact_dedup.exact_duplicates(docs).collect()
    by_digest = {hashlib.sha256(t.encode()).digest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_digest[bytes(r.digest)]
        assert (r.keep_id, r.group_size) == (min((i for i in ids if i is not None), default=None), len(ids))
    assert exact_dedup.drop_exact_duplicates(docs).count() == len(groups)
    assert exact_dedup.drop_exact_duplicates(nothing).count() == 0


def test_frequent_digests_survive_the_summary():
    counts = {bytes([i % 256, i // 256]): 1 for i in range(3000)} | {b"often": 900}
    cut = exact_dedup.summarise(counts, 100)
    assert b"often" in cut and len(cut) <= 100 and cut[b"often"] >= 900 - sum(counts.values()) / 101


def test_encoding_equals_the_library(docs, nothing):
    path = vocabulary_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for r in encoding.encode_and_decode(docs, path).where("doc_id is not null").distinct().collect():
        texts = [t[1] or "" for t in ODD if t[0] == r.doc_id]
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids in [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert encoding.encode_and_decode(nothing, path).count() == 0


def test_automaton_pairs_equal_letters_from_the_left():
    letters = {c: i for i, c in enumerate("ab")}
    from citaflow.llm import bpe
    vocabulary = {c: i for i, c in enumerate(bpe.byte_characters())}
    merges = [("a", "a"), ("aa", "b")]
    vocabulary |= {"aa": 256, "aab": 257}
    automaton = TokenAutomaton(vocabulary, merges, {})
    a, b = vocabulary["a"], vocabulary["b"]
    assert automaton.encode_piece(b"aaa") == [256, a] and automaton.encode_piece(b"aaab") == [256, a, b]
    assert automaton.encode_piece(b"aaaab") == [256, 257] and letters


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_memory_changes_no_ids(name):
    path = vocabulary_path(name)
    tokenizer, encode = Tokenizer.from_file(path), library_encoder(path)
    generator = np.random.default_rng(7)
    signs = list(" \n\tabeinorst'.!0123ÉéßΣİ<|>,🙂́ ")
    texts = ["".join(generator.choice(signs, generator.integers(1, 40))) for _ in range(3000)]
    for text in texts + ["a  <|endoftext|>  b", "don't DON'T we'LL", " a   b"]:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, nothing):
    path = vocabulary_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    folder = token_files.write_token_files(docs, work_dir(spark, "tokens"), path)
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    expected = sorted(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in ODD)
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in found) == expected
    ids = [r.doc_id for r in found]
    assert ids == sorted((i for i in ids if i is not None)) + [None, None]
    assert [r.start for r in found] == np.cumsum([0] + [len(r.ids) // 4 for r in found])[:-1].tolist()
    assert [r.doc_id for r in token_files.read_token_files(spark, folder, [7]).collect()] == [7]
    empty = token_files.write_token_files(nothing, work_dir(spark, "no-tokens"), path)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_packing_fills_sequences_without_gaps(docs, nothing):
    path = vocabulary_path("word_bpe_49k.json")
    found = packing.pack_documents(docs, path, length=64, with_ids=True).collect()
    places = defaultdict(list)
    for r in found:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(len(Tokenizer.from_file(path).encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in ODD)
    assert sum(r.length for r in found) == total
    assert packing.pack_documents(nothing, path).count() == 0


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = packing.best_fit_decreasing(np.array([3, 6, 4, 7, 5, 5]), 10)
    assert len(set(bins.tolist())) == 3
    for b in set(bins.tolist()):
        assert sum(np.array([3, 6, 4, 7, 5, 5])[bins == b]) == 10
    assert sorted(offsets[bins == bins[0]].tolist()) == [0, 7]


def test_quality_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = quality.document_quality(spark, folder).where("held_out")
    found = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert len(found) > 500
    assert np.mean([r.predicted == r.quality for r in found]) > 0.95


def test_quality_of_odd_rows(spark, docs, nothing):
    model = quality.fit(["plain words here"] * 10 + ["### !! ###"] * 10, [1] * 10 + [0] * 10)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_quality(nothing, quality.learn_quality(nothing, labels)).count() == 0


def test_languages_without_their_declaration(spark, data_root, docs, nothing):
    labelled = language._described(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    model = language.learn_text_model(labelled.where("doc_id % 2 = 0"))
    blind = labelled.where("doc_id % 2 = 1").drop("declared").selectExpr("*", "cast(null as string) declared")
    found = language.identify_languages(blind, model).join(labelled.withColumnRenamed("doc_id", "id"), "id").collect()
    assert np.mean([r.language == r.declared for r in found]) > 0.98
    kept = language.keep_known_languages(docs)
    assert kept.columns == docs.columns and kept.where("text like 'Completely%'").count() == 1
    assert kept.where("text is null or trim(text) = ''").count() == 0
    assert language.keep_known_languages(nothing).count() == 0


def test_quality_is_learnt_from_whole_texts(spark):
    # Made-up texts that only differ at their ends, half of them long.
    ends = [" plain closing words of a letter" * 40, " $$ click %% here ## now" * 40]
    texts = [(i, BASE * (60 if i % 4 < 2 else 2) + ends[i % 2]) for i in range(80)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in texts], "doc_id long, quality int")
    model = quality.learn_quality(spark.createDataFrame(texts, "doc_id long, text string"), labels)
    assert b"click" in model.bad and b"click" not in model.good and b"closing" in model.good
    long = spark.createDataFrame([t for t in texts if len(t[1]) > 50_000], "doc_id long, text string")
    assert b"click" in quality.learn_quality(long, labels).bad


def test_declared_languages_are_kept(spark):
    # Made-up texts: a rare language in a script of its own, one with long texts only, one without any letters.
    english = [(i, f"{BASE} number {i}", "en") for i in range(6000)]
    rare = [(10_000, "ქართული ენა არის ლამაზი და ძველი", "ka"), (10_001, "ეს არის ქართული ტექსტი", "ka")]
    long = [(20_000 + i, "это очень длинный русский текст " * 2000, "ru") for i in range(3)]
    texts = spark.createDataFrame([*english, *rare, *long, (30_000, "12 34 56", "xx")],
                                  "doc_id long, text string, lang string").selectExpr("*", "'host' source")
    found = language.identify_languages(language._described(texts)).where("id >= 10000").collect()
    assert {r.id: r.language for r in found} == {
        10_000: "ka", 10_001: "ka", 20_000: "ru", 20_001: "ru", 20_002: "ru", 30_000: "xx"}
    assert language.keep_known_languages(texts).count() == texts.count()
    assert language.keep_known_languages(texts.where("lang = 'ru'")).count() == 3


def test_personal_data(docs, nothing):
    # A made-up text with an invented phone number and address.
    text = "Call +1 (377) 555-0271 now or 377-555-0271. Mail joe.doe@mail.example.com; 12.5 and 2390409500648960."
    model = personal_data.fit([text, "It was 12.5 in 2020"] * 50)
    base, added = model.find(text)
    assert [text[a:b] for _, a, b in base] == ["joe.doe@mail.example.com", "+1 (377) 555-0271"]
    assert [text[a:b] for _, a, b in added] == ["377-555-0271"]
    assert personal_data.redact(text, base + added) == \
        "Call [phone] now or [phone]. Mail [email]; 12.5 and 2390409500648960."
    assert personal_data.find_personal_data(docs).count() == len(ODD)
    assert personal_data.redact_personal_data(docs).count() == len(ODD)
    assert personal_data.redact_personal_data(nothing).count() == 0


def test_every_copy_of_a_number_is_found():
    # Made-up texts with an invented phone number, once in full and 50 times as it is dialled locally.
    short = "Call +1 (377) 555-0271 now or 377-555-0271."
    listed = [" and ".join(f"+1 (201) 555-01{k}{j}" for j in range(10)) for k in range(10)]
    for sample in ([short] * 50, [short], [], [*listed, *["12.5 377-555-0299 12.5 12.5"] * 50]):
        model = personal_data.fit([*sample, "It was 12.5 in 2020"])
        for text in ("Call +1 (377) 555-0271." + " Desk 12.5: 377-555-0271;" * 50,
                     "Desk 12.5: 377-555-0271; " * 50 + "Call +1 (377) 555-0271."):
            base, added = model.find(text)
            assert [text[a:b] for _, a, b in base] == ["+1 (377) 555-0271"]
            assert [text[a:b] for _, a, b in added] == ["377-555-0271"] * 50


def test_patterns_match_plain_expressions():
    generator = np.random.default_rng(5)
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"]
    for _ in range(5000):
        text = "".join(generator.choice(list("ab.@-_ +(0123"), 40))
        found = personal_data.find_patterns(text)
        assert [s[1:] for s in found if s[0] == 0] == [m.span() for m in re.finditer(plain[0], text)]
        assert [s[1:] for s in found if s[0] == 1] == [
            m.span() for m in re.finditer(plain[1], text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_vector_search_matches_all_products(spark):
    generator = np.random.default_rng(11)
    data = generator.normal(size=(600, 8)).astype("float32")
    data[100:300] = data[100]
    table = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(1000, None), (1001, [float("nan")] * 8), (1002, [None] * 8), (1003, []), (None, data[0].tolist())]
    vectors = vector_search.whole_components(spark.createDataFrame(table + odd, "vec_id long, embedding array<float>"), 256)
    whole = np.floor(data.astype(float) * 256).astype(int)
    found = vector_search.top_products(vectors.where("vec_id % 50 = 0"), vectors, work_dir(spark, "vectors")).collect()
    expected = set()
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        expected |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)}
    assert {tuple(r) for r in found} == expected
    none = vectors.where("vec_id < 0")
    assert vector_search.top_products(none, none, work_dir(spark, "no-vectors")).count() == 0


def test_vector_search_in_clusters_of_several_lengths(spark, monkeypatch):
    """Far clusters are not sent to each other's queries, large teams are cut,
    and every result still equals the one of all products."""
    monkeypatch.setattr(vector_search, "GROUP_QUERIES", 8)
    monkeypatch.setattr(vector_search, "GROUP_VECTORS", 50)
    generator = np.random.default_rng(13)
    centres = 4000 * np.eye(6)
    table = [(i, np.floor(centres[i % 6][:4 + 2 * (i % 5 > 0)] + 20 * generator.normal(size=4 + 2 * (i % 5 > 0))).tolist())
             for i in range(900)] + [(5000, [3.0]), (5001, [4.0])]
    vectors = spark.createDataFrame(table, "vec_id long, values array<double>")
    found = vector_search.top_products(vectors.where("vec_id % 20 = 0 OR vec_id > 1000"), vectors,
                                       work_dir(spark, "clusters")).collect()
    expected = set()
    for q, x in table:
        if q % 20 == 0 or q > 1000:
            scores = sorted((-int(np.dot(x, v)), i) for i, v in table if i != q and len(v) == len(x))[:5]
            expected |= {(q, k + 1, i, -score) for k, (score, i) in enumerate(scores)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_vector_search_with_repeated_ids(spark):
    generator = np.random.default_rng(12)
    data = np.floor(generator.normal(size=(400, 8)) * 256)
    ids = np.concatenate([np.arange(200), np.repeat(np.arange(20), 10)])
    data[200:300] = data[0]
    vectors = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, data)],
                                    "vec_id long, values array<double>")
    found = vector_search.top_products(vectors.where("vec_id % 10 = 0"), vectors, work_dir(spark, "repeated")).collect()
    expected = set()
    for q in range(0, 200, 10):
        scores = (data @ data[ids == q].T).max(1)
        best = {i: int(scores[ids == i].max()) for i in range(200) if i != q}
        expected |= {(q, k + 1, i, best[i]) for k, i in enumerate(sorted(best, key=lambda i: (-best[i], i))[:5])}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_licenses(spark, docs, nothing):
    texts = ["a b. Licensed under CC BY-NC 4.0. All rights reserved, all rights reserved",
             "This work is licensed under the GNU General Public License, version 3.",
             "rights reserved all", "released, as it were, under the MIT license", None, ""]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows(enumerate(texts)), SCHEMA)).collect()}
    assert [(s.label, s.first_word) for s in found[0].spans if s.exact] == [
        ("cc-by", 4), ("reserved", 9), ("reserved", 12)]
    assert "cc-by-nc-4.0" in [s.label for s in found[0].spans]
    assert [s.label for s in found[1].spans] == ["gpl", "gpl-3.0"]
    assert not found[2].spans and not found[4].spans and found[4].n_words == 0 and len(found) == len(texts)
    worded = {"licensed under the terms of the MIT license": "mit", "released under the permissive MIT license": "mit",
              "licensed under the terms of the GNU General Public License version 3": "gpl-3.0",
              "licensed under CC BY-SA 4.0": "cc-by-sa-4.0", "under the license of the MIT school": None,
             "The album was released under the MIT radio label, which had no license": None,
             "licensed under an MIT license": "mit", "licensed under the MIT license " * 40: "mit",
             " ".join(licenses.NOTICES["isc"][0].replace("fee", "any charge").split()[2:]): "isc"}
    found = licenses.scan_licenses(spark.createDataFrame(rows(enumerate(worded)), SCHEMA)).collect()
    assert [{s.label for s in r.spans if not s.exact} for r in sorted(found)] == [
        {label} - {None} for label in worded.values()]
    assert licenses.scan_licenses(docs).count() == len(ODD)


def test_license_phrases_match_brute_force(spark):
    """Every place of every phrase in random texts of its words."""
    generator = np.random.default_rng(8)
    known = ["cc", "by", "General", "public", "license", "all", "rights", "reserved", "é", "cc by", "all rights reserved"]
    texts = [" ".join(known[k] for k in generator.integers(0, len(known), 60)) + "-" for _ in range(40)]
    found = licenses.scan_licenses(spark.createDataFrame(rows(enumerate(texts)), SCHEMA)).collect()
    assert len(found) == len(texts)
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[r.doc_id].lower())
        want = sorted((label, at) for label, phrase in licenses.PHRASES.items() for at in range(len(words))
                      if words[at:at + len(phrase.split())] == phrase.split())
        assert r.n_words == len(words)
        assert sorted((s.label, s.first_word) for s in r.spans if s.exact) == want


def test_licenses_of_nothing(nothing):
    assert licenses.scan_licenses(nothing).count() == 0
