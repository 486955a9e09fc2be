"""Collocations compared with plain counting on small made-up texts."""

import re
from collections import Counter

import numpy as np

from citaflow.llm.phrases import (LONGEST, bound, collocations, frequent_filter, frequent_sequences, lowest_lots,
                                  stripes)

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def plain(rows, least, top=None):
    """All phrases and scores by direct counting."""
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                for at in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[at:at + size])] += 1
    held = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    inside = {(lang, p[i:j]) for (lang, p), a in held.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and counts[lang, p[i:j]] == a}
    result = []
    for (lang, p), a in held.items():
        if (lang, p) in inside:
            continue
        n = totals[lang]
        score, k = min((1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
        result.append((lang, " ".join(p), a, counts[lang, p[:k]], counts[lang, p[k:]], n, score))
    result.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranked, seen = [], Counter()
    for r in result:
        seen[r[0]] += 1
        if top is None or seen[r[0]] <= top:
            ranked.append((r[0], seen[r[0]], *r[1:]))
    return ranked


def test_collocations_match_plain_counting(spark):
    generator = np.random.default_rng(5)
    words = ["the", "The", "of", "a", "Ünï", "ÉCOLE", "x|y", "new", "york", "city", "\x1c", "b c"]
    marks = [" ", " ", " ", "  ", "\t", " ", ". ", ",", "\n", "\r\n", "\x0b", " | "]
    rows = []
    for i in range(300):
        picked = generator.integers(0, len(words), 40), generator.integers(0, len(marks), 40)
        text = "".join(words[a] + marks[b] for a, b in zip(*picked)) + " new york city hall" * (i % 3)
        rows.append((i, text, [None, "und", "en", "de", "fr"][i % 5], 1, "clash"))
    rows += [(400, None, "en", 1, None), (401, "", None, 1, None), (402, " .,\n", "zz", 1, None),
             (403, "aa " * 3000, "en", 1, None), (403, "aa " * 3000, "en", 1, None), (None, "only once", "it", 1, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = [tuple(r) for r in collocations(docs, 12, None).orderBy("lang", "rank").collect()]
    assert found == plain(rows, 12) and len(found) > 100
    few = [tuple(r) for r in collocations(docs, 12, 7).orderBy("lang", "rank").collect()]
    assert few == plain(rows, 12, 7)


def test_sequences_are_told_by_few_texts_however_many_tasks_hold_them(spark):
    generator = np.random.default_rng(7)
    rows = [(", ".join(f"first{k} second{k}" for k in generator.permutation(60)[:40]), "en") for _ in range(240)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(24).cache()
    filters, lots, frequent = [], [], set()
    for size in range(1, LONGEST + 1):
        counts = frequent_sequences(docs, size, filters, 100).cache()
        frequent |= {r.hash for r in counts.collect()}
        filters.append(frequent_filter(counts))
        lots.append(lowest_lots(counts))
    told = [w.hash for r in stripes(docs, filters, lots).collect() for w in r.words]
    assert len(frequent) == 180 and frequent <= set(told)
    assert len(told) < 3 * len(frequent)


def test_collocations_of_nothing(spark):
    assert collocations(spark.createDataFrame([], SCHEMA), 2).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, 1, None)], SCHEMA), 2).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [(3, 4, 5, 7), (10**13 + 1, 10**13 + 3, 10**13 + 7, 10**15 + 9), (999, 10**12, 999, 10**12 - 1)]
    found = bound(spark.createDataFrame(counts, "a long, l long, r long, n long"))
    assert sorted((r.a, r.score) for r in found.collect()) == sorted(
        (a, 1000 * a * n // (l * r)) for a, l, r, n in counts)
