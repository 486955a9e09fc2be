"""License notices in documents, found by voting along diagonals."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citaflow.llm.storage import documents
from citaflow.llm.words import ALPHANUMERIC, grams, word_hashes

GRAM = 2
# Words that may stand between those of a short notice, and words that it may lack.
EXTRA, ARTICLES = 5, {"the", "a", "an"}
# Diagonals further apart than this belong to different notices.
NEAR = EXTRA + 1
# Texts of this many words may be changed, as long as this share of them is there.
LONG, COVERED = 20, 0.7

# Phrases that mark a document wherever they stand, word for word.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Notices and texts by which documents state their license; small changes are allowed.
NOTICES = {
    "apache-2.0": ["licensed under the apache license version 2.0",
                   "you may not use this file except in compliance with the license you may obtain a copy of the license "
                   "at http www apache org licenses license 2.0"],
    "mit": ["released under the mit license", "licensed under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction including without "
            "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the "
            "software and to permit persons to whom the software is furnished to do so",
            "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted provided that the above copyright notice and this permission notice appear in all copies"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"],
    "gpl-3.0": ["licensed under the gnu general public license version 3",
                "under the terms of the gnu general public license as published by the free software foundation either "
                "version 3 of the license"],
    "gpl-2.0": ["licensed under the gnu general public license version 2",
                "under the terms of the gnu general public license as published by the free software foundation either "
                "version 2 of the license"],
    "cc-by-4.0": ["licensed under cc by 4.0",
                  "licensed under a creative commons attribution 4.0 international license"],
    "cc-by-sa-4.0": ["licensed under cc by sa 4.0",
                     "licensed under a creative commons attribution sharealike 4.0 international license"],
    "cc-by-nc-4.0": ["licensed under cc by nc 4.0",
                     "licensed under a creative commons attribution noncommercial 4.0 international license"],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license v 2.0"],
    "public-domain": ["this work is in the public domain", "released into the public domain"],
}


class Template:
    """The words of a phrase or notice, as hashes."""

    def __init__(self, label: str, exact: bool, text: str):
        self.label, self.exact = label, exact
        self.words = word_hashes(text, ALPHANUMERIC)
        articles = word_hashes(" ".join(ARTICLES), ALPHANUMERIC)
        self.needed = np.flatnonzero(~np.isin(self.words, articles)).tolist()

    def spans(self, votes: list[tuple[int, int]]) -> Iterator[tuple[int, int, float]]:
        """First word, last word and score of what the votes of neighbouring
        diagonals (place in the document, place in the template) bear out."""
        found = sorted({(place + n, at + n) for place, at in votes for n in range(GRAM)})
        size = len(self.words)
        if self.exact:
            for first in {place - at for place, at in found}:
                if all((first + at, at) in votes for at in range(size - GRAM + 1)):
                    yield first, first + size - 1, 1.0
        elif size >= LONG:
            first, last = found[0][0], found[-1][0]
            covered = min(len({at for _, at in found}) / size, size / (last - first + 1))
            if covered >= COVERED:
                yield first, last, covered
        else:
            yield from self._in_order(found)

    def _in_order(self, found: list[tuple[int, int]]) -> Iterator[tuple[int, int, float]]:
        """Spans with all needed words in order and at most EXTRA others."""
        order = {at: n for n, at in enumerate(self.needed)}
        begun: dict[int, int] = {}
        for place, at in sorted(found, key=lambda f: (f[0], -f[1])):
            n = order.get(at)
            if n == 0:
                begun[0] = place
            elif n and n - 1 in begun:
                begun[n] = begun[n - 1]
            if n == len(self.needed) - 1 and n in begun:
                first = begun.pop(n)
                extra = max(place - first + 1 - len(self.words), 0)
                if extra <= EXTRA:
                    yield first, place, 1 - extra / 100


def _rolling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of every GRAM words in a row of each document."""
    for batch in batches:
        hashed = [word_hashes(text, ALPHANUMERIC) for text in batch.column("text").to_pylist()]
        rolled = [grams(words, GRAM).view(np.int64) for words in hashed]
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(r) for r in rolled])]).astype(np.int32),
                                         np.concatenate(rolled) if rolled else np.empty(0, np.int64))
        yield pa.record_batch([batch.column("doc_id"), pa.array([len(h) for h in hashed], pa.int64()), lists],
                              ["doc_id", "n_words", "grams"])


SPAN = ["label", "exact", "first_word", "last_word", "covered"]
SPANS = pa.list_(pa.struct(list(zip(SPAN, [pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.float64()]))))


def _verify(templates: list[Template]):
    """The spans of each document that its merged diagonals bear out."""
    def spans(groups: list[dict]) -> list[dict]:
        found = set()
        for group in groups:
            template = templates[group["template"]]
            votes = {(v["position"], v["at"]) for v in group["votes"]}
            found |= {(template.label, template.exact, *span) for span in template.spans(votes)}
        # Versions of one notice start alike; the one that fits best names it.
        best: dict[int, float] = defaultdict(float)
        for _, exact, first, _, score in found:
            best[first] = max(best[first], 0 if exact else score)
        return [dict(zip(SPAN, s)) for s in sorted(found) if s[1] or s[4] == best[s[2]]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spans(groups) for groups in batch.column("groups").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_words"), pa.array(found, SPANS)],
                                  ["doc_id", "n_words", "spans"])
    return run


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Phrases and license notices of every document.

    ``docs`` needs ``doc_id`` and ``text``.  Words are runs of ASCII letters
    and digits and of non-ASCII characters, A-Z lower-cased; a phrase has two
    of them at least.  Returns one row per input row: ``doc_id``, ``n_words``,
    ``spans`` (array of ``label``, ``exact``, ``first_word``, ``last_word``,
    ``covered``).  Null and empty texts have no words and no spans.

    The hash of every two words in a row is joined with the templates'
    positions, a table as large as the templates.  A match votes for the
    diagonal on which it lies: position in the document less position in the
    template.  Neighbouring diagonals are one notice with words added or left
    out.  Their votes are then held against the template: a phrase must stand
    there word for word, a short notice with all its words in order (articles
    aside) and at most EXTRA others, a long text with COVERED of its words.
    """
    templates = [Template(label, True, text) for label, text in phrases.items()]
    templates += [Template(label, False, text) for label, several in notices.items() for text in several]
    places = [(int(g), number, at, t.exact) for number, t in enumerate(templates)
              for at, g in enumerate(grams(t.words, GRAM).view(np.int64))]
    known = docs.sparkSession.createDataFrame(places, "gram long, template int, at int, exact boolean")
    rolled = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
              .mapInArrow(_rolling, "doc_id long, n_words long, grams array<long>")
              .withColumn("row", F.monotonically_increasing_id()))
    positions = rolled.select("row", "doc_id", "n_words", F.posexplode_outer("grams").alias("position", "gram"))
    # The first position of each document stays without a match too, so that none is lost.
    votes = (positions.join(F.broadcast(known), "gram", "left")
             .where(F.col("template").isNotNull() | (F.coalesce("position", F.lit(0)) == 0)))
    diagonals = (votes.repartition("row").withColumn("diagonal", F.col("position") - F.col("at"))
                 .groupBy("row", "doc_id", "n_words", "template", "exact", "diagonal")
                 .agg(F.collect_list(F.when(F.col("template").isNotNull(), F.struct("position", "at"))).alias("votes")))
    line = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(line) > NEAR)
    merged = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("place", F.sum("apart").over(line))
              .groupBy("row", "doc_id", "n_words", "template", "place")
              .agg(F.flatten(F.collect_list("votes")).alias("votes")))
    group = F.when(F.col("template").isNotNull(), F.struct("template", "votes"))
    return (merged.groupBy("row", "doc_id", "n_words").agg(F.collect_list(group).alias("groups")).drop("row")
            .mapInArrow(_verify(templates), "doc_id long, n_words long, spans array<struct<label: string, exact: boolean, "
                                            "first_word: long, last_word: long, covered: double>>"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    exact = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(exact, lambda s: s["first_word"])
    return scan_licenses(documents(spark, data_dir)).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(exact, lambda s: s["label"]))), ",")
        .alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["label"]))), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"))
