"""Near-duplicate groups by similarity sketches, banding and exact verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.llm.components import connected_components
from citaflow.llm.storage import clusters, documents, keep_documents, store, text_key, work_dir
from citaflow.llm.words import mix, shingle_set

# A pair of the lowest similarity asked for (0.8) shares no band with a
# probability of (1 - 0.8^4)^24, about 4 in a million; at 0.85, 2 in 10^8.
BANDS, BAND_ROWS = 24, 4
# Documents compared with each other in one step.
BLOCK = 256


def similarity_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Sketch of a non-empty set of hashes: coordinates of two sets are equal
    with a probability of their Jaccard similarity.

    Each round throws every element into one hashed bin with a hashed value
    below 1 plus the round's number, and a bin keeps its smallest value.  The
    first ``size`` rounds choose bins at random; the next ``size`` rounds aim
    at one bin each, so none stays empty.  Rounds end once all bins are
    filled, since later rounds only bring larger values.
    """
    bins = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    step = max(1, 2 * size // len(elements))
    done = 0
    while done < 2 * size and (bins == np.iinfo(np.uint64).max).any():
        rounds = np.arange(done, min(done + step, 2 * size), dtype=np.uint64)[:, None]
        hashed = mix(elements[None, :] ^ mix(rounds + np.uint64(1)))
        where = ((hashed >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        where = np.where(rounds < size, where, rounds % np.uint64(size))
        values = (hashed & np.uint64(0xFFFFFFFF)) | (rounds << np.uint64(32))
        np.minimum.at(bins, where.ravel().astype(np.int64), values.ravel())
        done += step
    return bins


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One hash for each band of sketch coordinates."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in sketch.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(band_keys(similarity_sketch(shingles, BANDS * BAND_ROWS)) if len(shingles) else [])
            yield pa.record_batch([batch.column("id"), batch.column("key"), pa.array(sizes, pa.int64()),
                                   pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                  ["id", "key", "n_shingles", "digest", "bands"])
    return run


def _sets(words: int):
    """Full shingle sets of the classes that share a band with another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sets = [], []
            for node, digest, text in zip(*(batch.column(c).to_pylist() for c in ("node", "digest", "text"))):
                shingles = shingle_set(text, words).tobytes()
                if hashlib.blake2b(shingles, digest_size=16).digest() == digest:
                    nodes.append(node)
                    sets.append(shingles)
            yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "shingles"])
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all sets of one block, a few thousand shared
    elements at a time."""
    if len(sets) == 2:
        both = np.concatenate(sets)
        both.sort()
        n = int((both[1:] == both[:-1]).sum())
        return np.array([[len(sets[0]), n], [n, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    both = np.concatenate(sets)
    order = np.argsort(both, kind="stable")
    both, owner = both[order], owner[order]
    column = np.concatenate([[0], np.cumsum(both[1:] != both[:-1])])
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    total = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(column.max(initial=-1)) + 1, 4096):
        low, high = np.searchsorted(column, [first, first + 4096])
        block = np.zeros((len(sets), 4096), np.float32)
        block[owner[low:high], column[low:high] - first] = 1
        total += (block @ block.T).astype(np.int64)
    return total


def _links(percent: int):
    """Links of each block's sets, as a spanning forest: (a, b, pivot) with b
    the smallest node that a reaches inside the block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in clusters(batches, ["pivot", "cell"]):
            nodes, first = np.unique(group.column("node").to_numpy(), return_index=True)
            if len(nodes) < 2:
                continue
            raw = group.column("shingles")
            sets = [np.frombuffer(raw[int(i)].as_py(), np.uint64) for i in first]
            sizes = np.array([len(s) for s in sets])
            shared = shared_counts(sets)
            linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
            root = np.full(len(nodes), -1)
            for i in range(len(nodes)):
                if root[i] >= 0:
                    continue
                root[i], front = i, [i]
                while front:
                    near = np.flatnonzero(linked[front].any(0) & (root < 0))
                    root[near] = i
                    front = near.tolist()
            moved = root != np.arange(len(nodes))
            yield pa.record_batch([pa.array(nodes[moved]), pa.array(nodes[root[moved]]),
                                   pa.array(np.full(int(moved.sum()), group.column("pivot")[0].as_py()))],
                                  ["a", "b", "pivot"])
    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate component of every document.

    ``docs`` needs ``doc_id`` and ``text``.  A document's set holds its
    distinct shingles of ``words`` words (A-Z lower-cased, split at ASCII
    white space); a shorter text is one shingle.  Two documents are linked
    when 100 * intersection >= ``percent`` * union of their full sets.

    Returns one row per input row: ``id``, ``key`` (tells apart rows that
    share an id), ``n_shingles``, ``component_id`` (smallest id reachable),
    ``kept`` (the row that gives the component its id).  Null, empty and blank
    texts have no shingles and are linked with nothing.  A row without an id
    takes its component's id, null when all its rows lack one.  Of rows that
    share an id, those with one text are alike; other texts are not kept when
    they are in the same component.

    Equal sets become one class first, so copies cost nothing further.
    Classes that share a band form a group around its smallest member.  A
    group larger than a block is first compared with that member; only those
    that it does not reach are then compared with the rest, block by block.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), text_key(F.col("text")).alias("key"), "text")
    sketches = store(texts.mapInArrow(
        _sketches(words), "id long, key long, n_shingles long, digest binary, bands array<long>"), folder, "sketches")
    classes = store(
        sketches.where("n_shingles > 0").groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.any_value("bands").alias("bands"), F.min_by("key", "id").alias("key"),
             F.min("key").alias("any_key"))
        .orderBy(F.col("first_id").asc_nulls_last())
        .select(F.monotonically_increasing_id().alias("node"), "first_id", "digest",
                F.coalesce("key", "any_key").alias("key"), "bands"), folder, "classes")

    banded = classes.select("node", F.explode("bands").alias("band"))
    pivots = banded.groupBy("band").agg(F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    members = store(banded.join(pivots.select("band", "pivot"), "band").select("pivot", "node").distinct(),
                    folder, "members")
    needed = classes.join(members.select("node").distinct(), "node", "left_semi").select(
        "node", "digest", F.col("first_id").alias("id"), "key")
    same = texts["id"].eqNullSafe(needed["id"]) & (texts["key"] == needed["key"])
    sets = store(texts.join(needed, same).select("node", "digest", "text").mapInArrow(
        _sets(words), "node long, shingles binary").dropDuplicates(["node"]), folder, "sets")

    def compare(cells: DataFrame) -> DataFrame:
        return (cells.join(sets, "node").repartition("pivot", "cell").sortWithinPartitions("pivot", "cell")
                .mapInArrow(_links(percent), "a long, b long, pivot long"))

    # Sizes are written first: joined as a plain table, a very large group can be split over tasks.
    sizes = store(members.groupBy("pivot").agg(F.count("*").alias("n")), folder, "sizes")
    sized = members.join(sizes, "pivot")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = sized.select("pivot", "node", F.pmod(F.xxhash64("node"), blocks).alias("cell"), "n")
    around = own.where("node <> pivot").select("pivot", "node", "cell").union(
        own.where("node = pivot").select("pivot", "node", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("cell")))
    links = store(compare(around), folder, "links-around")

    large = sized.where(F.col("n") > BLOCK).select("pivot", "node")
    if not large.isEmpty():
        reached = links.where("b = pivot").select("pivot", F.col("a").alias("node")).distinct()
        far = large.where("node <> pivot").join(reached, ["pivot", "node"], "left_anti")
        far = store(far, folder, "far")
        count = far.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("far_blocks"))
        groups = store(sizes.select("pivot", F.ceil(F.col("n") / BLOCK).alias("all_blocks")).join(count, "pivot"),
                       folder, "large-groups")
        # A cell pairs one block of far members with one block of the whole group.
        lines = far.join(groups, "pivot").select(
            "pivot", "node", F.pmod(F.xxhash64("node"), "far_blocks").alias("row"),
            F.explode(F.sequence(F.lit(0), F.col("all_blocks") - 1)).alias("column"), "all_blocks")
        columns = large.join(groups, "pivot").select(
            "pivot", "node", F.explode(F.sequence(F.lit(0), F.col("far_blocks") - 1)).alias("row"),
            F.pmod(F.xxhash64("node"), "all_blocks").alias("column"), "all_blocks")
        cells = lines.union(columns).select("pivot", "node", (F.col("row") * F.col("all_blocks") + F.col("column"))
                                            .alias("cell"))
        links = links.union(store(compare(cells), folder, "links-far"))

    roots = connected_components(links.select("a", "b"), folder)
    named = (classes.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("root"))
             .join(classes.select(F.col("node").alias("root"), F.col("first_id").alias("component_id"),
                                  F.col("key").alias("component_key")), "root")
             .select("digest", "component_id", "component_key"))
    single = sketches.where("n_shingles = 0").withColumns({"component_id": F.col("id"), "component_key": F.col("key")})
    linked = sketches.where("n_shingles > 0").join(named, "digest")
    columns = ["id", "key", "n_shingles", "component_id", "component_key"]
    return linked.select(*columns).union(single.select(*columns)).withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id")) & (F.col("key") == F.col("component_key"))
    ).drop("component_key")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose 3-word shingles agree to 85 %."""
    found = near_duplicates(documents(spark, data_dir), words=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate component."""
    return keep_documents(docs, near_duplicates(docs, words, percent).where("kept").select("id", "key"))
