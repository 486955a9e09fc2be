"""Conversations as a prefix tree, found with bitmaps shard by shard."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citaflow.llm.storage import store, work_dir
from citaflow.session import parallelism

# Conversations of a shard, one bit each, and turns after which a shard is full.
SHARD, SHARD_TURNS = 1024, 500_000

NODES = ("shard long, number long, depth long, key binary, first_id long, n_convs long, n_ends long, n_bytes long, "
         "first_end long, ends string")
SUMS = "key binary, depth long, conv_id long, n_convs long, parent_id long, n_children long, n_leaves long, saved long"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [f.split(" ") for f in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.record_batch([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)],
                           [name for name, _ in fields])


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """Every prefix within one shard, each before those that continue it.

    ``ids`` are ascending and ``turns`` holds digest and size of each turn.
    For every place and turn a bitmap tells the conversations that have it
    there.  A prefix's members are a bitmap as well: intersected with the
    bitmap of a turn at the next place, it gives the members of a child.
    """
    postings: list[dict[bytes, int]] = []
    ended: dict[int, int] = defaultdict(int)
    for i, own in enumerate(turns):
        ended[len(own)] |= 1 << i
        for place, (digest, _) in enumerate(own):
            if place == len(postings):
                postings.append(defaultdict(int))
            postings[place][digest] |= 1 << i
    number, stack = 0, [(0, (1 << len(ids)) - 1, b"", 0)]
    while stack:
        depth, members, key, n_bytes = stack.pop()
        first = (members & -members).bit_length() - 1
        ends, bits = [], members & ended.get(depth, 0)
        rest = members ^ bits
        while bits:
            ends.append(ids[(bits & -bits).bit_length() - 1])
            bits &= bits - 1
        yield (ids[0], number, depth, key, ids[first], members.bit_count(), len(ends), n_bytes,
               ends[0] if ends else None, ",".join(map(str, ends)) if ends else None)
        number += 1
        children = []
        while rest:
            digest, size = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth][digest]
            children.append((depth + 1, child, hashlib.blake2b(key + digest, digest_size=16).digest(), size))
            rest ^= child
        stack += reversed(children)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each shard of a partition sorted by conversation and turn."""
    ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    held = 0
    for batch in batches:
        for conv_id, digest, n_bytes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "n_bytes"))):
            if not ids or conv_id != ids[-1]:
                if len(ids) == SHARD or held >= SHARD_TURNS:
                    yield _batch(list(shard_nodes(ids, turns)), NODES)
                    ids, turns, held = [], [], 0
                ids.append(conv_id)
                turns.append([])
            if digest is not None:
                turns[-1].append((digest, n_bytes))
                held += 1
    if ids:
        yield _batch(list(shard_nodes(ids, turns)), NODES)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each shard adds to the subtree of its nodes.

    A node counts in the shard that holds its smallest member, where all of
    its ancestors are too.
    """
    open_nodes: list[dict] = []
    done: list[tuple] = []

    def close() -> None:
        node = open_nodes.pop()
        own = node["first_id"] == node["conv_id"]
        above = open_nodes[-1] if open_nodes else None
        if own:
            node["leaves"] += node["n_ends"] == node["n_convs"]
            node["saved"] += (node["n_convs"] - 1) * node["n_bytes"]
        if above:
            above["leaves"] += node["leaves"]
            above["saved"] += node["saved"]
            above["children"] += own
        done.append((node["key"], node["depth"], node["conv_id"], node["n_convs"], above and above["conv_id"],
                     node["children"], node["leaves"], node["saved"]))

    for batch in batches:
        for node in batch.to_pylist():
            while open_nodes and open_nodes[-1]["depth"] >= node["depth"]:
                close()
            open_nodes.append(node | {"leaves": 0, "saved": 0, "children": 0})
        yield _batch(done, SUMS)
        done.clear()
    while open_nodes:
        close()
    yield _batch(done, SUMS)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key of a partition sorted by key and first id."""
    last, digest = None, None
    for batch in batches:
        done = []
        for key, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if key != last:
                if digest:
                    done.append((last, digest.hexdigest()))
                last, digest = key, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield _batch(done, "key binary, ends_sha256 string")
    if digest:
        yield _batch([(last, digest.hexdigest())], "key binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all beginnings that conversations share.

    ``turns`` holds ``conv_id``, ``turn`` (null first), ``role`` and ``text``
    (null: empty).  Turns that share a number stay in an order that depends on
    their content alone, so repeated rows are repeated turns.  The ids in
    ``conversations`` take part even without turns; null ids take none.

    A node is a distinct sequence of first turns, the root that of none; its
    members are the conversations that begin with it.  Returns for each node
    ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes of its subtree),
    ``saved_tokens`` (bytes of text that needn't be repeated in its subtree)
    and ``ends_sha256`` (of the ids of members that end there, ascending).
    Without conversations there are no nodes.

    Shards are runs of ids.  Nodes of different shards meet by a digest of
    their turns; only digests and sizes are shuffled, and a beginning that
    many conversations share is one row for each shard.  The digests of one
    conversation must fit a task.
    """
    folder = work_dir(turns.sparkSession, "prefix-tree")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(),
                                allowMissingColumns=True)
    rows = store(rows.where("conv_id IS NOT NULL"), folder, "turns")
    ordered = rows.repartitionByRange(parallelism(rows.sparkSession), "conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "digest")
    local = store(ordered.mapInArrow(_shards, NODES), folder, "nodes")

    whole = local.groupBy("key").agg(F.min("first_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
                                     F.sum("n_ends").alias("n_ends"))
    known = local.select("shard", "number", "depth", "key", "first_id", "n_bytes").join(whole, "key")
    sums = known.repartition("shard").sortWithinPartitions("shard", "number").mapInArrow(_subtrees, SUMS)
    nodes = sums.groupBy("key", "depth", "conv_id", "n_convs").agg(
        F.max("parent_id").alias("parent_conv_id"), F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = local.where("ends IS NOT NULL").select("key", "first_end", "ends").repartition("key").sortWithinPartitions(
        "key", "first_end").mapInArrow(_ends, "key binary, ends_sha256 string")
    return nodes.join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
