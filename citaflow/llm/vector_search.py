"""Exact nearest vectors by inner product, joined within Voronoi cells."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citaflow.llm.storage import clusters, hashed_sample, store, work_dir

TOP = 5
# Queries of one group, held by the task that solves it, and about how many
# vectors meet such a group in one task.
GROUP_QUERIES, GROUP_VECTORS = 8192, 16_384
# Pivots are this many vectors, drawn by a hash of their id.
PIVOTS = 64
# Integers up to here are exact as doubles.
EXACT = 2.0 ** 53


def whole_components(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``values``: floor(``scale`` * x) of each component; rows
    with a null or non-finite component, without any, or without an id are left
    out."""
    x = F.col("embedding")
    sound = x.isNotNull() & (F.size(x) > 0) & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.where("vec_id IS NOT NULL").where(sound).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("values"))


def _matrix(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact while they fit 64 bits."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def nearest(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, top: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query row, the places of its best vectors, itself left out;
    ties go to the smaller id, and of rows that share an id the best counts."""
    for row, query in enumerate(own.tolist()):
        others = np.flatnonzero(ids != query)
        line, width = scores[row][others], top
        while True:
            whole = len(line) <= 4 * width
            places = others if whole else others[line >= np.partition(line, -width)[-width]]
            places = places[np.lexsort((ids[places], -scores[row][places]))]
            places = places[np.sort(np.unique(ids[places], return_index=True)[1])]
            if whole or len(places) >= top:
                break
            width *= 4
        yield row, places[:top]


def _solve(top: int):
    """The best vectors of each query within one share of its group's data."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in clusters(batches, ["team", "share"]):
            is_query = group.column("is_query").to_numpy()
            asked = group.filter(pa.array(is_query))
            data = group.filter(pa.array(~is_query))
            if not asked.num_rows or not data.num_rows:
                continue
            ids, own = data.column("vec_id").to_numpy(), asked.column("vec_id").to_numpy()
            vectors = _matrix(data.column("values"))
            for first in range(0, len(own), 128):
                part, found = slice(first, first + 128), []
                scores = products(_matrix(asked.column("values").slice(first, 128)), vectors)
                for row, places in nearest(scores, ids, own[part], top):
                    found += [(own[first + row], ids[p], scores[row, p]) for p in places]
                columns = np.array(found, np.int64).reshape(-1, 3)
                yield pa.record_batch([pa.array(columns[:, k]) for k in range(3)], ["query_id", "vec_id", "score"])
    return run


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and matrix of the vectors of each length in a batch."""
    lengths = np.diff(column.offsets.to_numpy())
    for n in np.unique(lengths):
        places = np.flatnonzero(lengths == n)
        yield places, _matrix(column.take(pa.array(places)))


@dataclass
class Cells:
    """Voronoi cells around pivots, numbered through all vector lengths.

    ``known`` and ``ids`` are vectors that tell which score a query surely
    reaches.  Vectors of a length without pivots share one cell, whose number
    is the negative length.
    """

    pivots: dict[int, np.ndarray]
    known: dict[int, np.ndarray]
    ids: dict[int, np.ndarray]

    @classmethod
    def around(cls, sample: list, count: int) -> "Cells":
        """Cells of a sample (``vec_id``, ``values``), its first ``count`` rows as pivots."""
        lengths = {len(r["values"]) for r in sample[:count]}
        ordered = {n: sorted((r for r in sample if len(r["values"]) == n), key=lambda r: r.vec_id) for n in lengths}
        return cls({n: np.unique([r["values"] for r in sample[:count] if len(r["values"]) == n], axis=0)
                    for n in lengths},
                   {n: np.array([r["values"] for r in rows]) for n, rows in ordered.items()},
                   {n: np.array([r.vec_id for r in rows]) for n, rows in ordered.items()})

    def first(self, length: int) -> int:
        return sum(len(p) for n, p in self.pivots.items() if n < length)

    def pivot(self, cell: int, length: int) -> np.ndarray:
        return self.pivots[length][cell - self.first(length)]

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's cell and distance from its pivot."""
        length = vectors.shape[1]
        if length not in self.pivots:
            return np.full(len(vectors), -length), np.full(len(vectors), np.inf)
        away = np.stack([((vectors - p) ** 2).sum(1) for p in self.pivots[length]], axis=1)
        nearest_pivot = away.argmin(1)
        return self.first(length) + nearest_pivot, np.sqrt(away[np.arange(len(vectors)), nearest_pivot])

    def floors(self, queries: np.ndarray, own: np.ndarray, top: int) -> np.ndarray:
        """The score that ``top`` other vectors surely reach for each query."""
        ids = self.ids.get(queries.shape[1])
        if ids is None:
            return np.full(len(queries), -np.inf)
        names, runs = np.unique(ids, return_index=True)
        reached = np.maximum.reduceat(queries @ self.known[queries.shape[1]].T, runs, axis=1)
        reached[own[:, None] == names[None, :]] = -np.inf
        return np.sort(reached, axis=1)[:, -top] if len(names) >= top else np.full(len(queries), -np.inf)


def _placed(cells: Cells, top: int | None = None):
    """Adds each vector's ``cell`` and distance ``away`` from its pivot, and
    with ``top`` the score that a query surely reaches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("vec_id").to_numpy()
            cell, away, floor = np.zeros(len(own), np.int64), np.zeros(len(own)), np.full(len(own), -np.inf)
            for places, vectors in _by_length(batch.column("values")):
                cell[places], away[places] = cells.place(vectors)
                if top:
                    floor[places] = cells.floors(vectors, own[places], top)
            yield pa.record_batch([batch.column("vec_id"), batch.column("values"), pa.array(cell), pa.array(away),
                                   pa.array(floor)], ["vec_id", "values", "cell", "away", "floor"])
    return run


def _reachable(asked, data, cells: Cells) -> bool:
    """Whether a vector of a data cell may score what a query cell's queries
    surely reach, by the pivots and radii of both."""
    if asked.length != data.length:
        return False
    if asked.cell < 0:
        return True
    p, d = cells.pivot(asked.cell, asked.length), cells.pivot(data.cell, data.length)
    bound = p @ d + np.linalg.norm(p) * data.away + np.linalg.norm(d) * asked.away + asked.away * data.away
    return bound + abs(bound) * 1e-9 + 1e-6 >= asked.floor


def _teams(asked: list, cells: Cells) -> list[tuple[list, int]]:
    """Query cells that are solved together, and into how many parts they are
    cut.  Neighbouring cells join up to ``GROUP_QUERIES`` queries, since a
    vector is sent once to all of them."""
    teams: list[tuple[list, int]] = []
    left = sorted(asked, key=lambda c: (c.length, c.cell))
    while left:
        team = [left.pop(0)]
        size = team[0].rows
        while team[0].cell >= 0:
            near = [c for c in left if c.length == team[0].length and size + c.rows <= GROUP_QUERIES]
            if not near:
                break
            centre = cells.pivot(team[0].cell, team[0].length)
            chosen = min(near, key=lambda c: float(((cells.pivot(c.cell, c.length) - centre) ** 2).sum()))
            left.remove(chosen)
            team.append(chosen)
            size += chosen.rows
        teams.append((team, -(-size // GROUP_QUERIES)))
    return teams


def _wanted(teams: list[tuple[list, int]], reach: dict[int, set[int]], cells: Cells):
    """Adds the teams that may want each vector: those with a query cell that
    its own cell can reach and that the vector itself can reach as well."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own_cell = batch.column("cell").to_numpy()
            wanted = np.zeros((batch.num_rows, len(teams)), bool)
            for places, vectors in _by_length(batch.column("values")):
                sizes = np.linalg.norm(vectors, axis=1)
                for number, (team, _) in enumerate(teams):
                    for c in team:
                        if c.length != vectors.shape[1]:
                            continue
                        near = np.isin(own_cell[places], list(reach[c.cell])) & ~wanted[places, number]
                        if c.cell >= 0 and near.any():
                            bound = vectors @ cells.pivot(c.cell, c.length) + c.away * sizes
                            near &= bound + np.abs(bound) * 1e-9 + 1e-6 >= c.floor
                        wanted[places[near], number] = True
            offsets = np.concatenate([[0], np.cumsum(wanted.sum(1))]).astype(np.int32)
            yield pa.record_batch([batch.column("vec_id"), batch.column("values"), pa.ListArray.from_arrays(
                pa.array(offsets), pa.array(np.nonzero(wanted)[1].astype(np.int64)))], ["vec_id", "values", "teams"])
    return run


def top_products(queries: DataFrame, vectors: DataFrame, folder: str, top: int = TOP) -> DataFrame:
    """The ``top`` vectors with the highest inner product for every query.

    Both tables hold ``vec_id`` and ``values`` as :func:`whole_components`
    gives them.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id, and a query never finds its own id.
    Where rows share an id, their best score counts, once.
    Vectors only meet queries of the same length.

    Pivots split queries and vectors into Voronoi cells, each summed up by the
    distance of its farthest member.  With query pivot p and radius r, data
    pivot d and radius s, no score exceeds p.d + |p|s + |d|r + rs, and none of
    a single vector v exceeds p.v + r|v|.  Each query surely reaches the score
    of its own best among a sample of vectors, so a vector is only sent where
    both bounds reach the lowest such score of the query cell.  Neighbouring
    query cells form teams that take each vector once; large teams are cut,
    and their vectors are dealt into shares, whose best are merged at the end.
    """
    spark, length = queries.sparkSession, F.size("values").alias("length")
    drawn = hashed_sample(vectors, "vec_id", 16 * PIVOTS).collect()
    cells = Cells.around(drawn, PIVOTS)
    shape = "vec_id long, values array<double>, cell long, away double, floor double"
    asked = store(queries.mapInArrow(_placed(cells, top), shape), folder, "queries")
    data = store(vectors.mapInArrow(_placed(cells), shape), folder, "vectors")
    # At most one row for each pivot, and one for each length that no pivot has.
    query_cells, data_cells = (t.groupBy("cell", length).agg(
        F.max("away").alias("away"), F.min("floor").alias("floor"), F.count("*").alias("rows")).collect()
        for t in (asked, data))
    reach = {q.cell: {d.cell for d in data_cells if _reachable(q, d, cells)} for q in query_cells}
    teams = _teams(query_cells, cells)
    rows_of = {d.cell: d.rows for d in data_cells}
    plan = [(number, c.cell, parts, -(-sum(rows_of[d] for d in set().union(*(reach[c.cell] for c in team)))
                                      // GROUP_VECTORS))
            for number, (team, parts) in enumerate(teams) for c in team]
    plan = spark.createDataFrame(plan, "team long, cell long, parts long, shares long").where("shares > 0")
    shares, parts = F.sequence(F.lit(0), F.col("shares") - 1), F.sequence(F.lit(0), F.col("parts") - 1)
    asked = (asked.join(F.broadcast(plan), "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
             .select("team", "part", F.explode(shares).alias("share"), F.lit(True).alias("is_query"), "vec_id",
                     "values"))
    sent = data.mapInArrow(_wanted(teams, reach, cells), "vec_id long, values array<double>, teams array<long>")
    sent = (sent.select("vec_id", "values", F.explode("teams").alias("team"))
            .join(F.broadcast(plan.drop("cell").distinct()), "team")
            .withColumn("share", F.pmod(F.xxhash64("vec_id", "values"), "shares"))
            .select("team", F.explode(parts).alias("part"), "share", F.lit(False).alias("is_query"), "vec_id",
                    "values"))
    met = asked.unionByName(sent).withColumn("share", F.col("share") * (1 << 32) + F.col("part")).drop("part")
    best = (met.repartition("team", "share").sortWithinPartitions("team", "share")
            .mapInArrow(_solve(top), "query_id long, vec_id long, score long"))
    best = best.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    folder = work_dir(spark, "vector-search")
    vectors = store(whole_components(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")), 256),
                    folder, "whole")
    return top_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, folder)
