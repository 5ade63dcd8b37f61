"""Exact search for the highest inner products, by cover trees over queries and data together.

A small sample yields centres that are far from one another; every vector belongs to the cell of its nearest
centre. Queries first search their own cell. The worst k-th score that a cell's queries then have rules out
every other cell whose covering radius can't bring a higher one, and the queries search the rest.

Within a pair of blocks both sides form cover trees: nodes with a centre and a radius that covers all their
vectors. A pair of nodes is passed over when even ``q.x + |q| rx + |x| rq + rq rx``, for centres q and x and
radii rq and rx, is below the worst k-th score in the query node. Components are integers, so scores are
exact: in doubles up to 2**53, beyond in Python's integers, cut off at the largest long.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskscope.llm.blocks import small_batches
from riskscope.session import checkpoint_dir

SAMPLE = 2048
CELLS = 64
LEAF = 256
FANOUT = 8
EXACT = 2.0**53
SCORES = "query_id long, vec_id long, score long"


def spread_centres(points: np.ndarray, most: int, until: float = 0.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Points picked each as far as possible from those before: their rows, every point's nearest, the radius."""
    picked, nearest = [0], np.zeros(len(points), np.int64)
    far = np.linalg.norm(points - points[0], axis=1)
    while len(picked) < most and far.max() > until:
        row = int(far.argmax())
        away = np.linalg.norm(points - points[row], axis=1)
        closer = away < far
        nearest[closer], far[closer] = len(picked), away[closer]
        picked.append(row)
    return np.array(picked), nearest, float(far.max())


@dataclass
class Node:
    """Vectors within ``radius`` of ``centre``; children halve the radius or split into ``FANOUT`` parts."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    @classmethod
    def over(cls, points: np.ndarray) -> Node:
        root = cls.around(points, np.arange(len(points)))
        open_ = [root]
        while open_:
            node = open_.pop()
            if len(node.rows) <= LEAF or node.radius == 0:
                continue
            _, nearest, _ = spread_centres(points[node.rows], FANOUT, node.radius / 2)
            node.children = [cls.around(points, node.rows[nearest == n]) for n in range(nearest.max() + 1)]
            open_ += node.children
        return root

    @classmethod
    def around(cls, points: np.ndarray, rows: np.ndarray) -> Node:
        centre = points[rows].mean(0)
        return cls(rows, centre, float(np.linalg.norm(points[rows] - centre, axis=1).max()))

    def bound(self, other: Node) -> float:
        """No inner product between both nodes is higher."""
        mine, theirs = np.linalg.norm(self.centre), np.linalg.norm(other.centre)
        top = float(self.centre @ other.centre) + mine * other.radius + theirs * self.radius + self.radius * other.radius
        return top + 1e-9 * (mine + self.radius) * (theirs + other.radius) + 1e-6


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a).dot(whole(b).T), -(2**63), 2**63 - 1).astype(np.int64)


def search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every query its k best points, itself left out: (query row, id, score)."""
    lowest = np.iinfo(np.int64).min
    scores = np.full((len(queries), k), lowest)
    best = np.full((len(queries), k), -1)
    filled = np.zeros((len(queries), k), bool)
    pairs = [(Node.over(queries), Node.over(points))]
    while pairs:
        left, right = pairs.pop()
        rows = left.rows
        if filled[rows, -1].all() and left.bound(right) < scores[rows, -1].min():
            continue
        if right.children and (right.radius >= left.radius or not left.children):
            pairs += sorted(((left, child) for child in right.children), key=lambda pair: pair[0].bound(pair[1]))  # the best comes next
        elif left.children:
            pairs += [(child, right) for child in left.children]
        else:
            found = products(queries[rows], points[right.rows])
            other = query_ids[rows][:, None] != ids[right.rows][None, :]
            useful = (other & ((found >= scores[rows, -1:]) | ~filled[rows, -1:])).any(0)
            found, other = found[:, useful], other[:, useful]
            found = np.hstack([scores[rows], found])
            names = np.hstack([best[rows], np.broadcast_to(ids[right.rows][useful], other.shape)])
            valid = np.hstack([filled[rows], other])
            order = np.lexsort((names, -1 - found, ~valid), axis=1)[:, :k]  # -1 - x can't overflow
            scores[rows], best[rows], filled[rows] = (np.take_along_axis(x, order, 1) for x in (found, names, valid))
    at = np.nonzero(filled)
    return at[0], best[at], scores[at]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(sizes), max(1, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _nearest(centres: np.ndarray):
    def cells(vectors: pa.Array) -> pa.Array:
        x = _matrix(pa.chunked_array([vectors]))
        width = max(x.shape[1], centres.shape[1])
        x, c = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (x, centres))
        away = np.sqrt(np.maximum((x**2).sum(1)[:, None] - 2 * x @ c.T + (c**2).sum(1), 0))
        cell = away.argmin(1)
        rows = [{"cell": int(n), "away": float(np.linalg.norm(row - c[n]))} for n, row in zip(cell, x)]
        return pa.array(rows, pa.struct([("cell", pa.int64()), ("away", pa.float64())]))

    return F.arrow_udf(cells, "cell long, away double")


def _search_blocks(data: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search each block of data for the queries sent to it."""

    def searched(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        points, wanted = _matrix(left["vector"]), _matrix(right["vector"])
        width = max(points.shape[1], wanted.shape[1])
        points, wanted = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (points, wanted))
        query_ids = right["vec_id"].to_numpy()
        row, ids, scores = search(wanted, query_ids, points, left["vec_id"].to_numpy(), k)
        return pa.table({"query_id": query_ids[row], "vec_id": ids, "score": scores})

    keys = ["cell", "part", "share"]
    return data.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(searched, SCORES)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query its ``k`` highest scores: (query_id, rank, vec_id, score), ties to the smaller vec_id.

    Both inputs have a unique vec_id and ``vector``, an array of doubles with whole values. A query's own vec_id
    is no candidate for it. Vectors that are null, empty or hold null, NaN or infinite components, and rows
    without vec_id, take no part; a shorter vector counts as filled up with zeros. Fewer than ``k`` candidates
    give fewer rows.
    """
    small_batches(vectors.sparkSession)
    checkpoint_dir(vectors.sparkSession)
    limit = F.lit(float("inf"))
    sound = "vec_id is not null and size(vector) > 0"
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < limit) & ~F.isnan(x))
    vectors, queries = (t.where(sound).where(finite).select(F.col("vec_id").cast("long"), "vector") for t in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    points = _matrix(sample["vector"])
    centres = points[spread_centres(points, CELLS)[0]]
    cell = _nearest(centres)("vector").alias("at")
    placed, asked = (t.select("*", cell).select("vec_id", "vector", "at.*").checkpoint() for t in (vectors, queries))

    sizes = {r.cell: r for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
    groups = {r.cell: r for r in asked.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
    total, many = (sum(r.n for r in cells.values()) for cells in (sizes, groups))
    block = min(max(1024, total // 4096), 250_000)
    shares = -(-many // 8192) or 1
    parts = {c: -(-r.n // block) for c, r in sizes.items()}

    spark = vectors.sparkSession
    count = F.broadcast(spark.createDataFrame(list(parts.items()), "cell long, parts long"))
    share = F.pmod(F.xxhash64("vec_id"), F.lit(shares))
    data = placed.join(count, "cell").withColumn("part", F.pmod(F.hash("vec_id"), F.col("parts")))
    data = data.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)).cast("array<long>"))).select("cell", "part", "share", "vec_id", "vector")

    def sent(routes: list[tuple[int, int, int]]) -> DataFrame:
        """Queries of a cell on their way to all parts of another."""
        table = F.broadcast(spark.createDataFrame(routes, "home long, cell long, parts long"))  # at most CELLS squared
        way = asked.withColumnRenamed("cell", "home").join(table, "home")
        return way.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumn("share", share).select(*(F.col(c).alias(c) for c in ("cell", "part", "share", "vec_id", "vector")))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = _search_blocks(data, sent([(c, c, parts[c]) for c in groups if c in parts]), k)
    first = first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).checkpoint()
    full = first.where(F.col("rank") == k).join(asked.select(F.col("vec_id").alias("query_id"), "cell"), "query_id")
    worst = {r.cell: r.worst for r in full.groupBy("cell").agg(F.min("score").alias("worst"), F.count("*").alias("n")).collect() if r.n == groups[r.cell].n}
    routes = []
    for home in groups:
        group = Node(np.zeros(0), centres[home], groups[home].radius)
        for other in parts:
            if other != home and not group.bound(Node(np.zeros(0), centres[other], sizes[other].radius)) < worst.get(home, -np.inf):
                routes.append((home, other, parts[other]))
    found = first.drop("rank")
    if routes:
        found = found.unionByName(_search_blocks(data, sent(routes), k))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one, in steps of 1/1024."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    steps = F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), None).otherwise(F.floor(x.cast("double") * 1024)).cast("double"))
    vectors = rows.select("vec_id", steps.alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))
