"""Exact top-k search by inner product with ball trees.

Vectors are dealt into shards, and every shard gets a ball tree. A block of queries descends a
tree together: a ball with centre ``c`` and radius ``r`` holds no inner product above
``q.c + |q| r``, so queries whose k-th best score is higher leave the branch. The k-th scores carry
over from one shard to the next, which makes later trees cheaper.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardspend.llm.tables import embeddings

SHARD_ROWS = 8192
LANE_SHARDS = 4
QUERY_ROWS = 512
LEAF_ROWS = 128


class Ball(NamedTuple):
    """A run of a shard's rows: bounds, smallest id, and the halves it splits into, if any."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    min_id: int
    halves: tuple["Ball", "Ball"] | None


def build_tree(ids: np.ndarray, points: np.ndarray, order: np.ndarray, start: int, end: int) -> Ball:
    """Ball tree over ``points[order[start:end]]``; reorders ``order`` so that balls are runs."""
    own = points[order[start:end]].astype(float)
    centre = own.mean(0)
    radius = float(np.sqrt(((own - centre) ** 2).sum(1).max()))
    halves = None
    if end - start > LEAF_ROWS:
        far = own[((own - centre) ** 2).sum(1).argmax()]
        other = own[((own - far) ** 2).sum(1).argmax()]
        middle = (end - start) // 2
        order[start:end] = order[start:end][np.argpartition(own @ (far - other), middle)]
        halves = (
            build_tree(ids, points, order, start, start + middle),
            build_tree(ids, points, order, start + middle, end),
        )
    return Ball(start, end, centre, radius, int(ids[order[start:end]].min()), halves)


class BestScores:
    """The k best candidates so far of every query in a block; ties go to smaller ids."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int):
        self.ids, self.points, self.k = ids, points, k
        self.norms = np.sqrt((points.astype(float) ** 2).sum(1))
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def _open(self, rows: np.ndarray, ball: Ball) -> np.ndarray:
        """Upper bounds of the ball's scores, minus infinity where they can't reach the k-th."""
        reach = self.norms[rows]
        bound = self.points[rows] @ ball.centre + reach * ball.radius
        bound += 1e-9 * reach * (np.abs(ball.centre).sum() + ball.radius) + 1e-6
        return np.where(np.floor(bound) >= self.scores[rows, -1], bound, -np.inf)

    def search(self, ids: np.ndarray, points: np.ndarray, ball: Ball, rows: np.ndarray) -> None:
        """Search one ball for the queries ``rows``."""
        rows = rows[self._open(rows, ball) > -np.inf]
        if not len(rows):
            return
        if ball.halves:
            near, far = sorted(ball.halves, key=lambda b: -self._open(rows, b).clip(-1e300).mean())
            self.search(ids, points, near, rows)
            self.search(ids, points, far, rows)
            return
        names = ids[ball.start : ball.end]
        scores = self.points[rows] @ points[ball.start : ball.end].T
        scores = np.where(self.ids[rows, None] == names, -np.inf, scores)
        better = scores.max(1) >= self.scores[rows, -1]
        rows, scores = rows[better], scores[better]
        scores = np.hstack([self.scores[rows], scores])
        names = np.hstack([self.found[rows], np.broadcast_to(names, (len(rows), len(names)))])
        top = np.lexsort((names, -scores), axis=1)[:, : self.k]
        self.scores[rows] = np.take_along_axis(scores, top, 1)
        self.found[rows] = np.take_along_axis(names, top, 1)


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of 64-bit components; as floats where every inner product is exact in them."""
    points = np.array(vectors.tolist(), np.int64).reshape(len(vectors), -1)
    largest = int(np.abs(points).max(initial=0))
    return points.astype(float) if largest**2 * max(points.shape[1], 1) < 2**53 else points.astype(object)


def _search_lane(k: int):
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
        best = BestScores(queries.id.to_numpy(np.int64), _matrix(queries.vector), k)
        for _, shard in candidates.groupby("shard"):
            ids, points = shard.id.to_numpy(np.int64), _matrix(shard.vector)
            order = np.arange(len(ids))
            tree = build_tree(ids, points, order, 0, len(ids))
            best.search(ids[order], points[order], tree, np.arange(len(best.ids)))
        query, place = np.nonzero(best.scores > -np.inf)
        return pd.DataFrame(
            {
                "query_id": best.ids[query],
                "id": best.found[query, place],
                "score": best.scores[query, place].astype(np.int64),
            }
        )

    return search


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query, ranked from 1.

    Both tables hold ``id`` and ``vector``, an array of whole numbers; vectors meet those of their
    own length. A query skips candidates of its own id. Ties go to smaller ids, and queries with
    fewer candidates get all of them. Scores must fit 64 bits. Blocks of queries meet lanes of a
    few shards, so no task holds more than a bounded part of either table.
    """
    lanes = -(-max(candidates.count(), 1) // (SHARD_ROWS * LANE_SHARDS))
    blocks = -(-max(queries.count(), 1) // QUERY_ROWS)

    def draw(n: int, salt: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    size = F.size("vector").alias("size")
    asked = queries.select("id", "vector", size, draw(blocks, "block").alias("block"), every(lanes).alias("lane"))
    held = candidates.select(
        "id",
        "vector",
        size,
        draw(LANE_SHARDS, "shard").alias("shard"),
        draw(lanes, "lane").alias("lane"),
        every(blocks).alias("block"),
    )
    keys = ["size", "lane", "block"]
    found = (
        asked.groupBy(*keys)
        .cogroup(held.groupBy(*keys))
        .applyInPandas(_search_lane(k), "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings of highest inner product for every fiftieth one.

    Components are scaled to whole numbers by ``floor(256 x)``. Vectors that are null or hold a
    null, infinite or undefined component take no part.
    """
    broken = F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    )
    vectors = embeddings(spark, data_dir).where(F.col("embedding").isNotNull() & ~broken)
    scaled = vectors.select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
    )
    top = top_inner_products(scaled.where("id % 50 = 0"), scaled, 5)
    return top.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
