"""Exact search for the largest inner products, with bounds from a pivot table.

Distances of every query and candidate to a set of pivots are computed once. By
the triangle inequality they bound the distance of a pair from below, and so
its inner product from above. Candidates are scored in the order of that bound,
best first, until no bound left can reach the k-th best score. Nothing is
estimated: the result is that of comparing every pair.

Vectors are stored by their nearest pivot, so those read together are close. Their
common range of distances bounds all of them at once, and queries that can't gain
from them skip them. Queries go to the vectors in parts of bounded size; the
vectors themselves are never copied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinebias.llm.scratch import written

_NONE = np.iinfo(np.int64).min  # the score of a place that is still free
_ROUNDING = 1e-12  # keeps bounds above the true products


def whole_steps(vector: Column, steps: int = 64) -> Column:
    """Each component x as floor(steps * x); null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def _table(lists, width: int) -> np.ndarray:
    """Vectors as rows of a table; missing components are 0."""
    out = np.zeros((len(lists), width), np.int64)
    for i, x in enumerate(lists):
        out[i, :len(x)] = x
    return out


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of every point (rows) to every pivot."""
    out = np.empty((len(points), len(pivots)))
    for i, pivot in enumerate(pivots.astype(float)):
        out[:, i] = np.sqrt(((points - pivot) ** 2).sum(1))
    return out


class Best:
    """The k best points of every query so far, equal scores by smaller id."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int):
        self.queries, self.ids, self.pivots, self.k = queries, ids, pivots, k
        self.places, self.squares = _distances(queries, pivots), (queries.astype(float) ** 2).sum(1)
        self.found, self.scores = np.zeros((len(ids), k), np.int64), np.full((len(ids), k), _NONE)

    def _bounds(self, own: np.ndarray, gaps: np.ndarray, squares) -> np.ndarray:
        """The largest products of queries with points of these squared lengths, at least ``gaps`` away."""
        size = self.squares[own] + squares
        gaps = np.maximum(gaps - _ROUNDING * (np.sqrt(size) + self.places.max(initial=0)), 0)
        return (size - gaps ** 2) / 2 + _ROUNDING * size + 1

    def _keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.found[query], ids]), np.concatenate([self.scores[query], scores])
        if len(ids) > 4 * self.k:
            high = scores >= np.partition(scores, len(scores) - self.k)[len(scores) - self.k]
            ids, scores = ids[high], scores[high]
        top = np.lexsort((ids, ~scores))[:self.k]
        self.found[query], self.scores[query] = ids[top], scores[top]

    def add(self, points: np.ndarray, ids: np.ndarray, at_once: int = 64) -> None:
        """Compare the queries with more points."""
        places, squares = _distances(points, self.pivots), (points.astype(float) ** 2).sum(1)
        apart = np.maximum(self.places - places.max(0), places.min(0) - self.places).max(1, initial=0)
        open_ = np.flatnonzero(self._bounds(slice(None), apart, squares.max()) >= self.scores[:, -1])
        exact = np.abs(self.queries).max(initial=0) * float(np.abs(points).max(initial=0)) * points.shape[1] < 2.0**52
        kind = np.float64 if exact else np.int64  # products of floating-point tables are much faster
        rows = points.astype(kind)
        for at in range(0, len(open_), at_once):
            own = open_[at:at + at_once]
            gaps = np.zeros((len(own), len(points)))
            for i in range(len(self.pivots)):
                np.maximum(gaps, np.abs(self.places[own, i, None] - places[:, i]), out=gaps)
            bounds = self._bounds(own[:, None], gaps, squares)
            first = min(len(points), 4 * self.k)
            leading = np.argpartition(-bounds, first - 1, axis=1)[:, :first]
            for query, some in zip(own, leading):
                some = some[ids[some] != self.ids[query]]
                self._keep(query, ids[some], (rows[some] @ self.queries[query].astype(kind)).astype(np.int64))
            np.put_along_axis(bounds, leading, -np.inf, axis=1)
            left = bounds >= self.scores[own, -1, None]
            everything = self.queries[own].astype(kind) @ rows.T if left.mean() > 0.05 else None
            for i, query in enumerate(own):
                some = np.flatnonzero(left[i] & (ids != self.ids[query]))
                scores = rows[some] @ self.queries[query].astype(kind) if everything is None else everything[i, some]
                high = scores >= self.scores[query, -1]
                self._keep(query, ids[some[high]], scores[high].astype(np.int64))


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, pivots: int = 8, block: int = 1 << 13) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best vectors for each query but itself.

    ``vectors`` has vec_id and ``vector``, whole numbers; ``is_query`` tells which
    rows are queries. Equal scores are ordered by vec_id. Rows with a null vec_id or
    vector take no part. If an id repeats, its smallest vector counts. Where
    lengths differ, missing components are 0. Queries without another vector
    return no row. Vectors whose products could exceed a 64-bit integer are an
    error. ``block`` queries are compared with as many vectors at once.
    """
    spark = vectors.sparkSession
    rows = written(vectors.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    width, high, low = rows.agg(F.max(F.size("vector")), F.max(F.array_max("vector")), F.min(F.array_min("vector"))).first()
    width = max(width or 0, 1)
    if width * max(high or 0, -(low or 0)) ** 2 >= 1 << 62:
        raise ValueError("vectors are too large for exact products")
    places = _table([r.vector for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()], width)

    @F.pandas_udf("int")
    def nearest(vector: pd.Series) -> pd.Series:
        return pd.Series(_distances(_table(vector, width), places).argmin(1), dtype="int32")

    near = written(rows.withColumn("pivot", nearest("vector")).repartitionByRange("pivot", "vec_id").sortWithinPartitions("pivot").drop("pivot"), "by-pivot")

    def compared(ids: list[int], queries: np.ndarray) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(queries, np.array(ids, np.int64), places, k)
            for batch in batches:
                for at in range(0, batch.num_rows, block):
                    part = batch.slice(at, block)
                    best.add(_table(part.column(1).to_numpy(zero_copy_only=False), width), part.column(0).to_numpy())
            query, rank = np.nonzero(best.scores != _NONE)
            yield pa.record_batch([pa.array(best.ids[query]), pa.array(best.found[query, rank]), pa.array(best.scores[query, rank])], ["query_id", "vec_id", "score"])

        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found = near.mapInArrow(run, "query_id LONG, vec_id LONG, score LONG").withColumn("rank", F.row_number().over(order))
        return written(found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"), "best")

    out, ids, queries = spark.createDataFrame([], "query_id LONG, rank INT, vec_id LONG, score LONG"), [], []
    for row in near.where(is_query).toLocalIterator():
        ids.append(row["vec_id"])
        queries.append(row["vector"])
        if len(ids) == block:
            out, ids, queries = out.unionByName(compared(ids, _table(queries, width))), [], []
    return out.unionByName(compared(ids, _table(queries, width))) if ids else out


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", whole_steps(F.col("embedding")).alias("vector"))
    return top_products(vectors, F.col("vec_id") % 20 == 0)
