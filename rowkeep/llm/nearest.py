"""Exact top-k search by inner product over KD-trees.

Vectors are dealt into shards of bounded size. Each shard is a KD-tree: halved at the
median of its widest dimension until the leaves are small, with a tight bounding box for
each leaf. A query visits the leaves by their bound, the best first, and stops where no
leaf can still beat its k-th score, which it carries from one shard to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rowkeep.sources.outputs import materialize, run_dir

SHARD_VECTORS = 8192
LEAF_VECTORS = 128
QUERIES_AT_ONCE = 4096
SCALE = 256
# Below every score: the place of a neighbour not found yet.
NONE = -(2**63 - 1)


def _leaves(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers of each leaf, by median splits of the widest dimension."""
    if len(rows) <= LEAF_VECTORS:
        yield rows
        return
    own = points[rows]
    widest = (own.max(axis=0) - own.min(axis=0)).argmax()
    order = np.argpartition(own[:, widest], len(rows) // 2)
    yield from _leaves(points, rows[order[: len(rows) // 2]])
    yield from _leaves(points, rows[order[len(rows) // 2 :]])


def build_trees(vectors: DataFrame, shards: int) -> DataFrame:
    """One row per shard: its size and dimensions, ids and vectors in leaf order, leaf ends.

    Vectors of different lengths get trees of their own.
    """

    def build(key: tuple, table: pa.Table) -> pa.Table:
        flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        points = flat.reshape(table.num_rows, -1)
        leaves = list(_leaves(points, np.arange(len(points))))
        order = np.concatenate(leaves)
        ids = table.column("vec_id").to_numpy()[order]
        row = {"dimensions": points.shape[1], "ids": ids.astype("<i8").tobytes(), "points": points[order].astype("<i8").tobytes(), "ends": np.cumsum([len(x) for x in leaves]).astype("<i4").tobytes()}
        return pa.Table.from_pylist([row])

    dealt = vectors.withColumns({"dimensions": F.size("vector"), "shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards))})
    return dealt.groupBy("dimensions", "shard").applyInArrow(build, "dimensions long, ids binary, points binary, ends binary")


class _Vectors:
    """Integer vectors, also as floats, with the largest magnitude in each."""

    def __init__(self, ids: np.ndarray, exact: np.ndarray):
        self.ids, self.exact, self.rounded = ids, exact, exact.astype(float)
        self.reach = np.abs(self.rounded).max(axis=1)

    def part(self, rows: np.ndarray | slice) -> _Vectors:
        part = object.__new__(_Vectors)
        part.ids, part.exact, part.rounded, part.reach = self.ids[rows], self.exact[rows], self.rounded[rows], self.reach[rows]
        return part

    def products(self, other: _Vectors) -> np.ndarray:
        """Exact inner products; what 64 bits do not hold becomes the nearest value they do."""
        reach = self.reach.max() * other.reach.max() * self.exact.shape[1]
        if reach < 2**53:
            return (self.rounded @ other.rounded.T).astype(np.int64)
        if reach < 2**62:
            return self.exact @ other.exact.T
        return np.clip(self.exact.astype(object) @ other.exact.T.astype(object), NONE + 1, 2**63 - 1).astype(np.int64)


class _Best:
    """The k best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, queries: _Vectors, k: int):
        self.queries = queries
        self.scores = np.full((len(queries.ids), k), NONE)
        self.ids = np.full((len(queries.ids), k), np.iinfo(np.int64).max)

    def visit(self, tree: _Vectors, ends: np.ndarray) -> None:
        starts = np.concatenate([[0], ends[:-1]])
        low, high = np.minimum.reduceat(tree.rounded, starts), np.maximum.reduceat(tree.rounded, starts)
        asked = self.queries.rounded
        bounds = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
        # Room for rounding, so that no bound lies below a score it stands for.
        slack = np.abs(asked).sum(axis=1, keepdims=True) * tree.reach.max() * (asked.shape[1] + 4) * 2.0**-52
        bounds = np.maximum(bounds + slack, NONE)
        order = np.argsort(-bounds, axis=1)
        active = np.arange(len(asked))
        for step in range(len(ends)):
            leaf = order[active, step]
            hopeful = bounds[active, leaf] >= self.scores[active, -1]
            active, leaf = active[hopeful], leaf[hopeful]
            if not len(active):
                return
            by_leaf = np.argsort(leaf, kind="stable")
            for own in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
                at = leaf[own[0]]
                self._merge(active[own], tree.part(slice(starts[at], ends[at])))

    def _merge(self, rows: np.ndarray, leaf: _Vectors) -> None:
        asked = self.queries.part(rows)
        scores = asked.products(leaf)
        scores[asked.ids[:, None] == leaf.ids] = NONE
        better = (scores >= self.scores[rows, -1:]).any(axis=1)
        rows, scores = rows[better], scores[better]
        k = self.scores.shape[1]
        all_scores = np.hstack([self.scores[rows], scores])
        all_ids = np.hstack([self.ids[rows], np.broadcast_to(leaf.ids, scores.shape)])
        best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        self.scores[rows] = np.take_along_axis(all_scores, best, 1)
        self.ids[rows] = np.take_along_axis(all_ids, best, 1)


def _search(trees: DataFrame, block: DataFrame, k: int, path: str) -> None:
    """Add the k best of each query of a bounded block, within each task's trees, to ``path``."""
    by_length: dict[int, list] = {}
    for row in block.collect():
        by_length.setdefault(len(row["vector"]), []).append(row)
    queries = {n: (np.array([r["vec_id"] for r in own], np.int64), np.array([r["vector"] for r in own], np.int64)) for n, own in by_length.items()}
    shared = trees.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {n: _Best(_Vectors(*own), k) for n, own in shared.value.items()}
        for batch in batches:
            for tree in batch.to_pylist():
                n = tree["dimensions"]
                if n in best:
                    points = np.frombuffer(tree["points"], "<i8").reshape(-1, n)
                    best[n].visit(_Vectors(np.frombuffer(tree["ids"], "<i8"), points), np.frombuffer(tree["ends"], "<i4"))
        for found in best.values():
            there = found.scores > NONE
            query = np.repeat(found.queries.ids, there.sum(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(found.ids[there]), pa.array(found.scores[there])], names=["query_id", "vec_id", "score"])

    trees.mapInArrow(run, "query_id long, vec_id long, score long").write.mode("append").parquet(path)
    shared.destroy()


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = SCALE) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    Both inputs have vec_id and embedding; components become floor(scale * x). Vectors
    that are null or empty, or hold a null or non-finite component, take no part, nor do
    null ids. Rows that share a vec_id count once, with the greatest of their vectors.
    Returns query_id, rank (from 1), vec_id and score. Ties go to the smaller vec_id; a
    query with fewer than k others gets them all. Scores are exact within 64 bits, and
    beyond them the nearest 64-bit integer.

    Queries are searched in blocks, so the memory they take doesn't grow with their number.
    """
    spark = vectors.sparkSession

    def whole(df: DataFrame) -> DataFrame:
        number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
        usable = df.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", number))
        scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
        return usable.groupBy("vec_id").agg(F.max(scaled).alias("vector"))

    candidates = whole(vectors)
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    trees = materialize(spark, build_trees(candidates, shards), "kd-trees")
    asked = materialize(spark, whole(queries), "kd-queries")
    blocks = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    found = run_dir(spark, "kd-found")
    for i in range(blocks):
        _search(trees, asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i), k, found)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return spark.read.parquet(found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
