"""Exact top-k search by inner product with vector approximations.

Every vector also has an approximation: a grid cell, one byte per component.  A
search scans the cells, which bound each score from above, and then reads exact
vectors from the highest bound down until the k-th best score found is certain.
The bounds only save work; scores and results are exact.

Queries and vectors meet in blocks.  A task keeps the best k of each of its
queries, so its output doesn't grow with the vectors that it has seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import stored

BLOCK = 4096  # vectors in a block
QUERY_BLOCK = 512
CHUNK = 20_000  # exact scores computed at once

BLOCK_SCHEMA = "dims int, ids binary, low binary, step binary, cells binary, exact binary"


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null for a vector that is null or has a component that is null or not finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _first_copies(exact: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Rows by id, without those that ``most`` equal vectors with smaller ids always outrank."""
    if not exact.shape[1]:
        return np.argsort(ids, kind="stable")[:most]
    order = np.lexsort((ids, *exact.T))
    same = np.ones(len(order), bool)
    same[0] = False
    same[1:] = (exact[order[1:]] == exact[order[:-1]]).all(axis=1)
    at = np.arange(len(order))
    nth = at - np.maximum.accumulate(np.where(same, 0, at))
    kept = order[nth < most]
    return kept[np.argsort(ids[kept], kind="stable")]


def blocks(vectors: DataFrame, size: int, copies: int | None = None) -> DataFrame:
    """Pack (vec_id, x) into blocks of vectors of equal length, with their cells.

    Only the first ``copies`` of equal vectors in a block are kept, if given.
    """

    def packed(dims: int, ids: np.ndarray, exact: np.ndarray) -> pa.RecordBatch:
        if copies:
            kept = _first_copies(exact, ids, copies)
            ids, exact = ids[kept], exact[kept]
        low = exact.min(axis=0).astype(np.float64)
        step = np.maximum((exact.max(axis=0) - low) / 255, 1e-9)
        cells = np.clip(np.rint((exact - low) / step), 0, 255).astype(np.uint8)
        values = [ids.tobytes(), low.tobytes(), step.tobytes(), cells.tobytes(), exact.tobytes()]
        return pa.RecordBatch.from_arrays(
            [pa.array([dims], pa.int32()), *(pa.array([v], pa.binary()) for v in values)],
            ["dims", "ids", "low", "step", "cells", "exact"],
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            x, ids = batch["x"], batch["vec_id"].to_numpy()
            starts = x.offsets.to_numpy()
            lengths, values = np.diff(starts), x.flatten().to_numpy()
            starts = starts - starts[0]
            for dims in map(int, np.unique(lengths)):
                rows = np.flatnonzero(lengths == dims)
                exact = values[starts[rows][:, None] + np.arange(dims)]
                parts = waiting.setdefault(dims, [])
                parts.append((ids[rows], exact))
                while sum(len(i) for i, _ in parts) >= size:
                    all_ids, all_exact = np.concatenate([i for i, _ in parts]), np.concatenate([e for _, e in parts])
                    yield packed(dims, all_ids[:size], all_exact[:size])
                    parts[:] = [(all_ids[size:], all_exact[size:])]
        for dims, parts in waiting.items():
            ids = np.concatenate([i for i, _ in parts])
            if len(ids):
                yield packed(dims, ids, np.concatenate([e for _, e in parts]))

    return vectors.select("vec_id", "x").mapInArrow(pack, BLOCK_SCHEMA)


class Best:
    """The best k of each query in a block of queries, over the blocks of vectors seen so far."""

    def __init__(self, ids: np.ndarray, exact: np.ndarray, k: int):
        self.ids, self.exact, self.k = ids, exact, k
        self.floats = exact.astype(np.float64)
        # Per query: scores and ids, best first; a missing result has the lowest score.
        self.scores = np.full((len(ids), k), np.iinfo(np.int64).min)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def bounds(self, low: np.ndarray, step: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """No exact score of (query, vector) is above its bound."""
        weights = self.floats * step
        middle = weights.astype(np.float32) @ cells.astype(np.float32).T
        slack = np.abs(weights).sum(axis=1) * (0.5 + 255 * 1e-4) + np.abs(self.floats) @ np.abs(low) * 1e-9 + 1
        return middle + (self.floats @ low + slack)[:, None]

    def add(self, query: np.ndarray, vector: np.ndarray, ids: np.ndarray, exact: np.ndarray) -> None:
        """Score pairs of a query and a vector exactly and keep the best."""
        for at in range(0, len(query), CHUNK):
            q, v = query[at : at + CHUNK], vector[at : at + CHUNK]
            other = self.ids[q] != ids[v]
            q, v = q[other], v[other]
            scores = np.einsum("ij,ij->i", self.exact[q], exact[v])
            touched = np.unique(q)
            q = np.concatenate([q, np.repeat(touched, self.k)])
            scores = np.concatenate([scores, self.scores[touched].reshape(-1)])
            found = np.concatenate([ids[v], self.found[touched].reshape(-1)])
            order = np.lexsort((found, ~scores, q))
            q, scores, found = q[order], scores[order], found[order]
            starts = np.searchsorted(q, touched)[:, None] + np.arange(self.k)
            self.scores[touched], self.found[touched] = scores[starts], found[starts]

    def search(self, ids: np.ndarray, low: np.ndarray, step: np.ndarray, cells: np.ndarray, exact: np.ndarray) -> None:
        bound = self.bounds(low, step, cells)
        first = min(len(ids), self.k + 1)
        top = np.argpartition(-bound, first - 1, axis=1)[:, :first]
        rows = np.arange(len(self.ids))[:, None]
        certain = self.scores[:, -1].astype(np.float64)[:, None]
        promising = bound[rows, top] >= certain
        self.add(np.nonzero(promising)[0], top[promising], ids, exact)
        # What remains is read only where its bound reaches the k-th score so far.
        bound[rows, top] = -np.inf
        self.add(*np.nonzero(bound >= np.maximum(self.scores[:, -1].astype(np.float64), -1e300)[:, None]), ids, exact)

    def rows(self) -> pa.RecordBatch:
        real = self.found != np.iinfo(np.int64).max
        values = [np.repeat(self.ids, self.k).reshape(real.shape)[real], self.found[real], self.scores[real]]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` highest inner products.

    Both tables have vec_id and x, an array of whole numbers; rows with a null in
    either take no part.  A query is compared with the vectors of its own length,
    except those with its own id.  Rows that repeat a vec_id count once, with the
    smallest of their vectors.  Ties go to the smaller vec_id.
    """

    def distinct(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("vec_id").isNotNull() & F.col("x").isNotNull()).groupBy("vec_id").agg(F.min("x").alias("x"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, Best] = {}
        for batch in batches:
            for row in batch.to_pylist():
                dims = row["dims"]
                if row["q_ids"] not in best:
                    ids = np.frombuffer(row["q_ids"], np.int64)
                    best[row["q_ids"]] = Best(ids, np.frombuffer(row["q_exact"], np.int64).reshape(len(ids), dims), k)
                ids = np.frombuffer(row["ids"], np.int64)
                best[row["q_ids"]].search(
                    ids,
                    np.frombuffer(row["low"]),
                    np.frombuffer(row["step"]),
                    np.frombuffer(row["cells"], np.uint8).reshape(len(ids), dims),
                    np.frombuffer(row["exact"], np.int64).reshape(len(ids), dims),
                )
        for found in best.values():
            yield found.rows()

    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    asked = stored(blocks(distinct(queries), QUERY_BLOCK)).select(F.col("dims").alias("q_dims"), F.col("ids").alias("q_ids"), F.col("exact").alias("q_exact"))
    data = stored(blocks(distinct(vectors), BLOCK, copies=k + 1))
    pairs = data.repartition(tasks).hint("shuffle_replicate_nl").join(asked, F.col("dims") == F.col("q_dims"))
    found = pairs.drop("q_dims").mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
