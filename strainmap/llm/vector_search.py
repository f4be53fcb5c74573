"""Exact top-k search by inner product with a pivot-distance index.

Vectors get one more component that gives them all the same length; then the
largest inner products belong to the nearest vectors.  The index keys every vector
by its nearest pivot and its distance to it, and stores runs of the sorted keys as
annuli around the pivots.  A query visits annuli in the order of their lower bound,
|its distance to the pivot - theirs|, and stops when the next bound exceeds its
k-th best distance: by the triangle inequality nothing better lies beyond.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainmap.llm.text_columns import shipped
from strainmap.session import ensure_checkpoint_dir

#: Vectors in an annulus, and queries that visit annuli together.
ANNULUS, TOGETHER = 1024, 1024
#: Distances are compared with this much room for rounding, as a share of the vectors' length.
ROOM = 1e-6


def integer_vectors(rows: DataFrame, key: str, vector: str, scale: int = 1024) -> DataFrame:
    """``id, v`` with v = floor(scale * component); vectors that are null, or hold null or non-finite values, are left out."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(~odd).select(
        F.col(key).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


class Space:
    """Pivots, the common length of all vectors, and how to compute exactly in it."""

    def __init__(self, pivots: list[tuple[int, list[int]]], width: int, square: int, largest: int):
        self.width, self.square = width, square
        # sums below 2**53 are exact in floating point, and much faster
        self.kind = np.float64 if width * largest ** 2 < 2 ** 53 else np.int64
        self.ids = np.array([i for i, _ in pivots], np.int64)
        self.vectors = self.matrix([v for _, v in pivots])
        self.lifted = self.lift(self.vectors)

    def matrix(self, vectors: list) -> np.ndarray:
        """Rows of equal width; shorter vectors are followed by zeros."""
        out = np.zeros((len(vectors), self.width), self.kind)
        for i, v in enumerate(vectors):
            out[i, :len(v)] = v
        return out

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        v = vectors.astype(np.float64)
        return np.column_stack([v, np.sqrt(np.maximum(0, self.square - (v * v).sum(1)))])

    def to_pivots(self, points: np.ndarray) -> np.ndarray:
        squares = (points * points).sum(1)[:, None] + (self.lifted * self.lifted).sum(1) - 2 * points @ self.lifted.T
        return np.sqrt(np.maximum(0, squares))

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        """Queries as points: their extra component is zero."""
        return np.column_stack([vectors.astype(np.float64), np.zeros(len(vectors))])

    def reach(self, vectors: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Distance at which a vector has the given inner product with each query."""
        v = vectors.astype(np.float64)
        return np.sqrt(np.maximum(0, (v * v).sum(1) + self.square - 2 * scores)) + ROOM * (1 + self.square ** 0.5)


def annuli(vectors: DataFrame, space) -> DataFrame:
    """The index: ``pivot, low, high, ids, vectors`` for each run of at most :data:`ANNULUS` vectors."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = space()
        for batch in batches:
            distance = s.to_pivots(s.lift(s.matrix(batch["v"].to_pylist())))
            nearest = distance.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["v"], pa.array(nearest, pa.int32()), pa.array(distance[np.arange(len(nearest)), nearest])],
                ["id", "v", "pivot", "distance"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = space()
        for batch in batches:
            pivot, distance = batch["pivot"].to_numpy(), batch["distance"].to_numpy()
            ids, v = batch["id"].to_numpy(), s.matrix(batch["v"].to_pylist())
            rows = []
            for run in np.split(np.arange(len(pivot)), np.flatnonzero(np.diff(pivot)) + 1):
                for at in range(0, len(run), ANNULUS):
                    one = run[at:at + ANNULUS]
                    rows.append((int(pivot[one[0]]), float(distance[one].min()), float(distance[one].max()),
                                 ids[one].tobytes(), v[one].astype(np.int64).tobytes()))
            for row in rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.float64(), pa.float64(), pa.binary(), pa.binary()),
                                                      strict=True)], ["pivot", "low", "high", "ids", "vectors"])

    keyed = vectors.mapInArrow(assign, "id long, v array<long>, pivot int, distance double")
    return (keyed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
            .mapInArrow(pack, "pivot int, low double, high double, ids binary, vectors binary"))


def best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k entries of each row with the highest scores, ties to smaller ids."""
    order = np.lexsort((ids, -scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    first = np.concatenate([[True], rows[1:] != rows[:-1]])
    place = np.arange(len(rows)) - np.maximum.accumulate(np.where(first, np.arange(len(rows)), 0))
    return rows[place < k], ids[place < k], scores[place < k]


class Visit:
    """Queries on their way through annuli of ascending bounds."""

    def __init__(self, space: Space, ids: bytes, vectors: bytes, k: int):
        self.space, self.k = space, k
        self.ids = np.frombuffer(ids, np.int64)
        self.vectors = np.frombuffer(vectors, np.int64).reshape(len(self.ids), -1).astype(space.kind)
        self.to_pivots = space.to_pivots(space.queries(self.vectors))
        self.rows, self.found, self.scores = (np.array([], np.int64) for _ in range(3))
        self.least = np.full(len(self.ids), -np.inf)  # the k-th best score so far
        self.reach = np.full(len(self.ids), np.inf)

    def annulus(self, pivot: int, low: float, high: float, ids: bytes, vectors: bytes) -> None:
        distance = self.to_pivots[:, pivot]
        near = np.flatnonzero(np.maximum(low - distance, distance - high) <= self.reach)
        if not len(near):
            return
        ids = np.frombuffer(ids, np.int64)
        scores = self.vectors[near] @ np.frombuffer(vectors, np.int64).reshape(len(ids), -1).astype(self.space.kind).T
        row, column = np.nonzero((scores >= self.least[near, None]) & (ids != self.ids[near, None]))
        self.rows, self.found, self.scores = best(
            np.concatenate([self.rows, near[row]]), np.concatenate([self.found, ids[column]]),
            np.concatenate([self.scores, scores[row, column].astype(np.int64)]), self.k)
        full = np.flatnonzero(np.bincount(self.rows, minlength=len(self.ids)) == self.k)
        last = np.searchsorted(self.rows, full, "right") - 1
        self.least[full] = self.scores[last]
        self.reach[full] = self.space.reach(self.vectors[full], self.scores[last])

    def result(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.ids[self.rows]), pa.array(self.found), pa.array(self.scores)],
                                          ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, pivots: int = 256, spread: int = 12) -> DataFrame:
    """For each query its ``k`` rows with the highest integer inner product: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``id`` and integer ``v``, see :func:`integer_vectors`; ``is_query`` picks
    the queries.  Candidates are all rows of another id; ties go to smaller ids, and fewer
    than ``k`` candidates are all returned.  An empty table gives an empty result.

    ``pivots`` vectors with the smallest hashes of their ids are the pivots, a bounded
    sample; every vector is indexed.  ``spread`` tasks share the annuli of each group of
    queries.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = vectors.checkpoint()
    square = F.aggregate("v", F.lit(0).cast("long"), lambda a, x: a + x * x)
    n, width, square, largest = vectors.agg(
        F.count(F.when(is_query, 1)), F.max(F.size("v")), F.max(square),
        F.max(F.array_max(F.transform("v", F.abs)))).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    space = shipped(spark, Space([(r["id"], r["v"]) for r in sample], width, square, largest or 0))
    index = annuli(vectors, space).withColumn("annulus", F.monotonically_increasing_id()).checkpoint()

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = space()
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.array([m["id"] for m in row["members"]], np.int64)
                v = s.matrix([m["v"] for m in row["members"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["party"]], pa.int64()), pa.array([ids.tobytes()]), pa.array([v.astype(np.int64).tobytes()])],
                    ["party", "ids", "vectors"])

    def reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = space()
        for batch in batches:
            for party, ids, raw in zip(*(batch[c].to_pylist() for c in ("party", "ids", "vectors")), strict=True):
                visit = Visit(s, ids, raw, k)
                # the pivots are rows too: the k-th best of them bounds how far a query has to look
                visit.annulus(0, 0.0, np.inf, s.ids.tobytes(), s.vectors.astype(np.int64).tobytes())
                low = (visit.to_pivots - visit.reach[:, None]).min(0)
                high = (visit.to_pivots + visit.reach[:, None]).max(0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([party] * len(low), pa.int64()), pa.array(np.arange(len(low)), pa.int32()), pa.array(low),
                     pa.array(high), pa.array(visit.to_pivots.min(0)), pa.array(visit.to_pivots.max(0))],
                    ["party", "pivot", "from", "to", "nearest", "farthest"])

    parties = (vectors.where(is_query).groupBy(F.pmod(F.xxhash64("id"), F.lit(n // TOGETHER + 1)).alias("party"))
               .agg(F.collect_list(F.struct("id", "v")).alias("members"))
               .mapInArrow(group, "party long, ids binary, vectors binary").checkpoint())
    reach = parties.mapInArrow(reachable, "party long, pivot int, from double, to double, nearest double, farthest double")
    bound = F.greatest(F.col("low") - F.col("farthest"), F.col("nearest") - F.col("high"), F.lit(0.0))
    visits = (index.select("annulus", "pivot", "low", "high").join(reach, "pivot")
              .where((F.col("high") >= F.col("from")) & (F.col("low") <= F.col("to")))
              .select("annulus", "party", bound.alias("bound")))
    share = F.pmod(F.xxhash64("annulus"), F.lit(spread)).alias("share")
    steps = visits.join(index, "annulus").select("party", share, "bound", "pivot", "low", "high", "ids", "vectors").unionByName(
        parties.select("party", F.explode(F.array(*[F.lit(i).cast("long") for i in range(spread)])).alias("share"),
                       F.lit(-1.0).alias("bound"), F.lit(None).cast("int").alias("pivot"),
                       *[F.lit(None).cast("double").alias(c) for c in ("low", "high")], "ids", "vectors"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visit, known = None, space()
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("pivot", "low", "high", "ids", "vectors")), strict=True):
                if row[0] is None:  # the queries come before their annuli
                    if visit:
                        yield visit.result()
                    visit = Visit(known, row[3], row[4], k)
                else:
                    visit.annulus(*row)
        if visit:
            yield visit.result()

    found = (steps.repartition("party", "share").sortWithinPartitions("party", "share", "bound")
             .mapInArrow(walk, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
