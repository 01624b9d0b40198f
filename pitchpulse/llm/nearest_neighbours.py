"""Approximate nearest neighbours by multiprobe p-stable hashing and exact reranking."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.session import run_dir

# Index tables, projections per table, and rows that one task holds on either side.
TABLES, PROJECTIONS = 4, 8
PART_ROWS, QUERY_ROWS = 1000, 2000


@dataclass
class HashIndex:
    """Gaussian projections cut into cells, and how far from a query its probes reach."""

    directions: np.ndarray  # (dimensions, TABLES * PROJECTIONS)
    shifts: np.ndarray
    width: float
    reach: float
    farthest: float = np.inf  # distance up to which the reach is fitted

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Positions on every projection, in cells."""
        return ((vectors @ self.directions + self.shifts) / self.width) \
            .reshape(len(vectors), TABLES, PROJECTIONS)

    def probes(self, query_places: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Which of a table's buckets each query visits.

        A bucket's distance is the sum of squares of the query's distances to the
        bucket's cell along each projection.  The smaller it is, the likelier the
        bucket holds a neighbour; all buckets within ``reach`` are visited.
        """
        far = np.zeros((len(query_places), len(cells)), np.float32)
        gap = np.empty_like(far)
        middle = (query_places - 0.5).astype(np.float32)
        cells = cells.astype(np.float32)
        for k in range(PROJECTIONS):
            np.subtract(middle[:, k, None], cells[None, :, k], out=gap)
            np.abs(gap, out=gap)
            gap -= 0.5
            np.maximum(gap, 0, out=gap)
            gap *= gap
            far += gap
        return far <= self.reach


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v`` of vectors that are not null, not zero and wholly finite.

    Every id comes once, with the smallest of its vectors if it has several.
    """
    return vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<double>").alias("v")) \
        .where("id IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) "
               "AND abs(x) < double('infinity')) AND exists(v, x -> x <> 0)") \
        .groupBy("id").agg(F.min("v").alias("v"))


def fit_index(rows: DataFrame, neighbours: int = 10, sample_rows: int = 4000,
              recall: float = 0.98) -> HashIndex | None:
    """Choose cell width and reach on at most ``sample_rows`` rows, by hash of the id.

    Neighbours in a sample lie farther apart than in the whole table, so a
    reach that finds ``recall`` of them finds at least as many there.  Cells are
    as wide as half the median distance to these neighbours.  The reach says
    nothing about neighbours farther away than nearly all in the sample.
    """
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toPandas()
    if not len(sample):
        return None
    size = sample["v"].map(len).mode()[0]
    points = np.stack([v for v in sample["v"] if len(v) == size])
    random = np.random.default_rng(7)
    index = HashIndex(random.standard_normal((size, TABLES * PROJECTIONS)),
                      np.zeros(TABLES * PROJECTIONS), 1.0, np.inf)
    queries = points[:400]
    squares = (points ** 2).sum(axis=1)
    far = squares[:len(queries), None] + squares[None] - 2 * queries @ points.T
    far[np.arange(len(queries)), np.arange(len(queries))] = np.inf
    near = np.argsort(far, axis=1)[:, :min(neighbours, len(points) - 1)]
    if not near.size:
        return index
    distance = np.sqrt(np.maximum(np.take_along_axis(far, near, axis=1), 0))
    index.width = float(np.median(distance)) / 2 or 1.0
    index.farthest = float(np.quantile(distance[:, -1], 0.99))
    index.shifts = random.uniform(0, index.width, TABLES * PROJECTIONS)
    places = index.places(points)
    x, low = places[:len(queries), None], np.floor(places)[near]
    gap = (np.maximum(np.maximum(low - x, x - low - 1), 0) ** 2).sum(axis=3).min(axis=2)
    index.reach = float(np.quantile(gap, recall))
    return index


def _short_list(asked: np.ndarray, points: np.ndarray, candidate: np.ndarray,
                neighbours: int) -> np.ndarray:
    """Candidates that may be among the nearest, by distances from one matrix product.

    These are rounded differently from exact distances, so near ties all stay.
    """
    sizes, own = (points ** 2).sum(axis=1), (asked ** 2).sum(axis=1)
    far = own[:, None] + sizes - 2 * asked @ points.T
    if len(points) <= neighbours or not np.isfinite(far).all():
        return candidate
    far[~candidate] = np.inf
    last = np.partition(far, neighbours - 1, axis=1)[:, neighbours - 1]
    return candidate & (far <= (last + 1e-9 * (own + sizes.max()))[:, None])


def _closest(index: HashIndex, neighbours: int):
    """The nearest candidates of one block of queries in one part of the vectors."""
    def run(queries: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(part):
            asked, points = np.stack(queries["v"]), np.stack(part["v"])
            ids = part["id"].to_numpy()
            places, cells = index.places(asked), np.floor(index.places(points))
            candidate = np.zeros((len(asked), len(points)), bool)
            for t in range(TABLES):
                buckets, member = np.unique(cells[:, t], axis=0, return_inverse=True)
                candidate |= index.probes(places[:, t], buckets)[:, member.reshape(-1)]
            candidate &= queries["id"].to_numpy()[:, None] != ids
            candidate = _short_list(asked, points, candidate, neighbours)
            for i, query in enumerate(queries["id"]):
                at = np.flatnonzero(candidate[i])
                score = np.sqrt(((points[at] - asked[i]) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], score))[:neighbours]
                found += zip([query] * len(best), ids[at[best]], score[best])
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 10,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's nearest vectors by Euclidean distance, without itself.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact
    distance; ties go to the smaller id.  Fewer vectors than ``neighbours``
    give fewer rows.

    Every vector has a bucket in each of several tables of p-stable hashes.  A
    query visits all buckets within a reach fitted on a bounded sample;
    candidates of all tables are merged and reranked on the original vectors.
    Queries that find too few, or only vectors farther away than the reach was
    fitted for, are compared with every vector.  Vectors are dealt into parts of
    bounded size and meet the queries block by block; a part returns its nearest
    ones only, so equal vectors or a crowded bucket cannot gather in one task.

    Null and zero vectors, and those with null or infinite components, take no
    part, nor do vectors of another length than most.  Repeated rows count once, and
    an id with several vectors counts with the smallest.
    """
    rows = usable_vectors(vectors, id_col, vector_col)
    index = fit_index(rows, neighbours)
    empty = "query_id long, vec_id long, score double"
    if index is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    same = F.size("v") == index.directions.shape[0]
    rows = rows.where(same)
    asked = usable_vectors(queries, id_col, vector_col).where(same)
    parts = rows.count() // PART_ROWS + 1

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(asked: DataFrame, index: HashIndex) -> DataFrame:
        blocks = asked.count() // QUERY_ROWS + 1
        left = asked.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
                            .alias("block"), every(parts).alias("part"))
        right = rows.select("id", "v", every(blocks).alias("block"),
                            F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"))
        found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")) \
            .applyInPandas(_closest(index, neighbours), empty)
        best = F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, neighbours)
        return found.groupBy("query_id").agg(best.alias("best"))

    first = search(asked, index)
    first.write.parquet(path := f"{run_dir(rows.sparkSession, 'nearest_neighbours')}/first")
    first = rows.sparkSession.read.schema(first.schema).parquet(path)
    sure = first.where((F.size("best") == neighbours)
                       & (F.element_at("best", -1)["score"] <= index.farthest))
    open_ = asked.join(sure.select(F.col("query_id").alias("id")), "id", "left_anti")
    if not open_.isEmpty():
        sure = sure.union(search(open_, replace(index, reach=np.inf)))
    return sure.select("query_id", F.posexplode("best").alias("place", "x")) \
        .select("query_id", (F.col("place") + 1).alias("rank"), "x.vec_id", "x.score")
