"""Nearest neighbours by cosine: inverted lists scanned a few dimensions at a time.

Vectors are turned by one random rotation, which spreads their length evenly over all
dimensions.  The distance over the first few dimensions then estimates the whole one,
and a test at a fixed error level drops most candidates of a list after a fraction of
their dimensions.  What remains is measured exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navpanel.llm.shared import stored

#: Vectors from which the lists are laid out and the number of lists to search is measured.
SAMPLE = 20_000
MOST_LISTS = 4096
#: Candidates and queries that meet in one task's block.
CANDIDATES, QUERIES = 4096, 1024
#: Dimensions per step, and the error factor of the test that drops a candidate.
STEP, ERROR = 16, 2.1


@dataclass
class ListIndex:
    centres: np.ndarray
    rotation: np.ndarray
    searched: int  # lists that a query looks into


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors without null or non-finite components and with a length above zero."""
    values = F.col("embedding").cast("array<double>")
    fine = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), values.alias("embedding")).where(
        F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda v: v != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def fit(vectors: DataFrame, k: int, recall: float) -> ListIndex | None:
    """Lay out the lists on up to ``SAMPLE`` vectors and measure how many to search.

    The number of lists to search is the least that finds ``recall`` of the true ``k``
    nearest of sampled queries within the sample.
    """
    total = vectors.count()
    if not total:
        return None
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) <= min(1.0, SAMPLE / total) * (1 << 20)).toArrow()
    points = _unit(_matrix(sample["embedding"].combine_chunks()))
    random = np.random.default_rng(7)
    lists = int(min(MOST_LISTS, max(1, np.sqrt(total) / 4), len(points)))
    centres = points[random.permutation(len(points))[:lists]]
    for _ in range(8):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    nearest = (points @ centres.T).argmax(axis=1)
    queries = random.permutation(len(points))[:200]
    near = points[queries] @ points.T
    near[np.arange(len(queries)), queries] = -2
    true = np.argsort(-near, axis=1)[:, :k]
    place = np.argsort(np.argsort(-(points[queries] @ centres.T), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(place, nearest[true], axis=1).ravel())
    rotation = np.linalg.qr(random.standard_normal((points.shape[1], points.shape[1])))[0]
    return ListIndex(centres, rotation, int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1 if len(needed) else lists)


def scan_list(query: np.ndarray, candidates: np.ndarray, k: int, bound: float) -> np.ndarray:
    """Candidates that may be among the ``k`` nearest of a query (both rotated, of length 1).

    ``candidates`` holds one row per dimension.  After each block of dimensions, those whose
    distance so far is too long for any distance within ``bound`` are given up.
    """
    dimensions = len(query)
    active, distance = np.arange(candidates.shape[1]), np.zeros(candidates.shape[1])
    for first in range(0, dimensions, STEP):
        block = candidates[first : first + STEP]
        block = block if len(active) == block.shape[1] else block[:, active]
        part = block - query[first : first + STEP, None]
        distance += np.einsum("ij,ij->j", part, part)
        seen = min(first + STEP, dimensions)
        if seen < dimensions:
            keep = distance * (dimensions / seen) <= bound * (1 + ERROR / np.sqrt(seen)) ** 2 + 1e-9
            active, distance = active[keep], distance[keep]
    if len(active) > k:
        active = active[distance <= np.partition(distance, k - 1)[k - 1] + 1e-9]
    return active


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest vectors of each query by cosine, its own vec_id left out.

    Both tables have ``vec_id`` and ``embedding``; vectors that are null, zero or hold null
    or non-finite components, or whose number of dimensions is not that of the most, take
    no part.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine
    of the original vectors in double precision; ties go to the smaller vec_id.  Every
    vector is in the index.  Rows with equal vec_id count once each.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    common = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = F.size("embedding") == (common["n"] if common else 0)
    vectors, queries = vectors.where(size), queries.where(size)
    index = fit(vectors, k, recall)
    if index is None:
        return queries.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = (_unit(_matrix(batch["embedding"])) @ shared.value.centres.T).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *batch.columns], ["list", "vec_id", "embedding"])

    placed = stored(vectors.mapInArrow(place, "list int, vec_id long, embedding array<double>"), "vector-lists")
    sizes = {r["list"]: r["count"] for r in placed.groupBy("list").count().collect()}
    filled = np.array([sizes.get(i, 0) for i in range(len(index.centres))])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                order = np.argsort(-(_unit(_matrix(batch["embedding"])) @ shared.value.centres.T), axis=1, kind="stable")
                enough = (np.cumsum(filled[order], axis=1) <= k).sum(axis=1) + 1
                lists = [pa.scalar(o[: max(index.searched, n)].astype(np.int32).tolist(), pa.list_(pa.int32())) for o, n in zip(order, enough)]
                yield pa.RecordBatch.from_arrays([pa.array([x.as_py() for x in lists], pa.list_(pa.int32())), *batch.columns], ["lists", "vec_id", "embedding"])

    routed = queries.mapInArrow(route, "lists array<int>, vec_id long, embedding array<double>")
    routed = stored(routed.select(F.explode("lists").alias("list"), "vec_id", "embedding"), "routed-queries")
    counts = placed.groupBy("list").agg(F.ceil(F.count("*") / CANDIDATES).alias("parts")).join(
        routed.groupBy("list").agg(F.ceil(F.count("*") / QUERIES).alias("query_parts")), "list")
    counts = F.broadcast(counts)  # one row per list at most
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).alias(n + "_own")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).alias(n + "_own")
    columns = ["list", "parts_own", "query_parts_own", "vec_id", "embedding"]
    left = placed.join(counts, "list").select("*", part("parts")).select("*", every("query_parts")).select(*columns)
    right = routed.join(counts, "list").select("*", part("query_parts")).select("*", every("parts")).select(*columns)

    def search(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        rows: list[tuple[np.ndarray, ...]] = []
        if len(candidates) and len(wanted):
            ids, points = candidates["vec_id"].to_numpy(), _matrix(candidates["embedding"].combine_chunks())
            turned = np.ascontiguousarray((_unit(points) @ shared.value.rotation).T)
            asked = _matrix(wanted["embedding"].combine_chunks())
            for query, original, own in zip(_unit(asked) @ shared.value.rotation, asked, wanted["vec_id"].to_numpy()):
                first = ((turned[:, : 8 * k + 1] - query[:, None]) ** 2).sum(axis=0)[ids[: 8 * k + 1] != own]
                bound = np.partition(first, k - 1)[k - 1] if len(first) >= k else 4.0
                found = scan_list(query, turned, k + 1, bound)
                found = found[ids[found] != own]
                near = points[found]
                score = (near * original).sum(axis=1) / np.sqrt((near * near).sum(axis=1) * (original * original).sum())
                best = np.lexsort((ids[found], -score))[:k]
                rows.append((np.full(len(best), own), ids[found][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    cell = ["list", "parts_own", "query_parts_own"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.cast("int").alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
