"""Centroid clustering of vectors in which most distances are never computed again.

Lloyd's rounds assign every vector to its nearest centroid and move each centroid to
the mean of its vectors.  A vector's gap is the distance to its second nearest
centroid less that to its own.  When centroids move, the gaps of all vectors of a
cluster shrink by at most the same amount, its drift.  So each cluster keeps a heap
of gaps, offset by the drift so far when the vector entered, and only vectors at the
top whose gap the drift has used up are popped and compared with all centroids.

Components are integers, so distances, means and ties are exact, and reruns give the
same clusters.

Vectors are stored once, in blocks bucketed by block number.  Each round stores only
the heaps of each block, about 10 bytes a vector, bucketed alike, so that Spark joins
the two without a shuffle.  A block also stores by how much its vectors that changed
cluster alter the sums.  Only totals per cluster reach the driver.  Every round starts
from stored tables, so a lost executor costs no earlier round.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import quote_identifier
from strata.llm.tables import kept, read_table
from strata.sources.storage import fresh_dir

BLOCK = 1024  # vectors of a block
BUCKET_BYTES = 128 * 2**20  # vectors of a bucket, which one task reads
LARGEST = 2**27  # largest component, so that squared distances of up to 64 components fit 64 bits
SLACK = 1e-12  # share by which gaps are stored too small, above any rounding error

Heaps = list[list[tuple[float, int]]]


def pack_heaps(heaps: Heaps) -> bytes:
    """Heap sizes, then offset gaps and vector numbers of all heaps in turn."""
    entries = [entry for heap in heaps for entry in heap]
    sizes = np.array([len(heap) for heap in heaps], "<u4")
    gaps, members = zip(*entries) if entries else ((), ())
    return sizes.tobytes() + np.array(gaps, "<f8").tobytes() + np.array(members, "<u2").tobytes()


def unpack_heaps(data: bytes, clusters: int) -> Heaps:
    sizes = np.frombuffer(data, "<u4", clusters)
    n, at = int(sizes.sum()), 4 * clusters
    entries = list(zip(np.frombuffer(data, "<f8", n, at).tolist(), np.frombuffer(data, "<u2", n, at + 8 * n).tolist()))
    ends = np.cumsum(sizes).tolist()
    return [entries[end - size : end] for end, size in zip(ends, sizes.tolist())]


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to each centroid."""
    return np.stack([((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)


def reassign(vectors: np.ndarray, heaps: Heaps | None, centroids: np.ndarray, drift: list[float]) -> tuple[Heaps, np.ndarray, np.ndarray]:
    """Bring a block's heaps up to date; returns them and the change of each cluster's size and sums.

    Without heaps every vector is new.
    """
    clusters, width = centroids.shape
    if heaps is None:
        heaps, popped, left = [[] for _ in centroids], list(range(len(vectors))), None
    else:
        popped, left = [], []
        for cluster, heap in enumerate(heaps):
            while heap and heap[0][0] <= drift[cluster]:
                popped.append(heapq.heappop(heap)[1])
                left.append(cluster)
    sizes, sums = np.zeros(clusters, np.int64), np.zeros((clusters, width), np.int64)
    if popped:
        again = vectors[popped]
        squares = squared_distances(again, centroids)
        nearest = squares.argmin(axis=1)  # the first of equals
        lengths = np.sqrt(squares.astype(np.float64))
        own = lengths[np.arange(len(popped)), nearest]
        lengths[np.arange(len(popped)), nearest] = np.inf
        second = lengths.min(axis=1) if clusters > 1 else np.full(len(popped), 1e300)
        offset = np.array(drift)[nearest]
        gaps = second - own + offset - SLACK * (second + own + offset)
        for gap, member, cluster in zip(gaps.tolist(), popped, nearest.tolist()):
            heapq.heappush(heaps[cluster], (gap, member))
        np.add.at(sizes, nearest, 1)
        np.add.at(sums, nearest, again)
        if left is not None:
            np.subtract.at(sizes, left, 1)
            np.subtract.at(sums, left, again)
    return heaps, sizes, sums


def _store(df: DataFrame, buckets: int, table: str) -> None:
    df.write.format("parquet").bucketBy(buckets, "block").option("path", fresh_dir(df.sparkSession, table)).saveAsTable(table)


@contextmanager
def named_tables(spark: SparkSession) -> Iterator:
    """Gives new table names and takes the tables out of the catalog in the end; their files stay in the shared folder."""
    names = []

    def new(kind: str) -> str:
        names.append(f"clusters_{kind}_{uuid.uuid4().hex}")
        return names[-1]

    try:
        yield new
    finally:
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def _in_blocks(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (equally long arrays of long) in blocks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                content = part.column(1).flatten().to_numpy().astype("<i4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([content])], ["block", "ids", "vectors"]
                )
                number += 1

    return vectors.select(F.col("vec_id").cast("long"), "vector").mapInArrow(pack, "block long, ids array<long>, vectors binary")


def _next_heaps(blocks: DataFrame, centroids: list[tuple[int, ...]], drift: list[float]) -> DataFrame:
    """Each block's heaps after vectors with an expired gap were assigned anew, and the change of sizes and sums."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = np.array(centroids, np.int64)
        for batch in batches:
            for block, content, heaps in zip(*(c.to_pylist() for c in batch.columns)):
                vectors = np.frombuffer(content, "<i4").astype(np.int64).reshape(-1, points.shape[1])
                heaps, sizes, sums = reassign(vectors, heaps and unpack_heaps(heaps, len(points)), points, drift)
                change = np.concatenate([sizes, sums.ravel()]).tolist()
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([pack_heaps(heaps)]), pa.array([change])], ["block", "heaps", "change"])

    return blocks.select("block", "vectors", "heaps").mapInArrow(step, "block long, heaps binary, change array<long>")


def _total_change(heaps: DataFrame, length: int) -> list[int]:
    """The changes of all blocks, added up in each task first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, np.int64)
        for batch in batches:
            total += batch.column(0).flatten().to_numpy().reshape(-1, length).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["change"])

    parts = heaps.select("change").mapInArrow(add, "change array<long>").select(F.posexplode("change").alias("at", "change"))
    found = {at: int(change) for at, change in parts.groupBy("at").agg(F.sum(F.col("change").cast("decimal(38,0)"))).collect()}
    return [found.get(at, 0) for at in range(length)]


def _members(blocks: DataFrame, centroids: list[tuple[int, ...]]) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector of joined blocks and heaps."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = np.array(centroids, np.int64)
        for batch in batches:
            for ids, content, heaps in zip(batch.column(0), *(c.to_pylist() for c in batch.columns[1:])):
                vectors = np.frombuffer(content, "<i4").astype(np.int64).reshape(-1, points.shape[1])
                cluster = np.zeros(len(vectors), np.int32)
                for number, heap in enumerate(unpack_heaps(heaps, len(points))):
                    cluster[[member for _, member in heap]] = number
                distance = ((vectors - points[cluster]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return blocks.select("ids", "vectors", "heaps").mapInArrow(spread, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, centroids: list[tuple[int, ...]], rounds: int = 10) -> tuple[DataFrame, list[tuple[int, ...]]]:
    """Cluster ``vectors`` (``vec_id``, ``vector``: arrays of long as long as the centroids, up to ``LARGEST``).

    Each round assigns every vector to the nearest centroid, the first of equally
    near ones, then moves each centroid that has vectors to the floor of their mean.
    After the last round vectors are assigned once more.  Rounds end early once no
    centroid moves, as later ones would change nothing.

    Returns ``vec_id``, ``cluster`` and the squared ``distance`` of every row,
    repeated rows included, and the final centroids.
    """
    spark, width = vectors.sparkSession, len(centroids[0])
    rows = vectors.count()
    buckets = max(min(rows // BLOCK + 1, spark.sparkContext.defaultParallelism), rows * width * 4 // BUCKET_BYTES + 1)
    sizes, sums, drift = [0] * len(centroids), [0] * (len(centroids) * width), [0.0] * len(centroids)
    with named_tables(spark) as new:
        blocks, heaps = new("vectors"), None
        _store(_in_blocks(vectors).repartition(buckets, "block"), buckets, blocks)

        def with_heaps() -> DataFrame:
            stored = spark.table(blocks)
            return stored.join(spark.table(heaps), "block") if heaps else stored.withColumn("heaps", F.lit(None).cast("binary"))

        for left in range(rounds, -1, -1):
            after = new("heaps")
            _store(_next_heaps(with_heaps(), centroids, drift), buckets, after)
            heaps = after
            if not left:
                break
            change = _total_change(spark.table(heaps), len(sizes) + len(sums))
            sizes = [a + b for a, b in zip(sizes, change)]
            sums = [a + b for a, b in zip(sums, change[len(sizes) :])]
            moved = [tuple(s // n for s in sums[i * width : (i + 1) * width]) if n else centroids[i] for i, n in enumerate(sizes)]
            if moved == centroids:
                break
            way = [math.dist(a, b) for a, b in zip(centroids, moved)]
            drift = [d + (1 + SLACK) * (own + max(way[:i] + way[i + 1 :], default=0.0)) for i, (d, own) in enumerate(zip(drift, way))]
            centroids = moved
        return kept(spark, _members(with_heaps(), centroids), "clusters"), centroids


def whole_vectors(embeddings: DataFrame, width: int = 64, scale: int = 1024, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """``vec_id`` and ``vector`` as integers: the floor of ``scale`` times each component, kept within ``LARGEST``.

    Leaves out vectors of another width and those with null or non-finite components.
    """
    c = quote_identifier(vector)
    sound = f"size({c}) = {width} and forall({c}, x -> x is not null and abs(cast(x as double)) < double('infinity'))"
    whole = f"transform({c}, x -> greatest(-{LARGEST}L, least({LARGEST}L, floor({scale} * cast(x as double)))))"
    return embeddings.where(sound).select(F.col(quote_identifier(vec_id)).alias("vec_id"), F.expr(whole).alias("vector"))


def clustered_vectors(spark: SparkSession, folder: str, clusters: int = 8, seed: int = 3) -> DataFrame:
    """Every vector's cluster and squared distance, with the distances summed over its cluster and over all."""
    vectors = kept(spark, whole_vectors(read_table(spark, folder, "embeddings")), "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [tuple(r.vector) for r in vectors.orderBy(drawn, "vector").limit(clusters).collect()]
    if not first:
        return vectors.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")
    members, centroids = cluster_vectors(vectors, first)
    names = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    # One row per cluster from here on.
    totals = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = totals.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    totals = totals.join(spark.createDataFrame(names, "cluster int, centroid_sha256 string"), "cluster")
    return members.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
