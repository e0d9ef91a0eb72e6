"""Near-duplicate vectors by spherical-cap filters.

Filter directions form a structured code: each half of the dimensions has its own
random unit vectors, and every pair of them is a direction.  A vector passes the
``PASSED`` filters whose directions are closest to it, so its cap is as wide as it
takes to hold them.  Which ones they are follows from its products with the two
short lists, without trying every pair.  Vectors at a small angle pass common
filters and are compared exactly there; unrelated ones hardly ever meet.

Equal vectors are one point with a weight, so any number of copies costs as much as
one.  A pair is counted only at the first filter that both passed, so nothing is
counted twice and no table of pairs is made: each task returns one row per vector.
A filter that very many vectors pass is split into blocks that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import quote_identifier
from strata.operators.components import connected_components
from strata.llm.tables import kept, read_table

PASSED = 24  # filters for each vector
HALF = 4096  # most directions for each half: 16.8 million filters
BLOCK = 1500  # vectors compared with each other at once


@lru_cache(maxsize=4)
def filter_code(dimensions: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Directions of both halves.  Their number grows with the dimensions so that caps stay about 54 degrees wide."""
    random, half = np.random.default_rng(seed), dimensions // 2
    count = int(min(HALF, 4.9 * 1.111 ** min(dimensions, 100)))
    parts = [random.normal(size=(count, n)) for n in (half, dimensions - half)]
    return tuple(p / np.linalg.norm(p, axis=1, keepdims=True) for p in parts)


def _largest(values: np.ndarray, count: int) -> np.ndarray:
    """Places of the largest values of each row."""
    count = min(count, values.shape[1])
    return np.argpartition(-values, count - 1, axis=1)[:, :count]


def passed_filters(unit: np.ndarray, code: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each unit vector, the sorted numbers of the filters it passes.

    The closest pairs of directions are among the pairs of each half's closest.
    """
    half = code[0].shape[1]
    one, two = unit[:, :half] @ code[0].T, unit[:, half:] @ code[1].T
    first, second = _largest(one, PASSED), _largest(two, PASSED)
    sums = np.take_along_axis(one, first, 1)[:, :, None] + np.take_along_axis(two, second, 1)[:, None, :]
    numbers = first[:, :, None] * HALF + second[:, None, :]
    sums, numbers = sums.reshape(len(unit), -1), numbers.reshape(len(unit), -1)
    return np.sort(np.take_along_axis(numbers, _largest(sums, PASSED), 1), axis=1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length, one a row."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _unit(found: np.ndarray) -> np.ndarray:
    """Vectors at length 1 in double precision."""
    found = found.astype(np.float64)
    scaled = found / np.abs(found).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch.column(1))
        for size in pc.unique(sizes).to_pylist():
            alike = batch.filter(pc.equal(sizes, size))
            for start in range(0, alike.num_rows, 500):
                part = alike.slice(start, 500)
                found = _matrix(part.column(1))
                filters = size * HALF * HALF + passed_filters(_unit(found), filter_code(size))
                prints = [xxhash.xxh3_128_digest(row.tobytes()) for row in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(prints, pa.binary()), pa.array(list(filters), pa.list_(pa.int64()))],
                    ["id", "print", "filters"],
                )


def _compare(least: float):
    nothing = pa.table({name: pa.array([], pa.int64()) for name in ("a", "b", "n")})

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        """Links of each vector in one cell whose first common filter is this one."""
        filter_id, left, right = (k.as_py() for k in key)
        table = table.combine_chunks()
        ids, weights, block = (table.column(name).to_numpy() for name in ("id", "weight", "block"))
        unit = _unit(_matrix(table.column("vector").combine_chunks()))
        linked = unit @ unit.T >= least
        np.fill_diagonal(linked, False)
        if left != right:
            linked &= block[:, None] != block[None, :]
        if not linked.any():
            return nothing
        filters = _matrix(table.column("filters").combine_chunks())
        row, place = np.nonzero(filters < filter_id)
        names, name = np.unique(filters[row, place], return_inverse=True)
        earlier = np.zeros((len(ids), len(names)), np.float32)
        earlier[row, name] = 1
        earlier = earlier[:, earlier.sum(0) > 1]
        linked &= earlier @ earlier.T == 0
        count = linked @ weights
        # Trees join all members of each part with few links.
        edges = _spanning(linked)
        a = np.concatenate([ids[count > 0], ids[edges[:, 0]]])
        b = np.concatenate([ids[count > 0], ids[edges[:, 1]]])
        n = np.concatenate([count[count > 0], np.zeros(len(edges), np.int64)])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "n": pa.array(n, pa.int64())})

    return compare


def _spanning(linked: np.ndarray) -> np.ndarray:
    """Links that keep connected what ``linked`` connects, one fewer than members of each part."""
    seen, edges = np.zeros(len(linked), bool), []
    for start in range(len(linked)):
        if seen[start]:
            continue
        seen[start], open_rows = True, [start]
        while open_rows:
            at = open_rows.pop()
            new = np.flatnonzero(linked[at] & ~seen)
            seen[new] = True
            edges += [(at, k) for k in new.tolist()]
            open_rows += new.tolist()
    return np.array(edges, np.int64).reshape(-1, 2)


def link_vectors(vectors: DataFrame, least: float = 0.95, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per row: ``vec_id``, ``n_links``, ``component_id`` and ``kept`` (the smallest id of its component).

    Null, empty and zero vectors, those of one component, and those with null or
    non-finite components link with nothing.  Only vectors of equal length are
    compared.  Ids must be unique.
    """
    spark = vectors.sparkSession
    column = F.col(quote_identifier(vector))
    if vectors.select(column).schema[0].dataType.simpleString() != "array<float>":
        column = column.cast("array<double>")
    given = vectors.select(F.col(quote_identifier(vec_id)).cast("long").alias("id"), column.alias("vector"))
    sound = "size(vector) > 1 and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = given.where(f"coalesce({sound}, false)")
    passed = kept(spark, usable.mapInArrow(_pass, "id long, print binary, filters array<long>"), "passed-filters")

    # Equal vectors are one point, named by the smallest id.
    points = passed.groupBy("print").agg(F.min("id").alias("point"), F.count("*").alias("weight"))
    named = kept(spark, passed.select("id", "print").join(points, "print").select("id", "point", "weight"), "points")
    firsts = passed.join(named.where("id = point").select("id", "weight"), "id").select("id", "weight", "filters")

    places = firsts.select("id", F.explode("filters").alias("filter"))
    shared = places.groupBy("filter").agg(F.count("*").alias("members")).where("members > 1")
    blocks = places.join(shared, "filter").withColumn("blocks", F.expr(f"cast(ceil(members / {BLOCK}) as int)"))
    blocks = blocks.withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    cells = blocks.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    cells = cells.select("id", "filter", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    cells = cells.join(firsts.join(usable, "id"), "id")
    found = kept(spark, cells.groupBy("filter", "one", "two").applyInArrow(_compare(least), "a long, b long, n long"), "vector-links")

    counts = found.groupBy(F.col("a").alias("point")).agg(F.sum("n").alias("n"))
    groups = connected_components(spark, found.select("a", "b")).withColumnRenamed("node", "point")
    linked = named.join(counts, "point", "left").join(groups, "point", "left").select(
        "id", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n"), F.coalesce("component", "point").alias("component")
    )
    component = F.coalesce("component", "id")
    return given.select("id").join(linked, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of at least 0.95."""
    return link_vectors(read_table(spark, folder, "embeddings"))
