"""Exact Jaccard join of documents as a join in a metric space.

A document is the set of its word shingles, and 1 - Jaccard similarity is a
metric on such sets.  Documents link when they lie within a radius ``r``.

1. Equal sets are one point, so any number of copies costs as much as one.
2. The first pivot is the empty set.  The distance of a set from it is its size,
   and the triangle inequality bounds how far the sizes of linked sets differ.
   This cuts the space into rings; each set is replicated to the next lower ring,
   so that linked sets always share one.
3. Inside a ring the space falls into neighbourhoods: shingles are dealt to parts
   by hash, and sets meet where they agree on a whole part.  Linked sets agree on
   several; unrelated ones hardly ever do.
4. In each neighbourhood the smallest id is the pivot.  The exact distance of every
   member to its pivot is computed, which links all members in its Voronoi cell.
5. Neighbourhoods whose members are in one component are done.  The others are
   joined again with many more pivots, until every member was one.
   Members whose distances to the first pivot differ by more than ``r`` are never
   compared: by the triangle inequality they cannot link.

So a group of thousands of near copies costs about one comparison for each member,
not one for each pair, and no group is gathered in one task.

Sets with up to 320 shingles meet by the shingles themselves, which misses nothing.
Larger ones use 64 parts.  At a similarity of 80 per cent or more, two sets at exactly
the radius agree on each with a chance of at least 0.28, so that a link is missed with
a chance below 1e-9, or below 1e-7 where common passages leave few other shingles.
Passages that many documents share are left out of this where enough else remains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import quote_identifier
from strata.operators.components import connected_components
from strata.llm.tables import kept, read_table

PART_SHINGLES = 5  # expected in each part of a larger set
PARTS = 64  # looked at in each ring
SMALL_SET = PARTS * PART_SHINGLES  # shingles; up to here sets meet by single shingles, as they would have fewer parts
# Shingles are counted in SLOTS counters.  Those of a slot are common from COMMON_DOCUMENTS sets on, and one set in COMMON_SHARE.
SLOTS = 1 << 20
BLOCK = 1024  # counters that are added up together
COMMON_DOCUMENTS = 10
COMMON_SHARE = 1000
PIVOT_GROWTH = 64
ID_HASHES = 1 << 20
SKETCH = 8  # 64-bit words

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * _ODD[0]
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


def word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes of strings, each from its bytes and their places."""
    words = words.cast(pa.large_binary())
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    sizes, data = np.diff(ends), np.frombuffer(words.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    place = np.arange(len(data)) - np.repeat(ends[:-1] - ends[0], sizes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed((place * 256 + data + 1).astype(np.uint64) * _ODD[1]))])
    return _mixed(np.diff(sums[ends - ends[0]]) + sizes.astype(np.uint64) * _ODD[2])


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text, sorted hashes of the distinct shingles of ``words`` words, A-Z lower-cased.

    A text of fewer words has one shingle, the whole; one without words, or null, has none.
    """
    found = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    flat = found.flatten()
    # White space at the ends of a text gives empty words.
    real = pc.greater(pc.binary_length(flat), 0)
    ends = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[found.offsets.to_numpy() - found.offsets[0].as_py()]
    h = word_hashes(flat.filter(real))
    # Shingles of all texts at once; those that reach into the next text are left out below.
    whole = _combined(h, words) if len(h) >= words else h
    sets = []
    for start, end in zip(ends.tolist(), ends[1:].tolist()):
        own = np.sort(whole[start : end - words + 1] if end - start >= words else _combined(h[start:end], end - start))
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return sets


def _combined(h: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` adjacent words."""
    if not size:
        return h
    total = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        total = _mixed(total * _ODD[2] + h[k : len(h) - size + 1 + k])
    return total


def rings(percent: int, largest: int) -> np.ndarray:
    """Smallest set size of each ring; sets that link are in one ring or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds)


def meeting_points(shingles: np.ndarray, percent: int, bounds: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Hashes under which a set meets those within reach, in its own ring and the next lower one.

    ``common`` holds sorted shingles of passages that many documents share.  Sets
    with enough other shingles meet by those alone, so that a shared passage
    doesn't bring unrelated documents together.
    """
    size, points = len(shingles), []
    if not size:
        return shingles
    is_common = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles if len(common) else np.zeros(size, bool)
    rare = shingles[~is_common]
    own = int(np.searchsorted(bounds, size, "right")) - 1
    for ring in {own, max(0, own - 1)}:
        top = int(bounds[ring + 1]) - 1
        if top <= SMALL_SET:
            # Sets that link share one of their first shingles in any fixed order; here common ones come last.
            ordered = np.concatenate([rare, shingles[is_common]])
            points.append(_mixed(ordered[: size - -(-percent * size // 100) + 1] ^ np.uint64(ring << 48)))
            continue
        # The two cases overlap, so that sets that link are in one of them together.
        if 10 * len(rare) >= 3 * size:
            points.append(_parts(rare, top // PART_SHINGLES, 2 * ring))
        if 10 * len(rare) <= 5 * size:
            points.append(_parts(shingles, top // PART_SHINGLES, 2 * ring + 1))
    return np.concatenate(points)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of 512 classes of shingles, whether the set holds an odd number of them, as bits.

    A shingle in only one of two sets flips one bit, so the sets differ in at
    least as many shingles as their sketches in bits.
    """
    odd = np.bincount((_mixed(shingles ^ _ODD[1]) % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _parts(shingles: np.ndarray, parts: int, salt: int) -> np.ndarray:
    """A hash for each of the first parts, of all the shingles dealt to it."""
    part = _mixed(shingles) % np.uint64(parts)
    part, inside = part[part < PARTS], shingles[part < PARTS]
    if not len(part):
        return part
    order = np.argsort(part, kind="stable")
    part, inside = part[order], inside[order]
    starts = np.flatnonzero(np.diff(part, prepend=np.uint64(PARTS)))
    whole = np.add.reduceat(_mixed(inside ^ _ODD[0]), starts)
    return _mixed(_mixed(whole + part[starts]) ^ np.uint64(salt << 48))


def slots(shingles: np.ndarray) -> np.ndarray:
    """The counter of each shingle."""
    return (_mixed(shingles ^ _ODD[2]) % np.uint64(SLOTS)).astype(np.int64)


def common_slots(texts: DataFrame, words: int) -> np.ndarray:
    """For each counter, whether its shingles are found in many of all documents.

    Every task counts in a table of fixed size, and the tables are added up, so the
    cost beyond reading the texts doesn't grow with the number of shingles.  Where
    long documents fill all counters, only those far above the mean are common.
    """
    counted = texts.mapInArrow(_slot_counts(words), "block int, documents long, counts binary").repartition("block")
    found = counted.mapInArrow(_added, "block int, documents long, counts binary").toArrow()
    totals = np.zeros((SLOTS // BLOCK, BLOCK), np.int64)
    for block, counts in zip(found.column("block").to_pylist(), found.column("counts").to_pylist()):
        totals[block] = np.frombuffer(counts, np.int64)
    documents = max(found.column("documents").to_pylist(), default=0)
    return totals.ravel() >= max(COMMON_DOCUMENTS, documents / COMMON_SHARE, 4 * totals.mean())


def _slot_counts(words: int):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, documents = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                sets = shingle_sets(batch.column(1).slice(start, 500), words)
                totals += np.bincount(slots(np.concatenate(sets)), minlength=SLOTS)
                documents += len(sets)
        if documents:
            yield _blocks({block: part for block, part in enumerate(totals.reshape(-1, BLOCK))}, documents)

    return counts


def _blocks(totals: dict[int, np.ndarray], documents: int) -> pa.RecordBatch:
    columns = [pa.array(list(totals), pa.int32()), pa.array([documents] * len(totals), pa.int64()), pa.array([t.tobytes() for t in totals.values()], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["block", "documents", "counts"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's counts, added up; every block has a row from each task that counted."""
    totals, documents = {}, {}
    for batch in batches:
        for block, read, counts in zip(*(column.to_pylist() for column in batch.columns)):
            totals[block] = totals.get(block, 0) + np.frombuffer(counts, np.int64)
            documents[block] = documents.get(block, 0) + read
    if totals:
        yield _blocks(totals, max(documents.values()))


def _features(words: int, percent: int, is_common: np.ndarray):
    schema = pa.schema([("id", pa.int64()), ("size", pa.int64()), ("print", pa.binary()), ("points", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = rings(percent, 1 << 40)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, rows = batch.slice(start, 500), []
                for doc, found in zip(part.column(0).to_pylist(), shingle_sets(part.column(1), words)):
                    points = meeting_points(found, percent, bounds, found[is_common[slots(found)]]).view(np.int64)
                    rows.append((doc, len(found), xxhash.xxh3_128_digest(found.tobytes()), points, parity_sketch(found)))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return features


def _shingles(words: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [shingles.tobytes() for shingles in shingle_sets(part.column(1), words)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.binary())], ["id", "shingles"])

    return shingles


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles the two sets of each pair share, and how many either holds."""
    for batch in batches:
        mine, theirs = ([np.frombuffer(x, np.uint64) for x in batch.column(k).to_pylist()] for k in ("mine", "theirs"))
        shared = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(mine, theirs)]
        either = [len(a) + len(b) - n for a, b, n in zip(mine, theirs, shared)]
        columns = [batch.column("a"), batch.column("b"), pa.array(shared, pa.int64()), pa.array(either, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["a", "b", "shared", "either"])


def _distances(texts: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """For each pair of documents, how many shingles both hold and how many either holds.

    Few documents are in any pair.  A table of the hash values that their ids
    take, of which there are at most ``ID_HASHES``, is broadcast to leave most
    texts out before shingles are made and shuffled.
    """
    spark = texts.sparkSession
    value = F.pmod(F.xxhash64("id"), F.lit(ID_HASHES))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    asked = texts.join(F.broadcast(ids.select(value.alias("value")).distinct()), value == F.col("value"), "left_semi")
    sets = kept(spark, asked.mapInArrow(_shingles(words), "id long, shingles binary"), "shingle-sets").dropDuplicates(["id"])
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("mine")), "a")
    both = both.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("theirs")), "b")
    return both.mapInArrow(_measured, "a long, b long, shared long, either long")


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Documents link when their shingle sets have a Jaccard similarity of at least
    ``percent`` per cent.  A text without words, or null, links with nothing.
    Rows that repeat an id must repeat its text too; rows without an id are left
    out.  Other columns are ignored.
    """
    spark = docs.sparkSession
    given = docs.select(F.col(quote_identifier(doc_id)).cast("long").alias("id"), F.col(quote_identifier(text)).alias("text"))
    given = given.where("id is not null")
    schema = "id long, size long, print binary, points array<long>, sketch array<long>"
    sets = kept(spark, given.mapInArrow(_features(words, percent, common_slots(given, words)), schema), "shingle-places")

    # Equal sets are one point, named by the smallest id.
    points = sets.where("size > 0").groupBy("print").agg(F.min("id").alias("point"))
    named = sets.select("id", "size", "print").join(points, "print", "left")
    named = kept(spark, named.select("id", "size", F.when(F.col("size") > 0, F.col("point")).otherwise(F.col("id")).alias("point")), "points")
    firsts = sets.join(named.where("id = point and size > 0").select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])

    places = firsts.select(F.explode("points").alias("place"), "id", "size")
    first = places.groupBy("place").agg(F.min("id").alias("pivot"), F.count("id").alias("members")).where("members > 1")
    members = places.join(first, "place").join(firsts.select("id", "sketch"), "id")
    members = members.withColumns({"away": F.lit(None).cast("double"), "component": F.lit(None).cast("long")})
    members = kept(spark, members, "neighbourhoods")
    pivots, measured, labels, many = members.where("id = pivot"), None, None, 1
    # By sizes and sketches alone, some pairs can't link.  Those in one component,
    # or with distances to the first pivot that differ too much, needn't be tried.
    differing = " + ".join(f"bit_count(m.sketch[{k}] ^ p.sketch[{k}])" for k in range(SKETCH))
    near = F.expr(
        f"m.id <> p.id and 100 * least(m.size, p.size) >= {percent} * greatest(m.size, p.size)"
        f" and {100 + percent} * ({differing}) <= {100 - percent} * (m.size + p.size)"
        " and coalesce(m.component <> p.component, true)"
        f" and coalesce(abs(m.away - p.away) <= {(100 - percent) / 100 + 1e-9}, true)"
    )
    while True:
        met = members.alias("m").join(pivots.alias("p"), (F.col("m.place") == F.col("p.place")) & near)
        pairs = met.select(F.least("m.id", "p.id").alias("a"), F.greatest("m.id", "p.id").alias("b")).distinct()
        if measured is not None:
            pairs = pairs.join(measured, ["a", "b"], "left_anti")
        pairs = kept(spark, pairs, "pairs")
        now = kept(spark, _distances(given, pairs, words), "distances")
        measured = now if measured is None else measured.unionByName(now)
        linked = now.where(f"100 * shared >= {percent} * either").select("a", "b")
        if labels is not None:  # what was linked before enters as one link for each document
            linked = linked.unionByName(labels.toDF("a", "b"))
        labels = kept(spark, connected_components(spark, linked), "components")
        members = members.drop("component").join(labels.withColumnRenamed("node", "id"), "id", "left")
        members = members.withColumn("component", F.coalesce("component", "id"))
        open_places = members.groupBy("place").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        members = members.join(open_places.select("place"), "place", "left_semi")
        if many == 1:  # only members that stay get their distances
            far = measured.select("a", "b", (1 - F.col("shared") / F.col("either")).alias("away"))
            far = far.selectExpr("inline(array(struct(a AS id, b AS pivot, away), struct(b AS id, a AS pivot, away)))")
            members = members.drop("away").join(far, ["id", "pivot"], "left")
            # It stays null where the sizes alone ruled a link out.
            members = members.withColumn("away", F.when(F.col("id") == F.col("pivot"), 0.0).otherwise(F.col("away")))
        members = kept(spark, members, "neighbourhoods")
        largest = members.agg(F.max("members")).first()[0]
        if largest is None or many >= largest:
            break
        many *= PIVOT_GROWTH
        # Each member is a pivot with a chance that gives so many in a neighbourhood; in the end all are.
        pivots = members.where(f"pmod(xxhash64(id), members) < {many}")
    component = labels.select(F.col("node").alias("point"), "component")
    return named.join(component, "point", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "point").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents: four-word shingles, similarity of at least 0.85."""
    return link_documents(read_table(spark, folder, "documents"), words=4, percent=85)
