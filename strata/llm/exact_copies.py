"""Finding documents with equal texts by counting quotient filters.

Texts are equal if they are identical once each run of ASCII white space is one
space.  A 64-bit fingerprint stands for each text.  Every task builds counting
quotient filters of its fingerprints: the high bits (quotient) are two bitmaps, and
the low bits (remainder) are kept sorted, so a filter gives back each fingerprint and
its count without loss.  Filters are cut into blocks of quotients, and the blocks of
all tasks are merged by their sorted remainders.

Fingerprints counted once belong to texts without a copy, which are done.  The others
go on to be compared byte by byte, so fingerprints that clash do no harm.  A text in
very many copies is one entry of each filter and is compared with one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import quote_identifier
from strata.llm.tables import SPACE, kept, read_table

QUOTIENT_BITS = 16
REMAINDER_BITS = 64 - QUOTIENT_BITS
FILTER_PRINTS = 1_000_000  # fingerprints after which a task starts a new filter
BLOCK_PRINTS = 2**15  # fingerprints that a merged block holds, until there are MOST_BLOCKS
MOST_BLOCKS = 2 ** (QUOTIENT_BITS - 3)  # each has at least eight quotients, a byte of its bitmap
FILTER_SCHEMA = "block long, occupied binary, run_ends binary, remainders binary, repeated binary, counts binary"


def filter_blocks(prints: np.ndarray, blocks: int) -> Iterator[tuple]:
    """A counting quotient filter of fingerprints, in rows of ``FILTER_SCHEMA``, one for each block in use.

    ``occupied`` has a bit for each quotient of the block, set if fingerprints have
    it.  ``run_ends`` has one for each entry, set at the last entry of its quotient.
    Counts are stored for entries counted more than once.
    """
    prints, counts = np.unique(prints, return_counts=True)
    quotients = (prints >> np.uint64(REMAINDER_BITS)).astype(np.int64)
    width = 2**QUOTIENT_BITS // blocks
    edges = np.searchsorted(quotients, np.arange(blocks + 1) * width)
    for block in np.flatnonzero(np.diff(edges)).tolist():
        part = slice(edges[block], edges[block + 1])
        occupied = np.zeros(width, bool)
        occupied[quotients[part] - block * width] = True
        remainders = prints[part].astype("<u8").view(np.uint8).reshape(-1, 8)[:, : REMAINDER_BITS // 8]
        repeated = np.flatnonzero(counts[part] > 1)
        arrays = (np.packbits(occupied), np.packbits(np.diff(quotients[part], append=-1) != 0), remainders, repeated.astype("<u4"), counts[part][repeated].astype("<u8"))
        yield (block, *[a.tobytes() for a in arrays])


def filter_content(block: int, occupied: bytes, run_ends: bytes, remainders: bytes, repeated: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of one row of a filter, and the count of each."""
    low = np.frombuffer(remainders, np.uint8).reshape(-1, REMAINDER_BITS // 8)
    wide = np.zeros((len(low), 8), np.uint8)
    wide[:, : low.shape[1]] = low
    ends = np.unpackbits(np.frombuffer(run_ends, np.uint8), count=len(low)).astype(np.int64)
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(occupied, np.uint8)))[np.cumsum(ends) - ends] + block * len(occupied) * 8
    number = np.ones(len(low), np.uint64)
    number[np.frombuffer(repeated, "<u4")] = np.frombuffer(counts, "<u8")
    return wide.view("<u8").ravel() | quotients.astype(np.uint64) << np.uint64(REMAINDER_BITS), number


def merge_filters(filters: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints that rows of one block hold together, and their total counts."""
    prints, counts = map(np.concatenate, zip(*(filter_content(*row) for row in filters)))
    order = np.argsort(prints, kind="stable")  # merges the sorted runs
    prints, counts = prints[order], counts[order]
    firsts = np.flatnonzero(np.diff(prints, prepend=~prints[:1]))
    return prints[firsts], np.add.reduceat(counts, firsts)


def repeated_prints(prints: DataFrame, rows: int) -> DataFrame:
    """The distinct values that a column of about ``rows`` 64-bit fingerprints, ``print``, holds more than once."""
    blocks = min(MOST_BLOCKS, 1 << (rows // BLOCK_PRINTS).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows_of(held: list[np.ndarray]) -> pa.RecordBatch:
            columns = zip(*filter_blocks(np.concatenate(held).view(np.uint64), blocks))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

        names, held = [field.split()[0] for field in FILTER_SCHEMA.split(", ")], []
        for batch in batches:
            if batch.num_rows:
                held.append(batch.column(0).to_numpy())
            if sum(map(len, held)) >= FILTER_PRINTS:
                yield rows_of(held)
                held = []
        if held:
            yield rows_of(held)

    def merge(filters: pa.Table) -> pa.Table:
        prints, counts = merge_filters(list(zip(*(c.to_pylist() for c in filters.columns))))
        return pa.table({"print": prints[counts > 1].view(np.int64)})

    return prints.mapInArrow(build, FILTER_SCHEMA).groupBy("block").applyInArrow(merge, "print long")


def one_spaced(text: str) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(quote_identifier(text)).cast("string"), F.lit("")), SPACE + "+", " ")


def find_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the smallest id among the ``group_size`` rows of equal texts,
    and ``kept`` is true where the row has that id.  ``text_sha256`` is the digest
    of the text as compared.  Repeated rows of one id are all kept or all not.  A
    row without an id is kept only if no equal text has one.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(quote_identifier(doc_id)).alias("doc_id"), one_spaced(text).alias("text")).withColumn("print", F.xxhash64("text"))
    repeated = kept(spark, repeated_prints(texts.select("print"), docs.count()), "repeated-prints").withColumn("again", F.lit(True))
    # Texts go no further than this unless their fingerprint is repeated.
    met = texts.withColumn("text_sha256", F.sha2(F.col("text").cast("binary"), 256)).join(repeated, "print", "left")
    met = kept(spark, met.select("doc_id", "print", "text_sha256", F.when(F.col("again"), F.col("text")).alias("text")), "texts-to-compare")
    groups = met.where("text is not null").groupBy("print", "text").agg(F.min("doc_id").alias("keep_id"), F.count("print").alias("group_size"))
    compared = met.join(kept(spark, groups, "equal-texts"), ["print", "text"])
    alone = met.where("text is null").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    columns = ["doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256"]
    return compared.select(*columns).unionByName(alone.select(*columns))


def documents_and_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its equal texts."""
    return find_copies(read_table(spark, folder, "documents"))
