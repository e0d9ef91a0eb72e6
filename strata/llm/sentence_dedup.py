"""Removing passages that were already seen elsewhere, by spans of sentences.

Every run of ``SPAN`` consecutive sentences is hashed, and equal spans of all
documents are joined.  The first one, by document id and position, stays; sentences
that any later one covers are removed.  What remains of a text is unchanged.

Short spans recur by chance.  Where the sentences hold under ``LEAST_WORDS`` words, as
in menus, tables and verse, a span takes in further ones until it has that many.

Sentences end at . ! ? or a line break.  Long ones are also divided after words whose
hash says so, so that a passage falls into the same parts wherever it stands and cuts
at its edges cost little.  Such parts are no sentences of their own: a span that holds
fewer than ``SPAN`` sentence ends must have ``UNPUNCTUATED_WORDS`` words.  A single
sentence that many documents share, such as a licence line, therefore stays.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import quote_identifier
from strata.llm.tables import kept, read_table

SPAN = 3
LEAST_WORDS = 12
UNPUNCTUATED_WORDS = 25
LONG = 4  # words from which a sentence may be divided

_WORDS = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def sentences(text: bytes) -> tuple[list[bytes], list[int], list[bool]]:
    """Parts with the white space after them, their numbers of words, and whether a sentence ends there.

    Joined, the parts are the text.
    """
    parts, sizes, ended, start, words = [], [], [], 0, 0
    end = len(text) - len(text.lstrip())
    for piece, word in zip(_WORDS.findall(text), text.split()):
        words += 1
        end += len(piece)
        last = word[-1] in b".!?" or b"\n" in piece
        if last or words >= LONG and not zlib.crc32(word) & 3:
            parts.append(text[start:end])
            sizes.append(words)
            ended.append(last)
            start, words = end, 0
    if start < len(text):
        parts.append(text[start:])
        sizes.append(words)
        ended.append(True)
    return parts, sizes, ended


def span_ends(sizes: list[int], ended: list[bool]) -> list[int]:
    """For each part that a span starts at, the index after its last one.

    Parts near the end of a text, with too little after them, start none.
    """
    def short() -> bool:
        return end < start + SPAN or words < (LEAST_WORDS if whole >= SPAN else UNPUNCTUATED_WORDS)

    ends, end, words, whole = [], 0, 0, 0
    for start, size in enumerate(sizes):
        while end < len(sizes) and short():
            words += sizes[end]
            whole += ended[end]
            end += 1
        if short():
            break
        ends.append(end)
        words -= size
        whole -= ended[start]
    return ends


def _hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part, spans = batch.slice(start, 1000), []
            for text in part.column(1).cast(pa.binary()).to_pylist():
                parts, sizes, ended = sentences(text or b"")
                keys = [b" ".join(p.split()) for p in parts]
                spans.append([xxhash.xxh3_64_intdigest(b"\n".join(keys[k:end])) - (1 << 63) for k, end in enumerate(span_ends(sizes, ended))])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, pa.list_(pa.int64()))], ["id", "spans"])


@F.arrow_udf(T.StructType().add("text", T.StringType()).add("n_sentences", T.LongType()).add("n_removed", T.LongType()))
def _without(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    rows = []
    for text, starts in zip(texts.cast(pa.binary()).to_pylist(), repeated.to_pylist()):
        parts, sizes, ended = sentences(text or b"")
        ends = span_ends(sizes, ended) if starts else []
        # Starts found in another row of the same id may lie beyond this text.
        gone = {k for start in starts or () if start < len(ends) for k in range(start, ends[start])}
        left = text if text is None or not gone else b"".join(p for k, p in enumerate(parts) if k not in gone)
        rows.append({"text": left if left is None else left.decode(), "n_sentences": len(parts), "n_removed": len(gone)})
    return pa.array(rows, pa.struct([("text", pa.string()), ("n_sentences", pa.int64()), ("n_removed", pa.int64())]))


def drop_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with repeated passages removed, and ``n_sentences`` and ``n_removed`` added or replaced.

    Null and empty texts stay as they are.  Rows without an id stay whole.  Rows that
    repeat an id count as one document.  A span within one document that occurs
    there again is a repeat too.
    """
    ids, texts = F.col(quote_identifier(doc_id)), F.col(quote_identifier(text))
    given = docs.select(ids.cast("long").alias("id"), texts.alias("text")).where("id is not null")
    hashed = given.mapInArrow(_hash_spans, "id long, spans array<long>").select("id", F.posexplode("spans").alias("at", "span"))
    spans = kept(docs.sparkSession, hashed, "sentence-spans")
    # Counting combines in each task first, so a passage in very many documents stays small.
    firsts = spans.groupBy("span").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Stored, so that the join shuffles both sides anew and Spark can split the rows of such a passage over tasks.
    firsts = kept(docs.sparkSession, firsts.drop("n"), "repeated-spans")
    later = spans.join(firsts, "span").where(F.struct("id", "at") != F.col("first"))
    repeated = later.groupBy(F.col("id").alias("_id")).agg(F.collect_set("at").alias("_repeated"))
    others = [quote_identifier(c) for c in docs.columns if c not in (text, "n_sentences", "n_removed")]
    met = docs.join(repeated, ids.cast("long") == F.col("_id"), "left").withColumn("_left", _without(texts, F.col("_repeated")))
    return met.select(*others, F.col("_left.text").alias(text), "_left.n_sentences", "_left.n_removed")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with repeated passages removed: the text left, and sentences before and removed."""
    return drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
