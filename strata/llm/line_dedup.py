"""Dropping lines that many documents share.

Every line is normalised to a key: ASCII white space stripped at both ends and
A-Z lower-cased.  Lines are exploded to one row each, keys are hashed, and the
distinct documents per hash are counted.  Lines whose key many documents hold
are dropped; the rest are put together again by position.

Counting combines inside each task before the shuffle, so a line that a third
of all documents hold arrives as a few rows.  Only hashes and positions are
shuffled until the end, when each text meets the positions it loses.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import quote_identifier
from strata.llm.tables import kept, read_table

MIN_DOCUMENTS = 10


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def line_keys(texts: pa.Array) -> pa.Array:
    """The hashed key of each line of a text, or null for lines of white space only."""
    keys = []
    for text in texts.cast(pa.binary()).to_pylist():
        stripped = (line.strip().lower() for line in (text or b"").split(b"\n"))
        keys.append([hashlib.blake2b(line, digest_size=16).digest() if line else None for line in stripped])
    return pa.array(keys, pa.list_(pa.binary()))


def drop_shared_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, text: str = "text", doc_id: str = "doc_id", groups: DataFrame | None = None
) -> DataFrame:
    """``docs`` without the lines whose key at least ``min_documents`` different documents hold.

    Lines of white space only always stay.  Adds ``n_lines`` (before
    dropping) and ``n_dropped``, replacing columns of these names.  A null or
    empty text is one empty line, and a null text stays null.  Repeated rows of
    one document count once and are all treated alike.  Rows without an id lose
    shared lines too, but do not count as documents.

    With ``groups`` (``doc_id`` and ``component_id``, one row per id), documents
    of one group count as one.  Near copies of a text then keep the lines that
    only they share, so that a later step can keep one of them whole.
    """
    lines = F.split(F.coalesce(F.col("_text"), F.lit("")), "\n")
    others = [c for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    whole = docs.select(
        F.struct(F.lit(0).alias("_"), *[quote_identifier(c) for c in others]).alias("_row"),
        F.col(quote_identifier(doc_id)).alias("_id"),
        F.xxhash64(quote_identifier(text)).alias("_version"),
        F.col(quote_identifier(text)).alias("_text"),
    )
    placed = whole.select("_id", "_version", F.posexplode(line_keys("_text")).alias("_at", "_key")).where("_key is not null")
    placed = kept(docs.sparkSession, placed, "line-keys")
    holders = placed.select("_id", "_key")
    if groups is not None:
        named = groups.select(F.col("doc_id").alias("_member"), F.col("component_id").alias("_group"))
        holders = holders.join(named, F.col("_id") == F.col("_member"), "left").select(F.coalesce("_group", "_id").alias("_id"), "_key")
    shared = holders.groupBy("_key").agg(F.count_distinct("_id").alias("_docs")).where(F.col("_docs") >= min_documents)
    # Stored first: Spark then sees the lines of a very common key and splits them over tasks.
    shared = kept(docs.sparkSession, shared, "shared-lines")
    lost = placed.join(shared.select("_key"), "_key").groupBy("_id", "_version").agg(F.collect_set("_at").alias("_lost"))
    lost = lost.select(F.col("_id").alias("_lost_id"), F.col("_version").alias("_lost_version"), "_lost")
    same = F.col("_id").eqNullSafe(F.col("_lost_id")) & (F.col("_version") == F.col("_lost_version"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_lost"))
    joined = F.array_join(F.transform(stay, lambda at: F.col("_lines")[at]), "\n")
    cleaned = whole.join(lost, same, "left").withColumn("_lines", lines)
    return cleaned.select(
        *[F.col("_row")[c].alias(c) for c in others],
        F.when(F.col("_lost").isNull(), F.col("_text")).otherwise(joined).alias(text),
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_lost"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of every document, with the SHA-256 of the text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept_hash = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", kept_hash.alias("kept_sha256"))
