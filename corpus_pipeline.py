"""From raw documents to token ids: quality rules, line and document dedup, mixing, encoding."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_bpe import encode_texts
from strata.llm.jaccard_join import link_documents
from strata.llm.line_dedup import drop_shared_lines
from strata.llm.quality_cascade import keep_prose
from strata.llm.source_mixing import mix_sources
from strata.llm.tables import kept, read_table
from strata.plans.runs import write_and_read
from strata.sources.storage import fresh_dir, temporary_folders


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return keep_prose(spark, docs)


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest id among documents that share 80% of their five-word sequences."""
    return link_documents(docs, words=5, percent=80).select("doc_id", "component_id").distinct()


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that ten or more documents share; ``n_chars`` follows the text.

    Near copies count as one document, so they keep what only they share, and the
    next stage can keep one of them whole.
    """
    path = fresh_dir(spark, "near-copies")
    with temporary_folders(spark):
        groups = write_and_read(spark, near_copies(docs), path)
    return drop_shared_lines(docs, groups=groups).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Repeated rows of one id are one document.  Documents without an id are left
    out, as nothing tells them apart.
    """
    firsts = near_copies(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, its repeated rows together."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    met = docs.dropDuplicates(["doc_id"]).alias("d").join(copies.alias("c"), F.expr("d.doc_id = c.doc_id"))
    return met.select(F.inline(F.array_repeat(F.struct(*[F.col(f"d.`{c}`") for c in docs.columns]), F.col("c.copies"))))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the text."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources", mix_to_weights),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's rows are written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
