"""Quality rules as a short-circuit cascade.

A document is kept if no rule rejects it.  The order of the rules never changes
the verdict, only the work: each rule is timed on a sample of the documents,
and the rules that reject most per second run first.  Once a rule rejects a
document, Spark's CASE expression evaluates none of the later ones.

Everything is Spark SQL over the text, so no Python runs per row.  A null text
counts as empty, and so do texts of white space only.  Repeated rows are judged
alike, and further columns pass through untouched.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import quote_identifier
from strata.llm.tables import kept, read_table

# Rows on which the rules are timed, on average.
SAMPLE_ROWS = 2000

# The text in parts, computed once per document.  Words are runs of characters
# other than ASCII white space; lines count if they hold a word.
PARTS = {
    "_text": "coalesce({text}, '')",
    "_words": r"split(btrim(_text, ' \t\n\u000b\u000c\r'), '[\\x20\\x09-\\x0D]+')",
    "_lines": r"filter(split(_text, '\n'), line -> btrim(line, ' \t\n\u000b\u000c\r') != '')",
}

# Three-word windows as 64-bit hashes; windows that share one occur repeatedly.
_WINDOWS = (
    "transform(arrays_zip(slice(_words, 1, size(_words) - 2), slice(_words, 2, size(_words) - 2),"
    " slice(_words, 3, size(_words) - 2)), window -> xxhash64(window))"
)

# Sorting windows by hash brings equal ones together.  Of those, the start
# positions in text order tell how many words they cover: three each, less what
# overlaps with the window before.
_COVERED = """
transform(array(sort_array(transform(found, (hash, at) -> struct(hash, at)))), placed ->
  transform(array(sort_array(transform(
      filter(placed, (x, i) -> x.hash <=> get(placed, i - 1).hash or x.hash <=> get(placed, i + 1).hash), x -> x.at))),
    starts -> aggregate(starts, struct(-3 as last, 0 as covered),
      (done, at) -> struct(at as last, done.covered + least(3, at - done.last) as covered), done -> done.covered))[0])[0]
"""

# What the rules look at, in terms of the parts.
MEASURES = {
    "n_words": "if(_words[0] = '', 0L, cast(size(_words) as bigint))",
    "word_chars": "cast(length(array_join(_words, '')) as bigint)",
    "n_symbols": "cast(length(_text) - length(regexp_replace(_text, '[#*$%&|<>]+', '')) as bigint)",
    "n_lines": "cast(size(_lines) as bigint)",
    "n_dup_lines": "cast(size(_lines) - size(array_distinct(_lines)) as bigint)",
    "n_capitals": r"cast(length(regexp_replace(_text, '[^\\p{Lu}]+', '')) as bigint)",
    "n_repeat_words": f"if(size(_words) < 4, 0L, cast(transform(array({_WINDOWS}), found ->"
    f" if(size(array_distinct(found)) = size(found), 0, {_COVERED}))[0] as bigint))",
}

# Rules that tell running prose from fragments, repetition, markup debris and
# shouting: the condition that rejects a document, over the measures in braces.
PROSE_RULES = {
    "under 50 words": "{n_words} < 50",
    "over half the words in repeated phrases": "100 * {n_repeat_words} > 50 * {n_words}",
    "over a symbol for ten words": "10 * {n_symbols} > {n_words}",
    "over half the lines repeated": "100 * {n_dup_lines} > 50 * {n_lines}",
    "over half the characters are capitals": "100 * {n_capitals} > 50 * {word_chars}",
    "words over 15 characters on average": "{word_chars} > 15 * {n_words}",
}


def with_parts(docs: DataFrame, text: str = "text") -> DataFrame:
    for name, sql in PARTS.items():
        docs = docs.withColumn(name, F.expr(sql.replace("{text}", quote_identifier(text))))
    return docs


def order_by_yield(
    spark: SparkSession, docs: DataFrame, rules: Mapping[str, str] = PROSE_RULES, text: str = "text", sample_rows: int = SAMPLE_ROWS
) -> dict[str, str]:
    """The rules, those with most rejections per second on a sample first.

    The sample only sets the order.  On an empty table the order stays as given.
    """
    total = docs.count()
    if not total:
        return dict(rules)
    texts = docs.select(F.col(quote_identifier(text)).alias("text")).sample(fraction=min(1.0, sample_rows / total), seed=7)
    sample = with_parts(kept(spark, texts, "rule-sample"))
    rate = {}
    for name, rule in rules.items():
        count = sample.select(F.count(F.when(F.expr(rule.format(**MEASURES)), 1)))
        count.collect()  # compiles the rule before it is timed
        started = time.perf_counter()
        rate[name] = count.first()[0] / (time.perf_counter() - started)
    return dict(sorted(rules.items(), key=lambda rule: -rate[rule[0]]))


def apply_cascade(docs: DataFrame, rules: Mapping[str, str], text: str = "text", measured: bool = False) -> DataFrame:
    """Add ``rejected_by``: the first rule, in the given order, that rejects the document, or null.

    Measures are computed only for documents that reach a rule which needs them.
    With ``measured``, they and the text's parts are read from columns of their names.
    """
    known = {name: name if measured else f"({sql})" for name, sql in MEASURES.items()}
    cases = " ".join(f"when {rule.format(**known)} then '{name}'" for name, rule in rules.items())
    verdict = F.expr(f"case {cases} end").alias("rejected_by")
    if measured:
        return docs.select("*", verdict)
    # Inside a struct, no column of the documents can be taken for a part.
    row = F.struct(*[quote_identifier(c) for c in docs.columns if c != "rejected_by"]).alias("row")
    judged = with_parts(docs.select(row, F.col(quote_identifier(text)).alias("text"))).select("row", verdict)
    return judged.select("row.*", "rejected_by")


def keep_prose(spark: SparkSession, docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    rows = docs.select(F.struct(*map(quote_identifier, docs.columns)).alias("row"), F.col(quote_identifier(text)).alias("text"))
    judged = apply_cascade(rows, order_by_yield(spark, docs, text=text))
    # A filter would be moved below the text's parts and split each text again for every use.
    return judged.select(F.inline(F.when(F.col("rejected_by").isNull(), F.array("row"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document: counts of words, their characters, symbols and repeats, and whether it is kept.

    ``base_failed`` marks texts under 50 words or with over half their words in
    repeated phrases.  ``kept`` is false for these and for any that a rule of
    the cascade rejects; ``rejected_by`` names that rule.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rules = order_by_yield(spark, docs)
    measured = with_parts(docs).select("doc_id", *PARTS, *[F.expr(sql).alias(name) for name, sql in MEASURES.items()])
    failed = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"
    return apply_cascade(measured, rules, measured=True).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.expr(failed).alias("base_failed"), F.expr(f"not ({failed}) and rejected_by is null").alias("kept"), "rejected_by",
    )
