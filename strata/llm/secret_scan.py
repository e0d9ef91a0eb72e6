"""Finding credentials in text, with a random forest that removes false positives.

A pattern finds candidates: unbroken runs of letters and digits with both.  A name
and "=" or ":" in front of a value, and a full stop or colon after it, are left off.
A forest trained on labelled findings then judges each by its length, how its
characters change, how much of it dictionary words cover, whether it looks like a
path or address or has a form that only credentials have, and the words beside it.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import quote_identifier
from strata.sources.storage import fresh_dir

TRAINING_ROWS = 20_000  # labelled findings a forest is trained on, about

CANDIDATE = re.compile(r"(?=[^\s\"']*\d)[A-Za-z0-9][A-Za-z0-9_\-+/=.@:]{11,}")
# What a run may hold before its value: names followed by "=" or ":".  The scheme of an address is none.
NAME = re.compile(r"(?:[A-Za-z][\w.\-]*=|[A-Za-z][A-Za-z_.\-]*\d{0,2}:)+(?=[A-Za-z0-9+_\-]|/(?!/))")
# Cloud keys, tokens with a prefix, and JSON web tokens.
CREDENTIAL_FORMS = (
    r"^((AKIA|ASIA)[0-9A-Z]{16}|AIza[\w\-]{35}|gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{40,}|glpat-[\w\-]{20,}|xox[abeprs]-[\w\-]{10,}"
    r"|[sr]k_(live|test)_[A-Za-z0-9]{16,}|sk-[\w\-]{20,}|npm_[A-Za-z0-9]{36}|hf_[A-Za-z0-9]{30,}|eyJ[\w\-]+\.eyJ[\w\-]+\.[\w\-]+)$"
)
# Names that programs give to credentials.
SECRET_NAMES = ("token", "secret", "password", "passwd", "api_key", "apikey", "access_key", "auth", "credential", "private_key")
# Frequent English words of three or more letters.
DICTIONARY = ("the", "and", "for", "that", "with", "this", "from", "have", "not", "are", "was", "you", "all", "can", "mail",
              "example", "com", "org", "net", "www", "http", "test", "user", "name", "file", "data", "index", "page", "image", "version")

FINDING = T.StructType().add("start", T.IntegerType()).add("secret", T.StringType()).add("before", T.StringType()).add("features", T.ArrayType(T.DoubleType()))


def _kind(char: str) -> str:
    return "d" if char.isdigit() else "u" if char.isupper() else "l" if char.isalpha() else "s"


def features(candidate: str, before: str, after: str) -> list[float]:
    """What the forest sees of a candidate and the text on both sides."""
    kinds = [_kind(c) for c in candidate]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, len(kinds) - 1)
    spread = -sum(n / len(candidate) * math.log2(n / len(candidate)) for n in Counter(candidate).values())
    lower = candidate.lower()
    covered = sum(len(word) * lower.count(word) for word in DICTIONARY) / len(candidate)
    share = [kinds.count(k) / len(kinds) for k in "duls"]
    path = sum(candidate.count(c) for c in "/.@:") / len(candidate)
    named = any(name in before.lower() for name in SECRET_NAMES)
    assigned = bool(re.search(r"[=:]\s*[\"']?$", before))
    formed = bool(re.search(CREDENTIAL_FORMS, candidate))
    return [float(len(candidate)), changes, spread, covered, *share, path, float(named), float(assigned), float(after[:1] in ("'", '"')), float(formed)]


def candidates(text: str) -> list[dict]:
    """Start, value, the text before it and features of each candidate in a text."""
    found = []
    for run in CANDIDATE.finditer(text):
        name = NAME.match(run.group())
        start = run.start() + (name.end() if name else 0)
        secret = text[start : run.end()].rstrip(".:")
        before, end = text[max(0, start - 30) : start], start + len(secret)
        found.append({"start": start, "secret": secret, "before": before, "features": features(secret, before, text[end : end + 5])})
    return found


@F.arrow_udf(T.ArrayType(FINDING))
def _candidates(texts: pa.Array) -> pa.Array:
    rows = [candidates(text or "") for text in texts.to_pylist()]
    kind = pa.struct([("start", pa.int32()), ("secret", pa.string()), ("before", pa.string()), ("features", pa.list_(pa.float64()))])
    return pa.array(rows, pa.list_(kind))


def find_candidates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per candidate: ``doc_id``, ``start``, ``secret``, ``before`` and ``features``.  Null and empty texts have none."""
    return docs.select(F.col(quote_identifier(doc_id)).alias("doc_id"), F.inline(_candidates(F.col(quote_identifier(text)))))


def train_forest(findings: DataFrame, rows: int = TRAINING_ROWS) -> RandomForestClassificationModel:
    """A forest from findings with a ``label`` of 1 for real secrets and 0 for others."""
    total = findings.count()
    sample = findings.sample(fraction=min(1.0, rows / max(1, total)), seed=7)
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=7)
    model = forest.fit(sample.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label")))
    # A fitted model holds on to its session, which can't be sent to tasks; a stored one doesn't.
    path = fresh_dir(findings.sparkSession, "forest")
    model.save(path)
    return RandomForestClassificationModel.load(path)


def score_findings(findings: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """``findings`` with ``score``, the forest's chance that each is a real secret, and ``is_secret``."""
    given = findings.withColumn("_row", F.struct(*map(quote_identifier, findings.columns))).select("_row", array_to_vector("features").alias("features"))
    scored = forest.transform(given).select("_row.*", vector_to_array("probability")[1].alias("score"))
    return scored.withColumn("is_secret", F.col("score") >= 0.5)
