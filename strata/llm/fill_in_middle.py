"""Fill-in-the-middle training texts, cut at line boundaries.

A document is cut into prefix, middle and suffix at two line boundaries that a hash
of its id draws, and the parts are put in another order behind marks.

Cuts are looked up in a learned index of all line boundaries of a group of texts.
The n-th boundary's offset is close to a straight line over n, so the index keeps
few line segments, each within a fixed error of its boundaries, and one short
residual a boundary.  A lookup predicts the offset from its segment and corrects it
by the residual, which is exact.

Every text is handled whole, within one task, and nothing is shuffled.  A null text
counts as empty and stays null.  Rows are treated alone, so repeated rows come out
alike, and a null id is hashed like an empty one.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import quote_identifier
from strata.llm.tables import read_table

MARKS = ("<P>", "<S>", "<M>")  # before prefix, suffix and middle
ERROR = 4000  # bytes that a prediction may be off; residuals take 16 bits
TOGETHER = 1000  # texts that share an index
NEW_COLUMNS = {"n_lines": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long"}


class RankIndex:
    """Sorted offsets as line segments and residuals: ``at`` gives the offsets of ranks."""

    def __init__(self, offsets: np.ndarray, error: int = ERROR):
        if not 0 < error < 2**15 - 1:
            raise ValueError("residuals must fit 16 bits")
        starts, slopes = [], []
        start, base, low, high = 0, None, 0.0, 0.0
        for rank, offset in enumerate(offsets.tolist()):
            if base is not None:
                run = rank - start
                least, most = max(low, (offset - error - base) / run), min(high, (offset + error - base) / run)
                if least <= most:
                    low, high = least, most
                    continue
                slopes.append((low + high) / 2)
            starts.append(rank)
            start, base, low, high = rank, offset, 0.0, 2.0 * error + offset
        slopes.append((low + high) / 2)
        self.starts, self.slopes = np.array(starts, np.int64), np.array(slopes[: len(starts)])
        self.bases = offsets[self.starts]
        ranks = np.arange(len(offsets))
        self.residuals = (offsets - self.predict(ranks)).astype(np.int16)

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Offsets of ranks, off by at most the index's error."""
        segment = np.searchsorted(self.starts, ranks, "right") - 1
        return self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)

    def at(self, ranks: np.ndarray) -> np.ndarray:
        return self.predict(ranks) + self.residuals[ranks]


def line_index(texts: list[bytes]) -> tuple[RankIndex, np.ndarray]:
    """An index of all line boundaries of texts laid end to end, and the rank at which each text starts and ends."""
    edges = np.cumsum([0, *map(len, texts)])
    breaks = np.flatnonzero(np.frombuffer(b"".join(texts), np.uint8) == ord("\n")) + 1
    offsets = np.union1d(edges, breaks)
    return RankIndex(offsets), np.searchsorted(offsets, edges)


def _characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def rearrange(ids: list, texts: list[bytes], seed: int, percent: int, suffix_first: int, marks: tuple[bytes, ...]) -> list[tuple]:
    """Per text: its new form, number of lines, form, and characters of prefix and middle."""
    index, ranks = line_index(texts)
    lines = np.diff(ranks)
    drawn = [struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16]) for i in ids]
    draws = np.array(drawn, np.int64).reshape(-1, 4)
    cuts = np.sort(draws[:, :2] % (lines + 1)[:, None], axis=1) + ranks[:-1, None]
    edges = index.at(ranks[:-1])
    inside = (index.at(cuts.ravel()).reshape(-1, 2) - edges[:, None]).tolist()
    rows = []
    before_prefix, before_suffix, before_middle = marks
    for text, n, (first, second), (_, _, use, order) in zip(texts, lines.tolist(), inside, drawn):
        if not text or use % 100 >= percent or any(mark in text for mark in marks):
            rows.append((text, n, "plain", None, None))
            continue
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        if order % 100 < suffix_first:
            form, parts = "spm", (before_suffix, suffix, before_prefix, prefix, before_middle, middle)
        else:
            form, parts = "psm", (before_prefix, prefix, before_suffix, suffix, before_middle, middle)
        rows.append((b"".join(parts), n, form, _characters(prefix), _characters(middle)))
    return rows


def fill_in_middle(
    docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, marks: tuple[str, str, str] = MARKS,
    text: str = "text", doc_id: str = "doc_id",
) -> DataFrame:
    """``docs`` with rearranged texts and how each was cut.

    ``percent`` of the documents are rearranged, and of those ``suffix_first``
    percent start with the suffix (form ``spm``), the others with the prefix
    (``psm``).  Empty texts and texts that hold a mark stay as they are
    (``plain``).  Adds ``n_lines``, ``form``, ``prefix_chars`` and
    ``middle_chars``, replacing columns of these names.
    """
    others = [c for c in docs.columns if c != text and c not in NEW_COLUMNS]
    encoded = tuple(mark.encode() for mark in marks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(start, TOGETHER)
                ids, texts = part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist()
                new, *columns = zip(*rearrange(ids, [t or b"" for t in texts], seed, percent, suffix_first, encoded))
                new = [None if old is None else t for old, t in zip(texts, new)]
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64())
                new = pa.array(new, pa.binary()).view(pa.string())
                yield pa.RecordBatch.from_arrays([part.column(2), new, *map(pa.array, columns, types)], ["row", "new_text", *NEW_COLUMNS])

    row = F.struct(F.lit(0).alias(" "), *map(quote_identifier, others)).alias("row")
    given = docs.select(F.col(quote_identifier(doc_id)).alias("id"), F.col(quote_identifier(text)).cast("string").alias("old_text"), row)
    schema = given.select("row").schema.add("new_text", "string")
    for name, kind in NEW_COLUMNS.items():
        schema = schema.add(name, kind)
    return given.mapInArrow(cut, schema).select(*[F.col("row")[c].alias(c) for c in others], F.col("new_text").alias(text), *NEW_COLUMNS)


def restored_text(text: str = "text", form: str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of a rearranged one."""
    whole, (prefix, suffix, middle) = F.col(quote_identifier(text)), map(F.lit, marks)
    part = lambda of, mark, n: F.split_part(of, mark, F.lit(n))
    end = part(whole, middle, 2)
    psm = F.concat(part(part(whole, suffix, 1), prefix, 2), end, part(part(whole, suffix, 2), middle, 1))
    spm = F.concat(part(part(whole, prefix, 2), middle, 1), end, part(part(whole, prefix, 1), suffix, 2))
    kind = F.col(quote_identifier(form))
    return F.when(kind == "psm", psm).when(kind == "spm", spm).otherwise(whole)


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged and restored: lines, cuts, and digests of both texts."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return fill_in_middle(docs).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        digest(F.col("text")).alias("output_sha256"), digest(restored_text()).alias("restored_sha256"),
    )
