"""Token ids in compressed shard files that answer questions without being unpacked.

A shard holds the tokens of consecutive documents as a wavelet matrix: one
bit-plane for each bit of the ids, the highest first.  After every plane the tokens
are reordered, zeros before ones.  Counting bits in the planes (rank) leads from
a position to its token, and finding bits (select) leads back, so one file gives
single tokens, counts and occurrences.

Documents are range-partitioned by id, so the shards in order of their first id
hold all tokens in id order.  A task closes a shard once it has ``SHARD_TOKENS``,
whatever the sizes of partitions and documents.  Null texts are empty documents.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import quote_identifier
from strata.llm.tables import kept, read_table
from strata.sources.storage import fresh_dir

SHARD_TOKENS = 2_000_000
TOGETHER = 1000  # documents tokenized at once
REMEMBERED = 1_000_000  # words a task keeps the tokens of
HEADER = "<4sBQQ"  # magic, bits in an id, documents, tokens
MAGIC = b"WMT1"


def pack_shard(doc_ids: list[int], lengths: list[int], tokens: np.ndarray) -> bytes:
    """Shard file: header, document ids and lengths, then each compressed plane after its size."""
    bits = max(1, int(tokens.max(initial=0)).bit_length())
    tokens = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
    parts = [struct.pack(HEADER, MAGIC, bits, len(doc_ids), len(tokens)), np.array(doc_ids, "<i8").tobytes(), np.array(lengths, "<u8").tobytes()]
    for bit in range(bits - 1, -1, -1):
        ones = (tokens >> bit) & 1 == 1
        plane = zlib.compress(np.packbits(ones).tobytes(), 1)
        parts += [struct.pack("<Q", len(plane)), plane]
        tokens = np.concatenate([tokens.compress(~ones), tokens.compress(ones)])
    return b"".join(parts)


class Shard:
    """A shard file's content."""

    def __init__(self, data: bytes):
        magic, self.bits, docs, self.size = struct.unpack_from(HEADER, data)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = struct.calcsize(HEADER)
        self.doc_ids = np.frombuffer(data, "<i8", docs, at)
        self.lengths = np.frombuffer(data, "<u8", docs, at + 8 * docs).astype(np.int64)
        at += 16 * docs
        self.planes = []
        for _ in range(self.bits):
            (length,) = struct.unpack_from("<Q", data, at)
            plane = np.frombuffer(zlib.decompress(data[at + 8 : at + 8 + length]), np.uint8)
            self.planes.append(np.unpackbits(plane, count=self.size).astype(bool))
            at += 8 + length

    @cached_property
    def ranks(self) -> list[np.ndarray]:
        """Ones before each position of each plane."""
        return [np.concatenate([[0], np.cumsum(plane, dtype=np.int64)]) for plane in self.planes]

    def _down(self, level: int, at: int, one: bool) -> int:
        ones = self.ranks[level]
        return int(self.size - ones[-1] + ones[at]) if one else int(at - ones[at])

    def token(self, at: int) -> int:
        """The token at a position."""
        value = 0
        for level, plane in enumerate(self.planes):
            one = bool(plane[at])
            value, at = 2 * value + one, self._down(level, at, one)
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(self.bits):
            one = bool(token >> (self.bits - 1 - level) & 1)
            start, end = self._down(level, start, one), self._down(level, end, one)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before a position."""
        if token >> self.bits:
            return 0
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def find(self, token: int, k: int) -> int:
        """The position of a token's occurrence number ``k``, counted from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        at = self._range(token, self.size)[0] + k
        for level in range(self.bits - 1, -1, -1):
            ones = self.ranks[level]
            zeros = self.size - int(ones[-1])
            if at >= zeros:
                at = int(np.searchsorted(ones, at - zeros + 1)) - 1
            else:
                at = int(np.searchsorted(np.arange(self.size + 1) - ones, at + 1)) - 1
        return at

    def tokens(self) -> np.ndarray:
        """All tokens in order."""
        values = np.zeros(self.size, np.uint32)
        for level in range(self.bits - 1, -1, -1):
            plane = self.planes[level]
            zeros = self.size - int(np.count_nonzero(plane))
            above = np.empty_like(values)
            above[~plane] = values[:zeros]
            above[plane] = values[zeros:] | np.uint32(1 << (self.bits - 1 - level))
            values = above
        return values


class WordTokens:
    """Token ids by a ``tokenizers`` file.  White space separates its words, so each distinct word is encoded once.

    New words are encoded together, one on each line, as calls for single words
    take longer.  The line break, which no word holds, gets a token of its own
    that shows where each word ends.
    """

    def __init__(self, path: str):
        from tokenizers import AddedToken, Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.tokenizer.add_special_tokens([AddedToken("\n", normalized=False, special=True)])
        self.line_break = self.tokenizer.token_to_id("\n")

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [word for word in words if word not in self.known]
        if new:
            (found,) = self.tokenizer.encode_batch_fast(["".join(f"{word}\n" for word in new)], add_special_tokens=False)
            ids = np.array(found.ids, np.uint32)
            ends, data = (4 * np.flatnonzero(ids == self.line_break)).tolist(), ids.tobytes()
            starts = [0] + [end + 4 for end in ends[:-1]]
            self.known.update(zip(new, [data[start:end] for start, end in zip(starts, ends)], strict=True))
        return list(map(self.known.__getitem__, words))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts in turn, each ended by ``end_id``, and how many each has."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        numbered = words.flatten().dictionary_encode()
        number = numbered.indices.to_numpy()
        ids = self._ids(numbered.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        held = sizes[number]
        ends = np.cumsum(held)
        tokens = np.frombuffer(b"".join(ids), np.uint32)[np.repeat(starts[number] - ends + held, held) + np.arange(held.sum())]
        counted = np.concatenate([[0], ends])[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return np.insert(tokens, counted[1:], np.uint32(end_id)), np.diff(counted) + 1


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokens(path)


def write_shards(docs: DataFrame, tokenizer: str, end_id: int, path: str, text: str = "text", doc_id: str = "doc_id") -> None:
    """Tokenize texts, end each with ``end_id``, and write shard files under ``path``.

    Spark's text writer passes the bytes of a string on unchanged and adds a line
    break, which readers of a shard ignore.  So files appear only when their task
    has succeeded, in any storage that Spark can write.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ids, lengths, parts, held = word_tokens(tokenizer), [], [], [], 0
        shard = lambda: pa.RecordBatch.from_arrays([pa.array([pack_shard(ids, lengths, np.concatenate(parts))], pa.binary())], ["shard"])
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(start, TOGETHER)
                tokens, counts = known.encode(part.column(1), end_id)
                ids += part.column(0).to_pylist()
                lengths += counts.tolist()
                parts.append(tokens)
                held += len(tokens)
                if held >= SHARD_TOKENS:
                    yield shard()
                    ids, lengths, parts, held = [], [], [], 0
        if ids:
            yield shard()

    given = docs.select(F.col(quote_identifier(doc_id)).cast("long").alias("id"), quote_identifier(text)).where("id is not null")
    shards = given.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(pack, "shard binary")
    shards.select(F.col("shard").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the shards under ``path``: its id, start among all tokens, length and CRC-32."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                shard = Shard(data.as_py())
                tokens, ends = shard.tokens(), np.cumsum(shard.lengths)
                sums = [zlib.crc32(tokens[e - n : e]) for e, n in zip(ends.tolist(), shard.lengths.tolist())]
                first = np.full(len(ends), shard.doc_ids[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (shard.doc_ids, first, ends - shard.lengths, shard.lengths, np.array(sums, np.int64))],
                    ["doc_id", "shard", "inside", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    # Stored, as it is read twice.
    docs = kept(spark, files.mapInArrow(unpack, "doc_id long, shard long, inside long, n_tokens long, ids_crc32 long"), "shard-documents")
    # One row for each shard, of millions of tokens, is little even for very large corpora.
    sizes = docs.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("shard", before.alias("before"))
    return docs.join(starts, "shard").select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def tokenized_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents tokenized, written to shards and read back: place, length and checksum of each one's ids."""
    path = fresh_dir(spark, "token-shards")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_shards(read_table(spark, folder, "documents"), tokenizer, 2, path)
    return read_documents(spark, path)
