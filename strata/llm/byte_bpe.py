"""Byte-level BPE encoding by merge replay, and decoding.

Text is split into pieces, and equal pieces have equal tokens, so each task
encodes every distinct piece once.  New pieces are encoded together: an inverted
index from the rank of a token pair to the places where it stands is worked off
in rank order, and each merge touches only the neighbours of its place.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.functions.text import quote_identifier
from strata.llm.tables import read_table

# How this vocabulary's texts are split before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
REMEMBERED = 400_000  # pieces a task keeps
PAIR_BITS = 20  # more than the bits of a token id


class Merges:
    """Which pairs of adjacent tokens merge into which token; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        parts = ((ranks.get(token[:i]), ranks.get(token[i:]), rank) for token, rank in ranks.items() for i in range(1, len(token)))
        self.merged = {left << PAIR_BITS | right: rank for left, right, rank in parts if left is not None and right is not None}
        self.first = np.full((256, 256), -1)
        for left in range(256):
            for right in range(256):
                self.first[left, right] = ranks.get(bytes([left, right]), -1)


def replay_merges(pieces: list[bytes], merges: Merges) -> list[bytes]:
    """Token ids of each piece as 32-bit integers: always the pair of lowest rank is merged, the leftmost first.

    All pieces lie end to end, and ``places`` is the inverted index from a pair's
    rank to where it stands.  Ranks are worked off in order.  A merge looks at its
    two neighbours only, which may enter the index under new ranks.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    token = merges.bytes[data].tolist()
    after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
    after[ends - 1] = -1
    before[np.concatenate([[0], ends[:-1]])] = -1
    found = merges.first[data[:-1], data[1:]]
    found[ends[:-1] - 1] = -1
    order = np.argsort(found, kind="stable")[np.count_nonzero(found < 0) :]
    waiting, starts = np.unique(found[order], return_index=True)
    waiting = waiting.tolist()  # sorted, so a heap
    places = dict(zip(waiting, (part.tolist() for part in np.split(order, starts[1:]))))
    after, before, merged = after.tolist(), before.tolist(), merges.merged.get
    while waiting:
        rank = heapq.heappop(waiting)
        standing = places.pop(rank)
        standing.sort()
        for done, at in enumerate(standing, 1):
            right = after[at]
            # An earlier merge may have changed what stands here.
            if right < 0 or token[at] < 0 or merged(token[at] << PAIR_BITS | token[right]) != rank:
                continue
            token[at], token[right] = rank, -1
            after[at] = following = after[right]
            lower = False
            if following >= 0:
                before[following] = at
                new = merged(rank << PAIR_BITS | token[following])
                if new is not None:
                    lower = new < rank
                    if new in places:
                        places[new].append(at)
                    else:
                        places[new] = [at]
                        heapq.heappush(waiting, new)
            left = before[at]
            if left >= 0:
                new = merged(token[left] << PAIR_BITS | rank)
                if new is not None:
                    lower = lower or new < rank
                    if new in places:
                        places[new].append(left)
                    else:
                        places[new] = [left]
                        heapq.heappush(waiting, new)
            if lower and done < len(standing):  # the new pair comes first
                places[rank] = standing[done:] + places.get(rank, [])
                heapq.heappush(waiting, rank)
                break
    tokens = np.array(token, np.int32)
    stops = (4 * np.cumsum(tokens >= 0)[ends - 1]).tolist()
    left = tokens[tokens >= 0].tobytes()
    return [left[start:stop] for start, stop in zip([0, *stops], stops)]


class Vocabulary:
    """Ranks of a ``.tiktoken`` file, with what has been encoded so far."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.names = {rank: str(rank) for rank in self.tokens}
        self.merges = Merges(self.ranks)
        self.split = regex.compile(PIECES).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [self.split(text) if text else [] for text in texts]
        new = list({piece for pieces in split for piece in pieces if piece not in self.known})
        if len(self.known) > REMEMBERED:
            self.known, new = {}, list({piece for pieces in split for piece in pieces})
        for start in range(0, len(new), 20_000):
            part = new[start : start + 20_000]
            self.known.update(zip(part, replay_merges([p.encode() for p in part], self.merges)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32) for pieces in split]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file that every machine holds; each Python worker loads it once."""
    return Vocabulary(path)


def _lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))


def encode_texts(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) in place of the text; other columns pass through."""
    others = [c for c in docs.columns if c not in (text, "token_ids")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = _lists(known.encode(part.column(part.num_columns - 1).to_pylist()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], [*others, "token_ids"])

    given = docs.select(*map(quote_identifier, others), quote_identifier(text))
    schema = given.drop(text).schema.add("token_ids", T.ArrayType(T.IntegerType()))
    return given.mapInArrow(encode, schema)


def token_digests(encoded: DataFrame, path: str) -> DataFrame:
    """Per document the number of tokens, the SHA-256 of the ids in decimal, and of the bytes they decode to."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids.values.to_numpy()
                decimal = " ".join(map(known.names.__getitem__, ids.tolist())).encode()
                rows.append((doc, len(ids), hashlib.sha256(decimal).hexdigest(), hashlib.sha256(known.decode(ids)).hexdigest()))
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()))], names)

    return encoded.select("doc_id", "token_ids").mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests that show any change."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_digests(encode_texts(docs, path), path)
