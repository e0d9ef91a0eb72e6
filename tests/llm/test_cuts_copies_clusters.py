"""Fill-in-the-middle cuts, exact copies and clusters against plain versions, on small rows made up for these tests."""

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest

from strata.llm import exact_copies, fill_in_middle, heap_clusters

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
TEXTS = [None, "", "\n", "one line", "a\nb\nc\n", "a\nb\nc", "é\n\n漢字\n" * 40, "has <S> inside\nx\n", "long line " * 900 + "\nshort\n" * 70, "a\nb\nc\n", "<\n>\nS>\n", " \t\n "]


def rows_of(texts):
    return [(k * 7 + 1, text) for k, text in enumerate(texts * 6)]


def plain_rearranged(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, sha(text), sha(text)
    first, second = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:second], lines[second:]))
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), "spm" if h[3] % 100 < 50 else "psm", len(prefix), len(middle), sha(out), sha(text)


def test_rearranged_documents_equal_a_plain_version(spark, scratch):
    rows = rows_of(TEXTS)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = fill_in_middle.rearranged_documents(spark, scratch).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {k: plain_rearranged(k, text) for k, text in rows} and len(got) == len(rows)


def test_other_columns_pass_and_settings_count(spark):
    docs = spark.createDataFrame([(1, "a\nb\n", 5, "x"), (None, None, 6, None)], "doc_id long, text string, form int, _text string")
    got = {r.doc_id: r for r in fill_in_middle.fill_in_middle(docs, percent=0).collect()}
    assert got[1].text == "a\nb\n" and got[1].form == "plain" and got[1]._text == "x" and got[None].text is None
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("offsets", [[0], [0, 5], list(range(0, 90_000, 3)), np.cumsum(np.random.default_rng(3).pareto(0.7, 5000).astype(int) % 10**6 + 1).tolist()])
def test_index_gives_every_offset(offsets):
    index = fill_in_middle.RankIndex(np.array(offsets), error=500)
    ranks = np.arange(len(offsets))
    assert index.at(ranks).tolist() == offsets
    assert np.abs(index.predict(ranks) - offsets).max() <= 501 and len(index.starts) <= max(1, len(offsets) // 2 + 1)


def test_copies_equal_a_plain_version(spark, scratch):
    rows = rows_of([*TEXTS, "a b", "a \t b", "a b", " a b", "a b "])
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    docs.write.parquet(f"{scratch}/documents.parquet")
    groups = defaultdict(list)
    for k, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(k)
    want = {k: (k, min(ids), len(ids), k == min(ids), sha(text)) for text, ids in groups.items() for k in ids}
    got = exact_copies.documents_and_copies(spark, scratch).collect()
    assert {r.doc_id: tuple(r) for r in got} == want and len(got) == len(rows)


def test_copies_without_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "x", 1), (3, "x", 1), (None, "y", 1), (5, "z", 1), (5, "z", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id int")
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_copies.find_copies(docs).collect())
    assert got == [(0, 0, 1, True), (0, 3, 2, False), (3, 3, 2, True), (5, 5, 2, True), (5, 5, 2, True)]
    assert exact_copies.find_copies(docs.limit(0)).count() == 0


def test_clashing_fingerprints_are_told_apart_by_their_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_copies.F, "xxhash64", lambda column: exact_copies.F.length(column).cast("long"))
    docs = spark.createDataFrame([(1, "aa"), (2, "bb"), (3, "aa"), (4, "c")], "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in exact_copies.find_copies(docs).collect()} == {1: 1, 2: 2, 3: 1, 4: 4}


@pytest.mark.parametrize("blocks", [1, 4, exact_copies.MOST_BLOCKS])
def test_filters_merge_without_loss(blocks):
    prints = np.random.default_rng(5).integers(0, 2**64, 3000, np.uint64)
    prints[:1000] = prints[1000:2000]
    prints[:50] = prints[0]
    rows = defaultdict(list)
    for part in np.array_split(prints, 3):
        for row in exact_copies.filter_blocks(part, blocks):
            rows[row[0]].append(row)
    merged = [exact_copies.merge_filters(rows[block]) for block in sorted(rows)]
    got = [np.concatenate(part).tolist() for part in zip(*merged)]
    assert got == [x.tolist() for x in np.unique(prints, return_counts=True)]


def plain_clusters(rows, clusters=8, rounds=10):
    kept = {k: np.floor(1024 * np.array(v, float)).astype(int) for k, v in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all()}
    centroids = [kept[k] for k in sorted(kept, key=lambda k: sha(f"3:{k}"))[:clusters]]
    place = lambda: {k: min((int(((v - c) ** 2).sum()), i) for i, c in enumerate(centroids)) for k, v in kept.items()}
    for _ in range(rounds):
        nearest = place()
        for i in range(len(centroids)):
            own = [kept[k] for k, (_, cluster) in nearest.items() if cluster == i]
            centroids[i] = np.sum(own, axis=0) // len(own) if own else centroids[i]
    nearest = place()
    sums = [sum(d for d, cluster in nearest.values() if cluster == i) for i in range(len(centroids))]
    return {k: (k, i, d, sums[i], sum(sums), sha(",".join(map(str, centroids[i])))) for k, (d, i) in nearest.items()}


@pytest.mark.parametrize("case", ["spread", "ties", "few", "none"])
def test_clusters_equal_a_plain_version(spark, scratch, monkeypatch, case):
    monkeypatch.setattr(heap_clusters, "BLOCK", 50)
    rng = np.random.default_rng(6)
    vectors = {"spread": rng.normal(size=(20, 1, 64)) * 0.2 + rng.normal(size=(20, 20, 64)) * 0.1, "ties": rng.integers(0, 2, (300, 64)) * (np.arange(64) < 3) * 1.0, "few": rng.normal(size=(5, 64)), "none": np.empty((0, 64))}[case]
    rows = [(k, v) for k, v in enumerate(vectors.reshape(-1, 64).tolist())]
    rows += [(900, None), (901, []), (902, [1.0] * 63), (903, [float("nan")] * 64), (904, [None] * 64), (905, [float("-inf")] * 64)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    got = heap_clusters.clustered_vectors(spark, scratch).collect()
    assert {r.vec_id: tuple(r) for r in got} == plain_clusters(rows)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("clusters_")]


def test_only_expired_vectors_are_compared_again():
    rng = np.random.default_rng(7)
    vectors = np.concatenate([rng.integers(-40, 40, (200, 4)) + corner for corner in ([0] * 4, [1000] * 4)])
    heaps, sizes, _ = heap_clusters.reassign(vectors, None, np.array([[0] * 4, [1000] * 4]), [0.0, 0.0])
    assert sizes.tolist() == [200, 200]
    compared = []
    original, heap_clusters.squared_distances = heap_clusters.squared_distances, lambda v, c: compared.append(len(v)) or original(v, c)
    try:
        heap_clusters.reassign(vectors, heaps, np.array([[5] * 4, [990] * 4]), [30.0, 30.0])
    finally:
        heap_clusters.squared_distances = original
    assert not compared
