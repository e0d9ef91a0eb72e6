"""Shards, archives, vectors and secrets on small rows made up for these tests."""

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import cap_filters, secret_scan, token_shards, warc


def test_shard_answers_equal_the_tokens():
    tokens = np.random.default_rng(1).integers(0, 300, 3000).astype(np.uint32)
    shard = token_shards.Shard(token_shards.pack_shard([4], [3000], tokens) + b"\n")
    assert (shard.tokens() == tokens).all() and all(shard.token(k) == tokens[k] for k in range(0, 3000, 71))
    for token in (0, 7, 299, 5000):
        places = np.flatnonzero(tokens == token).tolist()
        assert shard.count(token) == len(places) and [shard.find(token, k) for k in range(len(places))] == places


def test_documents_come_back_in_order(spark, scratch):
    rows = [(3, "b c"), (1, None), (2, ""), (9, "d " * 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_shards.write_shards(docs, path, 2, f"{scratch}/shards")
    got = token_shards.read_documents(spark, f"{scratch}/shards").orderBy("doc_id").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(1, 0, 1), (2, 1, 1), (3, 2, 3), (9, 5, 501)]


def test_new_words_are_encoded_together_as_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words, plain, given = token_shards.WordTokens(path), Tokenizer.from_file(path), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return encoder.encode_batch_fast(texts, **options)

    encoder, words.tokenizer = words.tokenizer, Counting()
    texts = ["It's a<|endoftext|>b, e\u0301 x\u00a0y", None, " \n\t", "\u0301 \u0301a\x85b it's\n\nIT'S 12", "a b, \x1f c"]
    tokens, counts = words.encode(pa.array(texts), 2)
    want = [plain.encode(text or "", add_special_tokens=False).ids + [2] for text in texts]
    assert tokens.tolist() == sum(want, []) and counts.tolist() == list(map(len, want))
    assert words.encode(pa.array(texts), 2)[0].tolist() == tokens.tolist() and len(given) == 1


def test_captures_are_assembled_from_archives(spark, scratch):
    long = "<p>WARC/1.0\r\n\r\n" + "é" * 60
    pages = [(5, "http://a/\r\nx", long), (2, None, long), (3, "u", None), (4, "u", ""), (7, "u", "short"), (8, "u", "short")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    got = {r.metadata.uri + r.response.id: r for r in warc.assemble_captures(warc.read_records(spark, f"{scratch}/warc")).collect()}
    kinds = {r.response.id.split(":")[2]: r.response for r in got.values()}
    assert len(kinds) == 6 and kinds["5"].type == "revisit" and ":2:" in kinds["5"].refers_to
    assert kinds["2"].block.endswith(long.encode()) and kinds["8"].type == "response"
    assert kinds["5"].payload_bytes == len(long.encode()) and kinds["3"].payload_bytes == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 32))
    vectors = np.concatenate([base, base[:30] * 3 + rng.normal(size=(30, 32)) * 0.2, base[:1].repeat(20, 0)])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, []), (902, [0.0] * 32), (903, [float("nan")] * 32), (904, [None] * 32)]
    got = {r.vec_id: r for r in cap_filters.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum(1) - 1
    found = np.array([got[k].n_links for k in range(len(vectors))])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum()
    assert all(got[k].n_links == 0 and got[k].kept for k in range(900, 905))


def test_forest_separates_held_out_findings(spark):
    observed = Observation()  # from then on, the session can't be sent to tasks
    spark.range(3).observe(observed, F.count("id").alias("rows")).collect()
    rng = np.random.default_rng(4)
    hexes = lambda n: "".join(rng.choice(list("0123456789abcdef"), n))
    # Made-up values: none of these tokens or addresses is real.
    real = [(k, f'set token = "a1{hexes(38)}" here') for k in range(0, 200, 2)]
    other = [(k, f"write to user.{k}@mail{k}.example.com or see www.example.com/page{k}/index") for k in range(1, 200, 2)]
    found = secret_scan.find_candidates(spark.createDataFrame([*real, *other, (500, None), (501, "")], "doc_id long, text string"))
    labelled = found.selectExpr("*", "cast(doc_id % 2 = 0 as int) as label")
    forest = secret_scan.train_forest(labelled.where("doc_id < 140"))
    held = secret_scan.score_findings(labelled.where("doc_id >= 140"), forest).collect()
    assert held and np.mean([r.is_secret == (r.label == 1) for r in held]) > 0.95


def test_archived_pages_equal_a_plain_version(spark, scratch):
    texts = [None, "", "short", "short", "<p>" + "ab" * 60, "é" * 60, "<p>" + "ab" * 60, "\r\n\r\n" * 40, "<p>" + "ab" * 60]
    rows = [(20 - k, f"http://h/{k}", text, k) for k, text in enumerate(texts)]
    rows += rows[3:6]
    spark.createDataFrame(rows, "page_id long, url string, html string, digest int").write.parquet(f"{scratch}/pages.parquet")
    first = {}
    for page, _, text, _ in sorted(rows, key=lambda row: row[0]):
        first.setdefault(text, page)
    want = []
    for page, _, text, _ in rows:
        payload = (text or "").encode()
        again = len(payload) >= 100 and first[text] != page
        want.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first[text] if again else None))
    got = [tuple(r) for r in warc.archived_pages(spark, scratch).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
