"""Text operators against plain versions on small rows made up for these tests."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import byte_bpe, jaccard_join, line_dedup, quality_cascade, sentence_dedup, source_mixing

PROSE = "The river rose by night and the mill stood still until the miller came back from town with flour. "
TEXTS = [None, "", "  \n\t ", PROSE * 4, PROSE * 4, "One line\nshared line \n\nlast", "SHARED LINE\nother é É", "x" * 50_000, "ab " * 3000]


def frame(spark, texts):
    """Documents with further columns named like those that operators add."""
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")


def test_repeated_words_and_counts(spark):
    docs = quality_cascade.with_parts(frame(spark, TEXTS).drop("n_words"))
    got = docs.selectExpr("doc_id", *[f"{sql} as {name}" for name, sql in quality_cascade.MEASURES.items()]).collect()
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", TEXTS[row.doc_id] or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        twice = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 500 else set(windows)
        covered = {k + j for k, w in enumerate(windows) if w in twice for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


def test_cascade_order_does_not_change_the_verdict(spark):
    docs = frame(spark, [*TEXTS, " ".join(f"w{k}" for k in range(60)), "# $ " * 60]).withColumn("_text", F.lit("x"))
    rules = quality_cascade.PROSE_RULES
    one = quality_cascade.apply_cascade(docs, rules).where("rejected_by is null").select("doc_id").collect()
    two = quality_cascade.apply_cascade(docs, dict(reversed(rules.items()))).where("rejected_by is null").select("doc_id").collect()
    assert one == two and [r.doc_id for r in one] == [9]
    assert quality_cascade.keep_prose(spark, docs.limit(0)).count() == 0
    kept = quality_cascade.keep_prose(spark, docs)
    assert kept.columns == docs.columns and [(r.doc_id, r.n_words, r._text) for r in kept.collect()] == [(9, 7, "x")]


def test_shared_lines_go_and_others_stay(spark):
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(frame(spark, TEXTS), min_documents=2).collect()}
    assert got[0].text is None and got[1].text == "" and got[2].text == TEXTS[2]
    assert got[5].text == "One line\n\nlast" and got[6].text == "other é É" and got[3].text == ""
    assert (got[5].n_lines, got[5].n_dropped, got[5].n_words) == (4, 1, 7)


def test_one_of_many_copies_reaches_the_end_of_line_and_document_dedup(spark):
    texts = [PROSE + "\nIts second line."] * 12 + [f"Text {k} has {k * k} words.\nAll rights reserved." for k in range(10)]
    docs = frame(spark, texts).withColumn("n_chars", F.length("text").cast("long"))
    lines = corpus_pipeline.drop_common_lines(spark, docs, "")
    left = {r.doc_id: r.text for r in corpus_pipeline.keep_one_of_each_group(spark, lines, "").collect()}
    assert left == {0: texts[0]} | {12 + k: f"Text {k} has {k * k} words." for k in range(10)}


def test_all_stages_keep_one_whole_text_of_each_group(spark, scratch):
    names = [f"n{k}" for k in range(2000)]
    pick = np.random.default_rng(8)
    prose = lambda: "\n".join(" ".join(pick.choice(names, 9)) for _ in range(8))
    story, notice = prose(), "All rights reserved by the publisher."
    texts = [f"{story}\nPrinted as number {k}." for k in range(12)] + [f"{prose()}\n{notice}" for _ in range(12)] + ["too short", None, ""]
    docs = frame(spark, texts).withColumns({"_id": F.lit(3), "_copy": F.lit(4)})
    docs.unionByName(docs.where("doc_id in (0, 13)")).write.parquet(f"{scratch}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = corpus_pipeline.run(spark, scratch).collect()
    got = {byte_bpe.vocabulary(path).decode(np.array(r.token_ids)).decode() for r in rows}
    assert got <= {texts[0]} | {t.removesuffix("\n" + notice) for t in texts[12:24]} and texts[0] in got
    assert all((r.n_words, r._id, r._copy) == (7, 3, 4) for r in rows) and max(Counter(r.doc_id for r in rows).values()) <= 2


def test_repeated_rows_are_mixed_as_often_as_the_mix_says(spark):
    docs = frame(spark, ["a b c d", "e f g h i"] * 4)
    docs = docs.unionByName(docs.where("doc_id = 1"))
    want = source_mixing.mix_sources(docs).groupBy("doc_id").agg(F.sum("copies").alias("n")).where("n > 0").collect()
    got = corpus_pipeline.mix_to_weights(spark, docs, "").groupBy("doc_id").count().collect()
    assert sorted(map(tuple, want)) == sorted(map(tuple, got))


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_components_equal_brute_force(spark, words, percent):
    rng = np.random.default_rng(3)
    texts = [None, "", " ", "a b", "A  b", "a b c"]
    for length in (6, 30, 60, 400):
        base = [f"w{k}" for k in rng.integers(0, 5000, length)]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8, 12):
            copy = list(base)
            for k in rng.integers(0, length, edits * length // 200 + (edits > 2)):
                copy[k] = f"e{rng.integers(0, 10**6)}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        n = min(words, len(w))
        sets.append({tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set())
    parent = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    got = jaccard_join.link_documents(frame(spark, texts), words, percent).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == [(len(s), p) for s, p in zip(sets, parent)]


@pytest.mark.parametrize("small,large", [(46, 57), (58, 72), (80, 100), (240, 300)])
def test_sets_at_the_limit_always_meet(small, large):
    rng, bounds, common = np.random.default_rng(5), jaccard_join.rings(80, 1000), np.array([], np.uint64)
    for _ in range(3000):
        shingles = rng.integers(0, 1 << 63, large).astype(np.uint64)
        places = [jaccard_join.meeting_points(np.sort(s), 80, bounds, common) for s in (shingles[:small], shingles)]
        assert len(np.intersect1d(*places))


def test_common_shingles_are_counted_in_all_documents(spark):
    # One passage in 30 of 20,000 documents; a part of them would hold it too rarely to tell.
    texts = spark.range(0, 20_000, 1, 4).selectExpr("id", "if(id % 667 = 0, 'a passage that many share', concat(id, ' of its own')) AS text")
    is_common = jaccard_join.common_slots(texts, 5)
    shared, own = jaccard_join.shingle_sets(pa.array(["a Passage that\nmany share ", "7 of its own"]), 5)
    assert is_common[jaccard_join.slots(shared)].all() and not is_common[jaccard_join.slots(own)].any() and is_common.sum() == 1


def test_mix_meets_targets(spark):
    texts = [None, ""] + ["w " * (1 + k * 37 % 90) for k in range(400)]
    rows = source_mixing.mix_sources(frame(spark, texts)).collect()
    assert len(rows) == len(texts) and all(0 <= r.copies <= 2 for r in rows)
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 0.01 * own[0].target + 2
    assert sorted(rows) == sorted(source_mixing.mix_sources(frame(spark, texts)).collect())


def test_bpe_equals_the_tokenizer_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    known = byte_bpe.vocabulary(path)
    pattern = byte_bpe.PIECES.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S").replace(r"[^\s\p", r"[^\s\p")
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=known.ranks, special_tokens={})
    texts = [*TEXTS, "aaaaaaa  don't  \n 12 é🙂"]
    for row in byte_bpe.encode_texts(frame(spark, texts), path).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert known.decode(np.array(row.token_ids, np.int32)) == text.encode()


def test_later_copies_of_a_passage_go(spark):
    passage = "".join(f"Sentence number {k} says what {k * 7} others don't. " for k in range(8))
    texts = ["Start one. " + passage + "End one.", None, "", "Quite another text here. " + passage + "Its own end.", "Alone. And clean."]
    got = {r.doc_id: r for r in sentence_dedup.drop_repeated_passages(frame(spark, texts)).collect()}
    assert [got[k].text for k in (0, 1, 2, 4)] == [texts[k] for k in (0, 1, 2, 4)]
    assert got[3].text.startswith("Quite another text here. ") and got[3].text.endswith("Its own end.") and "number 4" not in got[3].text
    assert hashlib.sha256(b"".join(sentence_dedup.sentences(passage.encode())[0])).digest() == hashlib.sha256(passage.encode()).digest()


def test_a_single_shared_sentence_stays(spark):
    licence = "This work may be shared and changed freely as long as its authors are named beside every copy. "
    texts = [f"{a} opens the {b} every morning. {licence}{b} closes late." for a, b in (("Ada", "mill"), ("Ben", "shop"), ("Cleo", "dock"))]
    assert {r.doc_id: r.text for r in sentence_dedup.drop_repeated_passages(frame(spark, texts)).collect()} == dict(enumerate(texts))


def test_long_passages_without_sentence_ends_go(spark):
    passage = " ".join(f"word{k * k}" for k in range(60)) + " "
    texts = [f"{a} {passage}{b}" for a, b in (("first here", "and more"), ("then another text", "ends so"))]
    got = {r.doc_id: r.text for r in sentence_dedup.drop_repeated_passages(frame(spark, texts)).collect()}
    assert got[0] == texts[0] and len(got[1].split()) < 30 and got[1].startswith("then another text")


def test_repeated_spans_equal_a_search_of_all_texts(spark):
    words = ["oak", "elm", "ash.", "fir", "yew!", "bay", "fig\n", "sloe"]
    texts = [" ".join(words[(k * k * n + k // 3) % 8] for k in range(90)) for n in (1, 2, 3, 5, 1)]
    seen, expected = set(), []
    for text in texts:
        parts, sizes, ended = sentence_dedup.sentences(text.encode())
        gone = set()
        for start in range(len(parts)):
            for end in range(start + sentence_dedup.SPAN, len(parts) + 1):
                least = sentence_dedup.LEAST_WORDS if sum(ended[start:end]) >= sentence_dedup.SPAN else sentence_dedup.UNPUNCTUATED_WORDS
                if sum(sizes[start:end]) >= least:
                    span = tuple(b" ".join(p.split()) for p in parts[start:end])
                    gone |= set(range(start, end)) if span in seen else set()
                    seen.add(span)
                    break
        expected.append(b"".join(p for k, p in enumerate(parts) if k not in gone).decode())
    got = {r.doc_id: r.text for r in sentence_dedup.drop_repeated_passages(frame(spark, texts)).collect()}
    assert got == dict(enumerate(expected)) and expected[0] != texts[0] and expected[4] == ""


def test_later_copies_of_short_lines_go(spark):
    menu = "".join(f"Dish {k} {k * 3}\n" for k in range(20))
    texts = ["Monday at noon\n" + menu, "Our second house has this for its guests.\n" + menu + "Closed on Sundays.", "Dish 4 12\nDish 5 15\n"]
    got = {r.doc_id: r for r in sentence_dedup.drop_repeated_passages(frame(spark, texts)).collect()}
    assert (got[0].text, got[2].text) == (texts[0], texts[2])
    assert got[1].text == "Our second house has this for its guests.\nClosed on Sundays." and got[1].n_removed == 20
