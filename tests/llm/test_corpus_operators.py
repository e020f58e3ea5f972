"""Corpus operators against brute force on small rows made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fxcorridor.llm import (mixing, neighbours, packing, quality_classifier, quality_rules, repeated_strings,
                            shared_passages, sharding, similar_texts, url_filter)

SCHEMA = "doc_id long, text string, source string, rank int, copies string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    """Invented texts: copies, near copies, a common passage, odd ones and a long one."""
    rng = random.Random(3)
    words = lambda n: [rng.choice(["the", *(x + str(rng.randrange(900)) for x in "der ße éa wor ing sta".split())])
                       for _ in range(n)]
    passage, base = words(70), words(200)
    texts = [" ".join(words(rng.randrange(60, 300))) for _ in range(20)]
    texts += [" ".join(base)] * 3
    texts += [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in (20, 90, 150)]
    texts += [" ".join([*words(40), *passage, *words(30 + k)]) for k in range(4)]
    texts += [None, "", " \n\t", "one", "a\nb\nb", "wort " * 400, "x" * 450, "é" * 150, " z 日本語。 <|endoftext|>"]
    return texts + [" ".join(words(9000))]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, [None, "a", "b", "c"][min(k % 7, 3)], 1, "extra") for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[2], rows[2]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_of(documents):
    return [(r["doc_id"], r["text"] or "", r["source"]) for r in documents.collect()]


def split_words(text):
    return text.replace("\n", " ").replace("\t", " ").split(" ") if text.strip(" \n\t") else []


def test_mix_meets_each_target(documents, empty):
    mixed = mixing.mix_sources(documents).toPandas()
    assert len(mixed) == documents.count()
    per_source = mixed.groupby("source", dropna=False).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (per_source["size"] == per_source["source_size"]).all()
    assert ((per_source["taken"] - per_source["target"]).abs() <= 1).all()
    assert per_source["target"].sum() == pytest.approx(per_source["size"].sum())
    assert (mixed["taken"] <= 3 * mixed["size"]).all()
    taken = mixing.mixed_documents(documents).select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert abs(taken - mixed["taken"].sum()) <= len(mixed)
    assert mixing.mix_sources(empty).count() == 0


def test_shards_are_equal_and_hold_the_mixture(documents, empty):
    dealt = sharding.interleave_into_shards(documents, shards=4).toPandas()
    counts = dealt.groupby("shard").size()
    assert len(dealt) == documents.count() and counts.max() - counts.min() <= 1
    for _, slots in dealt.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    for source, rows in dealt.groupby("source", dropna=False):
        share = rows.groupby("shard").size().reindex(range(4), fill_value=0)
        assert share.max() - share.min() <= 2, source
    assert sharding.interleave_into_shards(empty).count() == 0


def test_quality_counts(documents):
    judged = documents.select("doc_id", "text", quality_rules.text_quality(F.col("text")).alias("q")).collect()
    for row in judged:
        words = split_words(row["text"] or "")
        words = [w for w in words if w]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (row["text"] or "").split("\n") if x.strip(" \t")]
        q = row["q"]
        assert (q["n_words"], q["n_repeat_words"], q["n_dup_lines"]) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert q["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


def test_url_rules(spark):
    urls = ["http://shop.example.com/en/x?q=1", "https://WWW.Example.com/en/", "http://a.net/fr/1", "http://a.net", "ftp//none",
            None, "http://notexample.com/en/a", "http://example.com/en"]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string")
    rules = spark.createDataFrame(url_filter.EXAMPLE_RULES, "host string, path string, verdict string")
    judged = sorted((r["page_id"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect() if r["rule"])
    assert judged == [(0, "example.com/en/", "block"), (0, "example.com/en/", "block"), (1, "www.example.com/en/", "allow"),
                      (2, "net/fr/", "block"), (6, "com/", "allow"), (7, "com/", "allow")]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_packing_places_every_token(documents, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    placed = packing.pack_documents(documents, VOCABULARY, capacity=512).toPandas()
    expected = Counter()
    for doc_id, text, _ in rows_of(documents):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 512):
            expected[doc_id, k // 512, k, len(ids[k:k + 512]), zlib.crc32(np.array(ids[k:k + 512], "<u4").tobytes())] += 1
    assert Counter(placed[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == expected
    for _, pieces in placed.sort_values("offset").groupby("sequence_id"):
        ends = (pieces["offset"] + pieces["length"]).tolist()
        assert [0, *ends[:-1]] == pieces["offset"].tolist() and ends[-1] <= 512
    assert placed["sequence_id"].nunique() <= 1.05 * placed["length"].sum() / 512 + 1
    assert packing.pack_documents(empty, VOCABULARY).count() == 0


def nearest_by_brute_force(vectors, queries, k=5):
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items()}
    return {q: [i for _, i in sorted((-round(float(units[q] @ u), 12), i) for i, u in units.items() if i != q)[:k]] for q in queries}


def found_neighbours(rows):
    found = {}
    for row in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(row["query_id"], []).append(row["id"])
    return found


def test_neighbours_are_the_nearest(spark):
    rng = np.random.default_rng(5)
    vectors = [v.tolist() for v in rng.normal(size=(300, 8))]
    vectors[7:12] = [None, [0.0] * 8, [float("nan"), *[1.0] * 7], vectors[0], vectors[0]]
    vectors[200:230] = [vectors[20]] * 30
    table = spark.createDataFrame([*enumerate(vectors), (20, vectors[20]), (30, vectors[30])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0, pruning=1.0, shard_rows=40)
    usable = {k: v for k, v in enumerate(vectors) if k not in (7, 8, 9)}
    assert found_neighbours(found.collect()) == nearest_by_brute_force(usable, [k for k in usable if k % 10 == 0])
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_relaxed_search_over_several_cells_finds_most_neighbours(spark):
    rng = np.random.default_rng(6)
    vectors = {k: v.tolist() for k, v in enumerate(np.repeat(rng.normal(size=(40, 32)), 50, 0) + 0.4 * rng.normal(size=(2000, 32)))}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = found_neighbours(neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, shard_rows=100).collect())
    expected = nearest_by_brute_force(vectors, range(0, 2000, 20))
    assert sum(len(set(found[q]) & set(near)) for q, near in expected.items()) >= 0.9 * 5 * len(expected)


def test_repeated_strings_match_brute_force(documents, empty):
    texts = [(doc_id, text.encode()) for doc_id, text, _ in rows_of(documents)]
    seen = Counter(raw[k:k + 200] for _, raw in texts for k in range(len(raw) - 199))
    expected = []
    for doc_id, raw in texts:
        cut = np.zeros(len(raw) + 1, bool)
        for k in range(len(raw) - 199):
            if seen[raw[k:k + 200]] > 1:
                cut[k:k + 200] = True
        kept = np.frombuffer(raw, np.uint8)[~cut[:-1]].tobytes()
        runs = int((cut[:-1] & ~np.r_[False, cut[:-1]][:-1]).sum())
        expected.append((doc_id, len(raw), int(cut.sum()), runs, hashlib.sha256(kept).hexdigest()))
    found = repeated_strings.remove_repeated_strings(documents).drop("kept").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert repeated_strings.remove_repeated_strings(empty).count() == 0


def test_links_match_brute_force(documents, empty):
    sets = {}
    for doc_id, text, _ in rows_of(documents):
        words = [w for w in split_words(text) if w]
        sets.setdefault(doc_id, []).append(frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))))
    flat = [(doc_id, s) for doc_id, own in sets.items() for s in own]
    links = [(doc_id, sum(len(s & t) >= 0.8 * len(s | t) for _, t in flat) - 1) for doc_id, s in flat]
    found = similar_texts.similar_text_classes(documents).collect()
    assert sorted((r["doc_id"], r["n_links"]) for r in found) == sorted(links)
    assert {r["class_id"] for r in found if 20 <= r["doc_id"] < 26} == {20}
    assert similar_texts.similar_text_classes(empty).count() == 0


def test_near_copies_made_of_common_passages_are_linked(spark):
    rng = random.Random(4)
    passages = [[f"p{k}w{j}" for j in range(25)] for k in range(30)]
    texts = [[w for passage in rng.sample(passages, 8) for w in passage] for _ in range(3000)]
    texts += [[*text[:100], "changed", *text[101:]] for text in texts[:60]]
    rows = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string").repartition(8)
    found = {r["doc_id"]: r["class_id"] for r in similar_texts.similar_text_classes(rows).collect()}
    assert [k for k in range(60) if found[k] != found[3000 + k]] == []


def test_common_passage_is_cut_from_later_documents(documents, empty):
    found = {r["doc_id"]: r["passages"] for r in shared_passages.find_shared_passages(documents).collect()}
    assert set(found) == {21, 22, 23, 24, 25, 27, 28, 29}
    assert all(p["first_word"] == 40 and p["n_words"] == 70 for k in (27, 28, 29) for p in found[k])
    cut = {r["doc_id"]: r["text"] for r in shared_passages.cut_shared_passages(documents).collect()}
    assert 21 not in cut and len(cut[27].split()) == 71 and len(cut[26].split()) == 140
    assert shared_passages.cut_shared_passages(empty).count() == 0


def test_shared_passages_do_not_depend_on_partitions(spark, documents):
    clashing = documents.withColumns({"_id": F.lit("own"), "_passages": F.lit("column")})
    found = [sorted(map(str, shared_passages.find_shared_passages(documents.repartition(n, "rank", "doc_id")).collect())) for n in (1, 7)]
    assert found[0] and found[0] == found[1]
    assert shared_passages.cut_shared_passages(clashing).columns == clashing.columns


def test_texts_that_share_an_id_are_told_apart(spark):
    """Made-up rows: two different texts of one doc_id, of which one repeats another document."""
    word = (f"w{k}" for k in range(100_000))
    texts = [" ".join(next(word) for _ in range(80)) for _ in range(3)]
    rows = spark.createDataFrame([(1, texts[0]), (2, f"{texts[1]} new {texts[0]}"), (2, texts[2]), (None, texts[2]), (None, None)],
                                 "doc_id long, text string")
    cut = sorted(((r["doc_id"] or 0, r["text"] and len(r["text"].split())) for r in shared_passages.cut_shared_passages(rows).collect()),
                 key=str)
    assert cut == [(0, 80), (0, None), (1, 80), (2, 81)]
    assert similar_texts.one_text_per_class(rows).count() == 4


def test_each_of_several_common_passages_is_found(spark):
    word = (f"w{k}" for k in range(100_000))
    words = lambda n: [next(word) for _ in range(n)]
    one, two, three, four = (words(60) for _ in range(4))
    texts = [[*one, *words(1000), *two], [*words(30), *one, *words(900), *two, *words(20)],
             [*three, *words(20), *four], [*words(10), *four, *words(30), *three]]
    rows = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: sorted((p["first_word"], p["n_words"], p["kept_first_word"]) for p in r["passages"])
             for r in shared_passages.find_shared_passages(rows).collect()}
    assert found == {1: [(30, 60, 0), (990, 60, 1060)], 3: [(10, 60, 80), (100, 60, 0)]}


def test_each_copy_of_a_common_passage_is_found(spark):
    word = (f"w{k}" for k in range(100_000))
    words = lambda n: [next(word) for _ in range(n)]
    passage, ends = words(60), words(20)
    texts = [[*words(40), *passage, *words(10)], [*passage, *words(30), *passage, *words(500), *passage, *ends],
             [*words(10), *["again"] * 100], [*words(20), *["again"] * 390, *words(5)]]
    rows = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["passages"] for r in shared_passages.find_shared_passages(rows).collect()}
    assert sorted((p["first_word"], p["n_words"], p["kept_first_word"]) for p in found[1]) == [(0, 60, 40), (90, 60, 40), (650, 60, 40)]
    left = {r["doc_id"]: r["text"].split() for r in shared_passages.cut_shared_passages(rows).collect()}
    assert not set(passage) & set(left[1]) and left[1][-20:] == ends
    # What remains of the longer run may be too short to hold a seed.
    assert 25 <= len(left[3]) < 25 + shared_passages.SEED_WINDOW + shared_passages.SEED_WORDS


def test_classifier_tells_held_out_texts_apart(spark):
    rng = random.Random(1)
    words = lambda: [rng.choice("the on of to all more some") + rng.choice("abcdef") for _ in range(rng.randrange(20, 90))]
    rows = [(k, " ".join(words()) + "." if k % 3 else " | ".join(words()).upper(), int(k % 3 > 0)) for k in range(300)]
    texts = spark.createDataFrame([*rows, (300, None, None), (301, "", None)], "doc_id long, text string, quality int")
    scored = quality_classifier.score_quality(texts, texts, F.col("doc_id") % 5 > 0).collect()
    assert len(scored) == 302 and all(0 <= r["score"] <= 1 for r in scored)
    held_out = [r for r in scored if r["doc_id"] % 5 == 0 and r["doc_id"] < 300]
    assert all(r["predicted"] == rows[r["doc_id"]][2] for r in held_out)


def test_pipeline_stages_keep_the_columns(spark, documents):
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == documents.columns
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= 1
