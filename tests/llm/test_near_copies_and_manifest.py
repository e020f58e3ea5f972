"""Near-copy components, Merkle manifest and conversation repair against brute force on rows made up for the tests."""

import heapq
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxcorridor.llm import conversation_repair, hyper_minhash, merkle_manifest, similar_groups

SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, bits string, tree string"


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(8)
    words = lambda n: [rng.choice("The of AND ein éa wor".split()) + str(rng.randrange(300)) for _ in range(n)]
    base, long = words(120), words(6000)
    texts = [" ".join(words(rng.randrange(3, 200))) for _ in range(40)]
    for changes in (1, 3, 6, 9, 12) * 6:  # near copies on both sides of the bound
        copy = list(base)
        for k in rng.sample(range(len(copy)), changes):
            copy[k] = "changed"
        texts.append(" ".join(copy))
    texts += [None, "", " \n", "one", "ONE", "one two", "One\tTwo", "one two one two", " ".join(long), " ".join([*long, "more"]).upper()]
    rows = [(k, text, [None, "b", "é", "a"][k % 4 if k % 3 else 3], None if k == 5 else "en", k or None, "x", "y") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[50], rows[50], (None, texts[0], None, None, None, None, None)], SCHEMA).repartition(3).cache()


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words)


def test_components_match_brute_force(documents):
    sets = {r["doc_id"]: shingles(r["text"]) for r in documents.collect() if r["doc_id"] is not None}
    root = {doc_id: doc_id for doc_id in sets}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            root[a] = min(root[a], root[b])
    found = hyper_minhash.near_copy_components(documents).collect()
    assert len(found) == documents.count()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in found if r["doc_id"] is not None} == {
        (doc_id, len(sets[doc_id]), root[doc_id], root[doc_id] == doc_id) for doc_id in sets}
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None]
    assert len(set(root.values())) < len(sets) - 15
    assert hyper_minhash.near_copy_components(documents.limit(0)).count() == 0


def test_registers_agree_as_often_as_sets_do():
    rng = np.random.default_rng(2)
    for size in (5, 60, 3000):
        agreed = []
        for _ in range(20):
            drawn = rng.integers(0, 2**48, size + size // 4, np.uint64)
            one, other = np.sort(drawn[:size]), np.sort(drawn[size // 4:])
            made = hyper_minhash.compress(hyper_minhash.least_hashes(np.r_[one, other], np.array([0, len(one), len(one) + len(other)])))
            agreed.append((made[0] == made[1]).mean())
        common = size - size // 4
        assert np.mean(agreed) == pytest.approx(common / (size + size // 4), abs=0.05)


def test_groups_larger_than_a_block_keep_all_links(spark):
    """Texts of which each shares enough with the next one only, in one group."""
    rng = np.random.default_rng(3)
    sets = [sorted({*range(k * 10, k * 10 + 100), *rng.integers(10**6, 10**9, 2).tolist()}) for k in range(60)] + [[1, 2], [3]]
    texts = spark.createDataFrame([(k, s) for k, s in enumerate(sets)], "text_id long, shingles array<long>")
    members = similar_groups.stored(texts.select(F.lit(0).alias("group"), "text_id", F.size("shingles").alias("set_size"),
                                                 F.lit(1).alias("copies")), "test_members")
    classes = similar_groups.classes_within_groups(members, texts, 75, block_shingles=900)
    assert sorted(map(tuple, classes.collect())) == [(k, 0) for k in range(1, 60)]
    counted = similar_groups.links_within_groups(members, texts, 75, block_shingles=900).groupBy("text_id").agg(F.sum("links").alias("links"))
    assert {r["text_id"]: r["links"] for r in counted.collect()} == {k: 0 if k > 59 else 1 if k in (0, 59) else 2 for k in range(62)}


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree_by_hand(nodes):
    """Root, and for each node the digests before and after its path."""
    place, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, at in enumerate(place):
            run = at // 3 * 3
            beside[k].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 3])))
        nodes, place = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)], [at // 3 for at in place]
    return nodes[0], beside


@pytest.mark.parametrize("block_levels", [1, 7])
def test_manifest_matches_trees_built_by_hand(documents, block_levels):
    trees = defaultdict(list)
    for row in documents.collect():
        values = [row[name] for name in merkle_manifest.FIELDS]
        leaf = digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])
        trees[row["source"]].append((row["doc_id"] is not None, row["doc_id"] or 0, leaf))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    built = [tree_by_hand([leaf for *_, leaf in sorted(trees[name])]) for name in names]
    root, above = tree_by_hand([subroot for subroot, _ in built])
    expected = sorted((leaf, subroot, root, str(beside + up)) for name, (subroot, all_beside), up in zip(names, built, above)
                      for (*_, leaf), beside in zip(sorted(trees[name]), all_beside))
    manifest = merkle_manifest.dataset_manifest(documents, {"changed": merkle_manifest.row_digest(F.lit("other"))}, block_levels)
    rows = manifest.withColumns({"same": merkle_manifest.folded_root(F.col("leaf"), F.col("witness")),
                                 "other": merkle_manifest.folded_root(F.col("changed"), F.col("witness"))}).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], str([tuple(pair) for pair in r["witness"]])) for r in rows) == expected
    assert all(r["same"] == root != r["other"] for r in rows)


def test_manifest_of_nothing_and_of_one_row(documents):
    assert merkle_manifest.dataset_manifest(documents.limit(0)).count() == 0
    only = merkle_manifest.dataset_manifest(documents.limit(1)).first()
    assert only["leaf"] == only["subroot"] == only["root"] and only["witness"] == []


def cheapest_repair(turns):
    """Cost, edits and roles of the best repair, by search over all of them; ``turns`` are (initial, fault)."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(waiting)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        following = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 2, edits + "I", at, following))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(waiting, (cost + 2 + extra, edits + "R", at + 1, following))
                if initial == following or (initial == "s" and not last):
                    heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, initial))


def test_repairs_are_the_cheapest(spark):
    # Made-up turns: every kind of role, blank, repeated and cut-off texts, missing turn numbers.
    rng, rows = random.Random(4), []
    for conversation in range(120):
        for turn in range(rng.randrange(1, 9)):
            text = rng.choice(["", "Yes.", "No", None, *[f"Text {rng.randrange(99)}{end}" for end in (".", "?", "! \n", "")]])
            rows.append((conversation, rng.choice([turn, turn, turn + 1, None]), rng.choice(["system", "user", "assistant", "tool", None]), text))
    rows += [(500, k, "user" if k % 2 else "assistant", f"Long {k}.") for k in range(25_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    expected_ids = spark.createDataFrame([(k,) for k in [*range(120), 500, 999]], "conv_id long")
    found = {r["conv_id"]: r for r in conversation_repair.repair_report(turns, expected_ids).collect()}
    assert len(found) == 122 and found[999]["audit"] == "" and found[999]["repaired_sha256"] == digest()
    by_conversation = defaultdict(list)
    for conversation, turn, role, text in rows:
        by_conversation[conversation].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    for conversation, own in by_conversation.items():
        seen, judged = set(), []
        for *_, role, text in sorted(own):
            words = text.strip()
            judged.append((role[:1], "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated"))
            seen.add((role, text))
        row = found[conversation]
        assert [row[name] for name in ("blank", "duplicate", "truncated")] == [
            sum(fault == name for _, fault in judged) for name in ("blank", "duplicate", "truncated")]
        assert (row["cost"], row["audit"]) == (cheapest_repair(judged) if conversation < 500 else (4, "I" + "K" * 25_000 + "I")), conversation


def test_repaired_turns_are_well_formed(spark):
    # Made-up turns.
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "There?"), (1, 2, "assistant", ""), (None, None, None, None)],
                                  "conv_id long, turn long, role string, text string")
    repaired = [(r["edit"], r["fault"], r["role"], r["text"]) for r in
                conversation_repair.repair_conversations(turns).filter("conv_id = 1").collect()]
    assert repaired == [("K", None, "user", "Hi."), ("R", None, "assistant", "There?"), ("D", "blank", None, None)]
    assert conversation_repair.repair_conversations(turns.limit(0)).count() == 0
