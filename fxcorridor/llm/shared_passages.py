"""Find and cut passages that stand, perhaps slightly changed, in an earlier document.

Word windows sampled from every text are seeds. Each seed that several documents
share links them to the first of these. For every such pair of documents the
seeds are chained in order at the least gap cost, with a Fenwick tree. Passages
that stand far apart or in another order make chains of their own. Each chain is
then aligned word by word, which also extends it past its outer seeds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxcorridor.llm.hashing import scramble, sliding_minimum, text_batches, window_hashes
from fxcorridor.llm.storage import MAX_NARROW_ROWS, small_side, stored

MIN_WORDS = 50
SEED_WORDS = 8
SEED_WINDOW = 16  # one seed at least in so many consecutive word windows
GAP_COST = 0.1  # per word of either text between two seeds of a chain
MISMATCH_COST = 3  # words that must agree to make up for one that differs
MAX_GAP = 12  # words in a row that may differ within a passage

# A seed that makes up one of so many parts of all seeds is a common one.
COMMON_SEEDS = 10_000

DOC = "struct<doc_id:long,text_key:long>"
PASSAGE = "first_word long, n_words long, kept_doc_id long, kept_first_word long, n_equal long"


def chosen_windows(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least of each SEED_WINDOW consecutive windows of a text, or of all if there
    are fewer. Text i has the windows from ``starts[i]`` to ``ends[i]``."""
    mask = np.uint64((1 << int(len(hashes) + 1).bit_length()) - 1)
    marks = scramble(hashes) & ~mask | np.arange(len(hashes), dtype=np.uint64)
    chosen = [np.zeros(0, np.uint64)]
    if len(marks) >= SEED_WINDOW:
        reach = np.zeros(len(marks) + 1, np.int64)  # of windows from which SEED_WINDOW lie in the same text
        long = ends - starts >= SEED_WINDOW
        reach[starts[long]] += 1
        np.subtract.at(reach, ends[long] - SEED_WINDOW + 1, 1)
        chosen.append(sliding_minimum(marks, SEED_WINDOW)[np.cumsum(reach)[:len(marks) - SEED_WINDOW + 1] > 0])
    short = (ends > starts) & (ends - starts < SEED_WINDOW)
    chosen.append(np.array([marks[a:b].min() for a, b in zip(starts[short], ends[short])], np.uint64))
    return np.unique((np.concatenate(chosen) & mask).astype(np.int64))


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seeds of each text, with every place where they stand."""
    for rows, texts in text_batches(batches, 1):
        words, _, _, bounds = texts.words()
        windows = window_hashes(words, SEED_WORDS)
        chosen = chosen_windows(windows, bounds[:-1], np.maximum(bounds[1:] - SEED_WORDS + 1, bounds[:-1]))
        text = np.searchsorted(bounds, chosen, side="right") - 1
        ends = np.searchsorted(text, np.arange(len(rows) + 1)).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(windows[chosen].view(np.int64)),
                                            pa.array(chosen - bounds[text])], ["seed", "place"])
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(pa.array(ends), pairs)], ["doc", "seeds"])


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two bytes of hash for each word: enough to compare words at given places."""
    for rows, texts in text_batches(batches, 1):
        words, _, _, bounds = texts.words()
        codes = (words >> np.uint64(48)).astype(np.uint16)
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(
            [codes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], ["doc", "codes"])


def seed_chains(places: np.ndarray) -> list[list[tuple[int, int]]]:
    """All seeds (place in one text, place in the other) in chains that follow each
    other in both texts, those with the best sum of words less gap costs first.

    A Fenwick tree over the second places holds the best chain that ends at or
    before each of them. A chain that branches off a better one starts there.
    """
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    if len(places) < 2 or ((np.diff(places[:, 1]) > 0).all() and (np.diff(places[:, 0]) > 0).all()
                           and np.diff(places.sum(1)).max() * GAP_COST < SEED_WORDS):
        return [[(x, y) for x, y in places.tolist()]]
    ranks = (np.unique(places[:, 1], return_inverse=True)[1] + 1).tolist()
    size = max(ranks)
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (size + 1)
    previous, total, waiting = [-1] * len(places), [0.0] * len(places), []
    rows = places.tolist()
    for k, (x, y) in enumerate(rows):
        if k and x != rows[k - 1][0]:  # seeds at one place cannot follow each other
            for done in waiting:
                value, at = (total[done] + GAP_COST * sum(rows[done]), done), ranks[done]
                while at <= size:
                    tree[at] = max(tree[at], value)
                    at += at & -at
            waiting = []
        best, at = (float("-inf"), -1), ranks[k] - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (x + y)
        total[k] = SEED_WORDS + max(0.0, gain)
        previous[k] = best[1] if gain > 0 else -1
        waiting.append(k)
    chains, used = [], [False] * len(rows)
    for at in np.argsort(-np.array(total), kind="stable").tolist():
        chain = []
        while at >= 0 and not used[at]:
            used[at] = True
            chain.append((rows[at][0], rows[at][1]))
            at = previous[at]
        if chain:
            chains.append(chain[::-1])
    return chains


def _reach(one: np.ndarray, other: np.ndarray) -> tuple[int, int]:
    """How far two texts go on alike from their start, and how many words agree
    up to there. Few differing words are passed over if enough agree after them."""
    size = min(len(one), len(other))
    far = 0
    while True:  # look at longer and longer parts, so most calls stay short
        look = min(size, max(64, 4 * far))
        equal = one[:look] == other[:look]
        gain = np.cumsum(np.where(equal, 1, -MISMATCH_COST))
        far = int(np.argmax(gain)) + 1 if look and gain.max() > 0 else 0
        if look == size or far < look - MAX_GAP:
            return far, int(equal[:far].sum())


def align_chain(one: np.ndarray, other: np.ndarray, chain: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Passages (start in one, length, start in other, equal words) along a chain."""
    passages = []
    x, y = chain[0]
    back, equal = _reach(one[:x][::-1], other[:y][::-1])
    start, other_start, end, other_end = x - back, y - back, x, y
    for x, y in [*chain[1:], (None, None)]:
        ahead, agree = _reach(one[end:x], other[other_end:y])
        end, other_end, equal = end + ahead, other_end + ahead, equal + agree
        if x is None:
            break
        if x < end or y < other_end:
            continue
        back, agree = _reach(one[end:x][::-1], other[other_end:y][::-1])
        if max(x - back - end, y - back - other_end) > MAX_GAP:
            passages.append((start, end - start, other_start, equal))
            start, other_start, equal = x - back, y - back, 0
        end, other_end, equal = x, y, equal + agree
    return [*passages, (start, end - start, other_start, equal)]


def common_passages(one: np.ndarray, other: np.ndarray, places: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Passages of all chains of seeds. Seeds within a passage already found add none."""
    passages, found = [], np.zeros(len(one), bool)
    for chain in seed_chains(places):
        chain = [(x, y) for x, y in chain if not found[x:x + SEED_WORDS].all()]
        if chain:
            aligned = align_chain(one, other, chain)
            for start, length, _, _ in aligned:
                found[start:start + length] = True
            passages += aligned
    return passages


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        docs, kept, *values = batch.columns
        kept_ids = kept.field("doc_id").to_pylist()
        for k, (places, one, other) in enumerate(zip(*(column.to_pylist() for column in values))):
            seeds = np.array([(p["place"], p["kept_place"]) for p in places], np.int64)
            for start, length, kept_start, equal in common_passages(np.frombuffer(one, np.uint16), np.frombuffer(other, np.uint16), seeds):
                out.append((k, start, length, kept_ids[k], kept_start, equal))
        names = ["doc", "first_word", "n_words", "kept_doc_id", "kept_first_word", "n_equal"]
        row, *columns = [pa.array(c, pa.int64()) for c in (zip(*out) if out else [()] * len(names))]
        yield pa.RecordBatch.from_arrays([docs.take(row), *columns], names)


def _long_runs(min_words: int):
    """The passages of a document that alone or joined cover ``min_words`` words in a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for passages in batch.column(1).to_pylist():
                runs: list[list[dict]] = []
                end = -1
                for p in sorted(passages, key=lambda p: (p["first_word"], -p["n_words"], p["kept_doc_id"] or 0)):
                    if p["first_word"] > end or not runs:
                        runs.append([])
                    runs[-1].append(p)
                    end = max(end, p["first_word"] + p["n_words"])
                kept.append([p for r in runs if max(p["first_word"] + p["n_words"] for p in r) - r[0]["first_word"] >= min_words
                             for p in r])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, batch.schema.field(1).type)], ["doc", "passages"])
    return run


def _identified(documents: DataFrame) -> DataFrame:
    """``doc``, which orders texts by doc_id and tells those that share one apart, and ``text``."""
    return documents.select(_identity(), "text")


def _identity() -> Column:
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")).alias("doc")


def _links(seeds: DataFrame) -> DataFrame:
    """Each seed of a later document with the first document that holds it.

    Seeds that make up a ten-thousandth of all or more are looked up in a small table,
    so no task gets all places of a common one."""
    total = seeds.count()
    shared = stored(seeds.groupBy("seed").agg(F.min(F.struct("doc", "place")).alias("kept"), F.max("doc").alias("last"), F.count("*").alias("places"))
                    .filter("last > kept.doc").select("seed", F.col("kept.doc").alias("kept"), F.col("kept.place").alias("kept_place"), "places"),
                    "shared_seeds")
    common = F.col("places") >= max(1, total / COMMON_SEEDS)
    frequent, others = shared.filter(common).drop("places"), shared.filter(~common).drop("places")
    rare = seeds.join(F.broadcast(frequent.select("seed")), "seed", "left_anti").join(others.hint("shuffle_hash"), "seed")
    return seeds.join(F.broadcast(frequent), "seed").unionByName(rare).filter("doc > kept")


def _found(documents: DataFrame, min_words: int) -> DataFrame:
    """Rows (doc, passages) for each document that has shared passages."""
    texts = _identified(documents)
    seeds = stored(texts.mapInArrow(_seeds, f"doc {DOC}, seeds array<struct<seed:long,place:long>>"), "seeds").select("doc", F.inline("seeds"))
    pairs = stored(_links(seeds).groupBy("doc", "kept").agg(F.collect_set(F.struct("place", "kept_place")).alias("places")), "pairs")
    involved = stored(pairs.select("doc").unionByName(pairs.select(F.col("kept").alias("doc"))).distinct(), "involved")
    codes = stored(texts.join(small_side(involved), "doc", "left_semi")
                   .mapInArrow(_word_codes, f"doc {DOC}, codes binary").dropDuplicates(["doc"]), "word_codes")
    found = (pairs.join(codes, "doc").join(codes.toDF("kept", "kept_codes"), "kept")
             .select("doc", "kept", "places", "codes", "kept_codes").mapInArrow(_passages, f"doc {DOC}, {PASSAGE}"))
    fields = [F.col(part.split()[0]) for part in PASSAGE.split(", ")]
    listed = found.groupBy("doc").agg(F.collect_list(F.struct(*fields)).alias("passages"))
    listed_type = "array<struct<" + PASSAGE.replace(" long", ":long") + ">>"
    return listed.mapInArrow(_long_runs(min_words), f"doc {DOC}, passages {listed_type}").filter("size(passages) > 0")


def find_shared_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``min_words`` words or more that a document with a smaller
    doc_id holds as well, word for word or with few changes.

    Returns rows (doc_id, passages), one per text that has such passages.
    Each passage names its first word and length, the document that keeps the
    text and the place there, and how many words are equal. A long passage can consist
    of several that follow each other, each kept by another document. Null and short
    texts have none; an empty table gives no rows. Repeated rows are one document.
    Different texts may share a doc_id or lack one: they are told apart, and null
    comes first.
    """
    return _found(documents, min_words).select("doc.doc_id", "passages")


def _without_passages(text: int, names: list[str]):
    """Rows whose last column lists passages: without it, and with those words cut
    from column ``text``. Rows of which no word is left are dropped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_batches(batches, text):
            _, starts, _, bounds = texts.words()
            data, out = texts.data.tobytes(), []
            for k, passages in enumerate(rows.column(rows.num_columns - 1).to_pylist()):
                at, end = int(texts.bounds[k]), int(texts.bounds[k + 1])
                places = [*starts[bounds[k]:bounds[k + 1]].tolist(), end]
                pieces, word, left = [], 0, len(places) - 1
                for first, stop in sorted((p["first_word"], p["first_word"] + p["n_words"]) for p in passages):
                    first = max(first, word)
                    if stop > first:
                        pieces.append(data[at:places[first]])
                        at, word, left = places[stop], stop, left - (stop - first)
                out.append(b"".join([*pieces, data[at:end]]).decode() if left else None)
            cut = pa.array(out, rows.column(text).type)
            columns = [cut if k == text else rows.column(k) for k in range(rows.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(columns, names).filter(cut.is_valid())
    return run


def cut_shared_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with each shared passage left only in the first document that
    holds it. Documents of which nothing remains are dropped."""
    passages = stored(_found(documents, min_words), "passages")
    identity = F.struct(F.col("row.doc_id").cast("long").alias("doc_id"), F.xxhash64(F.coalesce("row.text", F.lit(""))).alias("text_key"))
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    listed = rows.join(small_side(passages, lists="passages"), identity == F.col("doc")).select(
        *[F.col(f"row.`{name}`").alias(f"_{k}") for k, name in enumerate(documents.columns)], "passages")
    changed = listed.mapInArrow(_without_passages(documents.columns.index("text"), documents.columns), documents.schema)
    others = rows.join(small_side(passages.select("doc"), MAX_NARROW_ROWS), identity == F.col("doc"), "left_anti")
    return others.select("row.*").unionByName(changed)
