"""Pack tokenised documents into as few fixed-length training sequences as possible.

The packing is planned on the histogram of piece lengths, which has at most one
bin per possible length however large the corpus is. Patterns of a few lengths
that fill a sequence are enumerated; non-negative least squares finds how often
to repeat each so that together they use up the histogram; the rounded counts
are packed, and what remains goes to the best-fitting gaps. Spark then hands
every piece its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxcorridor.llm.hashing import TextBatch, text_batches
from fxcorridor.llm.running_totals import add_running_total, random_fraction
from fxcorridor.llm.storage import small_side, stored

CAPACITY = 4096
END_ID = 1
PARTNERS = 12
FIT_STEPS = 200
# Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000

_IS_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

# A pattern: (length, how many pieces of it) for one sequence, in order.
Pattern = tuple[tuple[int, int], ...]


class WordTokenizer:
    """Token ids of whole texts from a vocabulary that never joins words across
    white space, so each word is encoded once and remembered by its hash."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[int, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _ids_of(self, words: list[str], together: int) -> Iterator[bytes]:
        """The ids of each word, encoded ``together`` at a time: words of letters
        alone have one word end each, at which their common ids are split again."""
        groups = [words[at:at + together] for at in range(0, len(words), together)]
        found = self._tokenizer.encode_batch_fast([" ".join(group) for group in groups], add_special_tokens=False)
        for group, encoded in zip(groups, found):
            ids = np.array(encoded.ids, "<u4")
            ends = np.flatnonzero(self._ends_word[ids]) + 1 if together > 1 else [len(ids)]
            if len(ends) == len(group):
                raw, bounds = ids.tobytes(), [0, *(4 * end for end in ends)]
                yield from (raw[a:b] for a, b in zip(bounds, bounds[1:]))
            else:  # some letter turns into several words when normalised
                yield from self._ids_of(group, 1)

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids begin."""
        _, starts, ends, _ = texts.words()
        # A full stop or comma after a letter is always a token of its own.
        last = texts.data[ends - 1]
        marked = np.flatnonzero((ends - starts > 1) & ((last == ord(".")) | (last == ord(",")))
                                & _IS_LETTER[texts.data[np.maximum(ends - 2, 0)]])
        marks = ends[marked] - 1
        ends[marked] = marks
        starts, ends = np.insert(starts, marked + 1, marks), np.insert(ends, marked + 1, marks + 1)
        hashes, first, word = np.unique(texts.substring_hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        keys = hashes.tolist()
        ids = list(map(self._known.get, keys))
        unknown = [k for k, found in enumerate(ids) if found is None]
        raw = texts.data.tobytes()
        spelled = [(k, raw[a:b].decode()) for k, a, b in zip(unknown, starts[first[unknown]].tolist(), ends[first[unknown]].tolist())]
        for together in (1, 500):
            some = [(k, text) for k, text in spelled if text.isalpha() == (together > 1)]
            for (k, _), found in zip(some, self._ids_of([text for _, text in some], together)):
                self._known[keys[k]] = ids[k] = found
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        table, table_starts = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(lengths) - lengths
        count = lengths[word]
        place = np.r_[0, np.cumsum(count)]
        return (table[np.arange(place[-1]) + np.repeat(table_starts[word] - place[:-1], count)],
                place[np.searchsorted(starts, texts.bounds)])


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs in turn."""
    return WordTokenizer(path)


def cut_into_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                    end_id: int = END_ID) -> DataFrame:
    """Token pieces of every text (doc_id, piece, start, length, ids_crc32).

    Each text is followed by ``end_id``; only texts longer than ``capacity``
    are cut. A null or empty text gives one piece that holds ``end_id`` alone.
    """
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_path)
        for rows, texts in text_batches(batches, 1):
            ids, bounds = tokenizer.encode(texts)
            raw, out = ids.tobytes(), []
            for doc_id, start, stop in zip(rows.column(0).to_pylist(), (4 * bounds[:-1]).tolist(), (4 * bounds[1:]).tolist()):
                text = raw[start:stop] + end
                out += [(doc_id, k, k * capacity, len(cut) // 4, zlib.crc32(cut))
                        for k, cut in enumerate(text[at:at + width] for at in range(0, len(text), width))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), kinds)], names)

    return documents.select("doc_id", "text").mapInArrow(pieces, PIECES)


def candidate_patterns(histogram: np.ndarray, capacity: int, partners: int = PARTNERS) -> np.ndarray:
    """Patterns of two to four lengths that fill a sequence as well as the
    lengths present allow; 0 stands for no piece.

    Every length is combined with lengths spread evenly over the pieces, and the
    last place goes to the longest length that still fits.
    """
    present = np.flatnonzero(histogram)
    largest = np.zeros(capacity + 1, np.int64)  # the longest present length up to each size
    largest[present] = present
    largest = np.maximum.accumulate(largest)
    shares = np.cumsum(histogram[present]) / histogram.sum()
    spread = np.unique(present[np.searchsorted(shares, (np.arange(partners) + 0.5) / partners)])
    first = present[:, None, None]
    second = np.r_[0, spread][None, :, None]
    third = np.r_[0, spread][None, None, :]
    rows = np.stack(np.broadcast_arrays(first, second, third), -1).reshape(-1, 3)
    rows = rows[(rows[:, 1] >= rows[:, 2]) & (rows.sum(1) <= capacity)]
    rows = np.c_[rows, largest[capacity - rows.sum(1)]]
    return np.unique(np.sort(rows, 1)[:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """How often to repeat each pattern: non-negative least squares between the
    lengths they use and ``histogram``, by multiplicative steps."""
    target = histogram.astype(float)
    size, width = len(histogram), patterns.shape[1]
    used = patterns > 0

    def lengths_used(repeats: np.ndarray) -> np.ndarray:
        return np.bincount(patterns[used], np.repeat(repeats, width).reshape(-1, width)[used], size)

    def per_pattern(values: np.ndarray) -> np.ndarray:
        return np.where(used, values[patterns], 0).sum(1)

    wanted = per_pattern(target)
    repeats = np.full(len(patterns), target.sum() / max(1, used.sum()))
    for _ in range(steps):
        repeats *= wanted / np.maximum(per_pattern(lengths_used(repeats)), 1e-12)
    return repeats


def plan_sequences(histogram: np.ndarray, capacity: int = CAPACITY) -> list[tuple[Pattern, int]]:
    """Patterns with their repeat counts that together use every piece of
    ``histogram`` (pieces by length) exactly once."""
    left = histogram.astype(np.int64).copy()
    open_groups: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    gaps = 0  # bit g is set if some group of sequences has a gap of g

    def put(pattern: Pattern, gap: int, count: int) -> None:
        nonlocal gaps
        if count:
            open_groups[gap].append((pattern, count))
            gaps |= 1 << gap

    if left.sum():
        patterns = candidate_patterns(left, capacity)
        repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable")[:int((repeats > 0).sum())]:
            lengths, numbers = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
            count = int(min(repeats[k], (left[lengths] // numbers).min()))
            left[lengths] -= count * numbers
            put(tuple(zip(lengths[::-1].tolist(), numbers[::-1].tolist())), capacity - int(lengths @ numbers), count)
    # The rest, longest first, each into the smallest gap that takes it; equal pieces and equal gaps together.
    for length in np.flatnonzero(left)[::-1].tolist():
        pieces = int(left[length])
        while pieces:
            fitting = gaps >> length
            if fitting:
                gap = length + (fitting & -fitting).bit_length() - 1
                pattern, count = open_groups[gap].pop()
                if not open_groups[gap]:
                    gaps &= ~(1 << gap)
            else:
                gap, pattern, count = capacity, (), pieces
            each = min(gap // length, pieces)
            filled = min(count, pieces // each)
            if gap < capacity:
                put(pattern, gap, count - filled)
            put((*pattern, (length, each)), gap - each * length, filled)
            pieces -= each * filled
    return [group for groups in open_groups.values() for group in groups]


def _places(plan: list[tuple[Pattern, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first rank, end rank, pieces per sequence, first sequence,
    offset) that turn a piece's rank among its length into its place."""
    ranks: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for pattern, count in plan:
        offset = 0
        for length, each in pattern:
            rows.append((length, ranks[length], ranks[length] + each * count, each, sequence, offset))
            ranks[length] += each * count
            offset += length * each
        sequence += count
    return rows


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                   end_id: int = END_ID) -> DataFrame:
    """Place the tokens of every document in sequences of ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. Offsets within a sequence have no gaps. A null text
    counts as empty, repeated rows are all packed, and an empty table gives no
    sequences. Only the histogram and the plan, both bounded by ``capacity``,
    pass through Spark's driver.
    """
    spark = documents.sparkSession
    pieces = stored(cut_into_pieces(documents, tokenizer_path, capacity, end_id), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    places = stored(spark.createDataFrame(
        _places(plan_sequences(histogram, capacity)),
        "length long, low long, high long, each long, first_sequence long, first_offset long"), "places")
    ranked = (pieces.withColumn("one", F.lit(1))
              .withColumn("order", random_fraction(F.monotonically_increasing_id())))
    ranked = stored(ranked, "ordered_pieces")
    ranked = add_running_total(ranked, ["length"], "order", ["doc_id", "piece"], "one", "rank", int(histogram.sum()))
    placed = ranked.join(small_side(places), "length").filter("rank >= low and rank < high")
    turn = F.col("rank") - F.col("low")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + turn % F.col("each") * F.col("length")).cast("long").alias("offset"))
