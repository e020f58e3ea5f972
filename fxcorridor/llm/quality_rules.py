"""Rule-based quality filter: a threshold table compiled into one projection.

All measures are built-in column expressions over a document's own text, so the
filter needs no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = "\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "as", "was", "on", "be", "this", "by", "are",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "en", "est", "pour", "par", "dans", "sur",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein", "eine", "nicht", "auf", "für", "im", "dem",
    "el", "los", "las", "y", "del", "se", "por", "con", "una", "para", "al", "lo", "como", "su", "no",
)


@dataclass(frozen=True)
class Rule:
    """Keep a document if ``measure`` lies within [low, high]."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")


# Rules that every document must meet.
BASE_RULES = (
    Rule("n_words", low=50),
    Rule("repeat_ratio", high=0.5),
)
# Rules of prose: words of usual length, few symbols, some function words, few repeated lines.
PROSE_RULES = (
    Rule("mean_word_length", low=2, high=12),
    Rule("symbol_ratio", high=0.1),
    Rule("stop_word_ratio", low=0.03),
    Rule("dup_line_ratio", high=0.5),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = 3) -> Column:
    """Number of words covered by windows of ``window`` words that the array
    ``words`` holds twice or more, the first occurrence included. Windows are
    compared by a 64-bit hash."""

    def positions(hashed: Column) -> Column:
        # Equal windows stand together once sorted; keep the places of those that have an equal neighbour.
        last = F.size(hashed) - 1
        return F.array_sort(F.filter(F.transform(hashed, lambda x, i: F.when(
            ((i > 0) & (F.get(hashed, i - 1)["h"] == x["h"])) | ((i < last) & (F.get(hashed, i + 1)["h"] == x["h"])),
            x["i"])), lambda i: i.isNotNull()))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.least(F.lit(window), F.coalesce(
            F.get(starts, k + 1) - p, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def windows(w: Column) -> Column:
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - window), lambda i: F.struct(
            F.xxhash64(*[F.get(w, i + k) for k in range(window)]).alias("h"), i.alias("i"))))

    return F.when(F.size(words) <= window, F.lit(0)).otherwise(
        _let(words, lambda w: _let(windows(w), lambda hashed: _let(positions(hashed), covered))))


def text_measures(text: Column) -> dict[str, Column]:
    """Counts of one text by name; a null text counts as empty.

    Words are runs of characters other than ASCII white space.
    """
    text = F.coalesce(text, F.lit(""))
    bare = F.translate(text, SPACE_CHARS, "")
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE_CHARS, "") != "")
    line_counts = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return {
        "word_counts": _let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"))),
        "line_counts": line_counts,
        "word_chars": F.length(bare).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
    }


def _meets(rules: tuple[Rule, ...], measures: dict[str, Column]) -> Column:
    verdict = F.lit(True)
    for rule in rules:
        if rule.low > float("-inf"):
            verdict = verdict & (measures[rule.measure] >= rule.low)
        if rule.high < float("inf"):
            verdict = verdict & (measures[rule.measure] <= rule.high)
    return verdict


def text_quality(text: Column, base_rules: tuple[Rule, ...] = BASE_RULES,
                 rules: tuple[Rule, ...] = PROSE_RULES) -> Column:
    """A struct of every count of a text, base_failed and kept.

    ``kept`` is true for a text that meets all rules. Null and empty texts have
    no words and fail the base rules. Each text is judged alone, so equal texts
    get equal verdicts.
    """
    parts = text_measures(text)

    def judged(m: Column) -> Column:
        words, lines = m["word_counts"], m["line_counts"]
        at_least_one = lambda n: F.greatest(n, F.lit(1))
        measures = {
            "n_words": words["n_words"],
            "repeat_ratio": words["n_repeat_words"] / at_least_one(words["n_words"]),
            "mean_word_length": m["word_chars"] / at_least_one(words["n_words"]),
            "symbol_ratio": m["n_symbols"] / at_least_one(words["n_words"]),
            "stop_word_ratio": words["n_stop_words"] / at_least_one(words["n_words"]),
            "dup_line_ratio": lines["n_dup_lines"] / at_least_one(lines["n_lines"]),
        }
        base = _meets(base_rules, measures)
        return F.struct(words["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
                        m["n_symbols"].alias("n_symbols"), lines["n_dup_lines"].alias("n_dup_lines"),
                        words["n_repeat_words"].alias("n_repeat_words"), words["n_stop_words"].alias("n_stop_words"),
                        lines["n_lines"].alias("n_lines"), (~base).alias("base_failed"),
                        (base & _meets(rules, measures)).alias("kept"))

    measured = F.struct(*[column.alias(name) for name, column in parts.items()])
    return _let(measured, judged)
