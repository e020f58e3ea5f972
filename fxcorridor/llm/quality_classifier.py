"""Quality classifier: regularised quadratic discriminant analysis.

Document statistics are computed by built-in functions. Class means and
covariances come from one aggregation over all labelled rows; only these small
matrices reach the driver. Each class's Cholesky factor is inverted once, and
scores are plain column arithmetic with its entries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxcorridor.llm.storage import stored

SPACE_CHARS = "\x20\x09\x0a\x0b\x0c\x0d"
DIGITS = "0123456789"
SENTENCE_MARKS = ".,;:!?"
OTHER_MARKS = "#*$%&|<>{}[]()=+_/\\~^@\"'`-"
# Weight of the covariance pooled over classes, and of its diagonal, in each class's covariance.
POOLED_WEIGHT = 0.1
DIAGONAL_WEIGHT = 0.05


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text, transformed to be closer to normal distributions.
    None depends on anything but the text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line != "")

    def removed(chars: str) -> Column:
        return F.length(text) - F.length(F.translate(text, chars, ""))

    length = F.greatest(F.length(text), F.lit(1))
    shape = F.transform(F.array(F.struct(words.alias("w"), lines.alias("l"))), lambda x: F.struct(
        F.size(x["w"]).alias("words"), F.size(F.array_distinct(x["w"])).alias("distinct_words"),
        F.size(x["l"]).alias("lines"), F.size(F.array_distinct(x["l"])).alias("distinct_lines")))[0]
    return {
        "shape": shape,
        "space": removed(SPACE_CHARS) / length,
        "digits": F.sqrt(removed(DIGITS) / length),
        "sentence_marks": F.sqrt(removed(SENTENCE_MARKS) / length),
        "other_marks": F.sqrt(removed(OTHER_MARKS) / length),
        "capitals": F.sqrt((F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))) / length),
        "length": F.log1p(F.length(text)),
    }


def add_statistics(documents: DataFrame, text_column: str = "text") -> tuple[DataFrame, list[str]]:
    """``documents`` with one double column per statistic, and their names."""
    made = documents.withColumns({f"_{k}": v for k, v in text_statistics(F.col(text_column)).items()})
    words = F.greatest(F.col("_shape.words"), F.lit(1))
    lines = F.greatest(F.col("_shape.lines"), F.lit(1))
    final = {
        "_distinct_share": F.col("_shape.distinct_words") / words,
        "_distinct_per_root": F.log1p(F.col("_shape.distinct_words") / F.sqrt(words)),
        "_repeated_lines": F.sqrt(1 - F.col("_shape.distinct_lines") / lines),
        "_words_per_line": F.log1p(words / lines),
    }
    names = ["_space", "_digits", "_sentence_marks", "_other_marks", "_capitals", "_length", *final]
    return made.withColumns(final).drop("_shape"), names


@dataclass(frozen=True)
class ClassDensity:
    """A normal density: log(prior) plus its constant, the mean, and the inverse
    of the covariance's Cholesky factor."""

    constant: float
    mean: np.ndarray
    inverse_factor: np.ndarray

    def log_density(self, values: list[Column]) -> Column:
        distance: Column = F.lit(0.0)
        for row in range(len(self.mean)):
            part: Column = F.lit(0.0)
            for column in range(row + 1):
                part = part + (values[column] - float(self.mean[column])) * float(self.inverse_factor[row, column])
            distance = distance + part * part
        return F.lit(self.constant) - distance / 2


def fit_densities(labelled: DataFrame, names: list[str], label: str, pooled_weight: float = POOLED_WEIGHT,
                  diagonal_weight: float = DIAGONAL_WEIGHT) -> dict[int, ClassDensity]:
    """A density for each of the classes 0 and 1 found in ``labelled``.

    One aggregation gives the counts, sums and products. Each covariance is
    shrunk towards the pooled one and then towards its own diagonal, so it stays
    invertible with few rows or constant statistics.
    """
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    rows = (labelled.filter(F.col(label).isin(0, 1)).groupBy(label)
            .agg(F.count("*").alias("n"), F.array(*[F.avg(n) for n in names]).alias("mean"),
                 F.array(*[F.covar_pop(names[i], names[j]) for i, j in pairs]).alias("covariance")).collect())
    if not rows:
        return {}
    total = sum(r["n"] for r in rows)
    spread = {}
    for r in rows:
        matrix = np.zeros((len(names), len(names)))
        for (i, j), value in zip(pairs, r["covariance"]):
            matrix[i, j] = matrix[j, i] = value
        spread[r[label]] = matrix
    pooled = sum(spread[r[label]] * (r["n"] / total) for r in rows)
    densities = {}
    for r in rows:
        matrix = (1 - pooled_weight) * spread[r[label]] + pooled_weight * pooled
        matrix = (1 - diagonal_weight) * matrix + np.diag(diagonal_weight * np.diag(matrix) + 1e-6)
        factor = np.linalg.cholesky(matrix)
        constant = math.log(r["n"] / total) - float(np.log(np.diag(factor)).sum())
        densities[r[label]] = ClassDensity(constant, np.array(r["mean"], float), np.linalg.inv(factor))
    return densities


def score_quality(documents: DataFrame, labels: DataFrame, trains: Column, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "quality", threshold: float = 0.3) -> DataFrame:
    """Probability that each document is of class 1 of ``label_column``.

    ``labels`` holds (id_column, label_column); only its rows for which
    ``trains`` (a condition on the id) holds are learned from. Returns one row
    per input row: the id, score and predicted (1 from ``threshold`` on). Null
    and empty texts are scored like any other. If only one class has labelled
    rows, every score is that class; with none, every score is 0.5.
    """
    measured, names = add_statistics(documents.select(F.col(id_column), F.col(text_column)), text_column)
    measured = stored(measured.select(id_column, *names), "statistics")
    known = labels.filter(trains & F.col(label_column).isNotNull()).select(id_column, label_column)
    densities = fit_densities(measured.join(known, id_column), names, label_column)
    values = [F.col(n) for n in names]
    if len(densities) == 2:
        gap = densities[0].log_density(values) - densities[1].log_density(values)
        score = 1 / (1 + F.exp(F.least(gap, F.lit(700.0))))
    else:
        score = F.lit(float(next(iter(densities), 0.5)))
    return measured.select(id_column, score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
