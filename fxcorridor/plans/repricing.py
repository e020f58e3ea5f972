"""Days on which a partner changed its margin on a currency pair."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxcorridor.functions import SUCCESS, is_currency_code, is_finite_positive
from fxcorridor.operators.lines import with_processed_time
from fxcorridor.operators.medians import weighted_medians
from fxcorridor.session import checkpointed
from fxcorridor.sources.tables import load_tables

SERIES = ("partner_code", "s_fx", "r_fx")
BUCKETS_PER_UNIT = 10_000  # of margin
PENALTY = 5.0
# Sums of squares that differ by less than this share are equal.
ROUNDING = 1e-12

_RUNS = ("partner_code string, s_fx string, r_fx string, first_day date, last_day date, day_count bigint, "
         "margin double, previous_margin double")


def smoothed(margins: np.ndarray) -> np.ndarray:
    """Each value replaced by the median of itself and its neighbours, the outermost
    ones by the median of the outermost three."""
    if len(margins) < 3:
        return margins
    inner = np.median(np.lib.stride_tricks.sliding_window_view(margins, 3), axis=1)
    return np.r_[inner[0], inner, inner[-1]]


def level_runs(margins: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series into runs (start, end) of about equal margins: squared deviations from
    the runs' means plus a penalty for each run are least, and runs are few. The penalty
    grows with the usual change from day to day."""
    count = len(margins)
    penalty = PENALTY * np.log(count) * np.median(np.diff(margins) ** 2) if count > 1 else 0.0
    levels = smoothed(margins)
    levels = levels - levels.mean()
    sums, squares = np.r_[0, np.cumsum(levels)], np.r_[0, np.cumsum(levels**2)]
    slack = ROUNDING * max(squares[-1], penalty)
    best, runs, start = np.zeros(count + 1), np.zeros(count + 1, int), np.zeros(count + 1, int)
    for end in range(1, count + 1):
        first = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - first)
        costs = best[:end] + np.maximum(spread, 0) + penalty
        least = np.flatnonzero(costs <= costs.min() + slack)
        start[end] = least[np.argmin(runs[least])]
        best[end], runs[end] = costs[start[end]], runs[start[end]] + 1
    found, end = [], count
    while end:
        found.append((int(start[end]), end))
        end = int(start[end])
    return found[::-1]


def _runs_of_series(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("processed_date", ignore_index=True)
    margins, days = series["median"].to_numpy(float), series["processed_date"]
    levels, rows, previous = smoothed(margins), [], None
    for start, end in level_runs(margins):
        level = float(levels[start:end].mean())
        rows.append((*series.loc[0, list(SERIES)], days[start], days[end - 1], end - start, level, previous))
        previous = level
    return pd.DataFrame(rows, columns=[part.split()[0] for part in _RUNS.split(", ")])


def partner_repricing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days with one margin level per partner and currency pair; each run after
    the first begins with a repricing.

    Lines are reduced to one median margin per day before a series is looked at, so a
    series holds no more rows than the calendar has days. Lines of files that the
    manifest lacks have no partner and are left out.
    """
    t = load_tables(spark, data_dir)
    priced = (F.col("status") == SUCCESS) & (F.col("s_fx") != F.col("r_fx")) & is_currency_code("s_fx") & is_currency_code("r_fx")
    for name in ("client_fx_rate", "s_fx_to_usd", "r_fx_to_usd", "s_amount_usd"):
        priced &= is_finite_positive(name)
    margin = 1 - F.col("client_fx_rate") / (F.col("s_fx_to_usd") / F.col("r_fx_to_usd"))
    files = t.extract_files.select(F.col("file_name").alias("source_file"), "partner_code")
    per_file = with_processed_time(t.payments.where(priced)).where("processed_date IS NOT NULL").groupBy(
        "source_file", "s_fx", "r_fx", "processed_date", margin.alias("line_margin")).agg(
        F.count("*").alias("n"), F.sum("s_amount_usd").alias("w"))
    key = [*SERIES, "processed_date"]
    # The files of a partner seldom share a day's margin, so they are not added up before the medians.
    per_margin = checkpointed(per_file.join(files, "source_file", "left").where("partner_code IS NOT NULL").select(
        *key, "line_margin", "n", "w", F.floor(F.col("line_margin") * BUCKETS_PER_UNIT).alias("bucket")))
    return weighted_medians(per_margin, key, "line_margin").groupBy(*SERIES).applyInPandas(_runs_of_series, _RUNS)
