"""The best route of conversions from one currency to another, day by day."""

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

BUCKETS_PER_LOG_UNIT = 1_000
# A loop of conversions gains money if it yields more than one by this much.
GAIN = 1e-9
# Routes whose yields differ by less than this share are equally good.
ROUNDING = 1e-12

_ROUTES = ("processed_date date, s_fx string, r_fx string, direct_rate double, best_rate double, route array<string>, "
           "gains_in_loop boolean")


def best_yields(rates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each pair of currencies the greatest yield of any route, the next stop on it,
    and whether a loop that gains money lies on some route. ``rates`` has 0 where there
    is no conversion.

    Currencies are allowed as stops one after the other; each may improve all routes.
    """
    best, count = rates.copy(), len(rates)
    stop = np.where(rates > 0, np.arange(count)[None, :], -1)
    with np.errstate(over="ignore", invalid="ignore"):
        for by in range(count):
            through = best[:, by, None] * best[None, by, :]
            better = through > best * (1 + ROUNDING)
            best = np.where(better, np.minimum(through, 1e300), best)
            stop = np.where(better, stop[:, by, None], stop)
    joined = best > 0
    gaining = np.diag(best) > 1 + GAIN
    return best, stop, (joined[:, gaining].astype(int) @ joined[gaining].astype(int)) > 0


def _routes_of_day(pairs: pd.DataFrame) -> pd.DataFrame:
    codes = sorted({*pairs["s_fx"], *pairs["r_fx"]})
    number = {code: k for k, code in enumerate(codes)}
    rates = np.zeros((len(codes), len(codes)))
    rates[pairs["s_fx"].map(number), pairs["r_fx"].map(number)] = pairs["median"]
    best, stop, gains = best_yields(rates)
    rows = []
    for s, r in zip(*np.nonzero(best)):
        if s == r:
            continue
        route = None
        if not gains[s, r]:
            route, at = [codes[s]], s
            while at != r:
                at = stop[at, r]
                route.append(codes[at])
        rows.append((pairs["processed_date"].iloc[0], codes[s], codes[r], rates[s, r] or None,
                     None if gains[s, r] else float(best[s, r]), route, bool(gains[s, r])))
    return pd.DataFrame(rows, columns=[part.split()[0] for part in _ROUTES.split(", ")])


def best_conversion_routes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and pair of currencies, the direct rate and the route with the best yield.

    Lines are reduced to one median rate per day and directed pair. What is searched for
    routes then holds a day's currency pairs, however many payments there were.
    """
    usable = ((F.col("status") == SUCCESS) & (F.col("s_fx") != F.col("r_fx")) & is_currency_code("s_fx") & is_currency_code("r_fx")
              & is_finite_positive("s_amount_s_fx") & is_finite_positive("client_fx_rate"))
    key = ["processed_date", "s_fx", "r_fx"]
    per_rate = checkpointed(
        with_processed_time(load_tables(spark, data_dir).payments.where(usable)).where("processed_date IS NOT NULL")
        .groupBy(*key, "client_fx_rate").agg(F.count("*").alias("n"), F.sum("s_amount_s_fx").alias("w"))
        .withColumn("bucket", F.floor(F.ln("client_fx_rate") * BUCKETS_PER_LOG_UNIT)))
    return weighted_medians(per_rate, key, "client_fx_rate").groupBy("processed_date").applyInPandas(_routes_of_day, _ROUTES)
