"""Models over the payment history: a consistent USD value per currency and
day, the currency graph's connected markets, sender segments, a rate
anomaly score and a volume forecast.

The heavy part of each model is a Spark aggregation that reduces lines to a
small table (pairs per day, edges, senders' features, corridor days). Only
where a step needs linear algebra on such a per-day table does it run in a
pandas function per group (``applyInPandas``), and that group holds one
day's currency pairs, never lines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fxcorridor.functions import SUCCESS, is_currency_code, is_finite_positive, total
from fxcorridor.operators import rates, state
from fxcorridor.operators.joins import broadcast_if_small
from fxcorridor.operators.lines import kept_lines, oriented_rate, with_processed_time
from fxcorridor.session import checkpointed
from fxcorridor.sources.tables import load_tables

USD = "USD"

_FIT_SCHEMA = "processed_date date, ccy string, units_per_usd double, line_count bigint"


def solve_usd_values(pairs: pd.DataFrame) -> pd.DataFrame:
    """Weighted least squares for one day's log rates.

    ``pairs`` holds one row per directed pair: ``s_fx, r_fx, w`` (summed
    weights), ``wy`` (summed weight x log rate) and ``n`` (lines). The
    normal equations of min sum w (y - (x_r - x_s))^2 with x_USD = 0 are
    solved over the currencies linked to USD.
    """
    day = pairs["processed_date"].iloc[0]
    nodes = sorted(set(pairs["s_fx"]) | set(pairs["r_fx"]))
    if USD not in nodes:
        return pd.DataFrame(columns=["processed_date", "ccy", "units_per_usd", "line_count"])
    adj = {c: set() for c in nodes}
    for s, r in zip(pairs["s_fx"], pairs["r_fx"]):
        adj[s].add(r)
        adj[r].add(s)
    linked, todo = {USD}, [USD]
    while todo:
        for nxt in adj[todo.pop()]:
            if nxt not in linked:
                linked.add(nxt)
                todo.append(nxt)
    unknown = [c for c in nodes if c in linked and c != USD]
    index = {c: i for i, c in enumerate(unknown)}
    lap = np.zeros((len(unknown), len(unknown)))
    rhs = np.zeros(len(unknown))
    touches = {c: 0 for c in linked}
    for s, r, w, wy, n in pairs[["s_fx", "r_fx", "w", "wy", "n"]].itertuples(index=False):
        if s not in linked:
            continue
        touches[s] += n
        touches[r] += n
        i, j = index.get(r), index.get(s)
        if i is not None:
            lap[i, i] += w
            rhs[i] += wy
        if j is not None:
            lap[j, j] += w
            rhs[j] -= wy
        if i is not None and j is not None:
            lap[i, j] -= w
            lap[j, i] -= w
    x = np.linalg.solve(lap, rhs) if unknown else np.zeros(0)
    values = {USD: 0.0, **{c: x[index[c]] for c in unknown}}
    return pd.DataFrame({
        "processed_date": day,
        "ccy": list(values),
        "units_per_usd": np.exp(list(values.values())),
        "line_count": [touches[c] for c in values],
    })


def usd_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per USD of every currency linked to USD, per processing day.

    Lines are summed per day and directed pair in Spark; each day's small
    system is then solved in one pandas call.
    """
    lines = with_processed_time(load_tables(spark, data_dir).payments.where(F.col("status") == SUCCESS))
    ok = (F.col("processed_date").isNotNull() & is_currency_code("s_fx") & is_currency_code("r_fx")
          & (F.col("s_fx") != F.col("r_fx")) & is_finite_positive("client_fx_rate")
          & is_finite_positive("s_amount_usd"))
    pairs = lines.where(ok).groupBy("processed_date", "s_fx", "r_fx").agg(
        F.sum("s_amount_usd").alias("w"),
        F.sum(F.col("s_amount_usd") * F.ln("client_fx_rate")).alias("wy"),
        F.count("*").alias("n"))
    return pairs.groupBy("processed_date").applyInPandas(solve_usd_values, _FIT_SCHEMA)


def currency_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the graph of currencies linked by successful
    payments, labelled by their smallest currency text.

    Lines are reduced to distinct edges first; the smallest label then
    spreads along edges, one join per round, until no label changes. Each
    round's labels are checkpointed to cut the lineage.
    """
    paid = load_tables(spark, data_dir).payments.where(F.col("status") == SUCCESS)
    nodes = paid.select(F.explode(F.array("s_fx", "r_fx")).alias("ccy")).where(
        F.col("ccy").isNotNull()).distinct()
    links = paid.where(F.col("s_fx").isNotNull() & F.col("r_fx").isNotNull()).select(
        F.col("s_fx").alias("a"), F.col("r_fx").alias("b")).distinct()
    edges = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = edges.checkpoint()
    labels = nodes.select("ccy", F.col("ccy").alias("component")).checkpoint()
    changed = True
    while changed:
        offered = edges.join(labels.withColumnRenamed("ccy", "a"), "a").select(
            F.col("b").alias("ccy"), "component")
        updated = labels.unionByName(offered).groupBy("ccy").agg(
            F.min("component").alias("component")).checkpoint()
        changed = updated.join(labels.withColumnRenamed("component", "old"), "ccy").where(
            F.col("component") != F.col("old")).limit(1).count()
        labels = updated
    size = F.count("*").over(Window.partitionBy("component"))
    return labels.withColumn("component_size", size).select("ccy", "component", "component_size")


# --- sender segments -------------------------------------------------------------

SEGMENT_FEATURES = ("log_payments", "log_usd", "log_avg_usd", "corridors", "channels",
                    "night_share", "active_days")


def sender_features(kept: DataFrame) -> DataFrame:
    """One row per sender: counts, amounts, breadth and timing of its kept lines."""
    hour = F.hour("processed_ts")
    # A sender has few corridors, channels and days, so small sets tell them apart.
    # Distinct counts would copy every line once for each of the three.
    different = lambda value: F.size(F.collect_set(value))
    per_sender = kept.where(F.col("sender_id").isNotNull()).groupBy("sender_id").agg(
        F.count("*").alias("payments"),
        total("s_amount_usd").alias("usd"),
        different(F.struct("base_ccy", "quote_ccy")).alias("corridors"),
        different("channel").alias("channels"),
        F.try_divide(F.count_if((hour < 6) | (hour >= 22)), F.count(hour)).alias("night_share"),
        different("processed_date").alias("active_days"),
    )
    return per_sender.select(
        "sender_id", "payments", "usd",
        F.log1p("payments").alias("log_payments"),
        F.log1p(F.greatest(F.col("usd"), F.lit(0.0))).alias("log_usd"),
        F.log1p(F.greatest(F.col("usd") / F.col("payments"), F.lit(0.0))).alias("log_avg_usd"),
        F.col("corridors").cast("double").alias("corridors"),
        F.col("channels").cast("double").alias("channels"),
        F.coalesce("night_share", F.lit(0.0)).alias("night_share"),
        F.col("active_days").cast("double").alias("active_days"),
    )


def sender_segments(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Behaviour segments of senders: k-means (Spark ML) over standardised
    per-sender features, one row per sender with its segment and features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    t = load_tables(spark, data_dir)
    # One row per sender, read by the scaler, every k-means pass and the
    # final assignment: written once to the checkpoint folder instead of
    # being recomputed from the lines each time.
    features = sender_features(kept_lines(t.payments, t.corridors)).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select(
        "sender_id", F.col("segment").cast("int").alias("segment"), "payments", "usd",
        F.col("corridors").cast("bigint").alias("corridors"),
        F.col("channels").cast("bigint").alias("channels"), "night_share",
        F.col("active_days").cast("bigint").alias("active_days"))


# --- rate anomaly model -------------------------------------------------------------

ANOMALY_THRESHOLD = 6.0
MAD_TO_SIGMA = 1.4826
QUANTILE_ACCURACY = 10_000


def rate_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept dated lines with their partner and the log of their oriented
    rate over the day's corridor weighted rate."""
    t = load_tables(spark, data_dir)
    kept = kept_lines(t.payments, t.corridors).where(F.col("processed_date").isNotNull())
    daily = checkpointed(rates.daily_weighted_rate(kept).where(is_finite_positive("weighted_rate")).select(
        *rates.DAILY_KEY, F.col("weighted_rate").alias("day_rate")))
    files = t.extract_files.select(F.col("file_name").alias("source_file"), "partner_code", "extract_date")
    lines = kept.where(is_finite_positive("client_fx_rate")).withColumn("oriented_rate", oriented_rate())
    joined = lines.join(broadcast_if_small(daily), list(rates.DAILY_KEY)).join(files, "source_file", "left")
    return joined.withColumn("log_dev", F.ln(F.col("oriented_rate") / F.col("day_rate")))


def fit_rate_model(deviations: DataFrame, keys: tuple[str, ...] = ("partner_code", *rates.CORRIDOR)) -> DataFrame:
    """Per partner and corridor, or other ``keys``: median and scaled MAD of the log deviation."""
    keys = list(keys)
    med = deviations.groupBy(*keys).agg(
        F.percentile_approx("log_dev", 0.5, QUANTILE_ACCURACY).alias("median_dev"),
        F.count("*").alias("train_lines"))
    spread = deviations.join(med, keys).groupBy(*keys).agg(
        F.percentile_approx(F.abs(F.col("log_dev") - F.col("median_dev")), 0.5, QUANTILE_ACCURACY)
        .alias("mad"))
    return med.join(spread, keys).withColumn("scale", F.greatest(F.col("mad") * MAD_TO_SIGMA, F.lit(1e-4)))


def score_lines(deviations: DataFrame, model: DataFrame, corridor_model: DataFrame,
                threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Distance of each line's rate from what is normal for its partner and corridor, or
    for the corridor alone where the partner had no lines there to learn from."""
    fallback = corridor_model.select(*rates.CORRIDOR, F.col("median_dev").alias("corridor_dev"), F.col("scale").alias("corridor_scale"))
    scored = (deviations.join(broadcast_if_small(model), ["partner_code", *rates.CORRIDOR], "left")
              .join(broadcast_if_small(fallback), list(rates.CORRIDOR), "left")
              .withColumn("score", F.abs(F.col("log_dev") - F.coalesce("median_dev", "corridor_dev"))
                          / F.coalesce("scale", "corridor_scale")))
    return scored.select(
        "txn_id", "source_file", "partner_code", "processed_date", *rates.CORRIDOR, "oriented_rate",
        "day_rate", "score", F.coalesce(F.col("score") > threshold, F.lit(False)).alias("is_anomaly"))


def rate_anomaly_model(spark: SparkSession, data_dir: str, train_fraction: float = 0.67) -> DataFrame:
    """Learn each partner's and corridor's normal rate deviation from the
    files of the earlier part of the extract days and score the lines of the
    later files against it. The split day comes from the file manifest."""
    deviations = rate_deviations(spark, data_dir)
    files = load_tables(spark, data_dir).extract_files
    span = files.agg(F.min("extract_date").alias("lo"), F.max("extract_date").alias("hi")).first()
    if span is None or span["lo"] is None:
        return score_lines(deviations, fit_rate_model(deviations), fit_rate_model(deviations, rates.CORRIDOR))
    cut = span["lo"] + (span["hi"] - span["lo"]) * train_fraction
    train = checkpointed(deviations.where(F.col("extract_date") <= F.lit(cut)).select("partner_code", *rates.CORRIDOR, "log_dev"))
    test = deviations.where(F.col("extract_date") > F.lit(cut))
    return score_lines(test, checkpointed(fit_rate_model(train)), checkpointed(fit_rate_model(train, rates.CORRIDOR)))


# --- volume forecast -------------------------------------------------------------

FORECAST_DAYS = 7
# Weight of a week against the week after it.
WEEK_DECAY = 0.8


def daily_corridor_volumes(kept: DataFrame) -> DataFrame:
    return kept.where(F.col("processed_date").isNotNull()).groupBy(*rates.DAILY_KEY).agg(
        total("weight").alias("send_volume"), total("s_amount_usd").alias("usd_volume"))


def weekday_means(daily: DataFrame, keys: tuple[str, ...], values: tuple[str, ...], days: int = FORECAST_DAYS,
                  decay: float = WEEK_DECAY) -> DataFrame:
    """Seasonal mean forecast of ``values`` for the ``days`` days after the last day
    of any key: for each key, the mean of the same weekday over the whole history,
    where each week weighs ``decay`` times the week after it and days without a
    row count as zero."""
    everything = Window.partitionBy()
    dated = daily.select("*", F.min("processed_date").over(everything).alias("first_day"),
                         F.max("processed_date").over(everything).alias("last_day"),
                         F.explode(F.sequence(F.lit(1), F.lit(days))).alias("horizon")).withColumn(
        "forecast_date", F.date_add("last_day", F.col("horizon")))
    back = F.datediff("forecast_date", "processed_date")
    weight = F.when(back % 7 == 0, F.pow(F.lit(decay), back / 7 - 1)).otherwise(0.0)
    weeks = F.greatest(F.floor(F.datediff("forecast_date", "first_day") / 7), F.lit(1))
    weights = F.aggregate(F.sequence(F.lit(1).cast("long"), weeks), F.lit(0.0),
                          lambda total, week: total + F.pow(F.lit(decay), week - 1))
    return dated.withColumn("weights", weights).groupBy(*keys, "forecast_date", "horizon", "weights").agg(
        *[F.sum(weight * F.col(value)).alias(value) for value in values]).select(
        *keys, "forecast_date", "horizon", *[(F.col(value) / F.col("weights")).alias(value) for value in values])


def forecast_volumes(daily: DataFrame, days: int = FORECAST_DAYS, decay: float = WEEK_DECAY) -> DataFrame:
    """Forecast of each corridor's daily volumes by their weekday means."""
    return weekday_means(daily, rates.CORRIDOR, ("send_volume", "usd_volume"), days, decay).withColumnsRenamed(
        {"send_volume": "send_volume_forecast", "usd_volume": "usd_volume_forecast"})


def daily_volume_forecast(spark: SparkSession, data_dir: str, days: int = FORECAST_DAYS) -> DataFrame:
    """Send and USD volume forecast per corridor for the next ``days`` days."""
    t = load_tables(spark, data_dir)
    return forecast_volumes(daily_corridor_volumes(kept_lines(t.payments, t.corridors)), days)


# --- liquidity of payout accounts --------------------------------------------------

def daily_currency_flows(kept: DataFrame) -> DataFrame:
    """Paid out and received per processing day, corridor and currency. Every line
    pays out its receive currency and takes in its send currency."""
    def finite(name: str):
        return F.when(F.abs(F.col(name)) < float("inf"), F.col(name))

    flows = F.array(F.struct(F.col("r_fx").alias("currency"), finite("r_amount_r_fx").alias("payout"), F.lit(None).cast("double").alias("receipts")),
                    F.struct(F.col("s_fx").alias("currency"), F.lit(None).cast("double").alias("payout"), finite("s_amount_s_fx").alias("receipts")))
    return (kept.where(F.col("processed_date").isNotNull()).select(*rates.DAILY_KEY, F.inline(flows))
            .groupBy(*rates.DAILY_KEY, "currency").agg(total("payout").alias("payout"), total("receipts").alias("receipts")))


def forecast_liquidity(flows: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected payout, receipts and net need per coming day, corridor and currency.
    A day on which reversals outweigh payments needs nothing."""
    expected = weekday_means(flows, (*rates.CORRIDOR, "currency"), ("payout", "receipts"), days)
    payout, receipts = (F.greatest(F.col(name), F.lit(0.0)) for name in ("payout", "receipts"))
    return expected.select(F.col("forecast_date").alias("need_date"), *rates.CORRIDOR, "currency",
                           payout.alias("expected_payout"), receipts.alias("expected_receipts"),
                           (payout - receipts).alias("net_need"))


def corridor_liquidity_needs(spark: SparkSession, data_dir: str, days: int = FORECAST_DAYS) -> DataFrame:
    """Payout currency that each corridor will need on each of the next ``days``
    days, net of what it takes in. Each payment counts once, by its current line."""
    t = load_tables(spark, data_dir)
    current = state.current_lines(state.with_file_order(t.payments, t.extract_files), (
        "status", "s_fx", "r_fx", "dateprocessed", "s_amount_s_fx", "r_amount_r_fx", "client_fx_rate"))
    return forecast_liquidity(daily_currency_flows(kept_lines(current, t.corridors)), days)
