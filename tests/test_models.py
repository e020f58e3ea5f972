"""Models: the USD value fit against a direct least-squares solve, the
anomaly score on held-out lines, the forecast against a hand computation,
and the segments' coverage."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fxcorridor.functions import parse_iso_timestamp
from fxcorridor.operators.lines import kept_lines
from fxcorridor.plans import models
from fxcorridor.sources.tables import load_tables
from tests.conftest import sf_dir


def _fit_by_lstsq(rows):
    """Solve one day's weighted least squares directly over its lines."""
    nodes = sorted({r[0] for r in rows} | {r[1] for r in rows})
    linked, changed = {"USD"}, True
    while changed:
        changed = False
        for s, r, *_ in rows:
            if (s in linked) != (r in linked):
                linked |= {s, r}
                changed = True
    unknown = [c for c in nodes if c in linked and c != "USD"]
    idx = {c: i for i, c in enumerate(unknown)}
    a, b, w = [], [], []
    for s, r, rate, usd in rows:
        if s not in linked:
            continue
        row = np.zeros(len(unknown))
        if r in idx:
            row[idx[r]] += 1
        if s in idx:
            row[idx[s]] -= 1
        a.append(row)
        b.append(math.log(rate))
        w.append(math.sqrt(usd))
    a, b, w = np.array(a), np.array(b), np.array(w)
    x = np.linalg.lstsq(a * w[:, None], b * w, rcond=None)[0] if unknown else []
    return {"USD": 1.0, **{c: math.exp(x[idx[c]]) for c in unknown}}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_usd_fit_matches_direct_solve(spark, folder):
    p = load_tables(spark, sf_dir(folder)).payments
    ok = p.where(
        (F.col("status") == "Success") & F.col("s_fx").rlike("^[A-Z]{3}$") & F.col("r_fx").rlike("^[A-Z]{3}$")
        & (F.col("s_fx") != F.col("r_fx")) & (F.col("client_fx_rate") > 0) & ~F.isnan("client_fx_rate")
        & (F.col("s_amount_usd") > 0) & ~F.isnan("s_amount_usd")
        & (F.col("client_fx_rate") < float("inf")) & (F.col("s_amount_usd") < float("inf"))
    ).withColumn("d", F.to_date(parse_iso_timestamp("dateprocessed"))).where(F.col("d").isNotNull())
    days = {}
    for r in ok.select("d", "s_fx", "r_fx", "client_fx_rate", "s_amount_usd").collect():
        days.setdefault(r[0], []).append((r[1], r[2], r[3], r[4]))
    got = {(r["processed_date"], r["ccy"]): r["units_per_usd"] for r in models.usd_rate_fit(spark, sf_dir(folder)).collect()}
    expected = {}
    for d, rows in days.items():
        if any("USD" in (s, r) for s, r, *_ in rows):
            for c, v in _fit_by_lstsq(rows).items():
                expected[(d, c)] = v
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-6), (k, got[k], v)


def test_anomaly_model_flags_far_rates_on_held_out_lines(spark):
    scored = models.rate_anomaly_model(spark, sf_dir("sf0.01"))
    rows = scored.select("oriented_rate", "day_rate", "score", "is_anomaly").collect()
    assert rows
    far = [r for r in rows if abs(math.log(r["oriented_rate"] / r["day_rate"])) > math.log(1.5)]
    assert far and all(r["is_anomaly"] for r in far if r["score"] is not None)
    flagged = sum(1 for r in rows if r["is_anomaly"])
    assert flagged < 0.2 * len(rows)


def test_forecast_is_the_weighted_weekday_mean_of_the_whole_history(spark):
    day = datetime.date(2026, 1, 1)
    days = lambda n: day + datetime.timedelta(days=n)
    history = {("USD", "RWF"): {k: 10.0 + k for k in range(28)}, ("USD", "NGN"): {0: 7.0, 3: 5.0}}
    daily = spark.createDataFrame([(days(k), *pair, v, 2 * v) for pair, own in history.items() for k, v in own.items()],
                                  "processed_date date, base_ccy string, quote_ccy string, send_volume double, usd_volume double")
    got = models.forecast_volumes(daily, days=3, decay=0.5).collect()
    assert {(r["base_ccy"], r["quote_ccy"], r["forecast_date"]) for r in got} == {
        (*pair, days(28 + k)) for pair in history for k in range(3)}
    for r in got:
        own = history[r["base_ccy"], r["quote_ccy"]]
        ahead = (r["forecast_date"] - day).days
        expected = sum(own.get(ahead - 7 * k, 0.0) * 0.5 ** (k - 1) for k in range(1, 5)) / 1.875
        assert math.isclose(r["send_volume_forecast"], expected) and math.isclose(r["usd_volume_forecast"], 2 * expected)


def test_liquidity_forecast_beats_repeating_the_last_week(spark):
    t = load_tables(spark, sf_dir("sf0.1"))
    kept = kept_lines(t.payments, t.corridors)
    flows = models.daily_currency_flows(kept).toPandas()
    flows["processed_date"] = pd.to_datetime(flows["processed_date"])
    flows["net"] = flows["payout"] - flows["receipts"]
    cut = flows["processed_date"].max() - pd.Timedelta(days=7)
    past = spark.createDataFrame(flows[flows["processed_date"] <= cut].drop(columns="net")).withColumn(
        "processed_date", F.to_date("processed_date"))
    forecast = models.forecast_liquidity(past).toPandas()
    assert (forecast[["expected_payout", "expected_receipts"]] >= 0).all(axis=None)
    key = ["base_ccy", "quote_ccy", "currency"]
    forecast["day"] = pd.to_datetime(forecast["need_date"])
    actual = flows.rename(columns={"processed_date": "day"})[[*key, "day", "net"]]
    before = actual.assign(day=actual["day"] + pd.Timedelta(days=7)).rename(columns={"net": "repeated"})
    both = forecast.merge(actual, how="left", on=[*key, "day"]).merge(before, how="left", on=[*key, "day"]).fillna(0.0)
    both["error"], both["repeat_error"] = (both["net_need"] - both["net"]).abs(), (both["repeated"] - both["net"]).abs()
    errors = both.groupby(key)[["error", "repeat_error"]].sum()
    days = kept.select("processed_date").distinct().count()
    busy = {tuple(r)[:2] for r in kept.groupBy("base_ccy", "quote_ccy").count().collect() if r["count"] >= 100 * days}
    ratios = [r.error / r.repeat_error for r in errors.itertuples() if r.Index[:2] in busy]
    assert ratios and sum(ratios) / len(ratios) < 1


def test_long_chain_of_currencies_is_one_component(spark, tmp_path):
    chain = [("Success", f"C{k:03d}", f"C{k + 1:03d}") for k in range(80)]
    spark.createDataFrame(chain, "status string, s_fx string, r_fx string").write.parquet(str(tmp_path / "payments.parquet"))
    assert {tuple(r) for r in models.currency_link_components(spark, str(tmp_path)).select(
        "component", "component_size").collect()} == {("C000", 81)}


def test_every_sender_gets_one_segment(spark):
    seg = models.sender_segments(spark, sf_dir("sf0.001"), k=4)
    t = load_tables(spark, sf_dir("sf0.001"))
    senders = kept_lines(t.payments, t.corridors).where(F.col("sender_id").isNotNull()).select(
        "sender_id").distinct().count()
    assert seg.count() == senders == seg.select("sender_id").distinct().count()
    used = {r[0] for r in seg.select("segment").distinct().collect()}
    assert len(used) > 1 and used <= set(range(4))


def test_sender_features_copy_no_lines(spark):
    t = load_tables(spark, sf_dir("odd"))
    plan = models.sender_features(kept_lines(t.payments, t.corridors))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "Expand" not in plan


def test_sender_features_equal_a_direct_count(spark):
    t = load_tables(spark, sf_dir("odd"))
    kept = kept_lines(t.payments, t.corridors).where(F.col("sender_id").isNotNull())
    lines = kept.select("sender_id", "channel", "processed_date", F.hour("processed_ts").alias("hour"),
                        F.concat("base_ccy", "quote_ccy").alias("pair"), "s_amount_usd").toPandas()
    timed = lines[lines["hour"].notna()]
    night = ((timed["hour"] < 6) | (timed["hour"] >= 22)).groupby(timed["sender_id"]).mean()
    groups = lines.groupby("sender_id")
    expected = pd.DataFrame({
        "payments": groups.size(), "usd": groups["s_amount_usd"].sum(), "corridors": groups["pair"].nunique(),
        "channels": groups["channel"].nunique(), "night_share": night, "active_days": groups["processed_date"].nunique(),
    }).fillna({"night_share": 0.0}).sort_index()
    got = models.sender_features(kept).toPandas().set_index("sender_id").sort_index()
    assert list(got.index) == list(expected.index)
    for column in expected:
        assert got[column].to_numpy(float) == pytest.approx(expected[column].to_numpy(float), rel=1e-9), column
