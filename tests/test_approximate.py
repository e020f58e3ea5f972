"""Approximate reports stay within their stated error of exact answers."""

import bisect

import pytest
from pyspark.sql import functions as F

from fxcorridor.functions import is_finite_positive, parse_iso_timestamp
from fxcorridor.operators.lines import kept_dated_lines, kept_lines, oriented_rate
from fxcorridor.plans import markets, sender_sketches
from fxcorridor.sources.partial_log import PartialStateLog
from fxcorridor.sources.tables import load_tables
from tests.conftest import sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_senders_within_bounds(spark, folder):
    approx = markets.approx_distinct_senders_daily(spark, sf_dir(folder))
    exact = markets.corridor_daily_usd_volume(spark, sf_dir(folder))
    rows = exact.join(approx, ["processed_date", "base_ccy", "quote_ccy"], "full").collect()
    assert rows
    for r in rows:
        n, est = r["distinct_senders"], r["approx_senders"]
        assert n is not None and est is not None
        assert abs(est - n) <= (2 if n < 40 else 0.05 * n), (r, n, est)


def _rank_ok(values, got, q, slack=0.01):
    """``got`` is one of ``values`` whose rank lies within slack x n of the
    exact rank of quantile ``q``."""
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    if lo == hi:
        return False
    target = q * n
    return lo - slack * n - 1 <= target <= hi + slack * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rate_quantiles_within_rank_error(spark, folder):
    t = load_tables(spark, sf_dir(folder))
    kept = kept_lines(t.payments, t.corridors).where(
        F.col("processed_date").isNotNull() & is_finite_positive("client_fx_rate"))
    groups = {}
    for r in kept.select("processed_date", "base_ccy", "quote_ccy", oriented_rate().alias("v")).collect():
        groups.setdefault((r[0], r[1], r[2]), []).append(r[3])
    got = markets.approx_rate_quantiles_daily(spark, sf_dir(folder)).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["processed_date"], r["base_ccy"], r["quote_ccy"])]
        assert r["line_count"] == len(values)
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert _rank_ok(values, r[col], q), (r, col)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_quantiles_within_rank_error(spark, folder):
    t = load_tables(spark, sf_dir(folder))
    kept = kept_lines(t.payments, t.corridors).withColumn("created_ts", parse_iso_timestamp("datecreated"))
    timed = kept.where(F.col("created_ts").isNotNull() & F.col("processed_ts").isNotNull())
    groups = {}
    for r in timed.select("base_ccy", "quote_ccy", "created_ts", "processed_ts").collect():
        groups.setdefault((r[0], r[1]), []).append((r[3] - r[2]).total_seconds())
    got = markets.processing_latency_quantiles(spark, sf_dir(folder)).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["base_ccy"], r["quote_ccy"])]
        assert r["line_count"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, r[col], q), (r, col)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_senders_within_bounds(spark, folder):
    from fxcorridor.plans import senders

    lines = load_tables(spark, sf_dir(folder)).payments.where(
        (F.col("status") == "Success") & F.col("sender_id").isNotNull())
    exact = {r[0]: r[1] for r in lines.groupBy("sender_id").count().collect()}
    n = sum(exact.values())
    got = {r["sender_id"]: r["approx_lines"] for r in senders.heavy_senders_approx(spark, sf_dir(folder)).collect()}
    for sender, count in exact.items():
        if count > 0.01 * n:
            assert sender in got
        if count < 0.009 * n:
            assert sender not in got
    for sender, approx in got.items():
        assert abs(approx - exact[sender]) <= 0.001 * n
    assert got


def test_senders_of_any_window_come_from_stored_sketches(spark, tmp_path):
    data, log = sf_dir("sf0.01"), PartialStateLog(spark, str(tmp_path / "sketches"))
    t = load_tables(spark, data)
    early = t.extract_files.where("extract_date < DATE'2026-02-01'")
    assert sender_sketches.add_new_days(t.payments, early, t.corridors, log)
    first = log.states().count()
    assert sender_sketches.add_new_days(t.payments, t.extract_files, t.corridors, log)
    assert not sender_sketches.add_new_days(t.payments, t.extract_files, t.corridors, log)
    assert log.states().count() > first
    found = {tuple(r)[:3]: r["approx_senders"] for r in sender_sketches.senders_between(log.states(), t.report_periods).collect()}
    days = t.extract_files.select(F.col("file_name").alias("source_file"), "extract_date")
    exact = (kept_dated_lines(t.payments, t.corridors).join(days, "source_file")
             .join(t.report_periods, F.col("extract_date").between(F.col("start_date"), F.col("end_date")))
             .groupBy("period_name", "base_ccy", "quote_ccy").agg(F.countDistinct("sender_id").alias("n")).collect())
    assert len(found) == len(exact) > 20
    assert all(abs(found[tuple(r)[:3]] - r["n"]) <= (2 if r["n"] < 40 else 0.05 * r["n"]) for r in exact)
