"""Wall-clock times in any session time zone, line breaks in codes, and NaN."""

import math

import pytest
from pyspark.sql import functions as F

from fxcorridor.functions import is_currency_code, parse_iso_timestamp, safe_div
from fxcorridor.plans import rates, senders, streams
from tests.conftest import sf_dir


@pytest.mark.parametrize("job", [rates.hourly_weighted_rate, senders.sender_sessions,
                                 streams.streaming_hourly_corridor_volume, streams.streaming_sender_velocity_alerts])
def test_times_do_not_depend_on_the_session_time_zone(spark, job):
    before, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = job(spark, sf_dir("sf0.01"))
            times = [F.col(c).cast("string").alias(c) for c, kind in rows.dtypes if kind != "double"]
            found.append(sorted(map(str, rows.select(*times).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1] and (found[0] or job is streams.streaming_sender_velocity_alerts)


def test_a_final_line_break_makes_text_malformed(spark):
    row = spark.createDataFrame([("USD\n", "2026-01-01 10:00:00\n")], "code string, time string").select(
        is_currency_code("code"), parse_iso_timestamp("time")).first()
    assert tuple(row) == (False, None)


def test_nan_divided_by_zero_is_missing(spark):
    rows = spark.createDataFrame([(math.nan, 0.0), (1.0, 0.0), (1.0, math.nan)], "a double, b double")
    assert [r[0] for r in rows.select(safe_div("a", "b")).collect()] == [None, math.inf, None]
