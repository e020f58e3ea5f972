"""Streaming jobs: a stream stopped and restarted from its saved progress
ends with the same table as the batch job over all lines."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fxcorridor.operators import state as operators
from fxcorridor.operators.rates import DAILY_KEY
from fxcorridor.plans import rates, state, streams
from fxcorridor.plans.reference_sql import reference_sql
from fxcorridor.sources.tables import load_tables
from fxcorridor.streaming import jobs, replacements
from fxcorridor.streaming.sinks import ChangeLog
from fxcorridor.streaming.sources import parquet_stream
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck_result

CHUNKS = 3


@pytest.fixture(scope="module")
def landing(spark):
    """The odd tables' lines, split into arrival chunks by file order, plus
    a function that lands the next chunk in a landing folder."""
    t = load_tables(spark, sf_dir("odd"))
    ranked = t.extract_files.select(
        F.col("file_name").alias("source_file"),
        F.ntile(CHUNKS).over(Window.orderBy("received_at", "file_name")).alias("chunk"))
    lines = t.payments.join(ranked, "source_file", "left").fillna({"chunk": CHUNKS})
    folder = tempfile.mkdtemp(prefix="landing-")
    landed = []

    def land(n):
        for k in range(len(landed) + 1, n + 1):
            lines.where(F.col("chunk") == k).drop("chunk").coalesce(1).write.parquet(f"{folder}/chunk-{k}")
            landed.append(k)

    return folder, land


@pytest.mark.parametrize("job,batch", [
    ("streaming_daily_weighted_rate", rates.daily_weighted_rate),
    ("streaming_daily_weighted_rate_deduplicated", state.daily_weighted_rate_deduplicated),
    ("streaming_latest_state", state.payment_latest_state),
])
def test_restarted_stream_equals_batch(spark, landing, job, batch):
    folder, land = landing
    out = tempfile.mkdtemp(prefix=f"{job}-")
    run = getattr(streams, job)
    land(1)
    run(spark, sf_dir("odd"), out_dir=out, lines_dir=f"{folder}/*")
    land(CHUNKS)
    got = run(spark, sf_dir("odd"), out_dir=out, lines_dir=f"{folder}/*")
    again = run(spark, sf_dir("odd"), out_dir=out, lines_dir=f"{folder}/*")
    expected = batch(spark, sf_dir("odd")).toPandas()
    assert_same_rows(got, expected)
    assert_same_rows(again, expected)


def _sorting_memory(spark, since=-1):
    """The last stage so far, and the most memory that a task of the stages after
    ``since`` held for sorting or grouping."""
    context = spark.sparkContext
    context._jsc.sc().listenerBus().waitUntilEmpty()
    none, doubles = context._jvm.java.util.ArrayList(), context._gateway.new_array(context._jvm.double, 0)
    stages = context._jsc.sc().statusStore().stageList(none, False, False, doubles, none)
    held = {stages.apply(k).stageId(): stages.apply(k).peakExecutionMemory() for k in range(stages.size())}
    return max(held, default=-1), max((memory for stage, memory in held.items() if stage > since), default=0)


@pytest.mark.parametrize("route", [streams.streaming_quarantine_bad_lines])
def test_lines_are_routed_without_sorting_them(spark, route):
    last, _ = _sorting_memory(spark)
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    route(spark, sf_dir("odd"))
    assert _sorting_memory(spark, last)[1] == 0
    assert spark.conf.get(setting) == before


@pytest.mark.parametrize("job,batch", [
    ("streaming_latest_state", state.payment_latest_state),
    ("streaming_late_line_alerts", None),
])
def test_manifest_rows_may_arrive_after_their_lines(spark, landing, job, batch, tmp_path):
    folder, land = landing
    land(CHUNKS)
    files = load_tables(spark, sf_dir("odd")).extract_files
    manifest = str(tmp_path / "tables" / "extract_files.parquet")
    run, out = getattr(streams, job), tempfile.mkdtemp(prefix=f"{job}-")
    files.where("delivery_no = 2").write.parquet(manifest)
    run(spark, str(tmp_path / "tables"), out_dir=out, lines_dir=f"{folder}/*")
    files.where("delivery_no <> 2").write.mode("append").parquet(manifest)
    got = run(spark, str(tmp_path / "tables"), out_dir=out, lines_dir=f"{folder}/*")
    expected = batch(spark, sf_dir("odd")) if batch else run(spark, sf_dir("odd"), lines_dir=f"{folder}/*")
    assert expected.count() > 0
    assert_same_rows(got, expected.toPandas())


def test_latest_state_needs_no_streaming_state(spark, tmp_path):
    """Made-up lines: those of one file arrive in several micro-batches, some without a value or
    a payment id, some twice. Nothing is kept between micro-batches but their stored parts."""
    nan, out, lines_dir = float("nan"), str(tmp_path / "out"), str(tmp_path / "lines")
    line = lambda txn, file, status, amount=1.0, rate=2.0: (txn, file, status, "d", "USD", "RWF", amount, rate)
    schema = ("txn_id long, source_file string, status string, dateprocessed string, s_fx string, r_fx string, "
              "s_amount_s_fx double, client_fx_rate double")
    batches = [
        [line(1, "b", "Success"), line(2, "a", "Pending", nan), line(2, "a", "Pending", 7.0), line(None, "a", None)],
        [line(1, "b", "Failed"), line(1, "b", None), line(2, "a", "Pending", 5.0), line(2, "a", "Pending", 5.0)],
        [line(1, "a", "Pending"), line(2, "a", None), line(None, "a", "Failed", None, nan), line(3, "b", None, nan, nan)],
    ]
    spark.createDataFrame([("a", dt.datetime(2026, 1, 1)), ("b", dt.datetime(2026, 1, 2))],
                          "file_name string, received_at timestamp_ntz").write.parquet(str(tmp_path / "extract_files.parquet"))
    for batch in batches:
        spark.createDataFrame(batch, schema).write.mode("append").parquet(lines_dir)
        got = streams.streaming_latest_state(spark, str(tmp_path), out_dir=out, lines_dir=lines_dir)
    found = {r["txn_id"]: (r["source_file"], r["status"], r["s_amount_s_fx"], r["client_fx_rate"], r["first_file"], r["line_count"])
             for r in got.collect()}
    assert found == {1: ("b", "Failed", 1.0, 2.0, "a", 4), 2: ("a", "Pending", 5.0, 2.0, "a", 5),
                     None: ("a", "Failed", None, None, "a", 2), 3: ("b", None, None, None, "b", 1)}
    ChangeLog(spark, f"{out}/parts/table", ("txn_id", "source_file"), merge=operators.merge_parts_of_files).take_snapshot()
    again = streams.streaming_latest_state(spark, str(tmp_path), out_dir=out, lines_dir=lines_dir)
    assert_same_rows(again, got.toPandas())
    progress = tmp_path / "out" / "parts" / "checkpoint"
    assert (progress / "offsets").exists() and not (progress / "state").exists()


def test_late_lines_raise_one_alert_each(spark, landing, tmp_path):
    """Lines first, then manifest rows without new lines, then nothing new."""
    folder, land = landing
    land(CHUNKS)
    files = load_tables(spark, sf_dir("odd")).extract_files
    out, manifest = str(tmp_path / "out"), tmp_path / "tables" / "extract_files.parquet"
    run = lambda: streams.streaming_late_line_alerts(spark, str(tmp_path / "tables"), out_dir=out, lines_dir=f"{folder}/*")
    files.where("delivery_no = 2").write.parquet(str(manifest))
    few = run().count()
    files.where("delivery_no <> 2").write.mode("append").parquet(str(manifest))
    expected = duck_result(sf_dir("odd"), reference_sql("streaming_late_line_alerts"))
    assert few < len(expected)
    for _ in range(2):
        assert_same_rows(run(), expected)


def test_overdue_alerts_follow_the_lines_read_so_far(spark, landing):
    folder, land = landing
    land(CHUNKS)
    out, half = tempfile.mkdtemp(prefix="overdue-"), tempfile.mkdtemp(prefix="landing-half-")
    lines = spark.read.parquet(f"{folder}/*")
    run = lambda: streams.streaming_overdue_payment_alerts(spark, sf_dir("odd"), out_dir=out, lines_dir=f"{half}/*")
    lines.where("txn_id % 3 > 0 OR status = 'Pending'").write.parquet(f"{half}/first")
    early = run().where("settled_at IS NULL").count()
    lines.where("txn_id % 3 = 0 AND status IS DISTINCT FROM 'Pending'").write.parquet(f"{half}/second")
    expected = duck_result(sf_dir("odd"), reference_sql("streaming_overdue_payment_alerts"))
    for _ in range(2):
        assert_same_rows(run(), expected)
    assert early > expected["settled_at"].isna().sum()


def test_change_log_takes_snapshots_while_it_grows(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path / "log"), ("key",), snapshot_after=3)
    assert log.current() is None
    for batch in range(8):
        rows = spark.createDataFrame([(batch % 3, batch), (9, batch)], "key int, value int")
        for _ in range(2):  # a batch that is run again changes nothing
            log.write_batch(rows, batch)
        folders, last = log.live_folders()
        assert last == batch and len(folders) <= 3
    assert sorted(map(tuple, log.current().collect())) == [(0, 6), (1, 7), (2, 5), (9, 7)]


def test_newer_lines_take_out_what_older_ones_added(spark, tmp_path):
    """Made-up lines whose files arrive in any order, with a zero rate and a settled failure."""
    line = lambda txn, file, status, day, amount, rate, pair=("USD", "RWF"): (
        txn, file, status, f"2026-01-0{day} 10:00:00", *pair, amount, rate, 1, 1.0)
    batches = [
        [line(1, "b", "Success", 1, 100.0, 10.0), line(2, "a", "Success", 1, 0.1, 3.0), line(3, "a", "Success", 1, 5.0, 0.0, ("RWF", "USD"))],
        [line(1, "a", "Success", 2, 7.0, 7.0), line(2, "b", "Success", 1, 0.2, 3.0), line(3, "b", "Failed", 1, 5.0, 0.0, ("RWF", "USD"))],
        [line(1, "c", "Failed", 1, 100.0, 10.0), line(2, "b", "Success", 1, 0.2, 3.0)],
        [line(2, "c", "Success", 3, None, 3.0)],
    ]
    files = spark.createDataFrame([(name, dt.datetime(2026, 1, day)) for day, name in enumerate("abc", 1)],
                                  "file_name string, received_at timestamp_ntz")
    corridors = spark.createDataFrame([(1, "USD", "RWF")], "corridor_seq int, base_ccy string, quote_ccy string")
    schema = ("txn_id long, source_file string, status string, dateprocessed string, s_fx string, r_fx string, "
              "s_amount_s_fx double, client_fx_rate double, sender_id long, r_amount_r_fx double")
    held, log, found = ChangeLog(spark, str(tmp_path / "held"), ("txn_id",)), ChangeLog(spark, str(tmp_path / "table"), DAILY_KEY), []
    write = replacements.replace_lines(held, log, lambda: files, corridors)
    for batch in batches:
        spark.createDataFrame(batch, schema).write.mode("append").parquet(str(tmp_path / "lines"))
        lines = parquet_stream(spark, str(tmp_path / "lines"), schema=schema)
        jobs.run_batches(lines, write, str(tmp_path / "progress")).awaitTermination()
        rows = replacements.reported_rates(log.current()).orderBy("processed_date").collect()
        found.append([(r["processed_date"].day, r["send_volume"], r["weighted_amount"]) for r in rows])
    assert found == [[(1, 105.1, float("inf"))], [(1, 100.2, 1000.6)], [(1, 0.2, 0.6)], [(3, 0.0, 0.0)]]
