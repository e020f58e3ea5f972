"""Payment state merged batch by batch equals the state computed at once."""

import datetime as dt
import tempfile

from fxcorridor.operators import state as state_ops
from fxcorridor.plans import state
from fxcorridor.sources.partial_log import PartialStateLog


def test_one_stored_part_is_read_without_a_shuffle(spark):
    """Made-up lines, also without a payment id: the first two files make one part, the third another."""
    lines = spark.createDataFrame(
        [(txn, file, status, "d", "USD", "RWF", 1.0, 2.0) for txn, file, status in [
            (1, "a", "Pending"), (1, "b", "Success"), (1, "b", "Success"), (2, "b", None), (None, "a", "Failed"), (None, "b", "Failed"),
            (1, "c", "Reversed"), (3, "c", "Pending")]],
        "txn_id long, source_file string, status string, dateprocessed string, s_fx string, r_fx string, "
        "s_amount_s_fx double, client_fx_rate double")
    files = spark.createDataFrame([("b", dt.datetime(2026, 1, 1)), ("a", dt.datetime(2026, 1, 1)), ("c", dt.datetime(2026, 1, 2))],
                                  "file_name string, received_at timestamp_ntz")
    log = PartialStateLog(spark, tempfile.mkdtemp(prefix="state-log-"))

    def merged_on(day):
        assert state.merge_latest_state(spark, lines, files, log, dt.datetime(2026, 1, day))
        current = state_ops.state_view(state.current_state(log))
        rows = {r["txn_id"]: (r["source_file"], r["status"], r["first_file"], r["line_count"]) for r in current.collect()}
        return rows, current._jdf.queryExecution().executedPlan().toString()

    rows, plan = merged_on(1)
    assert rows == {1: ("b", "Success", "a", 3), 2: ("b", None, "b", 1), None: ("b", "Failed", "a", 2)}
    assert "Exchange" not in plan
    rows, plan = merged_on(2)
    assert rows == {1: ("c", "Reversed", "a", 4), 2: ("b", None, "b", 1), None: ("b", "Failed", "a", 2), 3: ("c", "Pending", "c", 1)}
    assert "Exchange" in plan


def test_status_history_takes_files_in_any_order(spark):
    """Made-up lines: the file in the middle is merged last, after the others were folded together."""
    lines = spark.createDataFrame([(1, "a", "Pending"), (1, "b", "Failed"), (1, "c", "Pending")],
                                  "txn_id long, source_file string, status string")
    files = spark.createDataFrame([(name, dt.datetime(2026, 1, day)) for day, name in enumerate("abcd", 1)],
                                  "file_name string, received_at timestamp_ntz")
    log = PartialStateLog(spark, tempfile.mkdtemp(prefix="history-log-"))
    merge = lambda payments: state.merge_status_history(spark, payments, files, log, dt.datetime(2026, 1, 9))
    assert merge(lines.where("source_file <> 'b'"))
    assert log.compact(state.whole_history, min_partials=1)
    # The manifest listed b and d before their lines were there.
    assert merge(lines) and not merge(lines)
    found = [(r["status"], r["valid_from"].day, r["is_current"]) for r in state.current_history(log).orderBy("valid_from").collect()]
    assert found == [("Pending", 1, False), ("Failed", 2, False), ("Pending", 3, True)]


def test_lines_that_differ_within_a_file(spark):
    """Made-up lines: within a file the first by value counts, null and NaN last;
    statuses follow the smallest text of each file."""
    nan = float("nan")
    schema = ("txn_id long, source_file string, status string, dateprocessed string, s_fx string, r_fx string, "
              "s_amount_s_fx double, client_fx_rate double, sender_id long, r_amount_r_fx double")
    line = lambda txn, file, status, amount=1.0, rate=2.0: (txn, file, status, "d", "USD", "RWF", amount, rate, 1, 1.0)
    lines = spark.createDataFrame([
        line(1, "a", "Pending"), line(1, "b", None), line(1, "b", "success"), line(1, "b", "Success"),
        line(2, "a", None), line(2, "a", "Pending", nan), line(2, "a", "Pending", 5.0), line(2, "a", "Pending", None),
        line(3, "b", "Failed", 7.0, nan), line(3, "b", "Failed", 7.0, 3.0), line(3, "a", "Pending"), line(3, "a", "Failed"),
        line(4, "a", None), line(4, "b", None, nan, nan)], schema)
    files = spark.createDataFrame([("a", dt.datetime(2026, 1, 1)), ("b", dt.datetime(2026, 1, 2))],
                                  "file_name string, received_at timestamp_ntz")
    found = {r["txn_id"]: (r["source_file"], r["status"], r["s_amount_s_fx"], r["client_fx_rate"], r["first_file"], r["line_count"])
             for r in state.latest_state_at_once(lines, files).collect()}
    assert found == {1: ("b", "Success", 1.0, 2.0, "a", 4), 2: ("a", "Pending", 5.0, 2.0, "a", 4),
                     3: ("b", "Failed", 7.0, 3.0, "a", 4), 4: ("b", None, None, None, "a", 2)}
    per_file = state_ops.file_statuses(state_ops.with_file_order(lines, files))
    statuses = {r["txn_id"]: (r["first_status"], r["final_status"]) for r in state_ops.first_and_final_status(per_file).collect()}
    assert statuses == {1: ("Pending", "Success"), 2: ("Pending", "Pending"), 3: ("Failed", "Failed"), 4: (None, None)}
