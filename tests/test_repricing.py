"""Runs of equal margins against all possible cuts, and on planted price changes."""

from itertools import combinations

import numpy as np
import pytest

from fxcorridor.plans import repricing
from tests.conftest import sf_dir


def cost_of(margins, cuts):
    levels = repricing.smoothed(margins)
    penalty = repricing.PENALTY * np.log(len(margins)) * np.median(np.diff(margins) ** 2)
    return sum(((part - part.mean()) ** 2).sum() + penalty for part in np.split(levels, cuts))


@pytest.mark.parametrize("seed", range(12))
def test_runs_cost_least_of_all_cuts(seed):
    rng = np.random.default_rng(seed)
    margins = rng.normal(0, 0.001, 9) + np.repeat(rng.normal(0, 0.01, 3), 3)
    found = repricing.level_runs(margins)
    all_cuts = [cuts for k in range(9) for cuts in combinations(range(1, 9), k)]
    assert cost_of(margins, [start for start, _ in found[1:]]) == pytest.approx(min(cost_of(margins, list(c)) for c in all_cuts))


def test_planted_changes_are_found_and_constant_series_stay_whole():
    noise = np.random.default_rng(1).normal(0, 1e-4, 60)
    planted = np.repeat([0.01, 0.02, 0.015], 20) + noise
    assert repricing.level_runs(planted) == [(0, 20), (20, 40), (40, 60)]
    assert repricing.level_runs(np.full(30, 0.1)) == [(0, 30)]
    assert repricing.level_runs(np.array([0.3])) == [(0, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runs_follow_each_other(spark, folder):
    runs = repricing.partner_repricing_days(spark, sf_dir(folder)).toPandas().sort_values([*repricing.SERIES, "first_day"])
    assert len(runs) and (runs["day_count"] > 0).all()
    for _, series in runs.groupby(list(repricing.SERIES)):
        assert (series["first_day"].to_numpy()[1:] > series["last_day"].to_numpy()[:-1]).all()
        assert np.isnan(series["previous_margin"].iloc[0])
        assert series["previous_margin"].to_numpy()[1:] == pytest.approx(series["margin"].to_numpy()[:-1])


def test_files_of_a_partner_share_a_day(spark, tmp_path):
    """Made-up lines: two files with the same margin on one day, and one that the manifest lacks."""
    line = lambda file, rate, usd: (file, "Success", "2026-01-01 10:00:00", "USD", "RWF", rate, 1.0, 0.5, usd)
    spark.createDataFrame(
        [line("a", 1.9, 1.0), line("b", 1.9, 1.0), line("b", 1.5, 1.5), line("b", None, 50.0), line("x", 1.0, 100.0)],
        "source_file string, status string, dateprocessed string, s_fx string, r_fx string, client_fx_rate double, "
        "s_fx_to_usd double, r_fx_to_usd double, s_amount_usd double").write.parquet(str(tmp_path / "payments.parquet"))
    spark.createDataFrame([("a", "P1"), ("b", "P1")], "file_name string, partner_code string").write.parquet(
        str(tmp_path / "extract_files.parquet"))
    runs = [(r["partner_code"], r["day_count"], r["margin"]) for r in repricing.partner_repricing_days(spark, str(tmp_path)).collect()]
    assert runs == [("P1", 1, pytest.approx(0.05))]
