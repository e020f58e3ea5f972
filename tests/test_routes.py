"""Best conversion routes against all routes and loops of small made-up markets."""

from itertools import permutations

import numpy as np
import pytest

from fxcorridor.plans import routes
from tests.conftest import sf_dir


def yield_of(rates, stops):
    return np.prod([rates[a, b] for a, b in zip(stops, stops[1:])])


@pytest.mark.parametrize("seed", range(20))
def test_best_yields_match_all_routes(seed):
    rng = np.random.default_rng(seed)
    values = np.exp(rng.normal(0, 2, 5))
    rates = values[None, :] / values[:, None] * (1 - rng.uniform(-0.002 * (seed % 3), 0.05, (5, 5)))
    rates[rng.random((5, 5)) < 0.5] = 0
    np.fill_diagonal(rates, 0)
    best, _, gains = routes.best_yields(rates)
    loops = [loop for n in range(1, 6) for loop in permutations(range(5), n) if yield_of(rates, [*loop, loop[0]]) > 1 + routes.GAIN]
    reach = {(s, r) for s in range(5) for r in range(5) for n in range(4) for by in permutations(set(range(5)) - {s, r}, n)
             if yield_of(rates, [s, *by, r]) > 0} | {(k, k) for k in range(5)}
    for s, r in permutations(range(5), 2):
        simple = max(yield_of(rates, [s, *by, r]) for n in range(4) for by in permutations(set(range(5)) - {s, r}, n))
        assert (best[s, r] > 0) == (simple > 0)
        if simple:
            assert gains[s, r] == any((s, loop[0]) in reach and (loop[0], r) in reach for loop in loops)
            assert gains[s, r] or best[s, r] == pytest.approx(simple)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_routes_yield_what_they_say(spark, folder):
    found = routes.best_conversion_routes_daily(spark, sf_dir(folder)).collect()
    direct = {(r["processed_date"], r["s_fx"], r["r_fx"]): r["direct_rate"] for r in found}
    assert any(r["route"] and len(r["route"]) > 2 for r in found)
    for row in found:
        if row["gains_in_loop"]:
            assert row["best_rate"] is None and row["route"] is None
            continue
        stops = row["route"]
        assert len(set(stops)) == len(stops) and (stops[0], stops[-1]) == (row["s_fx"], row["r_fx"])
        assert row["best_rate"] == pytest.approx(np.prod([direct[row["processed_date"], a, b] for a, b in zip(stops, stops[1:])]))
        assert row["best_rate"] >= (row["direct_rate"] or 0) * (1 - 1e-9)
