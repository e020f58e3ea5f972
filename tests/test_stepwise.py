"""Reports put together from their single steps equal those of one aggregation."""

import pytest

from fxcorridor.operators import corridors, rates, volumes
from fxcorridor.operators.lines import kept_lines, successful
from fxcorridor.sources.tables import load_tables
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_steps_give_the_same_reports(spark, folder):
    t = load_tables(spark, sf_dir(folder))
    kept, lookup = kept_lines(t.payments, t.corridors), corridors.corridor_lookup(t.corridors)
    daily = rates.daily_weighted_rate(kept)
    assert_same_rows(volumes.stepwise_daily_rate(kept, lookup), daily.toPandas())
    assert_same_rows(volumes.stepwise_period_rate(daily), rates.rollup_daily(daily).toPandas())


def test_legs_make_up_the_configured_lines(spark):
    t = load_tables(spark, sf_dir("odd"))
    paid, lookup = successful(t.payments), corridors.corridor_lookup(t.corridors)
    standard, inverse = corridors.standard_legs(paid, lookup), corridors.inverse_legs(paid, lookup)
    columns = ["txn_id", "source_file", "s_fx", "r_fx"]
    assert_same_rows(standard.unionByName(inverse).select(columns), corridors.configured_lines(paid, lookup).select(columns).toPandas())
    assert standard.where("s_fx <> base_ccy").isEmpty() and inverse.where("s_fx <> quote_ccy").isEmpty()
