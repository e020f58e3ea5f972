"""The two-step weighted median is exact whatever the bucket width."""

import pytest

from fxcorridor.operators.medians import weighted_medians
from fxcorridor.plans import senders
from fxcorridor.plans.reference_sql import reference_sql
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck_result


@pytest.mark.parametrize("per_unit", [1, 10, 1000])
def test_weighted_median_independent_of_bucket_width(spark, per_unit):
    data = sf_dir("sf0.01")
    got = senders.daily_weighted_median_rate(spark, data, buckets_per_log_unit=per_unit)
    assert_same_rows(got, duck_result(data, reference_sql("daily_weighted_median_rate")))


def test_buckets_are_summed_once_and_a_value_may_have_several_rows(spark):
    """Made-up values; rows without a key belong to no group."""
    values = spark.createDataFrame(
        [("a", 1.0, 1, 2.0, 0), ("a", 2.0, 1, 0.25, 0), ("a", 2.0, 2, 0.5, 0), ("a", 3.0, 1, 2.0, 1), ("b", 7.0, 1, 1.0, 5), (None, 1.0, 1, 9.0, 0)],
        "key string, value double, n long, w double, bucket long")
    medians = weighted_medians(values, ["key"], "value")
    assert sorted(map(tuple, medians.collect())) == [("a", 5, 4.75, 2.0), ("b", 1, 1.0, 7.0)]
    # Only the values of the chosen buckets are left to sort; the running sums over buckets are not repeated.
    assert medians._jdf.queryExecution().optimizedPlan().toString().count("Window ") == 1
