import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from perkline.operators.quantiles import approx_quantiles, exact_quantiles, winsorize
from tests.support import assert_same_rows

PROBABILITIES = (0.0, 0.01, 0.5, 0.99, 1.0)


def column(spark, values):
    return spark.createDataFrame(pa.table({"x": pa.array(values, pa.float64())}))


@given(
    st.lists(st.sampled_from([None, math.nan, 0.0, -0.0, 1.0]) | st.floats(-1e9, 1e9))
)
def test_exact_quantiles_match_numpy_on_small_inputs(spark, values):
    valid_values = [
        value for value in values if value is not None and not math.isnan(value)
    ]
    summary = exact_quantiles(column(spark, values), ["x"], PROBABILITIES)["x"]
    assert summary.count == len(valid_values)
    expected = (
        list(np.quantile(valid_values, PROBABILITIES))
        if valid_values
        else [None] * len(PROBABILITIES)
    )
    assert list(summary.quantiles) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("max_listed", [0, 50, 100_000])
def test_exact_quantiles_match_numpy_at_any_refinement_depth(spark, max_listed):
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.lognormal(5, 2, 200_000), np.zeros(100_000), [1e300]])
    df = column(spark, rng.permutation(values))
    summary = exact_quantiles(df, ["x"], PROBABILITIES, max_listed)["x"]
    assert list(summary.quantiles) == pytest.approx(
        np.quantile(values, PROBABILITIES), rel=1e-12
    )


def test_approx_quantiles_stay_within_rank_error_bound(spark):
    values = np.random.default_rng(2).permutation(100_000).astype(float)
    summary = approx_quantiles(column(spark, values), ["x"], PROBABILITIES)["x"]
    assert list(summary.quantiles) == pytest.approx(
        [p * 100_000 for p in PROBABILITIES], abs=100
    )


def test_winsorize_preserves_nulls_and_skips_missing_columns(spark):
    capped = winsorize(column(spark, [0, 10, 20, 30, 1000, None]), ["x", "absent"])
    assert_same_rows(capped, [(0.4,), (10.0,), (20.0,), (30.0,), (961.2,), (None,)])


def test_winsorize_handles_special_characters_in_column_names(spark):
    df = column(spark, [1, 2, 3]).toDF("fare (US`D).x")
    assert_same_rows(winsorize(df, df.columns, 0.25, 0.75), [(1.5,), (2.0,), (2.5,)])


@pytest.mark.parametrize(("lower", "upper"), [(0.9, 0.1), (-0.1, 0.5), (0.5, 99)])
def test_winsorize_rejects_invalid_bounds(spark, lower, upper):
    with pytest.raises(ValueError):
        winsorize(column(spark, [1]), ["x"], lower, upper)


def test_sketches_of_many_partitions_are_merged_in_two_levels(spark, monkeypatch):
    monkeypatch.setattr("perkline.operators.quantiles.MERGE_FAN_IN", 3)
    df = spark.range(200_001, numPartitions=16).selectExpr(
        "double(id) AS x", "double(NULL) AS none"
    )
    expected = [200_000 * probability for probability in PROBABILITIES]
    estimates = approx_quantiles(df, ["x", "none"], PROBABILITIES)
    assert (
        estimates["x"].quantiles == pytest.approx(expected, abs=100)
        and estimates["none"].count == 0
    )
    assert exact_quantiles(df, ["x"], PROBABILITIES)["x"].quantiles == pytest.approx(
        expected, abs=1e-9
    )
