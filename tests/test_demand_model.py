"""Test the demand model's training partition count and its handling of a missing saved model."""

from dataclasses import replace

import pytest

from shelfcast.models import demand
from shelfcast.models.demand import TreeSettings
from shelfcast.models.layout import MAX_ROWS_PER_TASK, num_training_partitions
from shelfcast.plans import forecasts
from tests.support import expected_pandas_df, to_pandas


@pytest.fixture(scope="module")
def labelled(data):
    features = expected_pandas_df(data, "split_features").dropna(subset="units_sold")
    return features.assign(
        naive_error=(features.lag_1_units - features.units_sold).abs()
    )


def test_training_partitions_scale_with_row_count():
    assert [num_training_partitions(n) for n in (0, 200_000, 20_000_000)] == [1, 5, 500]
    assert num_training_partitions(10**12) == 10**12 // MAX_ROWS_PER_TASK


def test_scoring_fails_clearly_without_a_saved_model(spark, data, tmp_path):
    with pytest.raises(FileNotFoundError, match="run demand_model_train first"):
        forecasts.payload_scoring(spark, data, str(tmp_path))
