"""Test that a standalone model job builds only the feature columns it reads."""

import pytest
from shelfcast.plans.workspace import ModelWorkspace
from shelfcast.schemas import FEATURE_COLUMNS
from shelfcast.sources.tables import Table
from tests.support import assert_same_rows


class StopAtFeatures(Exception):
    """Raised to abort a job when it writes its features. Holds the feature column names."""


def test_warehouse_stores_all_feature_columns_and_matches_pruned_rows(
    spark, odd_data, tmp_path
):
    full_df = ModelWorkspace(spark, odd_data, str(tmp_path)).stored_features()
    pruned_df = ModelWorkspace(spark, odd_data, None).stored_features()
    assert full_df.columns == [*FEATURE_COLUMNS, "row_no", "is_latest"]
    assert_same_rows(pruned_df, full_df.select(pruned_df.columns))
