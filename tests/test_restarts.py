"""Test failure recovery and idempotency: resumed or rerun jobs produce the same tables."""

import logging
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from shelfcast.plans import builds
from shelfcast.plans.catalog import JOBS, equivalent_sql
from shelfcast.plans.workspace import Workspace
from shelfcast.sources import inputs
from tests.support import (
    assert_same_rows,
    expected_rows,
    run_sql,
    crash_at_publish,
    write_input,
)


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def growing_data(odd_data, tmp_path):
    """Copy the edge-case tables so a test can add files to them."""
    return shutil.copytree(odd_data, tmp_path / "data")


def test_pipeline_detects_new_input_files(spark, growing_data, warehouse):
    workspace = Workspace(spark, str(growing_data), warehouse)

    def run_and_get_versions():
        report = builds.store_sales_end_to_end(spark, str(growing_data), warehouse)
        assert_same_rows(
            report, run_sql(growing_data, equivalent_sql("store_sales_end_to_end"))
        )
        return [workspace.table(name).version for name in builds.STAGES]

    assert run_and_get_versions() == [2, 1, 1]
    write_input(growing_data, inputs.PRICES_FEED, [make_price_row(12349, month=3)])
    assert run_and_get_versions() == [2, 2, 2]
    wide_sales_file = next((growing_data / "daily_units_wide.parquet").iterdir())
    shutil.copy(wide_sales_file, wide_sales_file.with_name("again.parquet"))
    assert run_and_get_versions() == [3, 3, 3]


def test_pipeline_skips_completed_stages_on_resume(spark, odd_data, warehouse, caplog):
    def run(**options):
        return builds.store_sales_end_to_end(spark, odd_data, warehouse, **options)

    def get_versions():
        return [
            Workspace(spark, odd_data, warehouse).table(name).version
            for name in builds.STAGES
        ]

    caplog.set_level(logging.INFO, "shelfcast")
    with crash_at_publish("weekly_features", 1):
        run()
    assert get_versions() == [2, 1, 0]
    assert_same_rows(run(), expected_rows(odd_data, "store_sales_end_to_end"))
    assert [message.split()[1] for message in caplog.messages] == list(builds.STAGES)
    run()
    assert get_versions() == [2, 1, 1]
    run(only_stage="weekly_fact")
    assert get_versions() == [2, 2, 1]
    run()
    assert get_versions() == [2, 2, 2]
    assert_same_rows(
        run(run_id="next"), expected_rows(odd_data, "store_sales_end_to_end")
    )
    assert get_versions() == [3, 3, 3]


def make_sale_row(item, dept, day, units, month):
    return (
        "id",
        item,
        dept,
        "C",
        "S1",
        "CA",
        day,
        units,
        datetime(2024, month, 1, tzinfo=UTC),
    )


def make_price_row(week, month):
    return ("S2", "A", week, Decimal("99.00"), datetime(2024, month, 1, tzinfo=UTC))


def test_restarted_stream_processes_new_files(spark, growing_data, warehouse):
    def run():
        return JOBS["stream_price_state"](
            spark, str(growing_data), warehouse, files_per_batch=1
        )

    run()
    for month in range(3, 10):
        write_input(
            growing_data, inputs.PRICES_FEED, [make_price_row(12450 - month, month)]
        )
    assert_same_rows(run(), run_sql(growing_data, equivalent_sql("stream_price_state")))
    assert (
        Workspace(spark, str(growing_data), warehouse)
        .table("live_price_state")
        .unused_folders()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, growing_data, warehouse
):
    job = JOBS["stream_price_state"]
    data_dir = str(growing_data)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, data_dir, warehouse, every="100 milliseconds")
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_input(
                growing_data, inputs.PRICES_FEED, [make_price_row(12450, month=3)]
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(
        future.result(), run_sql(growing_data, equivalent_sql("stream_price_state"))
    )
