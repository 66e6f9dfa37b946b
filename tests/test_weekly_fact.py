"""Tests for the weekly fact build and KPI summaries against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from shelfcast import schemas
from shelfcast.operators import facts, kpis
from tests.examples import FACT_SCHEMA, example_fact
from tests.support import make_df, collect_rounded, collect_tuples

ID_SCHEMA = ", ".join(f"{name} string" for name in schemas.SERIES_META.names)
WIDE_SCHEMA = f"{ID_SCHEMA}, d_1 bigint, d_2 bigint, d_3 bigint, d_4 bigint"


@pytest.fixture
def calendar(spark):
    days = [
        (29, None, None, 0, 0),
        (30, "Alpha", "Sporting", 1, 0),
        (31, "Zeta", "Cultural", 0, 1),
    ]
    rows = [
        (
            date(2011, 1, day),
            11101,
            None,
            n,
            1,
            2011,
            f"d_{n}",
            event_name,
            event_type,
            None,
            None,
            snap_ca,
            0,
            snap_wi,
        )
        for n, (day, event_name, event_type, snap_ca, snap_wi) in enumerate(days, 1)
    ]
    return make_df(spark, schemas.CALENDAR, rows)


@pytest.fixture
def wide(spark):
    rows = [
        ("id", "A", "dept", "cat", f"{state}_1", state, 1, 0, 2, 9)
        for state in ["CA", "NY", "TX"]
    ]
    return make_df(spark, WIDE_SCHEMA, rows)


@pytest.fixture
def prices(spark):
    return make_df(spark, schemas.PRICES, [("CA_1", "A", 11101, Decimal("2.50"))])


def test_duplicate_price_join_keys_fan_out_rows(wide, calendar, prices):
    fact_df = facts.weekly_fact_from_wide(wide, calendar, prices.union(prices))
    assert collect_tuples(fact_df, "store_id") == [
        ("CA_1",),
        ("CA_1",),
        ("NY_1",),
        ("TX_1",),
    ]


def test_kpi_summaries_average_per_row_and_per_week(spark):
    fact_df = example_fact(spark)
    assert collect_rounded(kpis.kpi_summary(fact_df)) == [
        (237.45, 91, 29.68125, 9.1, 3, 2)
    ]
    assert collect_rounded(kpis.kpi_summary_weekly(fact_df)) == [
        (237.45, 91, 39.575, 15.166667, 3, 2)
    ]


def test_kpi_summaries_handle_empty_fact_table(spark):
    fact_df = make_df(spark, FACT_SCHEMA, [])
    assert collect_rounded(kpis.kpi_summary(fact_df)) == [
        (None, None, None, None, 0, 0)
    ]
    assert collect_rounded(kpis.kpi_summary_weekly(fact_df)) == [(0, 0, 0, 0, 0, 0)]
