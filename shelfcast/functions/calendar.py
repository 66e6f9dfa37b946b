"""Column expressions for dates, retail weeks and order blocks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
    when,
)

DAYS_PER_WEEK = 7
ORDERS_PER_BLOCK = 4
SECONDS_PER_DAY = 86_400


def snap_flag() -> Column:
    """Return the SNAP benefit flag for the row's state. States other than CA and TX use WI's."""
    state = col("state_id")
    return (
        when(state == "CA", col("snap_ca"))
        .when(state == "TX", col("snap_tx"))
        .otherwise(col("snap_wi"))
    )


def is_event_week() -> Column:
    """Return 1 if either event name is non-null, otherwise 0."""
    return coalesce("event_name_1", "event_name_2").isNotNull().cast("int")


def retail_year(week_code: Column) -> Column:
    """Extract the retail year from a week code of the form ``100 * year + week``."""
    return floor(week_code / 100).cast("int")


def order_block(order_number: Column, block_size: int = ORDERS_PER_BLOCK) -> Column:
    """Bucket a user's consecutive orders into zero-indexed blocks.

    Orders have no dates, so blocks are used in place of weeks.
    """
    return call_function("div", order_number.cast("long") - 1, lit(block_size)).cast(
        "int"
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
