"""Column groups and input table schemas.

A *series* is one item in one store. Monetary values are decimals, flags are 0/1 integers, and
missing values are always null.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(12, 2)
PROPOSED_PRICE = DecimalType(14, 4)
ADJUSTED_PRICE = DecimalType(16, 4)
REVENUE = DecimalType(24, 2)
REVENUE_TOTAL = DecimalType(34, 2)
# Corrections may contain fractional units and fractional cents.
PRECISE_UNITS = DecimalType(28, 6)
PRECISE_PRICE = DecimalType(16, 6)
PRECISE_REVENUE = DecimalType(38, 6)

DAY_PREFIX = "d_"

SERIES = ["item_id", "store_id"]
SERIES_HASH = "_series_hash"
SERIES_DAY = [*SERIES, "d"]
SERIES_WEEK = [*SERIES, "wm_yr_wk"]
HIERARCHY = ["item_id", "dept_id", "cat_id", "store_id", "state_id"]
FACT_GROUP = [*HIERARCHY, "wm_yr_wk"]
EVENTS = ["event_name_1", "event_type_1", "event_name_2", "event_type_2"]

FACT_COLUMNS = [
    *FACT_GROUP,
    "week_start_date",
    "units_sold",
    "sell_price",
    "revenue",
    *EVENTS,
    "snap_flag",
]
DEMAND_HISTORY = [
    "lag_1_units",
    "lag_2_units",
    "lag_4_units",
    "rolling_4w_units_mean",
    "rolling_4w_units_std",
]
PRICE_HISTORY = ["lag_1_price", "rolling_4w_price_mean"]
PRICE_BOUNDS = ["historical_min_price", "historical_max_price"]
PRICE_SIGNALS = [
    "price_change_pct_1w",
    "price_vs_rolling_4w_pct",
    "promo_flag",
    "discount_pct",
]
FEATURE_COLUMNS = [
    *FACT_COLUMNS,
    *DEMAND_HISTORY,
    *PRICE_HISTORY,
    *PRICE_BOUNDS,
    *PRICE_SIGNALS,
]

# The demand model's inputs, in order. Price bounds are excluded because they leak future data.
MODEL_INPUTS = [
    *DEMAND_HISTORY,
    "sell_price",
    *PRICE_HISTORY,
    *PRICE_SIGNALS,
    "snap_flag",
]


def _schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


CALENDAR = _schema(
    date=DATE,
    wm_yr_wk=INT,
    weekday=TEXT,
    wday=INT,
    month=INT,
    year=INT,
    d=TEXT,
    **dict.fromkeys(EVENTS, TEXT),
    snap_ca=INT,
    snap_tx=INT,
    snap_wi=INT,
)
SERIES_META = _schema(id=TEXT, **dict.fromkeys(HIERARCHY, TEXT))
DAILY_SALES = _schema(SERIES_META, d=TEXT, units_sold=LONG)
DAILY_SALES_FEED = _schema(DAILY_SALES, loaded_at=TIMESTAMP)
PRICES = _schema(store_id=TEXT, item_id=TEXT, wm_yr_wk=INT, sell_price=PRICE)
PRICES_FEED = _schema(PRICES, loaded_at=TIMESTAMP)
PRECISE_PRICES = _schema(
    store_id=TEXT, item_id=TEXT, wm_yr_wk=INT, sell_price=PRECISE_PRICE
)
REQUESTS = _schema(
    request_id=LONG,
    requested_at=TIMESTAMP,
    route=TEXT,
    item_id=TEXT,
    store_id=TEXT,
    new_price=PROPOSED_PRICE,
    payload=_schema(**dict.fromkeys(MODEL_INPUTS, DOUBLE)),
)

ORDERS = _schema(
    order_id=LONG,
    user_id=LONG,
    eval_set=TEXT,
    order_number=INT,
    order_dow=INT,
    order_hour_of_day=INT,
    days_since_prior_order=DOUBLE,
)
ORDER_LINES = _schema(
    order_id=LONG, product_id=LONG, add_to_cart_order=INT, reordered=INT
)
PRODUCTS = _schema(
    product_id=LONG, product_name=TEXT, aisle_id=LONG, department_id=LONG
)
AISLES = _schema(aisle_id=LONG, aisle=TEXT)
DEPARTMENTS = _schema(department_id=LONG, department=TEXT)

CSV_LINES = _schema(file_name=TEXT, line_no=LONG, feed=TEXT, line_text=TEXT)
