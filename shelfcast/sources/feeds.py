"""Definitions of the inbound CSV feeds and their target tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from shelfcast import schemas


@dataclass(frozen=True)
class Feed:
    """A feed of CSV files with a header row and a common schema.

    ``files`` is the file name glob pattern, ``key`` is the optional primary key, and
    ``spellings`` maps column names to header names where they differ.
    """

    name: str
    files: str
    schema: StructType
    key: str | None = None
    spellings: Mapping[str, str] = field(default_factory=dict)


CALENDAR = Feed(
    "calendar",
    "calendar*.csv",
    schemas.CALENDAR,
    spellings={"snap_ca": "snap_CA", "snap_tx": "snap_TX", "snap_wi": "snap_WI"},
)
PRICES = Feed("sell_prices", "sell_prices*.csv", schemas.PRICES)

ORDERS = Feed("orders", "orders*.csv", schemas.ORDERS, "order_id")
PRIOR_LINES = Feed(
    "order_products_prior", "order_products_*prior*.csv", schemas.ORDER_LINES
)
TRAIN_LINES = Feed(
    "order_products_train", "order_products_*train*.csv", schemas.ORDER_LINES
)
PRODUCTS = Feed("products", "products*.csv", schemas.PRODUCTS, "product_id")
AISLES = Feed("aisles", "aisles*.csv", schemas.AISLES, "aisle_id")
DEPARTMENTS = Feed(
    "departments", "departments*.csv", schemas.DEPARTMENTS, "department_id"
)

BASKET_FEEDS = [ORDERS, PRIOR_LINES, TRAIN_LINES, PRODUCTS, AISLES, DEPARTMENTS]
ALL_FEEDS = [CALENDAR, PRICES, *BASKET_FEEDS]

# In addition to these columns, the sales matrix has one column per day.
SALES = Feed("sales", "sales*.csv", schemas.SERIES_META)
