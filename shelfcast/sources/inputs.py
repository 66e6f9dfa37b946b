"""Input table definitions: names, schemas and the warehouse tables populated by CSV loads."""

from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.sources import feeds


@dataclass(frozen=True)
class Input:
    """An input read from ``<name>.parquet`` (file or folder), falling back to table ``loaded``."""

    name: str
    schema: StructType
    loaded: str | None = None

    def only(self, *columns: str) -> "Input":
        """Return a copy of this input with its schema restricted to the given columns."""
        return replace(self, schema=StructType([self.schema[name] for name in columns]))


CALENDAR = Input("retail_calendar", schemas.CALENDAR, "calendar")
DAILY_SALES = Input("daily_units", schemas.DAILY_SALES, "daily_sales")
PRICES = Input("shelf_prices", schemas.PRICES, "prices")
REQUESTS = Input("service_requests", schemas.REQUESTS)

# The same sales and prices with ingestion timestamps, which the CSV files don't include.
DAILY_SALES_FEED = Input(DAILY_SALES.name, schemas.DAILY_SALES_FEED)
PRICES_FEED = Input(PRICES.name, schemas.PRICES_FEED)

ORDERS = Input("basket_orders", schemas.ORDERS, feeds.ORDERS.name)
PRIOR_LINES = Input("basket_lines_prior", schemas.ORDER_LINES, feeds.PRIOR_LINES.name)
TRAIN_LINES = Input("basket_lines_train", schemas.ORDER_LINES, feeds.TRAIN_LINES.name)
PRODUCTS = Input("basket_products", schemas.PRODUCTS, feeds.PRODUCTS.name)
AISLES = Input("basket_aisles", schemas.AISLES, feeds.AISLES.name)
DEPARTMENTS = Input("basket_departments", schemas.DEPARTMENTS, feeds.DEPARTMENTS.name)

# Raw feeds landed as Parquet. If they are missing, the CSV files are read directly.
CSV_LINES = Input("inbound_csv_lines", schemas.CSV_LINES)
SALES_MATRIX = Input("daily_units_wide", schemas.SERIES_META)
