"""Small input tables with a high density of edge cases.

All data is synthetic, including the deliberately malformed CSV lines. Values are sampled from
small pools so that nulls, ties, duplicates, zeros and negatives occur in every combination.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.sources import inputs
from shelfcast.sources.inputs import Input
from tests.support import write_input

FIRST_DAY = date(2023, 12, 2)
DAYS = 98
WEEKS = [*range(12345, 12353), *range(12401, 12409)]
ITEMS = ["A", "a", "A ", "Ä", "😀", "￮", "it's"]
STORES = ["S1", "S2", ""]
PRICES = [
    None,
    *map(Decimal, ["0", "-1.00", "0.10", "2.85", "3.00", "3.00", "3.00", "3.01"]),
]
ARRIVALS = [
    datetime(2023, 12, 20, 3, tzinfo=UTC),
    datetime(2023, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2024, 1, 29, tzinfo=UTC),
]
LARGE_INT = 2**40

CSV_FILES = {
    ("products", "products_1.csv"): [
        'extra,"product_name",product_id,aisle_id,department_id,extra',
        'x,"9"" pie, big",1,007,-0,y',
        'x,back\\slash\\,2,"NA",N/A,',
        'x,"open,3,1,1,y',
        'x,"closed"early,4,1,1,y',
        'x,7" tray,5,1,1,y',
        "x, padded 😀 ,6,NULL,NaN,y",
        "x,null,9223372036854775807,1,1,y",
        "x,too big,9223372036854775808,1,1,y",
        "x,signed,+7,1,1,y",
        "x,spaced, 8,1,1,y",
        "x,other digits,٣,1,1,y",
        "x,fraction,9.0,1,1,y",
        'x,"",01,1,1,y',
        ",,,,,",
        "",
        " ",
        'x,"' + 'long, ""name"" ' * 4000 + '",10,1,1,y',
    ],
    ("products", "products_2.csv"): [
        "product_id,product_name,aisle_id",
        "11,short header,1",
    ],
    ("products", "products_3.csv"): [
        "product_id,product_id,product_name,aisle_id,department_id",
        "12,12,twice,1,1",
    ],
    ("products", "products_4.csv"): [
        "",
        "product_id,product_name,aisle_id,department_id",
        "1,x,1,1",
    ],
    ("orders", "orders.csv"): [
        "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order",
        "1,1,prior,1,0,0,7",
        "900,1,prior,1,0,0,7.50",
        "901,1,prior,1,0,0,.5",
        "901,1,prior,1,0,0,-0",
        "902,1,prior,2147483648,0,0,1",
        "903,1,prior,1,0,0,1e3",
        "904,1,prior,1,0,0,1" + "0" * 400,
        "905,,,,,,",
        "905,,,,,,",
        "NA,1,prior,1,0,0,1",
    ],
    ("order_products_prior", "order_products__prior.csv"): [
        "reordered,order_id,product_id,add_to_cart_order",
        "1,1,1,1",
        "1,1,1,1",
        ",,,",
        "1,1,1",
    ],
    ("order_products_train", "order_products__train.csv"): [
        "order_id,product_id,add_to_cart_order,reordered"
    ],
    ("aisles", "aisles.csv"): [
        "aisle_id,aisle",
        "1,one",
        "01,one again",
        "2x,two",
        "2,two",
    ],
    ("departments", "departments.csv"): ["Department_Id,department", "1,wrong case"],
    ("calendar", "calendar.csv"): [
        "date,wm_yr_wk,weekday,wday,month,year,d,"
        "event_name_1,event_type_1,event_name_2,event_type_2,snap_CA,snap_TX,snap_WI",
        *[
            f'{day},12409,Saturday,1,3,2024,d_1,"Fête, big",,,,0,1,NA'
            for day in ["2024-02-29"] * 2
            + ["2023-02-29", "2024-3-1", "2024-03-01 ", "", "0"]
        ],
    ],
    ("sell_prices", "sell_prices_B.csv"): [
        "store_id,item_id,wm_yr_wk,sell_price",
        "S1,A,12345,2.675",
        "S1,A,12346,-2.675",
        "S1,A,12347,9999999999.994",
        "S1,A,12348,9999999999.995",
        "S1,A,12349,3.",
        'S1,A,12350,"3,50"',
        "S1,A,12351,$3",
        "S1,A,12352,1.00",
        "S1,A,12352,NA",
        "S1,,12352,1.00",
        "S9,new,12352,",
    ],
    ("sell_prices", "sell_prices_a.csv"): [
        "sell_price,wm_yr_wk,item_id,store_id",
        "0,12345,A,S1",
    ],
}


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write all input tables to `data_dir` and return its path."""
    rng = random.Random(seed)
    _write_store_tables(data_dir, rng)
    _write_basket_tables(data_dir, rng)
    csv_rows = [
        (file_name, line_number, feed, line)
        for (feed, file_name), lines in CSV_FILES.items()
        for line_number, line in enumerate(lines, 1)
    ]
    write_input(data_dir, inputs.CSV_LINES, rng.sample(csv_rows, len(csv_rows)))
    return str(data_dir)


def _write_store_tables(data_dir: Path, rng: random.Random) -> None:
    choice = rng.choice
    calendar = [
        {
            "date": FIRST_DAY + timedelta(day),
            "wm_yr_wk": WEEKS[day // 7],
            "d": f"d_{day + 1}",
            **{
                name: choice([None] * 9 + ["Zeta", "alpha", "Été"])
                for name in schemas.EVENTS
            },
            **{
                name: choice([0, 0, 1, None])
                for name in ["snap_ca", "snap_tx", "snap_wi"]
            },
        }
        for day in range(DAYS)
        if day not in (14, 40)
    ]
    daily_sales, prices, wide_sales = [], [], []
    for item in ITEMS:
        for store in STORES:
            units = choice(
                [[0] * 20 + [4], [None, None, None, 1], [-2, -1, 0, 1, 2], [3, 9, None]]
            )
            row_counts = choice([[1], [1], [0, 1, 1, 2], [0] * 9 + [1]])
            arrival_times = ARRIVALS[: choice([2, 3, 4])]
            series_meta = [
                (
                    item + store,
                    item,
                    choice(["D1", "D2", None]),
                    choice(["C", None]),
                    store,
                    state,
                )
                for state in rng.sample(
                    ["CA", "TX", "WI", "ca", None], choice([1, 1, 2])
                )
            ]
            for day_label in [*(f"d_{day + 1}" for day in range(DAYS)), "D_1", "d_2 "]:
                for _ in range(choice(row_counts)):
                    daily_sales.append(
                        (
                            *choice(series_meta),
                            day_label,
                            choice(units),
                            choice(arrival_times),
                        )
                    )
            for week in WEEKS:
                for _ in range(choice([0, 1, 1, 1, 2])):
                    prices += [
                        (store, item, week, choice(PRICES), choice(arrival_times))
                    ] * choice([1, 1, 2])
            for _ in range(choice([0, 1, 2])):
                wide_sales.append(
                    (*choice(series_meta), *(choice(units) for _ in range(DAYS + 2)))
                )
    scenario_prices = [
        None,
        *map(Decimal, ["0", "0.1", "2.5499", "2.55", "2.9", "3", "3.45", "3.4501"]),
    ]
    payloads = [None, {}, {"lag_1_units": float("nan"), "sell_price": float("inf")}]
    routes = ["scenario"] * 9 + ["forecast", "history", "score", "Scenario"]
    series_keys = [
        (item, store) for item in [*ITEMS, None, "unknown"] for store in STORES
    ]
    requests = [
        (
            LARGE_INT + n,
            choice(ARRIVALS),
            choice(routes),
            *choice(series_keys),
            choice(scenario_prices),
            choice(payloads),
        )
        for n in range(300)
    ]
    wide_schema = StructType(list(schemas.SERIES_META))
    for day in range(DAYS + 2):
        wide_schema.add(f"d_{day + 1}", schemas.LONG)
    write_input(data_dir, inputs.CALENDAR, calendar)
    write_input(data_dir, Input(inputs.SALES_MATRIX.name, wide_schema), wide_sales)
    _write_shuffled(data_dir, inputs.DAILY_SALES_FEED, daily_sales, rng)
    _write_shuffled(data_dir, inputs.PRICES_FEED, prices, rng)
    _write_shuffled(data_dir, inputs.REQUESTS, requests, rng)


def _write_basket_tables(data_dir: Path, rng: random.Random) -> None:
    choice = rng.choice
    eval_sets = ["prior"] * 8 + ["train", "test", "Prior", None]
    orders = [
        (
            order_id,
            choice([*range(-2, 9), LARGE_INT, None]),
            choice(eval_sets),
            choice([*range(-5, 30), None]),
        )
        + (0, 0, choice([None, 0.0, 2.5, 30.0]))
        for order_id in range(1, 400)
    ]
    baskets = [
        [1, 2],
        [2, 10],
        [10, LARGE_INT],
        [4, 5, 6],
        [-7, 8],
        [9],
        [11],
        [12],
        [3],
        [3],
    ]
    order_lines = [
        (order_id, product_id, choice([1, 2, 9, None]), choice([0, 1, 1, None]))
        for order_id in [*range(1, 390), None, None, 777]
        for product_id in [*choice(baskets), choice([1, 3, 99, None])]
        for _ in range(choice([1, 1, 2]))
    ]
    products = [
        (product_id, "name", choice([1, 2, 3, 9, None]), choice([1, 2, 9, None]))
        for product_id in [*range(1, 12), -7, LARGE_INT]
    ]
    write_input(data_dir, inputs.ORDERS, orders)
    _write_shuffled(data_dir, inputs.PRIOR_LINES, order_lines, rng)
    write_input(data_dir, inputs.TRAIN_LINES, rng.sample(order_lines, 300))
    write_input(data_dir, inputs.PRODUCTS, products)
    write_input(data_dir, inputs.AISLES, [(1, "same"), (2, "same"), (3, None)])
    write_input(data_dir, inputs.DEPARTMENTS, [(1, "first"), (2, None)])


def _write_shuffled(
    data_dir: Path, source: Input, rows: list[tuple], rng: random.Random
) -> None:
    """Write the rows in random order to three files, which a stream reads as three micro-batches."""
    shuffled = rng.sample(rows, len(rows))
    for part in range(3):
        write_input(data_dir, source, shuffled[part::3])
