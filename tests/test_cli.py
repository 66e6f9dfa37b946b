"""Test the command-line interface."""

import json
from datetime import date, timedelta

import pytest

from shelfcast.cli import build_parser
from shelfcast.plans.catalog import JOBS, TOOLS

WEEKS = 10
DAYS = range(7 * WEEKS)


@pytest.fixture
def files(tmp_path):
    """Write CSV inputs where item A sells 1 unit a day at 2.00 and item B sells 3 at 1.50."""
    contents = {
        "calendar.csv": [
            "date,wm_yr_wk,weekday,wday,month,year,d,"
            "event_name_1,event_type_1,event_name_2,event_type_2,snap_CA,snap_TX,snap_WI",
            *(
                f"{date(2011, 1, 29) + timedelta(n)},{11101 + n // 7},,,,,d_{n + 1},,,,,0,0,0"
                for n in DAYS
            ),
        ],
        "sell_prices.csv": [
            "store_id,item_id,wm_yr_wk,sell_price",
            *(
                f"CA_1,A,{11101 + week},2.00\nCA_1,B,{11101 + week},1.5"
                for week in range(WEEKS)
            ),
        ],
        "sales.csv": [
            "id,item_id,dept_id,cat_id,store_id,state_id"
            + "".join(f",d_{n + 1}" for n in DAYS),
            "A_CA_1,A,dept,cat,CA_1,CA" + ",1" * len(DAYS),
            "B_CA_1,B,dept,cat,CA_1,CA" + ",3" * len(DAYS),
        ],
    }
    folder = tmp_path / "files"
    folder.mkdir()
    for name, lines in contents.items():
        (folder / name).write_text("\n".join(lines))
    return str(folder)


def test_every_job_appears_in_help_and_has_a_docstring():
    usage = build_parser().format_help()
    for name, job in {**JOBS, **TOOLS}.items():
        assert name in usage and job.__doc__
