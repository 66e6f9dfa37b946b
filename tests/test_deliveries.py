"""Test CSV ingestion. All lines are synthetic, and many are deliberately malformed."""

import csv
import io
import random

import pytest
from shelfcast.plans.audits import delivery_audit
from shelfcast.schemas import CSV_LINES
from shelfcast.sources import csv_files, feeds
from shelfcast.sources.folders import Folder
from tests.odd_tables import CSV_FILES
from tests.support import override_settings, collect_tuples

MATRIX_HEADER = "id,item_id,dept_id,cat_id,store_id,state_id,d_1,d_2"


def write_files(folder, exclude_feed=None):
    folder.mkdir()
    for (feed, name), lines in CSV_FILES.items():
        if feed != exclude_feed:
            (folder / name).write_bytes("\r\n".join(lines).encode())
    return str(folder)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    names = ["orders a+b%.csv", "orders_2.csv"]
    texts = ["" if n % 50 == 0 else f"line {n}" for n in range(1, 2000)]
    for name in names:
        (tmp_path / name).write_text("\ufeff" + "\n".join(texts))
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = csv_files.read_lines(Folder(spark, tmp_path), feeds.ORDERS)
    expected = [
        (name, n, "orders", text) for name in names for n, text in enumerate(texts, 1)
    ]
    assert collect_tuples(lines) == expected


def test_read_csv_table_matches_columns_by_name_and_rejects_invalid_values(
    spark, tmp_path
):
    (tmp_path / "good.csv").write_text("aisle,aisle_id\nNA,1\n")
    (tmp_path / "bad.csv").write_text("aisle,aisle_id\ntea,1\nsoap,two\n")
    folder = Folder(spark, tmp_path)
    schema = feeds.AISLES.schema
    assert collect_tuples(csv_files.read_csv_table(folder, "good.csv", schema)) == [
        (1, None)
    ]
    with pytest.raises(
        ValueError, match="Line 3 of bad.csv is bad: bad_value:aisle_id"
    ):
        csv_files.read_csv_table(folder, "*.csv", schema)


@pytest.mark.parametrize(
    ("second_file", "problem"),
    [
        ("x,A,d,c,S,CA,1,2", "no header"),
        (f"{MATRIX_HEADER},d_3", "differ in their columns"),
    ],
)
def test_rejects_missing_or_mismatched_sales_headers(
    spark, tmp_path, second_file, problem
):
    (tmp_path / "sales_1.csv").write_text(MATRIX_HEADER)
    (tmp_path / "sales_2.csv").write_text(second_file)
    with pytest.raises(ValueError, match=problem):
        csv_files.read_sales_matrix(Folder(spark, tmp_path))


def test_delivery_audit_reports_malformed_sales_lines(spark, tmp_path):
    cells = ["1,3.0", "NA,", "1,1.5", "1"]
    lines = [MATRIX_HEADER, *(f"x,A,d,c,S,CA,{text}" for text in cells)]
    (tmp_path / "sales.csv").write_text("\n".join(lines))
    assert collect_tuples(delivery_audit(spark, str(tmp_path))) == [
        ("sales", "sales.csv", "accepted", 2, 2),
        ("sales", "sales.csv", "bad_value:units_sold", 1, 4),
        ("sales", "sales.csv", "field_count", 1, 5),
    ]
