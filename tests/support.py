"""Helpers for building small inputs and comparing results."""

import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from functools import cache
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.plans.catalog import equivalent_sql
from shelfcast.sources.inputs import Input
from shelfcast.sources.versions import Versions


def sample_data(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _as_arrow(
    schema: StructType, rows: Iterable[tuple | Mapping[str, Any]]
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    schema: StructType | str,
    rows: Iterable[tuple | Mapping[str, Any]],
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_as_arrow(schema, rows), schema)


def write_input(
    folder: Path, source: Input, rows: Iterable[tuple | Mapping[str, Any]]
) -> None:
    """Atomically add a Parquet file to an input table, so streams never read a partial file."""
    table_dir = folder / f"{source.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(_as_arrow(source.schema, rows), table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"part-{part_number}.parquet")


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(x is not None, x) for x in row],
    )


def rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the final stage."""
    partition_ids = df.selectExpr("spark_partition_id() AS task")
    return [size for _, size in partition_ids.groupBy("task").count().collect()]


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a query in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


@cache
def expected_rows(data_dir: str, name: str) -> pa.Table:
    """Run the named reference query. Results are cached, so the input data must not change."""
    return run_sql(data_dir, equivalent_sql(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not left.equals(right):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            left_row, right_row = next(
                p for p in pairs if p[0][field.name] != p[1][field.name]
            )
            raise AssertionError(f"{field.name} differs:\n{left_row}\n{right_row}")


def _sort_table(table: pa.Table) -> pa.Table:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    keys |= {name: table[name].cast(pa.float32(), safe=False) for name in float_columns}
    index = pa.table({**keys, "_place": range(table.num_rows)})
    return table.take(
        index.sort_by([(name, "ascending") for name in keys])["_place"].cast("int64")
    )


def expected_pandas_df(data_dir: str, name: str) -> pd.DataFrame:
    """Return the result of ``expected_rows`` as a pandas DataFrame."""
    return expected_rows(data_dir, name).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to pandas via Arrow, so the dtypes match those of ``expected_pandas_df``."""
    return df.toArrow().to_pandas()


def rank_correlation(x: pd.Series, y: pd.Series) -> float:
    """Return the Spearman rank correlation of two series."""
    return x.rank().corr(y.rank())


def collect_rounded(df: DataFrame, *columns: str) -> list[tuple]:
    """Like ``collect_tuples``, but return doubles and decimals as floats rounded to six places."""
    return [
        tuple(round(float(x), 6) if isinstance(x, float | Decimal) else x for x in row)
        for row in collect_tuples(df, *columns)
    ]


@contextmanager
def override_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def crash_at_publish(table: str, version: int, after: bool = False) -> Iterator[None]:
    """Inject and expect a job failure just before or after a table version is published."""
    original_publish = Versions.publish

    def publish_or_fail(self: Versions, number: int, content: dict[str, Any]) -> None:
        should_fail = Path(self.root.path).name == table and number == version
        if after or not should_fail:
            original_publish(self, number, content)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(Versions, "publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
