"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas, specs
from tillhouse.operators.joins import BROADCAST_BYTES_SETTING
from tillhouse.operators.skew import HOT_KEY_ROWS_SETTING
from tillhouse.sources.storage import Location

PROFILE_HEADER = "customer_id,first_name,last_name,email,signup_date"
TRANSACTION_HEADER = "transaction_id,customer_id,transaction_date,amount,category"

# Force small tables through the large-data code paths: no broadcast joins, hot-key handling and many tasks.
LARGE_DATA_CONF = {
    BROADCAST_BYTES_SETTING: "0",
    HOT_KEY_ROWS_SETTING: "25",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def connect_duckdb(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    for name in schemas.SCHEMAS_BY_TABLE:
        path = Path(snapshot_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def select(snapshot_dir: str, query: str) -> pd.DataFrame:
    """Run a SQL query in DuckDB against the snapshot's tables and the common CTEs."""
    return connect_duckdb(snapshot_dir).execute(specs.prepend_common_ctes(query)).df()


def create_arrow_table(schema: str, values: Iterable[Sequence]) -> pa.Table:
    struct = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in values],
        to_arrow_schema(struct),
    )


def create_df(
    spark: SparkSession, schema: str, values: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, values), StructType.fromDDL(schema)
    )


def stored_transactions(
    spark: SparkSession, purchases: Iterable[Sequence]
) -> DataFrame:
    """A transaction table of (customer_id, transaction_date, amount, category) rows, with ids t0, t1, ..."""
    records = [
        (f"t{i}", *row, row[2] > 1000, None, None, None)
        for i, row in enumerate(purchases)
    ]
    return create_df(spark, schemas.TRANSACTIONS_SCHEMA, records)


def write_text_file(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_files_recursively(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


@contextmanager
def stopped_before_publishing(table: str | Path) -> Iterator[None]:
    """Inject a failure after ``table``'s new rows are written but before the commit, and expect the block to raise."""
    create_text = Location.create_text

    def fail_on_commit(location: Location, text: str) -> None:
        if f"{table}/_versions/" in location.uri:
            raise OSError("stopped by the test")
        create_text(location, text)

    with patch.object(Location, "create_text", fail_on_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _row_sort_key(row: tuple) -> list:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return [non_float_keys, [value for value in row if isinstance(value, float)]]


def sort_rows(values: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        (tuple(map(_normalize_value, row)) for row in values), key=_row_sort_key
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual_rows = rows(actual_df)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-11)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert is_equal, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, query: str, snapshot_dir: str) -> None:
    expected = connect_duckdb(snapshot_dir).execute(query)
    assert actual_df.columns == [column[0] for column in expected.description]
    assert_rows_equal(actual_df, expected.fetchall())
