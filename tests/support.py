"""Helpers for building test inputs and comparing results."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from curbcast.sources import schemas
from curbcast.sources.local import as_struct, create_local_df
from curbcast.sources.stored import StoredTable

QUARTER_HOUR = timedelta(minutes=15)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_trip(**overrides) -> dict:
    """Build a trip record from valid defaults and the given field overrides."""
    return {
        "source_file": "trips_2016-01.csv",
        "tpep_pickup_datetime": parse_timestamp("2016-01-01 00:00"),
        "trip_distance": 2.0,
        "pickup_longitude": -73.98,
        "pickup_latitude": 40.75,
        "dropoff_longitude": -73.98,
        "dropoff_latitude": 40.75,
        "fare_amount": 10.0,
    } | overrides


def split(feature: str, threshold: float, left: int, right: int) -> dict:
    return {
        "feature": feature,
        "threshold": threshold,
        "left_node": left,
        "right_node": right,
    }


def make_leaf(value: float) -> dict:
    return {"leaf_value": value}


def make_count_rows(
    region: int, start: str, counts: Iterable[int | None]
) -> list[tuple]:
    """Build one region's rows for consecutive 15-minute intervals, skipping None counts."""
    return [
        (region, parse_timestamp(start) + index * QUARTER_HOUR, int(count))
        for index, count in enumerate(counts)
        if count is not None
    ]


def make_counts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, schemas.REGION_DEMAND)


def write_parquet(path: Path, rows: Iterable[Sequence | Mapping], schema: str) -> None:
    struct = as_struct(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(struct)), path)


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write all standard tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in schemas.TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, optionally selecting only the given columns."""
    df = df.select(*columns) if columns else df
    return [tuple(row) for row in df.orderBy(df.columns).collect()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point columns are compared with a small tolerance.
    """
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not left.equals(right):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in row_pairs if a[field.name] != b[field.name]
            )
            raise AssertionError(
                f"{field.name} differs: {actual_row} instead of {expected_row}"
            )


@contextmanager
def stopping_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between writing files and committing them to `table`.

    The first `after` commits to the table succeed. The block must raise the injected error.
    """
    original_commit = StoredTable._commit
    allowed_commits = iter(range(after))

    def commit_or_fail(self, *args) -> None:
        if self.location.endswith(f"/{table}") and next(allowed_commits, None) is None:
            raise InterruptedError("stopped on purpose")
        original_commit(self, *args)

    with mock.patch.object(StoredTable, "_commit", commit_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
