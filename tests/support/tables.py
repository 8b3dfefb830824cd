"""Helpers for writing input tables and for reading and comparing results."""

import csv
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from reviewlens.sources import tables
from reviewlens.sources.small_tables import to_struct_type

FIRST_VERSION = "version=000001"


def to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows,
        to_arrow_schema(to_struct_type(getattr(tables, table_name.upper()).schema)),
    )


def write_tables(folder, **rows_by_table):
    """Write each list of dicts as a single Parquet file, filling missing columns with nulls."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name, rows in rows_by_table.items():
        pq.write_table(
            to_arrow_table(table_name, rows), Path(folder) / f"{table_name}.parquet"
        )
    return str(folder)


def append_table_file(folder, table_name, rows):
    """Append rows to a table directory as a new Parquet part file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_parquet_rows(folder):
    return pq.read_table(folder).to_pylist()


def read_csv_rows(folder):
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def collect_rows(df):
    return df.toArrow().to_pylist()


def run_duckdb_query(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""

    def sort_key(row):
        values = (
            row[column] for column in sorted(row) if not isinstance(row[column], float)
        )
        return [
            repr(value.timestamp() if isinstance(value, datetime) else value)
            for value in values
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        for column, value in expected_row.items():
            if isinstance(value, float) and actual_row[column] is not None:
                assert math.isclose(
                    actual_row[column], value, rel_tol=tolerance, abs_tol=tolerance
                ), (column, actual_row, expected_row)
            elif isinstance(value, list) and value and isinstance(value[0], float):
                assert actual_row[column] == pytest.approx(
                    value, rel=tolerance, abs=tolerance
                ), (column, actual_row, expected_row)
            else:
                assert actual_row[column] == value, (column, actual_row, expected_row)


def select_columns(rows, *columns):
    return [{column: row[column] for column in columns} for row in rows]


def sort_rows(rows, column):
    return sorted(rows, key=lambda row: row[column])


def group(rows, *columns):
    groups = {}
    for row in rows:
        key = tuple(row[column] for column in columns)
        groups.setdefault(key if len(key) > 1 else key[0], []).append(row)
    return groups
