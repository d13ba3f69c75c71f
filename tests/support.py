"""Test helpers for building small tables, running reference SQL and comparing results."""

from datetime import UTC, datetime, timedelta
from itertools import groupby
from math import isclose, isnan

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tickloom.catalog import get_reference_sql
from tickloom.sources.dataset import INPUTS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_TEST_START_TIME = datetime.now(UTC) - timedelta(seconds=1)


def at(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(schema, rows):
    names, dtypes = zip(*(column.split() for column in schema.split(",")))
    columns = list(zip(*rows)) or [()] * len(names)
    arrays = [
        pa.array(column, ARROW_TYPES[dtype]) for column, dtype in zip(columns, dtypes)
    ]
    return pa.table(arrays, names)


def create_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def write_inputs(data_dir, **tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, layout in INPUTS.items():
        pq.write_table(
            arrow_table(layout.schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUTS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir, name):
    """Run the named reference query in DuckDB and return an Arrow table."""
    return run_sql(data_dir, get_reference_sql(name))


def as_arrow(result):
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_records(result):
    return as_arrow(result).to_pylist()


def collect_tuples(result):
    if isinstance(result, list):
        return result
    return list(zip(*(column.to_pylist() for column in as_arrow(result).columns)))


def group_records(result, keys, order=()):
    """Group records by the `keys` columns, sorting each group by the `order` columns."""
    rows = sorted(
        collect_records(result), key=lambda row: [row[name] for name in (*keys, *order)]
    )
    groups = groupby(rows, lambda row: tuple(row[name] for name in keys))
    return {key: list(group) for key, group in groups}


def centred_returns(data_dir):
    """Return symbols with at least 60 returns and a symbol-by-date matrix of demeaned returns."""
    series = group_records(run_reference_sql(data_dir, "plausible_returns"), ["symbol"])
    series = {symbol: rows for (symbol,), rows in series.items() if len(rows) >= 60}
    dates = sorted({row["date"] for rows in series.values() for row in rows})
    date_to_index = {day: index for index, day in enumerate(dates)}
    matrix = np.zeros((len(series), len(dates)))
    for vector, rows in zip(matrix, series.values()):
        returns = np.array([row["daily_return"] for row in rows])
        vector[[date_to_index[row["date"]] for row in rows]] = returns - returns.mean()
    return list(series), matrix


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance.

    Timestamps that fall within the test run, such as load times, are treated as equal.
    """
    actual = as_arrow(actual)
    expected = as_arrow(expected)
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert _column_types(actual) == _column_types(expected)
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _column_types(table):
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sorted_rows(result):
    now = datetime.now(UTC)

    def normalise_load_time(value):
        return (
            _TEST_START_TIME
            if isinstance(value, datetime) and _TEST_START_TIME <= value <= now
            else value
        )

    rows = [tuple(map(normalise_load_time, row)) for row in collect_tuples(result)]
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    if value is None:
        return (0, 0)
    return (1, 0) if isinstance(value, float) and isnan(value) else (2, value)


def _values_match(one, another):
    if isinstance(one, float) and isinstance(another, float):
        return (
            isclose(one, another, rel_tol=1e-9, abs_tol=1e-11)
            or isnan(one)
            and isnan(another)
        )
    return one == another
