from datetime import date

import duckdb
import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, at, create_df
from tickloom.sources.table import NULL_PARTITION, Layout, WriteBatch, Table, TableError

LAYOUT = Layout("date date, value bigint", dated_by="date")
MONDAY = date(2025, 3, 24)
TUESDAY = date(2025, 3, 25)
ROWS = [(MONDAY, 1), (TUESDAY, 2), (None, 3)]


@pytest.fixture
def rows_of(spark):
    return lambda *rows: create_df(spark, LAYOUT.schema, rows)


@pytest.fixture
def table(spark, tmp_path, rows_of):
    table = LAYOUT.at(spark, str(tmp_path / "table"))
    table.append(rows_of(*ROWS))
    return table


def reopen_table(table):
    return Table.open(table.spark, table.path, "date")


def assert_table_rows(table, expected):
    """Assert that Table.read, Spark's Parquet reader and DuckDB all return the expected rows."""
    assert_same_rows(reopen_table(table).read(), expected)
    assert_same_rows(
        table.spark.read.parquet(table.path).select(LAYOUT.columns), expected
    )
    duckdb_rows = duckdb.sql(
        f"SELECT date, value FROM '{table.path}/day=*/*.parquet'"
    ).fetchall()
    assert_same_rows(duckdb_rows, expected)


def test_create_initializes_empty_table_with_schema(spark, tmp_path):
    table = LAYOUT.at(spark, str(tmp_path)).create()
    assert reopen_table(table).layout == LAYOUT
    assert_table_rows(table, [])


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        LAYOUT.at(spark, str(tmp_path / "absent")).read()


def test_read_prunes_partitions(table):
    monday_df = reopen_table(table).read([str(MONDAY), "1999-01-01"])
    assert_same_rows(monday_df, ROWS[:1])
    assert all(str(MONDAY) in file for file in monday_df.inputFiles())


def test_replace_overwrites_only_partitions_in_input(table, rows_of):
    original_files = table.read([str(TUESDAY)]).inputFiles()
    table.replace(rows_of((MONDAY, 9)))
    assert_table_rows(table, [(MONDAY, 9), *ROWS[1:]])
    assert table.read([str(TUESDAY)]).inputFiles() == original_files


def test_overwrite_clears_requested_dates_with_no_input_rows(table, rows_of):
    table.overwrite(rows_of((MONDAY, 9)), dates=[MONDAY, TUESDAY])
    assert_table_rows(table, [(MONDAY, 9), (None, 3)])
    assert table.read_dates([TUESDAY]).isEmpty()


def test_overwrite_can_read_from_target_table(table):
    table.overwrite(
        table.read().filter("value = 2").selectExpr("date", "value * 2 AS value")
    )
    assert_table_rows(table, [(TUESDAY, 4)])


def test_retried_batch_replaces_first_attempt(table, rows_of):
    table.append(rows_of((MONDAY, 4), (date(2025, 3, 26), 4)), WriteBatch("feed-0"))
    table.append(rows_of((MONDAY, 6)), WriteBatch("other-0"))
    retry_result = reopen_table(table).append(
        rows_of((MONDAY, 5)), WriteBatch("feed-0", is_retry=True)
    )
    assert_same_rows(retry_result.rows(), [(MONDAY, 5)])
    assert_table_rows(table, [*ROWS, (MONDAY, 5), (MONDAY, 6)])


def test_failed_append_rolls_back_written_files(table, rows_of, outage):
    outage(table, "after")
    with pytest.raises(OSError):
        table.append(rows_of((MONDAY, 4), (date(2025, 3, 26), 5)))
    assert_table_rows(table, ROWS)


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_mid_write_failure_leaves_table_unchanged(spark, table, write):
    failing_expr = "IF(id = 7, raise_error('lost'), id) AS value"
    with pytest.raises(Exception, match="lost"):
        write(
            table,
            spark.range(8).selectExpr(f"DATE'{MONDAY}' AS date", failing_expr),
            cluster=False,
        )
    assert_table_rows(table, ROWS)


def test_plain_parquet_date_filter_uses_utc_day_boundaries(spark, tmp_path):
    spec = Layout("time timestamp", dated_by="time")
    path = str(tmp_path / "plain")
    days = ("1969-12-31", "2025-03-24", "2025-03-25", "2025-03-26")
    rows = [
        (at(f"{day} {time}"),) for day in days for time in ("00:00", "23:59:59.999999")
    ]
    create_df(spark, spec.schema, [*rows, (None,)]).write.parquet(path)
    assert_same_rows(spec.at(spark, path).read(days[:3]), rows[:6])


def test_plain_parquet_is_read_only(spark, tmp_path, rows_of):
    path = str(tmp_path / "plain")
    rows_of(*ROWS).write.parquet(path)
    plain_table = LAYOUT.at(spark, path)
    assert_same_rows(plain_table.read([str(TUESDAY), NULL_PARTITION]), ROWS[1:])
    with pytest.raises(TableError, match="other data"):
        plain_table.overwrite(rows_of())
    assert_same_rows(plain_table.read(), ROWS)


def test_create_and_append_reject_schema_mismatch(spark, table):
    with pytest.raises(TableError, match="columns"):
        Layout("date date").at(spark, table.path).create()
    with pytest.raises(TableError, match="value bigint"):
        table.append(table.read().selectExpr("date", "string(value) AS value"))
