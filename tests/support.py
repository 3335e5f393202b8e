"""Helpers for test setup and result comparison."""

from contextlib import contextmanager

import duckdb
import pytest

from reelwise.cluster import files
from reelwise.cluster.settings import BROADCAST_BYTES, TASK_ROWS
from reelwise.sources.tables import SCHEMAS

# Low thresholds force small tables through the large-scale code paths: many tiles and no broadcast joins.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: "0",
    TASK_ROWS: "150",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_commit(inside=""):
    """Fail the write of any commit marker whose path contains ``inside``, and assert that the block raises."""
    original_write_text = files.write_text

    def fail_on_commit(spark, path, text):
        if path.endswith("_COMMITTED") and inside in path:
            raise InterruptedError("stopped on purpose")
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(files, "write_text", fail_on_commit)
        yield


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir, query):
    return _to_tuples(run_sql(data_dir, query))


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting ``columns`` first."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def _sort_rows(tuples):
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected, tolerance=2e-9):
    """Assert that two lists of tuples are equal, ignoring row order.

    Rows are paired by sorting, so exact columns must precede floats that may differ by ``tolerance``.
    """
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, abs=tolerance) if isinstance(v, (float, list)) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def assert_matches_sql(df, data_dir, query):
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
