"""Helpers for comparing Spark results with expected rows and reference SQL."""

import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from coilwatch import statements
from coilwatch.sources.tables import SCHEMAS


class ReadCounter:
    """Count rows read from instrumented DataFrames, accumulating across repeated scans."""

    def __init__(self, spark: SparkSession) -> None:
        self._total = spark.sparkContext.accumulator(0)

    @property
    def rows(self) -> int:
        """The number of rows read so far."""
        return self._total.value

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` instrumented to count its rows before any downstream filter."""
        accumulator = self._total
        count_udf = F.udf(
            lambda: accumulator.add(1) or True, "boolean"
        ).asNondeterministic()
        return df.where(count_udf())


def run_sql(name: str, data_dir: Path | str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB against a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{path}')"
                )
            else:
                schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
                connection.register(table, schema.empty_table())
        return connection.sql(statements.statement(name)).to_arrow_table()


def read_rows(data_dir: Path | str, table: str) -> list[dict[str, Any]]:
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as sorted tuples, optionally limited to ``columns``; timestamps are in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*values), key=_sort_key)


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order, with a 1e-9 tolerance for doubles."""
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _close(
            actual_row, expected_row
        ), f"\n found {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _sort_key(row: tuple) -> list:
    """Sort by exact values first so that floating-point error cannot reorder rows."""
    exact_keys = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return [exact_keys, [round(value, 6) for value in row if isinstance(value, float)]]


def _close(found: Any, wanted: Any) -> bool:
    if found == wanted:
        return True
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    return False
