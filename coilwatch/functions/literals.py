"""Helpers to embed small Python lists, such as settings or run dates, as query plan literals."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def records(rows: Iterable[Mapping[str, Any]], schema: str) -> Column:
    """Return a literal array of structs. Use ``inline`` to repeat each input row per record."""
    rows_json = json.dumps(list(rows), default=str)
    return F.from_json(
        F.lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a DataFrame from ``rows``; unlike ``createDataFrame``, this needs no Python worker."""
    return spark.range(1, numPartitions=1).select(F.inline(records(rows, schema)))


def doubles(values: Iterable[float]) -> Column:
    """Return a literal array of doubles."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def long_array(values: Iterable[int]) -> Column:
    """Return a literal array of longs."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")
