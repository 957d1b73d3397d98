"""Plain Parquet outputs. Each writer returns a DataFrame read back from the written files."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coilwatch.sources import files

log = logging.getLogger(__name__)

LOOKUP_BUCKETS = 16
MAX_LOGGED_FINDINGS = 50


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path``."""
    df.write.mode("overwrite").parquet(path)
    return _read_back(df, path)


def run_partition_path(path: str, run_date: date) -> str:
    """Return the path of a table's partition for ``run_date``."""
    return f"{path}/run_date={run_date}"


def write_run_partition(df: DataFrame, path: str, run_date: date) -> DataFrame:
    """Overwrite one ``run_date`` partition of a table, even if ``df`` is empty."""
    dated_df = df.withColumn("run_date", F.lit(str(run_date)))
    write_partitions(dated_df, path, "run_date", covered=[run_date])
    return _read_back(df, run_partition_path(path, run_date))


def write_date_partitions(
    df: DataFrame, path: str, partition_col: str, covered: Sequence[date] = ()
) -> DataFrame:
    """Rebalance a multi-date DataFrame by date, then write it with ``write_partitions``."""
    existing_names = set(files.list_names(df.sparkSession, path))
    stale_dates = [day for day in covered if f"{partition_col}={day}" in existing_names]
    return write_partitions(
        df.hint("rebalance", partition_col), path, partition_col, stale_dates
    )


def write_partitions(
    df: DataFrame, path: str, partition_col: str, covered: Sequence[date | str]
) -> DataFrame:
    """Dynamically overwrite the partitions present in ``df`` and return the whole table.

    Values in ``covered`` with no rows in ``df`` get an empty partition. Existing rows are deleted
    only after all new rows are written, so a failed write leaves the table unchanged.
    """
    spark = df.sparkSession
    partition_paths = (f"{path}/{partition_col}={value}" for value in covered)
    files_before_write = {
        partition_path: files.list_names(spark, partition_path)
        for partition_path in partition_paths
    }
    writer = df.write.partitionBy(partition_col).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)
    for partition_path, file_names in files_before_write.items():
        if files.list_names(spark, partition_path) == file_names:
            df.drop(partition_col).limit(0).write.mode("overwrite").parquet(
                partition_path
            )
    return _read_back(df, path)


def write_lookup_table(df: DataFrame, path: str, key_col: str) -> DataFrame:
    """Overwrite a table in a layout that lets ``read_by_key`` find a key without a full scan.

    Partitioning by key would create millions of small files. Instead, keys are hashed into a fixed
    number of buckets and sorted within each file, so Parquet statistics can skip the other keys.
    """
    bucketed_df = df.withColumn("bucket", _bucket(F.col(key_col))).hint(
        "rebalance", "bucket"
    )
    writer = bucketed_df.sortWithinPartitions("bucket", key_col).write.partitionBy(
        "bucket"
    )
    writer.mode("overwrite").parquet(path)
    return _read_back(df, path)


def read_by_key(
    spark: SparkSession, path: str, schema: str, key_col: str, value: str
) -> DataFrame:
    """Read one key's rows from a table written by ``write_lookup_table``; empty if not found."""
    df = spark.read.schema(StructType.fromDDL(schema).add("bucket", "integer")).parquet(
        path
    )
    predicate = (F.col("bucket") == _bucket(F.lit(value))) & (F.col(key_col) == value)
    return df.where(predicate).drop("bucket")


def report_findings(findings_df: DataFrame, path: str, log_prefix: str) -> DataFrame:
    """Write all findings to a table and log a warning for each, up to ``MAX_LOGGED_FINDINGS``."""
    stored_df = write_table(findings_df, path)
    sample_rows = stored_df.take(MAX_LOGGED_FINDINGS + 1)
    for finding in sample_rows[:MAX_LOGGED_FINDINGS]:
        details = ", ".join(
            f"{name}={value}" for name, value in finding.asDict().items()
        )
        log.warning("%s: %.300s", log_prefix, details)
    if len(sample_rows) > MAX_LOGGED_FINDINGS:
        log.warning("%s: there are more, see %s", log_prefix, path)
    return stored_df


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(LOOKUP_BUCKETS)).cast("int")


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
