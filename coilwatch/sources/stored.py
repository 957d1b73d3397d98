"""Parquet tables with atomic commits, so readers never see a partial write.

Each commit writes a new directory and then creates an empty marker file for it; directories without
a marker are ignored. The marker name includes the commit label, so the markers also record which
updates have been applied. A table supports one writer at a time. This module never deletes files.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from coilwatch.functions.times import utc_date
from coilwatch.operators.skew import sift
from coilwatch.session import stage
from coilwatch.sources import files
from coilwatch.sources.tables import empty_table

COMPACT_AFTER = 24
FIRST_COMMIT = 1
SMALL_STEP_ROWS = 100_000
SMALL_CHANGE_BYTES = 2 << 20
MERGE_TASK_ROWS = 500_000


class Commit(NamedTuple):
    """A completed write that covers all commits from ``since`` through its own ``number``."""

    number: int
    since: int
    label: str
    folder: str


class CommitLog:
    """The log of completed commits under a table path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        names = files.list_names(self.spark, f"{self.path}/_commits")
        return [self._parse(name) for name in names if not name.startswith(".")]

    def current(self) -> list[Commit]:
        """Return the active commits (those not superseded by a later one), oldest first."""
        active: list[Commit] = []
        for commit in reversed(self.commits()):
            if not active or commit.number < active[-1].since:
                active.append(commit)
        return active[::-1]

    @contextmanager
    def publish(self, label: str, since: int | None = None) -> Iterator[Commit]:
        """Yield a pending commit and publish it only if the block exits without an error."""
        number = max(
            (commit.number + 1 for commit in self.commits()), default=FIRST_COMMIT
        )
        name = f"{number:010d}.{since or number}.{uuid.uuid4().hex[:8]}.{quote(label, safe='')}"
        yield self._parse(name)
        files.create_marker(self.spark, f"{self.path}/_commits/{name}")

    def _parse(self, marker_name: str) -> Commit:
        number, since, attempt_id, label = marker_name.split(".", 3)
        commit_dir = f"{self.path}/commit={number}-{attempt_id}"
        return Commit(int(number), int(since), unquote(label), commit_dir)


class TimePartitioning(NamedTuple):
    """Partitioning by the UTC day or month of a column, which must be constant for each key."""

    column: str
    monthly: bool = False


class PartialSnapshot(NamedTuple):
    """The rows for a subset of a table's keys, as of commit ``number``."""

    rows: DataFrame
    number: int


class StoredTable:
    """A last-write-wins table: the latest commit containing a key determines that key's rows.

    A commit writes only the keys it changes, and a write whose label is already committed is a
    no-op. Without a key, upserts only append. Once a read would span more than ``compact_after``
    commit directories, the small recent commits are compacted; a large old one is not rewritten.

    With ``periods``, merges and date-bounded reads scan only the partitions they need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        compact_after: int = COMPACT_AFTER,
        periods: TimePartitioning | None = None,
    ) -> None:
        self.spark = spark
        self.log = CommitLog(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.key = list(key)
        self.compact_after = compact_after
        self.periods = periods

    def labels(self) -> set[str]:
        """Return the labels of all commits."""
        return {commit.label for commit in self.log.commits()}

    def read(self, since: Column | None = None) -> DataFrame:
        """Return a snapshot of the table that later commits do not affect.

        ``since`` is a constant, inclusive lower bound on the ``periods`` column.
        """
        commits = self.log.current()
        if not commits:
            return empty_table(self.spark, self.schema)
        if since is None:
            df = self._latest(commits)
        else:
            df = self._latest(commits, F.col("_period") >= self._period(since))
            df = df.where(F.col(self.periods.column) >= since)
        return df.where("_removed is null").select(*self.columns)

    def versions(self, since: Column) -> DataFrame:
        """Like ``read``, but use a single scan and include superseded row versions.

        Intended for callers that already sort by key. The version with the highest ``_step`` is
        current, and a deleted key appears as a tombstone with nulls in all other columns.
        """
        commits = self.log.current()
        if not commits:
            return empty_table(self.spark, f"{self.schema}, _step int")
        df = self._scan(commits, F.col("_period") >= self._period(since))
        return df.where(F.col(self.periods.column) >= since).select(
            *self.columns, "_step"
        )

    def written_by(self, label: str) -> DataFrame:
        """Return the rows written by one commit; a deleted key has nulls in all other columns."""
        commit = next(commit for commit in self.log.commits() if commit.label == label)
        return self._scan([commit]).select(*self.columns)

    def upsert(
        self,
        label: str,
        rows: DataFrame,
        remove: DataFrame | Column | None = None,
        by_period: bool = True,
        arranged: bool = False,
    ) -> None:
        """Replace the rows of every key in ``rows`` and delete any other keys in ``remove``.

        ``remove`` can also be a predicate on ``rows`` that selects the keys to delete.
        Set ``arranged`` to skip the shuffle when each input partition already spans few periods.
        """
        if label in self.labels():
            return
        changes = rows.select(*self.columns)
        if remove is not None:
            key_cols = {*self.key, self.periods.column} if self.periods else self.key
            if isinstance(remove, Column):
                changes = changes.withColumn("_removed", F.when(remove, True))
                value_cols = (c for c in self.columns if c not in key_cols)
                is_active = F.col("_removed").isNull()
                changes = changes.withColumns(
                    {c: F.when(is_active, F.col(c)) for c in value_cols}
                )
            else:
                tombstones = remove.selectExpr(*key_cols, "true as _removed")
                changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(label, changes, by_period=by_period, arranged=arranged)
        self._compact(label)

    def extent(self) -> Column:
        """Return an aggregate of the incoming row count and affected periods, for ``merge``."""
        periods = F.collect_set(F.unix_date(self._period())).alias("periods")
        return F.struct(F.count("*").alias("rows"), periods).alias("extent")

    def excerpt(self, keys_df: DataFrame, extents: Sequence[Row]) -> PartialSnapshot:
        """Prefetch the rows for ``keys_df`` in one scan, for upcoming merges with ``extents``.

        The table must have at least one commit.
        """
        commits = self.log.current()
        affected_periods = sorted(
            {period for extent in extents for period in extent.periods}
        )
        total_extent = Row(
            rows=sum(extent.rows for extent in extents), periods=affected_periods
        )
        existing_df = self._held(
            commits, keys_df.select(*self.key).distinct(), total_extent
        )
        return PartialSnapshot(stage(existing_df), commits[-1].number)

    def merge(
        self,
        label: str,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        extent: Row | None = None,
        snapshot: PartialSnapshot | None = None,
    ) -> None:
        """Merge ``rows`` into the table; ``combine`` reduces its input to one row per key.

        Only the partitions affected by ``rows`` are scanned, and existing rows with other keys are
        filtered out before any shuffle. A large batch is shuffled once, into ranges that suit both
        ``combine`` and the partitioned write. A small batch stays in one directory until the next
        compaction, to avoid small files.

        Pass ``extent`` to skip staging rows that are cheap to read again.
        With a ``snapshot`` that covers their keys, only the snapshot and later commits are read.
        """
        if label in self.labels():
            return
        commits = self.log.current()
        rows = rows.select(*self.columns)
        if extent is None:
            rows = stage(combine(rows))
            (extent,) = rows.agg(self.extent()).first()
        count, affected_periods = extent
        is_small = count <= SMALL_STEP_ROWS
        if commits:
            existing_df = self._held(commits, rows.select(*self.key), extent, snapshot)
            rows = rows.unionByName(existing_df if is_small else stage(existing_df))
        if is_small:
            self.upsert(
                label,
                combine(rows),
                by_period=not commits or len(affected_periods) == 1,
            )
            return
        tasks = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(count / MERGE_TASK_ROWS),
        )
        partition_cols = [
            c for c in self.key if self.periods and c == self.periods.column
        ]
        partitioned = rows.repartitionByRange(
            tasks, *dict.fromkeys([*partition_cols, *self.key])
        )
        self.upsert(label, combine(partitioned), arranged=bool(partition_cols))

    def replace(self, label: str, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        if label not in self.labels():
            self._write(label, rows.select(*self.columns), since=FIRST_COMMIT)

    def _held(
        self,
        commits: Sequence[Commit],
        keys_df: DataFrame,
        extent: Row,
        snapshot: PartialSnapshot | None = None,
    ) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``."""
        count, affected_periods = extent
        is_small = count <= SMALL_STEP_ROWS
        versions = self._scan_from(
            snapshot, commits, F.unix_date("_period").isin(affected_periods)
        )
        if not is_small:
            versions, _ = sift(versions, keys_df, self.key, count)
        return (
            versions.join(
                F.broadcast(keys_df) if is_small else keys_df, self.key, "left_semi"
            )
            .withColumn(
                "_last_step", F.max("_step").over(Window.partitionBy(*self.key))
            )
            .where("_step = _last_step and _removed is null")
            .select(*self.columns)
        )

    def _scan_from(
        self,
        snapshot: PartialSnapshot | None,
        commits: Sequence[Commit],
        period_filter: Column,
    ) -> DataFrame:
        """Like ``_scan``, but read ``snapshot`` instead of the commits it covers."""
        # A full rewrite drops tombstones, so an older snapshot would bring back deleted rows.
        if snapshot is None or snapshot.number < commits[0].number:
            return self._scan(commits, period_filter)
        df = snapshot.rows.selectExpr(
            "*", f"{snapshot.number} _step", "boolean(null) _removed"
        )
        if newer_commits := [
            commit for commit in commits if commit.number > snapshot.number
        ]:
            df = df.unionByName(
                self._scan(newer_commits, period_filter).select(df.columns)
            )
        return df

    def _compact(self, label: str) -> None:
        """Compact commits, starting at the first that is no larger than all later ones combined."""
        commits = self.log.current()
        if len(commits) <= self.compact_after:
            return
        sizes = [
            files.fingerprint(self.spark, commit.folder).size for commit in commits
        ]
        while len(commits) > 2 and sizes[0] > sum(sizes[1:]):
            commits, sizes = commits[1:], sizes[1:]
        compacted_df = (
            self.read() if commits[0].since == FIRST_COMMIT else self._latest(commits)
        )
        self._write(label, compacted_df, commits[0].since)

    def _write(
        self,
        label: str,
        rows: DataFrame,
        since: int | None = None,
        by_period: bool = True,
        arranged: bool = False,
    ) -> None:
        rows = rows.withColumn("_period", F.when(F.lit(by_period), self._period()))
        if self.periods and by_period and not arranged:
            rows = rows.hint("rebalance", "_period")
        with self.log.publish(label, since) as commit:
            writer = rows.withColumn("_step", F.lit(commit.number)).write
            writer.parquet(
                commit.folder, partitionBy="_period" if self.periods else None
            )

    def _period(self, value: Column | None = None) -> Column:
        """Return the period start date of ``value`` (default: each row); null if unpartitioned."""
        if not self.periods:
            return F.lit(None).cast("date")
        value = F.col(self.periods.column) if value is None else value
        is_date = (
            StructType.fromDDL(self.schema)[self.periods.column].dataType == DateType()
        )
        day = value if is_date else utc_date(value)
        return F.trunc(day, "month") if self.periods.monthly else day

    def _latest(
        self, commits: Sequence[Commit], period_filter: Column | None = None
    ) -> DataFrame:
        df = self._scan(commits, period_filter)
        if not self.key or len(commits) == 1:
            return df
        max_version = F.max("_step").alias("_step")
        sizes = (
            files.fingerprint(self.spark, commit.folder).size for commit in commits[1:]
        )
        if sum(sizes) <= SMALL_CHANGE_BYTES:
            updates_df = self._scan(commits[1:], period_filter)
            return self._without_older(
                df, updates_df.groupBy(*self.key).agg(max_version)
            )
        # Too many keys to broadcast. Few have multiple versions, and only their rows need the join.
        version_ranges = df.groupBy(*self.key).agg(
            max_version, F.min("_step").alias("_first_step")
        )
        updated_keys = stage(version_ranges.where("_first_step < _step"))
        candidates_df, unchanged_df = sift(
            df, updated_keys, self.key, updated_keys.count()
        )
        return unchanged_df.unionByName(
            self._without_older(candidates_df, updated_keys)
        )

    def _without_older(self, rows: DataFrame, updated_keys: DataFrame) -> DataFrame:
        key_conditions = [f"old.{name} = new.{name}" for name in self.key]
        is_superseded = F.expr(" and ".join([*key_conditions, "old._step < new._step"]))
        return rows.alias("old").join(
            updated_keys.alias("new"), is_superseded, "left_anti"
        )

    def _scan(
        self, commits: Sequence[Commit], period_filter: Column | None = None
    ) -> DataFrame:
        """Read all row versions from partitions that match ``period_filter`` or have no period."""
        schema = (
            f"{self.schema}, _step int, _removed boolean, _period date, commit string"
        )
        reader = self.spark.read.schema(schema).option("basePath", self.log.path)
        df = reader.parquet(*(commit.folder for commit in commits)).drop("commit")
        return (
            df
            if period_filter is None
            else df.where(F.col("_period").isNull() | period_filter)
        )
