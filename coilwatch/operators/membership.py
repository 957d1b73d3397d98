"""Index membership over time, from parsed constituent files.

A snapshot is a file with at least one member. Failed and empty files are skipped, so an outage
never looks like an index losing all its members.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coilwatch.functions.numbers import is_true
from coilwatch.functions.tickers import add_suffix
from coilwatch.functions.times import run_start
from coilwatch.operators import skew
from coilwatch.session import materialize
from coilwatch.sources.constituent_csv import parse_files

MIN_FULL_LIST_SIZE = 400

SNAPSHOT_SCHEMA = "file_id bigint, index_name string, fetched_at timestamp, members array<struct<symbol: string>>"
MEMBERSHIP_INTERVAL_KEY = ("index_name", "symbol", "spell_no")
MEMBERSHIP_INTERVAL_SCHEMA = (
    "index_name string, symbol string, spell_no int, valid_from timestamp, valid_to timestamp, "
    "snapshots int, last_seen struct<fetched_at: timestamp, file_id: bigint>"
)


def get_latest_member_lists(
    validated_files: DataFrame, min_full_size: int = MIN_FULL_LIST_SIZE
) -> DataFrame:
    """Return the symbols in each index's latest usable file, with status ok, short or failed."""
    priority = F.struct(F.isnull("problem").alias("usable"), "fetched_at", "file_id")
    latest_file = F.max_by(F.struct("file_id", "problem", "body"), priority).alias(
        "newest"
    )
    selected_files = (
        validated_files.groupBy("index_name")
        .agg(latest_file)
        .select("index_name", "newest.*")
    )
    count = F.array_size("members").cast("bigint")
    status = (
        F.when(count.isNull(), "failed")
        .when(count < min_full_size, "short")
        .otherwise("ok")
    )
    return parse_files(selected_files).select(
        "index_name",
        status.alias("status"),
        F.when(count.isNotNull(), F.col("file_id")).alias("file_id"),
        count.alias("symbol_count"),
        F.col("members.symbol").alias("symbols"),
    )


def get_latest_industries(members: DataFrame) -> DataFrame:
    """Return the latest non-null ``industry`` for each ``ticker`` across all indexes."""
    return (
        members.where(F.col("industry").isNotNull())
        .groupBy(add_suffix(F.col("symbol")).alias("ticker"))
        .agg(
            F.max_by("industry", F.struct("fetched_at", "file_id", "pos")).alias(
                "industry"
            )
        )
    )


def detect_membership_changes(parsed_files: DataFrame) -> DataFrame:
    """Return the symbols that ``joined`` or ``left`` between consecutive snapshots of an index."""
    snapshot_no = F.col("snapshot_no")
    is_added = F.col("before").isNotNull() & ~is_true(
        F.lag(snapshot_no).over(_membership_window()) == snapshot_no - 1
    )
    is_removed = F.col("after").isNotNull() & ~is_true(
        F.lead(snapshot_no).over(_membership_window()) == snapshot_no + 1
    )

    def build_event(change: str, previous_col: str, current_col: str) -> Column:
        previous_file_id = F.col(f"{previous_col}.file_id").alias("previous_file_id")
        change_type = F.lit(change).alias("change")
        return F.struct(
            f"{current_col}.file_id",
            f"{current_col}.fetched_at",
            previous_file_id,
            change_type,
        )

    events = F.array(
        F.when(is_added, build_event("joined", "before", "stamp")),
        F.when(is_removed, build_event("left", "stamp", "after")),
    )
    return (
        _explode_members(_number_snapshots(parsed_files))
        .withColumn("events", F.array_compact(events))
        .select("symbol", "index_name", F.inline("events"))
        .select(
            "file_id",
            "symbol",
            "index_name",
            "fetched_at",
            "previous_file_id",
            "change",
        )
    )


def spells(parsed_files: DataFrame) -> DataFrame:
    """Build one membership interval per run of consecutive snapshots containing a symbol.

    The result follows ``MEMBERSHIP_INTERVAL_SCHEMA``.
    """
    return _merge_consecutive_intervals(
        _build_snapshot_intervals(_number_snapshots(parsed_files))
    )


def to_snapshots(parsed_files: DataFrame) -> DataFrame:
    """Convert files with at least one member to ``SNAPSHOT_SCHEMA``."""
    members = F.transform(
        "members", lambda member: F.struct(member["symbol"].alias("symbol"))
    )
    return parsed_files.where(F.array_size("members") > 0).withColumn(
        "members", members
    )


def find_indexes_with_late_snapshots(
    stored_intervals: DataFrame, parsed_files: DataFrame
) -> DataFrame:
    """Return indexes with an incoming snapshot no newer than the latest one already merged."""
    watermarks = stored_intervals.groupBy("index_name").agg(
        F.max("last_seen").alias("merged")
    )
    oldest_incoming = parsed_files.groupBy("index_name").agg(
        F.min(_snapshot_sort_key()).alias("oldest")
    )
    return (
        oldest_incoming.join(watermarks, "index_name")
        .where("oldest <= merged")
        .select("index_name")
    )


def compute_interval_upserts(
    stored_intervals: DataFrame, new_snapshots: DataFrame
) -> DataFrame:
    """Return the membership intervals that ``new_snapshots`` open, extend or close.

    The snapshots must be newer than all those already merged for their index. A symbol's latest
    stored interval is treated as an extra snapshot. An open interval directly precedes the new
    snapshots; a closed one is separated by a gap, so it only carries its ``spell_no`` forward.
    """
    numbered_snapshots = _number_snapshots(new_snapshots)
    first_snapshots = numbered_snapshots.where(F.col("snapshot_no") == 1).select(
        "index_name", "stamp.fetched_at"
    )
    interval_window_desc = Window.partitionBy("index_name", "symbol").orderBy(
        F.desc("spell_no")
    )
    latest_intervals = (
        stored_intervals.join(first_snapshots, "index_name")
        .withColumn("age", F.row_number().over(interval_window_desc))
        .where(F.col("age") == 1)
        .withColumn("snapshot_no", F.when(F.col("valid_to").isNull(), 0).otherwise(-1))
        .withColumn("valid_to", F.coalesce("valid_to", "fetched_at"))
        .select(*stored_intervals.columns, "snapshot_no")
    )
    return _merge_consecutive_intervals(
        _build_snapshot_intervals(numbered_snapshots).unionByName(latest_intervals)
    )


def join_membership_intervals(
    memberships: DataFrame, daily_df: DataFrame, days_per_ticker: int
) -> DataFrame:
    """Join daily rows to every interval of their ticker, adding ``member_then`` and ``member_now``.

    The join is salted to handle skew from tickers in many indexes, using ``days_per_ticker`` as
    the fan-out estimate.
    """
    intervals = memberships.select(
        "index_name",
        add_suffix(F.col("symbol")).alias("ticker"),
        "valid_from",
        "valid_to",
    )
    as_of = run_start("bar_date")
    joined = skew.salted_join(
        materialize(intervals), daily_df, ["ticker"], fan_out=days_per_ticker
    )
    return joined.withColumns(
        {
            "member_then": (F.col("valid_from") <= as_of)
            & ~is_true(F.col("valid_to") <= as_of),
            "member_now": F.col("valid_to").isNull(),
        }
    )


def get_current_members(parsed_files: DataFrame) -> DataFrame:
    """Return ``index_name`` and ``ticker`` for the symbols in each index's latest snapshot."""
    symbols = F.max_by(
        "members.symbol", F.when(F.array_size("members") > 0, _snapshot_sort_key())
    )
    return (
        parsed_files.groupBy("index_name")
        .agg(F.array_distinct(symbols).alias("symbols"))
        .withColumn("symbol", F.explode("symbols"))
        .select("index_name", add_suffix(F.col("symbol")).alias("ticker"))
    )


def _snapshot_sort_key() -> Column:
    return F.struct("fetched_at", "file_id")


def _membership_window() -> WindowSpec:
    return Window.partitionBy("index_name", "symbol").orderBy("snapshot_no")


def _number_snapshots(parsed_files: DataFrame) -> DataFrame:
    snapshots = parsed_files.where(F.array_size("members") > 0).select(
        "index_name",
        _snapshot_sort_key().alias("stamp"),
        F.array_distinct("members.symbol").alias("symbols"),
    )
    return skew.with_window_measures(
        snapshots,
        ["index_name"],
        ["stamp"],
        snapshot_no=skew.row_number(),
        before=skew.previous(F.col("stamp")),
        after=skew.following(F.col("stamp")),
    )


def _explode_members(snapshots: DataFrame) -> DataFrame:
    exploded = snapshots.withColumn("symbol", F.explode("symbols")).drop("symbols")
    return exploded.repartition("index_name", "symbol")


def _build_snapshot_intervals(snapshots: DataFrame) -> DataFrame:
    return _explode_members(snapshots).select(
        "index_name",
        "symbol",
        F.lit(1).alias("spell_no"),
        F.col("stamp.fetched_at").alias("valid_from"),
        F.col("after.fetched_at").alias("valid_to"),
        F.lit(1).alias("snapshots"),
        F.col("stamp").alias("last_seen"),
        "snapshot_no",
    )


def _merge_consecutive_intervals(intervals: DataFrame) -> DataFrame:
    interval_no = (
        F.first("spell_no").over(_membership_window())
        + F.row_number().over(_membership_window())
        - 1
    )
    return (
        intervals.withColumn(
            "absences", F.col("snapshot_no") - F.row_number().over(_membership_window())
        )
        .groupBy("index_name", "symbol", "absences")
        .agg(
            F.max("spell_no").alias("spell_no"),
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "snapshot_no").alias("valid_to"),
            F.sum("snapshots").cast("int").alias("snapshots"),
            F.max("last_seen").alias("last_seen"),
            F.max("snapshot_no").alias("snapshot_no"),
        )
        .withColumn("spell_no", interval_no)
        .where(F.col("snapshot_no") >= 0)
        .drop("absences", "snapshot_no")
    )
