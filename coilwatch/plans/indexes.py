"""Jobs that process downloaded index constituent lists."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilwatch.errors import report_failure
from coilwatch.operators import membership
from coilwatch.operators.membership import MEMBERSHIP_INTERVAL_KEY
from coilwatch.operators.skew import spread
from coilwatch.plans import inputs
from coilwatch.session import materialize, resolve_output_dir, stage
from coilwatch.sources.constituent_csv import explode_members, parse_files
from coilwatch.sources.outputs import report_findings
from coilwatch.sources.stored import StoredTable
from coilwatch.sources.symbol_files import write_symbol_folder

_REFRESH_COMMENTS = (
    "One symbol per line, without the exchange suffix.",
    "Made from the newest member list of this index; the next refresh overwrites it.",
)


def constituents_parse(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse constituent lists with varying schemas into ordered symbols with their industry.

    Failed and unreadable downloads are written to ``unreadable_files`` with the reason.
    """
    files = inputs.constituent_files(spark, data_dir)
    report_findings(
        files.where(F.col("problem").isNotNull()).select(
            "file_id", "index_name", "problem"
        ),
        f"{resolve_output_dir(spark, output_dir)}/unreadable_files",
        "member list cannot be read",
    )
    return explode_members(parse_files(files))


def universe_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    full_size: int = membership.MIN_FULL_LIST_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Overwrite each index's file in ``symbol_lists`` from its latest usable download.

    A list under ``full_size`` symbols is written with a warning, since the source may have changed
    its format. An index without a usable download keeps its existing file and fails the run.
    """
    output_root = resolve_output_dir(spark, output_dir)
    files = inputs.constituent_files(spark, data_dir)
    latest_lists = materialize(membership.get_latest_member_lists(files, full_size))
    status = F.col("status")
    usable_lists = latest_lists.where(status != "failed").withColumnRenamed(
        "index_name", "list_name"
    )
    write_symbol_folder(
        spread(usable_lists, "list_name"),
        f"{output_root}/symbol_lists",
        _REFRESH_COMMENTS,
    )
    flagged_lists = report_findings(
        latest_lists.where(status != "ok").select(
            "index_name", "status", "symbol_count"
        ),
        f"{output_root}/doubtful_lists",
        "member list is short or missing",
    )
    if failed_count := flagged_lists.where(status == "failed").count():
        report_failure(f"{failed_count} indexes have no usable download", strict=strict)
    return latest_lists


def constituent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols added to or removed from each index between consecutive downloads."""
    return membership.detect_membership_changes(
        inputs.load_constituents(spark, data_dir)
    )


def membership_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``membership``, the intervals during which each symbol belonged to each index.

    This gives historical screens point-in-time constituents, avoiding survivorship bias. Each run
    adds new downloads to ``snapshots`` and merges them incrementally. An index with a late-arriving
    download is rebuilt from all its snapshots.
    """
    output_root = resolve_output_dir(spark, output_dir)
    membership_table = StoredTable(
        spark,
        f"{output_root}/membership",
        membership.MEMBERSHIP_INTERVAL_SCHEMA,
        MEMBERSHIP_INTERVAL_KEY,
    )
    snapshots = StoredTable(
        spark, f"{output_root}/snapshots", membership.SNAPSHOT_SCHEMA
    )
    _merge_snapshots(snapshots, membership_table)
    downloads = inputs.constituent_files(spark, data_dir)
    new_downloads = downloads.join(snapshots.read(), "file_id", "left_anti")
    snapshots.upsert(
        uuid.uuid4().hex, membership.to_snapshots(parse_files(new_downloads))
    )
    _merge_snapshots(snapshots, membership_table)
    return membership_table.read().drop("last_seen")


def _merge_snapshots(snapshots: StoredTable, membership_table: StoredTable) -> None:
    """Merge the latest commit of ``snapshots`` into ``membership_table`` unless already applied."""
    for label in snapshots.labels() - membership_table.labels():
        if not membership_table.labels():
            membership_table.replace(label, membership.spells(snapshots.read()))
            continue
        existing_intervals = membership_table.read()
        new_snapshots = snapshots.written_by(label)
        late_indexes = stage(
            membership.find_indexes_with_late_snapshots(
                existing_intervals, new_snapshots
            )
        )
        upserts = membership.compute_interval_upserts(
            existing_intervals,
            new_snapshots.join(late_indexes, "index_name", "left_anti"),
        )
        rebuilt_intervals = membership.spells(
            snapshots.read().join(late_indexes, "index_name", "left_semi")
        )
        stale_intervals = existing_intervals.join(
            late_indexes, "index_name", "left_semi"
        )
        membership_table.upsert(
            label, upserts.unionByName(rebuilt_intervals), remove=stale_intervals
        )
