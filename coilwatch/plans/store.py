"""Jobs that incrementally update stored tables as bars are inserted, corrected and deleted."""

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coilwatch.functions.literals import create_literal_df
from coilwatch.functions.times import DAY, date_constant, day_start, utc_date
from coilwatch.operators import revisions
from coilwatch.operators.bars import (
    BAR_KEY,
    clean_bars,
    deduplicate_hot_tickers,
    get_bars_for_tickers,
)
from coilwatch.operators.indicators import INDICATORS, with_indicators
from coilwatch.operators.series import repartition_by_ticker
from coilwatch.session import resolve_output_dir, stage
from coilwatch.settings import DEFAULTS, ScreenSettings
from coilwatch.sources.outputs import write_table
from coilwatch.sources.stored import PartialSnapshot, TimePartitioning, StoredTable
from coilwatch.sources.tables import conform_to_schema, read_downloaded_bars, read_table

_LEDGER_SCHEMA = "ingest_seq bigint, day date, label string"


def bar_store(spark: SparkSession, output_dir: str) -> StoredTable:
    """Open the table that holds the latest record for each bar, partitioned by month."""
    path = f"{output_dir}/bar_store"
    partitioning = TimePartitioning("bar_date", monthly=True)
    return StoredTable(
        spark, path, revisions.BAR_STORE_SCHEMA, BAR_KEY, periods=partitioning
    )


def merge_load(
    store: StoredTable,
    label: str,
    load_df: DataFrame,
    extent: Row | None = None,
    snapshot: PartialSnapshot | None = None,
) -> None:
    """Validate a load of raw bars against the declared schema and merge it, once per label."""
    updates_df = revisions.to_bar_store_rows(conform_to_schema(load_df, "raw_bars"))
    store.merge(label, updates_df, revisions.combine_store_rows, extent, snapshot)


def merge_daily_loads(raw_bars_df: DataFrame, output_dir: str) -> StoredTable:
    """Incrementally merge new raw bars into the bar store, one UTC day at a time.

    Each load is labeled with its date and content fingerprint. Its rows are recorded in the
    ``merged_deliveries`` ledger before the merge, and those entries only take effect once the load
    is committed. A day with late-arriving data therefore adds only its new rows, regardless of
    where a previous attempt stopped.

    Loads that are small relative to the store share one scan of it, but are committed separately.
    """
    spark = raw_bars_df.sparkSession
    store = bar_store(raw_bars_df.sparkSession, output_dir)
    ledger_path = f"{output_dir}/merged_deliveries"
    ledger = StoredTable(
        spark, ledger_path, _LEDGER_SCHEMA, periods=TimePartitioning("day")
    )
    dated_df = raw_bars_df.withColumn("day", utc_date("fetched_at"))
    label_col = F.concat_ws(
        "_", F.col("day").cast("string"), _content_fingerprint(*_count_and_checksum())
    ).alias("label")
    committed_labels = store.labels()
    loads = dated_df.groupBy("day").agg(label_col, store.extent()).collect()
    pending_loads = sorted(load for load in loads if load.label not in committed_labels)
    if pending_loads:
        label_rows = ({"day": load.day, "label": load.label} for load in pending_loads)
        labels_df = create_literal_df(spark, label_rows, "day date, label string")
        recent_df = dated_df.where(
            F.col("fetched_at") >= day_start(pending_loads[0].day)
        )
        ledger.upsert(
            uuid.uuid4().hex,
            recent_df.join(F.broadcast(labels_df), "day"),
            arranged=True,
        )
    merged_row_count = sum(
        load.extent.rows for load in loads if load.label in committed_labels
    )
    groups = {
        group[0].day: group
        for group in _group_loads_for_lookup(pending_loads, merged_row_count)
    }
    snapshot = None
    for day, label, extent in pending_loads:
        if day in groups:
            snapshot = _prefetch_stored_bars(store, dated_df, groups[day])
        load_df = raw_bars_df.where(F.col("fetched_at") >= day_start(day))
        load_df = load_df.where(F.col("fetched_at") < day_start(day + DAY))
        if same_day_labels := [
            name for name in committed_labels if name.startswith(f"{day}_")
        ]:
            merged_df = ledger.read(since=date_constant(day)).where(
                F.col("label").isin(same_day_labels)
            )
            load_df = load_df.join(merged_df, "ingest_seq", "left_anti")
        merge_load(store, label, load_df, extent, snapshot)
    return store


def bar_store_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each UTC day's downloads into ``bar_store``, skipping rows that are already merged.

    Each load writes only the affected bars and commits atomically. Late-arriving rows for a
    previously merged day are picked up by the next run.
    """
    raw_bars_df = read_table(spark, data_dir, "raw_bars")
    return merge_daily_loads(raw_bars_df, resolve_output_dir(spark, output_dir)).read()


def bar_versions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write every bar revision to ``bar_versions`` so alerts can be traced to their input data."""
    path = f"{resolve_output_dir(spark, output_dir)}/bar_versions"
    return write_table(revisions.versions(read_downloaded_bars(spark, data_dir)), path)


def open_indicator_store(spark: SparkSession, output_dir: str) -> StoredTable:
    """Open the table of per-bar indicators, their inputs and the ``action`` that wrote them."""
    return StoredTable(
        spark, f"{output_dir}/indicators", revisions.INDICATOR_STORE_SCHEMA, BAR_KEY
    )


def indicator_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Incrementally refresh ``indicators``, rewriting each ticker from its earliest changed bar.

    An empty store is first backfilled from the bars fetched before the run date. After that, only
    tickers whose raw bars have changed are cleaned and compared. Returns the inserts, updates and
    deletes. The job is idempotent: a rerun on the same input returns the same changes without
    modifying the store.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    store = open_indicator_store(spark, base_dir)
    fingerprint_store = StoredTable(
        spark, f"{base_dir}/indicator_sources", "ticker string, content string"
    )
    raw_bars_df = read_table(spark, data_dir, "raw_bars")
    flagged_df = raw_bars_df.withColumn(
        "known", F.col("fetched_at") < day_start(settings.run_date)
    )
    checksums_df = stage(
        flagged_df.groupBy("ticker", "known").agg(*_count_and_checksum())
    )
    count = F.coalesce(F.sum("count"), F.lit(0)).alias("count")
    fingerprint = _content_fingerprint(count, F.bit_xor("checksum"))

    (label,) = checksums_df.agg(fingerprint).first()
    if label not in fingerprint_store.labels():
        fingerprints_df = checksums_df.groupBy("ticker").agg(count, fingerprint)
        deduped_df = deduplicate_hot_tickers(
            flagged_df, [*BAR_KEY, "known"], counts=fingerprints_df
        )
        if not store.labels():
            history_df = clean_bars(repartition_by_ticker(deduped_df.where("known")))
            backfill_df = with_indicators(history_df, settings.spans)
            store.replace(
                "first-build", backfill_df.withColumn("action", F.lit("insert"))
            )
            fingerprint_store.replace(
                "first-build",
                checksums_df.where("known").groupBy("ticker").agg(fingerprint),
            )

        match_counts_df = (
            fingerprints_df.drop("count")
            .unionByName(fingerprint_store.read())
            .groupBy("ticker", "content")
            .count()
        )
        changed_tickers_df = stage(match_counts_df.where(F.col("count") == 1))
        stored_df = get_bars_for_tickers(store.read(), changed_tickers_df)
        incoming_df = get_bars_for_tickers(deduped_df, changed_tickers_df)
        updates_df, is_deleted = revisions.compute_indicator_changes(
            stored_df, incoming_df, settings.spans
        )
        store.upsert(label, updates_df, remove=is_deleted)
        fingerprint_store.replace(label, fingerprints_df)
    changes_df = store.written_by(label).fillna("delete", ["action"])
    return changes_df.select(*BAR_KEY, "action", *INDICATORS)


def _group_loads_for_lookup(
    pending_loads: Sequence[Row], merged_row_count: int
) -> Iterator[list[Row]]:
    """Group consecutive loads to share one lookup in a store of ``merged_row_count`` rows.

    Each load reads all rows prefetched for its group, so a group ends before those reads cost more
    than another scan of the store.
    """
    group, group_row_count = [], 0
    for load in pending_loads:
        if (
            group
            and (len(group) + 1) * (group_row_count + load.extent.rows)
            > merged_row_count
        ):
            yield group
            group, group_row_count, merged_row_count = (
                [],
                0,
                merged_row_count + group_row_count,
            )
        group.append(load)
        group_row_count += load.extent.rows
    if group:
        yield group


def _prefetch_stored_bars(
    store: StoredTable, dated_df: DataFrame, group: Sequence[Row]
) -> PartialSnapshot | None:
    """Prefetch the stored bars affected by a group of loads; a single load does its own lookup."""
    if len(group) == 1:
        return None
    days = [load.day for load in group]
    fetched_at = F.col("fetched_at")
    # Only the range predicate is pushed down to the scan. It may include days already merged.
    in_range = (fetched_at >= day_start(days[0])) & (
        fetched_at < day_start(days[-1] + DAY)
    )
    keys_df = dated_df.where(in_range & F.col("day").isin(*map(date_constant, days)))
    return store.excerpt(keys_df, [load.extent for load in group])


def _count_and_checksum() -> tuple[Column, Column]:
    """Return ``count`` and ``checksum`` aggregates; partial results combine by sum and XOR."""
    return F.count("*").alias("count"), F.bit_xor(F.xxhash64("ingest_seq")).alias(
        "checksum"
    )


def _content_fingerprint(count: Column, checksum: Column) -> Column:
    """Build a fingerprint of a set of raw bars that changes when a row is added or removed."""
    return F.concat_ws("_", count, F.hex(checksum)).alias("content")
