"""Assign chat requests to scans, where a scan also serves the requests that arrive while it runs.

Whether a request starts a scan depends on all earlier requests, but a busy chat must not be
processed by a single task. One skew-aware sort therefore links each request to the first request
eligible after its own scan would end. A request after a long gap always starts a scan, and the
remaining scan starts are found by following the links from there with pointer doubling.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.times import to_micros
from coilwatch.operators import skew
from coilwatch.session import materialize

SCAN_DURATION = timedelta(seconds=60)

_REQUEST_COLUMNS = ["update_id", "chat_id", "sent_at"]


def assign_scans(
    requests: DataFrame, scan_duration: timedelta = SCAN_DURATION
) -> DataFrame:
    """Add ``starts_scan`` and ``served_by`` to distinct ``update_id``, ``chat_id``, ``sent_at``."""
    numbered = materialize(_with_next_eligible_request(requests, scan_duration))
    scan_starts = _find_scan_starts(numbered.select("chat_id", "no", "next_no"))
    flagged = numbered.join(
        scan_starts.withColumn("starts", F.lit(True)), ["chat_id", "no"], "left"
    )
    latest_scan = skew.running_max(F.when(F.col("starts"), F.struct("no", "update_id")))
    return skew.with_window_measures(
        flagged, ["chat_id"], ["no"], scan=latest_scan
    ).select(
        *_REQUEST_COLUMNS,
        F.col("starts").isNotNull().alias("starts_scan"),
        F.col("scan.update_id").alias("served_by"),
    )


def _with_next_eligible_request(
    requests: DataFrame, scan_duration: timedelta
) -> DataFrame:
    """Number each chat's requests and add ``next_no``, the first at least ``scan_duration`` later.

    Each request emits a scan-end event, which sorts before any request with the same timestamp.
    """
    is_request = F.col("is_request")
    seen = F.col("seen")
    event_time = F.unix_micros("sent_at") + F.when(is_request, 0).otherwise(
        to_micros(scan_duration)
    )
    events = requests.withColumn("is_request", F.explode(F.lit([False, True])))
    counted = skew.with_window_measures(
        events.withColumn("moment", event_time),
        ["chat_id"],
        ["moment", "is_request", "update_id"],
        seen=skew.running_sum(is_request.cast("int")),
    )
    return counted.groupBy(*_REQUEST_COLUMNS).agg(
        F.min(seen).alias("no"), F.max(seen + 1).alias("next_no")
    )


def _find_scan_starts(links: DataFrame) -> DataFrame:
    """Return each ``no`` reachable from a chat's first request, including the end sentinel."""
    first_requests = links.where("no = 1").select("chat_id", "no")
    after_gap = links.where("next_no = no + 1").select("chat_id", "next_no")
    scan_starts = first_requests.union(after_gap)
    # Links across a gap lead to known scan starts, which already seed the search beyond the gap.
    links = links.where("next_no > no + 1")
    while True:
        reachable = scan_starts.join(links, ["chat_id", "no"]).select(
            "chat_id", "next_no"
        )
        new_starts = materialize(reachable.subtract(scan_starts))
        if new_starts.isEmpty():
            return scan_starts
        scan_starts = scan_starts.union(new_starts)
        next_links = links.toDF("chat_id", "next_no", "beyond")
        two_hop_links = skew.salted_join(links, next_links, ["chat_id", "next_no"])
        links = materialize(
            two_hop_links.selectExpr("chat_id", "no", "beyond as next_no")
        )
