"""Post outbox messages to a chat service, or derive their outcomes from recorded responses."""

import json
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import Any
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coilwatch.operators import skew

# Takes a bot token and a JSON payload, posts it and returns the HTTP status.
PostFn = Callable[[str, dict[str, Any]], int]

# Chat services reject messages over 4,096 UTF-16 code units; leave room for emoji, which use two.
MAX_MESSAGE_LENGTH = 3_900
TIMEOUT_SECONDS = 30

ATTEMPT_SCHEMA = (
    "target_id bigint, chat_no int, chat_id string, update_id bigint, outcome string, "
    "http_status int, attempted_at timestamp"
)
_MESSAGE_KEY = ("target_id", "chat_no", "chat_id", "update_id")


def http_post(url_template: str, timeout: float = TIMEOUT_SECONDS) -> PostFn:
    """Return a ``PostFn`` that posts to ``url_template`` with ``{token}`` substituted."""

    def post(token: str, payload: dict[str, Any]) -> int:
        request = Request(
            url_template.format(token=token),
            json.dumps(payload).encode(),
            {"Content-Type": "application/json"},
        )
        try:
            with urlopen(request, timeout=timeout) as response:
                return response.status
        except HTTPError as error:
            return error.code

    return post


def split_message(text: str, limit: int = MAX_MESSAGE_LENGTH) -> list[str]:
    """Split text into parts within ``limit``, preferring blank lines to keep markup intact."""
    parts, start = [], 0
    while len(text) - start > limit:
        blank_line_pos = text.rfind("\n\n", start, start + limit)
        end = blank_line_pos + 2 if blank_line_pos > start else start + limit
        parts.append(text[start:end])
        start = end
    return [*parts, text[start:]]


def post_messages(
    messages_df: DataFrame, post: PostFn, num_connections: int = 8
) -> DataFrame:
    """Post each outbox row using its ``bot_token`` and ``text``, returning one attempt per row.

    Every action on the result resends the messages, so write it only once. A task that fails
    partway through is retried, so delivery is at-least-once.
    """
    schema = to_arrow_schema(StructType.fromDDL(ATTEMPT_SCHEMA))

    def post_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            attempts = [_attempt(message, post) for message in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(attempts, schema)

    partitioned_df = messages_df.repartition(num_connections, "target_id", "chat_id")
    return partitioned_df.mapInArrow(post_partition, ATTEMPT_SCHEMA)


def match_recorded_responses(
    messages_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Build delivery attempts by joining each chat's n-th message to its n-th recorded response.

    A response that exceeded the timeout is treated as ``no_answer``. A message with no recorded
    response is marked ``not_posted``.
    """
    chat_key = ["target_id", "chat_id"]
    row_number = skew.row_number()
    numbered_messages_df = skew.with_window_measures(
        messages_df.select(*_MESSAGE_KEY),
        chat_key,
        ["update_id", "chat_no"],
        turn=row_number,
    )
    numbered_responses_df = skew.with_window_measures(
        responses_df.distinct(), chat_key, ["answer_id"], turn=row_number
    )
    status = F.when(F.col("wait_ms") > 1000 * TIMEOUT_SECONDS, None).otherwise(
        F.col("http_status")
    )
    outcome = (
        F.when(F.col("answer_id").isNull(), "not_posted")
        .when(status.isNull(), "no_answer")
        .when(status >= 400, "refused")
        .otherwise("sent")
    )
    return numbered_messages_df.join(
        numbered_responses_df, [*chat_key, "turn"], "left"
    ).select(
        *_MESSAGE_KEY,
        outcome.alias("outcome"),
        status.alias("http_status"),
        F.current_timestamp().alias("attempted_at"),
    )


def _attempt(message: dict[str, Any], post: PostFn) -> dict[str, Any]:
    outcome, status = _post_parts(message, split_message(message["text"]), post)
    return {
        **{name: message[name] for name in _MESSAGE_KEY},
        "outcome": outcome,
        "http_status": status,
        "attempted_at": datetime.now(timezone.utc),
    }


def _post_parts(
    message: dict[str, Any], parts: list[str], post: PostFn
) -> tuple[str, int | None]:
    option_names = ("chat_id", "parse_mode", "disable_web_page_preview")
    options = {name: message[name] for name in option_names}
    status = None
    for part in parts:
        try:
            status = post(message["bot_token"], {**options, "text": part})
        except Exception:
            # Do not log the exception: its message may include the URL, which contains the token.
            return "no_answer", None
        if status >= 400:
            return "refused", status
    return "sent", status
