"""Quote sources that fetch daily bars from a live service or replay its recorded responses."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timezone
from typing import Protocol
from urllib.parse import quote
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.times import is_between
from coilwatch.session import stage
from coilwatch.sources.outputs import write_table
from coilwatch.sources.tables import PRICES, SCHEMAS, conform_to_schema, read_table
from coilwatch.sources.wide_csv import unpivot_downloads

PLANNED_BATCH_KEY = ["list_name", "batch_no"]
TICKS_PER_UNIT = 20

# Takes tickers and an inclusive date range, and returns their bars as a wide-format CSV string.
QuoteClient = Callable[[list[str], date, date], str]


class QuoteSource(Protocol):
    """Interface for fetching raw bars.

    A request consists of the ``ticker`` rows that share a ``batch_id``. Rows from a planned batch
    also carry its ``list_name`` and ``batch_no``.
    """

    def fetch(
        self, requests_df: DataFrame, table_name: str, start_date: date, end_date: date
    ) -> DataFrame:
        """Fetch bars for the target table ``table_name``: ``raw_bars`` or ``retry_bars``."""


@dataclass(frozen=True)
class RecordedQuotes:
    """Replays the gateway responses recorded in ``quote_answers`` and ``failed_batches``.

    The initial fetch uses a ticker's first response, unless every batch containing it failed
    entirely. The retry uses its last response. Responses with an error status are ignored, even if
    they contain bars.
    """

    data_dir: str

    def fetch(
        self, requests_df: DataFrame, table_name: str, start_date: date, end_date: date
    ) -> DataFrame:
        spark, agg_fn = requests_df.sparkSession, F.max
        if table_name == "raw_bars":
            failures_df = read_table(spark, self.data_dir, "failed_batches")
            failed_keys_df = (
                failures_df.where(F.col("run_date") == end_date)
                .select(*PLANNED_BATCH_KEY)
                .distinct()
            )
            requests_df = requests_df.join(
                failed_keys_df, PLANNED_BATCH_KEY, "left_anti"
            )
            agg_fn = F.min
        responses_df = read_table(spark, self.data_dir, "quote_answers")
        response_ids_df = responses_df.groupBy("ticker").agg(
            agg_fn("answer_id").alias("answer_id")
        )
        batch_ids_df = requests_df.groupBy("ticker").agg(
            F.min("batch_id").alias("batch_id")
        )
        price_cols = {
            name: F.col(name.replace("_px", "_ticks")) / TICKS_PER_UNIT
            for name in PRICES
        }
        bars_df = (
            responses_df.where(F.col("http_status") == 200)
            .join(
                stage(response_ids_df.join(batch_ids_df, "ticker").drop("ticker")),
                "answer_id",
            )
            .selectExpr(
                "batch_id", "ticker", "answered_at as fetched_at", "inline(bars)"
            )
            .where(is_between("bar_date", start_date, end_date))
            .withColumns(price_cols | {"ingest_seq": F.monotonically_increasing_id()})
        )
        return conform_to_schema(bars_df, table_name)


@dataclass(frozen=True)
class LiveQuotes:
    """Calls ``client`` once per batch across ``connections`` tasks and stores the raw responses.

    A failed call produces a null body and does not affect the other batches.
    """

    client: QuoteClient
    landing_dir: str
    connections: int = 8

    def fetch(
        self, requests_df: DataFrame, table_name: str, start_date: date, end_date: date
    ) -> DataFrame:
        client = self.client

        def download_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in pdfs:
                for batch in pdf.itertuples():
                    response = {
                        "download_id": batch.batch_id,
                        "run_id": end_date.toordinal(),
                        "body": _fetch_quotes(
                            client, list(batch.tickers), start_date, end_date
                        ),
                        "fetched_at": datetime.now(timezone.utc),
                    }
                    yield pd.DataFrame([response])

        responses_df = write_table(
            requests_df.groupBy("batch_id")
            .agg(F.sort_array(F.collect_list("ticker")).alias("tickers"))
            .repartition(self.connections)
            .mapInPandas(download_partition, SCHEMAS["wide_downloads"]),
            f"{self.landing_dir}/{table_name}",
        )
        bars_df = unpivot_downloads(responses_df).join(
            responses_df.select("download_id", "fetched_at"), "download_id"
        )
        id_cols = {
            "batch_id": F.col("download_id"),
            "ingest_seq": F.monotonically_increasing_id(),
        }
        return conform_to_schema(bars_df.withColumns(id_cols), table_name)


def url_client(template: str, timeout: float = 60) -> QuoteClient:
    """Return a client for a URL template with ``{tickers}``, ``{first}`` and ``{last}`` fields."""

    def fetch_csv(tickers: list[str], start_date: date, end_date: date) -> str:
        url = template.format(
            tickers=quote(",".join(tickers), safe=""), first=start_date, last=end_date
        )
        with urlopen(url, timeout=timeout) as response:
            return response.read().decode("utf-8-sig")

    return fetch_csv


def _fetch_quotes(
    client: QuoteClient, tickers: list[str], start_date: date, end_date: date
) -> str | None:
    try:
        return client(tickers, start_date, end_date)
    except Exception as error:
        # Log only the exception type, since the message may include a URL containing an API key.
        logging.getLogger(__name__).warning(
            "download starting with %s failed: %s", tickers[0], type(error).__name__
        )
        return None
