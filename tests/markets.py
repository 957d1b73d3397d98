"""Small market datasets for tests. All names, chats, tokens and malformed texts are synthetic."""

import csv
import io
import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta, timezone
from functools import cache
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coilwatch.settings import DEFAULTS
from coilwatch.sources.tables import BAR_VALUES, SCHEMAS

Rows = list[dict[str, Any]]

RUN_DATE = DEFAULTS.run_date
FIRST_DOWNLOAD_DATE = RUN_DATE - timedelta(days=4)
BENCHMARK = DEFAULTS.benchmark

_INVALID_NUMBERS = (None, math.nan, math.inf, -math.inf)


def at(day: date, hour: int = 10, minute: int = 0, second: int = 0) -> datetime:
    """Return a UTC timestamp; minutes and seconds above 59 roll over."""
    midnight = datetime.combine(day, time.min, timezone.utc)
    return midnight + timedelta(hours=hour, minutes=minute, seconds=second)


def sessions(count: int, last: date = RUN_DATE) -> list[date]:
    """Return the last ``count`` weekdays up to and including ``last``."""
    days = (last - timedelta(days=offset) for offset in range(2 * count + 7))
    return sorted([day for day in days if day.weekday() < 5][:count])


def make_rows(table: str, values: Iterable[Sequence]) -> Rows:
    """Build rows for a table from values in schema column order."""
    return [dict(zip(_schema(table).names, row, strict=True)) for row in values]


def write_parquet(path: Path, table: str, rows: Rows) -> None:
    """Write rows as Parquet, defaulting the first column to the row number where omitted."""
    schema = _schema(table)
    numbered_rows = [
        {schema.names[0]: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(numbered_rows, schema), path)


def write_market(data_dir: Path, **tables: Rows) -> str:
    """Write or overwrite the given tables in a data directory and return its path."""
    for table, rows in tables.items():
        write_parquet(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def make_bar(
    ticker: str, day: date, close: float, spread: float = 1.0, **other: Any
) -> dict[str, Any]:
    """Build a raw bar fetched in the first download or, if later, in time for that day's run."""
    fetched_at = at(max(day, FIRST_DOWNLOAD_DATE))
    prices = {"open_px": close, "high_px": close + spread, "low_px": close - spread}
    defaults = {
        "close_px": close,
        "volume": 800_000.0,
        "batch_id": 1,
        "fetched_at": fetched_at,
    }
    return {"ticker": ticker, "bar_date": day, **prices, **defaults, **other}


def make_flat_series(ticker: str, length: int = 260) -> Rows:
    """Build a series with a constant price."""
    return [make_bar(ticker, day, 100.0) for day in sessions(length)]


def make_breakout_series(
    ticker: str, length: int = 260, jump: float = 3, last: date = RUN_DATE
) -> Rows:
    """Build an uptrend whose volatility contracts and whose last bar passes all screening gates."""
    *days, breakout_day = sessions(length, last)
    uptrend = [
        make_bar(
            ticker, day, 100 + index / 4, spread=3.0 if index < length - 30 else 0.5
        )
        for index, day in enumerate(days)
    ]
    return [
        *uptrend,
        make_bar(
            ticker, breakout_day, uptrend[-1]["close_px"] + jump, volume=3_000_000.5
        ),
    ]


def make_symbol_lines(**lists: str) -> Rows:
    """Build ``symbol_lines`` rows from the text of each symbol list."""
    return [
        {"list_name": name, "line_text": line}
        for name, text in lists.items()
        for line in text.split("\n")
    ]


def write_simple_market(data_dir: Path, **overrides: Rows) -> str:
    """Write two passing tickers (STRONG outranks STEADY), one failing and one with too few bars."""
    tables = {
        "raw_bars": [
            *make_flat_series(BENCHMARK),
            *make_breakout_series("STRONG.NS", jump=6),
            *make_breakout_series("STEADY.NS"),
            *make_flat_series("DULL.NS"),
            *make_breakout_series("YOUNG.NS", length=209),
        ],
        "symbol_lines": make_symbol_lines(
            main="steady, strong\ndull young unknown", quiet="dull"
        ),
        "bundled_symbols": [{"symbol": "STEADY"}, {"symbol": "DULL"}],
    }
    return write_market(data_dir, **(tables | overrides))


def write_empty_market(data_dir: Path) -> str:
    """Write every table with no rows."""
    return write_market(data_dir, **dict.fromkeys(SCHEMAS, []))


def write_edge_case_market(data_dir: Path, seed: int = 1) -> str:
    """Write small tables with many signals, ties, duplicates, gaps and null or invalid values."""
    rng = Random(seed)
    symbols = [
        "ALFA",
        "BETA",
        "CHI",
        "DELTA",
        "ETA",
        "OLD",
        "OLDER",
        "STRASSE",
        "M&M",
        "TWIN",
    ]
    tickers = [f"{symbol}.NS" for symbol in symbols] + ["^OTHER", "alfa.NS", "BARE"]
    raw_bars = _random_walk_bars(rng, BENCHMARK, sessions(560)[3:-1], drift=0)
    for ticker in tickers:
        days = sessions(
            rng.choice([300, 560]), RUN_DATE - timedelta(rng.choice([0, 0, 0, 5]))
        )
        raw_bars += _random_walk_bars(rng, ticker, days, drift=0.002)
    raw_bars += (
        make_breakout_series("LEAD.NS")
        + make_breakout_series("COPY.NS")
        + make_flat_series("SHORT.NS", 100)
    )
    raw_bars += make_breakout_series("HALT.NS", last=RUN_DATE - timedelta(days=40))
    raw_bars.append(
        make_bar(
            "COPY.NS", RUN_DATE, 1.0, close_px=None, fetched_at=at(RUN_DATE, hour=30)
        )
    )
    raw_bars.append(make_bar("BLANK.NS", RUN_DATE, 1.0, volume=math.nan))
    raw_bars += [
        make_bar("SPLIT.NS", day, 90.0 if n < 5 else 45.0)
        for n, day in enumerate(sessions(9))
    ]
    raw_bars += make_breakout_series("EAGER.NS", jump=20)
    raw_bars.append(make_bar("UNDATED.NS", date.min, 1.0))
    retry_bars = make_breakout_series("SHORT.NS") + _random_walk_bars(
        rng, "ALFA.NS", sessions(230), drift=0
    )
    symbols += ["LEAD", "COPY", "SHORT", "HALT", "BLANK"]
    aliases = {
        "OLDER": "OLD",
        "OLD": "ALFA",
        "GONE": "DEAD",
        "SELF": "SELF",
        "P": "Q",
        "Q": "P",
    }
    return write_market(
        data_dir,
        raw_bars=raw_bars,
        retry_bars=retry_bars,
        wide_downloads=[_random_wide_csv(rng, tickers) for _ in range(14)],
        trade_ticks=_ticks(rng, raw_bars),
        symbol_lines=_random_symbol_lines(rng, symbols),
        bundled_symbols=[
            {"symbol": name} for name in ["lead ", "OLD.NS", "", "LEAD", "DEAD", "P"]
        ],
        symbol_aliases=make_rows("symbol_aliases", [*aliases.items(), ("TOP", "P")]),
        excluded_symbols=[{"symbol": "DEAD"}, {"symbol": "ETA"}],
        constituent_files=[random_constituent_file(rng, symbols) for _ in range(40)],
        alert_targets=_random_alert_targets(rng),
        delivery_log=_with_duplicates(
            rng, [_attempt(rng, attempt_id) for attempt_id in range(200)]
        ),
        bot_messages=_with_duplicates(
            rng, [_random_message(rng, update_id) for update_id in range(300)]
        ),
    )


def random_constituent_file(rng: Random, symbols: Sequence[str]) -> dict[str, Any]:
    """Generate an index constituent file with a random CSV layout, sometimes malformed."""
    header = rng.choice(
        [
            ["Company", "Industry", "Symbol", "Series"],
            [" SYMBOLS ", "industry", "Symbol"],
            ["Company", "Sector", "Code"],
            ["Code", "Industry"],
        ]
    )
    symbol_values = [*symbols, *symbols, " alfa ", "nan", ""]
    text_values = ["Metals", "Oil, Gas", 'The "Best"', "Two\nLines", " Metals ", ""]
    records = [header]
    for _ in range(rng.randrange(14)):
        cells = [
            rng.choice(symbol_values if "o" in column.lower() else text_values)
            for column in header
        ]
        records.append(rng.choice([cells] * 6 + [cells[:1], [*cells, "more"], []]))
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(records)
    body = buffer.getvalue()
    bodies = [body] * 5 + ["\N{BYTE ORDER MARK}" + body, "\n" + body.rstrip()]
    bodies += [body + '"cut', "", None]
    return {
        "index_name": rng.choice(["Broad", "Broad", "Broad", "broad", "Mid/Small 50%"]),
        "fetched_at": at(RUN_DATE - timedelta(days=60 * rng.randrange(12)), minute=30),
        "http_status": rng.choice([200] * 8 + [404, None]),
        "body": rng.choice(bodies),
    }


@cache
def _schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def _with_duplicates(rng: Random, rows: Rows) -> Rows:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_walk_bars(
    rng: Random, ticker: str, days: Sequence[date], drift: float
) -> Rows:
    has_adj_close = ticker == BENCHMARK or rng.random() < 0.4
    close, rows = 100.0, []
    for index, day in enumerate(days):
        phase = (index - len(days)) % 37
        volatility = 0.02 if phase < 16 else 0.004
        is_breakout = drift > 0 and phase > 32
        close *= 1 + drift + rng.gauss(0.015 if is_breakout else 0, volatility)
        if rng.random() < 0.02:
            continue
        adj_factor = (0.5, 0.97, 1.0)[
            (len(days) - index < 100) + (len(days) - index < 45)
        ]
        for _ in range(rng.choice([1] * 12 + [2, 6])):
            price = close * rng.choice([1, 1, 1, 1.001])
            fetched_at = at(
                max(day, FIRST_DOWNLOAD_DATE),
                minute=rng.choice([0] * 9 + [30, 31, 1500]),
            )
            row = make_bar(
                ticker, day, price, close * volatility, fetched_at=fetched_at
            )
            row["volume"] = rng.uniform(0.3e6, 4e6 if is_breakout else 1e6)
            row["batch_id"] = rng.randrange(9)
            row["adj_close"] = (
                price * adj_factor if has_adj_close and rng.random() < 0.9 else None
            )
            if rng.random() < 0.02:
                row[rng.choice(BAR_VALUES)] = rng.choice(
                    [*_INVALID_NUMBERS, 0.0, -5.0, close * 10]
                )
            rows.append(row)
    return rows


def _random_wide_csv(rng: Random, tickers: Sequence[str]) -> dict[str, Any]:
    fields = ["Open", "High", "Low", "Close", "Volume", "Adj Close"]
    sampled_tickers = rng.sample([*tickers[:4], "A|B"], 3)
    header = rng.sample(
        [f"{ticker}|{field}" for ticker in sampled_tickers for field in fields], 17
    )
    header += ["Note", header[0]]
    days = [f"2025-06-{day}" for day in range(20, 28)] + [
        "2025-06-30 00:00",
        "2025-02-30",
        "x",
    ]
    cells = ["1.5", "20", "3e2", ".5", "7.", " 8 ", "-4"] * 4 + [
        "",
        "nan",
        "1e999",
        "1d",
        "0x1p3",
    ]
    rows = [
        [rng.choice(days), *rng.choices(cells, k=rng.choice([19, 19, 9]))]
        for _ in range(6)
    ]
    lines = [",".join(row) for row in [["Date", *header], [], *rows]]
    bodies = (
        ["\n".join(lines)] * 4
        + ["\r\n".join(["", *lines, ""])] * 2
        + [lines[0], "", None]
    )
    run_id = rng.choice([1, 1, 2])
    return {"run_id": run_id, "fetched_at": at(RUN_DATE), "body": rng.choice(bodies)}


def _ticks(rng: Random, bars: Rows) -> Rows:
    base_prices = {
        row["ticker"]: row["open_px"] for row in bars if 1 < (row["open_px"] or 0) < 1e6
    }
    tickers = ["ALFA.NS"] * 3 + ["LEAD.NS", "BETA.NS", "SHORT.NS", "NEW.NS", BENCHMARK]
    rows = []
    for _ in range(900):
        ticker = rng.choice(tickers)
        day = RUN_DATE + timedelta(days=rng.choice([-3, 0, 1, 2]))
        traded_at = at(
            day, rng.choice([4, 5, 23]), 15 * rng.randrange(8), rng.choice([0, 0, 1])
        )
        valid_price = round(base_prices.get(ticker, 50) * rng.uniform(0.9, 1.15), 2)
        price = rng.choice([valid_price] * 30 + [*_INVALID_NUMBERS, 0.0])
        qty = rng.choice([rng.randrange(1, 200_000)] * 30 + [None, 0, -1])
        trade = (rng.randrange(200), ticker, traded_at, price, qty)
        for delay in rng.choices(
            [0, 0, 5, 1800, 3600, 3601, 90_000], k=rng.choice([1, 1, 2])
        ):
            rows.append((*trade, traded_at + timedelta(seconds=delay)))
    return make_rows("trade_ticks", rows)


def _random_symbol_lines(rng: Random, symbols: Sequence[str]) -> Rows:
    edge_cases = [
        "lead.ns",
        "ALFA.NS.NS",
        ".NS",
        "^nsei",
        "^OTHER",
        "straße",
        "#",
        "GONE",
        "SELF",
        "P",
    ]
    tokens = [*symbols, *edge_cases, *(f"NONE{index}" for index in range(20))]
    delimiters = [
        " ",
        ",",
        ", ",
        "\t",
        "\N{NO-BREAK SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
        "\n",
    ]
    texts = {
        f"list {index}": "".join(
            token + rng.choice(delimiters) for token in rng.choices(tokens, k=25)
        )
        for index in range(4)
    }
    return make_symbol_lines(
        main="\n".join(tokens),
        remarks=" # LEAD\n,",
        dead="GONE",
        index="^NSEI",
        **texts,
    )


def _random_alert_targets(rng: Random) -> Rows:
    return [
        {
            "list_name": rng.choice(
                ["main"] * 4 + ["list 1", "list 2", "dead", "absent"]
            ),
            "bot_token": rng.choice(["made-up-token"] * 8 + [None, " ", "Your_Token"]),
            "chat_ids": rng.choice(["1,2,-3", " 2 ,,2", "1", None, " , "]),
        }
        for _ in range(20)
    ]


def _attempt(rng: Random, attempt_id: int) -> dict[str, Any]:
    run_date = RUN_DATE - timedelta(days=rng.randrange(4))
    return {
        "attempt_id": attempt_id,
        "target_id": rng.randrange(1, 12),
        "run_date": run_date,
        "chat_id": rng.choice(["1", "2", "-3"]),
        "attempted_at": at(run_date, rng.choice([11, 11, 35])),
        "http_status": rng.choice([200, 399, 400, 403, 500, None, None]),
    }


def _random_message(rng: Random, update_id: int) -> dict[str, Any]:
    edge_cases = [
        "/run@bot now",
        "/run\N{EM SPACE}x",
        " /run",
        "/RUN",
        "/running",
        "/",
        "",
        None,
    ]
    return {
        "update_id": update_id,
        "chat_id": rng.choice(["1", "1", "1", "2", "-3"]),
        "sent_at": at(RUN_DATE, rng.choice([5, 6, 23]), 55, 20 * rng.randrange(30)),
        "body": rng.choice(["/run"] * 20 + ["/start", "/help\n", *edge_cases]),
    }
