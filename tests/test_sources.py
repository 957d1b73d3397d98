"""Tests for reading tables, symbol files and constituent files, and for writing outputs."""

import csv
import io
from datetime import date
from random import Random

import pytest

from coilwatch.operators.universe import tokens
from coilwatch.plans.indexes import constituents_parse
from coilwatch.sources import outputs
from coilwatch.sources.symbol_files import (
    read_symbol_file,
    read_symbol_folder,
    write_symbol_folder,
)
from coilwatch.sources.tables import (
    MissingColumnsError,
    read_downloaded_bars,
    read_table,
)
from tests.markets import random_constituent_file, make_flat_series, write_market
from tests.support import assert_tables_equal, to_sorted_tuples


@pytest.fixture
def deliveries(spark, tmp_path):
    return read_downloaded_bars(
        spark, write_market(tmp_path / "whole", raw_bars=make_flat_series("A.NS", 3))
    )


def test_reads_csv_with_columns_in_any_order(spark, tmp_path, deliveries):
    reordered_df = deliveries.select(*sorted(deliveries.columns)).drop("adj_close")
    reordered_df.write.csv(f"{tmp_path}/raw_bars.csv", header=True)
    assert_tables_equal(read_downloaded_bars(spark, str(tmp_path)), deliveries)


def test_missing_price_column_returns_no_bars(spark, tmp_path, deliveries, caplog):
    deliveries.drop("low_px").write.parquet(f"{tmp_path}/raw_bars.parquet")
    assert_tables_equal(read_downloaded_bars(spark, str(tmp_path)), deliveries.limit(0))
    assert "low_px" in caplog.text


def test_missing_key_column_raises(spark, tmp_path, deliveries):
    deliveries.drop("ticker").write.parquet(f"{tmp_path}/raw_bars.parquet")
    with pytest.raises(MissingColumnsError, match="ticker"):
        read_downloaded_bars(spark, str(tmp_path))


def test_only_optional_tables_may_be_missing(spark, tmp_path):
    assert read_table(spark, str(tmp_path), "symbol_aliases").isEmpty()
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "raw_bars")
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{tmp_path}/mistyped", "symbol_aliases")


def test_symbol_file_preserves_line_order_across_splits(spark, tmp_path):
    lines = [f"SÜD{i}" if i % 3 else "" for i in range(1, 2_000)]
    (tmp_path / "list.txt").write_text("\r\n".join(lines), encoding="utf-8-sig")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = read_symbol_file(session, f"{tmp_path}/list.txt", "main")
    assert [
        text for _, text in to_sorted_tuples(lines_df, "line_id", "line_text")
    ] == lines


def test_symbol_folder_round_trip(spark, tmp_path):
    lists = [
        ("Mid/Small 50%", ["B", "A", "B"]),
        ("a+b=ü", ["C"]),
        ("_*~", ["D"]),
        ("none", []),
    ]
    lists_df = spark.createDataFrame(lists, "list_name string, symbols array<string>")
    write_symbol_folder(lists_df, str(tmp_path), ["A comment."])
    lines_df = read_symbol_folder(spark, str(tmp_path))
    actual = (
        tokens(lines_df)
        .orderBy("list_name", "place")
        .select("list_name", "token")
        .collect()
    )
    assert actual == [
        (name, symbol) for name, symbols in sorted(lists) for symbol in symbols
    ]
    assert lines_df.select("list_name").distinct().count() == len(lists)


def test_overlong_list_names_do_not_collide(spark, tmp_path):
    lists = [("指" * 100 + suffix, [suffix]) for suffix in "AB"]
    lists_df = spark.createDataFrame(lists, "list_name string, symbols array<string>")
    write_symbol_folder(lists_df, str(tmp_path), [])
    actual = to_sorted_tuples(
        tokens(read_symbol_folder(spark, str(tmp_path))), "list_name", "token"
    )
    assert sorted(dict(actual).values()) == ["A", "B"]


def test_constituent_parsing_matches_stdlib_csv_reader(spark, tmp_path):
    rng = Random(5)
    files = [random_constituent_file(rng, ["A", "b", 'Q"T', "X,Y"]) for _ in range(400)]
    expected = []
    for file_id, file in enumerate(files, start=1):
        body = (file["body"] or "").removeprefix("\N{BYTE ORDER MARK}")
        if file["http_status"] != 200 or not body or body.endswith('"cut'):
            continue
        header, *records = filter(None, csv.reader(io.StringIO(body, newline="")))
        column_names = [name.strip().lower() for name in header]
        symbol_idx = 0 if "symbols" in column_names or len(column_names) < 3 else 2
        cells = (
            record[symbol_idx].strip().upper()
            for record in records
            if len(record) > symbol_idx
        )
        symbols = [cell for cell in cells if cell not in ("", "NAN")]
        expected += [
            (file_id, pos, symbol) for pos, symbol in enumerate(symbols, start=1)
        ]

    data_dir = write_market(tmp_path, constituent_files=files)
    constituents_df = constituents_parse(spark, data_dir, output_dir=f"{tmp_path}/out")
    assert to_sorted_tuples(constituents_df, "file_id", "pos", "symbol") == expected
    problems = {
        row.problem
        for row in spark.read.parquet(f"{data_dir}/out/unreadable_files").collect()
    }
    assert problems == {
        "no_answer",
        "http_404",
        "no_body",
        "no_header",
        "unclosed_quote",
    }


def test_write_date_partitions_overwrites_only_covered_dates(spark, tmp_path):
    kept_day, cleared_day, replaced_day = (date(2025, 6, day) for day in (1, 2, 3))
    schema = "day date, value string"
    old_df = spark.createDataFrame(
        [(day, "old") for day in (kept_day, cleared_day, replaced_day)], schema
    )
    outputs.write_date_partitions(old_df, str(tmp_path), "day")
    new_df = spark.createDataFrame([(replaced_day, "new")], schema)
    result_df = outputs.write_date_partitions(
        new_df, str(tmp_path), "day", covered=[cleared_day, replaced_day]
    )
    assert to_sorted_tuples(result_df) == [(kept_day, "old"), (replaced_day, "new")]


def test_report_findings_writes_all_rows_and_caps_logging(spark, tmp_path, caplog):
    assert (
        outputs.report_findings(spark.range(500), f"{tmp_path}/findings", "odd").count()
        == 500
    )
    assert len(caplog.records) == outputs.MAX_LOGGED_FINDINGS + 1
