"""Tests for symbol lists: normalization, fallback, alias chains and generated files."""

import pytest
from coilwatch.plans import universe
from coilwatch.plans.indexes import universe_refresh
from tests.markets import at, make_symbol_lines, make_rows, write_market
from tests.support import to_sorted_tuples


@pytest.fixture
def market(tmp_path):
    aliases = [("OLD", "NEW"), ("NEW", "NEO"), ("GONE", "DEAD")]
    return write_market(
        tmp_path,
        symbol_lines=make_symbol_lines(
            main="old.ns, new # b\n # c\ndead gone .NS", blank="# d", out="dead"
        ),
        bundled_symbols=[
            {"symbol": symbol} for symbol in ("zed ", "OLD", "DEAD", "ZED.NS")
        ],
        symbol_aliases=make_rows("symbol_aliases", aliases),
        excluded_symbols=[{"symbol": "DEAD"}],
    )


def test_symbols_resolve_in_order_and_only_empty_lists_fall_back(spark, market, caplog):
    universe_df = universe.universe_load(spark, market)
    assert to_sorted_tuples(
        universe_df, "list_name", "pos", "symbol", "original", "from_bundle"
    ) == [
        ("blank", 1, "ZED", "ZED", True),
        ("blank", 2, "NEW", "OLD", True),
        ("main", 1, "NEW", "OLD.NS", False),
        ("main", 2, "NEO", "NEW", False),
        ("main", 3, "#", "#", False),
        ("main", 4, "B", "B", False),
    ]
    assert "list_name=blank" in caplog.text


def test_download_plan_reapplies_aliases_and_appends_benchmark(spark, market):
    plan_df = universe.download_plan(spark, market, batch_size=2).where(
        "list_name = 'blank'"
    )
    expected = [(1, 1, "ZED.NS"), (2, 1, "NEO.NS"), (3, 2, "^NSEI")]
    assert to_sorted_tuples(plan_df, "pos", "batch_no", "ticker") == expected


def test_bootstrap_creates_parent_directories_and_overwrites_file(
    spark, market, tmp_path
):
    path = tmp_path / "new" / "folder" / "main.txt"
    for _ in range(2):
        universe.universe_bootstrap(spark, market, symbol_file=str(path))
    header, symbols = path.read_text(encoding="utf-8").split("\n\n")
    assert all(line.startswith("# ") for line in header.splitlines())
    assert symbols == "ZED\nNEW\n"


def test_bootstrapped_file_loads_after_manual_edit(spark, market, tmp_path):
    path = tmp_path / "lists" / "main.txt"
    universe.universe_bootstrap(spark, market, symbol_file=str(path))
    path.write_text("mine\n", encoding="utf-8")
    universe_df = universe.universe_load(spark, market, symbol_folder=str(path.parent))
    assert to_sorted_tuples(universe_df, "list_name", "symbol") == [("main", "MINE")]


def test_alias_closure_resolves_long_chains_and_detects_cycles(spark, tmp_path):
    chain = [(f"N{i}", f"N{i + 1}") for i in range(300)]
    cycle = [("A", "B"), ("B", "C"), ("C", "A"), ("INTO", "A")]
    data_dir = write_market(
        tmp_path,
        symbol_aliases=make_rows("symbol_aliases", [*chain, *cycle, ("N300", "N300")]),
        excluded_symbols=[{"symbol": "N100"}],
    )
    expected = [
        (f"N{i}", "N300", 300 - i, "ok" if i > 100 else "excluded") for i in range(301)
    ]
    expected += [(symbol, None, None, "cycle") for symbol, _ in cycle]
    assert to_sorted_tuples(universe.alias_chain_closure(spark, data_dir)) == sorted(
        expected
    )
