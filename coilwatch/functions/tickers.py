"""Symbol and ticker helpers. A ticker is a symbol plus the exchange suffix, or ^ for an index."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coilwatch.functions.text import trim_space
from coilwatch.settings import EXCHANGE_SUFFIX


def tidy_symbol(text: Column) -> Column:
    """Normalize a symbol for lookups by trimming and uppercasing it."""
    return F.upper(trim_space(text))


def is_index(name: Column) -> Column:
    """Check whether a symbol or ticker starts with ^, which marks a market index."""
    return name.startswith("^")


def add_suffix(symbol: Column) -> Column:
    """Append the exchange suffix to an equity symbol to form its ticker."""
    return F.concat(symbol, F.lit(EXCHANGE_SUFFIX))


def drop_suffix(name: Column) -> Column:
    """Remove one trailing exchange suffix from ``name``, if present."""
    stripped = F.left(name, F.length(name) - len(EXCHANGE_SUFFIX))
    return F.when(name.endswith(EXCHANGE_SUFFIX), stripped).otherwise(name)


def display_symbol(ticker: Column) -> Column:
    """Format a ticker for display: strip its suffix if present, otherwise any leading carets."""
    return F.when(ticker.endswith(EXCHANGE_SUFFIX), drop_suffix(ticker)).otherwise(
        F.ltrim(ticker, F.lit("^"))
    )
