"""Trimming, tokenization and strict parsing of user input and text from websites."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's ``trim`` only strips ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PADDING = f"[{WHITE_SPACE}]*+"
_DECIMAL_NUMBER = (
    rf"\A{_PADDING}([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){_PADDING}\z"
)
_LEADING_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}"


def trim_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def drop_byte_order_mark(text: Column) -> Column:
    """Strip the byte order mark (BOM) that some editors prepend to UTF-8 files."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def words(text: Column) -> Column:
    """Split on commas and Unicode whitespace, dropping empty tokens."""
    return F.regexp_extract_all(text, F.lit(f"[^,{WHITE_SPACE}]+"), 0)


def has_words(line: Column) -> Column:
    """Check whether a line contains ``words`` and is not a ``#`` comment."""
    return line.rlike(rf"\A{_PADDING}(?!#)[,{WHITE_SPACE}]*+(?!\z)")


def parse_number(text: Column) -> Column:
    """Parse an optionally padded decimal, else null. A plain cast accepts ``1d`` or ``0x1p3``."""
    number_text = F.regexp_extract(text, _DECIMAL_NUMBER, 1)
    return F.nullif(number_text, F.lit("")).try_cast("double")


def parse_leading_date(text: Column) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.regexp_extract(F.substring(text, 1, 10), _LEADING_DATE, 0).try_cast("date")


def chat_command(body: Column) -> Column:
    """Extract a leading slash command's name, up to whitespace or ``@``; empty if there is none."""
    return F.regexp_extract(body, f"\\A/([^@{WHITE_SPACE}]*)", 1)
