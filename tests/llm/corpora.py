"""Small test corpora. All texts, including edge cases and corrupted samples, are synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "  two  spaces \n\n and a tail  ",
    "no-break space  wide　space   x \x1c\x85 y",
    "It's we'll I'D 'tis ''s 12,345.67 ½ x²",
    "naïve Ünïcödé 漢字かな 🙂🙃 é İ ß",
    "nul\x00inside \x00 <|endoftext|>",
]

# Column names that the operators use internally, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "id variant start anchor lane size weight target epoch copies copy source_key set_no digest "
    "group block tags quality stowed_0 stowed_1 a.b back`tick"
).split()

_SYLLABLES = {
    "north": "th er an in st ing ed ou wh ly".split(),
    "south": "ci ón ra os ll ta ñe mi do que".split(),
    "west": "en er ch ge ein st und ie ah lo".split(),
    "east": "ка ро ни ст во ле ть да мы жи".split(),
}


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate random words of one to four syllables in a synthetic language."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [f"new{seed}x{i}"] * rng.randint(0, 1)
    return " ".join(words)


def generate_quality_labeled_texts(
    count: int, first_id: int = 0
) -> list[tuple[int, str, int]]:
    """Generate (id, text, quality) rows, corrupting every third text in one of three ways."""
    corruptions = [
        lambda words: [f"{word}$$$" for word in words],
        lambda words: [f"{word.upper()}!" for word in words],
        lambda words: [word for word in words[::3] for _ in range(3)],
    ]
    rows = []
    for doc_id in range(first_id, first_id + count):
        words = generate_text(doc_id, 30 + doc_id % 90).split()
        is_clean = doc_id % 3 > 0
        text = " ".join(words if is_clean else corruptions[doc_id // 3 % 3](words))
        rows.append((doc_id, text, int(is_clean)))
    return rows


def create_df(
    spark: SparkSession,
    rows: Iterable[tuple] | Mapping,
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from tuples or from the items of a mapping."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_tuples = rows.items() if isinstance(rows, Mapping) else rows
    records = [dict(zip(arrow_schema.names, row)) for row in row_tuples]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_conflicting_columns(docs: DataFrame, *output_cols: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMN_NAMES`` and ``output_cols`` as columns holding their own names."""
    return docs.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *output_cols)
        ),
    )


def assert_columns_preserved(result: DataFrame, rows: list) -> None:
    """Assert that the conflicting columns are unchanged and all column names are unique."""
    assert len(set(result.columns)) == len(result.columns)
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
