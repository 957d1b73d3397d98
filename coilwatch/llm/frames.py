"""DataFrame utilities shared by the corpus operators."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coilwatch.operators.skew import (
    get_max_group_rows,
    ensure_parallelism,
    spread,
    salted_join,
)
from coilwatch.session import stage
from coilwatch.sources import files

DOCUMENT_KEY = ["id", "variant"]

_MAX_ID = 2**63 - 1
_SMALL_TABLE_BYTES = 128 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of documents, repartitioning it if it is too small to use every core."""
    docs = spark.read.parquet(path)
    _, size_bytes, file_count = files.fingerprint(spark, path)
    is_small = (
        size_bytes < _SMALL_TABLE_BYTES
        and file_count < spark.sparkContext.defaultParallelism
    )
    return spread(docs, "doc_id") if is_small else docs


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return read_corpus(spark, f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert the text to valid UTF-8 and replace null with an empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which identify and order documents.

    A null ``doc_id`` sorts last. Different texts with the same id are distinct documents, ordered
    by a 64-bit hash; rows with the same id and hash are the same document.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID))
    return [doc_id.alias("id"), F.xxhash64("text").alias("variant")]


def with_struct_fields(docs: DataFrame, struct_col: Column, schema: str) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, evaluating it once however they are used."""
    field_names = StructType.fromDDL(schema).names
    other_cols = (
        _quoted_column(name) for name in docs.columns if name.lower() not in field_names
    )
    return docs.select(*other_cols, F.inline(F.array(struct_col)))


def stash_columns(docs: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Select ``working_cols`` plus every column of ``docs``, aliased to avoid name collisions."""
    stashed_cols = (
        _quoted_column(name).alias(f"stowed_{i}") for i, name in enumerate(docs.columns)
    )
    return docs.select(*working_cols, *stashed_cols)


def restore_columns(df: DataFrame, docs: DataFrame, *result_cols: str) -> DataFrame:
    """Undo ``stash_columns(docs)`` and add ``result_cols``, replacing same-named columns in place."""
    original_names = [name.lower() for name in docs.columns]
    restored_cols = (
        (
            name.lower()
            if name.lower() in result_cols
            else F.col(f"stowed_{i}").alias(name)
        )
        for i, name in enumerate(docs.columns)
    )
    return df.select(
        *restored_cols, *(name for name in result_cols if name not in original_names)
    )


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous)


def with_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add ``group_size`` and per-group ``aggregates`` to each row, salting the join if it is skewed.

    Only groups that satisfy ``having`` are kept. ``df`` is read more than once, so materialize it.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = df.groupBy(*group_cols).agg(F.count("*").alias("group_size"), *agg_exprs)
    groups = materialize_to_storage(groups if having is None else groups.where(having))
    if groups.where(
        F.col("group_size") > get_max_group_rows(df.sparkSession)
    ).isEmpty():
        return df.join(groups, list(group_cols))
    return salted_join(df, groups, group_cols)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` documents with a ``quality`` label of 0 or 1, by hash of their id.

    Other labels are ignored. A document with conflicting labels gets the lower one.
    """
    sampled_labels = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    sample = docs.drop("quality").join(F.broadcast(sampled_labels), "doc_id")
    return ensure_parallelism(
        materialize_to_storage(sample.dropDuplicates(["doc_id"])), "doc_id"
    )


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
