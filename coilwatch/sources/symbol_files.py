"""Read and write symbol lists as human-editable UTF-8 text files."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coilwatch.functions.literals import create_literal_df
from coilwatch.functions.text import drop_byte_order_mark
from coilwatch.session import resolve_output_dir, stage
from coilwatch.sources import files
from coilwatch.sources.tables import SCHEMAS, empty_table

_MAX_NAME_LENGTH = 200
_COMPRESSION_SUFFIX_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"

# On the local file system, Hadoop writes a checksum next to every file, so a manually edited file
# would fail checksum verification.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_symbol_file(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Read one file as ``symbol_lines`` rows; a missing file yields an empty DataFrame."""
    if not files.exists(spark, path):
        return empty_table(spark, SCHEMAS["symbol_lines"])
    text_df = spark.read.options(**_NO_CHECKSUM_OPTIONS).text(str(path))
    return _number_lines(text_df, F.lit(list_name))


def read_symbol_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory with one file per list as ``symbol_lines`` rows.

    The list name comes from the file name, ``NAME.txt``, or from the ``list_name=NAME/`` partition
    written by ``write_symbol_folder``. A list that cannot be read in full gets a null line and does
    not affect the others. This applies to corrupt compressed files and to file names starting with
    an underscore or a dot, which all Spark readers treat as hidden.
    """

    def read_text(wholetext: bool = False) -> DataFrame:
        opts = {
            "ignoreMissingFiles": True,
            "ignoreCorruptFiles": wholetext,
            **_NO_CHECKSUM_OPTIONS,
        }
        return spark.read.options(**opts).text(
            str(folder), wholetext, recursiveFileLookup=True
        )

    def build_placeholders(paths_df: DataFrame, line: str | None) -> DataFrame:
        return paths_df.select(F.lit(-1), list_name, F.lit(line).cast("string"))

    path = F.col("_metadata.file_path")
    list_name = _parse_list_name(F.col("path"))
    lines = _number_lines(
        read_text().where(~path.rlike(_COMPRESSION_SUFFIX_PATTERN)), list_name
    )
    # Read compressed files whole so that a corrupt one yields no rows instead of a truncated list.
    archives = read_text(wholetext=True).where(path.rlike(_COMPRESSION_SUFFIX_PATTERN))
    archives = stage(archives.select(path.alias("path"), "value"))
    content = F.split(drop_byte_order_mark(F.make_valid_utf8("value")), r"\r\n|\r|\n")
    archive_lines = archives.select("path", F.posexplode(content)).select(
        "pos", list_name, "col"
    )

    paths = files.list_input_paths(read_text())
    corrupt = paths.where(F.col("path").rlike(_COMPRESSION_SUFFIX_PATTERN)).join(
        archives, "path", "left_anti"
    )
    hidden_names = files.list_names(spark, folder, "[_.]*.{txt,gz,bz2}")
    hidden = create_literal_df(
        spark, ({"path": quote(name)} for name in hidden_names), "path string"
    )
    # Add a blank line per file so that an empty file still produces a list.
    blanks = build_placeholders(paths, "")
    return (
        lines.union(archive_lines)
        .union(blanks)
        .union(build_placeholders(corrupt.union(hidden), None))
    )


def write_symbol_file(symbols: DataFrame, path: str, comments: Sequence[str]) -> None:
    """Overwrite the single file at ``path`` with the ``symbol`` column, ordered by ``pos``."""
    spark = symbols.sparkSession
    header = spark.range(1).select(
        F.col("id").alias("pos"), F.lit(_format_header(comments))
    )
    lines = symbols.select("pos", "symbol").union(header)
    temp_dir = resolve_output_dir(spark, None)
    sorted_df = lines.repartition(1).sortWithinPartitions("pos").select("symbol")
    sorted_df.write.option("maxRecordsPerFile", 0).text(temp_dir, compression="none")
    (part_file,) = (
        name for name in files.list_names(spark, temp_dir) if name.startswith("part-")
    )
    files.copy_file(spark, f"{temp_dir}/{part_file}", path)


def write_symbol_folder(
    lists_df: DataFrame, folder: str, comments: Sequence[str]
) -> None:
    """Write one file per (``list_name``, ``symbols``) row, leaving other lists untouched."""
    text = F.concat_ws("\n", F.lit(_format_header(comments)), "symbols")
    writer = lists_df.select(
        _encode_folder_name(F.col("list_name")).alias("list_name"), text
    ).write
    writer = writer.partitionBy("list_name").option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").text(folder, compression="none")


def _format_header(comments: Sequence[str]) -> str:
    return "".join(f"# {comment}\n" for comment in comments)


def _encode_folder_name(list_name: Column) -> Column:
    """URL-encode a list name, using ``~`` in place of ``%``.

    Names too long for the file system are truncated and suffixed with their hash.
    """
    encoded = F.translate(F.url_encode(list_name), "%", "~")
    prefix = F.regexp_replace(F.left(encoded, F.lit(_MAX_NAME_LENGTH // 2)), r"\W", "_")
    truncated = F.concat_ws("-", prefix, F.md5(list_name))
    return F.when(F.length(encoded) <= _MAX_NAME_LENGTH, encoded).otherwise(truncated)


def _parse_list_name(uri: Column) -> Column:
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    partition = F.regexp_extract(path, r"/list_name=([^/]+)/[^/]+\z", 1)
    file_stem = F.regexp_replace(
        F.substring_index(path, "/", -1), r"\.txt(\.\w+)?\z", ""
    )
    decoded = F.try_url_decode(F.translate(partition, "~", "%"))
    return F.coalesce(F.nullif(decoded, F.lit("")), file_stem)


def _number_lines(text_df: DataFrame, list_name: Column) -> DataFrame:
    """Assign ordered line IDs without reading a large file in a single task.

    A split of n bytes holds at most n + 1 lines, so twice the split offset plus the row number
    within the split increases monotonically across the file.
    """
    lines = text_df.select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("read_order"),
    )
    split_row_num = F.row_number().over(
        Window.partitionBy("path", "offset").orderBy("read_order")
    )
    return lines.select(
        (2 * F.col("offset") + split_row_num).alias("line_id"),
        list_name.alias("list_name"),
        drop_byte_order_mark(F.make_valid_utf8("value")).alias("line_text"),
    )
