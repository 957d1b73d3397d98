"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from typing import NamedTuple
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

_SIZE_SAMPLE_FILES = 64


class Fingerprint(NamedTuple):
    """A path's modification time, total size in bytes and file count."""

    modified: int
    size: int
    file_count: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, for libraries that do not use Spark's defaults."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob; empty if the directory does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    filters = (
        []
        if pattern == "*"
        else [_get_java_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)]
    )
    statuses = fs.listStatus(hadoop_path, *filters)
    # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def list_input_paths(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of ``df``, including empty files that scans omit.

    The result is built in the JVM from Spark's file listing, so paths never pass through Python.
    """
    spark = df.sparkSession
    paths = (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toSeq()
    )
    encoder = _get_java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total input file size in bytes, estimated from a sample if there are many files."""
    paths = sorted(df.inputFiles())
    sampled_paths = paths[:: 1 + len(paths) // _SIZE_SAMPLE_FILES]
    resolved_paths = (
        _get_fs_and_path(df.sparkSession, unquote(path)) for path in sampled_paths
    )
    sampled_bytes = sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )
    return sampled_bytes * len(paths) // max(len(sampled_paths), 1)


def fingerprint(spark: SparkSession, path: str) -> Fingerprint:
    """Return the metadata used to detect changes to a file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return Fingerprint(modified_at, summary.getLength(), summary.getFileCount())


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which becomes visible atomically on every file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy the file ``source`` to ``target``, creating parent directories as needed."""
    source_fs, source_path = _get_fs_and_path(spark, source)
    target_fs, target_path = _get_fs_and_path(spark, target)
    _get_java_class(spark, "org.apache.hadoop.io.IOUtils").copyBytes(
        source_fs.open(source_path),
        target_fs.create(target_path, True),
        source_fs.getConf(),
    )


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
