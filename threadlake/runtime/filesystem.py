"""File and directory operations for HDFS, object stores and local disks."""

from __future__ import annotations

import os
import re
from collections.abc import Collection

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# On a local disk, Hadoop writes a checksum file for every file, doubling the file count.
# Parquet pages already have their own checksums.
_WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_CHECKSUM_FILE = re.compile(r"\..*\.crc", re.DOTALL)


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_local_path(path: str) -> str | None:
    """Convert a local `file:` URI to an OS path, or return None for any other location."""
    match = re.fullmatch(r"file:(?://)?(/(?!/).*)", path, re.DOTALL)
    return match and match[1]


def create_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for Parquet output with local checksum files disabled."""
    return df.write.options(**_WITHOUT_CHECKSUM_FILES)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    if local_path := to_local_path(path):
        return os.path.exists(local_path)
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise `FileNotFoundError` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"source not found: {path}")
    return path


def qualified(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified path, including its scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to `target`, which must not exist yet."""
    src = to_local_path(source)
    dst = to_local_path(target)
    # Rename locally mounted directories without JVM calls. Single files go through Hadoop so that
    # their checksum files move with them.
    if src and dst and os.path.isdir(src) and not os.path.exists(dst):
        os.makedirs(os.path.dirname(dst), exist_ok=True)
        os.rename(src, dst)
        return
    (fs, src), (_, dst) = resolve(spark, source), resolve(spark, target)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"cannot move {source} to {target}")


def remove_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a uniquely named scratch directory that the caller created in this run."""
    fs, hadoop_path = resolve(spark, scratch_dir)
    fs.delete(hadoop_path, True)


def get_modification_time_ms(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def literally(text: str) -> str:
    """Escape glob metacharacters so that `text` is matched literally."""
    return re.sub(r"[][{},*?\\]", r"\\\g<0>", text)


def build_glob_pattern(texts: Collection[str] | None) -> str:
    """Build a glob pattern that matches exactly the given names, or any name if `texts` is None."""
    return "*" if texts is None else "{" + ",".join(map(literally, texts)) + "}"


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return _get_status_paths(spark, fs.globStatus(hadoop_path))


def names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    if (local_path := to_local_path(directory)) and os.path.isdir(local_path):
        return sorted(
            name
            for name in os.listdir(local_path)
            if not _CHECKSUM_FILE.fullmatch(name)
        )
    fs, hadoop_path = resolve(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else None
    return [path.rpartition("/")[2] for path in _get_status_paths(spark, statuses)]


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the input files of `df` in a `file` column, without transferring them to Python."""
    spark = df.sparkSession
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    files_ds = spark._jsparkSession.createDataset(
        _to_scala_seq(spark, df._jdf.inputFiles()), encoder
    )
    return DataFrame(files_ds.toDF(), spark).toDF("file")


def count_input_files(df: DataFrame) -> int:
    """Return the number of input files of `df`."""
    return len(df._jdf.inputFiles())


def fingerprint_input_files(df: DataFrame) -> int:
    """Hash the set of input file paths of `df` for change detection."""
    return _to_scala_seq(df.sparkSession, df._jdf.inputFiles()).toSet().hashCode()


def _to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )


def _get_status_paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    """Return the sorted paths of a `FileStatus` array.

    The paths are fetched as one string to avoid a Py4J call per entry.
    """
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(_to_scala_seq(spark, paths).mkString("\0").split("\0"))
