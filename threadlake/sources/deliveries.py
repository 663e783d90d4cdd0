"""Read delivered files as rows of (file_id, path, delivered_at, content)."""

from __future__ import annotations

from collections.abc import Collection
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    explode,
    json_array_length,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    timestamp_millis,
    url_decode,
    when,
    xxhash64,
)

from threadlake.runtime import filesystem
from threadlake.runtime.session import create_empty_df
from threadlake.schemas import DELIVERY_SCHEMA

_SCHEME_AND_HOST_PATTERN = "^[^:/]+:(//[^/]*)?"


def read_deliveries(
    spark: SparkSession,
    source: str,
    channels: Collection[str] | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Read the deliveries at `source`, covering at least `channels` and `months` (None for all).

    A `*.parquet` source is read as a table of deliveries. Anything else is an unpacked export: a
    directory or a single file. Raises `FileNotFoundError` if the source does not exist.
    """
    if _is_parquet_path(filesystem.require_exists(spark, source)):
        return spark.read.parquet(source)
    return read_directory(spark, source, channels, months)


def read_directory(
    spark: SparkSession,
    source: str,
    channels: Collection[str] | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Read each file under `source`, even if empty, as a delivery dated by its modification time.

    Paths are relative to the directory. Only the directories of `channels` are listed, whatever
    their names, and files excluded by a path filter are not opened. Within a channel directory,
    names starting with a dot or an underscore are ignored as artifacts of copy tools.
    """
    base_dir = filesystem.qualified(spark, source)
    path_glob = filesystem.literally(base_dir)
    if filesystem.is_file(spark, source):
        base_dir = base_dir.rpartition("/")[0]
    else:
        # Spark skips directories like `_announce` while listing, but not when passed as input paths.
        path_glob += f"/{filesystem.build_glob_pattern(channels)}"
    is_empty_selection = any(
        selection is not None and not selection for selection in (channels, months)
    )
    if is_empty_selection or not filesystem.has_glob_match(spark, path_glob):
        return create_empty_df(spark, DELIVERY_SCHEMA)

    name_glob = "*" if months is None else f"{filesystem.build_glob_pattern(months)}-*"
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=name_glob
    )
    binary_df = reader.load(path_glob)
    files_df = binary_df.select(
        _normalize_uri("_metadata.file_path"), "modificationTime", "length", "content"
    ).unionByName(_find_empty_files(binary_df))
    root = regexp_replace(lit(base_dir.rstrip("/")), _SCHEME_AND_HOST_PATTERN, "")
    relative_path = substr("location", length(root) + 2)
    return files_df.select(
        xxhash64(relative_path, "modificationTime", "length").alias("file_id"),
        relative_path.alias("path"),
        col("modificationTime").alias("delivered_at"),
        col("content").cast("string").alias("content"),
    )


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read `source` line by line, as in `split_lines`. Files of any size are split across tasks."""
    if _is_parquet_path(filesystem.require_exists(spark, source)):
        return split_lines(spark.read.parquet(source))
    lines_df = spark.read.text(source, recursiveFileLookup=True).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name").alias("path"),
        col("value").alias("line"),
    )
    return _lines_to_pages(lines_df)


def split_lines(files_df: DataFrame) -> DataFrame:
    """Return one (file_id, path, content) row per line, so a corrupt line affects no others.

    A line holding a single JSON object is wrapped in an array. Surrounding whitespace and one
    trailing comma are stripped, and lines that are then empty or a lone square bracket are skipped.
    """
    line = explode(split("content", "[\r\n]")).alias("line")
    return _lines_to_pages(files_df.select("file_id", "path", line))


def read_with_inferred_schema(spark: SparkSession, source: str) -> DataFrame:
    """Read the JSON files under `source` with schema inference.

    Intended for exploring an export: every file is read twice, and the schema depends on the data.
    """
    reader = spark.read.options(
        multiLine=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    return reader.json(filesystem.require_exists(spark, source))


def _is_parquet_path(source: str) -> bool:
    return source.rstrip("/").endswith(".parquet")


def _normalize_uri(uri_column: str) -> Column:
    decoded_uri = url_decode(replace(uri_column, lit("+"), lit("%2B")))
    return regexp_replace(decoded_uri, _SCHEME_AND_HOST_PATTERN, "").alias("location")


def _find_empty_files(binary_df: DataFrame) -> DataFrame:
    """Return the zero-byte files, which Spark lists but creates no task, and so no row, for."""
    spark = binary_df.sparkSession
    input_files_df = filesystem.list_input_files(binary_df).select(
        "file", _normalize_uri("file")
    )
    non_empty_df = binary_df.select(_normalize_uri("_metadata.file_path"))
    empty_files = input_files_df.join(non_empty_df, "location", "anti").toArrow()
    mtimes_ms = [
        filesystem.get_modification_time_ms(spark, unquote(file))
        for file in empty_files["file"].to_pylist()
    ]
    empty_files_df = spark.createDataFrame(
        empty_files.append_column("millis", pa.array(mtimes_ms, pa.int64()))
    )
    return empty_files_df.limit(len(mtimes_ms)).select(
        "location",
        timestamp_millis("millis").alias("modificationTime"),
        lit(0).cast("long").alias("length"),
        lit(b"").alias("content"),
    )


def _lines_to_pages(lines_df: DataFrame) -> DataFrame:
    trimmed_df = lines_df.withColumn(
        "line", regexp_replace(btrim("line", lit(" \t")), r",\z", "")
    )
    line = col("line")
    json_array = concat(lit("["), line, lit("]"))
    is_object = line.startswith("{") & (json_array_length(json_array) == 1)
    content = when(is_object, json_array).otherwise(line)
    return trimmed_df.filter(~line.isin("", "[", "]")).select(
        "file_id", "path", content.alias("content")
    )
