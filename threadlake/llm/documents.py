"""Document keys, and helpers to join results back to their rows without column name collisions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from threadlake.operators.joins import detect_hot_keys, lookup, salted_join
from threadlake.runtime import filesystem
from threadlake.runtime.scratch import stage, stage_files
from threadlake.runtime.session import settings
from threadlake.runtime.sizing import get_shuffle_partitions

# The document key is the id plus a hash of the text. Rows with the same id but different text are
# distinct documents; rows that match on both are the same document.
DOC_KEY_COLUMNS = ("doc", "digest")

# Null ids are replaced with the maximum long value so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def document_key(doc_id: str, text: str) -> list[Column]:
    """Build the `DOC_KEY_COLUMNS` expressions from an integer id column and a text column."""
    return [
        coalesce(col(doc_id).cast("long"), lit(NULL_ID_SENTINEL)).alias("doc"),
        xxhash64(coalesce(text, lit(""))).alias("digest"),
    ]


def select_keyed_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Select only the document key and `text` columns."""
    return docs.select(
        *document_key(doc_id, text), coalesce(text, lit("")).alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, evaluating the struct only once."""
    temp_col = unique_column_name(df, "fields")
    nested_df = df.withColumn(temp_col, struct)
    fields = nested_df.schema[temp_col].dataType.names
    return nested_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_documents(
    df: DataFrame, results_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `df` on the document key to a table with one row per document, salting hot keys.

    `results_df` is never broadcast: it grows with the corpus, and its file size is a poor estimate
    of the in-memory size of its arrays. A sort-merge join would have to sort the texts in `df`, so
    a shuffle hash join is used.
    """
    return salted_join(
        df,
        results_df.hint("shuffle_hash"),
        DOC_KEY_COLUMNS,
        how,
        _find_hot_documents(df),
    )


def deduplicate_hot_keys(df: DataFrame) -> DataFrame:
    """Deduplicate document keys with enough rows to fill a task, reducing them before the shuffle.

    Use this only where duplicate rows do not affect the result. All other rows pass through
    without a shuffle.
    """
    is_hot = _find_hot_documents(df)
    if is_hot is None:
        return df
    return df.filter(~is_hot).union(deduplicate_by_key(df.filter(is_hot)))


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per document key."""
    temp_col = unique_column_name(df, "repeat")
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(*DOC_KEY_COLUMNS)
    )
    return df.withColumn(temp_col, row_number).filter(col(temp_col) == 1).drop(temp_col)


def _find_hot_documents(df: DataFrame) -> Column | None:
    """Return a predicate matching hot document keys, or None if there are none.

    Ids are checked first, so the text is scanned only if at least one id is hot.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    if detect_hot_keys(df, ["doc"], num_partitions) is None:
        return None
    return detect_hot_keys(df, DOC_KEY_COLUMNS, num_partitions)


def with_document_results(
    docs: DataFrame,
    key_columns: list[Column],
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join per-document results to `docs` and add the columns from `build_columns`.

    `build_columns` receives the document's single row of `results_df` as a struct, which is null
    for unmatched documents.
    """
    temp_col = unique_column_name(docs, "findings")
    aliases = [f"column_{index}" for index in range(len(docs.columns))]
    keyed_df = docs.select(*key_columns, "*").toDF(*DOC_KEY_COLUMNS, *aliases)
    nested_df = results_df.select(
        *DOC_KEY_COLUMNS,
        F.struct(*results_df.drop(*DOC_KEY_COLUMNS).columns).alias("found"),
    )
    joined_df = (
        join_documents(keyed_df, nested_df, "left")
        .drop(*DOC_KEY_COLUMNS)
        .toDF(*docs.columns, temp_col)
    )
    return joined_df.withColumns(dict(build_columns(col(temp_col)))).drop(temp_col)


def salted_join_by_count(
    df: DataFrame, counts_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a table with one row per key, using its `count` column to pick keys to salt."""
    return lookup(
        df, counts_df.drop("count"), key, how, keys_from=counts_df, weight="count"
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch directory and delete its upstream shuffle files."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(df)


@contextmanager
def settled_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize_and_clean_shuffle`, but delete the staged files on exit.

    Intended for large tables that are not read after the `with` block.
    """
    spark = df.sparkSession
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        staging_dir = stage_files(df)
    try:
        yield spark.read.schema(df.schema).parquet(staging_dir)
    finally:
        filesystem.remove_scratch_dir(spark, staging_dir)
