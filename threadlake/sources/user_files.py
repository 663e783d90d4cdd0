"""Read the paginated users export, where each page is a JSON array of user objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline_outer, isnull, when

from threadlake.functions.json_arrays import parse_objects
from threadlake.runtime.sizing import repartition_small_scan
from threadlake.schemas import USER_SCHEMA


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Add a `users` column, which is null unless the whole page is a valid JSON array of objects.

    `content` is retained only for corrupt pages, so the result is cheap to cache.
    """
    parsed_df = repartition_small_scan(pages_df).withColumn(
        "users", parse_objects("content", USER_SCHEMA)
    )
    return parsed_df.withColumn("content", when(isnull("users"), col("content")))


def explode_users(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed pages into user records with a non-null id, keeping duplicates."""
    return parsed_df.select(inline_outer("users")).filter(col("id").isNotNull())


def read_users(pages_df: DataFrame) -> DataFrame:
    """Read user records with a non-null id, keeping duplicates and skipping corrupt pages."""
    return explode_users(parse_pages(pages_df))


def get_corrupt_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages whose content failed to parse."""
    return parsed_df.filter(isnull("users")).drop("users")
