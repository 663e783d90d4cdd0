"""Extraction of shared URLs from raw messages, since text cleaning removes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    regexp_extract_all,
    replace,
)

from threadlake.operators.messages import drop_notices

_LINK_PATTERN = r"<(https?://[^<>|\x00-\x20]+)(\|[^<>]*)?>"


def build_link_catalogue(records: DataFrame) -> DataFrame:
    """Return share, user and channel counts per `url`, with the first and last day it was shared.

    The export escapes `&` in URLs, so it is unescaped here. Link labels are ignored.
    """
    with_links = drop_notices(records).filter(col("text").contains("<http"))
    shares = with_links.withColumn(
        "url", explode(regexp_extract_all("text", lit(_LINK_PATTERN), 1))
    )
    return shares.groupBy(replace("url", lit("&amp;"), lit("&")).alias("url")).agg(
        count("*").alias("shares"),
        count_distinct("user").alias("users"),
        count_distinct("channel_name").alias("channels"),
        F.min("file_date").alias("first_day"),
        F.max("file_date").alias("last_day"),
    )
