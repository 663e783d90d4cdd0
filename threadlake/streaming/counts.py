"""Streaming counts: activity per day, emojis per week and interactions per pair of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, window
from pyspark.sql.types import StructType

from threadlake.functions.records import is_reply, is_root, reaction_count
from threadlake.functions.times import epoch_to_date, epoch_to_timestamp, is_epoch
from threadlake.operators import emojis
from threadlake.operators.interactions import (
    STRONG_EDGE_WEIGHT,
    extract_interactions,
    strong_links,
)
from threadlake.operators.joins import join_endpoint_details
from threadlake.operators.messages import drop_notices
from threadlake.operators.users import current_names
from threadlake.runtime.scratch import checkpoint
from threadlake.schemas import DATE, LONG, STRING, TIMESTAMP, build_schema
from threadlake.streaming.base import StreamJob


class _StreamingCountJob(StreamJob):
    """A streaming aggregation whose updated rows are upserted into one table.

    Tasks pre-aggregate before the shuffle, so a hot key sends only a few rows to the state store.
    """

    unused_columns = ("client_msg_id", "text")
    output_mode = "update"
    schema: StructType
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.table = self._table("counts", self.schema, self.key)

    def store(self, batch_df: DataFrame, version: int) -> None:
        if version < self.table.next_version():
            # The batch is already committed, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.commit(version, self._complete(batch_df))

    def _complete(self, updates_df: DataFrame) -> DataFrame:
        """Build the table rows from the counts updated by a micro-batch."""
        return updates_df

    def result(self) -> DataFrame:
        return self.table.read()


class DailyActivityJob(_StreamingCountJob):
    """Count root messages, replies and reactions per channel and UTC day."""

    schema = build_schema(
        channel_name=STRING,
        day=DATE,
        root_messages=LONG,
        thread_replies=LONG,
        reactions=LONG,
    )
    key = ("channel_name", "day")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        messages_df = drop_notices(stream_df).filter(is_epoch("ts"))
        return messages_df.groupBy(
            "channel_name", epoch_to_date("ts").alias("day")
        ).agg(
            count_if(is_root()).alias("root_messages"),
            count_if(is_reply()).alias("thread_replies"),
            F.sum(reaction_count()).alias("reactions"),
        )


class EmojiWindowsJob(_StreamingCountJob):
    """Count uses of each emoji in seven-day sliding windows that start at every UTC midnight."""

    schema = build_schema(
        window_start=TIMESTAMP, window_end=TIMESTAMP, name=STRING, uses=LONG
    )
    key = ("window_start", "name")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = stream_df.withColumn("sent_at", epoch_to_timestamp("ts"))
        return (
            emojis.entries(timestamped_df, "sent_at")
            .filter(col("listed") > 0)
            .groupBy(window("sent_at", "7 days", "1 day"), "name")
            .agg(F.sum("listed").alias("uses"))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )


class StrongLinksJob(_StreamingCountJob):
    """Track strong edges in the reply and reaction networks, joining user names on each upsert."""

    schema = build_schema(
        network=STRING,
        source=STRING,
        target=STRING,
        weight=LONG,
        source_name=STRING,
        target_name=STRING,
    )
    key = ("network", "source", "target")

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        users: DataFrame,
        min_weight: int = STRONG_EDGE_WEIGHT,
    ) -> None:
        super().__init__(spark, target)
        self.names = current_names(users)
        self.min_weight = min_weight

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return strong_links(extract_interactions(stream_df), self.min_weight)

    def _complete(self, updates_df: DataFrame) -> DataFrame:
        # A join may evaluate its input twice or not at all; checkpoint to update state exactly once.
        return join_endpoint_details(checkpoint(updates_df), self.names)
