"""Deduplicate messages and edits, no matter how often or how late they are exported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlake.functions.columns import row_hash
from threadlake.functions.times import is_epoch
from threadlake.operators.messages import drop_notices
from threadlake.schemas import (
    BINARY,
    MESSAGE_RECORD_SCHEMA,
    build_schema,
    select_fields,
)
from threadlake.sinks.versioned import day_bucket_expr
from threadlake.streaming.base import StreamJob

_DEDUP_KEY_SCHEMA = select_fields(
    MESSAGE_RECORD_SCHEMA, ("channel_name", "ts", "user", "parent_user_id", "text")
)


class MessageDedupJob(StreamJob):
    """Append the messages in each micro-batch that are not already in the table.

    The table doubles as the deduplication state. Rows are matched by SHA-256 hash, so stored text
    is never re-read. A streaming `dropDuplicates` would also keep every message ever seen in the
    state store, and would shuffle all duplicates of a message to a single task.
    """

    unused_columns = ("client_msg_id", "reactions")

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        schema = build_schema(_DEDUP_KEY_SCHEMA, digest=BINARY)
        self.table = self._table("messages", schema, bucket_by=day_bucket_expr("ts"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        messages_df = (
            drop_notices(stream_df)
            .filter(is_epoch("ts"))
            .select(*_DEDUP_KEY_SCHEMA.names)
        )
        return messages_df.withColumn("digest", row_hash())

    def store(self, batch_df: DataFrame, version: int) -> None:
        existing_df = self.table.matching(
            batch_df.select("channel_name", "ts"), before=version
        )
        self.table.commit(
            version,
            batch_df.dropDuplicates(["digest"]).join(existing_df, "digest", "anti"),
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("digest")
