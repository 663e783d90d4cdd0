"""Read a workspace export stored as a directory of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from threadlake.schemas import (
    DELIVERY_SCHEMA,
    LONG,
    MESSAGE_RECORD_SCHEMA,
    STRING,
    USER_SCHEMA,
    build_schema,
    select_fields,
)

TABLE_SCHEMAS = {
    "chat_messages": MESSAGE_RECORD_SCHEMA,
    "chat_users": USER_SCHEMA,
    "message_files": DELIVERY_SCHEMA,
    "user_files": select_fields(DELIVERY_SCHEMA, ("file_id", "path", "content")),
    "load_requests": build_schema(
        request_id=LONG, channel_name=STRING, logical_date=STRING
    ),
    "stop_words": build_schema(term=STRING, list_name=STRING),
    "word_lemmas": build_schema(form=STRING, lemma=STRING),
}


@dataclass(frozen=True)
class Export:
    """A directory with a `<name>.parquet` file or directory for each table in `TABLE_SCHEMAS`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Load the named table with an explicit schema, so no files are read for inference."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    @property
    def records(self) -> DataFrame:
        """Raw message records, before cleaning, filtering or deduplication."""
        return self.table("chat_messages")

    @property
    def users(self) -> DataFrame:
        """Raw user records, possibly several per id."""
        return self.table("chat_users")

    @property
    def message_files(self) -> DataFrame:
        """All message file deliveries, with their content."""
        return self.table("message_files")

    @property
    def user_files(self) -> DataFrame:
        """The pages of a users export, with their content."""
        return self.table("user_files")
