"""Explicit schemas for the export.

Files are always read with these schemas, never with schema inference. Missing or mistyped fields
become null, and undeclared fields are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a nullable schema from `bases`, then `columns`. A repeated name overrides the type."""
    column_types = {
        field.name: field.dataType for base in bases for field in base
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


REACTION_SCHEMA = build_schema(count=LONG, name=STRING, users=ArrayType(STRING))

# A message object in a daily export file. `ts` and `thread_ts` are epoch seconds as strings.
MESSAGE_SCHEMA = build_schema(
    client_msg_id=STRING,
    parent_user_id=STRING,
    text=STRING,
    type=STRING,
    subtype=STRING,
    user=STRING,
    ts=STRING,
    thread_ts=STRING,
    reply_count=INT,
    reactions=ArrayType(REACTION_SCHEMA),
)

# A user object in the users export. `updated` is in epoch seconds.
USER_SCHEMA = build_schema(
    id=STRING,
    deleted=BOOLEAN,
    is_admin=BOOLEAN,
    is_app_user=BOOLEAN,
    is_bot=BOOLEAN,
    is_email_confirmed=BOOLEAN,
    is_invited_user=BOOLEAN,
    is_owner=BOOLEAN,
    is_primary_owner=BOOLEAN,
    is_restricted=BOOLEAN,
    is_ultra_restricted=BOOLEAN,
    name=STRING,
    real_name=STRING,
    tz=STRING,
    tz_label=STRING,
    tz_offset=INT,
    updated=LONG,
)

# Column groups for the three tables derived from the users dataset.
USER_COLUMN_GROUPS = {
    "identity": ("id", "name", "real_name"),
    "location": ("id", "tz", "tz_label", "tz_offset"),
    "status": (
        "id",
        "deleted",
        "is_admin",
        "is_owner",
        "is_primary_owner",
        "is_restricted",
        "is_ultra_restricted",
        "is_bot",
        "is_email_confirmed",
    ),
}

# A message with its source file's channel and date, plus its arrival time.
MESSAGE_RECORD_SCHEMA = build_schema(
    MESSAGE_SCHEMA, channel_name=STRING, file_date=DATE, exported_at=TIMESTAMP
)

_CLEAN_MESSAGE_SCHEMA = select_fields(
    MESSAGE_RECORD_SCHEMA,
    "client_msg_id parent_user_id text user ts thread_ts reply_count channel_name".split(),
)

# The four datasets derived from message records. Roots and replies use human-readable timestamps.
MESSAGE_DATASET_SCHEMAS = {
    "messages": _CLEAN_MESSAGE_SCHEMA,
    "root_messages": select_fields(
        _CLEAN_MESSAGE_SCHEMA,
        "client_msg_id text user ts reply_count channel_name".split(),
    ),
    "thread_replies": _CLEAN_MESSAGE_SCHEMA,
    "reactions": build_schema(
        client_msg_id=STRING,
        msg_owner=STRING,
        name=STRING,
        channel_name=STRING,
        msg_reactor=STRING,
    ),
}

# The users dataset and one projection per column group.
USER_DATASET_SCHEMAS = {"users": USER_SCHEMA} | {
    f"users_{group}": select_fields(USER_SCHEMA, columns)
    for group, columns in USER_COLUMN_GROUPS.items()
}

# One delivered file. The same path can be delivered any number of times.
DELIVERY_SCHEMA = build_schema(
    file_id=LONG, path=STRING, delivered_at=TIMESTAMP, content=STRING
)

# A slice is one month of one channel, the unit in which messages are loaded and overwritten.
SLICE_SCHEMA = build_schema(channel_name=STRING, month=STRING)
SLICE_KEY = ("channel_name", "month")
