"""Upsert successive exports into tables that hold the latest version of each message and user.

Each merge writes only inserted or updated rows and commits them as one atomic table version.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from threadlake.functions.columns import row_hash
from threadlake.functions.records import reaction_count
from threadlake.functions.times import is_epoch
from threadlake.operators.messages import drop_notices
from threadlake.operators.ranking import max_per_key
from threadlake.operators.users import members
from threadlake.plans.lake import Lake
from threadlake.plans.load_users import write_users
from threadlake.runtime.scratch import checkpoint
from threadlake.runtime.session import run_concurrently
from threadlake.schemas import (
    BINARY,
    LONG,
    MESSAGE_RECORD_SCHEMA,
    STRING,
    USER_SCHEMA,
    build_schema,
    select_fields,
)
from threadlake.sinks.datasets import Dataset, many_partitions_conf
from threadlake.sinks.versioned import VersionedTable, day_bucket_expr
from threadlake.sources.user_files import read_users

_MESSAGE_KEY = ("channel_name", "ts")

# Exports cover whole months, so smaller buckets would only add files for each merge to read.
_DAYS_PER_BUCKET = 30

# Sort order for deduplicating messages: the version with the highest values is the latest.
_MESSAGE_ORDER = (
    "exported_at",
    "reply_count",
    "listed_reactions",
    "text",
    "user",
    "parent_user_id",
    "thread_ts",
    "client_msg_id",
)

# Sort order for deduplicating user records within one export.
_USER_ORDER = (
    "updated",
    *(name for name in USER_SCHEMA.names if name not in ("id", "updated")),
)


def latest_messages_table(lake: Lake) -> VersionedTable:
    """Return the table with one row per message, keyed by channel and epoch timestamp string."""
    full_schema = build_schema(MESSAGE_RECORD_SCHEMA, listed_reactions=LONG)
    schema = select_fields(full_schema, (*_MESSAGE_KEY, *_MESSAGE_ORDER))
    path = f"{lake.root}/latest/messages"
    bucket_expr = f"{day_bucket_expr('ts')} div {_DAYS_PER_BUCKET}"
    return VersionedTable(lake.spark, path, schema, _MESSAGE_KEY, bucket_expr)


def untimed_messages(lake: Lake) -> Dataset:
    """Return the quarantine dataset of distinct messages with no valid timestamp to merge on."""
    schema = build_schema(MESSAGE_RECORD_SCHEMA, digest=BINARY)
    return Dataset(lake.spark, f"{lake.root}/quarantine/untimed_messages", schema)


def latest_users_table(lake: Lake) -> VersionedTable:
    """Return the table with one row per user. `origin` is `stored` if seeded, else `incoming`."""
    schema = build_schema(USER_SCHEMA, origin=STRING)
    return VersionedTable(lake.spark, f"{lake.root}/latest/users", schema, ("id",))


def merge_messages(records: DataFrame, lake: Lake) -> None:
    """Insert new messages and update existing ones that have a newer version in `records`.

    The result does not depend on how the records are batched or the order they are merged in.
    """
    table = latest_messages_table(lake)
    messages = drop_notices(records).select(*MESSAGE_RECORD_SCHEMA.names)
    untimed_record = when(~is_epoch("ts"), struct(*MESSAGE_RECORD_SCHEMA.names))
    messages = messages.withColumns(
        {"listed_reactions": reaction_count(), "untimed": untimed_record}
    )
    # Each task sorts its whole split. The first export has all history, so split it evenly by size.
    split_conf = (
        many_partitions_conf(lake.spark) if table.next_version() == 0 else nullcontext()
    )
    # Checkpoint so one scan feeds both the table and the quarantine. Checkpoints lose partitioning
    # information, so do it before the aggregation to let the merge join reuse that shuffle.
    with split_conf:
        incoming_df = checkpoint(
            messages.select(*_MESSAGE_KEY, *_MESSAGE_ORDER, "untimed")
        )
    source_df = max_per_key(
        incoming_df.filter(isnull("untimed")), _MESSAGE_KEY, _MESSAGE_ORDER
    )
    is_newer = col("offered") > col("stored")
    untimed_df = incoming_df.filter(isnotnull("untimed")).select("untimed.*")
    untimed_df = untimed_df.distinct().withColumn("digest", row_hash())
    run_concurrently(
        lake.spark,
        [
            lambda: _merge(table, source_df, is_newer, checkpointed=True),
            lambda: untimed_messages(lake).append_new(untimed_df, ["digest"]),
        ],
    )


def seed_users_table(users: DataFrame, lake: Lake) -> None:
    """Seed the users table from existing records, updating a row only if the record is newer."""
    source_df = _get_latest_user_records(users, "stored")
    _merge(
        latest_users_table(lake),
        source_df,
        _updated_sort_key("offered") > _updated_sort_key("stored"),
    )


def merge_users(pages: DataFrame, lake: Lake) -> None:
    """Merge an export into the users table, then refresh the user datasets from that table.

    An incoming record replaces the stored one unless it is older. Users not in the export are kept.
    """
    table = latest_users_table(lake)
    source_df = _get_latest_user_records(read_users(pages), "incoming")
    _merge(
        table, source_df, _updated_sort_key("offered") >= _updated_sort_key("stored")
    )
    write_users(table.read(), lake)


def _get_latest_user_records(users: DataFrame, origin: str) -> DataFrame:
    return max_per_key(members(users), ["id"], _USER_ORDER).withColumn(
        "origin", lit(origin)
    )


def _updated_sort_key(struct_name: str) -> Column:
    """Return a record's `updated` time, wrapped in a struct so that null compares lowest."""
    return struct(f"{struct_name}.updated")


def _merge(
    table: VersionedTable,
    source_df: DataFrame,
    update_condition: Column,
    checkpointed: bool = False,
) -> None:
    """Upsert source rows that are new, or that have changed and satisfy `update_condition`.

    The condition compares the `offered` (source) and `stored` (target) structs of non-key columns.
    Set `checkpointed` if `source_df` derives from a checkpoint and does not need another one.
    """
    version = table.next_version()
    key_cols = list(table.key)
    if version == 0:
        table.commit(version, source_df)
        return
    if not checkpointed:
        source_df = checkpoint(source_df)
    value_struct = struct(
        *(name for name in table.schema.names if name not in key_cols)
    )
    candidate_keys = source_df.select(*key_cols).filter(table.may_hold())
    target_df = table.matching(candidate_keys).select(
        *key_cols, value_struct.alias("stored")
    )
    changes_df = (
        source_df.select(*key_cols, value_struct.alias("offered"))
        .join(target_df, key_cols, "left")
        .filter(
            col("stored").isNull()
            | ((col("offered") != col("stored")) & update_condition)
        )
        .select(*key_cols, "offered.*")
    )
    table.commit(version, changes_df, skip_empty=True)
