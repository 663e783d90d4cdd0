"""Expressions that classify raw records (notification, root or reply) and extract reactions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, flatten

from threadlake.functions.columns import ColumnOrName, as_column, array_size_or_zero

# Subtypes not counted as messages: a reply's duplicate in the channel, and a join notification.
THREAD_BROADCAST_SUBTYPE = "thread_broadcast"
CHANNEL_JOIN_SUBTYPE = "channel_join"


def is_message(subtype: ColumnOrName = "subtype") -> Column:
    """Check whether a record counts as a message. Records with a null subtype do."""
    subtype = as_column(subtype)
    return subtype.isNull() | ~subtype.isin(
        THREAD_BROADCAST_SUBTYPE, CHANNEL_JOIN_SUBTYPE
    )


def is_root(parent_user_id: ColumnOrName = "parent_user_id") -> Column:
    """Check whether a message is a top-level channel message rather than a thread reply."""
    return as_column(parent_user_id).isNull()


def is_reply(parent_user_id: ColumnOrName = "parent_user_id") -> Column:
    """Check whether a message is a thread reply."""
    return as_column(parent_user_id).isNotNull()


def reacting_users(reactions: ColumnOrName = "reactions") -> Column:
    """Return the users listed in all reactions to a message, including nulls and duplicates."""
    return flatten(array_compact(as_column(reactions)["users"]))


def reaction_count(reactions: ColumnOrName = "reactions") -> Column:
    """Count the users listed in a message's reactions, ignoring each reaction's `count` field."""
    return array_size_or_zero(reacting_users(reactions)).cast("long")
