"""Erasure of closed accounts from user records and raw messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode_outer,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from threadlake.functions.records import reacting_users
from threadlake.operators.joins import lookup, may_match
from threadlake.operators.users import get_latest_field
from threadlake.runtime.scratch import stage
from threadlake.runtime.sizing import fits_broadcast

ERASED_PLACEHOLDER = "erased"

_MENTION_PATTERN = r"<@([^<>|]+)(\|[^<>]*)?>"


def find_closed_accounts(users: DataFrame) -> DataFrame:
    """Return the `id` of each account marked as deleted in any of its latest records."""
    return get_latest_field(users, "deleted").filter("deleted").select("id")


def erase_users(users: DataFrame, closed_ids: DataFrame) -> DataFrame:
    """Remove all user records whose id is in `closed_ids`."""
    return lookup(users, closed_ids, "id", "left_anti").select(*users.columns)


def erase_messages(records: DataFrame, closed_ids: DataFrame) -> DataFrame:
    """Drop records authored by `closed_ids` and mask references to those ids in the rest.

    Thread owners, reactors and mentions are replaced with `ERASED_PLACEHOLDER`. Arrays keep their
    order and length, so replies remain replies and reaction counts are unchanged. The operation is
    idempotent.
    """
    text = col("text")
    mentioned_ids = when(
        text.contains("<@"), regexp_extract_all(text, lit(_MENTION_PATTERN), 1)
    )
    participant_ids = concat(
        array("user", "parent_user_id"),
        coalesce(reacting_users(), array()),
        coalesce(mentioned_ids, array()),
    )
    # The join key `cast` is a hash of the participant ids, so the full records are joined only once.
    # Hash collisions are harmless: they only add closed ids that the record does not reference.
    keyed = records.withColumn("named", sort_array(array_distinct(participant_ids)))
    keyed = keyed.withColumn("cast", xxhash64("named"))
    affected_counts = stage(_find_affected_participants(keyed, closed_ids))
    affected = affected_counts.drop("count")
    if fits_broadcast(affected_counts):
        return _mask_closed_ids(lookup(keyed, affected, "cast")).select(
            *records.columns
        )

    # Most records reference no closed id and skip the shuffle. A hash join avoids sorting the rest.
    flagged = may_match(keyed.drop("named"), affected, ["cast"])
    candidates = flagged.filter("may_match")
    unaffected = flagged.filter("NOT may_match")
    affected = affected.hint("shuffle_hash")
    joined = lookup(
        candidates, affected, "cast", keys_from=affected_counts, weight="count"
    )
    return (
        _mask_closed_ids(joined)
        .select(*records.columns)
        .union(unaffected.select(*records.columns))
    )


def _find_affected_participants(records: DataFrame, closed_ids: DataFrame) -> DataFrame:
    """Return each affected participant hash (`cast`) with its `closed` ids and record `count`."""
    # With a plain explode, Spark would evaluate each array twice to filter out the empty ones.
    ids = records.select("cast", explode_outer("named").alias("id"))
    if not fits_broadcast(closed_ids):
        # The lookup below scans its input twice and shuffles it, so prefilter to likely matches.
        ids = stage(
            may_match(ids.dropna(), closed_ids, ["id"])
            .filter("may_match")
            .drop("may_match")
        )
    matches = lookup(ids, closed_ids, "id", "left_semi")
    matched_ids = collect_set("id")
    record_count = count("*") / size(matched_ids)
    return matches.groupBy("cast").agg(
        matched_ids.alias("closed"), record_count.alias("count")
    )


def _mask_closed_ids(records: DataFrame) -> DataFrame:
    """Mask the ids in each record's `closed` array, dropping the record if its author is one."""

    def mask_reactors(reaction: Column) -> Column:
        return reaction.withField("users", transform(reaction["users"], _mask_user_id))

    masked_cols = {
        "parent_user_id": _mask_user_id(col("parent_user_id")),
        "reactions": transform("reactions", mask_reactors),
        "text": when(isnull("closed"), col("text")).otherwise(_mask_mentions("text")),
    }
    return records.filter(~_is_closed(col("user"))).withColumns(masked_cols)


def _is_closed(user: Column) -> Column:
    return coalesce(array_contains("closed", user), lit(False))


def _mask_user_id(user: Column) -> Column:
    return when(_is_closed(user), ERASED_PLACEHOLDER).otherwise(user)


def _mask_mentions(text_col: str) -> Column:
    def append_mention(segment: Column, mention: Column) -> Column:
        is_closed = _is_closed(regexp_extract(mention, _MENTION_PATTERN, 1))
        return concat_ws(
            "", segment, when(is_closed, f"<@{ERASED_PLACEHOLDER}>").otherwise(mention)
        )

    mentions = regexp_extract_all(text_col, lit(_MENTION_PATTERN), 0)
    return array_join(
        zip_with(split(text_col, _MENTION_PATTERN), mentions, append_mention), ""
    )
