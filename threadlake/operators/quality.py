"""Data quality checks that validate delivered files and messages for downstream jobs."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    col,
    count,
    explode,
    from_json,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from threadlake.functions.columns import zero_if_null
from threadlake.functions.json_arrays import parse_objects
from threadlake.functions.records import is_reply
from threadlake.functions.times import is_epoch
from threadlake.operators.joins import stage_for_lookup, lookup, may_match
from threadlake.operators.messages import drop_notices
from threadlake.runtime.scratch import stage
from threadlake.schemas import MESSAGE_SCHEMA
from threadlake.sources.day_files import (
    DELIVERY_KEY,
    day_files,
    file_date,
    is_valid_record,
    get_latest_delivery_keys,
    get_excluded_delivery_keys,
)


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into message `objects` (null if malformed) and count the `rejected` ones.

    Raw content is kept only where the quarantine needs it, so the result is cheap to cache.
    """
    parsed = files.withColumn(
        "objects", parse_objects("content", MESSAGE_SCHEMA)
    ).withColumn(
        "rejected",
        array_size(F.filter("objects", lambda record: ~is_valid_record(record))),
    )
    needs_quarantine = col("objects").isNull() | (col("rejected") > 0)
    return parsed.withColumn("content", when(needs_quarantine, col("content")))


def damaged_files(parsed_files: DataFrame) -> DataFrame:
    """Return the path, id and content of files that are not a valid JSON array of objects."""
    is_malformed = col("objects").isNull() & col("content").isNotNull()
    return parsed_files.filter(is_malformed).select(*DELIVERY_KEY, "content")


def rejected_records(parsed_files: DataFrame) -> DataFrame:
    """Return records that fail the timestamp and author check, as full JSON with a `position`."""
    json_records = from_json("content", "array<string>").alias("json")
    entries = posexplode(arrays_zip(col("objects").alias("parsed"), json_records))
    return (
        parsed_files.filter(col("rejected") > 0)
        .select(*DELIVERY_KEY, entries.alias("position", "entry"))
        .filter(~is_valid_record(col("entry.parsed")))
        .select(*DELIVERY_KEY, "position", col("entry.json").alias("record"))
    )


def inspect_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add a `status` and the `parse_files` columns to every delivery.

    Only the latest delivery of each day file is parsed.
    """
    excluded_keys = get_excluded_delivery_keys(
        deliveries, get_latest_delivery_keys(day_files(deliveries))
    )
    flagged = deliveries.join(
        excluded_keys.withColumn("is_other", lit(True)), list(DELIVERY_KEY), "left"
    )
    is_latest = col("is_other").isNull()
    parsed = parse_files(flagged.withColumn("content", when(is_latest, col("content"))))
    status = (
        when(file_date().isNull(), "ignored")
        .when(~is_latest, "superseded")
        .when(col("objects").isNull(), "damaged")
        .when(size("objects") == 0, "empty")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).drop("is_other")


def _message_rules(
    is_unknown_user: Column, is_duplicate_key: Column
) -> dict[str, Column]:
    """Map each rule name to the condition under which a message violates it."""
    return {
        "missing_client_msg_id": col("client_msg_id").isNull(),
        "missing_text": col("text").isNull(),
        "missing_user": col("user").isNull(),
        "unknown_user": is_unknown_user,
        "invalid_ts": ~is_epoch("ts"),
        "invalid_thread_ts": is_reply() & ~is_epoch("thread_ts"),
        "repeated_key": is_duplicate_key,
    }


def offending_messages(records: DataFrame, users: DataFrame) -> DataFrame:
    """Return the messages that violate a rule, unchanged, with the rule names in `broken_rules`.

    Rules that depend on other rows are evaluated on three narrow columns. Full messages are
    shuffled at most once, and only if they are likely to violate a rule.
    """
    message_key = struct("channel_name", "ts", "user")
    messages = drop_notices(records).withColumn("identity", message_key)
    flagged_keys = _find_suspect_messages(messages, users)
    screened = may_match(messages, flagged_keys, ["identity"])
    candidates = screened.filter(
        reduce(or_, _message_rules(*[col("may_match")] * 2).values())
    )
    enriched = lookup(
        stage_for_lookup(candidates, flagged_keys), flagged_keys, "identity"
    )
    rules = _message_rules(col("is_unknown"), col("is_repeated"))
    violated_rules = array_compact(
        array(*(when(condition, rule) for rule, condition in rules.items()))
    )
    invalid_messages = enriched.filter(reduce(or_, rules.values()))
    return invalid_messages.select(
        *records.columns, violated_rules.alias("broken_rules")
    )


def _find_suspect_messages(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Return each `identity` with an unknown user or a duplicate (channel_name, ts) key."""
    key_counts = stage(messages.groupBy("channel_name", "ts", "user").count())
    known_users = users.select(
        col("id").alias("user"), lit(True).alias("is_known")
    ).distinct()
    by_timestamp = key_counts.filter(is_epoch("ts")).groupBy("channel_name", "ts")
    duplicate_keys = stage(
        by_timestamp.agg((F.sum("count") > 1).alias("is_repeated")).filter(
            "is_repeated"
        )
    )
    enriched = lookup(
        lookup(key_counts, duplicate_keys, ["channel_name", "ts"]),
        known_users,
        "user",
        keys_from=key_counts,
    )
    flagged = enriched.select(
        struct("channel_name", "ts", "user").alias("identity"),
        (col("user").isNotNull() & col("is_known").isNull()).alias("is_unknown"),
        "is_repeated",
    )
    return stage(flagged.filter("is_unknown OR is_repeated"))


def count_violations(records: DataFrame, invalid_messages: DataFrame) -> DataFrame:
    """Count `checked` messages and `violations` per channel and rule, including zero counts."""
    message_counts = (
        drop_notices(records).groupBy("channel_name").agg(count("*").alias("checked"))
    )
    violations = (
        invalid_messages.select("channel_name", explode("broken_rules").alias("rule"))
        .groupBy("channel_name", "rule")
        .count()
    )
    rule_names = list(_message_rules(lit(None), lit(None)))
    return (
        message_counts.withColumn("rule", explode(lit(rule_names)))
        .join(violations, ["channel_name", "rule"], "left")
        .select(
            "channel_name", "rule", "checked", zero_if_null("count").alias("violations")
        )
    )
