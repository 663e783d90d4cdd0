"""User record transformations: filtering, nesting fields and selecting the latest values."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, trim

from threadlake.operators.ranking import max_per_key
from threadlake.schemas import STRING, USER_COLUMN_GROUPS

# Some exports contain a header row that was parsed as a record; its id is the column name.
HEADER_ID = "id"

# Placeholder for null values in the nested structs.
MISSING_TEXT = "None"


def drop_null_ids(users: DataFrame) -> DataFrame:
    """Drop records with a null id."""
    return users.filter(col("id").isNotNull())


def members(users: DataFrame) -> DataFrame:
    """Return the records of real accounts, excluding null ids and header rows."""
    return users.filter(col("id") != HEADER_ID)


def drop_blank_records(users: DataFrame) -> DataFrame:
    """Drop records with a null id or an empty or all-space string field. Null is not blank."""
    string_cols = [
        col(field.name) for field in users.schema if field.dataType == STRING
    ]
    non_blank_conditions = [
        column.isNull() | (trim(column) != "") for column in string_cols
    ]
    return drop_null_ids(users).filter(reduce(and_, non_blank_conditions))


def nest_user_fields(users: DataFrame) -> DataFrame:
    """Nest user fields into three structs of strings: `identifiers`, `location` and `status`."""

    def build_struct(group_name: str) -> Column:
        return struct(
            *(
                coalesce(col(name).cast("string"), lit(MISSING_TEXT)).alias(name)
                for name in USER_COLUMN_GROUPS[group_name]
            )
        )

    return drop_null_ids(users).select(
        "id",
        build_struct("identity").alias("identifiers"),
        build_struct("location").alias("location"),
        build_struct("status").alias("status"),
    )


def count_recorded_names(users: DataFrame) -> DataFrame:
    """Count member records per (id, name)."""
    return members(users).groupBy("id", "name").count()


def get_latest_field(users: DataFrame, field: str) -> DataFrame:
    """Return `field` from the latest record for each id, breaking ties by the greatest value."""
    return max_per_key(drop_null_ids(users), ["id"], ["updated", field]).drop("updated")


def current_names(users: DataFrame) -> DataFrame:
    """Return one (id, name) row per member, using the latest name."""
    return get_latest_field(members(users), "name")


def get_latest_offsets(users: DataFrame) -> DataFrame:
    """Return (id, offset), in seconds east of UTC, for users whose latest record has an offset."""
    offsets = get_latest_field(users, "tz_offset").filter(col("tz_offset").isNotNull())
    return offsets.select("id", col("tz_offset").cast("long").alias("offset"))
