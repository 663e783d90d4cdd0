"""Strict parsing of files that contain a single JSON array of objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    forall,
    from_json,
    isnotnull,
    lit,
    schema_of_variant,
    substring_index,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from threadlake.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_object_array(content: ColumnOrName) -> Column:
    """Check whether the content is exactly one JSON array containing only objects. Never null.

    `from_json` accepts a single object, ignores anything after the first value, and tolerates
    malformed syntax inside the fields it parses. To avoid this, the schema has no fields and the
    content is wrapped as `[content,null]`, which parses to an array followed by a null only if the
    content is exactly one array.
    """
    wrapped_json = concat(lit("["), content, lit(",null]"))
    parsed = from_json(
        wrapped_json, ArrayType(ArrayType(StructType())), _STRICT_JSON_OPTIONS
    )
    has_only_objects = transform(parsed, lambda values: forall(values, isnotnull))
    return has_only_objects.eqNullSafe(array(lit(True), lit(None)))


def parse_objects(content: ColumnOrName, element_type: DataType) -> Column:
    """Parse a JSON array of objects, returning null if the content fails `is_object_array`.

    A field with a mismatched type becomes null without affecting the object's other fields.
    """
    objects = from_json(content, ArrayType(element_type), _STRICT_JSON_OPTIONS)
    return when(is_object_array(content), objects)


def json_type(variant: ColumnOrName) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    sql_to_json_type = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    type_map = create_map(
        *(lit(type_name) for pair in sql_to_json_type.items() for type_name in pair)
    )
    sql_type = substring_index(
        coalesce(schema_of_variant(variant), lit("VOID")), "<", 1
    )
    return coalesce(try_element_at(type_map, sql_type), lit("number"))
