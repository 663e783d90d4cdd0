"""Schema evolution for a message table: add export fields without rewriting existing partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from threadlake.schemas import DOUBLE, INT, LONG, STRING, build_schema
from threadlake.sinks import catalog
from threadlake.sinks.datasets import Dataset

# (stored type, wider type) pairs that the Parquet reader can upcast losslessly.
_TYPE_WIDENINGS = ((INT, LONG), (INT, DOUBLE))


class IncompatibleSchemaError(ValueError):
    """Raised when an incoming column type is incompatible with the existing type."""


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Merge two schemas, widening existing columns where needed and appending new ones."""
    types = {field.name: field.dataType for field in existing}
    canonical_names = {name.lower(): name for name in types}
    for field in incoming:
        name = canonical_names.get(field.name.lower(), field.name)
        types[name] = _common_type(
            name, types.get(name, field.dataType), field.dataType
        )
    return build_schema(**types)


def _common_type(column: str, existing: DataType, incoming: DataType) -> DataType:
    if (
        existing.simpleString() == incoming.simpleString()
        or (incoming, existing) in _TYPE_WIDENINGS
    ):
        return existing
    if (existing, incoming) in _TYPE_WIDENINGS:
        return incoming
    raise IncompatibleSchemaError(
        f"column {column} is {existing.simpleString()} and cannot become {incoming.simpleString()}"
    )


def load_with_schema_evolution(df: DataFrame, table: str, path: str) -> None:
    """Overwrite the month partitions present in `df` and merge its schema into `table`.

    Other partitions are not rewritten and return null for columns they lack. A schema conflict
    raises `IncompatibleSchemaError` before anything is written.
    """
    spark = df.sparkSession
    partition_columns = ("month",)
    if table_definition := catalog.get_table_definition(spark, table):
        existing_schema = table_definition.schema
    elif Dataset.discover(spark, path):
        # The table is not in the catalog (e.g. in a new session), so infer the schema from files.
        file_schema = spark.read.option("mergeSchema", "true").parquet(path).schema
        existing_schema = build_schema(file_schema, month=STRING)
    else:
        existing_schema = StructType()
    merged_schema = merge_schemas(existing_schema, df.schema)
    Dataset(
        spark, path, df.schema, partition_columns, ("channel_name",)
    ).replace_partitions(df)
    catalog.create_or_update_table(
        table, Dataset(spark, path, merged_schema, partition_columns)
    )
