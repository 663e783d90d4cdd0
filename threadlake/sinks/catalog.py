"""Register datasets as external tables in the catalog. Data files are never modified."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from threadlake.runtime import filesystem
from threadlake.runtime.session import settings
from threadlake.sinks.datasets import Dataset


def table_name(database: str, table: str) -> str:
    """Return the quoted, qualified table name for use in SQL."""
    return f"{_quote_identifier(database)}.{_quote_identifier(table)}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    quoted_location = _quote_literal(filesystem.qualified(spark, location))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {quoted_location}"
    )


def get_table_definition(spark: SparkSession, table: str) -> Dataset | None:
    """Return an external table's definition as a `Dataset`, or None if the table does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    metadata = json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0])
    if metadata["type"] != "EXTERNAL":
        # Dropping a managed table to redefine it would delete its data.
        raise ValueError(f"{table} exists and is not an external table")
    partition_by = tuple(metadata.get("partition_columns", ()))
    location = filesystem.qualified(spark, metadata["location"])
    return Dataset(spark, location, spark.table(table).schema, partition_by)


def create_or_update_table(table: str, dataset: Dataset) -> None:
    """Create or update `table` to match `dataset`, and sync its partitions."""
    spark = dataset.spark
    filesystem.make_dirs(spark, dataset.path)
    current = get_table_definition(spark, table)
    if current is not None and _is_additive_schema_change(current, dataset):
        existing_columns = current.schema.names
        if new_fields := [
            field for field in dataset.schema if field.name not in existing_columns
        ]:
            spark.sql(
                f"ALTER TABLE {table} ADD COLUMNS ({_to_column_ddl(StructType(new_fields))})"
            )
    else:
        if current is not None:
            spark.sql(f"DROP TABLE {table}")
        _create_table(table, dataset)
    if dataset.partition_by:
        # Gathering partition statistics would launch a job with one task per partition.
        with settings(spark, {"spark.sql.hive.gatherFastStats": "false"}):
            spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)


def _is_additive_schema_change(current: Dataset, target: Dataset) -> bool:
    target_types = {field.name: field.dataType for field in target.schema}
    return (
        current.path == filesystem.qualified(target.spark, target.path)
        and current.partition_by == target.partition_by
        and all(
            target_types.get(field.name) == field.dataType for field in current.schema
        )
    )


def _create_table(table: str, dataset: Dataset) -> None:
    clauses = [f"CREATE TABLE {table} ({_to_column_ddl(dataset.schema)}) USING parquet"]
    if dataset.partition_by:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, dataset.partition_by))})"
        )
    clauses.append(
        f"LOCATION {_quote_literal(filesystem.qualified(dataset.spark, dataset.path))}"
    )
    dataset.spark.sql(" ".join(clauses))


def _to_column_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
