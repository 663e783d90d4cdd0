"""Raw message and user tables that support permanent erasure of closed accounts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators.erasure import (
    find_closed_accounts,
    erase_messages,
    erase_users,
)
from threadlake.runtime import filesystem, scratch
from threadlake.runtime.session import run_concurrently, create_empty_df
from threadlake.schemas import MESSAGE_RECORD_SCHEMA, USER_SCHEMA
from threadlake.sinks.datasets import Dataset

_SCHEMAS = {"messages": MESSAGE_RECORD_SCHEMA, "users": USER_SCHEMA}


@dataclass(frozen=True)
class Archive:
    """The `messages` and `users` tables under `root`. Previous versions are not retained."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        """Read the `messages` or `users` table."""
        return self._table(name).read()

    def store(self, records: DataFrame, users: DataFrame) -> None:
        """Overwrite both tables with the given records and users."""
        self._finish()
        self._write({"messages": records, "users": users})

    def erase_closed_accounts(self) -> None:
        """Rewrite both tables without the accounts marked as closed in the users table.

        The new tables are fully written under `pending/` before the existing ones are truncated
        and the new files are moved in. A run interrupted at any point is safe to retry.
        """
        self._finish()
        with scratch.scope(self.spark):
            closed_accounts = scratch.stage(find_closed_accounts(self.read("users")))
            messages = erase_messages(self.read("messages"), closed_accounts)
            users = erase_users(self.read("users"), closed_accounts)
            self._write({"messages": messages, "users": users}, "pending/")
        # A single marker file is renamed to track the commit state of the pending tables.
        filesystem.touch(self.spark, self._marker("IDLE"))
        filesystem.move(self.spark, self._marker("IDLE"), self._marker("READY"))
        self._finish()

    def _finish(self) -> None:
        if filesystem.exists(self.spark, self._marker("READY")):
            empty_dfs = {
                name: create_empty_df(self.spark, schema)
                for name, schema in _SCHEMAS.items()
            }
            self._write(empty_dfs)
            filesystem.move(self.spark, self._marker("READY"), self._marker("EMPTIED"))
        if filesystem.exists(self.spark, self._marker("EMPTIED")):
            for name in _SCHEMAS:
                self._move_in(name)
            filesystem.move(self.spark, self._marker("EMPTIED"), self._marker("IDLE"))

    def _move_in(self, name: str) -> None:
        pending_path = self._table(name, "pending/").path
        target_path = self._table(name).path
        existing_files = set(filesystem.names(self.spark, target_path))
        for file in filesystem.names(self.spark, pending_path):
            if file not in existing_files:
                filesystem.move(
                    self.spark, f"{pending_path}/{file}", f"{target_path}/{file}"
                )
        self.spark.catalog.refreshByPath(target_path)

    def _marker(self, state: str) -> str:
        return f"{self.root}/pending/_{state}"

    def _table(self, name: str, prefix: str = "") -> Dataset:
        return Dataset(self.spark, f"{self.root}/{prefix}{name}", _SCHEMAS[name])

    def _write(self, tables: Mapping[str, DataFrame], prefix: str = "") -> None:
        write_tasks = [
            partial(self._table(name, prefix).replace, tables[name]) for name in tables
        ]
        run_concurrently(self.spark, write_tasks)
