"""Builders for small test inputs. All messages, users and files in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadlake.operators.lexicon import Lexicon
from threadlake.sources.export import TABLE_SCHEMAS

# 2021-01-01 00:00:00 UTC
BASE_EPOCH_SECONDS = 1_609_459_200


def epoch_ts(seconds: int, micros: int = 0) -> str:
    """Return the epoch timestamp string for the given offset from 2021-01-01 UTC."""
    return f"{BASE_EPOCH_SECONDS + seconds}.{micros:06d}"


def day(offset: int) -> datetime:
    """Return midnight UTC, `offset` days after 2021-01-01."""
    return datetime(2021, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def reaction(name: str | None, *users: str | None, count: int | None = None) -> dict:
    """Build an emoji reaction. `count` defaults to the number of users."""
    return {
        "count": len(users) if count is None else count,
        "name": name,
        "users": list(users),
    }


def message(**fields) -> dict:
    """Build a raw message object as it appears in a daily export file."""
    return {
        "type": "message",
        "user": "U1",
        "ts": epoch_ts(0),
        "text": "hello",
    } | fields


def record(**fields) -> dict:
    """Build a message with its source file metadata."""
    file_metadata = {
        "channel_name": "general",
        "file_date": date(2021, 1, 1),
        "exported_at": day(1),
    }
    return message(**file_metadata) | fields


def make_delivery(
    file_id: int, path: str, content: list | str, on_day: int = 1
) -> dict:
    """Build a file delivery row. List content is serialized as JSON."""
    text = content if isinstance(content, str) else json.dumps(content)
    return {
        "file_id": file_id,
        "path": path,
        "delivered_at": day(on_day),
        "content": text,
    }


def table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples. Missing fields are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from mappings or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(table(schema, rows), schema)


def make_lexicon(
    spark: SparkSession,
    stop_words: str = "",
    lemmas: Mapping[str, str] | None = None,
    **options,
) -> Lexicon:
    """Build a lexicon from whitespace-separated stop words and a form-to-lemma mapping."""
    stop_words_df = make_df(
        spark,
        TABLE_SCHEMAS["stop_words"],
        [(word, "language") for word in stop_words.split()],
    )
    return Lexicon(
        stop_words_df,
        make_df(spark, TABLE_SCHEMAS["word_lemmas"], (lemmas or {}).items()),
        **options,
    )


def write_export(
    output_dir: Path, tables: Mapping[str, list[dict]], base: str | None = None
) -> str:
    """Write `tables` as a Parquet export, preceded by the rows of the `base` export if given."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        rows = table(schema, tables.get(name, []))
        if base:
            base_rows = pq.read_table(f"{base}/{name}.parquet").cast(rows.schema)
            rows = pa.concat_tables([base_rows, rows])
        pq.write_table(rows, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_files(output_dir: Path, contents: Mapping[str, list | str]) -> str:
    """Write an unpacked export under `output_dir` from a mapping of relative path to content."""
    for path, content in contents.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_text(
            make_delivery(0, path, content)["content"], encoding="utf-8"
        )
    return str(output_dir)


def get_parquet_mtimes(directory: str | Path) -> dict[str, int]:
    """Return the mtime of every Parquet file under `directory`, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }


def is_written_by_arrow(directory: str) -> bool:
    """Return whether `directory` has Parquet files, all written by Arrow rather than via Hadoop."""
    writers = {
        pq.read_metadata(Path(directory, file)).created_by
        for file in get_parquet_mtimes(directory)
    }
    return bool(writers) and all("arrow" in writer for writer in writers)
