"""Shared query helpers for loading an export's lexicon and creating isolated output locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from threadlake.functions.records import is_root
from threadlake.operators.lexicon import Lexicon
from threadlake.operators.messages import messages
from threadlake.plans.lake import Lake
from threadlake.runtime.scratch import new_scratch_path
from threadlake.runtime.sizing import repartition_small_scan
from threadlake.sources.export import Export


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake(spark, new_scratch_path(spark, "lake"))


def generate_unique_name() -> str:
    """Generate a unique name for a database or a set of views."""
    return f"threadlake_{uuid.uuid4().hex[:12]}"


def load_lexicon(export: Export) -> Lexicon:
    """Load the stop words and lemmas bundled with an export."""
    return Lexicon(export.table("stop_words"), export.table("word_lemmas"))


def read_root_messages(export: Export) -> DataFrame:
    """Read cleaned root (non-reply) messages, repartitioning small inputs for text processing."""
    return messages(repartition_small_scan(export.records), "file_date").filter(
        is_root()
    )


def move_columns_to_front(df: DataFrame, *columns: str) -> DataFrame:
    """Return `df` with the given columns moved to the front."""
    return df.select(
        *columns, *(column for column in df.columns if column not in columns)
    )
