"""Term and phrase analysis of root messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators import sketches, terms
from threadlake.queries.workspace import load_lexicon, read_root_messages
from threadlake.sources.export import Export


def message_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lemmatised terms of each root message, excluding stop words."""
    export = Export(spark, folder)
    return load_lexicon(export).with_terms(
        read_root_messages(export).select("channel_name", "ts", "text")
    )


def word_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 200 most frequent bigrams."""
    export = Export(spark, folder)
    return terms.get_top_bigrams(read_root_messages(export), load_lexicon(export))


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Find word pairs that co-occur far more often than expected by chance."""
    export = Export(spark, folder)
    return terms.find_collocations(read_root_messages(export), load_lexicon(export))


def channel_distinctive_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's top ten terms by TF-IDF."""
    export = Export(spark, folder)
    return terms.get_top_tfidf_terms(read_root_messages(export), load_lexicon(export))


def trending_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top ten terms by month-over-month growth."""
    export = Export(spark, folder)
    return terms.trending_terms(read_root_messages(export), load_lexicon(export))


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find terms that make up at least 0.1% of all occurrences, using a bounded-memory sketch."""
    export = Export(spark, folder)
    return sketches.find_frequent_terms(
        read_root_messages(export), load_lexicon(export)
    )
