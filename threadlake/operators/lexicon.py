"""Term extraction by lemmatisation and stop word removal."""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    explode,
    from_json,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
)

from threadlake.functions.text import words
from threadlake.operators.joins import stage_for_lookup, lookup
from threadlake.runtime.scratch import stage

# Domain-specific stop words: too common in a learning community to indicate a topic.
COMMUNITY_STOP_WORDS = (
    "use run try work create start help find need week error issue question video file course "
    "datum hello"
)

MIN_TERM_LENGTH = 3

# Up to this many entries, the word lists are inlined in the query plan instead of being joined.
MAX_INLINE_ENTRIES = 100_000

_NO_TERM = ""


def is_term_shaped(word: Column) -> Column:
    """Check that a word meets the minimum term length and is not purely numeric."""
    # Nearly all words start with an ASCII letter, so the range check short-circuits the regex.
    is_non_numeric = word.between("a", "zz") | word.rlike(r"\P{N}")
    return (length(word) >= MIN_TERM_LENGTH) & is_non_numeric


def count_words(texts: DataFrame, *group_cols: str) -> DataFrame:
    """Return the `count` of each `word` in the `text` column, grouped by `group_cols`."""
    return (
        texts.select(*group_cols, explode(words("text")).alias("word"))
        .groupBy(*group_cols, "word")
        .count()
    )


@dataclass(frozen=True)
class Lexicon:
    """Stop word and lemma tables used to extract terms from text.

    A word that matches a `form` in `lemmas` is replaced by its `lemma`, non-recursively. The result
    is a term unless it is too short, numeric, a `term` in `stop_words` or in `COMMUNITY_STOP_WORDS`.
    """

    stop_words: DataFrame
    lemmas: DataFrame
    max_inline_entries: int = MAX_INLINE_ENTRIES

    def count_terms(self, texts: DataFrame, *group_cols: str) -> DataFrame:
        """Count the `occurrences` of each `term` in the cleaned `text`, grouped by `group_cols`.

        Words are aggregated first, so the lookups run once per distinct word.
        """
        return self.merge_words(count_words(texts, *group_cols), *group_cols)

    def merge_words(self, word_counts: DataFrame, *group_cols: str) -> DataFrame:
        """Aggregate the output of `count_words` into `occurrences` per `term`."""
        terms = self._resolve(stage_for_lookup(word_counts, self.lemmas))
        return terms.groupBy(*group_cols, "term").agg(
            F.sum("count").alias("occurrences")
        )

    def with_terms(self, texts: DataFrame) -> DataFrame:
        """Replace the cleaned `text` column with an array of `terms`, preserving word order.

        No shuffle is needed if the word lists fit within `max_inline_entries`.
        """
        stop_entries = combine_stop_words(self.stop_words).select("term", lit(None))
        all_entries = self.lemmas.select("form", "lemma").union(stop_entries)
        entries = all_entries.limit(self.max_inline_entries + 1).collect()
        if len(entries) > self.max_inline_entries:
            return self._with_terms_by_join(texts)
        stop_map = {word: _NO_TERM for word, lemma in entries if lemma is None}
        lemma_map = {
            word: stop_map.get(lemma, lemma)
            for word, lemma in entries
            if lemma is not None
        }
        num_buckets, hash_table = _build_inline_lookup(stop_map | lemma_map)

        def normalise_word(word: Column) -> Column:
            bucket = get(
                hash_table, (crc32(word.cast("binary")) % num_buckets).cast("int")
            )
            return coalesce(try_element_at(bucket, word), word)

        terms = F.filter(transform(words("text"), normalise_word), is_term_shaped)
        return texts.withColumn("terms", terms).drop("text")

    def _with_terms_by_join(self, texts: DataFrame) -> DataFrame:
        indexed = stage(texts.withColumn("_row", monotonically_increasing_id()))
        tokens = indexed.select(
            "_row", posexplode(words("text")).alias("place", "word")
        )
        ordered_terms = sort_array(collect_list(struct("place", "term")))["term"]
        terms = self._resolve(tokens).groupBy("_row").agg(ordered_terms.alias("terms"))
        joined = indexed.drop("text").join(terms, "_row", "left").drop("_row")
        return joined.withColumn("terms", coalesce("terms", array()))

    def _resolve(self, tokens: DataFrame) -> DataFrame:
        """Lemmatise each `word` into a `term`, dropping stop words and short or numeric terms."""
        lemmas = self.lemmas.select(col("form").alias("word"), "lemma")
        terms = lookup(tokens, lemmas, "word").withColumn(
            "term", coalesce("lemma", "word")
        )
        candidates = terms.filter(is_term_shaped(col("term"))).drop("word", "lemma")
        return lookup(
            candidates, combine_stop_words(self.stop_words), "term", "left_anti"
        )


def load_english_stop_words(spark: SparkSession) -> DataFrame:
    """Load Spark's English stop words as `term` rows, without apostrophes to match cleaned text."""
    stop_words_text = " ".join(
        StopWordsRemover.loadDefaultStopWords("english")
    ).replace("'", "")
    return _split_terms(spark, stop_words_text)


def combine_stop_words(stop_words: DataFrame) -> DataFrame:
    """Union `stop_words` with `COMMUNITY_STOP_WORDS` as `term` rows, without deduplicating."""
    community_terms = _split_terms(stop_words.sparkSession, COMMUNITY_STOP_WORDS)
    return stop_words.select("term").unionByName(community_terms)


def _split_terms(spark: SparkSession, text: str) -> DataFrame:
    one_row = spark.range(0, 1, numPartitions=1)
    return one_row.select(explode(split(lit(text), " ")).alias("term"))


def _build_inline_lookup(replacements: dict[str, str]) -> tuple[int, Column]:
    """Return the bucket count and a literal hash table: an array of maps indexed by word CRC-32.

    Spark map lookups are linear scans, so a single map holding every entry would be slow.
    """
    buckets: list[dict[str, str]] = [{} for _ in range(len(replacements) + 1)]
    for word, replacement in replacements.items():
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = replacement
    return len(buckets), from_json(
        lit(json.dumps(buckets)), "array<map<string,string>>"
    )
