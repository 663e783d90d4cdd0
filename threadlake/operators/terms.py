"""Text analytics: term frequencies, TF-IDF, trending terms, bigrams and collocations.

All functions expect messages whose `text` is already cleaned, such as the root messages dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_prepend,
    arrays_zip,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    desc,
    inline,
    lag,
    log,
    size,
    trunc,
    when,
)

from threadlake.functions.times import format_month
from threadlake.operators.joins import lookup
from threadlake.operators.lexicon import Lexicon
from threadlake.operators.ranking import top_n, top_n_per_group
from threadlake.runtime.scratch import stage

CLOUD_SIZE = 200
TERMS_PER_GROUP = 10
MIN_COLLOCATION_SCORE = 30.0
MIN_TRENDING_OCCURRENCES = 5


def word_cloud(
    texts: DataFrame, lexicon: Lexicon, limit: int = CLOUD_SIZE
) -> DataFrame:
    """Return the most frequent terms, each with its frequency `relative` to the top term."""
    return build_cloud_from_counts(lexicon.count_terms(texts), limit)


def build_cloud_from_counts(counts: DataFrame, limit: int = CLOUD_SIZE) -> DataFrame:
    """Build a `word_cloud` from precomputed `occurrences` of each `term`."""
    return _with_relative_frequency(top_n(counts, limit, [desc("occurrences"), "term"]))


def build_channel_word_clouds(
    texts: DataFrame, lexicon: Lexicon, limit: int = CLOUD_SIZE
) -> DataFrame:
    """Build a separate `word_cloud` for each channel."""
    counts = lexicon.count_terms(texts, "channel_name")
    top_terms = top_n_per_group(
        counts, "channel_name", limit, [desc("occurrences"), "term"]
    )
    return _with_relative_frequency(top_terms, "channel_name")


def phrase_cloud(
    texts: DataFrame, lexicon: Lexicon, limit: int = CLOUD_SIZE
) -> DataFrame:
    """Build a `word_cloud` that treats each collocation (see `find_collocations`) as one phrase.

    A term is counted on its own only where it is not part of a phrase, so terms that mostly occur
    within one are not listed twice.
    """
    tokenized = lexicon.with_terms(texts.select("text"))
    neighbours = arrays_zip(
        array_prepend("terms", None).alias("before"),
        col("terms").alias("term"),
        F.slice("terms", 2, size("terms")).alias("after"),
    )
    term_contexts = tokenized.select(inline(neighbours)).filter(col("term").isNotNull())
    context_counts = stage(term_contexts.groupBy("before", "term", "after").count())
    occurrences = F.sum("count").alias("occurrences")
    by_bigram = context_counts.groupBy(
        col("term").alias("first_term"), col("after").alias("second_term")
    )
    phrases = stage(
        _score_collocations(
            stage(by_bigram.agg(occurrences).dropna()), MIN_COLLOCATION_SCORE
        )
    )

    standalone_terms = context_counts
    phrase_keys = phrases.select("first_term", "second_term")
    for join_keys in (("before", "term"), ("term", "after")):
        standalone_terms = lookup(
            standalone_terms,
            phrase_keys.toDF(*join_keys),
            join_keys,
            "left_anti",
            keys_from=context_counts,
        )
    phrase_counts = phrases.select(concat_ws(" ", *phrase_keys.columns), "occurrences")
    return build_cloud_from_counts(
        standalone_terms.groupBy("term").agg(occurrences).union(phrase_counts), limit
    )


def _with_relative_frequency(top_terms: DataFrame, *group_cols: str) -> DataFrame:
    max_occurrences = F.first("occurrences").over(
        Window.partitionBy(*group_cols).orderBy("rank")
    )
    relative = (col("occurrences") / max_occurrences).alias("relative")
    return top_terms.select(*group_cols, "term", "occurrences", relative, "rank")


def get_top_tfidf_terms(
    texts: DataFrame, lexicon: Lexicon, limit: int = TERMS_PER_GROUP
) -> DataFrame:
    """Return each channel's top terms by TF-IDF, treating each channel as one document."""
    counts = stage(lexicon.count_terms(texts, "channel_name"))
    channel_count = counts.agg(count_distinct("channel_name")).scalar()
    document_frequencies = counts.groupBy("term").agg(count("*").alias("channels"))
    scored = (
        lookup(counts, document_frequencies, "term", "inner")
        .filter(col("channels") < channel_count)
        .withColumn("score", col("occurrences") * log(channel_count / col("channels")))
        .select("channel_name", "term", "occurrences", "channels", "score")
    )
    # Round so that floating-point error cannot break ties between mathematically equal scores.
    return top_n_per_group(
        scored, "channel_name", limit, [F.round("score", 6).desc(), "term"]
    )


def trending_terms(
    texts: DataFrame,
    lexicon: Lexicon,
    limit: int = TERMS_PER_GROUP,
    min_occurrences: int = MIN_TRENDING_OCCURRENCES,
) -> DataFrame:
    """Return the terms with the highest month-over-month growth for each month of `file_date`.

    A month is omitted if the previous calendar month has no terms, since it has no baseline.
    """
    monthly = texts.withColumn("start", trunc("file_date", "month"))
    counts = stage(lexicon.count_terms(monthly, "start"))
    term_window = Window.partitionBy("term").orderBy("start")
    previous_month = add_months("start", -1)
    previous_count = when(
        lag("start").over(term_window) == previous_month,
        lag("occurrences").over(term_window),
    ).otherwise(0)
    trending = (
        counts.withColumn("previous", previous_count)
        .filter(
            array_contains(counts.agg(collect_set("start")).scalar(), previous_month)
        )
        .filter(col("occurrences") >= min_occurrences)
        .filter(col("occurrences") > col("previous"))
        .withColumn("growth", (col("occurrences") + 1) / (col("previous") + 1))
        .select(
            format_month("start").alias("month"),
            "term",
            "occurrences",
            "previous",
            "growth",
        )
    )
    return top_n_per_group(
        trending, "month", limit, [desc("growth"), desc("occurrences"), "term"]
    )


def count_bigrams(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the `occurrences` of each adjacent (first_term, second_term) pair."""
    tokenized = lexicon.with_terms(texts.select("text"))
    bigrams = arrays_zip(
        col("terms").alias("first_term"),
        F.slice("terms", 2, size("terms")).alias("second_term"),
    )
    by_bigram = (
        tokenized.select(inline(bigrams)).dropna().groupBy("first_term", "second_term")
    )
    return by_bigram.agg(count("*").alias("occurrences"))


def get_top_bigrams(
    texts: DataFrame, lexicon: Lexicon, limit: int = CLOUD_SIZE
) -> DataFrame:
    """Return the most frequent bigrams."""
    bigram = concat_ws(" ", "first_term", "second_term").alias("pair")
    bigram_counts = count_bigrams(texts, lexicon).select(bigram, "occurrences")
    return top_n(bigram_counts, limit, [desc("occurrences"), "pair"])


def find_collocations(
    texts: DataFrame, lexicon: Lexicon, min_score: float = MIN_COLLOCATION_SCORE
) -> DataFrame:
    """Find the bigrams that occur far more often than expected if their terms were independent.

    The `score` is the log-likelihood ratio of Dunning (1993).
    """
    return _score_collocations(stage(count_bigrams(texts, lexicon)), min_score)


def _score_collocations(bigram_counts: DataFrame, min_score: float) -> DataFrame:
    contingency = bigram_counts.withColumn(
        "total", bigram_counts.agg(F.sum("occurrences")).scalar()
    )
    for term_col, marginal_col in (
        ("first_term", "as_first"),
        ("second_term", "as_second"),
    ):
        marginals = bigram_counts.groupBy(term_col).agg(
            F.sum("occurrences").alias(marginal_col)
        )
        contingency = lookup(contingency, marginals, term_col, "inner")

    joint, first, second, total = map(
        col, ("occurrences", "as_first", "as_second", "total")
    )

    def score_cell(observed: Column, row_total: Column, column_total: Column) -> Column:
        expected = row_total.cast("double") * column_total / total
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    score = 2 * (
        score_cell(joint, first, second)
        + score_cell(first - joint, first, total - second)
        + score_cell(second - joint, total - first, second)
        + score_cell(total - first - second + joint, total - first, total - second)
    )
    above_expected = contingency.filter(
        joint.cast("double") * total > first.cast("double") * second
    )
    scored = above_expected.select(
        "first_term", "second_term", "occurrences", score.alias("score")
    )
    return scored.filter(col("score") > min_score)
