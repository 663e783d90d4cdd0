"""A statistical lemmatiser trained on the message corpus itself.

Suffix rules generate candidate stems for each word. A candidate's prior grows with the frequency of
its other forms, and a bigram model of the same messages scores it against the neighbouring words.
The same word can therefore get different lemmas in different sentences. The most common irregular
forms, which no suffix rule covers, come from a lookup table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    greatest,
    length,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
)

from threadlake.functions.columns import zero_if_null
from threadlake.functions.text import words
from threadlake.operators.joins import lookup, may_match
from threadlake.operators.lexicon import (
    MIN_TERM_LENGTH,
    combine_stop_words,
    is_term_shaped,
)
from threadlake.runtime.scratch import stage

# English suffix rules as (pattern, replacement) pairs.
INFLECTIONS = (
    ("(?<!s)s$", ""),
    ("(?<=[sxz]|ch|sh)es$", ""),
    ("ies$", "y"),
    ("ied$", "y"),
    ("ed$", ""),
    ("ed$", "e"),
    (r"([^aeiou])\1ed$", "$1"),
    ("ing$", ""),
    ("ing$", "e"),
    (r"([^aeiou])\1ing$", "$1"),
)

# Common irregular English forms, each followed by its lemma. The last few only look inflected and
# map to themselves.
IRREGULAR_FORMS = """
    became become  began begin  begun begin  bought buy  broke break  broken break  brought bring
    built build  came come  children child  chose choose  chosen choose  feet foot  felt feel
    forgot forget  found find  gave give  given give  gone go  got get  heard hear  held hold
    kept keep  knew know  known know  lost lose  made make  meant mean  men man  met meet
    mice mouse  paid pay  ran run  said say  seen see  sent send  spent spend  spoke speak
    taken take  taught teach  thought think  told tell  took take  understood understand  went go
    women woman  written write  wrote write  news news  series series  species species
"""

# Without context, a word is its own lemma only if it is 50 times more frequent than expected for an
# inflected form.
_OWN_WORD_ODDS = 0.02

# Only co-occurrences beyond this many standard deviations above the expected count contribute to
# the context score. Otherwise noise from rare bigrams would outweigh the priors.
_CHANCE_DEVIATIONS = 3.0

_EDGE_OF_TEXT = ""
_CONTEXT = ("before", "word", "after")


def lemmatise(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Replace each row's cleaned `text` with its `lemmas` in text order, excluding stop words."""
    tokenised = texts.withColumns(
        {"words": words("text"), "_row": monotonically_increasing_id()}
    )
    rows = stage(tokenised.drop("text"))
    all_stop_words = combine_stop_words(stop_words)
    lemmas = lemmatise_in_context(rows, all_stop_words).filter(
        is_term_shaped(col("lemma"))
    )
    content_lemmas = lookup(lemmas, all_stop_words.toDF("lemma"), "lemma", "left_anti")
    ordered_lemmas = sort_array(collect_list(struct("place", "lemma")))["lemma"]
    joined = rows.join(
        content_lemmas.groupBy("_row").agg(ordered_lemmas.alias("lemmas")),
        "_row",
        "left",
    )
    return joined.drop("_row", "words").withColumn(
        "lemmas", coalesce("lemmas", array())
    )


def lemmatise_in_context(rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return (_row, place, lemma) for the `words` of rows keyed by `_row`, excluding stop words.

    A word gets the candidate with the highest prior unless a neighbour supports one of its
    candidates. Only those few tokens are scored in context, once per distinct pair of neighbours.
    """
    tokens = _tokenise_with_context(rows)
    bigrams = stage(tokens.groupBy("before", "word").count())
    vocabulary = stage(bigrams.groupBy("word").agg(F.sum("count").alias("count")))
    candidates = stage(_build_lemma_candidates(vocabulary))
    content_tokens = lookup(tokens, stop_words.toDF("word"), "word", "left_anti")
    context_scores = {
        side: stage(_score_context(side, bigrams, vocabulary, candidates))
        for side in ("before", "after")
    }
    for side, side_scores in context_scores.items():
        content_tokens = may_match(content_tokens, side_scores, [side, "word"])
        content_tokens = content_tokens.withColumnRenamed("may_match", f"{side}_tells")
    is_ambiguous = col("before_tells") | col("after_tells")
    ambiguous = stage(
        content_tokens.filter(is_ambiguous).select("_row", "place", *_CONTEXT)
    )
    context_candidates = stage(
        lookup(ambiguous.select(*_CONTEXT).distinct(), candidates, "word", "inner")
    )

    scored, score = context_candidates, log("prior")
    default_lemmas = stage(candidates.groupBy("word").agg(_best_lemma(score)))
    for side, side_scores in context_scores.items():
        scored = lookup(
            scored, side_scores, [side, "word", "lemma"], keys_from=context_candidates
        )
        score += zero_if_null(f"{side}_fit")
    context_lemmas = stage(scored.groupBy(*_CONTEXT).agg(_best_lemma(score)))
    irregular = try_element_at(create_map(*map(lit, IRREGULAR_FORMS.split())), "word")
    # A set membership check is much faster than searching the map for every word.
    irregular = when(col("word").isin(IRREGULAR_FORMS.split()[::2]), irregular)
    output_cols = "_row", "place", coalesce(irregular, "lemma", "word").alias("lemma")
    unambiguous = lookup(
        content_tokens.filter(~is_ambiguous),
        default_lemmas,
        "word",
        keys_from=vocabulary,
        weight="count",
    )
    return unambiguous.select(*output_cols).union(
        lookup(ambiguous, context_lemmas, _CONTEXT).select(*output_cols)
    )


def _best_lemma(score: Column) -> Column:
    return F.max(struct(score.alias("score"), "lemma"))["lemma"].alias("lemma")


def _score_context(
    side: str, bigrams: DataFrame, vocabulary: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Score the neighbours on one `side` that support a candidate `lemma` of a `word`."""
    pair_cols = ("before", "lemma") if side == "before" else ("lemma", "after")
    # The expected count is at least 1, so rarer bigrams can never be significant.
    pairs = bigrams.filter(col("count") > 1 + _CHANCE_DEVIATIONS).toDF(
        *pair_cols, "together"
    )
    joined = lookup(pairs, candidates.drop("prior").distinct(), "lemma", "inner")
    joined = lookup(
        joined, vocabulary.toDF(side, "count"), side, "inner", keys_from=pairs
    )
    score = _log_fit(
        col("together"), col("count") / vocabulary.agg(F.sum("count")).scalar()
    )
    return joined.select(side, "word", "lemma", score.alias(f"{side}_fit")).filter(
        f"{side}_fit > 0"
    )


def _tokenise_with_context(rows: DataFrame) -> DataFrame:
    """Return one row per `word`, with its position (`place`) and the words `before` and `after`."""
    trigrams = arrays_zip(
        array_prepend("words", _EDGE_OF_TEXT).alias("before"),
        col("words").alias("word"),
        F.slice(array_append("words", _EDGE_OF_TEXT), 2, size("words")).alias("after"),
    )
    tokens = rows.select("_row", posexplode(trigrams).alias("place", "token"))
    return tokens.select("_row", "place", "token.*").filter(col("word").isNotNull())


def _build_lemma_candidates(vocabulary: DataFrame) -> DataFrame:
    """Return (word, lemma, prior, lemma_count) candidates for words that may be inflected."""
    stems = array(
        *(
            regexp_replace("word", pattern, replacement)
            for pattern, replacement in INFLECTIONS
        )
    )
    inflected = stage(
        vocabulary.select("word", "count", posexplode(stems).alias("rule", "lemma"))
        .filter((col("lemma") != col("word")) & (length("lemma") >= MIN_TERM_LENGTH))
        .join(vocabulary.toDF("lemma", "lemma_count"), "lemma", "left")
    )
    # There is one row per rule in `INFLECTIONS`, so this is always small enough to broadcast.
    rule_rates = (
        inflected.filter(col("lemma_count").isNotNull())
        .groupBy("rule")
        .agg((F.sum("count") / F.sum(col("count") + col("lemma_count"))).alias("rate"))
    )
    family_counts = inflected.groupBy("lemma").agg(F.sum("count").alias("family_count"))
    # A stem observed on its own is much stronger evidence than one only implied by other forms.
    evidence = zero_if_null("lemma_count") + (
        col("family_count") - col("count")
    ) / length("lemma")
    stem_candidates = (
        inflected.join(broadcast(rule_rates), "rule")
        .join(family_counts, "lemma")
        .withColumn("prior", evidence * col("rate"))
        .filter(col("prior") > 0)
    )
    identity_candidates = stem_candidates.select(
        "word", "word", col("count") * _OWN_WORD_ODDS, "count"
    )
    return (
        stem_candidates.select("word", "lemma", "prior", "lemma_count")
        .union(identity_candidates)
        .distinct()
    )


def _log_fit(pair_count: Column, neighbour_probability: Column) -> Column:
    """Compute the log lift of a neighbour next to a lemma, counting only the significant excess.

    The current occurrence is left out so that a word is not counted as evidence for itself.
    """
    self_count = (col("lemma") == col("word")).cast("int")
    expected = (zero_if_null("lemma_count") - self_count) * neighbour_probability + 1
    excess = (
        zero_if_null(pair_count)
        - self_count
        - expected
        - _CHANCE_DEVIATIONS * sqrt(expected)
    )
    return log1p(greatest(excess, lit(0)) / expected)
