"""Topic modelling with `MixtureModel`. A document is a row with a non-empty `terms` array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count_if,
    desc,
    posexplode_outer,
    size,
)

from threadlake.models.mixtures import MixtureModel, fit_mixture
from threadlake.operators.lexicon import Lexicon
from threadlake.operators.ranking import top_n_per_group
from threadlake.runtime.scratch import stage

NUM_TOPICS = 10
TERMS_PER_TOPIC = 10


def build_documents(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace each row's cleaned `text` with its `terms`, dropping rows that have none."""
    return stage(lexicon.with_terms(texts)).filter(size("terms") > 0)


def fit_topics(documents: DataFrame, num_topics: int = NUM_TOPICS) -> MixtureModel:
    """Fit `num_topics` topics to all documents, each a probability distribution over terms."""
    return fit_mixture(documents, "terms", num_topics)


def get_top_terms(model_table: DataFrame, limit: int = TERMS_PER_TOPIC) -> DataFrame:
    """Return the most probable terms per topic of a saved model, with probabilities as `weight`."""
    terms = model_table.toDF("topic", "term", "weight")
    top_terms = top_n_per_group(terms, "topic", limit, [desc("weight"), "term"])
    return top_terms.select("topic", "rank", "term", "weight")


def compute_topic_shares(
    documents: DataFrame, model: MixtureModel, *group_cols: str
) -> DataFrame:
    """Aggregate topic proportions by `group_cols` and topic.

    `messages` counts the documents in which the topic is dominant, and `share` is its mean
    proportion over all documents in the group.
    """
    dominant_topic = (array_position("blend", array_max("blend")) - 1).alias("leading")
    return (
        model.blend(documents.select(*group_cols, "terms"), "terms")
        .select(*group_cols, "blend", dominant_topic)
        .select(
            *group_cols, "leading", posexplode_outer("blend").alias("topic", "part")
        )
        .groupBy(*group_cols, "topic")
        .agg(
            count_if(col("topic") == col("leading")).alias("messages"),
            avg("part").alias("share"),
        )
    )
