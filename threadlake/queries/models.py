"""Queries that train models on a full export."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from threadlake.models import topics
from threadlake.models.forecast import forecast_daily_series
from threadlake.models.lemmas import lemmatise
from threadlake.models.mixtures import MixtureModel
from threadlake.operators.activity import build_daily_series
from threadlake.operators.messages import with_month
from threadlake.plans import training
from threadlake.queries.workspace import load_lexicon, read_root_messages
from threadlake.runtime.scratch import new_scratch_path
from threadlake.schemas import SLICE_KEY
from threadlake.sources.export import Export

# Train/test cutoff: the reply model is trained on earlier messages and evaluated on the rest.
TRAINING_ENDS_AT = datetime(2022, 1, 1, tzinfo=UTC)


def message_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a ten-topic model on root messages and return each topic's top ten terms."""
    model = training.train_topics(
        _load_documents(Export(spark, folder)), new_scratch_path(spark, "topics")
    )
    return topics.get_top_terms(model)


def topic_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the topic model and return each topic's message count and share per channel and month."""
    documents = _load_documents(Export(spark, folder))
    model = training.train_topics(documents, new_scratch_path(spark, "topics"))
    return topics.compute_topic_shares(
        documents, MixtureModel.from_table(model), *SLICE_KEY
    )


def contextual_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """Lemmatise each root message using a language model trained on the messages."""
    export = Export(spark, folder)
    texts = read_root_messages(export).select("channel_name", "ts", "text")
    return lemmatise(texts, export.table("stop_words"))


def reply_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the reply probability of each root message from `TRAINING_ENDS_AT` onwards."""
    records = Export(spark, folder).records
    return training.train_reply_model(
        records, TRAINING_ENDS_AT, new_scratch_path(spark, "reply_model")
    )


def emoji_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten unused emojis per user and flag whether they include the held-out emoji."""
    records = Export(spark, folder).records
    return training.train_emoji_suggestions(
        records, new_scratch_path(spark, "emoji_suggestions")
    )


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster active users into five segments by posts, replies, reactions given and received."""
    return training.train_segments(
        Export(spark, folder).records, new_scratch_path(spark, "segments")
    )


def channel_activity_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each channel's daily message count for the two weeks after its last message."""
    return forecast_daily_series(build_daily_series(Export(spark, folder).records))


def _load_documents(export: Export) -> DataFrame:
    texts = with_month(read_root_messages(export)).select(*SLICE_KEY, "text")
    return topics.build_documents(texts, load_lexicon(export))
