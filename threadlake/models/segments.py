"""Segment members with k-means on their posts, replies, and reactions given and received."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    log1p,
    max_by,
    sqrt,
    when,
)

from threadlake.operators.activity import MEMBER_COUNT_COLUMNS
from threadlake.runtime.scratch import stage

NUM_SEGMENTS = 5


def assign_segments(
    member_counts: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 7
) -> DataFrame:
    """Return each member's log1p-transformed `MEMBER_COUNT_COLUMNS` and assigned `segment`.

    There are fewer than `num_segments` segments only if there are fewer distinct points.
    """
    log_counts = (log1p(name).alias(name) for name in MEMBER_COUNT_COLUMNS)
    points = stage(member_counts.select("user_id", *log_counts))
    k = points.select(*MEMBER_COUNT_COLUMNS).distinct().limit(num_segments).count()
    if k < 2:
        return points.withColumn("segment", lit(0))
    vectors = points.withColumn(
        "features", array_to_vector(array(*MEMBER_COUNT_COLUMNS))
    )
    model = KMeans(k=k, seed=seed, maxIter=100, tol=5e-3, predictionCol="segment").fit(
        vectors
    )
    return fill_empty_segments(stage(model.transform(vectors).drop("features")), k)


def fill_empty_segments(members: DataFrame, num_segments: int) -> DataFrame:
    """Fill each segment that k-means left empty with the point furthest from its own centroid."""
    non_empty_segments = {
        row.segment for row in members.select("segment").distinct().collect()
    }
    point = array(*MEMBER_COUNT_COLUMNS)
    for empty_segment in sorted(set(range(num_segments)) - non_empty_segments):
        furthest = (
            with_centroid_distances(members).agg(max_by(point, "distance")).first()[0]
        )
        segment = when(point == lit(furthest), empty_segment).otherwise(col("segment"))
        members = members.withColumn("segment", segment)
    return members


def compute_centroids(members: DataFrame) -> DataFrame:
    """Return the number of `members` and the centroid of each segment."""
    means = (avg(name).alias(f"mean_log_{name}") for name in MEMBER_COUNT_COLUMNS)
    return members.groupBy("segment").agg(count("*").alias("members"), *means)


def with_centroid_distances(members: DataFrame) -> DataFrame:
    """Add each member's Euclidean `distance` from their segment's centroid.

    There are only a few centroids, so they are broadcast.
    """
    squared_diffs = [
        (col(name) - col(f"mean_log_{name}")) ** 2 for name in MEMBER_COUNT_COLUMNS
    ]
    with_centroids = members.join(broadcast(compute_centroids(members)), "segment")
    return with_centroids.select(
        *members.columns, sqrt(sum(squared_diffs)).alias("distance")
    )
