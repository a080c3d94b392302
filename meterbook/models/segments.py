"""Client segmentation by service usage mix.

A client's profile is a feature vector holding each type's share of the client's usage rows.
"""

import json
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_min,
    coalesce,
    col,
    expr,
    get,
    lit,
    map_filter,
    map_values,
    sqrt,
    struct,
    transform,
    zip_with,
)

from meterbook.files import Folder
from meterbook.functions.arrays import array_literal, long_array
from meterbook.runtime import checkpoint, run_concurrently

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
KMEANS_RUNS = 3
# Distances between profiles below this threshold are floating-point error.
PROFILE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Segments:
    """Segmentation model holding each segment's centroid, as usage shares in ``type_ids`` order."""

    type_ids: list[int]
    means: list[list[float]]

    def save(self, spark: SparkSession, folder: str) -> None:
        Folder(spark, folder).create("segments.json", json.dumps(vars(self)).encode())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Segments":
        return cls(**json.loads(Folder(spark, folder).read_text("segments.json")))

    def place(self, usages: DataFrame) -> DataFrame:
        """Assign each client to the segment with the nearest centroid. Supports unseen clients and types."""
        return self.describe(
            _with_nearest_centroid(
                _with_profile(_compute_usage_mix(usages), self.type_ids), self.means
            )
        )

    def describe(self, assignments: DataFrame) -> DataFrame:
        """Return each client's assigned ``segment`` and its Euclidean ``distance`` from the centroid."""
        centroid = get(array_literal(self.means, "array<array<double>>"), "segment")
        known_types = long_array(self.type_ids)
        unseen_shares = map_values(
            map_filter(
                "shares", lambda type_id, _: ~array_contains(known_types, type_id)
            )
        )
        distance = sqrt(_squared_distance(centroid) + _sum_of_squares(unseen_shares))
        return assignments.select(
            "client_id",
            "usage_count",
            "main_type_id",
            "segment",
            distance.alias("distance"),
        )


def segment_clients(
    usages: DataFrame, num_segments: int = 6
) -> tuple[DataFrame, Segments]:
    """Cluster clients with k-means and return the assignments and the model.

    There are fewer than ``num_segments`` segments only if there are too few distinct profiles.
    """
    usage_mix = checkpoint(_compute_usage_mix(usages))
    type_ids = sorted(
        type_id
        for (type_id,) in usage_mix.selectExpr("explode(map_keys(shares))")
        .distinct()
        .collect()
    )
    profiles = checkpoint(_with_profile(usage_mix, type_ids))
    centroids = _fit_kmeans(profiles, num_segments) if type_ids else []
    mean_profile = Summarizer.mean(array_to_vector("profile")).alias("mean")
    farthest_profile = F.max(struct("gap", "profile")).alias("edge")
    while True:
        assignments = _with_nearest_centroid(profiles, centroids)
        segment_stats = (
            assignments.groupBy("segment").agg(mean_profile, farthest_profile).collect()
        )
        means = [segment.mean.toArray().tolist() for segment in sorted(segment_stats)]
        max_distance, outlier = max(
            (segment.edge for segment in segment_stats), default=(0, None)
        )
        if len(means) < num_segments and max_distance > PROFILE_TOLERANCE:
            # K-means left a cluster empty: reseed it with the profile farthest from its centroid.
            centroids = [*means, outlier]
        elif len(means) < len(centroids):
            centroids = means
        else:
            segments = Segments(type_ids, means)
            return segments.describe(assignments), segments


def _compute_usage_mix(usages: DataFrame) -> DataFrame:
    clients = (
        usages.groupBy("client_id", "type_id")
        .agg(expr("count(*) AS uses"))
        .groupBy("client_id")
        .agg(
            expr("sum(uses) AS usage_count"),
            expr("min(struct(-uses, type_id)).type_id AS main_type_id"),
            expr("map_from_entries(collect_list(struct(type_id, uses))) AS shares"),
        )
    )
    return clients.withColumn(
        "shares",
        expr("transform_values(shares, (type_id, uses) -> uses / usage_count)"),
    )


def _with_profile(usage_mix: DataFrame, type_ids: list[int]) -> DataFrame:
    shares = transform(
        long_array(type_ids), lambda type_id: coalesce(col("shares")[type_id], lit(0.0))
    )
    return usage_mix.withColumn("profile", shares)


def _fit_kmeans(profiles: DataFrame, num_segments: int) -> list[list[float]]:
    features = profiles.select(array_to_vector("profile").alias("features"))
    fit_tasks = [
        partial(KMeans(k=num_segments, maxIter=100, seed=seed).fit, features)
        for seed in range(KMEANS_RUNS)
    ]
    best_model = min(
        run_concurrently(profiles.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _with_nearest_centroid(
    profiles: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    """Add the index of the nearest centroid as ``segment`` and the distance to it as ``gap``."""
    distances = transform(
        array_literal(centroids, "array<array<double>>"),
        lambda centroid, index: struct(
            sqrt(_squared_distance(centroid)).alias("gap"), index.alias("segment")
        ),
    )
    return profiles.withColumn("nearest", array_min(distances)).select(
        *profiles.columns, "nearest.*"
    )


def _squared_distance(centroid: Column) -> Column:
    return _sum_of_squares(
        zip_with("profile", centroid, lambda share, mean: share - mean)
    )


def _sum_of_squares(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x * x)
