"""Behavioural segmentation of policyholders."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, lit, stddev_pop, struct

from claimlens.functions.numbers import log_scale
from claimlens.plans.analytics.premiums import policyholder_totals
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables

_FEATURE_COLUMNS = ("total_policies", "premiums_eur", "total_claims", "claimed_eur")


def customer_segments(
    tables: Tables, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster policyholders using k-means on standardised, log-scaled features.

    Segments are numbered from 1 in ascending order of their centroid's claimed amount.
    """
    policyholders = materialize(
        policyholder_totals(tables)
        .join(tables.customers, "customer_id", "left_semi")
        .select("customer_id", *_FEATURE_COLUMNS)
    )
    log_features = [log_scale(name) for name in _FEATURE_COLUMNS]
    count, *stats = policyholders.agg(
        F.count("*"),
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        ),
    ).first()
    if count == 0:
        return policyholders.withColumn("segment", lit(1).cast("bigint"))
    scaled_features = [
        (col - mean) / stddev if varies else lit(0.0)
        for col, (mean, stddev, varies) in zip(log_features, stats)
    ]

    # Training converges once no centroid moves by more than 0.01 standard deviations.
    # Use the row solver because the block solver fails with fewer distinct points than clusters.
    estimator = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01, solver="row")
    model = estimator.fit(
        policyholders.select(array_to_vector(array(*scaled_features)).alias("features"))
    )
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda centroid: centroid[::-1],
    )
    candidates = [
        struct(
            sum(
                F.pow(feature - coord, 2)
                for feature, coord in zip(scaled_features, centroid)
            ).alias("distance"),
            lit(segment_id).cast("bigint").alias("segment"),
        )
        for segment_id, centroid in enumerate(centroids, start=1)
    ]
    return policyholders.withColumn("segment", array_min(array(*candidates)).segment)
