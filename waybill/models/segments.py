"""Cluster warehouses by transit time, failure rate and shipment weight."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.dates import transit_days
from waybill.functions.statuses import is_failed
from waybill.sources.scratch import materialize

FEATURES = ("avg_days", "failed_share", "avg_log_weight")
_SEEDS = range(20)


def warehouse_features(gold: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each warehouse in ``warehouses``, dropping those with a null feature."""
    features = gold.groupBy("warehouse_id").agg(
        F.avg(transit_days()).alias("avg_days"),
        F.avg(is_failed().cast("int")).alias("failed_share"),
        # Sum as decimals so that warehouses with equal weights get equal means regardless of row order.
        (F.sum(F.log("weight").cast("decimal(18,14)")) / F.count("weight"))
        .cast("double")
        .alias("avg_log_weight"),
    )
    return features.join(
        warehouses.select("warehouse_id").distinct(), "warehouse_id"
    ).dropna()


def assign_segments(features: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add ``segment``: the k-means cluster of the standardised features, numbered by ascending transit time."""
    features = materialize(features, "warehouse-features")
    feature_vector, n_distinct = _standardise_features(features)
    n_clusters = min(n_clusters, n_distinct)
    if n_clusters < 2:
        return features.withColumn("segment", F.lit(1))
    vectorised = features.withColumn("features", feature_vector)
    model = _fit_kmeans(vectorised, n_clusters)
    centres = [tuple(centre) for centre in model.clusterCenters()]
    segments = F.lit([sorted(centres).index(centre) + 1 for centre in centres])
    return model.transform(vectorised).select(
        *features.columns, F.get(segments, "prediction").alias("segment")
    )


def _standardise_features(features: DataFrame) -> tuple[Column, int]:
    """Return a vector column of z-scored features and the number of distinct vectors."""
    stats = (
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURES
    )
    n_distinct, *stats = features.agg(F.count_distinct(*FEATURES), *stats).first()
    scaled = (
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURES, stats)
    )
    return array_to_vector(F.array(*scaled)), n_distinct


def _fit_kmeans(df: DataFrame, n_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with the next seed if any cluster is empty."""
    for seed in _SEEDS:
        model = KMeans(
            k=n_clusters, seed=seed, initSteps=n_clusters, maxIter=1_000, tol=1e-9
        ).fit(df)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model
    raise RuntimeError(
        f"found no {n_clusters} non-empty groups in {len(_SEEDS)} starts"
    )
