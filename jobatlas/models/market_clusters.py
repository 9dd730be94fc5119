"""Cluster places with similar job markets, so that job seekers can find alternatives to a city."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.places import is_known_place
from jobatlas.reports.cities import jobs_per_place
from jobatlas.sources.folders import materialize

SHARES = ("remote_share", "contract_share", "data_share")
MAX_STARTS = 20


def market_profiles(jobs: DataFrame, min_jobs: int = 5) -> DataFrame:
    """Compute the shares of remote, contract and data postings for each place with at least `min_jobs` postings."""
    predicates = (
        F.col("remote") == "true",
        F.col("employment_type") == "contract",
        F.col("job_title").contains("data"),
    )
    shares = (
        (F.count_if(predicate) / F.count("*")).alias(name)
        for name, predicate in zip(SHARES, predicates)
    )
    return jobs_per_place(jobs.filter(is_known_place()), *shares).filter(
        F.col("num_of_jobs") >= min_jobs
    )


def cluster_city_markets(jobs: DataFrame, k: int = 4, min_jobs: int = 5) -> DataFrame:
    """Assign each market profile a k-means `cluster`, capping `k` at the number of distinct profiles."""
    profiles = market_profiles(jobs, min_jobs)
    features_df = materialize(profiles).withColumn(
        "features", array_to_vector(F.array(*SHARES))
    )
    num_clusters = features_df.select(*SHARES).distinct().limit(k).count()
    if num_clusters < 2:
        return features_df.select(*profiles.columns, F.lit(0).alias("cluster"))
    estimator = KMeans(k=num_clusters, maxIter=200, tol=1e-3, predictionCol="cluster")
    # An initialization occasionally leaves a cluster empty; retry with the next seed.
    candidates = (
        estimator.setSeed(seed).fit(features_df) for seed in range(MAX_STARTS)
    )
    model = next(
        (candidate for candidate in candidates if all(candidate.summary.clusterSizes)),
        None,
    )
    if model is None:
        raise RuntimeError(
            f"None of {MAX_STARTS} starts filled all {num_clusters} clusters; ask for fewer."
        )
    return model.transform(features_df).drop("features")
