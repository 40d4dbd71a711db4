"""Cluster insurers into peer groups by asset allocation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from filingmart.reports.companies import COMPANY_KEY, filter_valid_company_months
from filingmart.runtime.parallel import map_concurrently
from filingmart.runtime.scratch import materialize_with_metrics
from filingmart.sources.stored import read_sectors
from filingmart.sources.warehouse import Warehouse

PEER_CENTROIDS_TABLE = "model_peer_mixes"

# Account codes for cash, bonds, shares, loans, property, non-operating assets and separate accounts.
INVESTMENT_CODES = ("A.1.1", "A.1.2", "A.1.3", "A.1.4", "A.1.5", "A.2", "A.3")

# k-means can waste a cluster on a few misfiled months, so fit with several seeds and keep the lowest-cost model.
_KMEANS_SEEDS = (1, 2, 3)


def compute_asset_allocations(finance: DataFrame) -> DataFrame:
    """Compute the ``invested`` total and ``mix`` (each investment account's share) per company and month."""
    investments_df = filter_valid_company_months(finance).filter(
        (col("amount") > 0) & col("account_code").isin(*INVESTMENT_CODES)
    )
    shares_sql = ", ".join(
        f"sum(if(account_code = '{code}', amount, 0)) / sum(amount)"
        for code in INVESTMENT_CODES
    )
    return investments_df.groupBy(*COMPANY_KEY, "ym").agg(
        F.sum("amount").alias("invested"), expr(f"array({shares_sql}) AS mix")
    )


def assign_peer_groups(
    warehouse: Warehouse, allocations: DataFrame, n_clusters: int = 5
) -> DataFrame:
    """Replace ``mix`` with its ``peer_group`` and Euclidean ``distance`` to the centroid, and save the centroids."""
    allocations, metrics = materialize_with_metrics(allocations, size=count("*"))
    clustered_df = (
        _cluster_allocations(allocations, n_clusters)
        if metrics["size"]
        else allocations.withColumn("peer_group", lit(0))
    )
    account_indices = range(len(INVESTMENT_CODES))
    centroids_df = clustered_df.groupBy("peer_group").agg(
        count("*").alias("members"),
        expr(
            f"array({', '.join(f'avg(mix[{i}])' for i in account_indices)}) AS mean_mix"
        ),
    )
    saved_centroids_df = (
        warehouse.table(PEER_CENTROIDS_TABLE).replace(centroids_df).read()
    )
    squared_distance_sql = " + ".join(
        f"pow(mix[{i}] - mean_mix[{i}], 2)" for i in account_indices
    )
    return clustered_df.join(
        broadcast(saved_centroids_df), "peer_group", "left"
    ).selectExpr(
        *allocations.drop("mix").columns,
        "peer_group",
        f"sqrt({squared_distance_sql}) AS distance",
    )


def insurer_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the company-months of both sectors into five peer groups by asset allocation."""
    return assign_peer_groups(
        Warehouse.fresh(spark),
        compute_asset_allocations(read_sectors(spark, data_dir, "finance")),
    )


def _cluster_allocations(allocations: DataFrame, n_clusters: int) -> DataFrame:
    features_df = allocations.withColumn("features", array_to_vector("mix"))
    estimators = {
        seed: KMeans(k=n_clusters, seed=seed, tol=1e-3, predictionCol="peer_group")
        for seed in _KMEANS_SEEDS
    }
    models = map_concurrently(
        allocations.sparkSession,
        estimators,
        lambda seed: estimators[seed].fit(features_df),
    )
    return min(models.values(), key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
