"""Plan patch rollouts from the software inventory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.models.kmeans import cluster_sets
from fleetsift.operators.joins import lookup, get_shuffle_parallelism
from fleetsift.schema import create_literal_df
from fleetsift.storage.folders import materialize

PILOT_RING_SCHEMA = {
    "pick_no": "bigint",
    "endpoint_id": "bigint",
    "gain": "bigint",
    "new_products": "bigint",
    "covered_share": "double",
}
PROFILE_CLUSTERS_SCHEMA = {
    "endpoint_id": "bigint",
    "products": "bigint",
    "cluster_id": "bigint",
    "cluster_size": "bigint",
}

# Broadcast the covered products up to this count; above it, fall back to a shuffle join.
MAX_BROADCAST_PRODUCTS = 100_000


def _distinct_installations(installations: DataFrame) -> DataFrame:
    return installations.select("endpoint_id", "product_id").dropna().distinct()


def select_pilot_ring(
    installations: DataFrame, endpoints: DataFrame, size: int = 20
) -> DataFrame:
    """Select pilot endpoints for patch testing that together cover most of the fleet's software.

    Uses greedy weighted set cover: each product is weighted by its installation count, and each
    iteration selects the endpoint with the largest marginal gain. An iteration takes one pass over
    the data and collects a single row.
    """
    current_installs = lookup(
        _distinct_installations(installations), endpoints, ["endpoint_id"], "left_semi"
    )
    weights = current_installs.groupBy("product_id").agg(F.count("*").alias("weight"))
    weighted = materialize(
        lookup(current_installs, weights, ["product_id"]), "installations"
    )
    # Partition by endpoint and cache so gains sum without a shuffle. Products are unique per endpoint.
    by_endpoint = weighted.repartition(
        get_shuffle_parallelism(installations.sparkSession), "endpoint_id"
    ).persist()
    total_weight = weighted.count()
    result_rows = []
    selected_ids = []
    covered_weight = 0
    n_covered_products = 0
    try:
        while len(result_rows) < size and covered_weight < total_weight:
            covered_products = by_endpoint.filter(
                F.col("endpoint_id").isin(selected_ids)
            ).select("product_id")
            if n_covered_products <= MAX_BROADCAST_PRODUCTS:
                covered_products = F.broadcast(covered_products)
            best = (
                by_endpoint.join(covered_products, "product_id", "left_anti")
                .groupBy("endpoint_id")
                .agg(F.sum("weight").alias("gain"), F.count("*").alias("new_products"))
                .orderBy(F.desc("gain"), "endpoint_id")
                .first()
            )
            selected_ids.append(best.endpoint_id)
            covered_weight += best.gain
            n_covered_products += best.new_products
            result_rows.append(
                (len(selected_ids), *best, covered_weight / total_weight)
            )
    finally:
        by_endpoint.unpersist()
    return create_literal_df(installations.sparkSession, PILOT_RING_SCHEMA, result_rows)


def cluster_software_profiles(
    installations: DataFrame, n_clusters: int = 8
) -> DataFrame:
    """Cluster endpoints by installed software using k-means.

    A cluster's ID is its lowest endpoint ID. All products are included, however rare, and
    endpoints with identical software are assigned to the same cluster.
    """
    profiles = (
        _distinct_installations(installations)
        .groupBy("endpoint_id")
        .agg(
            F.count("*").alias("products"), F.collect_list("product_id").alias("items")
        )
    )
    assignments = cluster_sets(profiles, n_clusters)
    cluster_stats = assignments.groupBy("cluster").agg(
        F.min("endpoint_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return assignments.join(F.broadcast(cluster_stats), "cluster").select(
        *PROFILE_CLUSTERS_SCHEMA
    )
