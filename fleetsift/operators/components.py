"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.operators.joins import lookup
from fleetsift.storage.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edge list ``(node, neighbour)`` with its ``component``.

    The label is one of the component's nodes. Each iteration maps every node to the node with the
    lowest hash among itself and its neighbours, then drops the resulting self-loops. The graph
    shrinks by a constant factor regardless of its shape, so even a long chain takes a logarithmic
    number of iterations. Hashes vary by iteration but are deterministic across runs.
    """
    merge_mappings = []
    edges = edges.filter(F.col("node") != F.col("neighbour"))
    for iteration in count():
        edges = materialize(_symmetrize_edges(edges).distinct(), "edges")
        if edges.isEmpty():
            break
        merge_mappings.append(_choose_merge_targets(edges, iteration))
        edges = _contract_edges(edges, merge_mappings[-1])

    labels = edges.toDF("node", "component")
    for mapping in reversed(merge_mappings):
        target_labels = labels.withColumnRenamed("node", "destination")
        labels = lookup(mapping, target_labels, ["destination"], "left").select(
            "node", F.coalesce("component", "destination").alias("component")
        )
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _choose_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    node_candidate, neighbour_candidate = (
        F.struct(
            F.xxhash64(F.lit(iteration), node_col).alias("draw"),
            F.col(node_col).alias("destination"),
        )
        for node_col in ("node", "neighbour")
    )
    return edges.groupBy("node").agg(
        F.min(F.least(node_candidate, neighbour_candidate))["destination"].alias(
            "destination"
        )
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    edges = edges.filter(F.col("node") < F.col("neighbour"))
    for node_col in ("node", "neighbour"):
        joined = lookup(
            edges, merge_targets.withColumnRenamed("node", node_col), [node_col]
        )
        edges = joined.drop(node_col).withColumnRenamed("destination", node_col)
    return edges.filter(F.col("node") != F.col("neighbour"))
