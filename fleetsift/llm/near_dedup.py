"""Detect and remove near-duplicate documents using fast similarity sketching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.llm.banding import tune_banding
from fleetsift.llm.corpus import text_digest, id_sort_key
from fleetsift.llm.kernels.sketches import fast_similarity_sketch
from fleetsift.llm.similarity import SimilarityConfig, cluster_texts
from fleetsift.operators.dedupe import first_per_key
from fleetsift.operators.joins import lookup
from fleetsift.storage.folders import materialize


def document_similarity_config(
    shingle_words: int = 5,
    threshold: float = 0.75,
    max_miss_rate: float = 1e-7,
    max_bands: int = 64,
) -> SimilarityConfig:
    """Build a config that matches documents with shingle Jaccard similarity >= ``threshold``.

    The defaults give 60 LSH bands of 5 rows. The false negative rate for pairs exactly at the
    threshold is then about ``max_miss_rate``.
    """
    banding = tune_banding(threshold, max_miss_rate, max_bands)
    return SimilarityConfig(shingle_words, threshold, banding, fast_similarity_sketch)


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = document_similarity_config()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, kept`` for every row.

    Texts are split on ASCII whitespace, with only A to Z lowercased. Every candidate pair is
    verified against the full sets of 64-bit shingle hashes. ``component_id`` is the minimum
    ``doc_id`` in the row's connected component, and ``kept`` is true if that is the row's own id.

    Null, empty and blank texts have no shingles and match nothing. Duplicate rows get the same
    result. Null ids sort last and compare equal to each other. Long texts are not truncated, other
    columns are ignored, and empty input gives an empty result.
    """
    component_id = F.when(F.col("cluster").isNull(), F.col("doc_id")).otherwise(
        F.col("first.id")
    )
    members = _build_cluster_members(docs, similarity)
    return lookup(
        members, _select_representatives(members).drop("digest"), ["cluster"], "left"
    ).select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = document_similarity_config()
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` component, plus all null, empty or blank texts.

    The row with the minimum ``doc_id`` is kept. Ties are broken by row content, and identical rows
    are deduplicated to one.
    """
    members = _build_cluster_members(docs, similarity)
    representatives = _select_representatives(members).select("digest")
    keyed_docs = docs.select(F.struct("*").alias("doc"), text_digest())
    sort_keys = id_sort_key("doc.doc_id"), F.xxhash64(F.col("doc").cast("string"))
    deduplicated_docs = first_per_key(keyed_docs, ["digest"], *sort_keys).join(
        representatives, "digest", "semi"
    )
    blank_docs = docs.filter(
        F.col("text").isNull() | ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    return deduplicated_docs.select("doc.*").union(blank_docs)


def _build_cluster_members(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    clusters = cluster_texts(docs, similarity)
    members = lookup(docs.select("doc_id", text_digest()), clusters, ["digest"], "left")
    return materialize(members, "near-duplicates")


def _select_representatives(members: DataFrame) -> DataFrame:
    """Return each cluster's minimum id as ``first``, with the ``digest`` of that document's text."""
    representative = F.min(F.struct(id_sort_key().alias("first"), "digest")).alias(
        "keeper"
    )
    clustered = members.filter(F.col("cluster").isNotNull())
    return (
        clustered.groupBy("cluster").agg(representative).select("cluster", "keeper.*")
    )
