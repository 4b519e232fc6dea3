"""Detect and remove exact and near-duplicate paragraphs using MinHash LSH.

Paragraph similarity misses a duplicated passage that is embedded in a longer paragraph or spans
several short ones. The text left after paragraph deduplication is therefore also searched for long
shared word sequences.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.llm.banding import tune_banding
from fleetsift.llm.corpus import text_digest, id_sort_key, text_or_empty
from fleetsift.llm.kernels.sketches import minhash
from fleetsift.llm.passages import find_shared_passages, apply_cuts
from fleetsift.llm.similarity import SimilarityConfig, cluster_texts
from fleetsift.operators.joins import lookup, split_by_candidate_keys
from fleetsift.storage.folders import materialize, working_tables

# Shorter paragraphs, such as headings, greetings and license lines, repeat legitimately.
MIN_WORDS = 20

# A shared sequence of this many words is a duplicate regardless of paragraph boundaries.
PASSAGE_WORDS = 50


def paragraph_similarity_config(
    shingle_words: int = 5,
    threshold: float = 0.75,
    max_miss_rate: float = 1e-4,
    max_bands: int = 20,
) -> SimilarityConfig:
    """Build a config that matches paragraphs with shingle Jaccard similarity >= ``threshold``.

    The defaults give 17 LSH bands of 3 rows. The false negative rate is then ``max_miss_rate`` for
    pairs exactly at the threshold, one in a million at 0.82, and zero for exact duplicates.
    """
    banding = tune_banding(threshold, max_miss_rate, max_bands)
    return SimilarityConfig(shingle_words, threshold, banding, minhash)


def find_repeated_paragraphs(
    docs: DataFrame,
    similarity: SimilarityConfig = paragraph_similarity_config(),
    min_words: int = MIN_WORDS,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Report the duplicate paragraphs and passages in every row, with the deduplicated text.

    Returns ``doc_id, n_paragraphs, n_repeated, removed, n_passages, cuts, removed_chars, text``.

    Each line of a text is a paragraph. Paragraphs with at least ``min_words`` words are clustered
    into the connected components of their verified matches. Each cluster keeps its first
    occurrence, ordered by ``doc_id`` (nulls last) and then by position in the text. ``n_repeated``
    counts the paragraphs whose cluster occurs more than once. ``removed`` lists each dropped
    paragraph's zero-based ``position`` and ``kept_in``, the id of the document that retains the
    first occurrence.

    In the remaining lines, a sequence of ``passage_words`` words shared by several documents is
    kept only in the first. ``n_passages`` counts the spans covered by such sequences, whether kept
    or removed. ``cuts`` lists the removed spans as byte ranges ``[start, end)`` in the remaining
    lines, also with ``kept_in``. ``text`` is the result of both steps, and ``removed_chars`` is the
    number of characters removed.

    Null texts stay null and, like empty texts, have no paragraphs. Rows with the same id and text
    are treated as one document and get the same result. Texts that share an id are ordered by
    digest. Long paragraphs are not truncated, other columns are ignored, and empty input gives an
    empty result.
    """
    deduplicated_docs = _deduplicate_paragraphs(
        docs.select("doc_id", "text"), similarity, min_words, passage_words
    )
    cuts = F.transform(
        "cuts",
        lambda cut: cut.withField("kept_in", cut["keeper"]["doc_id"]["id"]).dropFields(
            "keeper"
        ),
    )
    return deduplicated_docs.select(
        "doc.doc_id",
        "n_paragraphs",
        F.coalesce("n_repeated", F.lit(0)).alias("n_repeated"),
        F.coalesce("removed", F.array()).alias("removed"),
        F.coalesce("n_passages", F.lit(0)).alias("n_passages"),
        F.coalesce(cuts, F.array()).alias("cuts"),
        (F.col("n_chars") - F.length(text_or_empty())).alias("removed_chars"),
        "text",
    )


def remove_repeated_paragraphs(
    docs: DataFrame,
    similarity: SimilarityConfig = paragraph_similarity_config(),
    min_words: int = MIN_WORDS,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Return all rows and columns, with ``text`` deduplicated as in ``find_repeated_paragraphs``."""
    updated_doc = F.col("doc").withField("text", F.col("text")).alias("doc")
    return (
        _deduplicate_paragraphs(docs, similarity, min_words, passage_words)
        .select(updated_doc)
        .select("doc.*")
    )


def _deduplicate_paragraphs(
    docs: DataFrame, similarity: SimilarityConfig, min_words: int, passage_words: int
) -> DataFrame:
    """Return each row as ``doc`` (text cleared), with removal details and deduplicated ``text``."""
    remaining = _join_removals(docs, similarity, min_words).select(
        F.col("doc").withField("text", F.lit("")).alias("doc"),
        F.monotonically_increasing_id().alias("row"),
        "document",
        F.length(text_or_empty("doc.text")).cast("bigint").alias("n_chars"),
        F.size(F.array_remove(_split_paragraphs("doc.text"), ""))
        .cast("bigint")
        .alias("n_paragraphs"),
        "n_repeated",
        "removed",
        _text_after_removals().alias("text"),
    )
    with working_tables(docs.sparkSession, "paragraphs"):
        remaining = materialize(remaining, "remaining-paragraphs")
    passages = find_shared_passages(
        remaining.select("row", "document", "text"), passage_words
    )
    text = apply_cuts(F.col("text"), F.col("cuts"))
    candidate_docs, unmatched_docs = split_by_candidate_keys(
        remaining, passages, ["row"]
    )
    updated_docs = candidate_docs.join(passages, "row", "left").withColumn("text", text)
    return updated_docs.unionByName(unmatched_docs, allowMissingColumns=True)


def _split_paragraphs(column: str) -> Column:
    return F.split(text_or_empty(column), "\n")


def _document_key() -> Column:
    return F.struct(id_sort_key().alias("doc_id"), text_digest()).alias("document")


def _join_removals(
    docs: DataFrame, similarity: SimilarityConfig, min_words: int
) -> DataFrame:
    keyed_docs = docs.select(F.struct("*").alias("doc"), _document_key())
    return lookup(
        keyed_docs, _find_removals(docs, similarity, min_words), ["document"], "left"
    )


def _find_removals(
    docs: DataFrame, similarity: SimilarityConfig, min_words: int
) -> DataFrame:
    min_words_regex = (
        rf"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){{{max(min_words, 1)}}}"
    )
    paragraphs = (
        docs.select(_document_key(), _split_paragraphs("text").alias("paragraphs"))
        .select("document", F.posexplode("paragraphs").alias("position", "text"))
        .filter(F.col("text").rlike(min_words_regex))
    )
    clusters = cluster_texts(paragraphs, similarity)
    with working_tables(docs.sparkSession, "paragraphs") as store:
        occurrences = paragraphs.select(
            text_digest(), "document", "position"
        ).distinct()
        occurrences = store(
            lookup(occurrences, clusters, ["digest"]).drop("digest", "n_shingles")
        )
        occurrence_key = F.struct("document", "position")
        first_occurrences = occurrences.groupBy("cluster").agg(
            F.min(occurrence_key).alias("first"), F.count("*").alias("n")
        )
        removal = F.struct(
            "position", F.col("first.document.doc_id.id").alias("kept_in")
        )
        removals = (
            lookup(occurrences, first_occurrences.filter(F.col("n") > 1), ["cluster"])
            .groupBy("document")
            .agg(
                F.count("*").alias("n_repeated"),
                F.collect_list(F.when(occurrence_key != F.col("first"), removal)).alias(
                    "removed"
                ),
            )
        )
        return materialize(
            removals.withColumn("removed", F.sort_array("removed")), "paragraphs"
        )


def _text_after_removals() -> Column:
    """Drop the removed paragraphs from the text, merging two maps to keep the cost linear."""
    paragraphs = _split_paragraphs("doc.text")
    by_position = F.map_from_arrays(
        F.sequence(F.lit(0), F.size(paragraphs) - 1), paragraphs
    )
    removed = F.map_from_arrays("removed.position", "removed.position")
    retained = F.map_zip_with(
        by_position,
        removed,
        lambda _, text, removed_pos: F.when(removed_pos.isNull(), text),
    )
    unchanged_text = F.when(
        F.coalesce(F.array_size("removed"), F.lit(0)) == 0, F.col("doc.text")
    )
    return unchanged_text.otherwise(F.array_join(F.map_values(retained), "\n"))
