"""Entry points that run each operator with production settings on a directory of Parquet tables."""

from datetime import UTC, datetime
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.llm import mixing, warc
from fleetsift.llm.corpus import text_or_empty, word_count
from fleetsift.llm.decontamination import detect_contamination
from fleetsift.llm.language_model import score_texts, train_language_model
from fleetsift.llm.license_scan import scan_licenses
from fleetsift.llm.near_dedup import near_duplicates
from fleetsift.llm.paragraph_dedup import find_repeated_paragraphs
from fleetsift.llm.quality import evaluate_quality, learn_quality_rules
from fleetsift.llm.suffix_dedup import repeated_spans
from fleetsift.llm.token_flow import Source, compute_capped_targets
from fleetsift.llm.url_filter import (
    ALLOW,
    BLOCK,
    build_keyword_blocklist,
    evaluate_urls,
)
from fleetsift.schema import create_literal_df
from fleetsift.storage.folders import materialize, create_scratch_folder

# Weights assigned round-robin to sources in name order, and the mix size relative to the corpus.
MIX_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def compute_mix_targets(inventory: mixing.TokenInventory) -> dict[Source, float]:
    sizes = inventory.source_sizes
    total = MIX_SCALE * sum(inventory.pattern_sizes.values())
    return compute_capped_targets(
        sizes, dict(zip(sizes, cycle(MIX_WEIGHTS))), total, mixing.MAX_EPOCHS
    )


def paragraph_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's duplicate paragraphs and passages, removals and retained-text hash."""
    n_repeated = F.col("n_repeated") + F.col("n_passages")
    return find_repeated_paragraphs(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_paragraphs",
        n_repeated.alias("n_repeated"),
        (F.size("removed") + F.size("cuts")).cast("bigint").alias("n_removed"),
        "removed_chars",
        F.col("removed.position").alias("removed_positions"),
        F.concat("removed.kept_in", "cuts.kept_in").alias("kept_in"),
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    docs = read_table(spark, sf_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    inventory = mixing.build_inventory(doc_sizes, size=F.col("size"))
    targets = compute_mix_targets(inventory)
    sources = [
        (name, size, targets[name]) for name, size in inventory.source_sizes.items()
    ]
    schema = {"source": "string", "source_size": "bigint", "target": "double"}
    sources = create_literal_df(spark, schema, sources)
    copies = F.size("credits").cast("bigint")
    return (
        mixing.allocate_documents(inventory, targets)
        .join(
            F.broadcast(sources),
            F.col("doc.source").cast("string").eqNullSafe(F.col("source")),
        )
        .withColumns({"taken": copies * F.col("size"), "copies": copies})
        .select(
            "doc.doc_id", "size", "source_size", "target", "taken", "source", "copies"
        )
    )


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical copy."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn quality rules from the labels and return each document's statistics and result."""
    docs = read_table(spark, sf_dir, "documents")
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluate_quality(docs, rules).select(
        "doc_id", *stat_columns, "base_failed", "kept", "rule"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document, holding out 10% of them and all null ids from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = F.crc32(text_or_empty("doc_id").cast("binary")) % 10 == 0
    model = train_language_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a hash of the matching item ids."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    joined_item_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(joined_item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each page against ``URL_RULES`` and a domain blocklist built from the corpus."""
    pages = read_table(spark, sf_dir, "pages")
    rules = create_literal_df(
        spark, dict.fromkeys(["host", "path", "verdict"], "string"), URL_RULES
    )
    return evaluate_urls(pages, rules, build_keyword_blocklist(pages))


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in long repeated substrings and hash the remaining bytes."""
    return repeated_spans(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, read it back and summarize each record."""
    archive_dir = create_scratch_folder(spark, "archive")
    warc.write_archive(
        read_table(spark, sf_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    payload_summary = F.struct(
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    records = warc.read_archive(spark, archive_dir).withColumn(
        "payload", payload_summary
    )
    resolved = warc.resolve_revisits(materialize(records, "records"))
    return resolved.select("page_id", "payload.*", "record_type", "refers_to")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licenses and its first notice's word offset and containment score."""
    first_notice = F.get("notices", 0)
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        F.size("notices").cast("bigint").alias("n_notices"),
        F.array_join("licenses", ",").alias("licenses"),
        first_notice["start"].alias("first_word"),
        first_notice["containment"].alias("containment"),
    )
