"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage returns empty output for empty
input, processes long texts without truncation, accepts null ids, and passes other columns through
regardless of their names.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsift.llm.decontamination import drop_contaminated
from fleetsift.llm.mixing import mix_documents, build_inventory
from fleetsift.llm.near_dedup import drop_near_duplicates
from fleetsift.llm.quality import drop_low_quality, learn_quality_rules
from fleetsift.llm.queries import compute_mix_targets, read_table
from fleetsift.llm.suffix_dedup import remove_repeated_spans
from fleetsift.session import session_builder
from fleetsift.storage.folders import materialize, working_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base quality rules or the rules learned from the labels.

    Null and empty texts are rejected as too short. Duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Null ids sort last, and identical rows collapse to one. Null and empty texts are not clustered
    and are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte span that occurs more than once, and recompute ``n_chars``.

    All rows are kept, even if their text ends up empty, as it does for duplicate rows. Null texts
    remain null.
    """
    deduped_df = remove_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per time a document is sampled into the mix, numbered by ``mix_epoch``.

    Null and empty texts are never sampled, a null source counts as its own source, and duplicate
    rows are sampled identically.
    """
    inventory = build_inventory(docs)
    return mix_documents(inventory, compute_mix_targets(inventory))


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", keep_one_of_each),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = PIPELINE_STAGES
    with working_tables(spark, "pipeline") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), "training-mix")


def main() -> None:
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(session_builder("corpus-pipeline").getOrCreate(), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
