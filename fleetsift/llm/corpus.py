"""Column expressions and joins shared by the operators.

Per-text results are keyed by the text's digest rather than by ``doc_id``, so duplicate texts are
processed only once and ids may be null or non-unique.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsift.operators.joins import lookup

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_digest(column: str = "text") -> Column:
    """Return the first 16 bytes of the text's SHA-256 as ``digest``, treating null as empty."""
    return F.unhex(F.substring(F.sha2(text_or_empty(column), 256), 1, 32)).alias(
        "digest"
    )


def word_count(column: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(column), F.lit(_WORD_PATTERN)).cast("bigint")


def join_on_digest(
    docs: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to results keyed by ``digest``.

    Each document's columns are nested in a ``doc`` struct to avoid column name collisions.
    """
    return lookup(
        docs.select(F.struct("*").alias("doc"), text_digest()),
        results_df,
        ["digest"],
        how,
    )


def id_sort_key(column: str = "doc_id") -> Column:
    """Return a sort key that orders ids ascending, with nulls last."""
    return F.struct(F.col(column).isNull().alias("is_null"), F.col(column).alias("id"))


def build_output_schema(df: DataFrame, column: str, added_ddl: str) -> str:
    """Build the DDL schema for a batch function that passes one column through and adds others."""
    return f"{df.select(column).schema.toNullable().toDDL()}, {added_ddl}"


def merge_overlapping_spans(
    spans_df: DataFrame, *aggregates: Column, keys: Sequence[str] = ("digest",)
) -> DataFrame:
    """Merge overlapping or adjacent ``start, end`` spans that have the same keys."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    return (
        spans_df.withColumn("opens", group_start)
        .withColumn("opened", F.max("opens").over(window))
        .groupBy(*keys, F.col("opened").alias("start"))
        .agg(F.max("end").alias("end"), *aggregates)
    )


def collect_sorted_spans() -> Column:
    return F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
