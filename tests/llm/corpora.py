"""Small test corpora and reference implementations. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Ünï çödé 語 😀\u00a0x",
    "a\0b\nc",
    "\n\nword\n",
)

# Names that collide with the operators' internal columns or that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "digest",
        "doc",
        "row",
        "size",
        "count",
        "content",
        "spans",
        "cluster",
        "rule",
        "kept",
    ),
    *(
        "n_words",
        "host",
        "path",
        "payload",
        "words",
        "pattern",
        "lot",
        "document",
        "removed",
    ),
    *("_route", "_rank", "pos", "col", "a.b", "with space"),
)


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = "ka", "lo", "Mi", "ré", "su", "ta", "ny", "ßo"
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(columns))
    ).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with the ``CONFLICTING_COLUMN_NAMES`` columns added."""
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def check_passthrough_and_collect(
    result: DataFrame, original: DataFrame
) -> list[tuple]:
    """Assert that the schema and conflicting columns are unchanged, and return the other columns."""
    assert result.dtypes == original.dtypes
    rows = result.collect()
    assert all(
        row[-len(CONFLICTING_COLUMN_NAMES) :] == CONFLICTING_COLUMN_NAMES
        for row in rows
    )
    return [row[: -len(CONFLICTING_COLUMN_NAMES)] for row in rows]


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = words(lower(text))
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_cluster_labels(texts: list[str | None]) -> list[int]:
    """Return a near-duplicate cluster label for each text, using all-pairs Jaccard similarity."""
    shingle_sets, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if (
                left
                and labels[i] != labels[j]
                and 4 * len(left & right) >= 3 * len(left | right)
            ):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    return labels


def nulls_last(value) -> tuple:
    return value is None, value or 0


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|MapInArrow", plan))
