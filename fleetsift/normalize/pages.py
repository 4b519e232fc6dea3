"""Parse records from feeds that store the agent's responses as raw JSON text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.functions.json import parse_object
from fleetsift.normalize.rejects import WHOLE_ROW_POSITION, missing_field_reason


def parse_pages(
    pages: DataFrame,
    record_schema: str,
    field_paths: Mapping[str, str],
    required: Sequence[str],
) -> DataFrame:
    """Parse JSON pages in a single pass, returning one row per record and one per malformed page.

    ``field_paths`` maps each output column to its path in a record. Rows to quarantine have a
    ``reason`` and their raw text in ``record``. Records are extracted as strings and then parsed
    individually, so a type mismatch affects only the record that contains it.
    """
    body = parse_object(F.col("body"), {"serverResponseObject": "array<string>"})
    is_malformed = F.col("is_broken")
    records = (
        pages.withColumn("texts", body["serverResponseObject"])
        .select(
            "seq",
            F.isnull("texts").alias("is_broken"),
            F.posexplode(F.coalesce("texts", F.array("body"))).alias(
                "position", "text"
            ),
        )
        .withColumn(
            "parsed", F.from_json(F.when(~is_malformed, F.col("text")), record_schema)
        )
        .withColumns(
            {name: F.col(f"parsed.{path}") for name, path in field_paths.items()}
        )
    )
    reason = F.when(is_malformed, "bad page").otherwise(missing_field_reason(required))
    return records.select(
        "seq",
        F.when(is_malformed, WHOLE_ROW_POSITION)
        .otherwise(F.col("position"))
        .alias("position"),
        *field_paths,
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("text")).alias("record"),
    )
