"""Normalize installed software and the risk-rated application catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.functions import text
from fleetsift.functions.arrays import last_match
from fleetsift.functions.times import from_epoch_ms
from fleetsift.normalize.rejects import all_not_null, reject_incomplete_rows
from fleetsift.operators.dedupe import deduplicate_by_arrival

RISK_LEVELS = ("Low", "Medium", "High")
HAS_PATCH = "#has_patch"

# Maps each risk flag to the array column to search and the substring to match in its elements.
RISK_FLAGS = {
    "cvss_flag": ("scores.impact_terms", "HighVulnerabilityCVSS"),
    "attack_surface_flag": ("scores.impact_terms", "HighPredictedAttackSurface"),
    "patch_flag": ("scores.exploitability_notes", HAS_PATCH),
    "exploit_flag": ("scores.exploitability_notes", "#new_vulnerability_published"),
}

APPLICATIONS_SCHEMA = {
    "product_hash": "string",
    "product_id": "bigint",
    "product_name": "string",
    "risk_level": "string",
    "risk_score": "double",
    **dict.fromkeys(RISK_FLAGS, "string"),
    "updated_at": "timestamp_ntz",
}
SOFTWARE_SCHEMA = {
    "endpoint_name": "string",
    "product_name": "string",
    "raw_entry_name": "string",
    "product_version": "string",
    "publisher_name": "string",
    "os_family": "string",
    "endpoint_id": "bigint",
    "product_key": "string",
}

_REQUIRED_INSTALLATION_FIELDS = ("endpoint_id", "application.name", "raw_entry_name")


def catalogue(feed: DataFrame) -> DataFrame:
    """Return the first delivered row for each application, regardless of risk level.

    Each risk flag is the full text of the last array element containing its substring, or ``''``
    if none matches.
    """

    def extract_flag(array_column: str, substring: str) -> Column:
        return text.null_to_empty(
            last_match(array_column, lambda element: element.contains(substring))
        )

    derived_columns = {
        "risk_level": F.col("scores.risk_level"),
        "risk_score": F.col("scores.score"),
        "updated_at": from_epoch_ms(F.col("updated_ms")),
        **{name: extract_flag(*flag_spec) for name, flag_spec in RISK_FLAGS.items()},
    }
    return (
        deduplicate_by_arrival(feed, "product_hash")
        .withColumns(derived_columns)
        .select(*APPLICATIONS_SCHEMA)
    )


def filter_rated_applications(feed: DataFrame) -> DataFrame:
    """Return catalogue applications whose risk level exactly matches one of ``RISK_LEVELS``."""
    return catalogue(feed).filter(F.col("risk_level").isin(*RISK_LEVELS))


def installations(feed: DataFrame) -> DataFrame:
    """One comma-free report line per complete row of ``installed_software``."""
    raw_entry = F.col("raw_entry_name")
    version = text.scrub(F.col("version_name"), text.SOFTWARE_VERSION_REPLACEMENTS)
    derived_columns = {
        "product_name": text.scrub(
            F.col("application.name"), text.SOFTWARE_NAME_REPLACEMENTS
        ),
        "raw_entry_name": text.scrub(raw_entry, text.SOFTWARE_NAME_REPLACEMENTS),
        "product_version": text.fill_null(version, "-"),
        "publisher_name": F.coalesce(
            text.scrub(F.col("publisher_name"), text.SOFTWARE_NAME_REPLACEMENTS),
            text.scrub(raw_entry, text.FALLBACK_PUBLISHER_REPLACEMENTS),
        ),
        "product_key": F.coalesce(
            F.concat(F.lit("p"), "product_id"), F.concat(F.lit("a"), "application.id")
        ),
    }
    return (
        feed.filter(all_not_null(_REQUIRED_INSTALLATION_FIELDS))
        .withColumns(derived_columns)
        .select(*SOFTWARE_SCHEMA)
    )


def get_rejected_installations(feed: DataFrame) -> DataFrame:
    return reject_incomplete_rows(feed, _REQUIRED_INSTALLATION_FIELDS)
