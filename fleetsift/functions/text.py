"""Sanitize free text so that reports load in tools that split on commas and line breaks."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\r\f\v"

# Replacements for delimiter, quote and newline characters, by field type.
PRODUCT_NAME_REPLACEMENTS = {",": "", ";": ""}
VULNERABILITY_SUMMARY_REPLACEMENTS = {
    "\r": "",
    "\n": ">>",
    ",": "",
    ";": "",
    "'": "",
    '"': "",
}
INCIDENT_SUMMARY_REPLACEMENTS = {"\r": "", "\n": "", ",": "|", ";": "|"}
PATCH_DESCRIPTION_REPLACEMENTS = {"\r": "", "\n": ">>", '"': "", ",": " "}
TASK_MESSAGE_REPLACEMENTS = {"\r": "", "\n": ">>", '"': ""}
SOFTWARE_NAME_REPLACEMENTS = {",": " "}
SOFTWARE_VERSION_REPLACEMENTS = {",": "."}
FALLBACK_PUBLISHER_REPLACEMENTS = {",": ""}


def scrub(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace all occurrences of each key in ``replacements`` with its value."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def strip(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def fill_null(value: Column | str, default: str | int) -> Column:
    return F.coalesce(value, F.lit(default))


def null_to_empty(text: Column | str) -> Column:
    return fill_null(text, "")


def flag_text(flag: Column) -> Column:
    """Format a boolean as ``'True'`` or ``'False'``, or ``''`` if it is null."""
    return F.when(flag, "True").when(~flag, "False").otherwise("")


def split_cves(text: Column) -> Column:
    """Split a scanner CVE field (one id, a comma-separated list or a JSON array) into ids."""
    return F.transform(F.split(scrub(text, {"[": "", "]": "", '"': ""}), ","), strip)
