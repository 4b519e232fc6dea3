"""Severity scales and finding statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetsift.settings import Settings

CRITICAL = "Critical"

# Severity names indexed by rank, which is also the scanner's severity id.
SEVERITIES = ("Info", "Low", "Medium", "High", CRITICAL)

# Inclusive upper bound of the CVSS v3 base score for each band below critical.
SEVERITY_UPPER_BOUNDS = {"Low": 3.9, "Medium": 6.9, "High": 8.9}


def severity_band(score: Column) -> Column:
    """Map a CVSS score to its severity band. A null score is treated as critical."""
    bands = (
        F.when(score <= max_score, band)
        for band, max_score in SEVERITY_UPPER_BOUNDS.items()
    )
    return F.coalesce(*bands, F.lit(CRITICAL))


def severity_rank(name: Column) -> Column:
    """Rank a severity name from 1 (``Low``) to 4 (``Critical``), or 0 for anything else."""
    ranks = (F.when(name == severity, rank) for rank, severity in enumerate(SEVERITIES))
    return F.coalesce(*ranks, F.lit(0)).cast("bigint")


def severity_name(severity_id: Column) -> Column:
    """Map a scanner severity id string to its name, leaving other values unchanged."""
    names = (
        F.when(severity_id == str(rank), name) for rank, name in enumerate(SEVERITIES)
    )
    return F.coalesce(*names, severity_id)


def is_resolved(status: Column, settings: Settings) -> Column:
    return status.isNotNull() & F.lower(status).isin(*settings.resolved_statuses)
