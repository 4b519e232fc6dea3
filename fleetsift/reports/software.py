"""Reports on application risk ratings and installed software versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.functions import text
from fleetsift.normalize.software import HAS_PATCH, RISK_LEVELS
from fleetsift.operators.joins import lookup
from fleetsift.operators.ordered import numbered
from fleetsift.storage.folders import materialize

PAGE_SIZE = 500

_VERSION_PARTS = 4
_NUMERIC_VERSION_PATTERN = r"\A\d{1,9}(\.\d{1,9}){0,3}\z"


def _get_patchable_products(tags: DataFrame) -> DataFrame:
    return tags.filter(F.col("tag") == HAS_PATCH).select("product_hash").distinct()


def apps_with_patch(
    apps: DataFrame, tags: DataFrame, risk_level: str | None = None
) -> DataFrame:
    """Return apps with a patch available on any endpoint, optionally filtered by risk level."""
    if risk_level is not None:
        apps = apps.filter(F.col("risk_level") == risk_level)
    return apps.join(_get_patchable_products(tags), "product_hash", "left_semi")


def count_by_risk_level(app_catalog: DataFrame, tags: DataFrame) -> DataFrame:
    """Count total and patchable applications per risk level, matching levels by substring."""
    patchable = _get_patchable_products(tags).withColumn("has_patch", F.lit(True))

    def build_level_counts(risk_level: str) -> Column:
        matches_level = F.col("risk_level").contains(risk_level)
        return F.struct(
            F.lit(risk_level).alias("risk_level"),
            F.count_if(matches_level).alias("app_count"),
            F.count_if(matches_level & F.col("has_patch")).alias("with_patch_count"),
        )

    level_counts = F.array(*map(build_level_counts, RISK_LEVELS)).alias("levels")
    return (
        app_catalog.join(patchable, "product_hash", "left")
        .agg(level_counts)
        .select(F.inline("levels"))
    )


def _risk_sort_keys() -> list[Column]:
    """Return ascending sort keys for descending score, with NaN first (as in SQL), nulls last."""
    score = F.col("risk_score")
    return [score.isNull(), ~F.isnan(score), -score, F.col("product_hash")]


def rank_by_risk(apps: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Rank applications within each risk level and assign page numbers."""
    scored = apps.select("product_hash", "product_name", "risk_level", "risk_score")
    ranked = numbered(scored, ["risk_level"], _risk_sort_keys(), "position")
    return ranked.withColumn("page_no", F.ceil(F.col("position") / page_size))


def get_risk_page(
    apps: DataFrame, risk_level: str, offset: int = 0, size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of a risk level's ranking, collecting only that page at any offset."""
    ranked = numbered(
        apps.filter(F.col("risk_level") == risk_level),
        [],
        _risk_sort_keys(),
        "position",
    )
    page = ranked.filter(F.col("position").between(offset + 1, offset + size))
    return page.orderBy("position").limit(size).select(*apps.columns)


def find_outdated_installations(installations: DataFrame) -> DataFrame:
    """Find endpoints whose highest version of a product is older than the latest in the fleet.

    Only purely numeric versions can be compared; others, like ``3.1-beta``, are ignored.
    """
    version_str = F.trim(
        text.scrub(F.col("version_name"), text.SOFTWARE_VERSION_REPLACEMENTS)
    )
    parts = F.split(version_str, r"\.")
    numeric_parts = (
        F.get(parts, index).try_cast("int") for index in range(_VERSION_PARTS)
    )
    versions = (
        installations.dropna(subset=["endpoint_id", "product_id"])
        .filter(version_str.rlike(_NUMERIC_VERSION_PATTERN))
        .withColumn(
            "version", F.array(*(text.fill_null(part, 0) for part in numeric_parts))
        )
    )
    releases = materialize(
        versions.select("product_id", "version").distinct(), "releases"
    )
    sort_keys = [-F.col("version")[index] for index in range(_VERSION_PARTS)]
    ranked = numbered(releases, ["product_id"], sort_keys, "rank")
    latest_releases = releases.groupBy("product_id").agg(
        F.max("version").alias("newest")
    )
    outdated_releases = lookup(
        ranked.filter(F.col("rank") > 1), latest_releases, ["product_id"]
    )
    max_installed = versions.groupBy("endpoint_id", "product_id").agg(
        F.max("version").alias("version")
    )
    return lookup(max_installed, outdated_releases, ["product_id", "version"]).select(
        "endpoint_id",
        "product_id",
        _format_version("version").alias("installed_version"),
        _format_version("newest").alias("newest_version"),
        (F.col("rank") - 1).alias("versions_behind"),
    )


def _format_version(version_col: str) -> Column:
    return F.array_join(F.col(version_col).cast("array<string>"), ".")
