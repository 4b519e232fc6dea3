"""Normalize each endpoint's product tags, such as ``#has_patch``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.normalize.pages import parse_pages
from fleetsift.normalize.rejects import missing_field_reason
from fleetsift.normalize.software import HAS_PATCH
from fleetsift.operators.joins import lookup
from fleetsift.operators.merges import union_all
from fleetsift.schema import struct_of
from fleetsift.sources.feeds import Feeds
from fleetsift.sources.schemas import TAG_PAGES_FEED
from fleetsift.storage.folders import exists

PATCH_TAGS_SCHEMA = {
    "product_hash": "string",
    "tag": "string",
    "endpoint_id": "bigint",
    "has_patch": "boolean",
    "in_catalogue": "boolean",
    "product_name": "string",
    "risk_level": "string",
}

# Schema of the agent API's tag record, and the field path for each output column.
_RECORD_TYPE = struct_of(
    publisherProductHash="string",
    organizationEndpointPublisherProductHashtagsHashtag=struct_of(hashtagTag="string"),
    endpointId="bigint",
)
_FIELD_PATHS = {
    "product_hash": "publisherProductHash",
    "tag": "organizationEndpointPublisherProductHashtagsHashtag.hashtagTag",
    "endpoint_id": "endpointId",
}
_REQUIRED_FIELDS = ("product_hash", "tag")


def read_tag_records(feeds: Feeds) -> DataFrame:
    """Read and union tag records from whichever of the tag page and installation feeds exist.

    Records and pages to quarantine have a ``reason`` and their text in ``record``.
    """
    parsers = {
        TAG_PAGES_FEED: _parse_tag_pages,
        "installed_software": _extract_installation_tags,
    }
    available_feeds = [
        feed for feed in parsers if exists(feeds.spark, feeds.path(feed))
    ]
    if not available_feeds:
        raise FileNotFoundError(f"{feeds.root} has neither {' nor '.join(parsers)}")
    return union_all(parsers[feed](feeds.read(feed)) for feed in available_feeds)


def patch_tags(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per product, tag and endpoint, enriched with catalogue details."""
    tags = records.filter(F.isnull("reason")).select(*_FIELD_PATHS).distinct()
    enriched_tags = lookup(
        tags, catalogue.withColumn("listed", F.lit(True)), ["product_hash"], "left"
    )
    flags = {
        "has_patch": F.col("tag") == HAS_PATCH,
        "in_catalogue": F.isnotnull("listed"),
    }
    return enriched_tags.withColumns(flags).select(*PATCH_TAGS_SCHEMA)


def _parse_tag_pages(pages: DataFrame) -> DataFrame:
    return parse_pages(pages, _RECORD_TYPE, _FIELD_PATHS, _REQUIRED_FIELDS)


def _extract_installation_tags(installed: DataFrame) -> DataFrame:
    exploded_tags = F.posexplode("hashtags").alias("position", "tag")
    reason = missing_field_reason(_REQUIRED_FIELDS)
    record = F.when(reason.isNotNull(), F.to_json(F.struct(*_FIELD_PATHS)))
    tags = installed.select("seq", "product_hash", "endpoint_id", exploded_tags)
    return tags.withColumns({"reason": reason, "record": record})
