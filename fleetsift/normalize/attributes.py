"""Parse endpoint attributes from raw API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsift.normalize.pages import parse_pages
from fleetsift.operators.dedupe import first_per_key
from fleetsift.schema import struct_of

ATTRIBUTES_SCHEMA = {
    "endpoint_id": "bigint",
    "attribute_name": "string",
    "attribute_value": "string",
    "endpoint_name": "string",
    "endpoint_hash": "string",
}

# Schema of the agent API's attribute record, and the field path for each output column.
_RECORD_SCHEMA = struct_of(
    endpointAttributesEndpoint=struct_of(
        endpointId="bigint", endpointName="string", endpointHash="string"
    ),
    endpointAttributesAttribute=struct_of(
        attributeExternalId="string",
        attributeAttributeSource=struct_of(attributeSourceName="string"),
    ),
)
_FIELD_PATHS = {
    "endpoint_id": "endpointAttributesEndpoint.endpointId",
    "endpoint_name": "endpointAttributesEndpoint.endpointName",
    "endpoint_hash": "endpointAttributesEndpoint.endpointHash",
    "attribute_name": "endpointAttributesAttribute.attributeAttributeSource.attributeSourceName",
    "attribute_value": "endpointAttributesAttribute.attributeExternalId",
}


def parse_attribute_pages(pages: DataFrame) -> DataFrame:
    """Parse attribute pages with ``parse_pages``, treating every field as required."""
    return parse_pages(pages, _RECORD_SCHEMA, _FIELD_PATHS, required=list(_FIELD_PATHS))


def attributes(parsed_records: DataFrame) -> DataFrame:
    """Return one row per endpoint, attribute name and value; a name can have multiple values."""
    key_columns = ["endpoint_id", "attribute_name", "attribute_value"]
    valid_records = parsed_records.filter(F.isnull("reason"))
    return first_per_key(valid_records, key_columns, "seq", "position").select(
        *ATTRIBUTES_SCHEMA
    )
