"""Read feeds directly from the raw API responses saved by a collector.

Each feed is a directory of JSON Lines files, partitioned by poll as ``run_ms=<epoch ms>``. Each
line describes one request and contains its unparsed response:

``number``       the request's sequence number within the feed, increasing across polls
``parent``       the requested endpoint hash, asset uuid or group id, if any
``parent_name``  the requested endpoint's name
``offset``       the pagination offset of the request
``body``         the raw response body, which may be invalid
"""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from fleetsift.functions.arrays import evaluate_once, first_element
from fleetsift.functions.json import parse_object
from fleetsift.functions.times import EPOCH, from_epoch_ms
from fleetsift.schema import Schema, to_ddl, struct_of
from fleetsift.sources.api_fields import (
    FIRST_INDEX,
    RESOURCES,
    FieldSpec,
    Resource,
    NestedFields,
)
from fleetsift.sources.feeds import Feeds, get_latest_poll_rows
from fleetsift.sources.schemas import ALL_FEED_SCHEMAS, DELIVERY_FIELDS
from fleetsift.sources.score_files import read_score_files

RESPONSES_SCHEMA = {
    "number": "bigint",
    "parent": "string",
    "parent_name": "string",
    "offset": "bigint",
    "body": "string",
    "run_ms": "bigint",
}

# Sequence numbers reserved per response. API pages contain at most a few thousand records.
SEQ_PER_RESPONSE = 1_000_000

# The structure of a JSON value: a dict of object fields, a single-element list for an array, or a
# leaf type. Leaves are parsed as strings and cast afterwards.
Shape = dict[str, "Shape"] | list["Shape"] | str


class ResponseFeeds(Feeds):
    """Feeds parsed from saved responses on every read. ``score_lines`` holds gzip score files."""

    def path(self, feed: str) -> str:
        return f"{self.root}/{feed}"

    def responses(self, feed: str) -> DataFrame:
        """Read the saved responses. Filtering on ``run_at`` prunes other polls' partitions."""
        reader = self.spark.read.schema(to_ddl(RESPONSES_SCHEMA))
        return self._polled(reader.json(self.path(feed), mode="FAILFAST"))

    def newest_responses(self, feed: str) -> DataFrame:
        return get_latest_poll_rows(
            self._from_newest_folder(feed, self.responses(feed))
        )

    def read(self, feed: str, schema: Schema | None = None) -> DataFrame:
        if feed == "score_lines":
            return read_score_files(self.spark, self.path(feed))
        # Feeds without a run_at column represent the latest poll only.
        read_responses = (
            self.responses
            if "run_at" in ALL_FEED_SCHEMAS[feed]
            else self.newest_responses
        )
        return parse_feed_rows(read_responses(feed), feed, schema)

    def recent(self, feed: str, schema: Schema | None = None) -> DataFrame:
        has_run_at = "run_at" in ALL_FEED_SCHEMAS[feed]
        return super().recent(feed, schema) if has_run_at else self.read(feed, schema)

    def stream(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        reader = self._stream_reader(RESPONSES_SCHEMA, files_per_batch)
        return parse_feed_rows(
            self._polled(reader.json(self.path(feed), mode="FAILFAST")), feed
        )

    def _polled(self, responses: DataFrame) -> DataFrame:
        delivery_cols = {
            "run_at": from_epoch_ms(F.col("run_ms")),
            "seq": F.col("number"),
        }
        return self._visible(responses.withColumns(delivery_cols))

    def _folder_time(self, name: str) -> datetime | None:
        column, _, value = name.partition("=")
        return (
            EPOCH + timedelta(milliseconds=int(value)) if column == "run_ms" else None
        )


def is_broken(feed: str) -> Column:
    """Return whether a response has no records array, e.g. an error or a truncated body."""
    return _extract_raw_records(RESOURCES[feed]).isNull()


def find_failed_requests(responses: DataFrame, feed: str) -> DataFrame:
    """Return the requests that received no valid response within their poll."""
    by_request = responses.groupBy("run_at", "parent", "offset")
    return (
        by_request.agg(F.every(is_broken(feed)).alias("failed"))
        .filter("failed")
        .drop("failed")
    )


def parse_feed_rows(
    responses: DataFrame, feed: str, schema: Schema | None = None
) -> DataFrame:
    """Parse responses into feed rows. Missing fields and type mismatches become null."""
    resource = RESOURCES[feed]
    output_schema = StructType.fromDDL(to_ddl(schema or ALL_FEED_SCHEMAS[feed]))
    shape = _required_shape(resource.fields, output_schema)
    if not resource.keeps_pages:
        # Parse records individually so that a malformed one doesn't invalidate the whole page.
        records_df = responses.select(
            "*", F.posexplode(_extract_raw_records(resource)).alias("at", "text")
        )
        overflow_error = F.raise_error(
            f"a response has more than {SEQ_PER_RESPONSE} records"
        )
        record_index = F.when(F.col("at") < SEQ_PER_RESPONSE, F.col("at")).otherwise(
            overflow_error
        )
        seq = F.col("number") * SEQ_PER_RESPONSE + record_index
        parsed = F.from_json("text", _shape_to_ddl(shape))
        source_df = records_df.select("*", evaluate_once(source=parsed)).withColumn(
            "seq", seq
        )
    elif shape:
        parsed = parse_object(
            F.col("body"), {name: _shape_to_ddl(s) for name, s in shape.items()}
        )
        valid_page = F.when(
            F.col("parsed")[resource.records].isNotNull(), F.col("parsed")
        )
        pages_df = responses.select("*", evaluate_once(parsed=parsed))
        source_df = pages_df.withColumn("source", valid_page)
    else:
        source_df = responses

    def build_column(name: str, data_type: DataType) -> Column:
        candidates = []
        if name in resource.fields:
            candidates.append(
                _extract_value(F.col("source"), resource.fields[name], data_type)
            )
        if name in resource.request:
            candidates.append(F.col(resource.request[name]).try_cast(data_type))
        if name in DELIVERY_FIELDS:
            candidates.append(F.col(name))
        return F.coalesce(*candidates or [F.lit(None).cast(data_type)]).alias(name)

    return source_df.select(
        *(build_column(field.name, field.dataType) for field in output_schema)
    )


def _extract_raw_records(resource: Resource) -> Column:
    return parse_object(F.col("body"), {resource.records: "array<string>"})[
        resource.records
    ]


def _required_shape(spec: FieldSpec, data_type: DataType) -> Shape:
    """Return the minimal JSON structure to parse in order to extract ``spec``."""
    is_array = isinstance(data_type, ArrayType)
    if isinstance(spec, str):
        path = spec
        shape = ["string"] if is_array else "string"
    elif isinstance(spec, NestedFields):
        nested_shape = _required_shape(
            spec.content, data_type.elementType if is_array else data_type
        )
        path = spec.path
        shape = [nested_shape] if is_array else nested_shape
    else:
        field_shapes = (
            _required_shape(spec[f.name], f.dataType)
            for f in data_type
            if f.name in spec
        )
        return reduce(_merge_shapes, field_shapes, {})
    for segment in reversed(_split_path(path)):
        shape = [shape] if segment == FIRST_INDEX else {segment: shape}
    return shape


def _merge_shapes(left: Shape, right: Shape) -> Shape:
    if isinstance(left, list):
        return [_merge_shapes(left[0], right[0])]
    common_fields = {
        name: _merge_shapes(left[name], right[name]) for name in left if name in right
    }
    return left | right | common_fields


def _shape_to_ddl(shape: Shape) -> str:
    if isinstance(shape, dict):
        return struct_of(
            **{name: _shape_to_ddl(child) for name, child in shape.items()}
        )
    return f"array<{_shape_to_ddl(shape[0])}>" if isinstance(shape, list) else shape


def _extract_value(source: Column, spec: FieldSpec, data_type: DataType) -> Column:
    """Extract the value described by ``spec`` from parsed JSON and cast it to ``data_type``."""
    if isinstance(spec, str):
        return _get_nested_field(source, spec).try_cast(data_type)
    if not isinstance(spec, NestedFields):
        fields = (
            _extract_value(source, spec[f.name], f.dataType).alias(f.name)
            for f in data_type
        )
        return F.struct(*fields)
    nested = _get_nested_field(source, spec.path)
    if isinstance(data_type, ArrayType):
        return F.transform(
            nested,
            lambda item: _extract_value(item, spec.content, data_type.elementType),
        )
    # Keep an empty object distinct from null, since some rules depend on the difference.
    return F.when(nested.isNotNull(), _extract_value(nested, spec.content, data_type))


def _get_nested_field(source: Column, path: str) -> Column:
    for segment in _split_path(path):
        source = first_element(source) if segment == FIRST_INDEX else source[segment]
    return source


def _split_path(path: str) -> list[str]:
    return path.split(".") if path else []
