"""Strict parsing of JSON responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetsift.schema import Schema, array_of

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column, schema: Schema) -> Column:
    """Parse text into a struct, returning null unless it is exactly one complete JSON object.

    On its own, ``from_json`` ignores trailing content and returns partial results on a syntax
    error. To detect both, the text is wrapped in an array followed by a sentinel element, and is
    accepted only if the parser reaches the sentinel.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_reached":true}]'))
    parsed = F.from_json(
        wrapped, array_of(**schema, _reached="boolean"), _STRICT_JSON_OPTIONS
    )
    # The single-element transform binds the parsed value, so the text is parsed only once.
    validated = F.transform(
        F.array(parsed),
        lambda pair: F.when(
            (F.array_size(pair) == 2) & F.get(pair, 1)["_reached"], pair[0]
        ),
    )
    return validated[0]
