"""Helpers for array columns that may be null, be empty or contain nulls."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_element(array: Column | str) -> Column:
    return F.get(array, 0)


def last_match(array: Column | str, predicate: Callable[[Column], Column]) -> Column:
    return F.try_element_at(F.filter(array, predicate), F.lit(-1))


def flatten_non_null(arrays: Column) -> Column:
    """Flatten nested arrays in order, skipping null arrays, which make ``flatten`` return null."""
    return F.flatten(F.array_compact(arrays))


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive columns in a single-row generator so that they are evaluated only once.

    With a plain projection, Spark inlines the expression into every downstream filter that uses it.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
