"""Predicates and arithmetic for numeric and array columns. Predicates never return null."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression inside the lambda of an array function is otherwise evaluated once per element.
    """
    return F.transform(F.array(value), func)[0]


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it only once per row.

    The generator blocks predicate pushdown. Without it, Catalyst would inline the whole
    expression into a downstream filter, once for each field that the filter references.
    """
    return F.inline(F.array(struct))


def double_array_literal(values: Sequence[float]) -> Column:
    """Build a non-empty array literal of doubles, sending all values to the JVM in one call."""
    text = ",".join(repr(float(value)) for value in values)
    return F.split(F.lit(text), ",").cast("array<double>")


def or_empty(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return (F.abs(value.cast("double")) < math.inf).eqNullSafe(True)


def all_finite(values: Column | str) -> Column:
    """Check that the array is non-null and all its elements are finite."""
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(values, F.lit(value).cast("float"))
        for value in (math.nan, math.inf, -math.inf)
    )
    # array_contains returns null instead of false if there is no match and an element is null.
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def all_present(values: Column | str) -> Column:
    """Check that the array is non-null and has no null elements."""
    return F.forall(values, lambda value: value.isNotNull()).eqNullSafe(True)


def all_between(values: Column | str, low: Column | int, high: Column | int) -> Column:
    """Check that the array is non-null and all its elements are in ``[low, high]``."""
    return F.forall(values, lambda value: value.between(low, high)).eqNullSafe(True)


def is_valid_class(label: Column, num_classes: Column | int) -> Column:
    """Check that the label is a whole number from 0 to ``num_classes - 1``."""
    return ((label >= 0) & (label < num_classes) & (label == F.rint(label))).eqNullSafe(
        True
    )


def array_sum(values: Column | str) -> Column:
    """Sum the array elements in double precision."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def one_hot(label: Column, num_classes: Column | int) -> Column:
    """One-hot encode the label as a float array, or return null if it is not a valid class."""
    zero = F.lit(0).cast("float")
    one = F.lit(1).cast("float")
    index = label.try_cast("int")
    before = F.array_repeat(zero, index)
    after = F.array_repeat(zero, num_classes - 1 - index)
    return F.when(
        is_valid_class(label, num_classes), F.concat(before, F.array(one), after)
    )


def reshape(values: Column | str, shape: Sequence[int]) -> Column:
    """Reshape a flat array to ``shape`` in row-major order, or return null on a size mismatch."""
    return F.when(
        F.array_size(values) == math.prod(shape), _nest(values, shape, F.lit(0))
    )


def _nest(values: Column | str, shape: Sequence[int], offset: Column) -> Column:
    if len(shape) == 1:
        return F.slice(values, offset + 1, shape[0])
    stride = math.prod(shape[1:])
    indices = F.sequence(F.lit(0), F.lit(shape[0] - 1))
    return F.transform(
        indices, lambda index: _nest(values, shape[1:], offset + index * stride)
    )


def flatten(nested: Column, ndim: int = 2) -> Column:
    """Flatten a nested array with ``ndim`` dimensions. This is the inverse of :func:`reshape`."""
    for _ in range(ndim - 1):
        nested = F.flatten(nested)
    return nested
