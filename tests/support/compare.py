"""Helpers for order-insensitive result comparison with floating-point tolerance."""

import math

import numpy as np


def collect_rows(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_same_rows(df, expected, tolerance=1e-9):
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(_to_python_value, expected), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _to_python_value(value):
    if isinstance(value, (list, tuple, np.ndarray)):
        return [_to_python_value(item) for item in value]
    return value.item() if isinstance(value, np.generic) else value


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 3, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.6g}"))
    return (0, 0) if value is None else (2, value)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
