"""Python reference parsers for text lines and request bodies. Invalid input returns ``None``."""

import json
import re

import numpy as np


def to_finite_float32(value):
    with np.errstate(over="ignore"):
        value = np.float32(value)
    return float(value) if np.isfinite(value) else None


def number(text):
    text = text.strip(" \t\r")
    is_number = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    return to_finite_float32(text) if is_number else None


def integer(text):
    text = text.strip(" \t\r")
    is_integer = re.fullmatch("[+-]?[0-9]+", text)
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def parse_labelled_fields(fields, n_features, n_classes, parse_label=integer):
    """Parse fields into ``(features, label)``, treating the last field as the label."""
    features = list(map(number, fields[:-1]))
    if (
        len(features) == n_features
        and None not in features
        and parse_label(fields[-1]) in range(n_classes)
    ):
        return features, int(parse_label(fields[-1]))
    return None


def parse_libsvm_tokens(tokens, n_features, parse_label=integer):
    """Parse the tokens of a LIBSVM line with a binary label into ``(entries, label)``."""
    pairs = [token.partition(":") for token in tokens[1:]]
    entries = [(integer(id_), number(value)) for id_, _, value in pairs]
    is_valid = all(
        None not in entry and 0 <= entry[0] < n_features for entry in entries
    )
    if tokens and parse_label(tokens[0]) in (0, 1) and is_valid:
        return entries, int(parse_label(tokens[0]))
    return None


def _parse_json_arrays(body, *field_names):
    try:
        payload = json.loads(body)
        fields = [payload[name] for name in field_names]
    except (TypeError, ValueError, KeyError):
        return None
    return fields if all(isinstance(field, list) for field in fields) else None


def _parse_json_numbers(values):
    return [
        to_finite_float32(value) if type(value) in (int, float) else None
        for value in values
    ]


def dense_examples(request):
    """Return ``(key, features)`` for each example in a dense request."""
    if request["route"] == "predict_text":
        rows = [
            list(map(number, row.split(",")))
            for row in (request["body"] or "").split(";")
        ]
        keys = [None] * len(rows)
    else:
        fields = _parse_json_arrays(request["body"], "key", "features")
        if fields is None or None in _parse_json_numbers(fields[0]):
            return None
        keys, rows = list(map(float, fields[0])), list(
            map(_parse_json_numbers, fields[1])
        )
    is_valid = all(row and None not in row and len(row) == len(rows[0]) for row in rows)
    return list(zip(keys, rows)) if is_valid and len(keys) == len(rows) else None


def sparse_examples(request):
    """Return ``(key, ids, values)`` for each example in a sparse request."""
    fields = _parse_json_arrays(
        request["body"], "keys", "indexs", "ids", "values", "shape"
    )
    if fields is None:
        return None
    keys, indices, ids, values, shape = fields
    values = _parse_json_numbers(values)
    if not (
        shape == [len(keys), 124]
        and len(set(map(tuple, indices))) == len(indices) == len(ids) == len(values)
        and all(
            len(pair) == 2 and 0 <= pair[0] < len(keys) and pair[1] >= 0
            for pair in indices
        )
        and all(id_ in range(124) for id_ in ids)
        and None not in values
    ):
        return None
    examples = [(key, [], []) for key in keys]
    for (example_index, _), id_, value in sorted(zip(indices, ids, values)):
        examples[example_index][1].append(id_)
        examples[example_index][2].append(value)
    return examples
