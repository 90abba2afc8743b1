"""Helpers for reading the sample tables without Spark."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq

WIDTHS = {"biopsy": 9, "flower": 4, "housing": 13, "census": 124, "advert": 2**40}
CLASSES = {"biopsy": (0, 1), "flower": (0, 1, 2), "census": (0, 1), "advert": (0, 1)}


def all_finite(values):
    return all(value is not None and math.isfinite(value) for value in values)


class Tables:
    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, table_name):
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()

    def sql(self, query):
        with duckdb.connect() as connection:
            for path in Path(self.folder).glob("*.parquet"):
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
            return connection.sql(query).to_arrow_table()

    def files(self, table_name, prefix="", suffix=""):
        bytes_by_path = {
            row["file_path"]: row["file_bytes"] for row in self.rows(table_name)
        }
        return {
            p: data
            for p, data in bytes_by_path.items()
            if p.startswith(prefix) and p.endswith(suffix)
        }

    def lines(self, prefix, suffix):
        rows = [tuple(row.values()) for row in self.rows("text_lines")]
        rows = [
            row for row in rows if row[0].startswith(prefix) and row[0].endswith(suffix)
        ]
        return {(path, line_no): text for path, line_no, text in rows}

    def requests(self, *routes):
        rows = self.rows("predict_requests")
        return list(
            {row["request_id"]: row for row in rows if row["route"] in routes}.values()
        )

    def dense(self, dataset):
        """Return the rows of a dense dataset that have valid features."""
        rows = [row for row in self.rows("dense_examples") if row["dataset"] == dataset]
        valid_length_rows = [
            row for row in rows if len(row["features"] or []) == WIDTHS[dataset]
        ]
        return [row for row in valid_length_rows if all_finite(row["features"])]

    def sparse(self, dataset):
        """Return a dataset's rows with valid features, adding (id, value) pairs as ``entries``."""
        valid_rows = []
        for row in self.rows("sparse_examples"):
            ids, values = row["feature_ids"] or [], row["feature_values"] or []
            in_range = all(
                id_ is not None and 0 <= id_ < WIDTHS[dataset] for id_ in ids
            )
            is_valid = len(ids) == len(values) and in_range and all_finite(values)
            if row["dataset"] == dataset and is_valid:
                valid_rows.append(row | {"entries": list(zip(ids, values))})
        return valid_rows

    def labelled(self, dataset, split):
        rows = (
            self.sparse(dataset)
            if dataset in ("census", "advert")
            else self.dense(dataset)
        )
        rows = [
            row for row in rows if row["split"] == split and all_finite([row["label"]])
        ]
        return [
            row
            for row in rows
            if dataset not in CLASSES or row["label"] in CLASSES[dataset]
        ]

    def arrays(self, dataset, split):
        """Return the IDs, features and labels of a dense split as NumPy arrays."""
        rows = self.labelled(dataset, split)
        columns = ("example_id", "features", "label")
        ids, x, y = (np.array([row[column] for row in rows]) for column in columns)
        return ids, x, y.astype(int) if dataset in CLASSES else y

    def saves(self):
        """Return the saved models marked complete, with their tensors as NumPy arrays."""

        def to_arrays(tensors):
            return {
                t["tensor_name"]: np.reshape(t["weights"], t["shape"]) for t in tensors
            }

        complete_models = [row for row in self.rows("saved_models") if row["complete"]]
        return [row | {"tensors": to_arrays(row["tensors"])} for row in complete_models]


def find_saved_model(saved_models, name, stage="export", version=None):
    candidates = [
        model
        for model in saved_models
        if (model["model_name"], model["stage"]) == (name, stage)
    ]
    matches = [
        model for model in candidates if version in (None, model["model_version"])
    ]
    return max(matches, key=lambda model: model["model_version"], default=None)
