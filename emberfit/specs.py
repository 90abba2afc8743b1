"""Dataset specs that define the schema and validation rules for examples.

A dense example has the columns ``features`` and ``label``. A sparse one has the parallel arrays
``feature_ids`` and ``feature_values``, where null means empty, and ``label``. Any other columns,
including keys, pass through the operators.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.functions.arrays import (
    all_between,
    all_finite,
    is_valid_class,
    is_finite,
    or_empty,
)

# Maps each on-disk label type to its Spark SQL type.
LABEL_TYPES = {"int64": "bigint", "float": "float"}


def require_one_of(option_name: str, value, choices: Collection) -> None:
    """Fail fast with ``ValueError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ValueError(
            f"unknown {option_name} {value!r}; choose from {', '.join(map(str, choices))}"
        )


@dataclass(frozen=True)
class Spec(ABC):
    """Declares ``width`` features and a label: a class index if ``classes`` is set, else numeric."""

    width: int
    classes: int | None = 2
    label_type: str = "int64"

    feature_columns: ClassVar[tuple[str, ...]]

    def __post_init__(self) -> None:
        require_one_of("label type", self.label_type, LABEL_TYPES)

    @abstractmethod
    def has_valid_features(self) -> Column:
        """Return whether the row is valid input for a model of this width. Never null."""

    def has_valid_label(self) -> Column:
        """Return whether the row's label is valid for training. Never null."""
        label = F.col("label")
        return is_valid_class(label, self.classes) if self.classes else is_finite(label)

    def scorable(self, examples_df: DataFrame) -> DataFrame:
        """Filter to examples with valid features, regardless of label."""
        return examples_df.filter(self.has_valid_features())

    def labelled(self, examples_df: DataFrame) -> DataFrame:
        """Filter to examples with valid features and label, casting class labels to integers."""
        label = F.col("label").cast("bigint" if self.classes else "double")
        return (
            self.scorable(examples_df)
            .filter(self.has_valid_label())
            .withColumn("label", label)
        )


class DenseSpec(Spec):
    """Spec for examples with exactly ``width`` finite features."""

    feature_columns = ("features",)

    def has_width(self) -> Column:
        return F.array_size("features").eqNullSafe(self.width)

    def has_valid_features(self) -> Column:
        return self.has_width() & all_finite("features")


class SparseSpec(Spec):
    """Spec for examples with finite values at ids 0 to ``width - 1``. Duplicates are summed."""

    feature_columns = ("feature_ids", "feature_values")

    def has_paired_entries(self) -> Column:
        return F.size(or_empty("feature_ids")) == F.size(or_empty("feature_values"))

    def has_valid_ids(self) -> Column:
        return all_between(or_empty("feature_ids"), 0, self.width - 1)

    def has_finite_values(self) -> Column:
        return all_finite(or_empty("feature_values"))

    def has_valid_features(self) -> Column:
        return (
            self.has_paired_entries() & self.has_valid_ids() & self.has_finite_values()
        )


def feature_columns(examples_df: DataFrame) -> tuple[str, ...]:
    """Return the feature column names of ``examples_df``, which may be dense or sparse."""
    return (
        SparseSpec if "feature_ids" in examples_df.columns else DenseSpec
    ).feature_columns
