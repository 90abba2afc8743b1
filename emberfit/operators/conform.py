"""Validation of loaded examples against their dataset specs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.functions.arrays import is_valid_class, is_finite, or_empty
from emberfit.sources.quarantine import first_failed_check, is_ok
from emberfit.specs import SparseSpec, Spec


class BadExample(ValueError):
    """Raised when strict validation finds a row that would otherwise be quarantined."""


def conform(examples: DataFrame, specs: Mapping[str, Spec]) -> DataFrame:
    """Validate each row against its ``dataset`` spec, add a ``status`` and normalize valid rows.

    Null class labels become 0, fractional ones are truncated toward zero, and null sparse arrays
    become empty. Invalid rows are left unchanged so they can be inspected.
    """

    def dispatch_by_dataset(build_expr: Callable[[Spec], Column]) -> Column:
        dataset = F.col("dataset")
        return F.coalesce(
            *(F.when(dataset == name, build_expr(specs[name])) for name in specs)
        )

    status = F.coalesce(dispatch_by_dataset(_status), F.lit("unknown_dataset"))
    normalized = {
        name: or_empty(name)
        for name in SparseSpec.feature_columns
        if name in examples.columns
    }
    normalized["label"] = dispatch_by_dataset(_label).cast(
        examples.schema["label"].dataType
    )
    updates = {
        name: F.when(is_ok(), value).otherwise(F.col(name))
        for name, value in normalized.items()
    }
    return examples.withColumn("status", status).withColumns(updates)


def require_all_ok(validated_df: DataFrame) -> None:
    """Raise :class:`BadExample` if any row's status is not ``ok``."""
    invalid_row = validated_df.filter(~is_ok()).first()
    if invalid_row is not None:
        raise BadExample(f"{invalid_row['status']}: {invalid_row.asDict()}")


def _label(spec: Spec) -> Column:
    return (
        F.coalesce("label", F.lit(0)).try_cast("bigint")
        if spec.classes
        else F.col("label")
    )


def _status(spec: Spec) -> Column:
    is_valid_label = (
        is_valid_class(_label(spec), spec.classes)
        if spec.classes
        else is_finite(F.col("label"))
    )
    if isinstance(spec, SparseSpec):
        return first_failed_check(
            unequal_lengths=spec.has_paired_entries(),
            bad_id=spec.has_valid_ids(),
            bad_value=spec.has_finite_values(),
            bad_label=is_valid_label,
        )
    return first_failed_check(
        no_features=F.col("features").isNotNull(),
        wrong_width=spec.has_width(),
        bad_value=spec.has_valid_features(),
        bad_label=is_valid_label,
    )
