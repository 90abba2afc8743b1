"""Parse and write dense examples as unquoted CSV lines.

Lines are split with column expressions because Spark's CSV reader is limited to 20,480 columns
(an image has more), accepts literals such as ``NaN``, and does not preserve line numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.functions.arrays import all_finite, is_finite
from emberfit.functions.text import fill_empty_fields, parse_label, parse_numbers
from emberfit.sources.quarantine import first_failed_check, mask_columns_by_status
from emberfit.sources.writers import write_lines
from emberfit.specs import LABEL_TYPES, require_one_of

SUFFIX = ".csv"
LABEL_POSITIONS = ("first", "last", "none")


@dataclass(frozen=True)
class CsvLayout:
    """Mapping from CSV fields to an example's label and features.

    Attributes:
        width: The number of features, or ``None`` for one or more.
        label_position: ``first``, ``last``, or ``none`` for unlabelled lines.
        label_type: ``int64`` or ``float``.
        default: Fill value for empty features; empty labels then become 0. ``None`` rejects both.
        header: Whether to skip the first line of each file, regardless of its content.
        leading_fields: Number of fields to ignore at the start of a line, such as an ID.
        trailing_fields: Maximum number of fields to ignore after the example; ``None`` for no limit.
    """

    width: int | None = None
    label_position: str = "last"
    label_type: str = "int64"
    default: float | None = None
    header: bool = False
    leading_fields: int = 0
    trailing_fields: int | None = 0

    def __post_init__(self) -> None:
        require_one_of("label position", self.label_position, LABEL_POSITIONS)
        require_one_of("label type", self.label_type, LABEL_TYPES)
        if self.width is None and self.trailing_fields != 0:
            raise ValueError(
                "trailing fields can only be told from features by a width"
            )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add ``status``, ``label`` and ``features``. Only invalid rows retain ``line_text``."""
        if self.header:
            lines_df = lines_df.filter(F.col("line_no") > 1)
        non_feature_count = self.leading_fields + (self.label_position != "none")
        available_width = F.size("_fields") - non_feature_count
        width = (
            F.greatest(available_width, F.lit(1))
            if self.width is None
            else F.lit(self.width)
        )
        has_valid_width = available_width >= width
        if self.trailing_fields is not None:
            has_valid_width &= available_width <= width + self.trailing_fields

        feature_start = self.leading_fields + (self.label_position == "first") + 1
        parsed_df = (
            lines_df.withColumn("_fields", F.split("line_text", ","))
            .withColumn("label", self._label(width))
            .withColumn("features", F.slice("_fields", feature_start, width))
            .withColumn("features", self._features(F.col("features")))
        )
        checks = {"wrong_width": has_valid_width, "bad_feature": all_finite("features")}
        if self.label_position != "none":
            checks["bad_label"] = is_finite(F.col("label"))
        validated_df = parsed_df.withColumn(
            "status", first_failed_check(**checks)
        ).drop("_fields")
        return mask_columns_by_status(
            validated_df, ["label", "features"], raw="line_text"
        )

    def _features(self, fields: Column) -> Column:
        if self.default is None:
            return parse_numbers(fields)
        filled = F.split(
            fill_empty_fields(F.array_join(fields, ","), str(self.default)), ","
        )
        # Defaults are only applied to the few lines that fail the initial parse.
        return F.coalesce(parse_numbers(fields), parse_numbers(filled))

    def _label(self, width: Column) -> Column:
        if self.label_position == "none":
            return F.lit(None).cast(LABEL_TYPES[self.label_type])
        label_index = self.leading_fields + (
            width if self.label_position == "last" else 0
        )
        text = F.get("_fields", label_index)
        if self.default is not None:
            text = fill_empty_fields(text, "0")
        return parse_label(text, self.label_type)


def to_csv_line(
    label: Column, features: Column, label_position: str = "first"
) -> Column:
    """Format an example as a CSV line. All values round-trip without loss of precision."""
    require_one_of("label position", label_position, LABEL_POSITIONS)
    label = label.cast("string")
    features = features.cast("array<string>")
    fields = {"first": [label, features], "last": [features, label], "none": [features]}
    return F.concat_ws(",", *fields[label_position])


def write_dense_csv(
    examples_df: DataFrame, folder: str, label_position: str = "first"
) -> None:
    """Write headerless CSV files to a new directory, preserving row order."""
    line = to_csv_line(F.col("label"), F.col("features"), label_position)
    write_lines(examples_df.select(line), folder, SUFFIX)


def render_pixel_lines(images: pa.RecordBatch) -> pa.BinaryArray:
    """Format each row's integer ``label`` and ``pixels`` as a newline-terminated CSV line.

    Runs on executors. For full-image rows, Arrow is several times faster than :func:`to_csv_line`.
    """
    pixels = pc.binary_join(images["pixels"].cast(pa.list_(pa.string())), ",")
    lines = pc.binary_join_element_wise(
        images["label"].cast(pa.string()), ",", pixels, "\n", ""
    )
    return lines.cast(pa.binary())
