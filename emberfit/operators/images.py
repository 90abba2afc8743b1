"""Operators for images stored as ``height``, ``width`` and flat ``pixels`` in HWC order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from emberfit.batches import Batches, map_batches, to_lists
from emberfit.functions.arrays import all_present
from emberfit.sources.quarantine import first_failed_check, mask_columns_by_status

_BATCH_VALUES = 1 << 19
_ROW_GROUP_VALUES = 1 << 20
_STATISTICS = ("value_min", "value_max", "value_sum", "weighted_sum")


def parquet_options(values_per_image: int) -> dict:
    """Return Parquet write options that limit row group size for images up to about this size.

    Spark reads up to 4,096 rows of a row group at a time, which for images would be gigabytes.
    """
    max_rows = max(1, _ROW_GROUP_VALUES // values_per_image)
    return {
        "parquet.block.row.count.limit": max_rows,
        "parquet.page.size.row.check.min": 1,
    }


def validate_images(images: DataFrame, channels: int) -> DataFrame:
    """Add a ``status`` that checks dimensions, pixel completeness and the minimum channel count."""
    height, width = F.col("height"), F.col("width")
    expected_size = height.cast("double") * width * F.col("channels")
    status = first_failed_check(
        bad_size=(height > 0) & (width > 0),
        too_few_channels=F.col("channels") >= channels,
        bad_pixels=(F.array_size("pixels") == expected_size) & all_present("pixels"),
    )
    return mask_columns_by_status(images.withColumn("status", status), ["pixels"])


def resize(
    images: DataFrame,
    height: int,
    width: int,
    channels: int = 1,
    mean: float = 0.0,
    deviation: float = 1.0,
    blend: bool = False,
) -> DataFrame:
    """Replace ``pixels`` with ``features``, the resized image as a flat float array or null if null.

    Each value is ``(p - mean) / deviation``, where ``p`` is the nearest source pixel above and to
    the left. With ``blend``, ``p`` is the mean of the block starting there, so every pixel
    contributes. Extra channels are dropped, and the aspect ratio is not preserved.
    """
    passthrough_df = images.drop("pixels")
    schema = to_arrow_schema(passthrough_df.schema).append(
        pa.field("features", pa.list_(pa.float32()))
    )
    output_size = height * width * channels
    rows_per_batch = max(1, _BATCH_VALUES // output_size)

    def resize_image(
        pixels: np.ndarray, source_height: int, source_width: int
    ) -> np.ndarray:
        source = pixels.reshape(source_height, source_width, -1)[:, :, :channels]
        source = ((source - np.float64(mean)) / deviation).astype(np.float32)
        row_indices = np.arange(height) * source_height // height
        col_indices = np.arange(width) * source_width // width
        resample = _block_means if blend else np.take
        return resample(resample(source, row_indices, 0), col_indices, 1).ravel()

    def resize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        has_pixels = batch["pixels"].is_valid().to_numpy(zero_copy_only=False)
        values = np.empty((has_pixels.sum(), output_size), np.float32)
        for target, row_index in zip(values, np.flatnonzero(has_pixels)):
            shape = (
                batch["height"][row_index].as_py(),
                batch["width"][row_index].as_py(),
            )
            target[:] = resize_image(
                batch["pixels"][row_index].values.to_numpy(), *shape
            )
        features = to_lists(values.ravel(), has_pixels * output_size, ~has_pixels)
        return pa.record_batch(
            [*batch.drop_columns("pixels").columns, features], schema=schema
        )

    def transform(batches: Batches) -> Batches:
        # Upscaling can grow a small image a thousandfold, so split batches by output size.
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_batch):
                yield resize_batch(batch.slice(start, rows_per_batch))

    return map_batches(images, transform, schema)


def channel_statistics(images: DataFrame, column: str, channels: int = 1) -> DataFrame:
    """Replace each flat image with one row of statistics per ``channel``; null images yield nulls.

    Computes the min, max, sum and ``weighted_sum``, which weights each value by its 1-based position
    in the channel. The weighted sum is sensitive to pixel order, so it can verify a conversion.
    """
    passthrough_schema = to_arrow_schema(images.drop(column).schema)
    stat_fields = [(name, pa.float64()) for name in _STATISTICS]
    schema = pa.schema([*passthrough_schema, ("channel", pa.int32()), *stat_fields])

    def summarize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        stats = np.full((len(stat_fields), batch.num_rows, channels), np.nan)
        for row_index, image in enumerate(batch[column]):
            if image.is_valid:
                values = (
                    image.values.to_numpy()
                    .reshape(-1, channels)
                    .T.astype(np.float64, "C")
                )
                weighted_sums = values @ np.arange(1.0, values.shape[1] + 1)
                stats[:, row_index] = (
                    values.min(axis=1),
                    values.max(axis=1),
                    values.sum(axis=1),
                    weighted_sums,
                )
        row_indices, channel_indices = np.divmod(
            np.arange(batch.num_rows * channels), channels
        )
        stat_cols = [pa.array(stat.ravel(), from_pandas=True) for stat in stats]
        passthrough_cols = batch.drop_columns(column).take(row_indices).columns
        return pa.record_batch(
            [*passthrough_cols, channel_indices, *stat_cols], schema=schema
        )

    return map_batches(images, lambda batches: map(summarize_batch, batches), schema)


def _block_means(picture: np.ndarray, starts: np.ndarray, axis: int) -> np.ndarray:
    block_sizes = np.maximum(np.diff(starts, append=picture.shape[axis]), 1)
    return np.add.reduceat(picture, starts, axis) / np.expand_dims(
        block_sizes, (1 - axis, 2)
    )
