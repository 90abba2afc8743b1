"""Read greyscale slices from uncompressed, little-endian DICOM files."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.batches import Batches, limit_arrow_batch_size, map_batches
from emberfit.functions.text import parse_integer
from emberfit.sources.files import content_column, iter_open_files
from emberfit.sources.lines import read_lines
from emberfit.sources.quarantine import OK

SUFFIX = ".dcm"
FULL_SLICE_SIDE = 512

# From the DICOM standard: element tags as (group, element), the two supported transfer syntaxes
# and whether they use explicit value representations (VRs), and the VRs with a 4-byte length.
_TRANSFER_SYNTAX = (0x0002, 0x0010)
_PATIENT_ID = (0x0010, 0x0020)
_ROWS = (0x0028, 0x0010)
_COLUMNS = (0x0028, 0x0011)
_BITS_ALLOCATED = (0x0028, 0x0100)
_PIXEL_REPRESENTATION = (0x0028, 0x0103)
_PIXEL_DATA = (0x7FE0, 0x0010)
_DELIMITER_TAGS = ((0xFFFE, 0xE00D), (0xFFFE, 0xE0DD))
_META_GROUP, _ITEM_GROUP = 0x0002, 0xFFFE
_IS_EXPLICIT_VR = {b"1.2.840.10008.1.2": False, b"1.2.840.10008.1.2.1": True}
_LONG_LENGTH_VRS = b"OB OD OF OL OV OW SQ SV UC UN UR UT UV".split()
_UNDEFINED_LENGTH = 0xFFFFFFFF

_SLICE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "status": pa.string(),
        "patient_id": pa.string(),
        "height": pa.int32(),
        "width": pa.int32(),
        "pixels": pa.list_(pa.int32()),
    }
)
_BATCH_BYTES = 2 << 20


class _UnreadableDicomError(Exception):
    """Raised when a file cannot be decoded. The message becomes the row's ``status``."""


def read_slices(files_df: DataFrame) -> DataFrame:
    """Read each file into a validated row of ``patient_id``, ``height``, ``width`` and ``pixels``.

    Pixels are the stored values in row-major order, without rescaling. Unreadable files get null
    values and a status giving the reason. Because rows contain full images, this also applies
    :func:`emberfit.batches.limit_arrow_batch_size` to the session.
    """
    limit_arrow_batch_size(files_df.sparkSession)
    return map_batches(
        files_df.select("file_path", content_column(files_df)),
        _read_slice_batches,
        _SLICE_SCHEMA,
    )


def read_patient_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read ``patient_id`` and ``cancer`` from a CSV file with a header, adding ``line_no``."""
    fields = F.split("line_text", ",")
    lines_df = read_lines(spark, path).filter(F.col("line_no") > 1)
    patient_id = F.get(fields, 0)
    cancer = parse_integer(F.get(fields, 1))
    return lines_df.select(
        "line_no", patient_id.alias("patient_id"), cancer.alias("cancer")
    )


def _read_slice_batches(batches: Batches) -> Batches:
    rows, batch_bytes = [], 0
    for row, stream in iter_open_files(batches):
        try:
            rows.append(row | _decode_slice(stream.read()))
        except _UnreadableDicomError as error:
            rows.append(row | {"status": str(error)})
        batch_bytes += stream.size()
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _SLICE_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SLICE_SCHEMA)


def _decode_slice(data: bytes) -> dict:
    if data[128:132] != b"DICM":
        raise _UnreadableDicomError("not_dicom")
    try:
        elements = _parse_top_level_elements(data)
    except struct.error:
        raise _UnreadableDicomError("cut_off") from None
    tags = (_ROWS, _COLUMNS, _BITS_ALLOCATED, _PIXEL_REPRESENTATION)
    if any(len(elements.get(tag, b"")) != 2 for tag in tags):
        raise _UnreadableDicomError("no_image_description")
    height, width, bits, signed = (
        int.from_bytes(elements[tag], "little") for tag in tags
    )
    if bits not in (8, 16) or height * width == 0:
        raise _UnreadableDicomError("unsupported_pixels")
    if len(elements[_PIXEL_DATA]) < height * width * bits // 8:
        raise _UnreadableDicomError("cut_off")
    pixel_dtype = f"<{'i' if signed == 1 else 'u'}{bits // 8}"
    patient_id = elements.get(_PATIENT_ID, b"").rstrip(b" \0").decode(errors="replace")
    return {
        "status": OK,
        "patient_id": patient_id or None,
        "height": height,
        "width": width,
        "pixels": np.frombuffer(
            elements[_PIXEL_DATA], pixel_dtype, height * width
        ).astype(np.int32),
    }


def _parse_top_level_elements(data: bytes) -> dict[tuple[int, int], bytes]:
    """Return element values by tag, up to and including the pixel data, skipping nested elements."""
    elements, offset = {}, 132
    while struct.unpack_from("<H", data, offset)[0] == _META_GROUP:
        tag, _, length, offset = _parse_element_header(data, offset, explicit=True)
        elements[tag], offset = data[offset : offset + length], offset + length
    transfer_syntax = elements.get(_TRANSFER_SYNTAX, b"").rstrip(b" \0")
    if transfer_syntax not in _IS_EXPLICIT_VR:
        raise _UnreadableDicomError("unsupported_transfer_syntax")

    explicit_vr_stack = [_IS_EXPLICIT_VR[transfer_syntax]]
    while _PIXEL_DATA not in elements:
        tag, vr, length, offset = _parse_element_header(
            data, offset, explicit_vr_stack[-1]
        )
        if length == _UNDEFINED_LENGTH:
            explicit_vr_stack.append(explicit_vr_stack[-1] and vr != b"UN")
            continue
        if offset + length > len(data):
            raise _UnreadableDicomError("cut_off")
        if len(explicit_vr_stack) == 1:
            elements[tag] = data[offset : offset + length]
        elif tag in _DELIMITER_TAGS:
            explicit_vr_stack.pop()
        offset += length
    return elements


def _parse_element_header(
    data: bytes, offset: int, explicit: bool
) -> tuple[tuple, bytes, int, int]:
    """Return an element's tag, VR, value length and value offset."""
    group, element, vr, length = struct.unpack_from("<HH2sH", data, offset)
    if not explicit or group == _ITEM_GROUP:
        return (
            (group, element),
            b"",
            *struct.unpack_from("<I", data, offset + 4),
            offset + 8,
        )
    if vr in _LONG_LENGTH_VRS:
        return (
            (group, element),
            vr,
            *struct.unpack_from("<I", data, offset + 8),
            offset + 12,
        )
    return (group, element), vr, length, offset + 8
