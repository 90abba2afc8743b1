"""Helpers to encode DICOM files element by element and parse them by searching for tags."""

import struct

import numpy as np

IMPLICIT = b"1.2.840.10008.1.2\0"
EXPLICIT = b"1.2.840.10008.1.2.1\0"
_UNDEFINED_LENGTH = b"\xff\xff\xff\xff"


def encode_element(group, element, vr, value, explicit=True):
    tag = struct.pack("<HH", group, element)
    if not explicit:
        return tag + struct.pack("<I", len(value)) + value
    length = struct.pack("<2xI" if vr == b"OW" else "<H", len(value))
    return tag + vr + length + value


def encode_undefined_length_sequence(content, explicit):
    """Encode an undefined-length sequence containing one undefined-length item."""
    header = (
        struct.pack("<HH", 0x0018, 0x1140)
        + (b"SQ\0\0" if explicit else b"")
        + _UNDEFINED_LENGTH
    )
    delimiters = b"\xfe\xff\x0d\xe0" + bytes(4) + b"\xfe\xff\xdd\xe0" + bytes(4)
    return header + b"\xfe\xff\x00\xe0" + _UNDEFINED_LENGTH + content + delimiters


def encode_scan(pixels, patient_id=b"p1", syntax=EXPLICIT, nested=b""):
    explicit = syntax != IMPLICIT
    image_attrs = {
        0x10: pixels.shape[0],
        0x11: pixels.shape[1],
        0x100: 8 * pixels.itemsize,
    }
    image_attrs[0x103] = int(pixels.dtype.kind == "i")
    parts = [bytes(128), b"DICM", encode_element(2, 0x10, b"UI", syntax)]
    parts += [encode_element(0x10, 0x20, b"LO", patient_id, explicit), nested]
    for element, value in image_attrs.items():
        parts.append(
            encode_element(0x28, element, b"US", struct.pack("<H", value), explicit)
        )
    return b"".join(parts) + encode_element(
        0x7FE0, 0x10, b"OW", pixels.tobytes(), explicit
    )


def parse_scan(data):
    """Return the patient ID and pixel matrix of a sample file, or ``None`` if it is unreadable."""
    explicit = EXPLICIT in data
    has_pixels = b"\xe0\x7f\x10\0" in data
    if data[128:132] != b"DICM" or not (explicit or IMPLICIT in data) or not has_pixels:
        return None

    def read_value(group, element):
        tag_pos = data.find(struct.pack("<HH", group, element), 132)
        length_offset, value_offset = (
            (4, 8) if not explicit else (8, 12) if group == 0x7FE0 else (6, 8)
        )
        length = int.from_bytes(
            data[tag_pos + length_offset : tag_pos + value_offset], "little"
        )
        return (
            data[tag_pos + value_offset : tag_pos + value_offset + length]
            if tag_pos >= 0
            else b""
        )

    height, width, bits, signed = (
        int.from_bytes(read_value(0x28, element), "little")
        for element in (0x10, 0x11, 0x100, 0x103)
    )
    pixel_data = read_value(0x7FE0, 0x10)
    if len(pixel_data) < height * width * bits // 8:
        return None
    pixels = np.frombuffer(pixel_data, f"<{'ui'[signed]}{bits // 8}", height * width)
    patient_id = read_value(0x10, 0x20).rstrip(b" \0").decode() or None
    return patient_id, pixels.reshape(height, width).astype(np.int64)


def patient_labels(tables):
    rows = sorted(map(tuple, map(dict.values, tables.rows("patient_labels"))))
    return {
        patient_id: label
        for _, patient_id, label in rows
        if None not in (patient_id, label)
    }


def weighted_sum(pixels):
    return int(pixels.ravel() @ np.arange(1, pixels.size + 1))
