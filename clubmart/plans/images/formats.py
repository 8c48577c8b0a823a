"""Default image processors. They parse the PNG or JPEG container without decoding pixels."""

import struct
import sys
from collections.abc import Iterator

from pyspark import cloudpickle

from clubmart.operators.per_object import ObjectCode

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Leading magic bytes and end-of-file markers for each format.
SIGNATURES = {"png": b"\x89PNG\r\n\x1a\n", "jpeg": b"\xff\xd8\xff"}
END_MARKERS = {"png": b"\x00\x00\x00\x00IEND\xae\x42\x60\x82", "jpeg": b"\xff\xd9"}

# JPEG markers: start of frame (SOF), standalone (no length field), and end of headers (EOI, SOS).
_FRAME_HEADERS = set(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_STANDALONE_MARKERS = {0x01, *range(0xD0, 0xD9)}
_END_OF_HEADERS = {0xD9, 0xDA}

# PNG chunks and JPEG segments that hold comments, camera data and locations.
_PRIVATE_METADATA_TYPES = {
    b"tEXt",
    b"zTXt",
    b"iTXt",
    b"eXIf",
    b"tIME",
    0xE1,
    0xED,
    0xFE,
}


class UnreadableImage(ValueError):
    """Raised when the content is not a complete PNG or JPEG file."""


def _iter_png_chunks(content: bytes) -> Iterator[tuple[bytes, int, int]]:
    offset = len(SIGNATURES["png"])
    while offset + 12 <= len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        yield chunk_type, offset, offset + 12 + length
        offset += 12 + length


def _iter_jpeg_segments(content: bytes) -> Iterator[tuple[int, int, int]]:
    """Yield (marker, start, end) for each header segment, without parsing embedded thumbnails."""
    offset = 2
    while offset + 4 <= len(content) and content[offset] == 0xFF:
        marker, length = struct.unpack_from(">BH", content, offset + 1)
        if marker == 0xFF:
            offset += 1
        elif marker in _STANDALONE_MARKERS:
            offset += 2
        elif marker in _END_OF_HEADERS:
            return
        else:
            yield marker, offset, offset + 2 + length
            offset += 2 + length


def _parse_dimensions(content: bytes, image_format: str) -> tuple[int, int]:
    if image_format == "png":
        has_header = content[12:16] == b"IHDR" and len(content) >= 24
        return struct.unpack_from(">ii", content, 16) if has_header else (0, 0)
    for marker, start, _ in _iter_jpeg_segments(content):
        if marker in _FRAME_HEADERS and start + 9 <= len(content):
            height, width = struct.unpack_from(">HH", content, start + 5)
            return width, height
    return 0, 0


def read_metadata(content: bytes | None) -> dict:
    """Return the format and byte size, plus dimensions for a complete image with non-zero area."""
    content = content or b""
    matches = (
        name for name, signature in SIGNATURES.items() if content.startswith(signature)
    )
    metadata = {
        "image_format": next(matches, None),
        "readable": False,
        "size_bytes": len(content),
    }
    if (image_format := metadata["image_format"]) and content.endswith(
        END_MARKERS[image_format]
    ):
        width, height = _parse_dimensions(content, image_format)
        if width > 0 and height > 0:
            metadata.update(readable=True, width=width, height=height)
    return metadata


def prepare_for_sharing(content: bytes | None) -> dict:
    """Strip comments and camera data, and return the image with its format and dimensions."""
    metadata = read_metadata(content)
    if not metadata["readable"]:
        raise UnreadableImage("not a complete PNG or JPEG file")
    iter_segments = (
        _iter_png_chunks if metadata["image_format"] == "png" else _iter_jpeg_segments
    )
    end_marker_offset = len(content) - len(END_MARKERS[metadata["image_format"]])
    output_parts, offset = [], 0
    for segment_type, start, end in iter_segments(content):
        if segment_type in _PRIVATE_METADATA_TYPES and end <= end_marker_offset:
            output_parts.append(content[offset:start])
            offset = end
    sanitized = b"".join([*output_parts, content[offset:]])
    return {**metadata, "content": sanitized, "processed_bytes": len(sanitized)}


READ_METADATA = ObjectCode(
    read_metadata,
    "image_format string, readable boolean, width int, height int, size_bytes long",
)
PREPARE_FOR_SHARING = ObjectCode(
    prepare_for_sharing,
    "content binary, image_format string, width int, height int, processed_bytes long",
)
