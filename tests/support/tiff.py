"""Minimal reader for tiled, deflate-compressed TIFF and BigTIFF files."""

import struct
import zlib

import numpy as np

_FORMATS = {2: "c", 3: "H", 4: "I", 12: "d", 16: "Q"}


def read_ifds(data: bytes) -> list[dict[int, tuple]]:
    """Return the tags of each image file directory (IFD) in the file."""
    assert data[:2] == b"II"
    count_fmt, word_fmt, header_offset = {42: ("<H", "I", 4), 43: ("<Q", "Q", 8)}[
        data[2]
    ]
    word_size, ifds = struct.calcsize(word_fmt), []
    (offset,) = struct.unpack_from(f"<{word_fmt}", data, header_offset)
    while offset:
        (n_tags,), offset, tags = (
            struct.unpack_from(count_fmt, data, offset),
            offset + struct.calcsize(count_fmt),
            {},
        )
        for _ in range(n_tags):
            tag, field_type, n_values, value_offset = struct.unpack_from(
                f"<HH{word_fmt}{word_fmt}", data, offset
            )
            value_fmt = f"<{n_values}{_FORMATS[field_type]}"
            tags[tag] = struct.unpack_from(
                value_fmt,
                data,
                (
                    value_offset
                    if struct.calcsize(value_fmt) > word_size
                    else offset + 4 + word_size
                ),
            )
            offset += 4 + 2 * word_size
        assert list(tags) == sorted(tags)
        ifds.append(tags)
        (offset,) = struct.unpack_from(f"<{word_fmt}", data, offset)
    return ifds


def read_pixels(data: bytes, tags: dict[int, tuple]) -> np.ndarray:
    """Decode one image into an array of shape (rows, columns, channels)."""
    (width,), (height,), (tile_size,), (channels,) = (
        tags[256],
        tags[257],
        tags[322],
        tags[277],
    )
    decompressed = (
        zlib.decompress(data[offset : offset + n])
        for offset, n in zip(tags[324], tags[325], strict=True)
    )
    tiles = [
        np.frombuffer(tile, "<f4" if channels == 1 else "u1").reshape(
            tile_size, tile_size, channels
        )
        for tile in decompressed
    ]
    tiles_per_row = -(-width // tile_size)
    assert len(tiles) == tiles_per_row * -(-height // tile_size)
    return np.vstack(
        [
            np.hstack(tiles[n : n + tiles_per_row])
            for n in range(0, len(tiles), tiles_per_row)
        ]
    )[:height, :width]
