"""Binary encoding of a Cloud Optimized GeoTIFF: the compressed tiles and the header that indexes them."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa

_TYPE_CODES = {"s": 2, "H": 3, "I": 4, "d": 12, "Q": 16}

# TIFF tag ID -> (struct format, values). Both pixel formats use four bytes per pixel.
_FLOAT_TAGS = {
    258: ("H", [32]),  # BitsPerSample
    262: ("H", [1]),  # PhotometricInterpretation: greyscale
    277: ("H", [1]),  # SamplesPerPixel
    339: ("H", [3]),  # SampleFormat: floating point
    42113: ("s", b"nan\0"),  # GDAL_NODATA
}
_RGBA_TAGS = {
    258: ("H", [8, 8, 8, 8]),  # BitsPerSample
    262: ("H", [2]),  # PhotometricInterpretation: RGB
    277: ("H", [4]),  # SamplesPerPixel
    338: ("H", [2]),  # ExtraSamples: alpha
}
# Three GeoKeys: geographic model type, PixelIsArea raster type, and the EPSG:4326 CRS.
_GEO_KEYS = [1, 1, 0, 3, 1024, 0, 1, 2, 1025, 0, 1, 1, 2048, 0, 1, 4326]


def encode_tiles(
    sizes: pa.Array, offsets: pa.Array, lengths: pa.Array, values: pa.Array
) -> pa.Array:
    """Encode square, deflate-compressed tiles.

    ``values`` fill the pixel runs defined by ``offsets`` and ``lengths``. All other pixels are nodata.
    """
    encoded = []
    for size, *list_scalars in zip(sizes.to_pylist(), offsets, lengths, values):
        starts, counts, pixel_values = (
            scalar.values.to_numpy() for scalar in list_scalars
        )
        pixels = (
            np.full(size * size, np.nan, "<f4")
            if pixel_values.dtype.kind == "f"
            else np.zeros(size * size, "<i4")
        )
        pixels[
            np.repeat(starts - (np.cumsum(counts) - counts), counts)
            + np.arange(len(pixel_values))
        ] = pixel_values
        encoded.append(zlib.compress(pixels.tobytes()))
    return pa.array(encoded, pa.binary())


def _pack_header(ifds: list[dict], is_bigtiff: bool) -> bytes:
    """Pack a TIFF header and its image file directories (IFDs), each followed by the values too large to inline."""
    word_format, count_format = ("Q", "<Q") if is_bigtiff else ("I", "<H")
    word_size = struct.calcsize(word_format)
    header = (
        struct.pack("<2sHHHQ", b"II", 43, 8, 0, 16)
        if is_bigtiff
        else struct.pack("<2sHI", b"II", 42, 8)
    )
    for tags in ifds:
        directory = struct.pack(count_format, len(tags))
        overflow = b""
        overflow_start = (
            len(header) + len(directory) + len(tags) * (4 + 2 * word_size) + word_size
        )
        for tag, (value_format, values) in sorted(tags.items()):
            data = (
                values
                if value_format == "s"
                else struct.pack(f"<{len(values)}{value_format}", *values)
            )
            if len(data) > word_size:
                data, overflow = (
                    struct.pack(f"<{word_format}", overflow_start + len(overflow)),
                    overflow + data,
                )
            directory += struct.pack(
                f"<HH{word_format}{word_size}s",
                tag,
                _TYPE_CODES[value_format],
                len(values),
                data,
            )
        next_ifd_offset = 0 if tags is ifds[-1] else overflow_start + len(overflow)
        header += directory + struct.pack(f"<{word_format}", next_ifd_offset) + overflow
    return header


def encode_header(
    grid: dict, factors: list[int], sizes: list[int], is_rgba: bool
) -> bytes:
    """Encode all bytes before the first tile, given each tile's downsampling factor and byte size in file order."""
    is_bigtiff = sum(sizes) + 16 * len(sizes) + (1 << 16) >= 1 << 32

    def build_ifds(first_offset: int) -> list[dict]:
        offsets = list(accumulate(sizes, initial=first_offset))
        ifds = []
        for factor in sorted(set(factors)):
            tile_indices = [
                i for i, tile_factor in enumerate(factors) if tile_factor == factor
            ]
            tags = {
                254: ("I", [int(factor > 1)]),  # NewSubfileType: 1 for overviews
                256: ("I", [-(-grid["width"] // factor)]),  # ImageWidth
                257: ("I", [-(-grid["height"] // factor)]),  # ImageLength
                259: ("H", [8]),  # Compression: deflate
                284: ("H", [1]),  # PlanarConfiguration: interleaved
                322: ("H", [grid["tile_size"]]),  # TileWidth
                323: ("H", [grid["tile_size"]]),  # TileLength
                324: (
                    "Q" if is_bigtiff else "I",
                    [offsets[i] for i in tile_indices],
                ),  # TileOffsets
                325: ("I", [sizes[i] for i in tile_indices]),  # TileByteCounts
            }
            ifds.append(tags | (_RGBA_TAGS if is_rgba else _FLOAT_TAGS))
        ifds[0] |= {
            33550: ("d", [grid["step_deg"], grid["step_deg"], 0]),  # ModelPixelScale
            33922: ("d", [0, 0, 0, grid["west"], grid["north"], 0]),  # ModelTiepoint
            34735: ("H", _GEO_KEYS),  # GeoKeyDirectory
        }
        return ifds

    # The header length is independent of the offset values, so pack it once to find the offset of the first tile.
    return _pack_header(
        build_ifds(len(_pack_header(build_ifds(0), is_bigtiff))), is_bigtiff
    )
