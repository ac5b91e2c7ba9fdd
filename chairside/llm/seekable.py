"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table and a catalog describing the frames are stored as skippable frames, so any zstd decoder can also
read the file sequentially and get the concatenated frame contents.
"""

import json
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from chairside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Constants defined by the format: magic numbers for two skippable frame types and the footer, and the checksum flag.
_CATALOG_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_HEADER_FORMAT = "<II"  # skippable frame header: magic, content length
_ENTRY_FORMAT = "<III"  # compressed size, decompressed size, checksum
_FOOTER_FORMAT = "<IBI"  # number of entries, flags, magic
_HEADER_SIZE, _ENTRY_SIZE, _FOOTER_SIZE = map(
    struct.calcsize, (_HEADER_FORMAT, _ENTRY_FORMAT, _FOOTER_FORMAT)
)


class CorruptFileError(ValueError):
    """Raised when a seekable file is truncated or fails checksum validation."""


class SeekableWriter:
    """Appends frames to a stream. The file is valid only after :meth:`finish`."""

    def __init__(self, target: BinaryIO, level: int = 1):
        self._target = target
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()

    def add(self, content: bytes) -> None:
        """Compress and write ``content`` as an independent frame."""
        self._append(self._compressor.compress(content), content)

    def finish(self, catalog: dict) -> None:
        """Write the catalog, protected by zstd's built-in checksum, and the seek table."""
        compressed_catalog = zstandard.ZstdCompressor(write_checksum=True).compress(
            json.dumps(catalog).encode()
        )
        self._append(_pack_skippable_frame(_CATALOG_MAGIC, compressed_catalog), b"")
        footer = struct.pack(
            _FOOTER_FORMAT,
            len(self._entries) // _ENTRY_SIZE,
            _CHECKSUM_FLAG,
            _FOOTER_MAGIC,
        )
        self._target.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._target.write(frame)
        self._entries += struct.pack(
            _ENTRY_FORMAT, len(frame), len(content), _compute_checksum(content)
        )


class SeekableReader:
    """Loads the seek table and catalog from the end of a file, then reads frames on demand.

    Attributes:
        sizes: The decompressed size of each frame.
    """

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_pos = source.seek(0, 2) - _FOOTER_SIZE
        n_entries, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._bytes(footer_pos, footer_pos + _FOOTER_SIZE)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptFileError("the file does not end in a seek table")
        entries_pos = footer_pos - n_entries * _ENTRY_SIZE
        compressed_sizes, sizes, self._checksums = (
            np.frombuffer(self._bytes(entries_pos, footer_pos), "<u4").reshape(-1, 3).T
        )
        self._bounds = [0, *np.cumsum(compressed_sizes, dtype=np.int64).tolist()]
        if self._bounds[-1] + _HEADER_SIZE != entries_pos:
            raise CorruptFileError(
                "the seek table does not add up to the length of the file"
            )
        self.sizes = sizes[:-1].astype(np.int64)
        self.catalog = json.loads(
            self._decompressed(self._bounds[-2] + _HEADER_SIZE, self._bounds[-1])
        )

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of a frame after verifying its size and checksum."""
        content = self._decompressed(self._bounds[index], self._bounds[index + 1])
        if (
            len(content) != self.sizes[index]
            or _compute_checksum(content) != self._checksums[index]
        ):
            raise CorruptFileError(f"frame {index} does not match its checksum")
        return content

    def _decompressed(self, start: int, stop: int) -> bytes:
        try:
            return self._decompressor.decompress(self._bytes(start, stop))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"the frame at byte {start} cannot be decompressed"
            ) from error

    def _bytes(self, start: int, stop: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is too short")
        self._source.seek(start)
        return self._source.read(stop - start)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER_FORMAT, magic, len(content)) + content


def _compute_checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
