"""Read and write bundles: files of WARC records in the Zstandard seekable format.

    frame ... frame | index | seek table

Each frame contains complete records and can be decompressed independently. The index maps each
record ID to its frame and its offset within that frame, and the seek table stores the frame sizes.
Both are skippable frames, so ``zstd -d`` decompresses a bundle to a plain WARC file.
"""

import json
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers for the index frame, the seek table frame (both skippable) and the seek table footer.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1

_UINT32_PAIR_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


class BundleWriter:
    def __init__(self, stream: BinaryIO, frame_bytes: int):
        self.index: list[tuple[str, int, int, int]] = []
        self.n_bytes = 0
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame = bytearray()
        self._frame_sizes: list[tuple[int, int]] = []

    def add(self, record_id: str, record: bytes) -> None:
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        self.index.append(
            (record_id, len(self._frame_sizes), len(self._frame), len(record))
        )
        self._frame += record

    def finish(self) -> None:
        self._end_frame()
        index = self._compressor.compress(json.dumps(self.index).encode())
        self._write(_pack_skippable_frame(_INDEX_MAGIC, index), 0)
        entries = b"".join(
            struct.pack(_UINT32_PAIR_FORMAT, *sizes) for sizes in self._frame_sizes
        )
        footer = struct.pack(_FOOTER_FORMAT, len(self._frame_sizes), 0, _FOOTER_MAGIC)
        self._stream.write(_pack_skippable_frame(_SEEK_TABLE_MAGIC, entries + footer))

    def _end_frame(self) -> None:
        if self._frame:
            self._write(self._compressor.compress(self._frame), len(self._frame))
            self._frame.clear()

    def _write(self, frame: bytes, content_size: int) -> None:
        self._stream.write(frame)
        self._frame_sizes.append((len(frame), content_size))
        self.n_bytes += len(frame)


class BundleReader:
    """Random-access bundle reader that loads the seek table eagerly and frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        self._open_frame: tuple[int, bytes] = (-1, b"")
        footer_offset = stream.seek(0, 2) - struct.calcsize(_FOOTER_FORMAT)
        footer = self._read(max(footer_offset, 0), struct.calcsize(_FOOTER_FORMAT))
        if footer_offset < 0 or struct.unpack(_FOOTER_FORMAT, footer)[1:] != (
            0,
            _FOOTER_MAGIC,
        ):
            raise ValueError("not a complete bundle: it doesn't end with a seek table")
        table_size = struct.unpack(_FOOTER_FORMAT, footer)[0] * struct.calcsize(
            _UINT32_PAIR_FORMAT
        )
        entries = struct.iter_unpack(
            _UINT32_PAIR_FORMAT, self._read(footer_offset - table_size, table_size)
        )
        self._offsets = list(accumulate((size for size, _ in entries), initial=0))

    def index(self) -> list[list]:
        """Return the ID, frame index, offset and length of each record."""
        frame = self._stored_frame(len(self._offsets) - 2)
        return json.loads(
            self._decompressor.decompress(frame[struct.calcsize(_UINT32_PAIR_FORMAT) :])
        )

    def record(self, frame_index: int, offset: int, length: int) -> bytes:
        if self._open_frame[0] != frame_index:
            self._open_frame = frame_index, self._decompressor.decompress(
                self._stored_frame(frame_index)
            )
        return self._open_frame[1][offset : offset + length]

    def _stored_frame(self, frame_index: int) -> bytes:
        return self._read(
            self._offsets[frame_index],
            self._offsets[frame_index + 1] - self._offsets[frame_index],
        )

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_UINT32_PAIR_FORMAT, magic, len(content)) + content
