"""Read and write Zstandard seekable files with an embedded index of record ids to locations.

A bundle is a sequence of independent frames, each containing whole records, followed by two
skippable frames: the record index, and the seek table that lists every frame's size. Any Zstandard
decoder reads it as the concatenated records; a reader that uses the seek table decompresses only
the frame it needs.
"""

import json
import struct
from itertools import accumulate
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for our custom record index frame, the seek table frame and the seek table footer.
_MAP_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1

# Struct formats: skippable frame header (magic, size), seek table entry (compressed size,
# decompressed size) and footer (frame count, flags, magic).
_SKIPPABLE, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_SKIPPABLE_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_SKIPPABLE, _ENTRY, _FOOTER)
)


class RecordLocation(NamedTuple):
    """A record's frame index, and its byte range within the decompressed frame."""

    frame: int
    offset: int
    length: int


class BundleWriter:
    """Writes records to ``sink``, flushing a frame once it reaches ``frame_bytes``."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []
        self._places: dict[str, RecordLocation] = {}

    def add(self, record_id: str, record: bytes) -> RecordLocation:
        """Append a record and return its location. Records are never split across frames."""
        location = self._places[record_id] = RecordLocation(
            len(self._entries), len(self._pending), len(record)
        )
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> None:
        """Write the last frame, the record index and the seek table."""
        self._close_frame()
        compressed_index = self._compressor.compress(json.dumps(self._places).encode())
        self._write(
            struct.pack(_SKIPPABLE, _MAP_MAGIC, len(compressed_index))
            + compressed_index,
            content_bytes=0,
        )
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _FOOTER_MAGIC
        )
        self._sink.write(
            struct.pack(_SKIPPABLE, _TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _close_frame(self) -> None:
        if self._pending:
            self._write(self._compressor.compress(self._pending), len(self._pending))
            self._pending = bytearray()

    def _write(self, frame: bytes, content_bytes: int) -> None:
        self._sink.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), content_bytes))


class BundleReader:
    """Reads individual records from a seekable ``source``, caching the most recently read frame."""

    def __init__(self, source: BinaryIO):
        self._source = source
        footer_offset = source.seek(0, 2) - _FOOTER_BYTES
        footer = (
            self._bytes(footer_offset, _FOOTER_BYTES)
            if footer_offset > 0
            else bytes(_FOOTER_BYTES)
        )
        n_frames, _, magic = struct.unpack(_FOOTER, footer)
        if magic != _FOOTER_MAGIC:
            raise ValueError(
                "The file does not end in a seek table; it may have been cut short."
            )
        seek_table = self._bytes(
            footer_offset - n_frames * _ENTRY_BYTES, n_frames * _ENTRY_BYTES
        )
        self._starts = [
            0,
            *accumulate(size for size, _ in struct.iter_unpack(_ENTRY, seek_table)),
        ]
        self._at_hand: tuple[int, bytes] = (-1, b"")

    def places(self) -> dict[str, RecordLocation]:
        """Return the bundle's embedded record index, for use without an external index."""
        compressed_index = self._frame(len(self._starts) - 2)[_SKIPPABLE_BYTES:]
        return {
            key: RecordLocation(*loc)
            for key, loc in json.loads(zstandard.decompress(compressed_index)).items()
        }

    def read(self, location: RecordLocation) -> bytes:
        """Read the record at ``location``. A corrupt frame raises a checksum error."""
        if self._at_hand[0] != location.frame:
            self._at_hand = location.frame, zstandard.decompress(
                self._frame(location.frame)
            )
        return self._at_hand[1][location.offset : location.offset + location.length]

    def _frame(self, frame_idx: int) -> bytes:
        return self._bytes(
            self._starts[frame_idx],
            self._starts[frame_idx + 1] - self._starts[frame_idx],
        )

    def _bytes(self, offset: int, length: int) -> bytes:
        self._source.seek(offset)
        return self._source.read(length)
