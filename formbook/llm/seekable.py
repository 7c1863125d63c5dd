"""The token file format: Zstandard's seekable format, with frames aligned to document boundaries.

A file contains the following sections, in order and all little-endian:

- independent Zstandard frames of token IDs;
- a skippable frame with the token ID width in bytes and each document's ID and length;
- the seek table, a skippable frame with each preceding frame's compressed size, decompressed size
  and checksum.

Any Zstandard decoder can decompress the whole file into the raw stream of token IDs.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from formbook.llm.batches import lengths_to_offsets, slice_by_weight

# Magic numbers and checksum flag of the seekable format, plus the magic number of our index frame.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_INDEX_FRAME_MAGIC = 0x184D2A50

_FRAME_HEADER = struct.Struct("<II")
_INDEX_HEADER = struct.Struct("<IB")
_FOOTER = struct.Struct("<IBI")
_FRAME_DTYPE = np.dtype([("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(content: bytes | np.ndarray) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _FRAME_HEADER.pack(magic, len(content)) + content


class TokenWriter:
    """Writes documents to a stream, closing each frame after the document that fills it."""

    def __init__(self, stream: BinaryIO, id_type: np.dtype, frame_tokens: int):
        self._stream = stream
        self._id_type = id_type
        self._frame_tokens = frame_tokens
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._frames: list[tuple[int, int, int]] = []
        self._documents = bytearray()

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token IDs and per-document token counts."""
        token_ids = token_ids.astype(self._id_type)
        offsets = lengths_to_offsets(token_counts)
        for doc_slice in slice_by_weight(token_counts, self._frame_tokens):
            uncompressed = token_ids[offsets[doc_slice.start] : offsets[doc_slice.stop]]
            compressed = self._compressor.compress(uncompressed)
            self._stream.write(compressed)
            self._frames.append(
                (len(compressed), uncompressed.nbytes, _checksum(uncompressed))
            )
        documents = np.empty(len(token_counts), _DOCUMENT_DTYPE)
        documents["doc_id"], documents["n_tokens"] = (
            doc_ids.fill_null(0).to_numpy(),
            token_counts,
        )
        documents["no_id"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
        self._documents += documents.tobytes()

    def finish(self) -> None:
        """Write the document index and the seek table."""
        header = _INDEX_HEADER.pack(_checksum(self._documents), self._id_type.itemsize)
        index = _build_skippable_frame(_INDEX_FRAME_MAGIC, header + self._documents)
        frames = np.array(
            [*self._frames, (len(index), 0, _checksum(b""))], _FRAME_DTYPE
        )
        footer = _FOOTER.pack(len(frames), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        self._stream.write(
            index + _build_skippable_frame(_SEEK_TABLE_MAGIC, frames.tobytes() + footer)
        )


class TokenReader:
    """Reads a file's ``doc_ids`` and token ``offsets`` eagerly, and its frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        table_end = file.size() - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(self._bytes(table_end, file.size()))
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC) or not num_frames:
            raise CorruptFileError("the file doesn't end in a seek table")
        seek_table = self._bytes(
            table_end - num_frames * _FRAME_DTYPE.itemsize, table_end
        )
        self._frames = np.frombuffer(seek_table, _FRAME_DTYPE)
        self._frame_bytes = lengths_to_offsets(self._frames["compressed"]).tolist()

        index = self._bytes(*self._frame_bytes[-2:])[_FRAME_HEADER.size :]
        checksum, id_width = _INDEX_HEADER.unpack_from(index)
        if checksum != _checksum(index[_INDEX_HEADER.size :]):
            raise CorruptFileError("the document index doesn't match its checksum")
        documents = np.frombuffer(index, _DOCUMENT_DTYPE, offset=_INDEX_HEADER.size)
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["no_id"].copy()
        )
        self.offsets = lengths_to_offsets(documents["n_tokens"])
        self._id_type = np.dtype(f"<u{id_width}")
        self._frame_tokens = lengths_to_offsets(self._frames["plain"]) // id_width

    def documents(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield token IDs for documents at ascending ``positions``, reading only their frames."""
        frame_indices = (
            np.searchsorted(self._frame_tokens, self.offsets[positions], side="right")
            - 1
        )
        starts = self.offsets[positions] - self._frame_tokens[frame_indices]
        ends = self.offsets[positions + 1] - self._frame_tokens[frame_indices]
        decompressor = zstandard.ZstdDecompressor()
        current_index = None
        token_ids = None
        for frame_index, start, end in zip(
            frame_indices.tolist(), starts.tolist(), ends.tolist()
        ):
            if frame_index != current_index:
                current_index = frame_index
                token_ids = self._frame(frame_index, decompressor)
            yield token_ids[start:end]

    def _frame(
        self, frame_index: int, decompressor: zstandard.ZstdDecompressor
    ) -> np.ndarray:
        try:
            decompressed = decompressor.decompress(
                self._bytes(*self._frame_bytes[frame_index : frame_index + 2])
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} can't be decompressed"
            ) from error
        if _checksum(decompressed) != self._frames["checksum"][frame_index]:
            raise CorruptFileError(f"frame {frame_index} doesn't match its checksum")
        return np.frombuffer(decompressed, self._id_type)

    def _bytes(self, start: int, end: int) -> bytes:
        if not 0 <= start <= end <= self._file.size():
            raise CorruptFileError("the file is cut short")
        return self._file.read_at(end - start, start)
