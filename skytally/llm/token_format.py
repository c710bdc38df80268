"""A bit-packed token file format with random access by token position or document id.

    blocks          up to 65,536 token ids each, `bits` bits per id, least significant bit first
    block offsets   the token offset and byte offset of each block, and of the end of the last block
    document index  the document ids in ascending order, then each document's token offset and the total token count
    footer          the magic bytes, `bits`, the block count, the document count, and the end offset of the blocks

All numbers except the packed ids are little-endian signed 64-bit integers. A group of eight ids fills exactly `bits`
bytes, so NumPy packs and unpacks one of the eight lanes at a time, and a reader can seek to any group in a block.
"""

import struct
from typing import BinaryIO

import numpy as np

from skytally.llm.batches import lengths_to_offsets
from skytally.llm.encoding import ID_TYPE

BLOCK_IDS = 1 << 16

_MAGIC = b"TOKBITS1"
_FOOTER = "<8s4q"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_INDEX_TYPE = np.dtype("<i8")
_LANES = 8


def _lane_bytes(lane: int, bits: int) -> tuple[int, range]:
    """Return a lane's bit offset within its first byte, and the range of bytes it spans within a group."""
    return lane * bits % 8, range(lane * bits // 8, ((lane + 1) * bits + 7) // 8)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack `ids` at `bits` bits each (1 to 32), zero-padded to a multiple of eight ids."""
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"the id {ids.max()} does not fit {bits} bits")
    groups = np.append(ids, np.zeros(-len(ids) % _LANES, ids.dtype)).reshape(-1, _LANES)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(_LANES):
        shift, columns = _lane_bytes(lane, bits)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte, column in enumerate(columns):
            packed[:, column] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """Unpack the ids encoded by `pack`, including the zero padding."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits)
    groups = np.empty((len(packed), _LANES), ID_TYPE)
    for lane in range(_LANES):
        shift, columns = _lane_bytes(lane, bits)
        combined = sum(
            packed[:, column].astype(np.uint64) << 8 * byte
            for byte, column in enumerate(columns)
        )
        groups[:, lane] = combined >> shift & (1 << bits) - 1
    return groups.ravel()


class TokenWriter:
    """Writes documents to a stream in ascending id order. Only the index is held in memory."""

    def __init__(self, stream: BinaryIO, bits: int):
        self._stream, self._bits = stream, bits
        self._blocks = [(0, 0)]
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append a batch of documents, where `offsets` marks the document boundaries in `ids`."""
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(np.diff(offsets))
        for block_start in range(0, len(ids), BLOCK_IDS):
            block = ids[block_start : block_start + BLOCK_IDS]
            token_offset, byte_offset = self._blocks[-1]
            self._blocks.append(
                (
                    token_offset + len(block),
                    byte_offset + self._stream.write(pack(block, self._bits)),
                )
            )

    def finish(self) -> tuple[int, int, int, int]:
        """Write the index and footer. Return the first and last document ids, document count and token count."""
        doc_ids, (n_ids, blocks_end) = np.concatenate(self._doc_ids), self._blocks[-1]
        for table in (
            self._blocks,
            doc_ids,
            lengths_to_offsets(np.concatenate(self._lengths)),
        ):
            self._stream.write(np.asarray(table, _INDEX_TYPE).tobytes())
        self._stream.write(
            struct.pack(
                _FOOTER,
                _MAGIC,
                self._bits,
                len(self._blocks) - 1,
                len(doc_ids),
                blocks_end,
            )
        )
        return int(doc_ids[0]), int(doc_ids[-1]), len(doc_ids), n_ids


class TokenReader:
    """Random-access reader for a seekable stream. Document `doc_ids[i]` spans tokens `starts[i]` to `starts[i + 1]`."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        size = stream.seek(0, 2)
        footer = self._read(max(size - _FOOTER_BYTES, 0), _FOOTER_BYTES)
        if len(footer) < _FOOTER_BYTES or not footer.startswith(_MAGIC):
            raise ValueError("this is no whole token file")
        _, self.bits, n_blocks, n_docs, blocks_end = struct.unpack(_FOOTER, footer)
        index = np.frombuffer(
            self._read(blocks_end, size - _FOOTER_BYTES - blocks_end), _INDEX_TYPE
        )
        blocks, self.doc_ids, self.starts = np.split(
            index, np.cumsum([2 * (n_blocks + 1), n_docs])
        )
        self._block_starts = blocks[0::2].copy()
        self._block_offsets = blocks[1::2]

    def _read(self, at: int, length: int) -> bytes:
        self._stream.seek(int(at))
        return self._stream.read(int(length))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `stop`), reading only the groups that contain them."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        chunks = [np.empty(0, ID_TYPE)]
        while start < stop:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            count = min(stop, self._block_starts[block + 1]) - start
            first_group, n_skipped = divmod(start - self._block_starts[block], _LANES)
            n_groups = (n_skipped + count + _LANES - 1) // _LANES
            data = self._read(
                self._block_offsets[block] + first_group * self.bits,
                n_groups * self.bits,
            )
            chunks.append(unpack(data, self.bits)[n_skipped : n_skipped + count])
            start += count
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return a document's token ids. Raise `KeyError` if the document is not in the file."""
        position = np.searchsorted(self.doc_ids, doc_id)
        if position == len(self.doc_ids) or self.doc_ids[position] != doc_id:
            raise KeyError(doc_id)
        return self.ids(self.starts[position], self.starts[position + 1])
